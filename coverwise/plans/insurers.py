"""Premium that insurers report against premium sold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverwise.functions.columns import MONEY
from coverwise.tables import Tables

AMENDMENT = ["risk_key", "renewal_seq", "amendment_seq"]


def premium_comparison(policy_transactions: DataFrame, insurer_ledger: DataFrame) -> DataFrame:
    """Both premiums of every policy amendment, their difference and the insurers to ask about it.

    Repeated transactions and ledger lines count once; renewal invites are only offers.
    """
    offers = F.lower("transaction_type").contains("renewal invite")
    sold = policy_transactions.where(~offers).select(*AMENDMENT, "transaction_type", "premium").distinct().groupBy(*AMENDMENT).agg(
        F.sum("premium").cast(MONEY).alias("sold_premium"), F.lit(True).alias("sold"))
    reported = insurer_ledger.distinct().groupBy(*AMENDMENT).agg(
        F.sum("premium").cast(MONEY).alias("reported_premium"), F.count("*").alias("lines"),
        F.array_join(F.sort_array(F.collect_set(F.upper("insurer"))), ",").alias("insurers"))
    both = sold.join(reported, AMENDMENT, "full")
    difference = (F.coalesce("reported_premium", F.lit(0)) - F.coalesce("sold_premium", F.lit(0))).cast(MONEY)
    status = F.when(F.col("sold").isNull(), "reported_only").when(F.col("lines").isNull(), "sold_only").when(difference == 0, "matched")
    return both.select(*AMENDMENT, status.otherwise("differs").alias("status"), "sold_premium", "reported_premium", difference.alias("difference"),
                       F.coalesce("lines", F.lit(0)).alias("lines"), "insurers")


def insurer_premium_recon(spark: SparkSession, base: str) -> DataFrame:
    """What to query with which insurer."""
    t = Tables(spark, base)
    return premium_comparison(t.policy_transactions, t.insurer_ledger)
