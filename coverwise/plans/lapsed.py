"""Lapsed payments: insurer ledger payments posted against lapsed or failed renewals.

Six rules pair an insurer ledger line with a policy transaction on the same
risk and renewal, either on the same amendment or on the one after it.  The
rules overlap on purpose (every ``lapsed_corrections`` row is also a
``lapsed_genuine`` row), and the stacked result keeps each match once per
rule, with repeated lines and twice-loaded transactions each counted.

Rather than join the two tables six times, :func:`rule_matches` joins them
once: every candidate policy transaction is emitted under the two ledger
amendments it can pair with (its own and the next), which keeps the join a
pure three-key equi-join, and each joined pair is then exploded into the
list of rules it satisfies.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from coverwise.functions.columns import row_hash
from coverwise.sources.store import TableStore, run_folder
from coverwise.tables import Tables

# Transaction types and sub-type that mark a lapsed or failed renewal invite.
LAPSED_TYPES = ("Renewal Invite (Lapsed)", "Renewal Invited (Botched)")
LAPSED_SUB_TYPE = "Renewal Invite (Lapsed)"
CATEGORY = "Overpayment"

RULES = (
    "lapsed_botched",
    "lapsed_botched_corrections",
    "lapsed_genuine",
    "lapsed_next_amendment",
    "lapsed_next_corrections",
    "lapsed_corrections",
)

OUTPUT_COLUMNS = [
    "risk_key", "renewal_seq", "amendment_seq", "policy_number", "loaded_at", "effective_at", "expires_at",
    "entry_at", "text", "paid_amount", "premium", "payment_total", "transaction_type",
    "transaction_sub_type", "category", "insurer", "label", "row_hash",
]

LOG = logging.getLogger(__name__)


def lapsed_ledger_lines(insurer_ledger: DataFrame) -> DataFrame:
    """Insurer ledger lines with a content hash over risk, sequences, text, time and paid amount."""
    return insurer_ledger.select(
        "risk_key", "renewal_seq", "amendment_seq", "entry_at", "text", "paid_amount", "premium", "deposit",
        "insurer",
        row_hash(F.col("risk_key"), F.col("renewal_seq"), F.col("amendment_seq"), F.col("text"),
                 F.col("entry_at"), F.col("paid_amount")).alias("row_hash"),
    )


def rule_matches(ledger_lines: DataFrame, policy_transactions: DataFrame) -> DataFrame:
    """Every (ledger line, policy transaction, rule) match, with a ``rule`` column."""
    lapsed_type = F.col("transaction_type").isin(*LAPSED_TYPES)
    lapsed_sub = F.col("transaction_sub_type") == LAPSED_SUB_TYPE
    candidates = policy_transactions.where(lapsed_type | lapsed_sub).select(
        F.col("risk_key").alias("p_risk_key"), F.col("renewal_seq").alias("p_renewal_seq"),
        F.col("amendment_seq").alias("p_amendment_seq"), "policy_number", "loaded_at", "effective_at",
        "expires_at", "payment_total", "transaction_type", "transaction_sub_type",
        F.explode(F.array(F.lit(0), F.lit(1))).alias("offset"),
    ).withColumn("ledger_amendment", F.col("p_amendment_seq") + F.col("offset"))
    pairs = ledger_lines.join(
        candidates,
        (F.col("risk_key") == F.col("p_risk_key"))
        & (F.col("renewal_seq") == F.col("p_renewal_seq"))
        & (F.col("amendment_seq") == F.col("ledger_amendment")),
        "inner",
    )
    same, nxt = F.col("offset") == 0, F.col("offset") == 1
    negative = F.col("premium") < 0
    tests = {
        "lapsed_botched": same & lapsed_type & (F.col("entry_at") == F.col("effective_at")),
        "lapsed_botched_corrections": same & lapsed_type & (F.col("entry_at") > F.col("effective_at")),
        "lapsed_genuine": same & lapsed_sub,
        "lapsed_next_amendment": nxt & lapsed_sub & (F.col("deposit") == F.col("payment_total")),
        "lapsed_next_corrections": nxt & lapsed_sub & negative,
        "lapsed_corrections": same & lapsed_sub & negative,
    }
    matched = F.filter(F.array(*[F.when(test, F.lit(rule)) for rule, test in tests.items()]),
                       lambda r: r.isNotNull())
    exploded = pairs.withColumn("rule", F.explode(matched))
    return exploded.select(
        F.col("p_risk_key").alias("risk_key"), F.col("p_renewal_seq").alias("renewal_seq"),
        F.col("p_amendment_seq").alias("amendment_seq"), "policy_number", "loaded_at", "effective_at",
        "expires_at", "entry_at", "text", "paid_amount", "premium", "payment_total", "transaction_type",
        "transaction_sub_type", F.lit(CATEGORY).alias("category"), "insurer", F.lit(CATEGORY).alias("label"),
        "row_hash", "rule",
    )


def overpayments(ledger_lines: DataFrame, policy_transactions: DataFrame,
                 underpayments: DataFrame | None = None) -> DataFrame:
    """All rule matches stacked (overlaps kept), plus supplied underpayment rows with a NULL hash."""
    stacked = rule_matches(ledger_lines, policy_transactions).drop("rule")
    if underpayments is None:
        return stacked
    extra = underpayments.withColumn("row_hash", F.lit(None).cast("string")).select(*OUTPUT_COLUMNS)
    return stacked.unionByName(extra)


def _rule(spark: SparkSession, base: str, rule: str) -> DataFrame:
    t = Tables(spark, base)
    matches = rule_matches(lapsed_ledger_lines(t.insurer_ledger), t.policy_transactions)
    return matches.where(F.col("rule") == rule).select(*OUTPUT_COLUMNS)


def lapsed_ledger(spark: SparkSession, base: str) -> DataFrame:
    return lapsed_ledger_lines(Tables(spark, base).insurer_ledger)


def lapsed_botched(spark: SparkSession, base: str) -> DataFrame:
    """Payments dated exactly on the effective date of a lapsed or botched invite."""
    return _rule(spark, base, "lapsed_botched")


def lapsed_botched_corrections(spark: SparkSession, base: str) -> DataFrame:
    """Payments dated after the effective date of a lapsed or botched invite."""
    return _rule(spark, base, "lapsed_botched_corrections")


def lapsed_genuine(spark: SparkSession, base: str) -> DataFrame:
    """Payments on the same amendment as an invite whose sub-type says it lapsed."""
    return _rule(spark, base, "lapsed_genuine")


def lapsed_next_amendment(spark: SparkSession, base: str) -> DataFrame:
    """Deposits on the next amendment equal to a lapsed invite's payment total."""
    return _rule(spark, base, "lapsed_next_amendment")


def lapsed_next_corrections(spark: SparkSession, base: str) -> DataFrame:
    """Negative-premium lines on the amendment after a lapsed invite."""
    return _rule(spark, base, "lapsed_next_corrections")


def lapsed_corrections(spark: SparkSession, base: str) -> DataFrame:
    """Negative-premium lines on the same amendment as a lapsed invite."""
    return _rule(spark, base, "lapsed_corrections")


def lapsed_payments(spark: SparkSession, base: str) -> DataFrame:
    """The six rules stacked; no underpayment rows are supplied with the input tables."""
    t = Tables(spark, base)
    return overpayments(lapsed_ledger_lines(t.insurer_ledger), t.policy_transactions).select(*OUTPUT_COLUMNS)


def lapsed_summary_by_insurer(spark: SparkSession, base: str) -> DataFrame:
    """Exposure per insurer and rule: matches, distinct ledger lines, paid amount and premium."""
    t = Tables(spark, base)
    matches = rule_matches(lapsed_ledger_lines(t.insurer_ledger), t.policy_transactions)
    return matches.groupBy("insurer", "rule").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("row_hash").alias("lines"),
        F.sum("paid_amount").cast("decimal(18,2)").alias("paid"),
        F.sum("premium").cast("decimal(18,2)").alias("premium"),
    )


def run_lapsed_payments_job(spark: SparkSession, base: str, store: TableStore) -> tuple[DataFrame, int]:
    """Rebuild the overpayments table as a new version; returns the table and rows written."""
    observation = Observation("lapsed_payments")
    result = lapsed_payments(spark, base).observe(observation, F.count(F.lit(1)).alias("rows"))
    path = store.replace("lapsed_payments", result)
    written = int(observation.get.get("rows", 0))
    return spark.read.parquet(path), written


def lapsed_payments_job(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Scheduled job: replace the overpayments table and report its row count."""
    store = TableStore(spark, root or run_folder(spark, "lapsed-payments"))
    table, written = run_lapsed_payments_job(spark, base, store)
    LOG.info("lapsed_payments: %d rows written", written)
    return table


def refund_cases(matches: DataFrame, risks: DataFrame) -> DataFrame:
    """One case per lapsed renewal that took money, each ledger line counted once.

    Lines are told apart by their hash, so overlapping rules and repeated rows don't raise the amounts.
    """
    lines = matches.groupBy("risk_key", "renewal_seq", "row_hash").agg(
        F.first("paid_amount").alias("paid"), F.min("entry_at").alias("entry_at"), F.collect_set("rule").alias("rules"))
    cases = lines.groupBy("risk_key", "renewal_seq").agg(
        F.count("*").alias("lines"), F.sum(F.coalesce("paid", F.lit(0))).cast("decimal(18,2)").alias("paid"),
        F.min("entry_at").alias("first_entry_at"), F.max("entry_at").alias("last_entry_at"),
        *[F.max(F.array_contains("rules", rule)).alias(rule) for rule in RULES])
    clients = risks.groupBy("risk_key").agg(F.min("client_key").alias("client_key"))
    named = F.concat_ws(",", *[F.when(F.col(rule), F.lit(rule)) for rule in sorted(RULES)])
    return cases.join(clients, "risk_key", "left").select(
        "risk_key", "renewal_seq", "client_key", "lines", "paid", "first_entry_at", "last_entry_at", named.alias("rules"))


def lapsed_refund_cases(spark: SparkSession, base: str) -> DataFrame:
    """The refund worklist: lapsed renewals that took money, with their client."""
    t = Tables(spark, base)
    return refund_cases(rule_matches(lapsed_ledger_lines(t.insurer_ledger), t.policy_transactions), t.risks)
