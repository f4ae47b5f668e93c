"""How many clients are unreconciled, day by day.

The reconciliation report looks at one moment.  Running it for each day of a year would read and join everything each
time.  Here every settlement line and ledger entry is read, keyed and shuffled once.  It carries the days whose reports
can see it, and each client's window is rebuilt for all those days in one pass over its own rows.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coverwise.functions.columns import MONEY, signed_amount
from coverwise.operators.relational import union_snapshot_delta
from coverwise.plans.reconciliation import (
    HISTORY_DAYS,
    LEDGER_SLOTS,
    SETTLEMENT_SLOTS,
    WINDOW_DAYS,
    combined_settlements,
    gateway_slots,
    ledger,
    lines_with_client,
    settled_gateway_rows,
    settled_payments,
)
from coverwise.tables import Tables

# Each day's report is taken at noon.
NOON = "INTERVAL 12 HOURS"


def first_day_seen(at: str) -> Column:
    """The first day whose noon is not before the time in column ``at``."""
    return F.expr(f"to_date({at} + {NOON} - INTERVAL '0.000001' SECOND)")


def last_day_seen(at: str, days: int) -> Column:
    """The last day whose noon is at most ``days`` after the time in column ``at``."""
    return F.expr(f"to_date({at} + INTERVAL {days} DAYS - {NOON})")


def logs_with_expiry(payment_logs: DataFrame) -> DataFrame:
    """The whole payment log; ``known_until`` is the last day whose report still reads a row (NULL: always)."""
    columns = ["log_id", "risk_key", "quote_key", "renewal_seq", "amendment_seq"]
    snapshot = payment_logs.where("feed = 'snapshot'").select(*columns, last_day_seen("transaction_at", HISTORY_DAYS).alias("known_until"))
    delta = payment_logs.where("feed = 'today'").select(*columns, F.lit(None).cast("date").alias("known_until"))
    return union_snapshot_delta(snapshot, delta, "log_id", F.lit(True))


def _shown_first(rows: DataFrame, slots: int) -> DataFrame:
    """Of rows that always appear together, those that can be among a client's first ``slots``.

    This bounds what a client has per day, however many payments it makes.
    """
    together = Window.partitionBy("client_key", "first", "last").orderBy("id")
    return rows.withColumn("place", F.row_number().over(together)).where(F.col("place") <= slots).drop("place")


def mismatch_trend(lines: DataFrame, entries: DataFrame, gateway: DataFrame, earliest: DataFrame, first: date, last: date) -> DataFrame:
    """Unreconciled clients and their summed mismatch for each day from ``first`` to ``last``.

    ``lines`` and ``entries`` hold ``client_key, id, amount, day`` and the ``first`` and ``last`` day whose report sees
    them; ``gateway`` has each client's ``gateway_total`` and ``earliest`` the first settlement day (``d0``) that each
    ``as_of_date`` sees.  The rules are those of the reconciliation report.
    """
    seen = _shown_first(lines, SETTLEMENT_SLOTS).withColumn("settled", F.lit(True)).unionByName(
        _shown_first(entries, LEDGER_SLOTS).withColumn("settled", F.lit(False)))
    shown = seen.withColumn("first", F.greatest("first", F.lit(first))).withColumn("last", F.least("last", F.lit(last))).where("first <= last")
    # A client's rows are gathered once and its days built from them, so what is spread over days is never sorted or shuffled.
    row = F.struct("id", "amount", "day", "first", "last", "settled")
    clients = shown.groupBy("client_key").agg(F.sort_array(F.collect_list(row)).alias("rows")).join(gateway, "client_key", "left")
    days_seen = clients.withColumn("days", F.expr("array_distinct(flatten(transform(rows, r -> sequence(r.first, r.last))))"))
    side = lambda settled, slots: f"slice(filter(rows, r -> {settled} AND d BETWEEN r.first AND r.last), 1, {slots})"
    sides = days_seen.select("gateway_total", F.expr(
        f"inline(transform(days, d -> struct(d AS as_of_date, {side('r.settled', SETTLEMENT_SLOTS)} AS a, "
        f"{side('NOT r.settled', LEDGER_SLOTS)} AS b)))"))
    total = lambda rows: f"aggregate({rows}, CAST(0 AS {MONEY}), (t, r) -> CAST(t + r.amount AS {MONEY}))"
    compared = sides.join(F.broadcast(earliest), "as_of_date", "left").select(
        "as_of_date", F.expr(total("a")).alias("s"), F.expr(total("b")).alias("l"),
        F.expr("CASE WHEN size(b) > 0 THEN coalesce(gateway_total, 0) ELSE 0 END").alias("t"),
        F.expr(total("filter(a, r -> r.day = d0)")).alias("on_d0"),
        F.expr("size(a) > 1 OR size(b) > 0 OR get(a, 0).day <> d0").alias("reviewed"))
    open_ = compared.where("reviewed AND l - s <> -on_d0 AND l - s - t <> 0")
    per_day = open_.groupBy("as_of_date").agg(F.count("*").alias("clients"), F.sum(F.expr("l - s - t")).alias("mismatch_total"))
    days = lines.sparkSession.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("as_of_date"))
    return days.join(per_day, "as_of_date", "left").select(
        "as_of_date", F.coalesce("clients", F.lit(0)).cast("bigint").alias("clients"),
        F.coalesce("mismatch_total", F.lit(0)).cast(MONEY).alias("mismatch_total"))


def recon_mismatch_trend(spark: SparkSession, base: str, first: date = date(2025, 1, 1), last: date = date(2025, 12, 31)) -> DataFrame:
    """Unreconciled clients on each day, as that day's report would have counted them over today's tables."""
    t = Tables(spark, base)
    near = lambda c: F.col(c).between(F.lit(first - timedelta(days=WINDOW_DAYS + 1)), F.lit(last + timedelta(days=1)))
    window = [first_day_seen("transaction_at").alias("first"), last_day_seen("transaction_at", WINDOW_DAYS).alias("last")]
    merged = combined_settlements(t.settlement_results, None).where(near("transaction_at")).select("*", *window)
    keyed = lines_with_client(merged, logs_with_expiry(t.payment_logs), t.risks, t.quote_records)
    # Once a line's log row has left the report's history, the line has no client any more.
    lines = keyed.where("client_key IS NOT NULL").select(
        "client_key", F.col("settlement_id").alias("id"), signed_amount(F.col("amount"), F.col("refund") == 1).alias("amount"),
        F.to_date("transaction_at").alias("day"), "first", F.least("last", "known_until").alias("last"))
    entries = ledger(t.sales_ledger.where(near("entry_at")), t.ledger_codes, t.policyholders, None).where("client_key IS NOT NULL").select(
        "client_key", F.col("entry_id").alias("id"), F.col("amount_signed").alias("amount"), F.col("entry_date").alias("day"),
        first_day_seen("CAST(entry_date AS timestamp_ntz)").alias("first"), last_day_seen("CAST(entry_date AS timestamp_ntz)", WINDOW_DAYS).alias("last"))
    gateway = gateway_slots(settled_gateway_rows(settled_payments(t.gateway_transactions), t.web_transactions, t.policyholders))
    earliest = merged.groupBy("first", "last").agg(F.min(F.to_date("transaction_at")).alias("day")).select(
        F.explode(F.sequence("first", "last")).alias("as_of_date"), "day").groupBy("as_of_date").agg(F.min("day").alias("d0")).where(
        F.col("as_of_date").between(F.lit(first), F.lit(last)))  # a row for each day at most
    return mismatch_trend(lines, entries, gateway.select("client_key", "gateway_total"), earliest, first, last)
