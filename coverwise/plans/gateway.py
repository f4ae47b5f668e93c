"""Card gateway payments: flatten the nested extract and load it without double counting.

The gateway extract holds one row per payment per extract; a payment
reappears in later extracts with a new status or as an exact repeat.  The
payments table keys each row by ``id-order_id-status``, so a status change
adds a row and a repeat adds nothing.
"""

from __future__ import annotations

import logging
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from coverwise.functions.columns import composite_key, mask_card, signed_amount, ts_lit
from coverwise.operators.relational import conform_by_name, newest_per_key, rows_with_unseen_keys
from coverwise.sources.store import TableStore, run_folder
from coverwise.tables import read_table

LOG = logging.getLogger(__name__)

FLAT_COLUMNS = [
    "id", "order_id", "merchant_account_id", "status", "created_at", "authorized_transaction_id",
    "amount", "refunded_transaction_id", "refund_id", "settlement_date", "credit_card_type",
    "masked_cc_number", "gateway_rejection_reason", "customer_first_name", "customer_last_name",
    "processor_authorization_code", "processor_response_code", "processor_response_text",
    "payment_instrument_type", "service_fee_amount", "wallet_fee", "tax_amount",
]
PAYMENT_COLUMNS = FLAT_COLUMNS + ["row_id"]
PAYMENTS_SCHEMA = (
    "id string, order_id string, merchant_account_id string, status string, created_at timestamp_ntz, "
    "authorized_transaction_id string, amount decimal(18,2), refunded_transaction_id string, "
    "refund_id string, settlement_date timestamp_ntz, credit_card_type string, masked_cc_number string, "
    "gateway_rejection_reason string, customer_first_name string, customer_last_name string, "
    "processor_authorization_code string, processor_response_code string, processor_response_text string, "
    "payment_instrument_type string, service_fee_amount decimal(18,2), wallet_fee decimal(18,2), "
    "tax_amount decimal(18,2), row_id string"
)


def flatten_gateway(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One flat row per extract row: card type, masked card, customer names, wallet fee.

    ``settlement_date`` is the time of the last status-history entry when that
    entry is ``settled``; a history that moves on after settling gives NULL.
    Amounts stay unsigned.  Columns named in ``carry`` are passed through.
    """
    last = F.try_element_at(F.col("status_history"), F.lit(-1))
    return raw.select(
        "id", "order_id", "merchant_account_id", "status", "created_at", "authorized_transaction_id",
        "amount", "refunded_transaction_id", "refund_id",
        F.when(last.getField("status") == "settled", last.getField("timestamp")).alias("settlement_date"),
        F.col("credit_card.card_type").alias("credit_card_type"),
        mask_card(F.col("credit_card.bin"), F.col("credit_card.last_4")).alias("masked_cc_number"),
        "gateway_rejection_reason",
        F.col("customer.first_name").alias("customer_first_name"),
        F.col("customer.last_name").alias("customer_last_name"),
        "processor_authorization_code", "processor_response_code", "processor_response_text",
        "payment_instrument_type", "service_fee_amount",
        F.col("wallet.fee").alias("wallet_fee"),
        "tax_amount",
        *carry,
    )


def key_and_sign(flat: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Add ``row_id`` (id, order id and status joined by ``-``) and negate refunds."""
    return flat.withColumn(
        "amount", signed_amount(F.col("amount"), F.col("refunded_transaction_id").isNotNull())
    ).withColumn(
        "row_id", composite_key([F.col("id"), F.col("order_id"), F.col("status")], "-")
    ).select(*PAYMENT_COLUMNS, *carry)


def first_arrivals(payments: DataFrame, period: Column, key: str = "row_id") -> DataFrame:
    """Rows from the earliest ``period`` in which their ``key`` occurs.

    Loading periods one after another and appending only unseen keys keeps,
    for every key, all rows of the first period holding it (repeats inside
    one period are all appended).  This computes that result in one pass.
    The earliest period per key is a hash aggregate (reduced map-side, so a
    key repeated in a third of all rows costs one row per task), joined back
    on key and period, a join that adaptive execution can split when skewed.
    """
    tagged = payments.withColumn("_period", period)
    first = tagged.groupBy(key).agg(F.min("_period").alias("_period"))
    return tagged.join(first, [key, "_period"], "left_semi").drop("_period")


def payments_from_extract(raw: DataFrame) -> DataFrame:
    """The payments table that loading every day of ``raw`` in order would build."""
    return first_arrivals(key_and_sign(flatten_gateway(raw)), F.to_date("created_at"))


def created_between(raw: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Extract rows created from ``first_day`` to the end of ``last_day``."""
    start = datetime.combine(first_day, datetime.min.time())
    end = datetime.combine(last_day + timedelta(days=1), datetime.min.time())
    return raw.where((F.col("created_at") >= ts_lit(start)) & (F.col("created_at") < ts_lit(end)))


def batch_for_days(raw: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Extract rows created in ``[first_day, last_day + 1)``, flattened, keyed and signed.

    Within a multi-day batch only the earliest day of each key is kept, so a
    batch of several days appends exactly what day-by-day loads would.
    """
    window = created_between(raw, first_day, last_day)
    return first_arrivals(key_and_sign(flatten_gateway(window)), F.to_date("created_at"))


def append_unseen_payments(store: TableStore, batch: DataFrame, table: str = "payments",
                           key: str = "row_id") -> int:
    """Append batch rows whose ``key`` the payments table lacks; returns rows appended.

    The count is gathered with an ``Observation`` while the write runs, so the
    table is not read a second time after it changed.
    """
    target = store.read(table, PAYMENTS_SCHEMA)
    fresh = rows_with_unseen_keys(batch.select(*PAYMENT_COLUMNS), target, [key])
    return append_counted(store, table, fresh)


def append_counted(store: TableStore, table: str, df: DataFrame) -> int:
    """Append ``df`` to ``table`` and return how many rows were written."""
    observation = Observation(f"append_{table}")
    store.append(table, df.observe(observation, F.count(F.lit(1)).alias("rows")))
    return int(observation.get.get("rows", 0))


def _day_span(raw: DataFrame) -> tuple[date, date]:
    bounds = raw.agg(F.min(F.to_date("created_at")).alias("lo"), F.max(F.to_date("created_at")).alias("hi")).first()
    return bounds["lo"], bounds["hi"]


def load_gateway_days(spark: SparkSession, raw: DataFrame, store: TableStore, first_day: date,
                      last_day: date, table: str = "payments") -> dict:
    """Daily load of ``first_day..last_day`` into the payments table; safe to rerun.

    Days before ``last_day`` are caught up as one batch (equivalent to loading
    them one by one), then ``last_day`` is loaded.  Returns rows read and
    appended.
    """
    report = {"read": 0, "appended": 0}
    batches = []
    if first_day < last_day:
        batches.append((first_day, last_day - timedelta(days=1)))
    batches.append((last_day, last_day))
    for lo, hi in batches:
        report["read"] += created_between(raw, lo, hi).count()
        report["appended"] += append_unseen_payments(store, batch_for_days(raw, lo, hi), table)
    return report


def recon_gateway_daily_load(spark: SparkSession, base: str, first_day: date | None = None,
                             last_day: date | None = None, root: str | None = None) -> DataFrame:
    """Load gateway days into an empty payments table, then rerun the last day.

    The rerun stands for a restarted job and must append nothing.  Returns the
    final payments table.
    """
    raw = read_table(spark, base, "gateway_transactions")
    if first_day is None or last_day is None:
        lo, hi = _day_span(raw)
        first_day, last_day = first_day or lo, last_day or hi
    store = TableStore(spark, root or run_folder(spark, "gateway-daily-load"))
    for since in (first_day, last_day):
        report = load_gateway_days(spark, raw, store, since, last_day)
        LOG.info("gateway days %s to %s: read %d rows, appended %d", since, last_day, report["read"], report["appended"])
    return store.read("payments", PAYMENTS_SCHEMA)


def _month_start(day: date) -> date:
    return day.replace(day=1)


def _next_month(day: date) -> date:
    return (day.replace(day=28) + timedelta(days=4)).replace(day=1)


def batch_for_months(raw: DataFrame, first_month: date, last_month: date) -> DataFrame:
    """Extract rows created in the half-open months ``first_month..last_month``.

    Keeps, per payment id, only the rows of the earliest month holding it, so
    one multi-month batch appends what month-by-month loads would.
    """
    start = datetime.combine(_month_start(first_month), datetime.min.time())
    end = datetime.combine(_next_month(last_month), datetime.min.time())
    window = raw.where((F.col("created_at") >= ts_lit(start)) & (F.col("created_at") < ts_lit(end)))
    keyed = key_and_sign(flatten_gateway(window))
    return first_arrivals(keyed, F.trunc("created_at", "month"), key="id")


def backfill_gateway_months(spark: SparkSession, raw: DataFrame, store: TableStore, first_month: date,
                            last_month: date, table: str = "payments") -> int:
    """Monthly backfill: conform to the payments table's columns, append ids not yet stored."""
    appended = 0
    batches = []
    if _month_start(first_month) < _month_start(last_month):
        prior = _month_start(last_month) - timedelta(days=1)
        batches.append((first_month, prior))
    batches.append((last_month, last_month))
    for lo, hi in batches:
        target = store.read(table, PAYMENTS_SCHEMA)
        batch = conform_by_name(batch_for_months(raw, lo, hi), target.schema)
        appended += append_counted(store, table, rows_with_unseen_keys(batch, target, ["id"]))
    return appended


def recon_gateway_backfill(spark: SparkSession, base: str, first_month: date | None = None,
                           last_month: date | None = None, root: str | None = None) -> DataFrame:
    """Backfill every month of the extract into an empty payments table, then rerun the last month."""
    raw = read_table(spark, base, "gateway_transactions")
    if first_month is None or last_month is None:
        lo, hi = _day_span(raw)
        first_month, last_month = first_month or lo, last_month or hi
    store = TableStore(spark, root or run_folder(spark, "gateway-backfill"))
    backfill_gateway_months(spark, raw, store, first_month, last_month)
    backfill_gateway_months(spark, raw, store, last_month, last_month)
    return store.read("payments", PAYMENTS_SCHEMA)


def feed_gateway_flatten(spark: SparkSession, base: str) -> DataFrame:
    """Flatten every gateway extract row (amounts unsigned)."""
    return flatten_gateway(read_table(spark, base, "gateway_transactions"))


DECLINED_STATUSES = ("processor_declined", "gateway_rejected")


def latest_status_rows(raw: DataFrame) -> DataFrame:
    """One row per payment id: its latest extract (ties: the lexically greatest status)."""
    return newest_per_key(raw, ["id"], [F.col("extracted_at"), F.col("status")])


def gateway_latest_declines(spark: SparkSession, base: str, limit: int = 1000) -> DataFrame:
    """The ``limit`` most recent declined or rejected payments, newest first, ranked from 1.

    ``orderBy().limit()`` plans as a per-partition top-k merged on one task,
    so only ``limit`` rows per partition move.
    """
    raw = read_table(spark, base, "gateway_transactions").select(
        "id", "created_at", "status", "amount", "merchant_account_id", "processor_response_code",
        "gateway_rejection_reason", "extracted_at",
    )
    latest = latest_status_rows(raw).where(F.col("status").isin(*DECLINED_STATUSES))
    order = [F.col("created_at").desc(), F.col("id").asc()]
    top = latest.orderBy(*order).limit(limit)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "id", "created_at", "status", "amount", "merchant_account_id", "processor_response_code",
        "gateway_rejection_reason",
    )


def gateway_status_changes(spark: SparkSession, base: str) -> DataFrame:
    """Payments whose status changed between extracts, with first and last status."""
    raw = read_table(spark, base, "gateway_transactions").select("id", "status", "extracted_at")
    first = F.min(F.struct("extracted_at", "status"))
    last = F.max(F.struct("extracted_at", "status"))
    per_id = raw.groupBy("id").agg(
        F.count(F.lit(1)).alias("extracts"),
        F.count_distinct("status").alias("statuses"),
        first.alias("_first"),
        last.alias("_last"),
    )
    return per_id.where(F.col("statuses") > 1).select(
        "id", "extracts", "statuses",
        F.col("_first.status").alias("first_status"), F.col("_last.status").alias("last_status"),
        F.col("_first.extracted_at").alias("first_extracted_at"),
        F.col("_last.extracted_at").alias("last_extracted_at"),
    )
