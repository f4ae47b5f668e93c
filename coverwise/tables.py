"""Input tables: explicit schemas and a reader.

Every job reads its inputs through :func:`read_table`, which applies an
explicit schema so that a changed upstream file fails loudly instead of
silently changing types, and so that Spark never has to infer anything.
Money is ``decimal(18,2)`` and times are ``timestamp_ntz`` throughout.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS: dict[str, str] = {
    "ledger_codes": (
        "ledger_code string, description string, reconcilable int, is_refund int, is_contra int"
    ),
    "policyholders": (
        "client_key bigint, customer_key string, title string, first_name string, surname string, "
        "email_opt_in int, created_at timestamp_ntz"
    ),
    "risks": "risk_key bigint, client_key bigint, product string, created_at timestamp_ntz",
    "quote_records": (
        "quote_key bigint, risk_key bigint, aggregator_client_key bigint, client_key bigint, "
        "campaign_client_key string, visitor_id string, price_match_key bigint, blocked int, "
        "media_code int, quote_operator string, followup_operator string, sale_operator string, "
        "transaction_operator string, seq int, seq_reverse int, quote_effective_at timestamp_ntz, "
        "effective_at timestamp_ntz, loaded_at timestamp_ntz, changed_at timestamp_ntz, "
        "click_through_at timestamp_ntz, previous_loaded_at timestamp_ntz, accepted_at timestamp_ntz, "
        "inception_at timestamp_ntz, policy_expires_at timestamp_ntz, cancelled_at timestamp_ntz"
    ),
    "payment_logs": (
        "log_id bigint, transaction_at timestamp_ntz, risk_key bigint, quote_key bigint, "
        "renewal_seq int, amendment_seq int, feed string"
    ),
    "settlement_results": (
        "settlement_id bigint, transaction_at timestamp_ntz, amount decimal(18,2), refund int, "
        "reference string, card_scheme string, feed string"
    ),
    "sales_ledger": (
        "entry_id bigint, entry_at timestamp_ntz, ledger_code string, client_key bigint, "
        "amount decimal(18,2), policy_number string, renewal_seq int, amendment_seq int, narrative string"
    ),
    "policy_transactions": (
        "risk_key bigint, renewal_seq int, amendment_seq int, client_key bigint, policy_number string, "
        "loaded_at timestamp_ntz, effective_at timestamp_ntz, expires_at timestamp_ntz, "
        "payment_total decimal(18,2), premium decimal(18,2), transaction_type string, "
        "transaction_sub_type string, email_opt_in string, quote_channel string, passive_renewal int, "
        "passive_blocked int, passive_blocked_at timestamp_ntz, passive_detail string, operator_id string"
    ),
    "insurer_ledger": (
        "risk_key bigint, renewal_seq int, amendment_seq int, entry_at timestamp_ntz, text string, "
        "paid_amount decimal(18,2), premium decimal(18,2), deposit decimal(18,2), insurer string"
    ),
    "web_transactions": (
        "transaction_id bigint, customer_key string, created_at timestamp_ntz, metadata string"
    ),
    "gateway_transactions": (
        "id string, order_id string, merchant_account_id string, status string, created_at timestamp_ntz, "
        "amount decimal(18,2), authorized_transaction_id string, refunded_transaction_id string, "
        "refund_id string, gateway_rejection_reason string, processor_authorization_code string, "
        "processor_response_code string, processor_response_text string, payment_instrument_type string, "
        "service_fee_amount decimal(18,2), tax_amount decimal(18,2), "
        "credit_card struct<bin: string, last_4: string, card_type: string>, "
        "customer struct<first_name: string, last_name: string>, wallet struct<fee: decimal(18,2)>, "
        "status_history array<struct<status: string, timestamp: timestamp_ntz>>, extracted_at timestamp_ntz"
    ),
    "payment_audits": (
        "audit_id bigint, audited_at timestamp_ntz, transaction_reference string, correlation_id bigint, application string"
    ),
    "contact_records": (
        "export string, record_id bigint, recorded_at timestamp_ntz, agent string, client_key bigint, "
        "call struct<queue: string, wait_seconds: int, talk_seconds: int, abandoned: int>, "
        "activity struct<activity: string, seconds: int>, chat struct<score: int, comment: string>, "
        "ticket struct<ticket_key: string, request_type: string, status: string, updated_at: timestamp_ntz, summary: string>, "
        "survey struct<contact_type: string, recommend_score: int, comment: string>, "
        "evaluation struct<evaluator: string, question: string, score: int, max_score: int>"
    ),
    "mail_records": (
        "export string, suppression_id bigint, email string, created bigint, reason string, day string, "
        "stats array<struct<name: string, metrics: struct<requests: bigint, delivered: bigint, opens: bigint, "
        "unique_opens: bigint, clicks: bigint, unique_clicks: bigint, bounces: bigint, unsubscribes: bigint>>>"
    ),
    "sanctions_list": (
        "entry_id bigint, name_6 string, name_1 string, name_2 string, name_3 string, name_4 string, name_5 string, "
        "title string, birth_date string, birth_town string, birth_country string, nationality string, passport string, "
        "national_id string, position string, address_1 string, address_2 string, address_3 string, address_4 string, "
        "address_5 string, address_6 string, postcode string, country string, notes string, group_type string, "
        "alias_type string, regime string, listed_on string, updated_on string, group_id bigint"
    ),
    "email_events": (
        "event_id string, client_key string, campaign_id string, campaign_label string, message_id string, "
        "event_type string, event_at timestamp_ntz, loaded_at timestamp_ntz"
    ),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under the folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one input table from ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


# ---------------------------------------------------------------- tables kept in a folder for each day
# The time by which jobs read a growing table.
READ_BY = {"settlement_results": "transaction_at", "payment_logs": "transaction_at", "sales_ledger": "entry_at",
           "quote_records": "loaded_at", "policy_transactions": "loaded_at", "gateway_transactions": "created_at"}


def day_column(column: str) -> str:
    return f"{column}_day"


def write_by_day(df: DataFrame, column: str, path: str) -> None:
    """Add ``df`` to the table at ``path``, which has a folder for each day of ``column`` (and one for NULL).

    Rebalancing gives a small day one file and splits a large one.
    """
    day = day_column(column)
    df.withColumn(day, F.to_date(column)).hint("rebalance", day).write.mode("append").partitionBy(day).parquet(path)


def not_before(df: DataFrame, column: str, at: datetime) -> Column:
    """Whether ``column`` is at ``at`` or later; on a table kept by day, Spark then opens no folder of an earlier day."""
    recent = F.col(column) >= F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz")
    return recent & (F.col(day_column(column)) >= F.lit(at.date())) if day_column(column) in df.columns else recent


def undated(df: DataFrame, column: str) -> Column:
    """Whether ``column`` is NULL; a table kept by day has one folder for such rows."""
    missing = F.col(column).isNull()
    return missing & F.col(day_column(column)).isNull() if day_column(column) in df.columns else missing


def tables_by_day(spark: SparkSession, base: str, target: str) -> None:
    """Copy all tables under ``base`` to ``target``, the growing ones with a folder for each day.

    The jobs take either form; from this one they read only the days that they need.
    """
    for name in TABLE_NAMES:
        rows = read_table(spark, base, name)
        if name in READ_BY:
            write_by_day(rows, READ_BY[name], table_path(target, name))
        else:
            rows.write.parquet(table_path(target, name))


class Tables:
    """Lazy accessor for the input tables under one folder: ``Tables(spark, base).risks``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self._read: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            if name not in self._read:
                self._read[name] = read_table(self.spark, self.base, name)
            return self._read[name]
        raise AttributeError(name)
