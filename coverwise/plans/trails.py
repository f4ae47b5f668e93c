"""The way of every payment: web request, gateway payment, audit, payment log, settlement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverwise.functions.columns import MONEY, integer_text, signed_amount
from coverwise.operators.links import components_by_hubs
from coverwise.plans.reconciliation import ORDER_PREFIX, SETTLED_STATUS, combined_logs, combined_settlements
from coverwise.sources.store import saved
from coverwise.tables import Tables

# The key and the count column of each kind of record, in the order in which a payment makes them.
KINDS = {"transaction_id": "web_requests", "gateway_id": "gateway_payments", "audit_id": "audits", "log_id": "logs", "settlement_id": "settlements"}


def _node(kind: str, key: Column) -> Column:
    return F.concat(F.lit(f"{kind}:"), key.cast("string"))


def payment_trail_rows(web: DataFrame, gateway: DataFrame, audits: DataFrame, logs: DataFrame, settlements: DataFrame) -> DataFrame:
    """One row per trail: the records linked with each other, their number, lowest ids and amounts.

    ``logs`` and ``settlements`` are the combined feeds.  Only a link to a record that exists counts; a
    record without one is a trail by itself, so each record is counted exactly once.
    """
    requests = web.select(_node("transaction_id", F.col("transaction_id")).alias("b"))
    logged = logs.select(_node("log_id", F.col("log_id")).alias("b"))
    number = F.expr(f"substring(order_id, {len(ORDER_PREFIX) + 1})")
    to_request = gateway.where(F.col("order_id").startswith(ORDER_PREFIX)).select(_node("gateway_id", F.col("id")).alias("a"), _node("transaction_id", number).alias("b"))
    by_audit = audits.select(_node("audit_id", F.col("audit_id")).alias("a"), _node("transaction_id", F.col("correlation_id")).alias("request"),
                             _node("log_id", integer_text(F.col("transaction_reference"))).alias("log"))
    of_settlement = settlements.select(_node("settlement_id", F.col("settlement_id")).alias("a"), _node("log_id", F.col("ref_log_id")).alias("b"))
    links = to_request.union(by_audit.select("a", "request")).join(requests, "b", "left_semi").union(
        of_settlement.union(by_audit.select("a", "log")).join(logged, "b", "left_semi"))
    groups = components_by_hubs(links.select("a", "b"))

    nothing = F.lit(0).cast(MONEY)
    signed = signed_amount(F.col("amount"), F.col("refunded_transaction_id").isNotNull())
    amounts = gateway.where(F.col("status") == SETTLED_STATUS).select("id", signed.alias("signed")).distinct().groupBy("id").agg(F.sum("signed").alias("value"))
    payments = gateway.select("id").distinct().join(amounts, "id", "left").select("id", F.coalesce("value", nothing).alias("value"))
    record = lambda rows, kind, key, value=nothing: rows.select(
        _node(kind, F.col(key)).alias("record"), F.lit(kind).alias("kind"), F.col(key).cast("string").alias("key"), value.cast(MONEY).alias("value"))
    records = record(web, "transaction_id", "transaction_id").union(record(payments, "gateway_id", "id", F.col("value"))).union(
        record(audits, "audit_id", "audit_id")).union(record(logs, "log_id", "log_id")).union(
        record(settlements, "settlement_id", "settlement_id", signed_amount(F.col("amount"), F.col("refund") == 1)))
    owned = records.join(groups, F.col("record") == F.col("node"), "left")
    of = lambda kind, value: F.when(F.col("kind") == kind, value)
    key = lambda kind: F.col("key") if kind == "gateway_id" else F.col("key").try_cast("bigint")
    total = lambda kind: F.coalesce(F.sum(of(kind, F.col("value"))), nothing).cast(MONEY)
    return owned.groupBy(F.coalesce("root", "record").alias("trail")).agg(
        *[F.min(of(kind, key(kind))).alias(kind) for kind in KINDS], *[F.count(of(kind, F.lit(1))).alias(name) for kind, name in KINDS.items()],
        total("gateway_id").alias("gateway_total"), total("settlement_id").alias("settlement_total")).drop("trail")


def payment_trails(spark: SparkSession, base: str) -> DataFrame:
    """Every payment's trail over the whole history, to show where trails break and amounts disagree."""
    t = Tables(spark, base)
    return payment_trail_rows(t.web_transactions, t.gateway_transactions, t.payment_audits, saved(combined_logs(t.payment_logs, None), "logs"),
                              saved(combined_settlements(t.settlement_results, None), "settlements"))
