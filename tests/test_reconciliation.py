"""Reconciliation queries against their SQL statements, on the regular and the odd tables."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from coverwise.plans import reconciliation as recon

SIMPLE = [
    "recon_combined_logs",
    "recon_combined_settlements",
    "recon_settlements",
    "recon_ledger",
    "recon_settlement_slots",
    "recon_ledger_slots",
    "recon_gateway_slots",
    "recon_report",
    "recon_gateway_only_clients",
    "recon_repair_keys",
    "recon_gateway_payments",
    "recon_line_matches",
]


def test_report_keeps_no_null_client(spark, tables):
    df = recon.recon_report(spark, tables)
    assert df.where("client_key is null").count() == 0
    assert len(df.columns) == 47


def test_global_row_number_is_dense(spark, tables):
    rows = recon.recon_gateway_payments(spark, tables).select("row_id").collect()
    assert sorted(r.row_id for r in rows) == list(range(1, len(rows) + 1))


def test_global_row_number_spreads_copies_and_keeps_order(spark):
    from coverwise.operators.relational import global_row_number

    # A hot group of identical rows, plus ties on the order column and NULLs.
    rows = [(1, "hot")] * 2500 + [(0, "a"), (2, "b"), (2, "a"), (None, "z"), (3, None)]
    df = spark.createDataFrame(rows, "t int, v string")
    numbered = global_row_number(df, [F.col("t").asc_nulls_last()], "n", partitions=4, chunk=100).collect()
    assert sorted(r.n for r in numbered) == list(range(1, len(rows) + 1))
    by_number = [(r.t, r.v) for r in sorted(numbered, key=lambda r: r.n)]
    assert by_number == [(0, "a")] + [(1, "hot")] * 2500 + [(2, "a"), (2, "b"), (3, None), (None, "z")]


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_row_numbers_do_not_depend_on_exchange_reuse(spark, tables, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        numbers = sorted(r.row_id for r in recon.recon_gateway_payments(spark, tables).select("row_id").collect())
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert numbers == list(range(1, len(numbers) + 1))


def test_positions_do_not_depend_on_ranges(spark):
    from coverwise.operators.relational import position_in_group

    # One group holds most rows, many of them alike, and there is a group without a key.
    rows = [("hot", i // 40) for i in range(2000)] + [("a", 3), ("a", None), (None, 1), (None, 0)]
    df = spark.createDataFrame(rows, "k string, v int")
    got = position_in_group(df, ["k"], ["v"], "n", total="size").collect()
    for key in ("hot", "a", None):
        own = sorted((r.n, -1 if r.v is None else r.v, r.size) for r in got if r.k == key)
        values = sorted(-1 if v is None else v for k, v in rows if k == key)
        assert own == [(i, v, len(values)) for i, v in enumerate(values)]


def test_each_line_and_entry_is_matched_at_most_once(spark):
    day = date(2025, 3, 1)
    lines = [(i, 7, 5, day) for i in range(500)] + [(900, None, 5, day), (901, 8, 5, day), (902, 9, -5, day)]
    entries = [(i, 7, 5, day) for i in range(300, 1100)] + [(2000, None, 5, day), (2001, 8, 5, date(2025, 3, 2)), (2002, 9, -5, day)]
    made = recon.line_matches(
        spark.createDataFrame(lines, "settlement_id long, client_key long, amount_signed int, transaction_date date"),
        spark.createDataFrame(entries, "entry_id long, client_key long, amount_signed int, entry_date date")).collect()
    pairs = {(r.settlement_id, r.entry_id): r.status for r in made}
    assert len(made) == len(pairs) == 805
    assert all(pairs[(i, i + 300)] == "matched" for i in range(500)) and pairs[(902, 2002)] == "matched"
    assert pairs[(900, None)] == pairs[(901, None)] == "settlement_only"
    assert pairs[(None, 2000)] == pairs[(None, 2001)] == pairs[(None, 1099)] == "ledger_only"


def test_unassigned_cases_keep_each_audit_row_of_the_application_once(spark):
    # Made-up audit rows: only the first has both the application and a settlement without a risk.
    audit = spark.createDataFrame([("7", 1, "Web"), ("7", 1, "Phone"), ("8", 1, "Web"), (None, None, "Web")],
                                  "transaction_reference string, correlation_id bigint, application string")
    web = spark.createDataFrame([(1, "c")], "transaction_id bigint, customer_key string")
    clients = spark.createDataFrame([("c", 5)], "customer_key string, client_key bigint")
    lines = spark.createDataFrame([(7, 0), (7, 0), (8, 3)], "log_id bigint, risk_key bigint")
    assert [tuple(r) for r in recon.unassigned_cases(audit, web, clients, lines, "Web").collect()] == [("7", 1, 5)]


def test_daily_load_reports_the_days_own_rows(spark, tables, tmp_path):
    from coverwise.plans import gateway
    from coverwise.sources.store import TableStore

    raw = gateway.read_table(spark, tables, "gateway_transactions")
    _, day = gateway._day_span(raw)
    store = TableStore(spark, str(tmp_path))
    rows = raw.where(F.to_date("created_at") == day).count()
    assert gateway.load_gateway_days(spark, raw, store, day, day) == {"read": rows, "appended": rows}
    assert gateway.load_gateway_days(spark, raw, store, day, day) == {"read": rows, "appended": 0}
