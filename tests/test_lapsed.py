"""Lapsed-payment rules against their SQL statements, and the stacked result's overlaps."""

from __future__ import annotations

import pytest

from coverwise.plans import lapsed

NAMES = list(lapsed.RULES) + ["lapsed_ledger", "lapsed_payments", "lapsed_summary_by_insurer", "lapsed_refund_cases"]


def test_stacked_count_is_sum_of_rules(spark, tables):
    total = sum(getattr(lapsed, rule)(spark, tables).count() for rule in lapsed.RULES)
    assert lapsed.lapsed_payments(spark, tables).count() == total
    assert lapsed.lapsed_corrections(spark, tables).count() > 0


def test_job_writes_what_it_reports(spark, tables, tmp_path):
    store = lapsed.TableStore(spark, str(tmp_path))
    table, written = lapsed.run_lapsed_payments_job(spark, tables, store)
    assert table.count() == written == lapsed.lapsed_payments(spark, tables).count()
    again, _ = lapsed.run_lapsed_payments_job(spark, tables, store)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, table.collect()), key=repr)


def test_supplied_underpayments_are_stacked_without_a_hash(spark, tables):
    found = lapsed.lapsed_payments(spark, tables)
    t = lapsed.Tables(spark, tables)
    lines = lapsed.lapsed_ledger_lines(t.insurer_ledger)
    under = found.limit(3).drop("row_hash")
    stacked = lapsed.overpayments(lines, t.policy_transactions, under)
    assert stacked.count() == found.count() + 3 and stacked.where("row_hash IS NULL").count() == 3
