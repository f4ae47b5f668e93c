"""Physical plan checks: no cartesian products, no Python UDFs, no single-partition shuffles of fact rows."""

from __future__ import annotations

import re

import pytest

from coverwise.plans import  gateway, lapsed, reconciliation

QUERIES = {
    "recon_settlements": reconciliation.recon_settlements,
    "recon_ledger": reconciliation.recon_ledger,
    "recon_settlement_slots": reconciliation.recon_settlement_slots,
    "recon_ledger_slots": reconciliation.recon_ledger_slots,
    "recon_gateway_slots": reconciliation.recon_gateway_slots,
    "recon_report": reconciliation.recon_report,
    "recon_gateway_only_clients": reconciliation.recon_gateway_only_clients,
    "recon_gateway_payments": reconciliation.recon_gateway_payments,
    "recon_repair_keys": reconciliation.recon_repair_keys,
    "gateway_latest_declines": gateway.gateway_latest_declines,
    "gateway_status_changes": gateway.gateway_status_changes,
    "lapsed_payments": lapsed.lapsed_payments,
    "lapsed_summary_by_insurer": lapsed.lapsed_summary_by_insurer,
}
# Single-partition steps over inputs of bounded size: per-partition counts of a global row
# number, the ranked top list, and global aggregates (one partial row per task), such as the
# report's earliest settlement day.
BOUNDED_SINGLE_PARTITION = {"recon_gateway_payments", "recon_repair_keys", "gateway_latest_declines",
                             "recon_report"}


def physical_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_plan_shape(spark, tables, name):
    plan = physical_plan(QUERIES[name](spark, tables))
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert banned not in plan, f"{name} plans {banned}"
    if name not in BOUNDED_SINGLE_PARTITION:
        assert "SinglePartition" not in plan, f"{name} moves rows into a single partition"


def test_report_scans_prune_columns_and_push_filters(spark, tables):
    df = reconciliation.recon_report(spark, tables)
    plan = df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    pushed = re.findall(r"PushedFilters: \[([^\n]*)\]", plan)
    assert any("GreaterThanOrEqual(transaction_at," in p and "EqualTo(feed,snapshot)" in p for p in pushed)
    assert any("GreaterThanOrEqual(entry_at,2023-11-30T12:00" in p for p in pushed)
    assert "narrative" not in plan
