"""The daily trend against single reports of the same days."""

from __future__ import annotations

from datetime import date, datetime, time

import pytest
from pyspark.sql import functions as F

from coverwise.plans.reconciliation import recon_report
from coverwise.plans.trend import recon_mismatch_trend
from tests.conftest import data_dir, odd_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_each_day_equals_its_own_report(spark, scale):
    tables = data_dir(scale) if scale != "odd" else odd_dir()
    trend = {r.as_of_date: (r.clients, r.mismatch_total) for r in recon_mismatch_trend(spark, tables).collect()}
    assert len(trend) == 365
    # The snapshot's first days, when logs leave the history, an ordinary day and the last one.
    for day in (date(2025, 1, 1), date(2025, 2, 9), date(2025, 7, 14), date(2025, 12, 31)):
        report = recon_report(spark, tables, datetime.combine(day, time(12))).where("reconciled = 0")
        clients, total = report.agg(F.count("*"), F.coalesce(F.sum("mismatch"), F.lit(0))).first()
        assert trend[day] == (clients, total)


def test_days_do_not_depend_on_the_range(spark, tables):
    day = date(2025, 5, 5)
    short = recon_mismatch_trend(spark, tables, day, day).collect()
    assert short == recon_mismatch_trend(spark, tables, date(2025, 4, 20), date(2025, 5, 20)).where(F.col("as_of_date") == F.lit(day)).collect()
    early = date(2019, 1, 1)
    assert [tuple(r) for r in recon_mismatch_trend(spark, tables, early, early).collect()] == [(early, 0, 0)]


def test_rows_spread_over_days_are_not_sorted(spark, tables):
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = recon_mismatch_trend(spark, tables)._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)
    # The plan's top is printed first: from the days' totals down to where a client's rows are spread over days.
    above = plan[plan.index("sum("):plan.index("Generate inline")]
    assert "collect_list" not in above and "client_key" not in above
