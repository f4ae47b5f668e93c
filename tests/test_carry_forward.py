"""The segmented carry-forward against a brute-force scan on random rows with NULLs and ties."""

from __future__ import annotations

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from coverwise.operators.relational import carry_forward, segmented_carry_forward

BASE = datetime(2025, 1, 1)
ROW = st.tuples(
    st.sampled_from(["g1", "g2", None]),                       # group
    st.sampled_from(["m1", "m2", None]),                       # segment (message)
    st.one_of(st.none(), st.integers(0, 72)),                  # hours after BASE
    st.booleans(),                                             # is anchor
    st.one_of(st.none(), st.sampled_from(["e1", "e2", "e3"])),  # event id
)
SCHEMA = "grp string, msg string, at timestamp_ntz, anchor boolean, eid string"


def key_nulls_last(value):
    return (value is None, value if value is not None else "")


def brute_force(rows):
    """Last anchor's id at or before each row, per group, in (message, day, time, anchors first, id) order."""
    out = []
    for grp in {r[0] for r in rows}:
        members = [r for r in rows if r[0] == grp]
        members.sort(key=lambda r: (key_nulls_last(r[1]), key_nulls_last(r[2].date() if r[2] else None),
                                    key_nulls_last(r[2]), 0 if r[3] else 1, key_nulls_last(r[4])))
        carried, seen = None, False
        for r in members:
            if r[3]:
                carried, seen = r[4], True
            out.append(r + ((carried if seen else None),))
    return sorted(out, key=repr)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=1, max_size=40))
def test_segmented_scan_equals_brute_force(spark, raw):
    rows = [(g, m, BASE + timedelta(hours=h) if h is not None else None, a, e) for g, m, h, a, e in raw]
    df = spark.createDataFrame(rows, SCHEMA).withColumn("day", F.to_date("at"))
    within = [F.col("at"), F.when(F.col("anchor"), 0).otherwise(1), F.col("eid")]
    got = segmented_carry_forward(df, ["grp"], ["msg", "day"], within, F.col("anchor"), F.col("eid"), "carried")
    got_rows = sorted((tuple(r) for r in got.select("grp", "msg", "at", "anchor", "eid", "carried").collect()), key=repr)
    assert got_rows == brute_force(rows)
    order = [F.col("msg").asc_nulls_last(), F.col("day").asc_nulls_last(), F.col("at").asc_nulls_last(),
             F.when(F.col("anchor"), 0).otherwise(1), F.col("eid").asc_nulls_last()]
    direct = carry_forward(df, ["grp"], order, F.col("anchor"), F.col("eid"), "carried")
    direct_rows = sorted((tuple(r) for r in direct.select("grp", "msg", "at", "anchor", "eid", "carried").collect()),
                         key=repr)
    assert direct_rows == got_rows


def carried_over(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA).withColumn("day", F.to_date("at"))
    within = [F.col("at"), F.when(F.col("anchor"), 0).otherwise(1), F.col("eid")]
    return segmented_carry_forward(df, ["grp"], ["msg", "day"], within, F.col("anchor"), F.col("eid"), "carried")


def test_rows_are_shuffled_once_for_the_running_scan(spark):
    got = carried_over(spark, [("g", "m", BASE, True, "e1"), ("g", "m", BASE + timedelta(days=1), False, "e2")])
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan
    # Two shuffles for the one-row-per-segment summaries, one for the rows.
    assert plan.count("Exchange hashpartitioning") == 3


def test_null_keys_null_ids_and_repeated_rows_keep_their_carry(spark):
    next_day = BASE + timedelta(days=1)
    rows = [(None, None, BASE, True, "e1"), (None, None, next_day, False, "e2"), (None, None, next_day, False, "e2"),
            (None, None, None, False, None), ("g", None, BASE, True, "e1"), ("g", None, BASE, True, None),
            ("g", None, next_day, False, "e3"), ("h", "m", BASE, None, "e4")]
    got = sorted(((r.grp, r.eid, r.carried) for r in carried_over(spark, rows).collect()), key=repr)
    assert got == sorted([(None, "e1", "e1"), (None, "e2", "e1"), (None, "e2", "e1"), (None, None, "e1"), ("g", "e1", "e1"),
                          ("g", None, None), ("g", "e3", None), ("h", "e4", None)], key=repr)
    assert carried_over(spark, []).collect() == []
