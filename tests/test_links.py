"""Shoppers and payment trails against a plain union of linked records."""

from __future__ import annotations

from collections import defaultdict

import pytest

from coverwise.operators import links
from coverwise.plans import trails
from coverwise.plans.reconciliation import combined_logs, combined_settlements
from coverwise.tables import Tables
from tests.conftest import data_dir, odd_dir


class Union:
    def __init__(self):
        self.parent: dict = {}

    def find(self, x):
        while self.parent.setdefault(x, x) != x:
            self.parent[x] = x = self.parent[self.parent[x]]
        return x

    def join(self, a, b):
        self.parent[self.find(a)] = self.find(b)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_trails_equal_a_plain_union(spark, scale):
    base = data_dir(scale) if scale != "odd" else odd_dir()
    t, union = Tables(spark, base), Union()
    web, gateway, audits = (x.collect() for x in (t.web_transactions, t.gateway_transactions, t.payment_audits))
    logs, lines = combined_logs(t.payment_logs, None).collect(), combined_settlements(t.settlement_results, None).collect()
    requests, logged = {r.transaction_id for r in web}, {r.log_id for r in logs}
    for r in gateway:
        number = (r.order_id or "").removeprefix("ins-")
        if (r.order_id or "").startswith("ins-") and number.isdigit() and str(int(number)) == number and int(number) in requests:
            union.join((1, r.id), (0, int(number)))
    for r in audits:
        reference = (r.transaction_reference or "").strip(" ")
        if r.correlation_id in requests:
            union.join((2, r.audit_id), (0, r.correlation_id))
        if reference.lstrip("+-").isdigit() and int(reference) in logged:
            union.join((2, r.audit_id), (3, int(reference)))
    for r in lines:
        if r.ref_log_id in logged:
            union.join((4, r.settlement_id), (3, r.ref_log_id))
    records = [(0, r.transaction_id, 0) for r in web] + [(2, r.audit_id, 0) for r in audits] + [(3, r.log_id, 0) for r in logs]
    records += [(4, r.settlement_id, -r.amount if r.refund == 1 else r.amount) for r in lines]
    paid = {(r.id, -r.amount if r.refunded_transaction_id is not None else r.amount) for r in gateway if r.status == "settled"}
    records += [(1, i, sum(a for j, a in paid if j == i)) for i in {r.id for r in gateway}]
    groups = defaultdict(list)
    for kind, key, value in records:
        groups[union.find((kind, key))].append((kind, key, value))
    expected = sorted(str((*[min((k for n, k, _ in own if n == kind), default=None) for kind in range(5)], *[sum(n == kind for n, _, _ in own) for kind in range(5)],
                           *[f"{sum(v for n, _, v in own if n == kind):.2f}" for kind in (1, 4)])) for own in groups.values())
    got = sorted(str((*r[:10], f"{r[10]:.2f}", f"{r[11]:.2f}")) for r in trails.payment_trails(spark, base).collect())
    assert got == expected


def test_only_hubs_with_common_nodes_are_searched_for_groups(spark, monkeypatch):
    searched = []
    whole = links.components
    monkeypatch.setattr(links, "components", lambda rows: searched.extend(sorted(map(tuple, rows.distinct().collect()))) or whole(rows))
    rows = [(f"n{i}", "h1") for i in range(50)] + [("m", "h1"), ("m", "h2"), ("m", "h3"), ("k", "h3"), ("k", "h4"), ("o", "h5"), ("o", "h5")]
    found = dict(map(tuple, links.components_by_hubs(spark.createDataFrame(rows, "a string, b string")).collect()))
    assert searched == [("h2", "h1"), ("h3", "h1"), ("h4", "h3")]
    assert found == {**{a: "h1" for a, _ in rows}, "o": "h5", **{f"h{i}": "h1" for i in range(1, 5)}}
