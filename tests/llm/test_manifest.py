"""The manifest against a plain Merkle tree built in memory, on small made-up documents."""

from __future__ import annotations

import hashlib

import pytest

from coverwise.llm.manifest import verified

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, node string, `group` int"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and each node's siblings to the left and right on every level."""
    ways: list[list[tuple[str, str]]] = [[] for _ in nodes]
    level, at = nodes, list(range(len(nodes)))
    while len(level) > 1:
        for way, a in zip(ways, at, strict=True):
            first = a // 8 * 8
            way.append(("".join(level[first:a]), "".join(level[a + 1:first + 8])))
        level, at = [digest("".join(level[i:i + 8])) for i in range(0, len(level), 8)], [a // 8 for a in at]
    return level[0], ways


def expected(rows: list[tuple], received: dict) -> list[tuple]:
    """Result rows for ``rows``; ``received`` gives the leaf that came for a leaf, if another one or none did."""
    groups: dict = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        groups.setdefault(row[2], []).append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([leaf(r) for r in groups[g]]) for g in order}
    root, tops = tree([trees[g][0] for g in order])
    found = []
    for g, top in zip(order, tops, strict=True):
        for row, way in zip(groups[g], trees[g][1], strict=True):
            node = received.get(leaf(row), leaf(row))
            for left, right in way + top:
                node = node and digest(left + node + right)
            proof = digest("".join(a + b for a, b in way + top))
            found.append((row[0], leaf(row), trees[g][0], root, proof, node, node == root))
    return sorted(found, key=str)


@pytest.fixture(scope="module")
def rows():
    sizes = {"en": 600, "é": 9, "z": 8, "one": 1, None: 70}
    rows = [(i * 7 + k, f"s{i % 3}", lang, i, f"text {i}") for k, (lang, n) in enumerate(sizes.items()) for i in range(n)]
    rows += [(None, None, "en", None, None), (None, "s", "en", None, ""), (3, "s0", "en", 1, "again"), (3, "s0", "en", 1, "again")]
    return [(*r, "other", 1) for r in rows]


def test_proofs_equal_a_plain_tree_and_tell_changed_rows(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    changed, lost = rows[5], rows[11]
    tampered = (*changed[:4], "other text", *changed[5:])
    received = spark.createDataFrame([r for r in rows if r not in (changed, lost)] + [tampered], SCHEMA)
    got = sorted((tuple(r) for r in verified(docs, received).collect()), key=str)
    assert got == expected(rows, {leaf(changed): leaf(tampered), leaf(lost): None})
    assert sum(not r[-1] for r in got) == 2


def test_small_tables(spark, rows):
    one = spark.createDataFrame(rows[:1], SCHEMA)
    assert [tuple(r) for r in verified(one, one).collect()] == expected(rows[:1], {})
    assert verified(one.limit(0), one).count() == 0
