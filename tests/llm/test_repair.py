"""Repairs of made-up conversations against a plain search over all edits."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest

from coverwise.llm.repair import repaired

BODY = re.compile(r"[^\x20\x09-\x0D]")


def cheapest(turns: list[tuple[str, str]], faults: list[str | None]) -> tuple[int, str, list[str]]:
    """Cost, edits and lines of the best repair, keeping the least (cost, edits) for each state after each turn."""
    roles = {"": "user", "s": "user", "u": "assistant", "a": "user"}

    def with_insertions(ways):
        for _ in range(3):
            for state, (cost, edits, lines) in list(ways.items()):
                role = roles[state]
                new = (cost + 5, edits + "I", [*lines, f"{role}:"])
                ways[role[0]] = min(ways.get(role[0], new), new)
        return ways

    ways: dict = {"": (0, "", [])}
    for (role, text), fault in zip(turns, faults, strict=True):
        after: dict = {}
        # Insertions may give a state two useful ways, since a longer one can still be the least; so all are tried.
        starts = [(s, w) for s, w in ways.items()]
        for state, way in list(starts):
            for _ in range(2):
                next_role = roles[state]
                way, state = (way[0] + 5, way[1] + "I", [*way[2], f"{next_role}:"]), next_role[0]
                starts.append((state, way))
        for state, (cost, edits, lines) in starts:
            tries = [(state, (cost + 2, edits + "D", lines))]
            if fault not in ("blank", "duplicate"):
                extra = 5 if fault else 0
                if role[:1] == roles[state][0] or (role[:1] == "s" and state == ""):
                    tries.append((role[0], (cost + extra, edits + "K", [*lines, f"{role}:{text}"])))
                tries.append((roles[state][0], (cost + extra + 1, edits + "R", [*lines, f"{roles[state]}:{text}"])))
            for s, way in tries:
                after[s] = min(after.get(s, way), way)
        ways = after
    return min(way for state, way in with_insertions(ways).items() if state in ("", "a"))


def expected(rows: list[tuple]) -> dict:
    found = {}
    for conv in {r[0] for r in rows if r[0] is not None}:
        own = sorted(((t, r or "", x or "") for c, t, r, x, *_ in rows if c == conv),
                     key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.sha256(r[2].encode()).hexdigest()))
        faults, seen = [], set()
        for _, role, text in own:
            body = BODY.findall(text)
            faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None)
            seen.add((role, text))
        cost, audit, lines = cheapest([r[1:] for r in own], faults)
        numbers = {t for t, _, _ in own if t is not None}
        count = Counter(faults)
        pairs = [a[1][:1] + b[1][:1] for a, b in zip(own, own[1:], strict=False)]
        found[conv] = (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, count["blank"], count["duplicate"], count["truncated"],
                       sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())
    return found


@pytest.fixture(scope="module")
def rows():
    """Made-up chat turns with every fault, null fields, repeated numbers, roles of other kinds, and one longer conversation."""
    rng = random.Random(7)
    texts = ["yes.", "no!", "cut off", " ", "", "really? \n", None, "*", "why?", "a.", "b.", "c.", "d."]
    rows = []
    for conv in range(300):
        size = 90 if conv == 7 else rng.randint(1, 9)
        for turn in range(size):
            role = rng.choice(["user", "assistant"][turn % 2:][:1] * 6 + ["system", "user", "assistant", "tool", None, ""])
            rows.append((conv, None if rng.random() < 0.05 else turn + (turn > 3), role, rng.choice(texts) if rng.random() < 0.6 else f"{rng.random()}.", "x"))
    return [*rows, *rows[:5], (None, 1, "user", "x.", "x")]


@pytest.mark.parametrize("piece", [8192, 4])
def test_repairs_equal_a_plain_search(spark, rows, piece):
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, first string")
    assert {r.conv_id: tuple(r)[1:] for r in repaired(turns, piece=piece).collect()} == expected(rows)


def test_conversations_without_turns_are_reported(spark):
    none = spark.createDataFrame([], "conv_id string, turn int, role string, text string")
    asked = spark.createDataFrame([("a",), ("a",), (None,)], "conv_id string")
    assert repaired(none).count() == 0
    assert [tuple(r) for r in repaired(none, asked).collect()] == [("a", 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())]
