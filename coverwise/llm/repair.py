"""Cheapest repair of the turn structure of conversations, by divide and conquer over their turns.

A sound conversation is empty, or an optional system turn and then pairs of a
user and an assistant turn.  Read from the left it is in one of four states: at its start, after the system turn, after a user turn or
after an assistant turn.  What a stretch of turns costs from each state to each
other is a four by four table, and the tables of two neighbours give that of both.

The way back follows Hirschberg: where a stretch is halved, the costs forward from its
first state and the costs backward from its last state meet, and their cheapest sum, on a tie the one whose edits come first
in ASCII order, is where the repair crosses.  Both halves are then settled alike, down to
single turns, so memory grows with the turns and not with turns times costs.

Turns are handled in pieces of bounded length.  The same two steps link a long
conversation's pieces by their tables alone, so its turns are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverwise.llm.steps import saved
from coverwise.operators.relational import position_in_group

START, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
#: The role that a rerolled or inserted turn gets in each state, and the state after it.
NEXT = {START: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
NEVER = 1 << 40
#: A turn by its role's initial (``x``: any other), in capitals if its text is cut off; ``-`` has to go; ``.`` is the end.
KINDS = "suaxSUAX-."
BLANKS = " \t\n\x0b\f\r"
PIECE = 8192


def _edits(kind: str, state: int) -> Iterator[tuple[int, int, str]]:
    """State after, cost and edits of each way to take a turn of ``kind`` in ``state``, without insertions."""
    if kind == ".":
        if state in (START, ASSISTANT):
            yield START, 0, ""
        return
    yield state, DELETE, "D"
    if kind != "-":
        extra = TRUNCATED if kind.isupper() else 0
        initial = kind.lower()
        if initial == "s" and state == START or initial == NEXT[state][0][0]:
            yield AFTER[initial], extra, "K"
        yield NEXT[state][1], REROLE + extra, "R"


@lru_cache(maxsize=1)
def turn_tables() -> tuple[np.ndarray, np.ndarray]:
    """For each kind and pair of states: the cost with its rank (see ``joined``), and the edits."""
    values = np.full((len(KINDS), 4, 4), NEVER, np.int64)
    edits = np.full((len(KINDS), 4, 4), "", object)
    for k, first in product(range(len(KINDS)), range(4)):
        best: dict[int, tuple[int, str]] = {}
        state = first
        for inserted in range(3):  # two insertions reach every state that insertions can reach
            for last, cost, edit in _edits(KINDS[k], state):
                best[last] = min(best.get(last, (NEVER, "")), (cost + INSERT * inserted, "I" * inserted + edit))
            state = NEXT[state][1]
        for rank, last in enumerate(sorted(best, key=lambda s: best[s][1])):
            values[k, first, last] = best[last][0] * 4 + rank
            edits[k, first, last] = best[last][1]
    return values, edits


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Tables of neighbouring stretches (n, 4, 4) as one.

    An entry is four times the cost plus a rank, which orders the edits to the last states from one first state.  Edits of the same
    turns never continue each other, so the rank at the crossing decides, and only within one crossing that of the second half.
    """
    sums = left[:, :, :, None] + (right >> 2 << 2)[:, None, :, :]
    middle = sums.argmin(axis=2)
    cost = np.take_along_axis(sums, middle[:, :, None, :], 2)[:, :, 0, :] >> 2
    of_right = right[np.arange(len(right))[:, None, None], middle, np.arange(4)[None, None, :]] & 3
    order = np.take_along_axis(left & 3, middle, 2) * 4 + of_right
    order += np.where(cost >= NEVER >> 2, 16, 0)
    return np.minimum(cost * 4, NEVER) + order.argsort(axis=2, kind="stable").argsort(axis=2)


def halved(values: np.ndarray, lengths: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Tables of ever longer stretches, from single ones up to whole runs of ``lengths``.

    Each level comes with the run that a stretch lies in and whether it has no right half.
    """
    levels = [(values, lengths, np.zeros(len(values), bool))]
    while lengths.max(initial=0) > 1:
        half = (lengths + 1) // 2
        run = np.repeat(np.arange(len(half)), half)
        at = np.arange(len(run)) - np.repeat(np.cumsum(half) - half, half)
        left = (np.cumsum(lengths) - lengths)[run] + 2 * at
        alone = 2 * at + 1 == lengths[run]
        above = joined(values[left], values[np.where(alone, left, left + 1)])
        above[alone] = values[left[alone]]
        values, lengths = above, half
        levels.append((values, lengths, alone))
    return levels


def crossings(values: np.ndarray, lengths: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The states before and after each element on the best way through its run from ``first`` to ``last``."""
    levels = halved(values, lengths)
    for (_, _, alone), (below, _, _) in zip(levels[:0:-1], levels[-2::-1], strict=True):
        size = np.where(alone, 1, 2)
        left = np.cumsum(size) - size
        pairs = ~alone
        forward = below[left[pairs], first[pairs]]
        backward = below[left[pairs] + 1, :, last[pairs]] >> 2 << 2
        middle = (forward + backward).argmin(axis=1)
        first, last = np.repeat(first, size), np.repeat(last, size)
        last[left[pairs]] = middle
        first[left[pairs] + 1] = middle
    return first, last


def _kinds(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the kinds in all strings of ``column``, and how many each string has."""
    strings = [s.encode() for s in column.to_pylist()]
    number = np.zeros(256, np.int64)
    number[list(KINDS.encode())] = np.arange(len(KINDS))
    return number[np.frombuffer(b"".join(strings), np.uint8)], np.array([len(s) for s in strings], np.int64)


def _slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The batches in parts with a few pieces' worth of turns each."""
    for batch in batches:
        ends = np.cumsum([len(s) for s in batch.column(column).to_pylist()])
        cuts = [0, *(np.flatnonzero(np.diff(ends // (4 * PIECE))) + 1).tolist(), batch.num_rows]
        yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:], strict=False) if b > a)


def _table_of_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _slices(batches, "kinds"):
        kinds, lengths = _kinds(batch.column("kinds"))
        top = halved(turn_tables()[0][kinds], lengths)[-1][0]
        yield pa.RecordBatch.from_pydict({"conv_id": batch.column("conv_id"), "piece": batch.column("piece"), "costs": pa.array(top.reshape(-1, 16).tolist())})


def _cross_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            values = np.array([p["costs"] for p in batch.column("pieces")[i].as_py()], np.int64).reshape(-1, 4, 4)
            first, last = crossings(values, np.array([len(values)]), np.array([START]), np.array([START]))
            yield pa.RecordBatch.from_pydict({"of": pa.array([batch.column("conv_id")[i].as_py()] * len(values), batch.schema.field("conv_id").type),
                                              "nth": np.arange(len(values)), "first": first, "last": last})


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    values, edits = turn_tables()
    for batch in _slices(batches, "kinds"):
        kinds, lengths = _kinds(batch.column("kinds"))
        first, last = crossings(values[kinds], lengths, batch.column("first").to_numpy(), batch.column("last").to_numpy())
        told = edits[kinds, first, last]
        starts = np.cumsum(lengths) - lengths
        yield pa.RecordBatch.from_pydict({
            "conv_id": batch.column("conv_id"), "piece": batch.column("piece"), "cost": np.add.reduceat(values[kinds, first, last] >> 2, starts),
            "audit": pa.array(["".join(told[a:a + n]) for a, n in zip(starts, lengths, strict=True)])})


class _Rendering:
    """A conversation's repaired lines, hashed as its turns come by."""

    def __init__(self, conv_id: object, audit: str):
        self.conv_id, self.audit, self.at, self.state = conv_id, audit, 0, START
        self.hash, self.lines, self.illegal, self.before = hashlib.sha256(), 0, 0, ""

    def line(self, role: str, text: str, state: int) -> None:
        self.hash.update((("\n" if self.lines else "") + f"{role}:{text}").encode("utf-8", "surrogatepass"))
        self.lines, self.state = self.lines + 1, state

    def insertions(self) -> None:
        while self.audit[self.at:self.at + 1] == "I":
            self.line(NEXT[self.state][0], "", NEXT[self.state][1])
            self.at += 1

    def turn(self, role: str, text: str) -> None:
        self.illegal += bool(self.at) and self.before + role[:1] not in ("su", "ua", "au")
        self.before = role[:1]
        self.insertions()
        edit = self.audit[self.at]
        self.at += 1
        if edit == "K":
            self.line(role, text, AFTER[role[0]])
        elif edit == "R":
            self.line(NEXT[self.state][0], text, NEXT[self.state][1])

    def result(self) -> dict:
        self.insertions()
        return {"of": self.conv_id, "illegal": self.illegal, "repaired_sha256": self.hash.hexdigest()}


def _render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each conversation comes as its audit and then its turns in order; only the audit is kept while they pass."""
    now = None
    for batch in batches:
        done = []
        for conv_id, audit, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text")), strict=True):
            if audit is None:
                now.turn(role, text)
            else:
                done += [now.result()] if now else []
                now = _Rendering(conv_id, audit)
        if done:
            yield pa.RecordBatch.from_pylist(done, _rendered_schema(batch))
    if now:
        yield pa.RecordBatch.from_pylist([now.result()], _rendered_schema(batch))


def _rendered_schema(batch: pa.RecordBatch) -> pa.Schema:
    return pa.schema([("of", batch.schema.field("conv_id").type), ("illegal", pa.int64()), ("repaired_sha256", pa.string())])


def repaired(turns: DataFrame, conversations: DataFrame | None = None, piece: int = PIECE) -> DataFrame:
    """One row for each conversation of ``turns`` (``conv_id, turn, role, text``), also of those that only ``conversations`` names.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` (same role and text as an earlier turn) and ``truncated`` (no closing mark)
    count turns by their first fault; ``illegal`` counts neighbours whose roles don't follow each other.  ``audit`` has the
    edits of the cheapest repair, ``K`` keep, ``R`` rerole, ``D`` delete, ``I`` insert, and ``cost`` what they cost.
    ``repaired_sha256`` is the hash of the repaired ``role:text`` lines.

    Turns go by number, nulls first, ties by role and hash of the text; a null role or text is empty, and repeated rows are repeated turns.  Rows
    without a conv_id are left out, other columns are ignored.  A conversation's lines pass through one task, as their
    hash has to be taken in order; they are not held there.
    """
    rows = turns.where("conv_id IS NOT NULL").select(
        "conv_id", F.col("turn").cast("long").alias("turn"), *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    rows = rows.withColumn("content", F.sha2("text", 256))
    body = F.rtrim("text", F.lit(BLANKS))
    light = saved(rows.select(
        "conv_id", "turn", "role", "content", (body == "").alias("blank"), (~F.right(body, F.lit(1)).isin(".", "!", "?")).alias("cut"),
        F.monotonically_increasing_id().alias("row")), "turns")
    placed = saved(position_in_group(light, ["conv_id"], ["turn", "role", "content"], total="total", row="row"), "placed-turns")

    seen = placed.groupBy(*[F.col(c).alias(f"seen_{c}") for c in ("conv_id", "role", "content")]).agg(F.min("position").alias("seen"))
    told = placed.join(seen, (F.col("conv_id") == F.col("seen_conv_id")) & (F.col("role") == F.col("seen_role")) & (F.col("content") == F.col("seen_content")))
    fault = F.when(F.col("blank"), "blank").when(F.col("position") > F.col("seen"), "duplicate").when(F.col("cut"), "truncated")
    initial = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("x")
    told = told.withColumn("fault", fault).withColumn("kind", F.when(F.col("fault") == "truncated", F.upper(initial)).when(F.col("fault").isNull(), initial).otherwise("-"))
    count = lambda name: F.sum((F.coalesce("fault", F.lit("")) == name).cast("long")).alias(name)
    pieces = saved(told.groupBy("conv_id", F.expr(f"position div {piece}").alias("piece")).agg(
        F.max("total").alias("total"), F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("position", "kind"))), lambda r: r["kind"]), "").alias("kinds"),
        count("blank"), count("duplicate"), count("truncated")).withColumn(
        "kinds", F.expr(f"CASE WHEN piece = (total - 1) div {piece} THEN kinds || '.' ELSE kinds END")), "pieces")

    key = pieces.schema["conv_id"].dataType.simpleString()
    tables = pieces.where(f"total > {piece}").mapInArrow(_table_of_pieces, f"conv_id {key}, piece long, costs array<long>")
    linked = tables.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("piece", "costs"))).alias("pieces"))
    states = linked.mapInArrow(_cross_pieces, f"of {key}, nth long, first long, last long")
    known = pieces.join(states, (F.col("conv_id") == F.col("of")) & (F.col("piece") == F.col("nth")), "left").select(
        "conv_id", "piece", "kinds", *[F.coalesce(c, F.lit(START)).cast("long").alias(c) for c in ("first", "last")])
    settled = known.mapInArrow(_settle, f"conv_id {key}, piece long, cost long, audit string").groupBy("conv_id").agg(
        F.sum("cost").alias("cost"), F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("piece", "audit"))), lambda p: p["audit"]), "").alias("audit"))
    settled = saved(settled, "audits")

    heads = settled.select("conv_id", "audit", F.lit(None).cast("long").alias("turn"), *[F.lit(None).cast("string").alias(c) for c in ("role", "text", "content")])
    lines = heads.unionByName(rows.withColumn("audit", F.lit(None).cast("string")))
    rendered = lines.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "content").select(
        "conv_id", "audit", "role", "text").mapInArrow(_render, f"of {key}, illegal long, repaired_sha256 string")

    faults = pieces.groupBy("conv_id").agg(*[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")])
    spans = light.groupBy("conv_id", "turn").count().groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"))
    found = spans.join(faults, "conv_id").join(settled, "conv_id").join(rendered, F.col("conv_id") == F.col("of"))
    result = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    if conversations is None:
        return found.select("conv_id", *result)
    every = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").alias("asked")).distinct()
    empty = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return every.join(found, F.col("asked") == F.col("conv_id"), "left").select(
        F.col("asked").alias("conv_id"), *[F.coalesce(c, F.lit(empty.get(c, 0))).alias(c) for c in result])
