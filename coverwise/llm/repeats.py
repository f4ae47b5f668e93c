"""Seeds for finding long repeats: the windows of a sequence grouped by winnowed anchors.

A window is a stretch of ``window`` consecutive symbols (words or bytes).  Its
anchor is the gram inside it with the least hash, so equal windows have equal
anchors wherever they stand.  Neighbouring windows mostly share an anchor; such
a run is described by one hash of the whole stretch that it covers, its block.
One row per run therefore stands for many windows: if the block occurs
elsewhere, so does each of its windows, and if even the anchor does not, none does.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverwise.llm.arrays import SpanHash, mix, owners
from coverwise.llm.steps import joined_by_frequency, saved

#: Positions fill the lower bits of a hash; no text of Spark has more bytes.
_PLACE = np.uint64((1 << 31) - 1)


@dataclass
class Runs:
    """Runs of windows with one anchor: first window, number of windows, hashes, place of the anchor, and the range of runs of each text."""

    start: np.ndarray
    size: np.ndarray
    anchor: np.ndarray
    block: np.ndarray
    seed: np.ndarray
    bounds: np.ndarray


def window_starts(bounds: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all windows that lie within one text, and the range of windows of each text."""
    counts = np.maximum(np.diff(bounds) - window + 1, 0)
    ranges = np.concatenate([[0], np.cumsum(counts)])
    return np.arange(ranges[-1]) + np.repeat(bounds[:-1] - ranges[:-1], counts), ranges


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while size * 2 <= width:
        x = np.minimum(x[:-size], x[size:])
        size *= 2
    return np.minimum(x[:len(x) - width + size], x[width - size:]) if size < width else x


def runs_of(spans: SpanHash, bounds: np.ndarray, window: int, gram: int) -> Runs:
    starts, ranges = window_starts(bounds, window)
    if not len(starts):
        none = np.zeros(0, np.int64)
        return Runs(none, none, none.view(np.uint64), none.view(np.uint64), none, np.zeros(len(bounds), np.int64))
    grams = spans.of_length(gram)
    ordered = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
    best = (sliding_min(ordered, window - gram + 1)[starts] & _PLACE).astype(np.int64)
    begins = np.flatnonzero((np.diff(best, prepend=-1) != 0) | (np.diff(starts, prepend=-2) != 1))
    size = np.diff(begins, append=len(starts))
    start = starts[begins]
    return Runs(start, size, grams[best[begins]], spans.of(start, start + size - 1 + window), best[begins], np.searchsorted(begins, ranges))


def listed(hashes: np.ndarray, bounds: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Whether each hash is in its own row's list (null: empty)."""
    lists = lists.fill_null([]) if lists.null_count else lists
    wanted = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    if not len(wanted):
        return np.zeros(len(hashes), bool)
    of = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
    row = lambda i: mix(i.astype(np.uint64) + np.uint64(1))
    return np.isin(hashes + row(owners(bounds)), wanted + row(of))


def placed(runs: Runs, parts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For all entries ``block, first, last`` of the rows' lists (null: empty): where the block starts, and both numbers."""
    parts = parts.fill_null([]) if parts.null_count else parts
    block, first, last = (parts.flatten().field(i).to_numpy(zero_copy_only=False) for i in range(3))
    of = np.repeat(np.arange(len(parts)), parts.value_lengths().to_numpy(zero_copy_only=False))
    if not len(block):
        return of, first, last
    key = runs.block + mix(owners(runs.bounds).astype(np.uint64))
    by = np.argsort(key, kind="stable")
    return runs.start[by[np.searchsorted(key[by], block.view(np.uint64) + mix(of.astype(np.uint64)))]], first, last


def in_turn(begin: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers ``begin[i], begin[i] + 1, ...``, ``count[i]`` of them, for each i in turn."""
    return np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())


def repeated_inside(spans: SpanHash, runs: Runs, window: int, keep_first: bool) -> np.ndarray:
    """Starts of windows that stand more than once in the same text; with ``keep_first``, not the first of them."""
    row = owners(runs.bounds)
    order = np.lexsort((runs.anchor, row))
    same = (np.diff(runs.anchor[order]) == 0) & (np.diff(row[order]) == 0)
    twice = np.zeros(len(order), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    start, row = in_turn(runs.start[twice], runs.size[twice]), np.repeat(row[twice], runs.size[twice])
    hashes = spans.of(start, start + window)
    order = np.lexsort((start, hashes, row))
    same = (np.diff(hashes[order]) == 0) & (np.diff(row[order]) == 0)
    marked = np.zeros(len(order), bool)
    marked[order[1:][same]] = True
    if not keep_first:
        marked[order[:-1][same]] = True
    return start[marked]


def covered(begin: np.ndarray, end: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` symbols lie in one of the spans from ``begin`` up to ``end``."""
    return np.cumsum(np.bincount(begin, minlength=n + 1) - np.bincount(end, minlength=n + 1))[:n] > 0


def shared_blocks(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """From ``doc_id, anchor, block`` rows: each document's blocks that others have too, and the blocks left open.

    The first has ``doc_id, block, first_doc`` for blocks of several documents.
    The second has ``doc_id, block, anchor, n_blocks`` for one document of each
    block whose anchor stands in several blocks, ``n_blocks``, so that parts may be shared.
    """
    runs = saved(runs, "runs")
    seen = saved(runs.groupBy("block").agg(
        F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"), F.min("anchor").alias("anchor"),
        F.count("*").alias("n")), "blocks")
    several = seen.where("first_doc < last_doc").select("block", "first_doc", "n")
    shared = joined_by_frequency(runs.select("doc_id", "block"), several, "block")
    anchors = saved(seen.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").withColumn("n_blocks", F.col("n")), "anchors")
    return shared, joined_by_frequency(seen.select(F.col("first_doc").alias("doc_id"), "block", "anchor"), anchors, "anchor")


def gathered(rows: DataFrame, column: str, name: str) -> DataFrame:
    """One list per document, no longer than the document itself."""
    return rows.groupBy("doc_id").agg(F.collect_set(column).alias(name))


def in_rows(batch: pa.RecordBatch, name: str, rows: slice) -> pa.Array:
    return batch.column(name).slice(rows.start, rows.stop - rows.start)


def batches_of(columns: dict[str, pa.Array | np.ndarray]) -> Iterator[pa.RecordBatch]:
    yield pa.RecordBatch.from_arrays(
        [x if isinstance(x, pa.Array) else pa.array(x.view(np.int64) if x.dtype == np.uint64 else x) for x in columns.values()],
        list(columns))
