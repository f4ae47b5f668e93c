"""Removal of long byte strings that occur more than once, with suffix sorting.

Sorting every suffix of a large corpus moves far more data than the corpus
itself.  Here only places that can repeat are sorted: windows are grouped by
winnowed anchors (see ``repeats``), whole blocks that recur are settled by their
hashes, and the suffixes that start in the remaining blocks around a recurring
anchor are put in order.  The sort is deep-shallow: suffixes are ordered by their first
bytes with multikey sorting, and what still ties is ordered with blind tries, which
look only at the bytes where suffixes part.  Neighbours that agree over the whole length are repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverwise.llm.arrays import BYTE_VALUES, SpanHash, owners, text_slices
from coverwise.llm.repeats import (
    batches_of,
    covered,
    gathered,
    in_rows,
    in_turn,
    listed,
    placed,
    repeated_inside,
    runs_of,
    shared_blocks,
)
from coverwise.llm.steps import joined_by_frequency, saved

SHALLOW_BYTES = 24


def leading_bytes(data: np.ndarray) -> np.ndarray:
    """For each position, its next eight bytes as one big-endian number (zeros past the end)."""
    words = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    for size in (1, 2, 4):
        words = (words[:-size] << np.uint64(8 * size)) | words[size:]
    return words


def common_length(spans: SpanHash, a: np.ndarray, b: np.ndarray, limit: int) -> np.ndarray:
    """Bytes that the strings at ``a`` and ``b`` share at their start, up to ``limit``."""
    low = np.zeros(len(a), np.int64)
    step = 1 << (limit.bit_length() - 1)
    while step:
        longer = np.minimum(low + step, limit)
        low = np.where(spans.of(a, a + longer) == spans.of(b, b + longer), longer, low)
        step //= 2
    return low


def sort_suffixes(data: np.ndarray, starts: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Order the strings of ``limit`` bytes at ``starts``; also tells which equal the one before them."""
    words = leading_bytes(data)
    depths = range(0, min(SHALLOW_BYTES, limit - 7), 8)
    keys = [words[starts + depth] for depth in depths]
    order = np.lexsort(keys[::-1]) if keys else np.arange(len(starts))
    new = np.zeros(len(starts), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= np.diff(key[order]) != 0

    spans = SpanHash(BYTE_VALUES[data])
    same = np.zeros(len(starts), bool)
    group = np.cumsum(new) - 1
    place = np.arange(len(starts))
    while True:
        tied = np.bincount(group)[group] > 1 if len(group) else np.zeros(0, bool)
        place, group = place[tied], group[tied]
        if not len(place):
            return order, same
        at = starts[order[place]]
        first = np.flatnonzero(np.diff(group, prepend=-1))
        pivot = np.repeat(at[first], np.diff(first, append=len(group)))
        shared = common_length(spans, pivot, at, limit)
        equal = shared == limit
        branch = np.where(equal, 0, data[at + np.minimum(shared, limit - 1)])
        above = branch > np.where(equal, 0, data[pivot + np.minimum(shared, limit - 1)])
        side = np.where(above, 2 * limit - shared, shared)
        by = np.lexsort((branch, side, group))
        order[place] = order[place][by]
        parts = np.diff(group[by], prepend=-1) | np.diff(side[by], prepend=-1) | np.diff(branch[by].astype(np.int64), prepend=-1)
        same[place] = equal[by] & (parts == 0)
        group = np.cumsum(parts != 0) - 1
        place, group = place[~equal[by]], group[~equal[by]]


def _seeds(batches: Iterator[pa.RecordBatch], window: int, gram: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text in text_slices(batch.column("text")):
            runs = runs_of(SpanHash(BYTE_VALUES[text.data]), text.bounds, window, gram)
            ids = in_rows(batch, "doc_id", text.rows).to_numpy()
            yield from batches_of({"doc_id": ids[owners(runs.bounds)], "anchor": runs.anchor, "block": runs.block})


def _segments(batches: Iterator[pa.RecordBatch], window: int, gram: int) -> Iterator[pa.RecordBatch]:
    """The bytes of each block listed in ``open_blocks``, with its entries in ``sorted_with`` and ``spread``."""
    for batch in batches:
        for text in text_slices(batch.column("text")):
            runs = runs_of(SpanHash(BYTE_VALUES[text.data]), text.bounds, window, gram)
            wanted = listed(runs.block, runs.bounds, in_rows(batch, "open_blocks", text.rows))
            start, length = runs.start[wanted], runs.size[wanted] + window - 1
            content = text.data[in_turn(start, length)]
            offsets = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
            ids = in_rows(batch, "doc_id", text.rows).to_numpy()
            blocks, sorted_with, spread = (in_rows(batch, name, text.rows).flatten().to_numpy(zero_copy_only=False)
                                           for name in ("open_blocks", "sorted_with", "spread"))
            by = np.argsort(blocks.view(np.uint64))
            entry = by[np.searchsorted(blocks.view(np.uint64)[by], runs.block[wanted])]
            yield from batches_of({
                "sorted_with": sorted_with[entry], "spread": spread[entry],
                "doc_id": ids[owners(runs.bounds)[wanted]], "block": runs.block[wanted],
                "content": pa.Array.from_buffers(pa.binary(), len(length), [None, pa.py_buffer(offsets), pa.py_buffer(content)])})


def _repeated_parts(table: pa.Table, window: int) -> pa.Table:
    """Runs of windows of each segment that occur again in this group of segments.

    If the anchor's segments are spread over several groups, also one row for each
    different window, with its hash, so that groups can be compared.
    """
    table = table.combine_chunks()
    content = table.column("content").combine_chunks()
    text = next(text_slices(content, limit=1 << 62))
    sizes = np.diff(text.bounds) - window + 1
    starts, segment = in_turn(text.bounds[:-1], sizes), np.repeat(np.arange(len(sizes)), sizes)
    order, same = sort_suffixes(text.data, starts, window)
    again = np.zeros(len(starts), bool)
    again[order[same]] = True
    again[order[:-1][same[1:]]] = True
    begins = np.flatnonzero(again & ~np.concatenate([[False], again[:-1] & (np.diff(segment) == 0)]))
    ends = np.flatnonzero(again & ~np.concatenate([again[1:] & (np.diff(segment) == 0), [False]]))
    spread = table.column("spread").to_numpy()
    single = np.sort(order[~same & spread[segment[order]]])
    at = starts[single]
    hashes = np.concatenate([np.zeros(len(begins), np.uint64), SpanHash(BYTE_VALUES[text.data]).of(at, at + window)])
    begins, ends = np.concatenate([begins, single]), np.concatenate([ends, single])
    of, base = segment[begins], text.bounds[segment[begins]]
    return pa.table({
        "doc_id": table.column("doc_id").to_numpy()[of], "block": table.column("block").to_numpy()[of],
        "first": starts[begins] - base, "last": starts[ends] - base, "compare": hashes.view(np.int64)})


def _remove(batches: Iterator[pa.RecordBatch], window: int, gram: int, with_text: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text in text_slices(batch.column("text")):
            spans = SpanHash(BYTE_VALUES[text.data])
            runs = runs_of(spans, text.bounds, window, gram)
            shared = listed(runs.block, runs.bounds, in_rows(batch, "blocks", text.rows))
            inside = repeated_inside(spans, runs, window, keep_first=False)

            base, first, last = placed(runs, in_rows(batch, "parts", text.rows))
            begin = np.concatenate([runs.start[shared], inside, base + first])
            end = np.concatenate([(runs.start + runs.size - 1)[shared], inside, base + last]) + window
            removed = covered(begin, end, len(text.data))
            opens = removed.copy()
            opens[1:] &= ~removed[:-1]
            opens[text.bounds[:-1][np.diff(text.bounds) > 0]] |= removed[text.bounds[:-1][np.diff(text.bounds) > 0]]
            per_text = lambda marks: np.diff(np.concatenate([[0], np.cumsum(marks)])[text.bounds])
            kept = text.data[~removed]
            ends = np.concatenate([[0], np.cumsum(~removed)])[text.bounds]
            pieces = [kept[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield from batches_of({
                "doc_id": in_rows(batch, "doc_id", text.rows), "n_bytes": np.diff(text.bounds),
                "n_removed": per_text(removed), "n_spans": per_text(opens),
                "kept_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in pieces]),
                **({"kept": pa.array(pieces, pa.binary())} if with_text else {})})


def without_repeated_strings(docs: DataFrame, window: int = 200, gram: int = 64, group: int = 4096,
                             with_text: bool = True) -> DataFrame:
    """``docs`` (columns ``doc_id, text``) without bytes that lie in a string of ``window`` bytes occurring twice.

    Texts are taken as UTF-8; a string counts wherever else it starts, also in the same text, and all
    its copies go.  Returns ``doc_id, n_bytes, n_removed, n_spans`` (stretches removed),
    ``kept_sha256`` and, with ``with_text``, the remaining bytes as ``kept`` (binary: a cut
    may fall inside a character).  Null, empty and short texts lose nothing.  Rows without a doc_id are left out;
    rows that share a doc_id are not compared with each other, and each gives a result.  Other columns are ignored.  At most about ``group``
    segments are sorted together; more around one anchor are sorted in several groups, which are then compared by hash.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")
    size = {"window": window, "gram": gram}
    runs = docs.mapInArrow(partial(_seeds, **size), "doc_id long, anchor long, block long")
    shared, opened = shared_blocks(runs)
    blocks = saved(gathered(shared, "block", "blocks"), "string-blocks")
    opened = saved(opened, "open-blocks")

    groups = opened.count() // group + 1
    more = F.expr(f"n_blocks DIV {group}")
    entries = opened.select(
        "doc_id", "block", (more > 0).alias("spread"),
        F.when(more > 0, F.xxhash64("anchor", F.pmod(F.xxhash64("block"), more + 1)))
        .otherwise(F.pmod(F.xxhash64("anchor"), F.lit(groups))).alias("sorted_with"))
    listed_blocks = gathered(entries, F.struct("block", "sorted_with", "spread"), "entries").select(
        "doc_id", F.col("entries.block").alias("open_blocks"), "entries.sorted_with", "entries.spread")
    segments = docs.join(listed_blocks, "doc_id").mapInArrow(
        partial(_segments, **size), "sorted_with long, spread boolean, doc_id long, block long, content binary")

    def sort_group(table: pa.Table) -> pa.Table:
        return _repeated_parts(table, window)

    parts = saved(segments.groupBy("sorted_with").applyInArrow(
        sort_group, "doc_id long, block long, first long, last long, compare long"), "repeated-parts")
    between = parts.where("compare <> 0")
    several = saved(between.groupBy("compare").agg(F.count("*").alias("n")).where("n > 1"), "compared-parts")
    parts = parts.where("compare = 0").unionByName(joined_by_frequency(between, several, "compare"))
    parts = gathered(parts, F.struct("block", "first", "last"), "parts")

    decided = docs.join(blocks, "doc_id", "left").join(parts, "doc_id", "left")
    columns = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * with_text
    return decided.mapInArrow(partial(_remove, **size, with_text=with_text), columns)


def documents_without_repeated_strings(spark: SparkSession, tables: str) -> DataFrame:
    """What remains of each document once strings of 200 bytes that occur more than once are removed."""
    return without_repeated_strings(spark.read.parquet(f"{tables}/documents.parquet"), with_text=False)
