"""Removal of passages that repeat across or within documents.

Documents are joined on winnowed anchors, the seeds.  Equal stretches of text around
an anchor are told by one hash and stand for each other from then on.  Different
stretches around one anchor are matched in pairs: the match grows from the anchor to the left and to the right as far
as the words agree, and is a repeat if it is long enough.  An anchor with
very many different stretches, such as a common phrase, would make too many pairs; there
each window is hashed and grouped, which finds the same repeats.  The earliest document keeps its copy.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverwise.llm.arrays import SpanHash, owners, signed, text_slices, words_of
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
    window_starts,
)
from coverwise.llm.steps import joined_by_frequency, saved


def _seeds(batches: Iterator[pa.RecordBatch], window: int, gram: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text in text_slices(batch.column("text")):
            words = words_of(text)
            runs = runs_of(SpanHash(words.hashes), words.bounds, window, gram)
            ids = in_rows(batch, "doc_id", text.rows).to_numpy()
            yield from batches_of({"doc_id": ids[owners(runs.bounds)], "anchor": runs.anchor, "block": runs.block})


def _stretches(batches: Iterator[pa.RecordBatch], window: int, gram: int) -> Iterator[pa.RecordBatch]:
    """The words around the anchor of each block listed in ``seed_blocks``, as hashes, and how many come before the anchor."""
    for batch in batches:
        for text in text_slices(batch.column("text")):
            words = words_of(text)
            runs = runs_of(SpanHash(words.hashes), words.bounds, window, gram)
            wanted = np.flatnonzero(listed(runs.block, runs.bounds, in_rows(batch, "seed_blocks", text.rows)))
            wanted = wanted[np.unique(runs.block[wanted], return_index=True)[1]]  # all rows with a block have the same words there
            start, length = runs.start[wanted], runs.size[wanted] + window - 1
            offsets = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
            ids = in_rows(batch, "doc_id", text.rows).to_numpy()
            yield from batches_of({
                "doc_id": ids[owners(runs.bounds)[wanted]], "anchor": runs.anchor[wanted], "block": runs.block[wanted],
                "before": runs.seed[wanted] - start,
                "words": pa.ListArray.from_arrays(pa.array(offsets), signed(words.hashes[in_turn(start, length)]))})


def agreeing(spans: SpanHash, a: np.ndarray, b: np.ndarray, limit: np.ndarray, backwards: bool = False) -> np.ndarray:
    """How many words agree from ``a`` and ``b`` on, or before them if ``backwards``; at most ``limit``."""
    low = np.zeros(len(a), np.int64)
    step = 1 << int(limit.max(initial=0)).bit_length()
    while step := step // 2:
        more = np.minimum(low + step, limit)
        same = spans.of(a - more, a) == spans.of(b - more, b) if backwards else spans.of(a, a + more) == spans.of(b, b + more)
        low = np.where(same, more, low)
    return low


def extended(table: pa.Table, window: int, gram: int) -> pa.Table:
    """Repeats of at least ``window`` words between stretches with one anchor, as first and last word in the later document's block."""
    table = table.take(np.unique(table.column("block").to_numpy(), return_index=True)[1])
    table = table.sort_by([("anchor", "ascending"), ("doc_id", "ascending")]).combine_chunks()
    doc, anchor, block, before = (table.column(name).to_numpy() for name in ("doc_id", "anchor", "block", "before"))
    words = table.column("words").combine_chunks()
    length = words.value_lengths().to_numpy().astype(np.int64)
    spans = SpanHash(words.flatten().to_numpy().view(np.uint64))
    seed = np.cumsum(length) - length + before
    after = length - before - gram

    begins = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    begins = np.repeat(begins, np.diff(begins, append=len(anchor)))
    count = np.arange(len(anchor)) - begins
    earlier, later = in_turn(begins, count), np.repeat(np.arange(len(anchor)), count)
    across = doc[earlier] < doc[later]
    earlier, later = earlier[across], later[across]
    left = agreeing(spans, seed[earlier], seed[later], np.minimum(before[earlier], before[later]), backwards=True)
    right = agreeing(spans, seed[earlier] + gram, seed[later] + gram, np.minimum(after[earlier], after[later]))
    long = left + gram + right >= window
    later, left, right = later[long], left[long], right[long]
    return pa.table({"doc_id": doc[later], "block": block[later], "first": before[later] - left, "last": before[later] + gram + right - 1})


def _open_windows(batches: Iterator[pa.RecordBatch], window: int, gram: int) -> Iterator[pa.RecordBatch]:
    """Each window of the blocks listed in ``open_blocks``."""
    for batch in batches:
        for text in text_slices(batch.column("text")):
            words = words_of(text)
            spans = SpanHash(words.hashes)
            runs = runs_of(spans, words.bounds, window, gram)
            wanted = listed(runs.block, runs.bounds, in_rows(batch, "open_blocks", text.rows))
            size = runs.size[wanted]
            start = in_turn(runs.start[wanted], size)
            ids = in_rows(batch, "doc_id", text.rows).to_numpy()
            yield from batches_of({"doc_id": np.repeat(ids[owners(runs.bounds)[wanted]], size),
                                   "seen_window": spans.of(start, start + window)})


def _remove(batches: Iterator[pa.RecordBatch], window: int, gram: int, with_text: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text in text_slices(batch.column("text")):
            words = words_of(text)
            spans = SpanHash(words.hashes)
            starts, ranges = window_starts(words.bounds, window)
            hashes = spans.of(starts, starts + window)
            runs = runs_of(spans, words.bounds, window, gram)
            shared = listed(runs.block, runs.bounds, in_rows(batch, "blocks", text.rows))
            single = np.concatenate([repeated_inside(spans, runs, window, keep_first=True),
                                     starts[listed(hashes, ranges, in_rows(batch, "windows", text.rows))]])
            base, first, last = placed(runs, in_rows(batch, "parts", text.rows))
            begin = np.concatenate([runs.start[shared], single, base + first])
            end = np.concatenate([(runs.start + runs.size - 1)[shared] + window, single + window, base + last + 1])
            removed = covered(begin, end, len(words.start))

            kept = np.flatnonzero(~removed)
            of = owners(words.bounds)[kept]
            followed = words.end[kept[:-1][of[1:] == of[:-1]]]
            change = np.zeros(len(text.data) + 1, np.int8)
            change[words.start[kept]] += 1
            change[words.end[kept]] -= 1
            stays = np.cumsum(change[:-1], dtype=np.int8) > 0
            stays[followed] = True
            out = text.data.copy()
            out[followed] = 0x20
            ends = np.concatenate([[0], np.cumsum(stays)])[text.bounds]
            out = out[stays]
            texts = [out[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]
            n_removed = np.concatenate([[0], np.cumsum(removed)])[words.bounds]
            yield from batches_of({
                "doc_id": in_rows(batch, "doc_id", text.rows), "n_words": np.diff(words.bounds), "n_removed": np.diff(n_removed),
                "kept_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in texts]),
                **({"text": pa.array(texts, pa.binary()).cast(pa.string())} if with_text else {})})


def without_repeated_passages(docs: DataFrame, window: int = 20, gram: int = 6, partners: int = 32, group: int = 16384,
                              with_text: bool = True) -> DataFrame:
    """``docs`` (columns ``doc_id, text``) without words that lie in a repeated window of ``window`` words.

    A window counts as repeated if its words also stand in a document with a
    smaller doc_id, or earlier in the same document.  Returns ``doc_id, n_words,
    n_removed, kept_sha256`` and, with ``with_text``, the kept words joined by
    single blanks as ``text``.  Null, empty and short texts lose nothing.  Rows without a doc_id are
    left out; rows that share a doc_id are not compared with each other, and each
    gives a result.  Other columns are ignored.

    Matches are extended around anchors that stand in at most ``partners`` different stretches of text, about ``group``
    stretches at a time; windows around other anchors are grouped by hash.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")
    size = {"window": window, "gram": gram}
    runs = docs.mapInArrow(partial(_seeds, **size), "doc_id long, anchor long, block long")
    shared, opened = shared_blocks(runs)
    blocks = saved(gathered(shared.where("doc_id > first_doc"), "block", "blocks"), "passage-blocks")
    few = F.col("n_blocks") <= partners
    opened = saved(opened.groupBy("doc_id").agg(F.collect_set(F.when(few, F.col("block"))).alias("seed_blocks"),
                                                F.collect_set(F.when(~few, F.col("block"))).alias("open_blocks")), "open-blocks")

    groups = (opened.agg(F.sum(F.size("seed_blocks"))).first()[0] or 0) // group + 1
    stretches = docs.join(opened.where("size(seed_blocks) > 0"), "doc_id").mapInArrow(
        partial(_stretches, **size), "doc_id long, anchor long, block long, before long, words array<long>")

    def extend(table: pa.Table) -> pa.Table:
        return extended(table, window, gram)

    parts = stretches.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(groups))).applyInArrow(extend, "doc_id long, block long, first long, last long")
    parts = gathered(parts, F.struct("block", "first", "last"), "parts")

    windows = docs.join(opened.where("size(open_blocks) > 0"), "doc_id").mapInArrow(partial(_open_windows, **size), "doc_id long, seen_window long")
    windows = saved(windows, "windows")
    first = saved(windows.groupBy("seen_window").agg(
        F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"), F.count("*").alias("n")).where("first_doc < last_doc"), "first-windows")
    later = joined_by_frequency(windows, first, "seen_window").where("doc_id > first_doc")
    decided = docs.join(blocks, "doc_id", "left").join(parts, "doc_id", "left").join(gathered(later, "seen_window", "windows"), "doc_id", "left")
    columns = "doc_id long, n_words long, n_removed long, kept_sha256 string" + ", text string" * with_text
    return decided.mapInArrow(partial(_remove, **size, with_text=with_text), columns)


def documents_without_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What remains of each document once passages of 20 words that stand elsewhere before are removed."""
    return without_repeated_passages(spark.read.parquet(f"{tables}/documents.parquet"), with_text=False)
