"""Exact deduplication by chunk recipes.

A text is cut where its own content says so, so equal texts are cut alike.
Every chunk gets an identifier, and each distinct chunk is moved once to verify
that no identifier names two different contents.  From then on a document is its
recipe, the ordered list of its chunk identifiers, and comparing recipes compares texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverwise.llm.arrays import BYTE_VALUES, IS_SPACE, SpanHash, TextSlice, text_slices
from coverwise.llm.repeats import batches_of, in_rows
from coverwise.llm.steps import saved

CONTEXT_BYTES = 32


def without_space(text: TextSlice) -> TextSlice:
    stays = ~IS_SPACE[text.data]
    return TextSlice(text.first, text.data[stays], np.concatenate([[0], np.cumsum(stays)])[text.bounds])


def cuts(text: TextSlice, average: int, longest: int) -> np.ndarray:
    """Chunk borders: text borders, places that the bytes before them select, and every ``longest`` bytes between those."""
    chosen = np.flatnonzero(SpanHash(BYTE_VALUES[text.data]).of_length(CONTEXT_BYTES) % np.uint64(average) == 0) + CONTEXT_BYTES
    row = np.searchsorted(text.bounds, chosen, "right") - 1
    chosen = chosen[chosen - text.bounds[row] >= CONTEXT_BYTES]
    borders = np.union1d(chosen, text.bounds)
    gaps = np.diff(borders)
    if not len(gaps) or gaps.max() <= longest:
        return borders
    pieces = -(-gaps // longest)
    inner = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    return np.append(np.repeat(borders[:-1], pieces) + inner * longest, borders[-1])


def chunked(column: pa.Array, average: int, longest: int) -> Iterator[tuple[TextSlice, TextSlice, np.ndarray, list[bytes], list[bytes]]]:
    """Per slice: the texts, the same without white space, their cuts, and each chunk's bytes and identifier."""
    for text in text_slices(column):
        plain = without_space(text)
        borders = cuts(plain, average, longest)
        whole = plain.data.tobytes()
        parts = [whole[a:b] for a, b in zip(borders[:-1].tolist(), borders[1:].tolist(), strict=True)]
        yield text, plain, borders, parts, [hashlib.blake2b(x, digest_size=16).digest() for x in parts]


def _recipes(batches: Iterator[pa.RecordBatch], average: int, longest: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text, plain, borders, _, ids in chunked(batch.column("text"), average, longest):
            whole, ends = plain.data.tobytes(), plain.bounds.tolist()
            points = np.concatenate([[0], np.cumsum((text.data & 0xC0) != 0x80)])[text.bounds]
            of_text = pa.array(np.searchsorted(borders, plain.bounds).astype(np.int32))
            yield from batches_of({
                "doc_id": in_rows(batch, "doc_id", text.rows), "n_points": np.diff(points),
                "text_sha256": pa.array([hashlib.sha256(whole[a:b]).hexdigest() for a, b in zip(ends[:-1], ends[1:], strict=True)]),
                "recipe": pa.ListArray.from_arrays(of_text, pa.array(ids, pa.binary()))})


def _contents(batches: Iterator[pa.RecordBatch], average: int, longest: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for *_, parts, ids in chunked(batch.column("text"), average, longest):
            yield from batches_of({"chunk_id": pa.array(ids, pa.binary()), "content": pa.array(parts, pa.binary())})


def exact_duplicates(docs: DataFrame, average: int = 2048, longest: int = 65536) -> DataFrame:
    """Groups of ``docs`` (columns ``doc_id, text``) whose texts are equal but for white space.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256`` for each row.  The row with the most
    code points stays, then the one with the least doc_id.  Null, empty and blank texts are equal to
    each other.  Rows without a doc_id are left out; repeated rows count and each gives a result.  Other
    columns are ignored.  Stops with an error should two chunks share a 128-bit identifier.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")
    size = {"average": average, "longest": longest}
    contents = docs.mapInArrow(partial(_contents, **size), "chunk_id binary, content binary").distinct()
    if contents.groupBy("chunk_id").count().where("count > 1").count():
        raise ValueError("different chunks share an identifier")
    recipes = saved(docs.mapInArrow(partial(_recipes, **size),
                                    "doc_id long, n_points long, text_sha256 string, recipe array<binary>"), "recipes")
    groups = recipes.groupBy("recipe").agg(
        F.count("*").alias("group_size"), F.max(F.struct("n_points", F.expr("~doc_id AS other"))).alias("best"))
    return recipes.join(groups, "recipe").select(
        "doc_id", F.expr("~best.other AS keep_id"), "group_size", F.expr("doc_id = ~best.other AS kept"), "text_sha256")


def documents_exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents with equal texts, and which of each group stays."""
    return exact_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))
