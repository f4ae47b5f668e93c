"""Exact top-k search by inner product in an impact-ordered index.

Vectors are quantised to integers, their impacts.  The index deals them into shards; a shard
keeps its non-zero impacts as postings in segments, the largest impacts first, each segment with
what it leaves open: the length of every vector's remaining part.  A search adds up scores segment by segment for a block of
queries at once.  What is left can change a score by the product of the remaining lengths at most.  Once that proves all but a few
vectors out of the running, those few are scored exactly; without such a proof all segments are processed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coverwise.llm.steps import saved

#: Impacts larger than this could make scores inexact in double precision.
LARGEST = 1 << 20
SHARD, BLOCK, TOGETHER = 8192, 1024, 256
SEGMENTS = "dims int, shard long, least int, vec_id array<long>, row array<long>, open array<double>, place array<int>, impact array<int>"


def index_shard(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """The segments of one shard; segment ``n`` has the impacts from 2**n to below 2**(n + 1) in size, and the first of them the ids."""
    dims, shard = key[0].as_py(), key[1].as_py()
    table = table.combine_chunks()
    impacts = table.column("impacts").combine_chunks().flatten().to_numpy().reshape(-1, dims).T
    size = np.frexp(np.abs(impacts).astype(np.float64))[1] - 1  # the highest bit; -1 for nought
    squares = impacts.astype(np.float64) ** 2
    rows = []
    for least in range(max(0, int(size.max())), -1, -1):
        place = np.flatnonzero(size == least)
        if len(place) or not rows:
            rows.append({
                "dims": dims, "shard": shard, "least": least, "vec_id": [] if rows else table.column("vec_id").to_pylist(),
                "row": [] if rows else table.column("row").to_pylist(), "open": np.sqrt(np.where(size < least, squares, 0).sum(axis=0)),
                "place": place.astype(np.int32), "impact": impacts.ravel()[place]})
    return pa.Table.from_pylist(rows, pa.schema([
        ("dims", pa.int32()), ("shard", pa.int64()), ("least", pa.int32()), ("vec_id", pa.list_(pa.int64())), ("row", pa.list_(pa.int64())),
        ("open", pa.list_(pa.float64())), ("place", pa.list_(pa.int32())), ("impact", pa.list_(pa.int32()))]))


def best_of_shard(queries: np.ndarray, own: np.ndarray, segments: list[tuple[np.ndarray, np.ndarray, np.ndarray]], k: int) -> tuple[np.ndarray, ...]:
    """Query, vector and score of all that can be among a query's ``k`` best of one shard, ties included.

    ``segments`` hold places (dimension times vectors, plus vector), impacts and open lengths, in descending order of impacts.  ``own``
    is each query's own vector, or -1.
    """
    n, dims = len(segments[0][2]), queries.shape[1]
    largest = max((int(np.abs(impact).max(initial=0)) for _, impact, _ in segments), default=0)
    exact = np.float32 if dims * largest * int(np.abs(queries).max(initial=0)) < 1 << 23 else np.float64
    weights = queries.astype(exact)
    lengths = np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1))
    scores = np.zeros((len(queries), n), exact)
    scores[np.flatnonzero(own >= 0), own[own >= 0]] = -np.inf
    k = min(k, n)

    def kth(x: np.ndarray) -> np.ndarray:
        return np.partition(x, n - k, axis=1)[:, n - k, None]

    for place, impact, left in segments:
        postings = np.zeros(dims * n, exact)
        postings[place] = impact
        scores += weights @ postings.reshape(dims, n)
        if not left.any():
            break
        # Half of the vectors stay possible unless the best score is twice the usual slack; then a proof is worth trying.
        if np.median(scores.max(axis=1) - 2 * lengths * np.median(left)) <= 0:
            continue
        slack = (lengths[:, None] * left * (1 + 1e-5) + 1).astype(exact)
        possible = scores + slack >= kth(scores - slack)
        if possible.mean() < 1 / 32:
            query, vector = np.nonzero(possible & np.isfinite(scores))
            whole = np.zeros(dims * n, np.int64)
            for at, found, _ in segments:
                whole[at] = found
            return query, vector, (queries[query] * whole.reshape(dims, n).T[vector]).sum(axis=1)
    query, vector = np.nonzero((scores >= kth(scores)) & np.isfinite(scores))
    return query, vector, scores[query, vector].astype(np.int64)


def _search(k: int):
    schema = pa.schema([("query_row", pa.int64()), ("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])

    def search(key: tuple[pa.Scalar, ...], shard: pa.Table, block: pa.Table) -> pa.Table:
        if not shard.num_rows or not block.num_rows:
            return schema.empty_table()
        shard, block = shard.combine_chunks().sort_by([("least", "descending")]), block.combine_chunks()
        column = lambda name, i: shard.column(name)[i].values.to_numpy()
        segments = [tuple(column(name, i) for name in ("place", "impact", "open")) for i in range(shard.num_rows)]
        vec_id, row = column("vec_id", 0), column("row", 0)
        queries = block.column("impacts").combine_chunks().flatten().to_numpy().reshape(block.num_rows, -1).astype(np.int64)
        query_row, query_id = block.column("query_row").to_numpy(), block.column("query_id").to_numpy()
        order = np.argsort(row)
        at = order[np.minimum(np.searchsorted(row, query_row, sorter=order), len(row) - 1)]
        own = np.where(row[at] == query_row, at, -1)
        parts = []
        for a in range(0, len(queries), TOGETHER):
            query, vector, score = best_of_shard(queries[a:a + TOGETHER], own[a:a + TOGETHER], segments, k)
            by = np.lexsort((vec_id[vector], -score, query))
            query, vector, score = query[by], vector[by], score[by]
            kept = np.arange(len(query)) - np.searchsorted(query, query) < k
            query, vector, score = query[kept] + a, vector[kept], score[kept]
            parts.append(pa.table([query_row[query], query_id[query], vec_id[vector], score], schema=schema))
        return pa.concat_tables(parts)
    return search


def build_index(vectors: DataFrame, shards: int) -> DataFrame:
    """The index over ``dims, row, vec_id, impacts``, in about ``shards`` parts."""
    dealt = vectors.withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(shards)))
    return dealt.groupBy("dims", "shard").applyInArrow(index_shard, SEGMENTS)


def most_similar(embeddings: DataFrame, every: int = 20, k: int = 20, scale: int = 64, shard: int = SHARD, block: int = BLOCK) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors with the greatest inner product for each ``vec_id`` that ``every`` divides.

    Components count as ``floor(scale * x)``.  All rows but the query's own are candidates; ties go to the smaller vec_id.  Shards hold about ``shard`` vectors and
    are searched for ``block`` queries at a time.  Vectors that are null or empty, hold null or non-finite components, or ones of 2**20 / scale and more, take no part, nor do rows
    without a vec_id.  Vectors of different lengths are not compared.  Repeated rows are rows of their own.  Other columns are ignored.
    """
    sound = f"vec_id IS NOT NULL AND size(embedding) > 0 AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < {LARGEST / scale}D)"
    vectors = saved(embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(sound).select(
        F.size("embedding").alias("dims"), F.monotonically_increasing_id().alias("row"), "vec_id",
        F.expr(f"transform(embedding, x -> cast(floor(x * {scale}) AS int))").alias("impacts")), "impacts")
    asked = vectors.where(F.col("vec_id") % every == 0)
    n, queries = vectors.agg(F.count("*"), F.count_if(F.col("vec_id") % every == 0)).first()
    shards, blocks = -(-n // shard) or 1, -(-queries // block) or 1

    index = saved(build_index(vectors, shards), "impact-index")
    upto = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))
    left = index.withColumn("block", upto(blocks)).groupBy("dims", "shard", "block")
    right = asked.select("dims", F.pmod(F.xxhash64("row", F.lit(1)), F.lit(blocks)).alias("block"), F.col("row").alias("query_row"), F.col("vec_id").alias("query_id"),
                         "impacts").withColumn("shard", upto(shards)).groupBy("dims", "shard", "block")
    found = left.cogroup(right).applyInArrow(_search(k), "query_row long, query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embeddings_most_similar(spark: SparkSession, tables: str) -> DataFrame:
    """The nearest vectors of every twentieth embedding."""
    return most_similar(spark.read.parquet(f"{tables}/embeddings.parquet"))
