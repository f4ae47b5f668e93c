"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables.

Learned rotations turn each vector into balanced binary codes, so vectors that
point alike agree in most bits.  A code is cut into substrings, and each is the key of one
hash table.  Vectors that meet in some table are compared by their cosine, in double precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverwise.llm.repeats import batches_of
from coverwise.llm.steps import components, saved


def learn_rotations(sample: np.ndarray, bits: int, cosine: float, recall: float, least: int = 3, steps: int = 30, seed: int = 5) -> np.ndarray:
    """Rotations under which the signs of the vectors' coordinates quantise them best (rotations, dims, dims).

    There are at least ``least``, and so many that a share ``recall`` of vectors meets a partner at ``cosine`` in some
    table with keys of ``bits``: the longer the keys, the more.  Later ones are fitted in fewer steps, so that they do not all end alike.
    """
    rng = np.random.default_rng(seed)
    dims = sample.shape[1]
    _, axes = np.linalg.eigh(sample.T @ sample)
    tried = sample[rng.integers(len(sample), size=4000)]
    away = rng.standard_normal(tried.shape)
    away -= (away * tried).sum(axis=1, keepdims=True) * tried
    away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-6)
    partners = cosine * tried + np.sqrt(max(0.0, 1 - cosine ** 2)) * away
    learned, same = [], np.zeros((len(tried), 0), bool)
    missed = np.ones(len(tried), bool)
    while len(learned) < least or missed.mean() > 1 - recall:
        rotation, _ = np.linalg.qr(rng.standard_normal((dims, dims)))
        rotation = axes @ rotation
        for _ in range(steps - max(0, len(learned) - least)):
            signs = np.where(sample @ rotation >= 0, 1.0, -1.0)
            left, _, right = np.linalg.svd(sample.T @ signs)
            rotation = left @ right
        learned.append(rotation)
        same = np.concatenate([same, (tried @ rotation >= 0) == (partners @ rotation >= 0)], axis=1)
        tables = same.shape[1] // bits
        missed &= ~same[:, :tables * bits].reshape(len(same), tables, bits).all(axis=2).any(axis=1)
        same = same[:, tables * bits:]
    return np.array(learned)


def unit_vectors(column: pa.Array, dims: int) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def substrings(vectors: np.ndarray, rotations: np.ndarray, bits: int) -> np.ndarray:
    """The key of each vector in each table: ``bits`` consecutive code bits."""
    codes = np.concatenate([vectors @ r >= 0 for r in rotations], axis=1)
    tables = codes.shape[1] // bits
    return codes[:, :tables * bits].reshape(len(codes), tables, bits) @ (1 << np.arange(bits))


def _place(batches: Iterator[pa.RecordBatch], rotations: Broadcast, bits: int) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for first in range(0, whole.num_rows, 512):
            batch = whole.slice(first, 512)
            keys = substrings(unit_vectors(batch.column("embedding"), rotations.value.shape[1]), rotations.value, bits)
            n, tables = keys.shape
            row = pa.array(np.repeat(np.arange(n), tables))
            every_key = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * tables), pa.array(keys.ravel().astype(np.int32)))
            yield from batches_of({
                "place": np.tile(np.arange(tables), n), "key": keys.ravel(),
                **{name: batch.column(name).take(row) for name in ("node", "copies", "embedding")}, "keys": every_key.take(row)})


def linked_rows(near: np.ndarray) -> np.ndarray:
    """The least row connected with each row of a symmetric boolean matrix."""
    label = np.arange(len(near))
    while True:
        least = np.minimum(label, np.array([label[row].min(initial=len(near)) for row in near]))
        least = least[least]
        if (least == label).all():
            return label
        label = least


def _compare(dims: int, cosine: float) -> Callable[[tuple, pa.Table], pa.Table]:
    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("node")
        column = lambda name: table.column(name).combine_chunks()
        vectors, node, part = unit_vectors(column("embedding"), dims), column("node").to_numpy(), column("part").to_numpy()
        keys = column("keys").flatten().to_numpy().reshape(len(node), -1)
        copies, place = column("copies").to_numpy(), column("place")[0].as_py()
        near = np.zeros((len(node), len(node)), bool)
        links = np.zeros(len(node), np.int64)
        across = key[2].as_py() != key[3].as_py()  # one of two parts can be empty
        for a in range(0, len(node), 256):
            rows = slice(a, a + 256)
            found = vectors[rows] @ vectors.T >= cosine
            if across:
                found &= part[rows, None] != part[None, :]
            found[np.arange(found.shape[0]), np.arange(a, a + found.shape[0])] = False
            near[rows] = found
            for earlier in range(place):  # a pair counts in the first table where it meets
                if not found.any():
                    break
                found &= keys[rows, None, earlier] != keys[None, :, earlier]
            links[rows] = found @ copies
        root = node[linked_rows(near)] if near.any() else node
        told = (links > 0) | (root != node)
        return pa.table({"node": node[told], "links": links[told], "root": root[told]})
    return compare


def near_vectors(embeddings: DataFrame, cosine: float = 0.9, rotations: int = 3, bucket: int = 256,
                 block: int = 2048, sample: int = 20_000, recall: float = 0.95) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``embeddings`` (columns ``vec_id, embedding``).

    Links join vectors whose cosine is at least ``cosine``; every link given is real.  There are at least
    ``rotations`` rotations, and enough for an expected share ``recall`` of the links at ``cosine`` itself; closer vectors are missed less.
    Rotations are learned on at most ``sample`` vectors; all are indexed.  Keys get a bit longer whenever the
    number of vectors doubles, so that a table's buckets hold about ``bucket`` vectors; larger ones are compared in blocks of ``block``.
    Vectors are compared with those of the same length; each length has tables of its own.  A null or zero vector and one
    with null or non-finite components link with nothing.  Repeated
    rows link like other equal vectors and each gives a result.  Rows without a vec_id are left out; other columns are ignored.
    """
    rows = embeddings.where("vec_id IS NOT NULL").select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    sound = F.expr("size(embedding) > 0 AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity')) "
                   "AND exists(embedding, x -> x <> 0)")
    distinct = rows.where(sound).groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    distinct = saved(distinct, "vectors")
    lengths = distinct.groupBy(F.size("embedding").alias("dims")).count().orderBy("dims").collect()
    if not lengths:
        return rows.selectExpr("vec_id", "0L AS n_links", "vec_id AS component_id", "true AS kept")
    met = None
    for dims, n in lengths:
        found = _links(distinct.where(F.size("embedding") == dims), dims, n, cosine, rotations, bucket, block, sample, recall)
        met = found if met is None else met.union(found)

    links = met.groupBy("node").agg(F.sum("links").alias("links"))
    roots = components(met.selectExpr("node AS a", "root AS b"))
    nodes = distinct.join(links, "node", "left").join(roots, "node", "left").select(
        "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "node").alias("root"))
    return rows.join(nodes, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("root", "vec_id").alias("component_id"),
        F.expr("vec_id = coalesce(root, vec_id)").alias("kept"))


def _links(distinct: DataFrame, dims: int, n: int, cosine: float, rotations: int, bucket: int, block: int, sample: int, recall: float) -> DataFrame:
    """``node, links, root`` of the ``n`` different vectors of one length that meet a similar one in some table."""
    picked = distinct.select("node").orderBy(F.xxhash64("node")).limit(sample)
    learned_on = distinct.join(F.broadcast(picked), "node").select("node", "embedding").toArrow().sort_by("node")
    bits = min(max(1, round(np.log2(max(2, n / bucket)))), 30, rotations * dims)
    turned = learn_rotations(unit_vectors(learned_on.column("embedding").combine_chunks(), dims), bits, cosine, recall, rotations)

    placed = distinct.mapInArrow(
        partial(_place, rotations=distinct.sparkSession.sparkContext.broadcast(turned), bits=bits),
        "place long, key long, node long, copies long, embedding array<double>, keys array<int>")
    sizes = placed.groupBy("place", "key").agg(F.floor(F.count("*") / block).alias("more"))
    parted = placed.join(sizes, ["place", "key"]).withColumn("part", F.expr("pmod(xxhash64(node), more + 1)"))
    parted = parted.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), "more")))
    groups = parted.groupBy("place", "key", F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two"))
    return saved(groups.applyInArrow(_compare(dims, cosine), "node long, links long, root long"), "vector-links")


def embeddings_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return near_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
