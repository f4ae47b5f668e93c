"""Near-duplicate documents: an exact join of shingle sets by Jaccard similarity.

Two documents are linked when their sets of word shingles overlap by at least a
given share.  Candidates come from PartEnum signatures.  Sets are banded by
size so that similar sets lie in the same or in neighbouring bands.  For a band,
similar sets differ in at most k shingles, so if the shingle domain is divided
into more than k parts, some part holds the same shingles in both.  Parts come
in groups of two, of which one may differ; the subsets enumerated for a group
are its single parts, and each non-empty part gives one signature.

An equal *empty* part says nothing, so a few parts are added beyond k + 1.  A
set with more empty parts than were added gives further signatures, under other
divisions of the domain, until one division fills enough parts.  A similar pair
therefore always shares a signature made of shingles.

Candidates are then compared exactly.  First every set is compared with one hub
of each signature it shares, which is linear in a group of near copies.
Only sets that this leaves in different components are compared with each other.
Where many different texts share a signature, as those with one opening do, they
meet by their rarest shingles instead, of which similar sets share one too.

Signatures are by far the most data that is shuffled.  They travel in lists, cut
to 44 bits and with 32 bits of the set's id.  What these bits fail to tell apart
gives further candidates, and sets with equal short ids are compared directly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coverwise.llm.arrays import CASELESS_VALUES, SpanHash, mix, owners, signed, text_slices, words_of
from coverwise.llm.steps import components, joined_by_frequency, saved

SKETCH_WORDS = 16
FILTER_BITS = 24
#: A signature is crowded if it gives its sets more partners than this on average; comparing fewer costs less than counting shingles.
PARTNERS = 1000
#: Signatures are dealt into so many buckets, a power of two, and listed by bucket for so many signatures at once.
BUCKETS = 1 << 12
LISTED = 1 << 21
_SKETCH = [f"s{i}" for i in range(SKETCH_WORDS)]


def size_bands(percent: int) -> np.ndarray:
    """Largest set size of each band; sets of sizes in bands further apart cannot be similar."""
    tops = [1]
    while tops[-1] < 1 << 40:
        tops.append(max(tops[-1] + 1, tops[-1] * 100 // percent))
    return np.array(tops)


def most_differences(percent: int) -> np.ndarray:
    """For sets of band i and i - 1: shingles in which a similar pair can differ at most."""
    tops = size_bands(percent)
    pairs = tops + np.concatenate([[0], tops[:-1]])
    return pairs * (100 - percent) // (100 + percent)


def shingle_sets(column: pa.Array, width: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Per slice: its rows, their distinct shingle hashes in ascending order, and the range of each row."""
    for text in text_slices(column):
        words = words_of(text, CASELESS_VALUES)
        last = words.bounds[1:][owners(words.bounds)]
        position = np.arange(len(last))
        short = np.diff(words.bounds)[owners(words.bounds)] < width
        begins = np.flatnonzero((position + width <= last) | (short & np.isin(position, words.bounds[:-1])))
        hashes = SpanHash(words.hashes).of(begins, np.minimum(begins + width, last[begins]))
        bounds = np.searchsorted(begins, words.bounds)
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            hashes[a:b].sort()
        new = np.ones(len(hashes), bool)
        new[1:] = hashes[1:] != hashes[:-1]
        new[bounds[:-1][bounds[:-1] < len(new)]] = True
        yield text.rows, hashes[new], np.concatenate([[0], np.cumsum(new)])[bounds]


def set_ids(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """An identifier of each set that does not depend on order; 0 for an empty set."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes))])
    return np.where(np.diff(bounds) > 0, mix(total[bounds[1:]] - total[bounds[:-1]]), np.uint64(0))


def parity_sketch(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Bits telling whether a row has an odd number of shingles of each kind; rows differ in no more bits than shingles."""
    bits = SKETCH_WORDS * 64
    cell = owners(bounds) * bits + (hashes >> np.uint64(64 - bits.bit_length() + 1)).astype(np.int64)
    odd = (np.bincount(cell, minlength=(len(bounds) - 1) * bits) & 1).astype(bool)
    return np.packbits(odd.reshape(-1, bits), axis=1).view(np.int64)


def long_sketch(hashes: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The same bits for sets that would fill a ``parity_sketch``, with one to two bits a shingle; empty for other sets.

    A shingle's bit is its hash modulo the number of bits, a power of two, so a sketch of twice
    the length becomes comparable when its halves are combined by exclusive or.
    """
    sizes = np.diff(bounds)
    bits = np.where(sizes > SKETCH_WORDS * 64, np.exp2(np.ceil(np.log2(np.maximum(sizes, 1)))), 0).astype(np.int64)
    begins = np.concatenate([[0], np.cumsum(bits)])
    row = owners(bounds)
    long = bits[row] > 0
    row, hashes = row[long], hashes[long]
    cell = begins[row] + (hashes & (bits[row] - 1).astype(np.uint64)).astype(np.int64)
    odd = (np.bincount(cell, minlength=begins[-1]) & 1).astype(bool)
    return pa.ListArray.from_arrays(pa.array((begins // 64).astype(np.int32)), pa.array(np.packbits(odd).view(np.int64)))


def signatures(hashes: np.ndarray, bounds: np.ndarray, percent: int, first_division: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """PartEnum signatures of each set, with the index of the set that gives each.

    Similar sets share one whatever ``first_division`` is, the number of the division to begin with.
    """
    tops, differences = size_bands(percent), most_differences(percent)
    sizes = np.diff(bounds)
    found, of = [], []
    for step in (0, 1):
        band = np.searchsorted(tops, sizes) + step
        allowed = differences[band]
        spare = np.maximum(1, allowed // 8)
        parts = allowed + 1 + spare
        rest = np.flatnonzero((sizes > 0) & (allowed > 0))
        division = first_division
        while len(rest):
            row = np.repeat(rest, sizes[rest])
            inner = np.arange(len(row)) - np.repeat(np.cumsum(sizes[rest]) - sizes[rest], sizes[rest])
            values = hashes[bounds[row] + inner]
            if division:
                values = mix(values + np.uint64(division))
                values = values[np.lexsort((values, row))]
            part = ((values >> np.uint64(32)) * parts[row].astype(np.uint64)) >> np.uint64(32)
            begins = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(part, prepend=np.uint64(0)) != 0))
            content = np.add.reduceat(mix(values ^ np.uint64(0x5BF0363B)), begins)
            place = (band[row[begins]].astype(np.uint64) << np.uint64(48)) + (np.uint64(division) << np.uint64(40)) + part[begins]
            found.append(mix(content ^ mix(place)))
            of.append(row[begins])
            filled = np.bincount(row[begins], minlength=len(sizes))
            rest = rest[(parts - filled)[rest] > spare[rest]]
            division += 1
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(found), np.concatenate(of)


def _describe(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, hashes, bounds in shingle_sets(batch.column("text"), width):
            sketch = parity_sketch(hashes, bounds)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id")[rows], pa.array(np.diff(bounds)), signed(set_ids(hashes, bounds)),
                 *[pa.array(sketch[:, i]) for i in range(SKETCH_WORDS)], long_sketch(hashes, bounds)],
                ["doc_id", "n_shingles", "set_id", *_SKETCH, "long_sketch"])


def _sign(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, hashes, bounds in shingle_sets(batch.column("text"), width):
            ids = set_ids(hashes, bounds)
            _, first = np.unique(ids, return_index=True)
            once = np.zeros(len(ids), bool)
            once[first] = True
            found, of = signatures(hashes, bounds, percent)
            keep = once[of]
            yield pa.RecordBatch.from_arrays([signed(found[keep]), signed(ids[of[keep]])], ["signature", "set_id"])


def _in_buckets(found: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
    """One row per bucket: 32 further bits of its signatures and, in the same order, the short ids of their sets."""
    shift = np.uint64(64 - BUCKETS.bit_length() + 1)
    bucket = (found >> shift).astype(np.uint16)
    order = np.argsort(bucket, kind="stable")
    counts = np.bincount(bucket, minlength=BUCKETS)
    filled = np.flatnonzero(counts)
    ends = pa.array(np.concatenate([[0], np.cumsum(counts[filled])]).astype(np.int32))
    lists = [pa.ListArray.from_arrays(ends, pa.array(values[order].astype(np.uint32).view(np.int32)))
             for values in (found >> (shift - np.uint64(32)), ids)]
    return pa.RecordBatch.from_arrays([pa.array(filled.astype(np.int32)), *lists], ["bucket", "tail", "short_id"])


def _sign_in_buckets(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    found, ids, n = [], [], 0
    for signed_sets in _sign(batches, width, percent):
        found.append(signed_sets.column("signature").to_numpy().view(np.uint64))
        ids.append(signed_sets.column("set_id").to_numpy().view(np.uint64))
        n += len(signed_sets)
        if n >= LISTED:
            yield _in_buckets(np.concatenate(found), np.concatenate(ids))
            found, ids, n = [], [], 0
    if n:
        yield _in_buckets(np.concatenate(found), np.concatenate(ids))


def _short(set_id: str) -> Column:
    """The low 32 bits of a set's id."""
    return F.expr(f"CAST(shiftright(shiftleft({set_id}, 32), 32) AS int)")


def shared_signatures(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``signature, short_id, hub`` for signatures that sets with different short ids have; ``hub`` is the least of these.

    The number of partitions is given, since Spark would choose it by the size of the lists, of which each entry becomes a row.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    listed = docs.mapInArrow(partial(_sign_in_buckets, width=width, percent=percent),
                             "bucket int, tail array<int>, short_id array<int>").repartition(partitions, "bucket")
    rows = listed.select("bucket", F.inline(F.arrays_zip("tail", "short_id")))
    together = Window.partitionBy("bucket", "tail")
    shared = rows.select("*", F.min("short_id").over(together).alias("hub"), F.max("short_id").over(together).alias("top"))
    return shared.where("hub < top").drop("top").distinct().select(
        F.expr("shiftleft(CAST(bucket AS long), 32) + tail").alias("signature"), "short_id", "hub")


def _with_equal_short_ids(sets: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of different sets, which a shared signature would not show."""
    ids = sets.select("set_id", _short("set_id").alias("short_id"))
    return ids.toDF("a", "short_id").join(ids.toDF("b", "short_id"), "short_id").where("a < b").select("a", "b")


def _named(ids: DataFrame) -> Broadcast:
    """A bitmap of fixed size with the bit of each set in column ``id`` on; it may name other sets as well."""
    place = F.col("id").bitwiseAND((1 << FILTER_BITS) - 1)
    bits = ids.groupBy(F.shiftright(place, 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, CAST(id & 63 AS int))")).alias("bits")).toPandas()
    named = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    named[bits["word"].to_numpy(np.int64)] = bits["bits"].to_numpy(np.int64).view(np.uint64)
    return ids.sparkSession.sparkContext.broadcast(named)


def _is_named(ids: np.ndarray, named: Broadcast) -> np.ndarray:
    low = (ids & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)
    return (named.value[low >> 6] >> (low & 63).astype(np.uint64)) & np.uint64(1) == 1


def _list_shingles(batches: Iterator[pa.RecordBatch], width: int, wanted: Broadcast) -> Iterator[pa.RecordBatch]:
    """The shingles of each set that ``wanted`` may name."""
    for batch in batches:
        for _, hashes, bounds in shingle_sets(batch.column("text"), width):
            ids = set_ids(hashes, bounds)
            kept = _is_named(ids, wanted)
            sizes = np.diff(bounds)
            ends = np.concatenate([[0], np.cumsum(sizes[kept])]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), signed(hashes[np.repeat(kept, sizes)]))
            yield pa.RecordBatch.from_arrays([signed(ids[kept]), lists], ["set_id", "shingles"])


def _without_distant(pairs: DataFrame, described: DataFrame, percent: int) -> DataFrame:
    """``pairs`` without those of long sets whose long sketches differ in more bits than similar sets can."""
    sketches = described.where(F.size("long_sketch") > 0).select("set_id", "n_shingles", "long_sketch").dropDuplicates(["set_id"])
    both = pairs.join(sketches.toDF("b", "m", "y"), "b", "left").join(sketches.toDF("a", "n", "x"), "a", "left")

    def folded(one: str, other: str) -> str:
        half = f"size({other})"
        return (f"IF(size({one}) = 2 * {half}, zip_with(slice({one}, 1, {half}), slice({one}, {half} + 1, {half}), "
                f"(p, q) -> p ^ q), {one})")

    differing = f"aggregate(zip_with({folded('x', 'y')}, {folded('y', 'x')}, (p, q) -> bit_count(p ^ q)), 0, (s, v) -> s + v)"
    distant = F.expr(f"CAST({differing} AS long) * {100 + percent} > {100 - percent} * (n + m)")
    return both.where(~F.coalesce(distant, F.lit(False))).select("a", "b")


def _similar(docs: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` of sets whose Jaccard similarity is at least ``percent``.

    Shingles are listed only for sets in ``pairs``.  These are picked out in the scan by a
    bitmap of fixed size; what it lets through beyond them finds no partner in the joins.
    """
    listing = partial(_list_shingles, width=width, wanted=_named(pairs.select(F.explode(F.array("a", "b")).alias("id"))))
    shingles = saved(docs.mapInArrow(listing, "set_id long, shingles array<long>").dropDuplicates(["set_id"]), "shingles")
    common = F.size(F.array_intersect("x", "y"))
    found = (
        pairs.join(shingles.toDF("a", "x"), "a").join(shingles.toDF("b", "y"), "b")
        .where(100 * common >= percent * (F.size("x") + F.size("y") - common))
    )
    return saved(found.select("a", "b"), "set-links")


def _between_groups(rows: DataFrame) -> DataFrame:
    """``set_id, signature, root`` rows of the signatures that sets of several groups have."""
    together = Window.partitionBy("signature")
    spread = rows.select("*", F.min("root").over(together).alias("low"), F.max("root").over(together).alias("high"))
    return spread.where("low < high").select("set_id", "signature", "root")


def _rarest_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """``set_id, signature, root`` rows by which similar sets of different groups meet; ``sets`` has ``set_id, shingles, root``.

    Similar sets share at least ``percent`` of the larger one's shingles.  So when all sets leave out
    their most common shingles, one less than that share, two similar ones still have one in common.
    A passage that many texts contain goes first.
    """
    together = Window.partitionBy("signature")
    rows = sets.select("set_id", "root", F.size("shingles").alias("size"), F.explode("shingles").alias("signature"))
    spread = rows.select("*", F.count("*").over(together).alias("n"), F.min("root").over(together).alias("low"),
                         F.max("root").over(together).alias("high")).where("low < high")
    common_first = Window.partitionBy("set_id").orderBy(F.desc("n"), "signature")
    kept = spread.select("set_id", "signature", "root", "size", F.row_number().over(common_first).alias("place"))
    return kept.where(f"100 * place >= {percent} * size").select("set_id", "signature", "root")


def without_crowds(docs: DataFrame, rows: DataFrame, width: int, percent: int) -> DataFrame:
    """``rows`` (``set_id, signature, root``) with crowded signatures replaced by rare shingles of their sets.

    Texts that only have a passage in common seldom share those, so no link is lost and few of the
    other pairs are left.  Each set is listed once, however many crowded signatures it has.
    """
    groups = rows.groupBy("signature", "root").agg(F.count("*").alias("n"))
    sizes = groups.groupBy("signature").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("inside"))
    crowded = saved(sizes.where(f"n * n - inside > {PARTNERS} * n").select("signature", "n"), "crowded-signatures")
    if crowded.isEmpty():
        return rows
    crowd = saved(joined_by_frequency(rows, crowded, "signature").select("set_id", "root").distinct(), "crowds")
    listing = partial(_list_shingles, width=width, wanted=_named(crowd.select(F.col("set_id").alias("id"))))
    listed = docs.mapInArrow(listing, "set_id long, shingles array<long>").dropDuplicates(["set_id"])
    rarest = saved(_rarest_shingles(listed.join(crowd, "set_id"), percent), "rare-shingles")
    return rows.join(crowded, "signature", "left_anti").unionByName(rarest)


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs`` (columns ``doc_id, text``).

    Words are compared without regard to the case of A-Z.  A text of fewer than
    ``width`` words has its whole sequence as its one shingle; a null, empty or
    blank text has none and stands alone.  Documents with the same shingles are
    linked.  ``component_id`` is the least doc_id reachable over links.  Rows
    without a doc_id are left out; repeated rows give repeated results.
    Other columns are ignored.  Sets and shingles are told apart by 64-bit hashes.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")
    columns = ", ".join(f"{c} long" for c in _SKETCH)
    described = saved(docs.mapInArrow(partial(_describe, width=width),
                                      f"doc_id long, n_shingles long, set_id long, {columns}, long_sketch array<long>"),
                      "shingle-sets")
    sets = described.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), *[F.first(c).alias(c) for c in ("n_shingles", *_SKETCH)])

    members = saved(shared_signatures(docs, width, percent), "signatures")

    sizes = sets.drop("doc_id")
    left = sizes.toDF("a", *[f"a_{c}" for c in sizes.columns[1:]])
    right = sizes.toDF("b", *[f"b_{c}" for c in sizes.columns[1:]])
    differing = " + ".join(f"bit_count(a_{c} ^ b_{c})" for c in _SKETCH)
    possible = F.expr(
        f"100 * least(a_n_shingles, b_n_shingles) >= {percent} * greatest(a_n_shingles, b_n_shingles) "
        f"AND ({differing}) * {100 + percent} <= {100 - percent} * (a_n_shingles + b_n_shingles)")

    with_hubs = members.where("short_id <> hub").select("hub", "short_id").distinct()
    near_hubs = (
        with_hubs.join(left.withColumn("hub", _short("a")), "hub").join(right.withColumn("short_id", _short("b")), "short_id")
        .where(possible).select("a", "b")
    )
    candidates = saved(_without_distant(near_hubs.union(_with_equal_short_ids(sets)), described, percent), "set-pairs")
    links = _similar(docs, candidates, width, percent)
    groups = components(links)

    rooted = (
        sets.select("set_id", _short("set_id").alias("short_id")).join(groups.toDF("set_id", "root"), "set_id", "left")
        .withColumn("root", F.coalesce("root", "set_id"))
    )
    labelled = members.select("signature", "short_id").join(rooted, "short_id").drop("short_id")
    spread = saved(_between_groups(labelled), "spread-signatures")
    open_sets = saved(without_crowds(docs, spread, width, percent).join(sizes, "set_id"), "open-sets")
    one = open_sets.toDF("a", "signature", "a_root", *left.columns[1:])
    two = open_sets.toDF("b", "signature", "b_root", *right.columns[1:])
    across = one.join(two, (one.signature == two.signature) & F.expr("a < b AND a_root <> b_root") & possible)
    across = saved(_without_distant(across.select("a", "b").distinct(), described, percent), "set-pairs")
    if not across.isEmpty():
        groups = components(links.union(_similar(docs, across, width, percent)))

    grouped = described.select("doc_id", "n_shingles", "set_id").join(groups.toDF("set_id", "root"), "set_id", "left")
    grouped = grouped.withColumn("root", F.coalesce("root", "set_id"))
    least = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(least, "root").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def documents_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))
