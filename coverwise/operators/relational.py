"""Relational operators expressed with the DataFrame API.

These cover the patterns the reporting pipelines repeat: a snapshot merged
with its same-day delta, a client's first N rows spread into numbered slots,
a gap-free global row number, a carry-forward of the last anchor row and a
"newest row per key" reduction.  Each is written so that no group of rows is
gathered into one task or the driver.
"""

from __future__ import annotations

from typing import Sequence, Union

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverwise.sources.store import run_folder, saved

ColumnOrName = Union[Column, str]


def _cols(items: Sequence[ColumnOrName]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def rows_with_unseen_keys(batch: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``batch`` whose key is absent from ``target`` (a left anti join).

    ``target`` is usually large and ``batch`` small.  A plain anti join would
    make the target the hash-build side and shuffle all of it.  Instead the
    target is first semi-joined with the batch keys (the batch is the build
    side, so Spark broadcasts it when its measured size allows), which streams
    the target without a shuffle and leaves only the keys both sides share.
    The anti join then runs against that small remainder.  Keys must be
    non-null; repeated keys inside ``batch`` all survive.
    """
    keys = list(keys)
    seen = target.select(*keys).join(batch.select(*keys), keys, "left_semi")
    return batch.join(seen, keys, "left_anti")


def union_snapshot_delta(snapshot: DataFrame, delta: DataFrame, key: str, keep: Column) -> DataFrame:
    """Snapshot rows passing ``keep`` plus delta rows whose key is in no snapshot row.

    The delta is tested against the whole snapshot, not the filtered part, so
    a delta row the snapshot already holds (inside the window or not) is
    dropped.  Columns are matched by name.
    """
    fresh = rows_with_unseen_keys(delta, snapshot, [key])
    return snapshot.where(keep).unionByName(fresh)


def first_slots(df: DataFrame, key: str, order: Sequence[Column], values: dict[str, Column],
                slots: int) -> DataFrame:
    """Spread each key's first ``slots`` rows into numbered columns.

    Rows are numbered per ``key`` in ``order``; value ``v`` of row ``i``
    becomes column ``v_i``.  Output: ``key`` then, for each value in the
    given order, its ``slots`` columns.  NULL keys form one group.

    ``row_number() <= slots`` lets Spark plan a partial top-k
    (``WindowGroupLimit``) before the shuffle, so a client with millions of
    rows sends at most ``slots`` rows per input partition; the pivot then
    reuses the window's hash partitioning, so the whole operator costs one
    shuffle.
    """
    numbered = df.select(
        F.col(key),
        *[c.alias(f"_v_{name}") for name, c in values.items()],
        F.row_number().over(Window.partitionBy(key).orderBy(*order)).alias("_slot"),
    ).where(F.col("_slot") <= slots)
    aggs = [
        F.expr(f"max(CASE WHEN _slot = {i} THEN `_v_{name}` END) AS `{name}_{i}`")
        for name in values
        for i in range(1, slots + 1)
    ]
    return numbered.groupBy(key).agg(*aggs)


def global_row_number(df: DataFrame, order: Sequence[ColumnOrName], name: str = "row_id",
                      partitions: int | None = None, chunk: int = 100_000) -> DataFrame:
    """Number all rows 1..N in ``order`` without funnelling them through one task.

    1. Identical rows are collapsed into one row with a copy count (a hash
       aggregate reduced map-side), so even a third of all rows being copies
       of one row costs one row per task from here on.
    2. The distinct rows are range-partitioned and sorted on ``order`` and
       then on every column, a total order, so numbering is repeatable when
       a lost task is recomputed, and written once, so that counting and
       numbering see the same partitions.  A row's first number is the copies in
       earlier partitions (one row per partition, broadcast) plus the copies
       before it in its partition.
    3. Copies are expanded in chunks of at most ``chunk`` rows, and chunks
       are spread over tasks before they are expanded.

    Rows tied on ``order`` are numbered in the order of their other columns.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    columns = df.columns
    order_cols = _cols(order) + [F.col(c).asc_nulls_first() for c in columns]
    counted = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    ranged = (
        counted.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_mid"), 33))
    )
    path = run_folder(spark, "row-numbers")
    ranged.write.parquet(path)
    ranged = spark.read.schema(ranged.schema).parquet(path)
    per_part = ranged.groupBy("_part").agg(F.sum("_copies").alias("_n"))
    # One row per partition, so a single-partition window here is tiny.
    offsets = per_part.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
    )
    before = Window.partitionBy("_part").orderBy("_mid").rowsBetween(Window.unboundedPreceding, -1)
    started = ranged.withColumn("_prior", F.coalesce(F.sum("_copies").over(before), F.lit(0))).join(
        F.broadcast(offsets), "_part"
    ).withColumn("_start", F.col("_offset") + F.col("_prior") + 1)
    chunked = started.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col("_copies") - 1) / chunk).cast("bigint")))
    ).repartition(n, "_start", "_chunk")
    first = F.col("_chunk") * chunk
    last = F.least(F.col("_copies"), (F.col("_chunk") + 1) * chunk) - 1
    expanded = chunked.withColumn("_k", F.explode(F.sequence(first, last)))
    return expanded.withColumn(name, (F.col("_start") + F.col("_k")).cast("bigint")).select(*columns, name)


def position_in_group(df: DataFrame, group: Sequence[str], order: Sequence[str], name: str = "position",
                      total: str | None = None, row: str | None = None) -> DataFrame:
    """Number each group's rows from 0 in ascending ``order`` (NULLs first), without bringing a group into one task.

    Rows are dealt into sorted ranges over all groups, so a large group spans
    many ranges.  A row's position is its distance from the first row of its
    group in that range, plus the group's rows in earlier ranges; the latter
    take one small row per group and range.  ``row`` names a stored column that tells all rows apart; without one,
    rows are written once more to number them.  It also spreads rows that tie.  ``total`` names a column for the
    group's size.  Pass narrow rows and join the rest back.
    """
    group = list(group)
    told_apart = df if row else saved(df.withColumn("_row", F.monotonically_increasing_id()), "unnumbered")
    width = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [*group, *order, row or "_row"]
    dealt = saved(told_apart.repartitionByRange(width, *keys).sortWithinPartitions(*keys)
                  .withColumn("_at", F.monotonically_increasing_id()), "ranges")
    span = F.shiftright("_at", 33)
    runs = dealt.groupBy(*[F.col(c).alias(f"_g_{c}") for c in group], span.alias("_span")).agg(
        F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    whole = Window.partitionBy(*[f"_g_{c}" for c in group])
    earlier = whole.orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    runs = saved(runs.select("*", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"),
                             F.sum("_rows").over(whole).alias("_total")), "runs")
    same = span == F.col("_span")
    for c in group:
        same = same & F.col(c).eqNullSafe(F.col(f"_g_{c}"))
    return dealt.join(runs, same).select(
        *df.columns, (F.col("_at") - F.col("_first") + F.col("_before")).alias(name),
        *([F.col("_total").alias(total)] if total else []))


def newest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], oldest: bool = False) -> DataFrame:
    """One row per key: the row that is greatest in ``order`` (NULLs lowest), or least with ``oldest``.

    Written as ``max(struct(order..., row))`` so it runs as a hash aggregate
    with map-side partial aggregation; a hot key is reduced before the
    shuffle instead of being sorted in one task.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], F.struct(*rest).alias("_row"))
    pick = F.min if oldest else F.max
    return df.groupBy(*keys).agg(pick(packed).alias("_best")).select(*keys, "_best._row.*")


def carry_forward(df: DataFrame, partition: Sequence[str], order: Sequence[Column],
                  is_anchor: Column, value: Column, name: str) -> DataFrame:
    """Give each row the ``value`` of the last anchor row at or before it.

    Rows before the partition's first anchor get NULL.  The value is carried
    inside a struct so that an anchor whose own value is NULL still resets the
    chain (``last(..., ignorenulls)`` skips only missing structs).
    """
    window = (
        Window.partitionBy(*partition)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    carried = F.last(F.when(is_anchor, F.struct(value.alias("v"))), ignorenulls=True).over(window)
    return df.withColumn(name, carried.getField("v"))


def segmented_carry_forward(df: DataFrame, partition: Sequence[str], segment: Sequence[str],
                            within: Sequence[Column], is_anchor: Column, value: Column, name: str) -> DataFrame:
    """:func:`carry_forward` as a two-level scan, so one huge partition is not sorted in one task.

    Rows are ordered by the ``segment`` columns (ascending, NULLs last) and
    then by ``within``.  The scan runs in three steps:

    1. per (partition, segment): the last anchor in ``within`` order;
    2. per partition, over those one-row-per-segment summaries: the last
       anchor of any earlier segment (the carry into each segment);
    3. per (partition, segment): a running last anchor, with the carry put
       in front of the segment's rows as one more anchor.

    Only step 2 sees a whole partition, and it sees one row per segment
    instead of one per event.  Step 3 moves each row once; joining the
    carries to the rows would move them again for the running scan.
    ``within`` columns sort ascending, NULLs last.
    """
    partition, segment = list(partition), list(segment)
    keys = partition + segment
    rank = list(within)
    anchor = F.struct(value.alias("v"))
    # Sort key of a row inside its segment; max() of it picks the last row in ``within`` order.
    order_key = F.struct(*[F.struct(c.isNull().alias("n"), c.alias("v")).alias(f"k{i}") for i, c in enumerate(rank)])
    last_in_segment = df.groupBy(*keys).agg(
        F.max(F.when(is_anchor, F.struct(order_key.alias("k"), anchor.alias("val")))).alias("_last")
    )
    seg_order = [F.col(c).asc_nulls_last() for c in segment]
    before = Window.partitionBy(*partition).orderBy(*seg_order).rowsBetween(Window.unboundedPreceding, -1)
    carried = last_in_segment.select(
        *keys, F.last(F.col("_last.val"), ignorenulls=True).over(before).alias("_anchor"), F.lit(True).alias("_carried")
    ).where(F.col("_anchor").isNotNull())
    rows = df.withColumn("_anchor", F.when(is_anchor, anchor)).unionByName(carried, allowMissingColumns=True)
    inside = (
        Window.partitionBy(*keys)
        .orderBy(F.col("_carried").asc_nulls_last(), *[c.asc_nulls_last() for c in rank])
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running = F.last("_anchor", ignorenulls=True).over(inside)
    return rows.withColumn(name, running.getField("v")).where(F.col("_carried").isNull()).drop("_anchor", "_carried")


def conform_by_name(df: DataFrame, schema) -> DataFrame:
    """Columns of ``schema`` in its order, cast to its types; a missing column is an error."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"columns missing from the batch: {missing}")
    return df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def conform_by_position(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Column ``i`` takes ``names[i]``; columns beyond ``names`` keep their own names."""
    current = df.columns
    return df.toDF(*[names[i] if i < len(names) else c for i, c in enumerate(current)])
