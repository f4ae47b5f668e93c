"""Mixing sources to target shares by pivotal rounding of copy numbers.

A source's target, divided by its size, is the number of copies that each of its
documents should have on average.  Its whole part is given to all.  The
fractional parts are rounded in dependence on each other: of two documents one
gives words to the other, at random and without bias, until one of them has a whole number
of copies.  So a source's words stay on target at every step, and only the last document is rounded alone.

Documents are paired within nodes of bounded size; what each node leaves over, one
document, moves up a reduction tree.  Longer documents are settled first, so that what is left at the end is short.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverwise.llm.steps import saved
from coverwise.operators.relational import global_row_number

WORDS = r"regexp_count(text, '[^\\x20\\x09-\\x0D]+')"


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """``source, source_size, target`` from ``source, size`` rows.

    Sources in code point order, null last, take ``weights`` in turn and divide ``share`` times
    all words.  A target ends at ``most`` times its source's size; the excess is divided again.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = global_row_number(totals, [F.col("source").asc_nulls_last()], "place")
    cycle = F.array(*[F.lit(w) for w in weights])
    ranked = saved(ranked.withColumn("weight", F.element_at(cycle, ((F.col("place") - 1) % len(weights) + 1).cast("int"))), "sources")
    wanted = share * (ranked.agg(F.sum("source_size")).first()[0] or 0)
    per_weight, capped = 0.0, -1
    while True:
        full = F.expr(f"weight * {per_weight!r}D >= {most!r}D * source_size")
        n, taken, weight = ranked.agg(
            F.count_if(full), F.sum(F.when(full, F.col("source_size"))), F.sum(F.when(~full, F.col("weight")))).first()
        if n == capped or not weight:
            break
        capped, per_weight = n, (wanted - most * (taken or 0)) / weight
    target = F.least(F.expr(f"weight * {per_weight!r}D"), F.col("source_size") * F.lit(float(most)))
    return ranked.select("source", "source_size", target.alias("target"))


def pivot(size: np.ndarray, part: np.ndarray, draws: np.ndarray, last: bool) -> np.ndarray:
    """Round the fractions ``part`` to 0 or 1, keeping ``sum(size * part)``; at most one stays, unless ``last``.

    Sizes come in descending order.  With ``last`` the one that stays is rounded too, and the
    words that this adds or takes are made up for by other documents, as far as they fit.
    """
    free = np.flatnonzero((part > 0) & (part < 1)).tolist()
    part = part.tolist()
    held = None
    for i, (b, draw) in enumerate(zip(size.tolist(), draws.tolist(), strict=False)):
        q = part[i]
        if not 0 < q < 1:
            continue
        if held is None:
            held = i
            continue
        a, p = size[held], part[held]
        up, down = min((1 - p) * a, q * b), min(p * a, (1 - q) * b)
        if draw * (up + down) < down:
            full = (1 - p) * a <= q * b
            part[held], part[i] = (1.0, q - up / b) if full else (p + up / a, 0.0)
        else:
            full = p * a <= (1 - q) * b
            part[held], part[i] = (0.0, q + down / b) if full else (p - down / a, 1.0)
        if full:
            held = i if 0 < part[i] < 1 else None
        elif not 0 < part[held] < 1:
            held = None
    if last and held is not None:
        before, part[held] = part[held], float(draws[-1] < part[held])
        excess = (part[held] - before) * size[held]
        for i in free:
            if i != held and 0 < size[i] <= abs(excess) and part[i] == (excess > 0):
                part[i] = 1.0 - part[i]
                excess += size[i] if part[i] else -size[i]
    return np.array(part)


def _round_node(last: bool, seed: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "doc_id"], ascending=[False, True], ignore_index=True)
        key = [seed, int(rows["doc_id"].iloc[0]) % (1 << 63), len(rows)]
        draws = np.random.default_rng(key).random(len(rows) + 1)
        return rows.assign(part=pivot(rows["size"].to_numpy(), rows["part"].to_numpy(), draws, last))
    return settle


def mixed(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
          node: int = 4096, seed: int = 7) -> DataFrame:
    """How often each of ``docs`` (columns ``doc_id, source, text``) enters a mix of its sources.

    Returns ``doc_id, size, source_size, target, copies, taken``: the words of the document, of its source, the
    words wanted of the source, and the copies and words that the mix takes.  See ``source_targets`` for targets.  Null, empty and
    blank texts have size 0 and no copies; a null source is a source.  Rows without a doc_id are left out; repeated rows are
    rounded one by one.  The same input gives the same mix.  Other columns are ignored.
    """
    sizes = saved(docs.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), "source", F.coalesce(F.expr(WORDS), F.lit(0)).cast("long").alias("size")), "sizes")
    targets = saved(source_targets(sizes, weights, share, most), "targets")
    counts = sizes.groupBy("source").agg((F.count("*") / node).cast("long").alias("nodes"))
    same_source = targets["source"].eqNullSafe(sizes["source"])
    planned = sizes.join(targets, same_source).select(sizes["*"], "source_size", "target")
    planned = planned.join(counts, planned["source"].eqNullSafe(counts["source"])).select(
        planned["*"], F.expr("pmod(xxhash64(doc_id), nodes + 1) AS node"),
        F.expr("IF(size = 0, 0D, target / source_size) AS copies"))
    planned = planned.withColumn("whole", F.floor("copies")).withColumn("part", F.col("copies") - F.col("whole")).drop("copies")

    levels, top = 1, counts.agg(F.max("nodes")).first()[0] or 0
    while top:
        levels, top = levels + 1, top // node
    done = []
    for level in range(levels):
        rounded = saved(planned.groupBy("source", "node").applyInPandas(
            _round_node(level == levels - 1, seed + level), planned.schema), "rounded")
        done.append(rounded.where("part IN (0, 1)"))
        planned = rounded.where("part NOT IN (0, 1)").withColumn("node", F.expr(f"node div {node}"))
    result = done[0]
    for more in done[1:]:
        result = result.union(more)
    copies = (F.col("whole") + F.col("part")).cast("long")
    return result.select("doc_id", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))


def documents_mixed(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mixed(spark.read.parquet(f"{tables}/documents.parquet"))
