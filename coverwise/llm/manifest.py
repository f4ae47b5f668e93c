"""Merkle manifest of a dataset: one digest for everything, and a short proof for each row.

Rows are leaves, ordered by id within their group.  While a level has more than
one node, every eight consecutive nodes are hashed into their parent.  The groups' roots are
joined in the same way to one root.

Nodes are handled in aligned blocks of 512.  A block keeps each level as one string of
64-digit hashes, so parents are hashes of fixed-width substrings, and the
siblings on a node's way up are the substrings to its left and right.  The blocks'
top nodes form the next, 512 times shorter, table, for which the same is done again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverwise.llm.steps import saved
from coverwise.operators.relational import position_in_group

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN, LEVELS = 8, 3
BLOCK = FAN ** LEVELS
DIGITS = 64


def leaf_digest(fields: tuple[str, ...] = FIELDS) -> Column:
    """SHA-256 of a row: each field as its length in bytes, a colon and its text; ``-`` for null."""
    told = [F.col(f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in told]), 256)


def _parents(level: str) -> str:
    """SQL for the level above ``level``: the hash of each run of eight nodes, joined to one string."""
    run = FAN * DIGITS
    return (f"array_join(transform(sequence(0, cast((length({level}) - 1) div {run} AS int)), "
            f"i -> sha2(substring({level}, i * {run} + 1, {run}), 256)), '')")


def _way_up(node: str) -> str:
    """SQL for the siblings of node ``node`` of a block on each of the block's levels, as ``left`` and ``right`` strings."""
    steps = []
    for k in range(LEVELS):
        at = f"({node} div {FAN ** k})"
        first = f"({at} div {FAN} * {FAN})"
        steps.append(f"CASE WHEN height > {k} THEN named_struct("
                     f"'left', substring(level_{k}, {first} * {DIGITS} + 1, ({at} - {first}) * {DIGITS}), "
                     f"'right', substring(level_{k}, ({at} + 1) * {DIGITS} + 1, ({first} + {FAN - 1} - {at}) * {DIGITS})) END")
    return f"filter(array({', '.join(steps)}), s -> s IS NOT NULL)"


def raised(nodes: DataFrame) -> DataFrame:
    """``nodes`` with ``top``, the root of their group, and ``steps``, the siblings on their way there.

    ``nodes`` holds ``group, position, total, node`` (the position counts from 0 to ``total`` - 1) and may hold further columns.
    """
    inner = F.struct(F.pmod("position", F.lit(BLOCK)).cast("int").alias("at"), *[c for c in nodes.columns if c not in ("group", "total")])
    blocks = nodes.groupBy("group", F.expr(f"position div {BLOCK}").alias("block")).agg(
        F.max("total").alias("total"), F.sort_array(F.collect_list(inner)).alias("rows"))
    # A group of one block ends at its root; in longer ones every block goes up all levels.
    height = "CASE " + " ".join(f"WHEN total <= {FAN ** k} THEN {k}" for k in range(LEVELS)) + f" ELSE {LEVELS} END"
    levels = blocks.withColumn("height", F.expr(height)).withColumn("level_0", F.expr("array_join(rows.node, '')"))
    for k in range(1, LEVELS + 1):
        levels = levels.withColumn(f"level_{k}", F.expr(f"CASE WHEN height >= {k} THEN {_parents(f'level_{k - 1}')} ELSE level_{k - 1} END"))
    levels = saved(levels, "blocks")

    upper = levels.select("group", F.col("block").alias("position"), F.expr(f"(total - 1) div {BLOCK} + 1").alias("total"),
                          F.col(f"level_{LEVELS}").alias("node"))
    if upper.where("total > 1").isEmpty():
        tops = upper.select("group", F.col("position").alias("block"), F.col("node").alias("top"), F.expr("slice(array(named_struct('left', '', 'right', '')), 1, 0)").alias("above"))
    else:
        tops = raised(upper).select("group", F.col("position").alias("block"), "top", F.col("steps").alias("above"))
    tops = tops.withColumnRenamed("group", "of").withColumnRenamed("block", "nth")
    placed = levels.join(tops, F.col("group").eqNullSafe(F.col("of")) & (F.col("block") == F.col("nth")))
    each = placed.select("group", "total", "top", "above", F.explode(F.expr(f"transform(rows, r -> struct(r AS row, {_way_up('r.at')} AS way))")).alias("x"))
    return each.select("group", "total", *[F.col(f"x.row.{c}").alias(c) for c in nodes.columns if c not in ("group", "total")], "top",
                       F.concat("x.way", "above").alias("steps"))


def _folded(start: str) -> Column:
    return F.expr(f"aggregate(steps, {start}, (node, s) -> sha2(concat(s.left, node, s.right), 256))")


def verified(docs: DataFrame, received: DataFrame, group: str = "lang", key: str = "doc_id", fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """Build the manifest of ``docs`` and check the rows of ``received``, another copy of them, against its root.

    Returns for each row of ``docs`` its ``key``, ``leaf``, the ``subroot`` of its group, the ``root``, the digest of its
    proof (``proof_sha256``), the root that follows from the received row and that proof (``folded_root``), and
    whether this is the true one (``verified``).  A row that was not received has no ``folded_root`` and is not verified.

    Nulls in any field are told from empty texts.  Rows without a key come first, repeated rows are leaves of their own, and
    rows that share a key go by their digests; one counts as received if any received row of that key equals it.
    Only keys and digests are shuffled, never texts.  Other columns are ignored.
    """
    digest = lambda df: df.select(F.col(key).alias("key"), F.col(group).alias("group"), leaf_digest(fields).alias("node"))
    leaves = saved(digest(docs).withColumn("row", F.monotonically_increasing_id()), "leaves")
    came = saved(digest(received).select(F.col("key").alias("came_key"), F.col("node").alias("came_node")).distinct(), "received")
    other = came.groupBy(F.col("came_key").alias("other_key")).agg(F.min("came_node").alias("other_node"))
    same_key = lambda name: F.col("key").eqNullSafe(F.col(name))
    paired = leaves.join(came, same_key("came_key") & (F.col("node") == F.col("came_node")), "left").join(other, same_key("other_key"), "left").select(
        "key", "group", "node", "row", F.coalesce("came_node", "other_node").alias("claim"))
    placed = position_in_group(saved(paired, "claims"), ["group"], ["key", "node"], total="total", row="row")
    in_group = saved(raised(placed.drop("row")), "proofs")

    subroots = in_group.where("position = 0").select(F.lit(0).alias("group"), F.col("group").alias("of"), F.col("top").alias("node"))
    ranked = position_in_group(subroots, ["group"], ["of"], total="total")
    roots = raised(ranked).select("of", F.col("top").alias("root"), F.col("steps").alias("above"))
    whole = in_group.join(roots, F.col("group").eqNullSafe(F.col("of"))).withColumn("steps", F.concat("steps", "above"))
    return whole.select(
        F.col("key").alias(key), F.col("node").alias("leaf"), F.col("top").alias("subroot"), "root",
        F.expr("sha2(array_join(transform(steps, s -> s.left || s.right), ''), 256)").alias("proof_sha256"),
        _folded("claim").alias("folded_root")).withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
