"""Shared steps: tables that cut lineage, connected components of links, and joins that hot keys don't slow down."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverwise.operators.links import components
from coverwise.sources.store import saved

__all__ = ["components", "joined_by_frequency", "saved"]

#: A key is frequent if it holds more than one part in this many of all rows, so there are fewer frequent keys than this.
SHARES = 1000


def joined_by_frequency(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """``rows`` joined with ``keys``, which has each value of ``column`` once and, as ``n``, the number of rows with it.

    Rows of frequent keys stay where they are and meet their keys by broadcast; only the others are
    shuffled, so no task gets more than a small share of all rows for one key.  Both
    tables are read twice and should be stored ones.
    """
    total = keys.agg(F.sum("n")).first()[0] or 0
    frequent = F.col("n") * SHARES > total
    few = F.broadcast(keys.where(frequent))
    others = rows.join(few.select(column), column, "left_anti")
    return rows.join(few, column).drop("n").unionByName(others.join(keys.where(~frequent), column).drop("n"))
