"""Warehouse tables over JDBC: parallel partitioned reads and batched writes.

Reads split the table on a numeric or date column into ``partitions``
ranges, so each executor pulls its own slice; a predicate is sent to the
database as a subquery.  Writes use Spark's parallel writers with large
insert batches, and ``truncate_reload`` empties and refills a table while
keeping its definition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan_table(spark: SparkSession, url: str, table: str, properties: dict[str, str],
               partition_column: str | None = None, lower=None, upper=None, partitions: int = 64,
               predicate: str | None = None) -> DataFrame:
    """Read ``table`` (optionally filtered by ``predicate``) split into ``partitions`` ranges."""
    source = f"(SELECT * FROM {table} WHERE {predicate}) filtered" if predicate else table
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", source).options(**properties)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower))
            .option("upperBound", str(upper))
            .option("numPartitions", str(partitions))
        )
    return reader.load()


def _writer(df: DataFrame, url: str, table: str, properties: dict[str, str], batch_size: int):
    return (
        df.write.format("jdbc").option("url", url).option("dbtable", table)
        .option("batchsize", str(batch_size)).options(**properties)
    )


def sink_append(df: DataFrame, url: str, table: str, properties: dict[str, str], batch_size: int = 10_000) -> None:
    _writer(df, url, table, properties, batch_size).mode("append").save()


def sink_overwrite(df: DataFrame, url: str, table: str, properties: dict[str, str], batch_size: int = 10_000) -> None:
    """Drop and recreate ``table`` from ``df``'s schema."""
    _writer(df, url, table, properties, batch_size).mode("overwrite").save()


def sink_truncate_reload(df: DataFrame, url: str, table: str, properties: dict[str, str],
                         batch_size: int = 10_000) -> None:
    """Empty ``table`` and refill it, keeping its definition (column types, indexes, grants)."""
    _writer(df, url, table, properties, batch_size).mode("overwrite").option("truncate", "true").save()
