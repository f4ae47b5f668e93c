"""A sink of per-micro-batch folders that makes ``foreachBatch`` writes exactly-once.

Micro-batch ``n`` is written, with overwrite, to ``<sink>/batch=<n>``.  If a
query stops after writing but before committing its offsets, the restarted
query replays batch ``n`` and rewrites the same folder, so nothing is
repeated.  Logic that must see earlier output (for example "append keys not
yet stored") reads only folders of batches before ``n``, which a replay
cannot have changed.  Readers see the union of all batch folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch"


def batch_folder(sink: str, batch_id: int) -> str:
    return f"{sink.rstrip('/')}/{BATCH_COLUMN}={batch_id:012d}"


def _has_batches(spark: SparkSession, sink: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(sink)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return False
    return any(s.getPath().getName().startswith(f"{BATCH_COLUMN}=") for s in fs.listStatus(path))


def read_batches(spark: SparkSession, sink: str, schema: str, before: int | None = None) -> DataFrame:
    """Rows of all batch folders (or those before ``before``), without the batch column."""
    if not _has_batches(spark, sink):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(f"{schema}, {BATCH_COLUMN} bigint").parquet(sink)
    if before is not None:
        rows = rows.where(F.col(BATCH_COLUMN) < before)
    return rows.drop(BATCH_COLUMN)


def write_batch(df: DataFrame, sink: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(batch_folder(sink, batch_id))
