"""Streaming jobs over landing folders of Parquet files.

Each ``run_*`` function starts a query over the files that have landed so
far, processes them with ``Trigger.AvailableNow`` and returns; calling it
again later (a restart) continues from the checkpoint, so progress survives
restarts and each input row is processed once.

* :func:`run_clean_events` keeps one copy of each cleaned tracking event.
  Duplicates are found with ``dropDuplicates`` over the cleaned columns; its
  state lives in the RocksDB state store, spread over the shuffle partitions,
  and the Parquet file sink commits exactly once.  No watermark is used, so
  an event arriving however late is still matched against its copies.
* :func:`run_label_daily_counts` reads the cleaned events (the sink above)
  and keeps per-day counts per label and event type, with exact distinct
  clients.
* :func:`run_gateway_load` appends each gateway row key once, keeping the
  earliest-extracted row; seen keys live in the state store too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverwise.operators.relational import newest_per_key
from coverwise.plans.funnel import EVENT_COLUMNS, TEST_ACCOUNT_MARK, clean_events
from coverwise.plans.gateway import FLAT_COLUMNS, PAYMENTS_SCHEMA, flatten_gateway, key_and_sign
from coverwise.streaming.batches import read_batches, write_batch
from coverwise.tables import SCHEMAS

# Most files that one micro-batch takes.
FILES_PER_BATCH = 1000
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
CLEAN_SCHEMA = (
    "event_id string, client_key string, campaign_id string, campaign_label string, message_id string, "
    "event_type string, event_at timestamp_ntz"
)
LABEL_CLIENT_SCHEMA = "day date, campaign_label string, event_type string, client_key string, events bigint"


def _use_rocksdb(spark: SparkSession) -> None:
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None) or "HDFSBackedStateStoreProvider" in spark.conf.get(key):
        spark.conf.set(key, ROCKSDB)


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_clean_events(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                     exclude: str = TEST_ACCOUNT_MARK, files_per_batch: int = FILES_PER_BATCH) -> None:
    """Clean newly landed tracking events and append each distinct cleaned event once."""
    _use_rocksdb(spark)
    raw = spark.readStream.schema(SCHEMAS["email_events"]).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    cleaned = clean_events(raw, exclude)
    writer = cleaned.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    _run(writer.outputMode("append"))


def read_clean_events(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.schema(CLEAN_SCHEMA).parquet(sink).select(*EVENT_COLUMNS)


def run_label_daily_counts(spark: SparkSession, clean_sink: str, counts_sink: str, checkpoint: str,
                           files_per_batch: int = FILES_PER_BATCH) -> None:
    """Maintain event counts per day, label, type and client from the cleaned-event stream.

    The streaming aggregation keeps one running count per (day, label, type,
    client) in the state store and emits, per micro-batch, the keys it
    changed (update mode).  Each batch of changes is stored in its own
    folder; the current counts are the latest change per key.
    """
    _use_rocksdb(spark)
    cleaned = spark.readStream.schema(CLEAN_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(clean_sink)
    per_client = cleaned.groupBy(
        F.to_date("event_at").alias("day"), "campaign_label", "event_type", "client_key"
    ).agg(F.count(F.lit(1)).alias("events"))

    def store_changes(changes: DataFrame, batch_id: int) -> None:
        write_batch(changes.withColumn("seq", F.lit(batch_id).cast("bigint")), counts_sink, batch_id)

    writer = per_client.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    _run(writer.foreachBatch(store_changes))


def label_daily_counts(spark: SparkSession, counts_sink: str) -> DataFrame:
    """Current daily counts: events and distinct clients per day, label and event type."""
    changes = read_batches(spark, counts_sink, f"{LABEL_CLIENT_SCHEMA}, seq bigint")
    current = newest_per_key(changes, ["day", "campaign_label", "event_type", "client_key"], [F.col("seq")])
    return current.groupBy("day", "campaign_label", "event_type").agg(
        F.sum("events").cast("bigint").alias("events"),
        F.count(F.lit(1)).cast("bigint").alias("clients"),
    )


def run_gateway_load(spark: SparkSession, landing: str, sink: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH) -> None:
    """Append each newly landed gateway row whose key was never seen before.

    The state store remembers the keys, so a batch reads its own rows and never the
    sink, however large that has grown.  A batch holds its rows and, without a row, the keys
    that are new in it; those keys' earliest rows are stored.  A replayed batch finds the same
    keys and rewrites its folder, so a restart neither loses nor repeats a row.
    """
    _use_rocksdb(spark)
    raw = spark.readStream.schema(SCHEMAS["gateway_transactions"]).option(
        "maxFilesPerTrigger", files_per_batch
    ).parquet(landing)
    keyed = key_and_sign(flatten_gateway(raw, ("extracted_at",)), ("extracted_at",))
    rows = keyed.select("row_id", F.struct("extracted_at", F.struct(*FLAT_COLUMNS).alias("payment")).alias("row"))
    new_keys = keyed.select("row_id").dropDuplicates()

    def store_first(batch: DataFrame, batch_id: int) -> None:
        first = batch.groupBy("row_id").agg(F.min("row").alias("row"), F.bool_or(F.col("row").isNull()).alias("new")).where("new")
        write_batch(first.select("row.payment.*", "row_id"), sink, batch_id)

    writer = rows.unionByName(new_keys, allowMissingColumns=True).writeStream.option("checkpointLocation", checkpoint)
    _run(writer.outputMode("append").foreachBatch(store_first))


def read_payments(spark: SparkSession, sink: str) -> DataFrame:
    return read_batches(spark, sink, PAYMENTS_SCHEMA)
