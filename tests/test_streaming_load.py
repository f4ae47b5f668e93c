"""The streaming gateway load over several runs."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from coverwise.streaming import jobs
from coverwise.tables import SCHEMAS, read_table
from tests.conftest import data_dir


def test_later_runs_know_earlier_keys_without_reading_the_sink(spark, tmp_path):
    raw = read_table(spark, data_dir("sf0.001"), "gateway_transactions")
    landing, sink, checkpoint = (str(tmp_path / name) for name in ("landing", "sink", "checkpoint"))
    run = lambda: jobs.run_gateway_load(spark, landing, sink, checkpoint)
    half = raw.select(F.expr("percentile(unix_micros(cast(extracted_at AS timestamp)), 0.5)")).first()[0]
    early = F.unix_micros(F.col("extracted_at").cast("timestamp")) <= half
    raw.where(early).write.mode("append").parquet(landing)
    run()
    first = jobs.read_payments(spark, sink).select("row_id").collect()
    # Stored rows are made unreadable on purpose: the next run must not need them.
    stored = glob.glob(f"{sink}/**/*.parquet", recursive=True)
    assert stored
    kept = {path: open(path, "rb").read() for path in stored}
    for path in stored:
        with open(path, "wb") as file:
            file.write(b"unreadable")
    raw.where(~early).write.mode("append").parquet(landing)
    raw.limit(20).write.mode("append").parquet(landing)
    run()
    run()
    for path, content in kept.items():
        with open(path, "wb") as file:
            file.write(content)
        crc = os.path.join(os.path.dirname(path), f".{os.path.basename(path)}.crc")
        assert os.path.exists(crc)
    found = [r.row_id for r in jobs.read_payments(spark, sink).select("row_id").collect()]
    assert len(found) == len(set(found)) > len(first) > 0
    key = F.concat_ws("-", *[F.coalesce(c, F.lit("")) for c in ("id", "order_id", "status")])
    assert set(found) == {r[0] for r in raw.select(key).distinct().collect()}


def test_rows_pass_through_no_python_and_the_earliest_stays(spark, tmp_path, monkeypatch):
    def refuse(*_, **__):
        raise AssertionError("a Python call for each key costs more than the rest of the load")

    monkeypatch.setattr(GroupedData, "applyInPandasWithState", refuse)
    landing, sink, checkpoint = (str(tmp_path / name) for name in ("landing", "sink", "checkpoint"))
    # A payment made up for this test; only the columns that it needs are filled.
    columns = spark.createDataFrame([], SCHEMAS["gateway_transactions"]).schema
    one = spark.range(1).select(*[F.lit(None).cast(c.dataType).alias(c.name) for c in columns]).withColumn("id", F.lit("p1"))
    at = lambda days, fee: one.withColumn("extracted_at", F.expr(f"TIMESTAMP_NTZ '2025-01-01' + INTERVAL {days} DAYS")).withColumn(
        "tax_amount", F.lit(fee).cast("decimal(18,2)"))
    for batch in (at(3, 3).union(at(2, 2)).union(at(4, 4)), at(5, 5)):
        batch.write.mode("append").parquet(landing)
        jobs.run_gateway_load(spark, landing, sink, checkpoint)
    assert [r.tax_amount for r in jobs.read_payments(spark, sink).collect()] == [2]
