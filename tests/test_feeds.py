"""Feed staging functions on small rows built here, including NULLs, repeats and awkward encodings."""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import functions as F

AS_OF = datetime(2025, 12, 31, 12, 0, 0)


def test_conform_by_name_casts_and_orders_and_rejects_missing(spark):
    import pytest

    from coverwise.operators.relational import conform_by_name

    target = spark.createDataFrame([], "a bigint, b string")
    got = conform_by_name(spark.createDataFrame([("x", 1)], "b string, a int"), target.schema)
    assert got.dtypes == [("a", "bigint"), ("b", "string")]
    with pytest.raises(ValueError):
        conform_by_name(spark.createDataFrame([(1,)], "a int"), target.schema)


def test_truncate_reload_keeps_stored_schema(spark, tmp_path):
    from coverwise.sources.store import TableStore

    store = TableStore(spark, str(tmp_path))
    store.truncate_reload("t", spark.createDataFrame([(1, "x")], "a bigint, b string"))
    path = store.truncate_reload("t", spark.createDataFrame([("y", 2, "extra")], "b string, a int, c string"))
    reloaded = spark.read.parquet(path)
    assert reloaded.dtypes == [("a", "bigint"), ("b", "string")] and reloaded.count() == 1


def test_store_recovers_from_a_failed_write(spark, tmp_path):
    import pytest

    from coverwise.sources.store import TableStore

    store = TableStore(spark, str(tmp_path))
    store.replace("t", spark.createDataFrame([(1, "a"), (2, "b")], "n int, label string"), ["label"])
    with pytest.raises(Exception, match="made to fail"):
        store.replace("t", spark.range(3).select(F.raise_error(F.lit("made to fail")).cast("int").alias("n")))
    assert spark.read.parquet(store.current_path("t")).count() == 2
    store.replace("t", spark.createDataFrame([(3, "a")], "n int, label string"), ["label"])
    assert [tuple(r) for r in spark.read.parquet(store.current_path("t")).collect()] == [(3, "a")]
