"""Stored tables written by the jobs.

A job's output table is a folder of Parquet files under a root folder that
every executor can reach (on a cluster: the shared folder named by
``spark.checkpoint.dir`` or one the caller passes).  Two write modes exist:

* ``append`` adds files to the table's current version.  Spark's commit
  protocol publishes a job's files only when the job succeeds.
* ``replace`` writes a complete new version next to the old one.  Readers
  take the newest version that Spark marked complete (``_SUCCESS``), so a
  failed rebuild leaves the previous table in place, and a table can be
  rebuilt from a plan that reads its own previous version.

Nothing here deletes files; old versions stay until an operator removes them.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_VERSION_PREFIX = "version_"


def shared_root(spark: SparkSession) -> str:
    """The folder for intermediate and output tables.

    Uses the session's ``spark.checkpoint.dir`` or the checkpoint folder set on
    its context.  A session without one gets a temporary folder only in local
    mode, where all tasks run on one machine; elsewhere that is an error.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="coverwise-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir().rstrip("/")
    raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/coverwise-runs/{job}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the session's shared checkpoint folder and read back.

    What follows then restarts from files that outlive any executor, and a
    costly step runs once however often its result is used.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class TableStore:
    """Named Parquet tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _folders(self, name: str) -> list[str]:
        """Versions of ``name``, also those that a failed write left incomplete."""
        folder = self._Path(f"{self.root}/{name}")
        if not self._fs.exists(folder):
            return []
        found = [status.getPath().getName() for status in self._fs.listStatus(folder) if status.isDirectory()]
        return sorted(label for label in found if label.startswith(_VERSION_PREFIX))

    def _versions(self, name: str) -> list[str]:
        return [label for label in self._folders(name)
                if self._fs.exists(self._Path(f"{self.root}/{name}/{label}/_SUCCESS"))]

    def current_path(self, name: str) -> str | None:
        """Folder of the newest complete version of ``name``, if any."""
        versions = self._versions(name)
        return f"{self.root}/{name}/{versions[-1]}" if versions else None

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def read(self, name: str, schema) -> DataFrame:
        """The table's current rows; an empty table with ``schema`` if never written."""
        path = self.current_path(name)
        if path is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def _next_version(self, name: str) -> str:
        folders = self._folders(name)
        number = int(folders[-1][len(_VERSION_PREFIX):]) + 1 if folders else 1
        return f"{self.root}/{name}/{_VERSION_PREFIX}{number:06d}"

    def replace(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as a new complete version of ``name``; returns its folder."""
        path = self._next_version(name)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def truncate_reload(self, name: str, df: DataFrame) -> str:
        """Replace the rows of ``name`` but keep its stored columns and types (new tables take ``df``'s)."""
        from coverwise.operators.relational import conform_by_name

        current = self.current_path(name)
        if current is not None:
            df = conform_by_name(df, self.spark.read.parquet(current).schema)
        return self.replace(name, df)

    def append(self, name: str, df: DataFrame) -> str:
        """Add ``df``'s rows to the current version of ``name`` (creating it if needed)."""
        path = self.current_path(name) or self._next_version(name)
        df.write.mode("append").parquet(path)
        return path
