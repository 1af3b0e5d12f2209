"""A keyed Parquet table that merges batches by "latest version wins".

The table is a series of snapshots under one root folder,
``<root>/snapshot=<n>``; the current content is the highest complete snapshot
(one with a ``_SUCCESS`` marker).  A merge unions the previous snapshot with the
incoming rows, keeps the row with the largest version column per key, and writes
the next snapshot.  Because "largest version wins" is associative, commutative
and idempotent, merging the same rows again, or batches in any order, gives the
same content.

Snapshots are numbered by the table itself, so several streams, or one that starts
anew, can feed it.  A streaming batch that is replayed after a failure merges its rows
once more, which changes nothing.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.relational import latest_per_key

_SNAPSHOT = re.compile(r"^snapshot=(\d+)$")


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath, jvm


def complete_snapshots(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the snapshots under ``root`` whose write completed, ascending."""
    fs, jroot, jvm = _hadoop_fs(spark, root)
    if not fs.exists(jroot):
        return []
    found = []
    for status in fs.listStatus(jroot):
        match = _SNAPSHOT.match(status.getPath().getName())
        if match and status.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(int(match.group(1)))
    return sorted(found)


class KeyedTable:
    """One row per ``key``; on a merge the row with the largest ``version_col`` wins."""

    def __init__(self, spark: SparkSession, root: str, key: list[str], version_col: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = list(key)
        self.version_col = version_col

    def _path(self, n: int) -> str:
        return f"{self.root}/snapshot={n}"

    def _latest(self) -> int | None:
        numbers = complete_snapshots(self.spark, self.root)
        return numbers[-1] if numbers else None

    def current(self) -> DataFrame | None:
        n = self._latest()
        return None if n is None else self.spark.read.parquet(self._path(n))

    def merge(self, rows: DataFrame) -> int:
        """Merge ``rows`` and write the next snapshot; returns its number.

        Rows without a version column are newer than all stored ones.
        """
        previous = self._latest()
        snapshot = 0 if previous is None else previous + 1
        if self.version_col not in rows.columns:
            rows = rows.withColumn(self.version_col, F.lit(snapshot).cast("long"))
        combined = rows
        if previous is not None:
            stored = self.spark.read.parquet(self._path(previous))
            combined = stored.unionByName(rows.select(*stored.columns))
        latest_per_key(combined, self.key, self.version_col).write.mode("overwrite").parquet(self._path(snapshot))
        return snapshot


def path_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a finished Spark write (its ``_SUCCESS`` marker exists)."""
    fs, jpath, jvm = _hadoop_fs(spark, path)
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(jpath, "_SUCCESS")))
