"""Session helpers: building a session and finding shared storage."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.paddock.outputDir"
# Rows that a task of a large shuffle gets, about.
TASK_ROWS = 250_000


def build_session(master: str = "local[*]", app_name: str = "paddock",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with adaptive execution on and the web UI off."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the session for checkpoints.

    ``spark.checkpoint.dir`` (or a directory set on the SparkContext) wins.  When
    neither is set, a folder under the SQL warehouse is used, which on a cluster
    lives on shared storage like the warehouse itself.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return warehouse.rstrip("/") + "/_paddock_checkpoints"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Set the SparkContext checkpoint dir from the session only when it is unset."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def output_root(spark: SparkSession) -> str:
    """Root folder for tables the jobs publish (typed tables, exports, run logs)."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return _strip_scheme(checkpoint_root(spark)).rstrip("/") + "/paddock_output"


def output_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([output_root(spark), *parts])


def fresh_output_path(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder under the output root, for one run's files."""
    return output_path(spark, *parts, uuid.uuid4().hex)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably to the shared checkpoint folder.

    Used between the rounds of iterative jobs so a lost executor does not replay
    the whole history, and so plans do not grow with each round.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def bounded_tasks(df: DataFrame) -> Iterator[None]:
    """What is worked out inside the block shuffles to so many tasks that their memory does not grow with ``df``.

    A fixed number of partitions gets more rows each as tables grow, and merging partitions by their compressed
    size puts millions of narrow rows into one.  Small tables keep the session's settings.
    """
    spark = df.sparkSession
    parts = -(-df.count() // TASK_ROWS)
    changes = {}
    if parts > spark.sparkContext.defaultParallelism:
        changes = {"spark.sql.shuffle.partitions": str(max(parts, int(spark.conf.get("spark.sql.shuffle.partitions")))),
                   "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


@contextmanager
def held(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` stored by the executors while a job reads it several times, and given up afterwards.

    Results that outlive the block must be complete by then, since they would work out ``df`` again.
    """
    stored = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield stored
    finally:
        stored.unpersist()


def local_path(path: str) -> str:
    """Path usable by Python file APIs for a ``file:`` URI or plain path."""
    return os.path.abspath(_strip_scheme(path))
