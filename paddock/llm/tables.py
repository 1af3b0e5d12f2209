"""Intermediate tables in the folder that the cluster shares, so that a lost executor never replays a long plan."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from paddock.session import checkpoint_root

_made: list[str] = []


def new_folder(spark: SparkSession, name: str) -> str:
    """A new path for one run's files under ``spark.checkpoint.dir``; ``discard`` removes it."""
    path = f"{checkpoint_root(spark).rstrip('/')}/corpus/{name}-{uuid.uuid4().hex}"
    _made.append(path)
    return path


def shuffled(texts: DataFrame) -> DataFrame:
    """``texts`` marked for a sort-merge join, so that joins with whole texts run alike at every size."""
    return texts.hint("merge")


def stored(df: DataFrame, name: str = "step") -> DataFrame:
    """``df`` written once as Parquet to the shared folder and read back."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(spark: SparkSession, frames: list[DataFrame] | None = None, keep: list[DataFrame] = ()) -> None:
    """Remove intermediate tables made by this process: those behind ``frames``, or all but those behind ``keep``.

    Call it once the results that need them have been written.
    """
    def behind(tables: list[DataFrame]) -> set[str]:
        return {part for df in tables for file in df.inputFiles() for part in file.split("/")}

    named, kept = None if frames is None else behind(frames), behind(keep)
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    for path in list(_made):
        name = path.rsplit("/", 1)[-1]
        if name not in kept and (named is None or name in named):
            folder = hadoop(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
            _made.remove(path)
