"""Results that depend on seeds and sources alone: sampling, row numbers and the published feature table's path."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from paddock.operators import sampling
from paddock.plans import preparation


def _assigned(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_sampling_ignores_session_settings_and_partitioning(spark):
    rows = spark.range(371).withColumn("label", (F.col("id") % 9 == 0).cast("int"))
    before, seen = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for partitions in (8, 16):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            df = rows.repartition(partitions - 3)
            seen.append((_assigned(sampling.seeded_split(df, "id", 0.2, 7), ["id", "part"]),
                         _assigned(sampling.stratified_folds(df, "id", "label", 5, 7), ["id", "fold"]),
                         _assigned(sampling.random_oversample(df, "id", "label", 7), ["id", "copy_id"])))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert seen[0] == seen[1]
    assert sum(part == "test" for _, part in seen[0][0]) == 75  # the fifth, rounded up
    assert len(seen[0][2]) == 2 * 329  # 42 rows of label 1 drawn up to the other 329


def test_rows_drawn_very_often_keep_their_own_numbers(spark):
    rows = spark.range(10_001).withColumn("label", (F.col("id") == 0).cast("int"))
    numbered = sampling.number_copies(sampling.random_oversample(rows, "id", "label", 0), "id")
    assert numbered.select("_row").distinct().count() == numbered.count() == 20_000


def test_a_changed_source_gets_a_new_feature_table(spark, tmp_path):
    for name in preparation.FEATURE_SOURCES:
        pq.write_table(pa.table({"a": [1]}), tmp_path / f"{name}.parquet")
    first = preparation.published_feature_table_path(spark, str(tmp_path))
    assert preparation.published_feature_table_path(spark, str(tmp_path)) == first
    pq.write_table(pa.table({"a": [1, 2, 3]}), tmp_path / "races.parquet")
    assert preparation.published_feature_table_path(spark, str(tmp_path)) != first
