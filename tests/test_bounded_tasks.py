"""Large tables are dealt to more tasks instead of larger ones."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from paddock import session
from paddock.plans import forecast

NAMES = ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")


def test_tasks_get_about_as_many_rows_however_large_the_table(spark, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 100)
    before = [spark.conf.get(n) for n in NAMES]
    for size in (1_000, 8_000):
        rows = spark.range(size).select(F.xxhash64("id").alias("id"))
        with session.bounded_tasks(rows):
            stored = session.cut_lineage(rows.groupBy("id").count())
        largest = stored.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        assert largest < 200
        assert [spark.conf.get(n) for n in NAMES] == before
    with pytest.raises(ValueError), session.bounded_tasks(rows):
        raise ValueError
    assert [spark.conf.get(n) for n in NAMES] == before


def test_driver_records_are_dealt_to_more_tasks(spark, sf0001, monkeypatch):
    few = forecast.prior_form_features(spark, sf0001)
    monkeypatch.setattr(session, "TASK_ROWS", 50)
    many = forecast.prior_form_features(spark, sf0001)
    entries = spark.read.parquet(os.path.join(sf0001, "race_results.parquet")).count()
    assert many.rdd.getNumPartitions() >= entries // 50 > few.rdd.getNumPartitions()
    assert sorted(map(tuple, many.collect())) == sorted(map(tuple, few.collect()))
