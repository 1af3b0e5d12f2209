"""Sampling jobs over the 1950-2010 entries: split, folds and oversampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators import sampling as ops
from paddock.plans.common import TRAIN_YEARS, base_entries, in_years, race_years, sources, with_label

SPLIT_SEED = 42
FOLD_SEED = 1
OVERSAMPLE_SEED = 0
FOLDS = 5
TEST_SHARE = 0.2


def training_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries with a car number in 1950-2010, with their {0, 2} label."""
    src = sources(spark, data_dir)
    rows = base_entries(src).select("resultId", "raceId", "positionOrder") \
        .join(race_years(src), "raceId", "inner").filter(in_years("year", TRAIN_YEARS))
    return with_label(rows).select("resultId", "label")


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split; the test part holds ceil(0.2 n) rows."""
    return ops.seeded_split(training_base(spark, data_dir), "resultId", TEST_SHARE, SPLIT_SEED) \
        .select("resultId", "part")


def random_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every base row once (copy 0) plus seeded repeats of the rarer class."""
    return ops.random_oversample(training_base(spark, data_dir), "resultId", "label", OVERSAMPLE_SEED) \
        .select("resultId", "copy_id", "label")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five folds keeping the share of second places."""
    return ops.stratified_folds(training_base(spark, data_dir), "resultId", "label", FOLDS, FOLD_SEED) \
        .select("resultId", "label", "fold")


def oversample_then_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Folds first, then each fold's training complement balanced from its own rows."""
    folded = ops.stratified_folds(training_base(spark, data_dir), "resultId", "label", FOLDS, FOLD_SEED)
    out = ops.oversample_within_folds(folded, "resultId", "label", "fold", FOLDS, OVERSAMPLE_SEED)
    return out.select(F.col("fold").cast("int"), "resultId", "copy_id", "label")
