"""Scores of a fixed prediction rule on the test seasons.

The rule predicts a second place exactly when the car started from grid slot 2.
It needs no fitted model, so it pins down the metric code: the same metric
operators score the fitted classifiers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions import second_place_label
from paddock.operators import metrics
from paddock.plans.common import TEST_YEARS, entries, in_years, race_years, sources


def grid_rule_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """2011-2017 entries with actual = {0, 2} label and predicted = 2 iff grid is 2."""
    src = sources(spark, data_dir)
    rows = (entries(src).select("resultId", "raceId", "grid", "positionOrder")
            .join(race_years(src).filter(in_years("year", TEST_YEARS)), "raceId", "inner"))
    return rows.select("resultId", second_place_label("positionOrder").alias("actual"),
                       F.when(F.col("grid") == 2, F.lit(2)).otherwise(F.lit(0)).cast("int").alias("predicted"))


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_counts(grid_rule_predictions(spark, data_dir))


def rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.accuracy(grid_rule_predictions(spark, data_dir))


def rule_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_auc_of_labels(grid_rule_predictions(spark, data_dir), positive=2)


def rule_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.classification_report(grid_rule_predictions(spark, data_dir), classes=[0, 2])
