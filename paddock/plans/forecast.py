"""Forecasting the runner-up of a race from what is known before its start.

Every feature comes from earlier races (a smaller year, or the same year and a
smaller round) or from the starting grid, so the outcome of a race never reaches
its own forecast.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.plans.common import TEST_YEARS, TRAIN_YEARS, entries, in_years, latest_standings, sources
from paddock.session import bounded_tasks, cut_lineage
from paddock.sources.tables import Sources

FORM_COLUMNS = ("starts", "seconds", "points_before", "last_order", "team_wins")
MODEL_FEATURES = ("from_pit_lane", "grid_closeness", "front_rows", "second_rate", "points_rate", "last_closeness", "team_wins")
FRONT_ROWS = 4
RIDGE = 1e-3


def _driver_form(rows: DataFrame) -> DataFrame:
    """Per driver and race date: the driver's record over earlier dates.

    Entries are summed per date first, so the window holds one row per driver and date.
    """
    dates = rows.groupBy("driverId", "year", "round").agg(
        F.count("*").alias("n"), F.count_if(F.col("positionOrder") == 2).alias("second"), F.sum("points").alias("points"),
        F.max_by("positionOrder", F.struct("raceId", "resultId")).alias("order"))
    by_date = Window.partitionBy("driverId").orderBy("year", "round")
    before = by_date.rowsBetween(Window.unboundedPreceding, -1)
    return dates.select(
        "driverId", "year", "round", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("starts"),
        F.coalesce(F.sum("second").over(before), F.lit(0)).alias("seconds"),
        F.coalesce(F.sum("points").over(before), F.lit(0.0)).alias("points_before"),
        F.lag("order").over(by_date).alias("last_order"))


def _team_form(src: Sources, rows: DataFrame) -> DataFrame:
    """Per team and race date: the team's wins as published after its last earlier race of the season."""
    key = ["constructorId", "year", "round"]
    standings = latest_standings(src).select("raceId", "constructorId", "wins").join(
        src.races.select("raceId", "year", "round"), "raceId")
    dates = standings.select(*key, "raceId", "wins").unionByName(
        rows.select(*key).distinct(), allowMissingColumns=True).groupBy(*key).agg(F.max_by("wins", "raceId").alias("wins"))
    before = Window.partitionBy("constructorId", "year").orderBy("round").rowsBetween(Window.unboundedPreceding, -1)
    return dates.select(*key, F.coalesce(F.last("wins", ignorenulls=True).over(before), F.lit(0)).alias("team_wins"))


def _with_form(src: Sources) -> DataFrame:
    rows = entries(src).select("resultId", "raceId", "driverId", "constructorId", "grid", "positionOrder", "points").join(
        src.races.select("raceId", "year", "round"), "raceId")
    return rows.join(_driver_form(rows), ["driverId", "year", "round"]).join(
        _team_form(src, rows), ["constructorId", "year", "round"])


def prior_form_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each entry's driver and team record before the race; entries of unknown races count nowhere."""
    src = sources(spark, data_dir)
    with bounded_tasks(src.race_results):
        return cut_lineage(_with_form(src).select("resultId", "raceId", "driverId", *FORM_COLUMNS))


def _model_rows(src: Sources) -> DataFrame:
    started = F.col("grid") > 0
    per_start = F.greatest("starts", F.lit(1))
    return _with_form(src).select(
        "resultId", "raceId", "driverId", "year", "positionOrder", (F.col("positionOrder") == 2).cast("double").alias("y"),
        (~started).cast("double").alias("from_pit_lane"),
        F.when(started, 1 / F.greatest("grid", F.lit(1))).otherwise(0.0).alias("grid_closeness"),
        (started & (F.col("grid") <= FRONT_ROWS)).cast("double").alias("front_rows"),
        (F.col("seconds") / per_start).alias("second_rate"), (F.col("points_before") / per_start).alias("points_rate"),
        F.coalesce(1 / F.greatest("last_order", F.lit(1)), F.lit(0.0)).alias("last_closeness"),
        F.col("team_wins").cast("double").alias("team_wins"))


def second_place_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The likeliest runner-up of each 2011-2017 race, by a logistic model of the 1950-2010 entries."""
    src = sources(spark, data_dir)
    with bounded_tasks(src.race_results):
        rows = cut_lineage(_model_rows(src))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=list(MODEL_FEATURES), outputCol="features"),
        LogisticRegression(labelCol="y", regParam=RIDGE),
    ]).fit(rows.where(in_years("year", TRAIN_YEARS)))
    scored = model.transform(rows.where(in_years("year", TEST_YEARS))).withColumn(
        "score", vector_to_array("probability")[1])
    best = scored.groupBy("raceId").agg(F.max_by(
        F.struct("year", "resultId", "driverId", "score", (F.col("positionOrder") == 2).alias("hit")),
        F.struct("score", -F.col("resultId"))).alias("best"))
    return best.select("raceId", "best.*")
