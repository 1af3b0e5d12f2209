"""The preparation job's steps, from raw tables toward the feature table.

Order matters and follows the original job: rows without a car number are
dropped first, so they are neither neighbour donors nor part of a driver mean;
the forward fill carries unrounded driver means; rounding comes last.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.functions import round_half_even, second_place_label, truncate_to_long
from paddock.operators.grouped import grouped_transform
from paddock.operators.imputation import constant_fill, forward_fill, group_mean_fill
from paddock.operators.relational import category_codes, column_profile, distinct_by_key
from paddock.plans.common import KNN_COLUMNS, KNN_TARGETS, base_entries, race_entry_wide as _wide, sources, \
    stop_summary as _stops, typed_entries, typed_results
from paddock.plans.neighbours import knn_impute
from paddock.session import cut_lineage, output_path
from paddock.sources.keyed import path_complete
from paddock.sources.tables import source_path
from paddock.sources.csv import csv_scan, csv_sink

WIDE_COLUMNS = ("resultId", "raceId", "driverId", "constructorId", "number", "grid", "positionOrder", "points",
                "laps", "milliseconds", "rank", "fastestLapSpeed", "statusId", "stop_count", "avg_stop_time",
                "constructor_wins", "year", "nationality", "age")


def stop_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (raceId, driverId): summed stop ordinals and truncated total time per that sum."""
    return _stops(sources(spark, data_dir))


def stop_summary_counted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (raceId, driverId): number of stops and truncated mean stop time."""
    return _stops(sources(spark, data_dir), count_rows=True)


def race_entry_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries joined with stop summary, team wins, race year and driver attributes."""
    return _wide(sources(spark, data_dir)).select(*WIDE_COLUMNS)


def _entry_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    src = sources(spark, data_dir)
    return (base_entries(src).select("resultId", "raceId", "driverId")
            .join(_stops(src), ["raceId", "driverId"], "left"))


def driver_mean_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing stop_count / avg_stop_time filled with the driver's mean over base rows."""
    rows = _entry_stops(spark, data_dir)
    filled = group_mean_fill(rows, ["driverId"], ["stop_count", "avg_stop_time"])
    return filled.select("resultId", "driverId", "stop_count", "avg_stop_time")


def stop_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Driver-mean fill, then a whole-table forward fill in resultId order, then rounding."""
    filled = driver_mean_fill(spark, data_dir)
    carried = forward_fill(filled, ["resultId"], ["stop_count", "avg_stop_time"])
    return carried.select("resultId", round_half_even("stop_count", 1).alias("stop_count"),
                          round_half_even("avg_stop_time", 3).alias("avg_stop_time"))


def feature_table_stop_fill_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season and stop column, where the entries' values come from, as shares of all entries.

    An entry has its own stop rows, else its driver's mean, else the value carried down from
    an earlier entry, else the first value that follows.
    """
    cols = ["stop_count", "avg_stop_time"]
    rows = _entry_stops(spark, data_dir)
    filled = driver_mean_fill(spark, data_dir)
    firsts = filled.agg(*(F.min(F.when(F.col(c).isNotNull(), F.col("resultId"))).alias(c) for c in cols)).first()
    own = rows.select("resultId", "raceId", *(F.col(c).isNotNull().alias(f"_own_{c}") for c in cols))

    def source(c: str):
        return F.when(F.col(f"_own_{c}"), "stop_rows").when(F.col(c).isNotNull(), "driver_mean").when(
            F.col("resultId") > F.lit(firsts[c]), "carried").otherwise("leading_fill")
    sourced = own.join(filled, "resultId").join(sources(spark, data_dir).races.select("raceId", "year"), "raceId").select(
        "year", *(source(c).alias(c) for c in cols)).unpivot(["year"], cols, "column_name", "source")
    return sourced.groupBy("year", "column_name").agg(F.count("*").alias("entries"), *(
        (F.count_if(F.col("source") == name) / F.count("*")).alias(name) for name in ("stop_rows", "driver_mean", "carried", "leading_fill")))


def _relative(values):
    """Standard scores within a group; 0 where all values are equal."""
    values = values.to_numpy()
    known = values[~np.isnan(values)]
    spread = known.std() if len(known) and known.max() > known.min() else 0
    return (values - known.mean()) / spread if spread > 0 else values * 0.0


def race_relative_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Race time and lap speed of each entry against the others of its race, comparable between circuits."""
    rows = typed_entries(sources(spark, data_dir)).select(
        "resultId", "raceId", F.col("milliseconds").alias("relative_time"), F.col("fastestLapSpeed").alias("relative_speed"))
    scored = grouped_transform(rows, ["raceId"], "resultId", ["relative_time", "relative_speed"], _relative)
    return scored.withColumns({c: F.nanvl(c, F.lit(None).cast("double")) for c in ("relative_time", "relative_speed")})


EXPORT_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()), T.StructField("raceId", T.LongType()),
    T.StructField("driverId", T.LongType()), T.StructField("positionOrder", T.LongType()),
    T.StructField("points", T.DoubleType()), T.StructField("milliseconds", T.LongType()),
    T.StructField("fastestLapSpeed", T.DoubleType()),
])


def export_entries_csv(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Write typed entries as a headed CSV folder (replacing it) and read it back."""
    rows = typed_entries(sources(spark, data_dir)).select(
        F.col("resultId").alias("row_id"), "raceId", "driverId", "positionOrder", "points",
        "milliseconds", "fastestLapSpeed")
    csv_sink(rows, path)
    return csv_scan(spark, path, EXPORT_SCHEMA)


def entries_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_entries_csv(spark, data_dir, output_path(spark, "exports", "entries_csv"))


# Columns of the published feature table, in order: the entry's id, eighteen
# features and the {0, 2} second-place label.
FEATURE_COLUMNS = ("row_id", "raceId", "driverId", "constructorId", "number", "grid", "points", "laps",
                   "milliseconds", "fastestLap", "rank", "fastestLapSpeed", "statusId", "stop_count",
                   "avg_stop_time", "constructor_wins", "year", "nationality", "age", "position")


FEATURE_SOURCES = ("race_results", "pit_stops", "constructor_standings", "races", "drivers")


def complete_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw tables to the complete, labelled feature table (not yet written).

    Steps, in the order that decides the values:

    1. one wide row per entry (stop summary, team wins, year, nationality, age);
    2. nationality replaced by its category code, fitted over all wide rows
       (a missing nationality is -1);
    3. rows without a car number dropped, so they are neither neighbour donors
       nor part of a driver mean;
    4. race time, fastest lap, lap rank and lap speed filled from the five
       nearest rows (times, laps and ranks truncated, speed rounded to three
       decimals);
    5. missing team wins set to 0;
    6. missing stop count and stop time set to the driver's mean, the rest
       carried down in entry order (rows before the first known value take that
       value), then rounded to one and three decimals;
    7. a missing age set to the mean age of the race year, or of all years, rounded;
    8. entries of a race that the races table lacks left out;
    9. finishing place replaced by the label ``position``: 2 for second, else 0.
    """
    src = sources(spark, data_dir)
    # The joined rows are stored once, without texts that the table does not publish; codes are fitted and joined from there.
    wide = cut_lineage(_wide(src).select(*WIDE_COLUMNS, "fastestLap"))
    base = category_codes(wide, "nationality", "nationality").filter(F.col("number").isNotNull())
    fills = knn_impute(base, "resultId", KNN_COLUMNS, KNN_TARGETS).select(
        "resultId", *[F.col(t).alias(f"_fill_{t}") for t in KNN_TARGETS])
    rounding = {"milliseconds": truncate_to_long, "fastestLap": truncate_to_long, "rank": truncate_to_long,
                "fastestLapSpeed": lambda c: round_half_even(c, 3)}
    lap = base.join(fills, "resultId", "left").withColumns(
        {t: F.coalesce(F.col(t), rounding[t](f"_fill_{t}")) for t in KNN_TARGETS}).drop(
        *[f"_fill_{t}" for t in KNN_TARGETS])
    # The neighbour fill is the costly step; store its result once so the
    # sizing passes of the forward fill and a lost executor do not rerun it.
    lap = cut_lineage(constant_fill(lap, ["constructor_wins"], 0))
    stops = group_mean_fill(lap, ["driverId"], ["stop_count", "avg_stop_time"])
    # The next steps read the rows several times, so the carried values are stored too.
    stops = cut_lineage(forward_fill(stops, ["resultId"], ["stop_count", "avg_stop_time"]))
    stops = fill_leading(stops, "resultId", ["stop_count", "avg_stop_time"])
    stops = stops.filter(F.col("year").isNotNull())
    stops = group_mean_fill(stops, ["year"], ["age"])
    overall = stops.agg(F.avg("age")).first()[0]
    stops = constant_fill(stops, ["age"], overall).withColumn("age", round_half_even("age", 0).cast("long"))
    out = stops.withColumns({
        "stop_count": round_half_even("stop_count", 1),
        "avg_stop_time": round_half_even("avg_stop_time", 3),
        "position": second_place_label("positionOrder"),
    })
    return out.withColumnRenamed("resultId", "row_id").select(*FEATURE_COLUMNS)


def fill_leading(df: DataFrame, order_col: str, cols) -> DataFrame:
    """Fill the nulls a forward fill leaves at the top with each column's first known value.

    One aggregate finds, per column, the value at the smallest ``order_col``
    among rows where it is present; only those scalars reach the driver.
    """
    firsts = df.agg(*[F.min_by(c, F.when(F.col(c).isNotNull(), F.col(order_col))).alias(c) for c in cols]).first()
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(firsts[c])) for c in cols})


def build_feature_table(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Write the complete feature table as Parquet at ``path`` (replacing it) and read it back.

    Entries of unknown races go to ``<path>_quarantine`` with the reason.  Reading
    the written table back cuts the long preparation lineage, so the modelling jobs
    and a lost executor start from the stored table.
    """
    src = sources(spark, data_dir)
    known = src.races.where("year is not null").select("raceId")
    # Copies are dropped after the join, from the few entries of unknown races.
    unknown = typed_results(src.race_results.join(known, "raceId", "left_anti")).where("number is not null")
    distinct_by_key(unknown, ["resultId"]).withColumn("reason", F.lit("unknown_race")) \
        .write.mode("overwrite").parquet(f"{path}_quarantine")
    complete_feature_table(spark, data_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def published_feature_table_path(spark: SparkSession, data_dir: str) -> str:
    """Where the preparation job publishes the feature table of ``data_dir``.

    The path follows the name, size and modification time of every source file, so
    a changed source leads to a new table, never to the old one.
    """
    paths = [source_path(data_dir, name) for name in FEATURE_SOURCES]
    files = spark.read.format("binaryFile").load(paths).select("path", "length", "modificationTime").collect()
    tag = hashlib.sha1(repr(sorted(map(tuple, files))).encode()).hexdigest()[:16]
    return output_path(spark, "feature_table", tag)


def feature_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and publish the feature table that the modelling jobs read."""
    return build_feature_table(spark, data_dir, published_feature_table_path(spark, data_dir))


def published_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published feature table of ``data_dir``; built first if no complete one exists."""
    path = published_feature_table_path(spark, data_dir)
    if path_complete(spark, path):
        return spark.read.parquet(path)
    return build_feature_table(spark, data_dir, path)


def feature_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, filled cells and nulls of each column of the published feature table."""
    return column_profile(published_feature_table(spark, data_dir))


def export_feature_table_csv(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Publish the complete feature table as one headed CSV folder with a named row_id."""
    table = published_feature_table(spark, data_dir)
    csv_sink(table, path)
    return csv_scan(spark, path, table.schema)


def feature_table_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_feature_table_csv(spark, data_dir, output_path(spark, "exports", "feature_table_csv"))
