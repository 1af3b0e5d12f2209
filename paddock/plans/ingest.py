"""Ingestion: raw sources to typed tables, with orphans set aside.

Every job reads with a declared schema, writes its typed table (and a
quarantine table where rows can be orphans) in overwrite mode, so a rerun
replaces its outputs, and returns the typed table as written.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions import sentinel_to_null, text_to_long
from paddock.plans.common import distinct_stops, latest_standings, sources, typed_entries
from paddock.session import bounded_tasks, held, output_path
from paddock.sources.keyed import KeyedTable

RESULT_COLUMNS = ("resultId", "raceId", "driverId", "constructorId", "number", "grid", "position",
                  "positionText", "positionOrder", "points", "laps", "time", "milliseconds", "fastestLap",
                  "rank", "fastestLapTime", "fastestLapSpeed", "statusId")


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def ingest_race_results_to(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Typed, deduplicated entries whose race and driver exist; the rest quarantined.

    The two existence checks are left joins against the key columns only, so
    each entry is classified in one pass; the quarantine keeps the reason.
    """
    src = sources(spark, data_dir)
    races = src.races.select("raceId").distinct().withColumn("_race_ok", F.lit(True))
    drivers = src.drivers.select("driverId").distinct().withColumn("_driver_ok", F.lit(True))
    rows = (typed_entries(src).join(races, "raceId", "left").join(drivers, "driverId", "left"))
    race_ok = F.coalesce(F.col("_race_ok"), F.lit(False))
    driver_ok = F.coalesce(F.col("_driver_ok"), F.lit(False))
    reason = (F.when(~race_ok & ~driver_ok, "both")
              .when(~race_ok, "unknown_race").when(~driver_ok, "unknown_driver"))
    classified = rows.withColumn("reason", reason).select(*RESULT_COLUMNS, "reason")
    with bounded_tasks(src.race_results), held(classified):
        _write(classified.filter(F.col("reason").isNull()).select(*RESULT_COLUMNS), f"{out_dir}/race_results")
        _write(classified.filter(F.col("reason").isNotNull()), f"{out_dir}/race_results_quarantine")
    return spark.read.parquet(f"{out_dir}/race_results")


def ingest_pit_stops_to(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Distinct stops with a matching entry; stops without one are quarantined."""
    src = sources(spark, data_dir)
    keys = src.race_results.select("raceId", "driverId").distinct()
    stops = distinct_stops(src)
    _write(stops.join(keys, ["raceId", "driverId"], "left_semi"), f"{out_dir}/pit_stops")
    _write(stops.join(keys, ["raceId", "driverId"], "left_anti").withColumn("reason", F.lit("no_entry")),
           f"{out_dir}/pit_stops_quarantine")
    return spark.read.parquet(f"{out_dir}/pit_stops")


def ingest_constructor_standings_to(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """One current standings row per (race, team): the highest id wins."""
    src = sources(spark, data_dir)
    kept = latest_standings(src).select("raceId", "constructorId", "constructorStandingsId", "points",
                                        "position", "positionText", "wins")
    _write(kept, f"{out_dir}/constructor_standings")
    return spark.read.parquet(f"{out_dir}/constructor_standings")


def ingest_races_to(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Races with the start-time sentinel turned into null."""
    races = sources(spark, data_dir).races.withColumn("time", sentinel_to_null("time"))
    _write(races, f"{out_dir}/races")
    return spark.read.parquet(f"{out_dir}/races")


def ingest_drivers_to(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Drivers with number parsed to bigint and the code sentinel nulled.

    Names and nationality are kept byte for byte (case, spaces, accents).
    """
    drivers = sources(spark, data_dir).drivers.withColumns(
        {"number": text_to_long("number"), "code": sentinel_to_null("code")}).drop("url")
    _write(drivers, f"{out_dir}/drivers")
    return spark.read.parquet(f"{out_dir}/drivers")


def ingest_race_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_race_results_to(spark, data_dir, output_path(spark, "ingest"))


def ingest_pit_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_pit_stops_to(spark, data_dir, output_path(spark, "ingest"))


def ingest_constructor_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_constructor_standings_to(spark, data_dir, output_path(spark, "ingest"))


def ingest_races(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_races_to(spark, data_dir, output_path(spark, "ingest"))


def ingest_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_drivers_to(spark, data_dir, output_path(spark, "ingest"))


STANDINGS_KEY = ["raceId", "constructorId"]
UPSERT_COLUMNS = ("raceId", "constructorId", "constructorStandingsId", "points", "wins")


def standings_table(spark: SparkSession, root: str, columns=UPSERT_COLUMNS) -> KeyedTable:
    """The keyed standings table at ``root``: one row per (race, team), latest correction wins."""
    return KeyedTable(spark, root, STANDINGS_KEY, "constructorStandingsId")


def upsert_standings(spark: SparkSession, data_dir: str, root: str, columns=UPSERT_COLUMNS) -> DataFrame:
    """Merge the standings source into the keyed table at ``root`` and return its content.

    A key new to the table is inserted; a stored row is replaced only by a row
    with a larger constructorStandingsId.  Running the job again, or merging
    sources in another order, leaves the same content.
    """
    table = standings_table(spark, root)
    table.merge(sources(spark, data_dir).constructor_standings.select(*columns))
    return table.current()


def standings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the standings source into the table kept for its folder."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return upsert_standings(spark, data_dir, output_path(spark, "standings_keyed", tag))
