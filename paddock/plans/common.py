"""Racing-table derivations shared by the jobs.

``entries`` is the race-results table with repeated rows dropped; ``typed`` parses
its numeric text columns.  The other helpers add the per-entry facts the
reports and the feature table join in (stop summaries, the latest team standing,
race year, driver attributes).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.functions import (
    second_place_label,
    sentinel_to_null,
    text_to_double,
    text_to_long,
    year_minus_birth_year,
)
from paddock.operators.relational import distinct_by_key, keyed_sum_summary, latest_per_key
from paddock.sources.tables import Sources

TRAIN_YEARS = (1950, 2010)
TEST_YEARS = (2011, 2017)

# Numeric text columns of race_results and the type each parses to.
RESULT_LONG_TEXT = ("number", "position", "milliseconds", "fastestLap", "rank")
RESULT_DOUBLE_TEXT = ("fastestLapSpeed",)
RESULT_PLAIN_TEXT = ("time", "positionText", "fastestLapTime")

# The eight features the explanatory models use, in model order.
EXPLANATORY_FEATURES = ("points", "milliseconds", "rank", "constructorId", "fastestLapSpeed",
                        "statusId", "constructor_wins", "age")

# The twelve entry columns the neighbour imputer measures distance on; the last
# four are the ones it fills.
KNN_COLUMNS = ("raceId", "driverId", "constructorId", "number", "grid", "positionOrder", "points",
               "laps", "milliseconds", "fastestLap", "rank", "fastestLapSpeed")
KNN_TARGETS = ("milliseconds", "fastestLap", "rank", "fastestLapSpeed")


def sources(spark, data_dir: str) -> Sources:
    return Sources(spark, data_dir)


def entries(src: Sources) -> DataFrame:
    """race_results with repeated rows dropped (rows sharing resultId are copies)."""
    return distinct_by_key(src.race_results, ["resultId"])


def parse_numeric_text(df: DataFrame) -> DataFrame:
    """Numbers stored as text become numbers; sentinel and malformed cells become null."""
    changes: dict[str, Column] = {c: text_to_long(c) for c in RESULT_LONG_TEXT}
    return df.withColumns(changes | {c: text_to_double(c) for c in RESULT_DOUBLE_TEXT})


def typed_results(df: DataFrame) -> DataFrame:
    """Parsed numbers, and null for the sentinel in the other text columns."""
    return parse_numeric_text(df).withColumns({c: sentinel_to_null(c) for c in RESULT_PLAIN_TEXT})


def typed_entries(src: Sources) -> DataFrame:
    """Typed race_results with repeated rows dropped.

    Copies are dropped after parsing: numbers are aggregated in place, texts only after a sort.
    """
    return distinct_by_key(typed_results(src.race_results), ["resultId"])


def base_entries(src: Sources) -> DataFrame:
    """Typed entries that have a car number: the preparation job's only row drop."""
    return typed_entries(src).filter(F.col("number").isNotNull())


def distinct_stops(src: Sources) -> DataFrame:
    """pit_stops with exact repeated rows counted once."""
    return src.pit_stops.distinct()


def stop_summary(src: Sources, count_rows: bool = False) -> DataFrame:
    """Per (raceId, driverId): stop_count and the truncated avg_stop_time.

    By default stop_count sums the stop ordinals, as the original preparation did
    (three stops give 6); ``count_rows`` counts stops instead.
    """
    count_expr = F.lit(1) if count_rows else F.col("stop")
    return keyed_sum_summary(distinct_stops(src), ["raceId", "driverId"], count_expr,
                             "milliseconds", "stop_count", "avg_stop_time")


def latest_standings(src: Sources) -> DataFrame:
    """One standings row per (raceId, constructorId): the highest constructorStandingsId."""
    return latest_per_key(src.constructor_standings, ["raceId", "constructorId"], "constructorStandingsId")


def constructor_wins(src: Sources) -> DataFrame:
    return latest_standings(src).select("raceId", "constructorId", F.col("wins").alias("constructor_wins"))


def race_years(src: Sources) -> DataFrame:
    return src.races.select("raceId", "year")


def with_year(df: DataFrame, src: Sources, how: str = "left") -> DataFrame:
    return df.join(race_years(src), "raceId", how)


def with_label(df: DataFrame, name: str = "label") -> DataFrame:
    return df.withColumn(name, second_place_label("positionOrder"))


def in_years(col: str, years: tuple[int, int]) -> Column:
    return F.col(col).between(years[0], years[1])


def race_entry_wide(src: Sources, entry_rows: DataFrame | None = None) -> DataFrame:
    """One wide row per entry: stop summary, team wins, race year, driver nationality and age.

    All joins are left joins, so every entry is kept; SQL null keys never match.
    Join methods are left to the planner and adaptive execution, which broadcast
    a side only when its measured size is under the session threshold.
    """
    rows = entry_rows if entry_rows is not None else typed_entries(src)
    drivers = src.drivers.select("driverId", "dob", "nationality")
    wide = (rows
            .join(stop_summary(src), ["raceId", "driverId"], "left")
            .join(constructor_wins(src), ["raceId", "constructorId"], "left")
            .join(race_years(src), "raceId", "left")
            .join(drivers, "driverId", "left"))
    return wide.withColumn("age", year_minus_birth_year("year", "dob")).drop("dob")


def explanatory_rows(src: Sources, years: tuple[int, int] = TRAIN_YEARS) -> DataFrame:
    """Entries with a car number in ``years`` and all eight explanatory features present.

    constructor_wins defaults to 0 when the team has no standings row; label is
    the {0, 2} second-place label and y its {0, 1} recoding.
    """
    rows = base_entries(src).join(race_years(src), "raceId", "inner").filter(in_years("year", years))
    drivers = src.drivers.select("driverId", "dob")
    rows = (rows.join(constructor_wins(src), ["raceId", "constructorId"], "left")
            .join(drivers, "driverId", "left")
            .withColumn("constructor_wins", F.coalesce(F.col("constructor_wins"), F.lit(0)).cast("long"))
            .withColumn("age", year_minus_birth_year("year", "dob")))
    rows = with_label(rows).withColumn("y", (F.col("label") == 2).cast("int"))
    complete = F.lit(True)
    for c in EXPLANATORY_FEATURES:
        complete = complete & F.col(c).isNotNull()
    return rows.filter(complete).select("resultId", "year", *EXPLANATORY_FEATURES, "label", "y")
