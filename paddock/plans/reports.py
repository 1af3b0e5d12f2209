"""Descriptive reports over the racing tables.

Each function takes the session and the folder holding the source tables and
returns a DataFrame plan; nothing is collected.  All of them are built from
grouped aggregates with map-side partial aggregation, so a hot key (the big
team, a busy season) is pre-reduced in every map task before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions import sentinel_to_null
from paddock.operators.ordered import max_of_earlier
from paddock.operators.relational import column_profile, count_if
from paddock.plans.common import (
    TEST_YEARS,
    TRAIN_YEARS,
    distinct_stops,
    entries,
    in_years,
    latest_standings,
    parse_numeric_text,
    race_years,
    sources,
    typed_entries,
    with_label,
)
from paddock.sources.tables import SCHEMAS, SOURCE_KEYS, SOURCE_NAMES, read_source

SECOND, WIN = 2, 1
WHITE_SPACE = " \t\n\x0b\f\r"


def driver_career_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver: entries, second places, wins, points and first and last season.

    Entries are aggregated before the driver table is joined, so the join sees
    one row per driver instead of one per entry.
    """
    src = sources(spark, data_dir)
    rows = entries(src).select("driverId", "raceId", "positionOrder", "points")
    per_driver = (rows.join(race_years(src), "raceId", "left")
                  .groupBy("driverId")
                  .agg(F.count(F.lit(1)).alias("entries"),
                       count_if(F.col("positionOrder") == SECOND).alias("seconds"),
                       count_if(F.col("positionOrder") == WIN).alias("wins"),
                       F.sum("points").alias("points"),
                       F.min("year").alias("first_year"),
                       F.max("year").alias("last_year")))
    names = src.drivers.select("driverId", "surname")
    return per_driver.join(names, "driverId", "left").select(
        "driverId", "surname", "entries", "seconds", "wins", "points", "first_year", "last_year")


def constructor_season_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's season win total as last published in the standings.

    The latest correction per (race, team) is kept, then per (season, team) the
    row of the season's last round (ties to the larger raceId) is taken with
    ``max_by`` rather than a sort.
    """
    from paddock.plans.common import latest_standings

    src = sources(spark, data_dir)
    kept = latest_standings(src).join(src.races.select("raceId", "year", "round"), "raceId", "inner")
    last = F.struct("round", "raceId")
    return (kept.groupBy("year", "constructorId")
            .agg(F.max_by("wins", last).alias("wins"),
                 F.max_by("points", last).alias("points"),
                 F.count(F.lit(1)).alias("races"))
            .select("year", "constructorId", "wins", "points", "races"))


def grid_vs_finish(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each starting slot converts into a second place or a win."""
    src = sources(spark, data_dir)
    return (entries(src).groupBy("grid")
            .agg(F.count(F.lit(1)).alias("entries"),
                 count_if(F.col("positionOrder") == SECOND).alias("seconds"),
                 count_if(F.col("positionOrder") == WIN).alias("wins"))
            .withColumn("second_rate", F.col("seconds") / F.col("entries")))


def _with_share(counts: DataFrame, count_col: str, share_col: str) -> DataFrame:
    """Add each row's share of the column total.

    The total comes from a window over the already aggregated table, whose size
    is the number of groups, not the number of rows.
    """
    total = F.sum(count_col).over(Window.partitionBy())
    return counts.withColumn(share_col, F.col(count_col) / total)


def status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries per finish status text, with the share of all entries.

    Entries are counted per statusId first; the status names are joined to that
    small table, and unknown ids are grouped under 'unknown'.
    """
    src = sources(spark, data_dir)
    per_id = entries(src).groupBy("statusId").agg(F.count(F.lit(1)).alias("entries"))
    named = per_id.join(src.finish_status, "statusId", "left") \
        .withColumn("status", F.coalesce(F.col("status"), F.lit("unknown")))
    counts = named.groupBy("status").agg(F.sum("entries").cast("long").alias("entries"))
    return _with_share(counts, "entries", "share")


def nationality_second_place_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second-place rate per driver nationality, trimmed and compared without case."""
    src = sources(spark, data_dir)
    drivers = (src.drivers.select("driverId", F.lower(F.btrim("nationality", F.lit(WHITE_SPACE))).alias("nationality"))
               .filter(F.col("nationality").isNotNull()))
    per_driver = (entries(src).groupBy("driverId")
                  .agg(F.count(F.lit(1)).alias("entries"),
                       count_if(F.col("positionOrder") == SECOND).alias("seconds")))
    return (per_driver.join(drivers, "driverId", "inner")
            .groupBy("nationality")
            .agg(F.sum("entries").cast("long").alias("entries"), F.sum("seconds").cast("long").alias("seconds"))
            .withColumn("rate", F.col("seconds") / F.col("entries")))


def race_pit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per race: stops, drivers who stopped, mean stop time and stops over a minute.

    Two aggregation levels instead of a distinct count: per (race, driver) first,
    then per race, both with partial aggregation.
    """
    src = sources(spark, data_dir)
    per_driver = (distinct_stops(src).groupBy("raceId", "driverId")
                  .agg(F.count(F.lit(1)).alias("stops"),
                       F.sum("milliseconds").alias("total_ms"),
                       count_if(F.col("milliseconds") > 60000).alias("long_stops")))
    return (per_driver.groupBy("raceId")
            .agg(F.sum("stops").cast("long").alias("stops"),
                 F.count(F.lit(1)).alias("drivers"),
                 (F.sum("total_ms") / F.sum("stops")).alias("mean_ms"),
                 F.sum("long_stops").cast("long").alias("long_stops")))


def stops_vs_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean pit stops and stop time of second places versus the rest, per season from 2011."""
    src = sources(spark, data_dir)
    per_entry_stops = (distinct_stops(src).groupBy("raceId", "driverId")
                       .agg(F.count(F.lit(1)).alias("stops"), F.sum("milliseconds").alias("stop_ms")))
    rows = (entries(src).select("raceId", "driverId", "positionOrder")
            .join(race_years(src).filter(F.col("year") >= 2011), "raceId", "inner")
            .join(per_entry_stops, ["raceId", "driverId"], "left"))
    rows = with_label(rows).fillna(0, subset=["stops", "stop_ms"])
    return (rows.groupBy("year", "label")
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.avg("stops").alias("mean_stops"),
                 F.avg("stop_ms").alias("mean_stop_ms")))


def team_second_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries and second places per team and season; the big team is a normal group.

    A team holding a large share of rows is reduced by the partial aggregate in
    every map task, so no reducer receives its raw rows.
    """
    src = sources(spark, data_dir)
    return (entries(src).select("raceId", "constructorId", "positionOrder")
            .join(race_years(src), "raceId", "inner")
            .groupBy("year", "constructorId")
            .agg(F.count(F.lit(1)).alias("entries"),
                 count_if(F.col("positionOrder") == SECOND).alias("seconds")))


def late_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries loaded after a later race: some smaller resultId has a later race date.

    A running maximum of race date in resultId order over the whole table,
    computed bucket by bucket (see ``max_of_earlier``).
    """
    src = sources(spark, data_dir)
    rows = (entries(src).select("resultId", "raceId")
            .join(src.races.select("raceId", "date"), "raceId", "inner"))
    scanned = max_of_earlier(rows, ["resultId"], "date", "_latest_before")
    return scanned.filter(F.col("_latest_before") > F.col("date")).select("resultId", "raceId", "date")


def drivers_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries (exact) and distinct drivers (HyperLogLog++, 1% target error) per season."""
    src = sources(spark, data_dir)
    return (entries(src).select("raceId", "driverId")
            .join(race_years(src), "raceId", "inner")
            .groupBy("year")
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.approx_count_distinct("driverId", rsd=0.01).alias("drivers")))


def stop_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of stop duration per season.

    ``percentile_approx`` returns observed values; accuracy 10,000 bounds the
    rank error by 0.01% of the season's stops.
    """
    src = sources(spark, data_dir)
    q = F.percentile_approx("milliseconds", [0.5, 0.9], 10000)
    return (distinct_stops(src).select("raceId", "milliseconds")
            .join(race_years(src), "raceId", "inner")
            .groupBy("year")
            .agg(F.count(F.lit(1)).alias("stops"), q.alias("_q"))
            .select("year", "stops", F.col("_q")[0].cast("long").alias("median_ms"),
                    F.col("_q")[1].cast("long").alias("p90_ms")))


def orphan_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose references point nowhere, one count per check.

    Each check is a left anti join; the planner broadcasts the key side only
    when its measured size is under the threshold.
    """
    src = sources(spark, data_dir)
    ents = entries(src).select("raceId", "driverId", "statusId")
    checks = [
        ("entry_unknown_race", ents.join(src.races.select("raceId"), "raceId", "left_anti")),
        ("entry_unknown_driver", ents.join(src.drivers.select("driverId"), "driverId", "left_anti")),
        ("entry_unknown_status", ents.join(src.finish_status.select("statusId"), "statusId", "left_anti")),
        ("stop_without_entry", distinct_stops(src).join(
            ents.select("raceId", "driverId").distinct(), ["raceId", "driverId"], "left_anti")),
        ("standing_unknown_race", src.constructor_standings.select("raceId")
         .join(src.races.select("raceId"), "raceId", "left_anti")),
    ]
    parts = [df.agg(F.count(F.lit(1)).alias("bad_rows")).select(F.lit(name).alias("check_name"), "bad_rows")
             for name, df in checks]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source: rows stored, distinct rows and keys held by two or more distinct rows."""
    parts = []
    for name, key in SOURCE_KEYS.items():
        df = read_source(spark, data_dir, name)
        # One row per distinct full row, with how often it is stored.
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        per_key = copies.groupBy(*key).agg(F.count(F.lit(1)).alias("_variants"),
                                           F.sum("_copies").alias("_rows"))
        parts.append(per_key.agg(
            F.sum("_rows").cast("long").alias("rows"),
            F.sum("_variants").cast("long").alias("distinct_rows"),
            count_if(F.col("_variants") >= 2).alias("key_conflicts"))
            .select(F.lit(name).alias("table_name"), "rows", "distinct_rows", "key_conflicts"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.fillna(0, subset=["rows", "distinct_rows", "key_conflicts"])


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows as stored (repeats included) and columns of each source table."""
    parts = []
    for name in SOURCE_NAMES:
        df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
        parts.append(df.agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("table_name"), "rows",
                             F.lit(len(df.columns)).cast("int").alias("columns")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def nationality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries per driver nationality exactly as stored, most frequent first."""
    src = sources(spark, data_dir)
    per_driver = entries(src).groupBy("driverId").agg(F.count(F.lit(1)).alias("count"))
    return (per_driver.join(src.drivers.select("driverId", "nationality"), "driverId", "inner")
            .filter(F.col("nationality").isNotNull())
            .groupBy("nationality").agg(F.sum("count").cast("long").alias("count"))
            .orderBy(F.desc("count"), "nationality"))


def nationality_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category codes for the nationalities seen among entries, 0.. in code-point order.

    The distinct values are few, so the final numbering window runs over that
    small set only.
    """
    src = sources(spark, data_dir)
    seen = (entries(src).select("driverId").distinct()
            .join(src.drivers.select("driverId", "nationality"), "driverId", "inner")
            .filter(F.col("nationality").isNotNull())
            .select("nationality").distinct())
    # Binary comparison orders strings by UTF-8 bytes, which is code-point order.
    w = Window.orderBy(F.col("nationality").cast("binary"))
    return seen.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second places and other entries among entries with a car number, most frequent first."""
    src = sources(spark, data_dir)
    rows = with_label(typed_entries(src).filter(F.col("number").isNotNull()))
    return rows.groupBy("label").agg(F.count(F.lit(1)).alias("count")).orderBy(F.desc("count"), "label")


def results_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each race_results column after typing: Spark SQL type and non-null count.

    Columns that stay text count every stored value, the missing-value sentinel included.
    """
    typed = parse_numeric_text(entries(sources(spark, data_dir)))
    return column_profile(typed.select(*SCHEMAS["race_results"].fieldNames()))


def _entries_with_year(spark: SparkSession, data_dir: str) -> DataFrame:
    src = sources(spark, data_dir)
    return (entries(src).select("resultId", "raceId", "driverId", "positionOrder")
            .join(race_years(src), "raceId", "inner"))


def earliest_entries(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` entries in (year, resultId) order; a per-partition top-k."""
    rows = _entries_with_year(spark, data_dir)
    return rows.orderBy("year", "resultId").limit(n).select(
        "resultId", "year", "raceId", "driverId", "positionOrder")


def latest_entries(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The last ``n`` entries in (year, resultId) order, listed in that order."""
    rows = _entries_with_year(spark, data_dir)
    last = rows.orderBy(F.desc("year"), F.desc("resultId")).limit(n)
    return last.orderBy("year", "resultId").select("resultId", "year", "raceId", "driverId", "positionOrder")


def entries_missing_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries dropped by the preparation job for lacking a car number."""
    src = sources(spark, data_dir)
    return typed_entries(src).filter(F.col("number").isNull()).select("resultId", "raceId", "driverId")


def entry_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each entry's {0, 2} label with its race year and the driver's age."""
    from paddock.functions import year_minus_birth_year

    src = sources(spark, data_dir)
    rows = (entries(src).select("resultId", "raceId", "driverId", "positionOrder")
            .join(race_years(src), "raceId", "left")
            .join(src.drivers.select("driverId", "dob"), "driverId", "left"))
    return with_label(rows).select("resultId", "label", "year",
                                   year_minus_birth_year("year", "dob").alias("age"))


def yearly_second_place_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year 1950-2010 and label: entries, mean age and mean pit-stop time."""
    from paddock.functions import year_minus_birth_year
    from paddock.plans.common import stop_summary

    src = sources(spark, data_dir)
    rows = (entries(src).select("raceId", "driverId", "positionOrder")
            .join(race_years(src).filter(in_years("year", TRAIN_YEARS)), "raceId", "inner")
            .join(src.drivers.select("driverId", "dob"), "driverId", "left")
            .join(stop_summary(src).select("raceId", "driverId", "avg_stop_time"), ["raceId", "driverId"], "left"))
    rows = with_label(rows).withColumn("age", year_minus_birth_year("year", "dob"))
    return (rows.groupBy("year", "label")
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.avg("age").alias("mean_age"),
                 F.avg("avg_stop_time").alias("mean_stop_time")))


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """'train' for 1950-2010, 'test' for 2011-2017, else 'none' (also for unknown races)."""
    src = sources(spark, data_dir)
    rows = entries(src).select("resultId", "raceId").join(race_years(src), "raceId", "left")
    split = (F.when(in_years("year", TRAIN_YEARS), "train")
             .when(in_years("year", TEST_YEARS), "test").otherwise("none"))
    return rows.select("resultId", "year", split.alias("split"))


def _clock_millis(text: str, pattern: str) -> Column:
    """Milliseconds of a time whose ``pattern`` has the groups hours, minutes, seconds and thousandths; null if it doesn't fit."""
    hours, minutes, seconds, thousandths = (F.coalesce(F.regexp_extract(text, pattern, k).try_cast("long"), F.lit(0)) for k in range(1, 5))
    return F.when(F.col(text).rlike(pattern), ((hours * 60 + minutes) * 60 + seconds) * 1000 + thousandths)


def result_consistency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks of results and pit stops against themselves: how many things were checked, and how many fail.

    ``runner_up``: a race has exactly one second place.  ``place``: the published place is the finishing order.
    ``winner_time`` and ``stop_time``: the time as text equals the milliseconds.  ``lap_rank``: no two
    entries of a race share a rank.  Text that can't be read fails.
    """
    src = sources(spark, data_dir)
    rows, whole = entries(src), r"^[0-9]+$"

    def checked(table: DataFrame, name: str, right: Column) -> DataFrame:
        return table.agg(F.count("*").alias("checked"), count_if(~F.coalesce(right, F.lit(False))).alias("failed")).select(
            F.lit(name).alias("check_name"), "checked", "failed")

    races = rows.groupBy("raceId").agg(count_if(F.col("positionOrder") == SECOND).alias("seconds"))
    winners = rows.where(F.col("positionOrder") == WIN).where(
        sentinel_to_null("time").isNotNull() & sentinel_to_null("milliseconds").isNotNull())
    ranks = rows.where(F.col("rank").rlike(whole)).groupBy("raceId", F.col("rank").try_cast("decimal(38,0)").alias("rank")).count()
    return reduce(DataFrame.unionByName, [
        checked(races, "runner_up", F.col("seconds") == 1),
        checked(rows.where(F.col("position").rlike(whole)), "place", F.col("position").try_cast("decimal(38,0)") == F.col("positionOrder")),
        checked(winners, "winner_time", _clock_millis("time", r"^([0-9]+):([0-5][0-9]):([0-5][0-9])\.([0-9]{3})$")
                == F.col("milliseconds").try_cast("long")),
        checked(ranks, "lap_rank", F.col("count") == 1),
        checked(distinct_stops(src), "stop_time", _clock_millis("duration", r"^()(?:([0-9]+):)?([0-9]{1,2})\.([0-9]{3})$")
                == F.col("milliseconds")),
    ])


def standings_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's points and wins of the season after every race it entered, beside the published standings.

    Entries are summed per race and team first, so the running sums see one row per race of a team's season.
    """
    src = sources(spark, data_dir)
    per_race = entries(src).groupBy("raceId", "constructorId").agg(
        F.sum("points").alias("own_points"), count_if(F.col("positionOrder") == WIN).alias("own_wins"))
    # Other races with the same round don't count, so the frame ends one round earlier.
    earlier = Window.partitionBy("constructorId", "year").orderBy("round").rangeBetween(Window.unboundedPreceding, -1)
    running = per_race.join(src.races.select("raceId", "year", "round"), "raceId").select("raceId", "constructorId", *(
        (F.coalesce(F.sum(f"own_{c}").over(earlier), F.lit(0)) + F.col(f"own_{c}")).alias(c) for c in ("points", "wins")))
    published = latest_standings(src).select(
        "raceId", "constructorId", F.col("points").alias("published_points"), F.col("wins").alias("published_wins"))
    return running.join(published, ["raceId", "constructorId"], "left")
