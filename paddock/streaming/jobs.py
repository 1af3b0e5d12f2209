"""Continuous versions of the ingestion jobs, on Structured Streaming.

Each job reads Parquet files as they arrive in a source folder, with the
source's declared schema, and keeps its progress in a checkpoint folder, so a
stopped job restarts where it left off.  Every job is started with a trigger
(``available_now`` processes what has arrived and stops, as a scheduled job
would; otherwise it keeps running) and returns the running query.

* ``ingest_results_stream``: typed entries, one row per resultId, appended to a
  Parquet table through the exactly-once file sink.
* ``stop_summary_stream``: a running per (race, driver) stop count, total and
  mean over distinct stop rows, kept in a keyed table.
* ``stop_deliveries_stream``: the earliest delivery of every pit stop, from which
  ``late_stop_report`` counts the stops that came after their race had been summarised.
* ``standings_stream``: every batch of team standings merged into a keyed table,
  latest correction winning.
* ``enrich_entries_stream``: entries joined with the race year and driver
  nationality; entries pointing at an unknown race or driver go to a
  quarantine table with the reason.

Duplicate rows are dropped by streaming deduplication, whose state lives in the
checkpoint; the session's RocksDB state store keeps large key sets on disk.
Writes done in ``foreachBatch`` can be repeated: they merge into a keyed table, or
replace the folder named by the batch id, so a batch replayed after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paddock.functions import text_to_double, text_to_long
from paddock.sources.keyed import KeyedTable
from paddock.sources.tables import SCHEMAS

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

RESULT_COLUMNS = ("resultId", "raceId", "driverId", "positionOrder", "milliseconds", "fastestLapSpeed")
STOP_COLUMNS = ("raceId", "driverId", "stops", "total_ms", "avg_stop_time")
STANDINGS_COLUMNS = ("raceId", "constructorId", "constructorStandingsId", "points", "position", "wins")
ENRICHED_COLUMNS = ("resultId", "raceId", "driverId", "positionOrder", "year", "nationality")


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session already chose a provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def read_arrivals(spark: SparkSession, source: str, folder: str, max_files: int | None = None) -> DataFrame:
    """A stream of the Parquet files arriving in ``folder``, read with ``source``'s schema."""
    reader = spark.readStream.schema(SCHEMAS[source])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def _start(writer, available_now: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def typed_results_stream(arrivals: DataFrame) -> DataFrame:
    """Typed entry columns, each resultId once across all batches and restarts."""
    typed = arrivals.select("resultId", "raceId", "driverId", "positionOrder",
                            text_to_long("milliseconds").alias("milliseconds"),
                            text_to_double("fastestLapSpeed").alias("fastestLapSpeed"))
    return typed.dropDuplicates(["resultId"])


def ingest_results_stream(spark: SparkSession, folder: str, table: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Append typed, deduplicated entries from ``folder`` to the Parquet table ``table``."""
    use_rocksdb_state(spark)
    rows = typed_results_stream(read_arrivals(spark, "race_results", folder))
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", table))
    return _start(writer, available_now)


def stop_totals_stream(arrivals: DataFrame) -> DataFrame:
    """Running per (race, driver) count and total of distinct stop rows."""
    distinct = arrivals.dropDuplicates(list(arrivals.columns))
    return distinct.groupBy("raceId", "driverId").agg(F.count(F.lit(1)).alias("stops"),
                                                      F.sum("milliseconds").alias("total_ms"))


def stop_summary_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, root, ["raceId", "driverId"], "_version")


def stop_summary_stream(spark: SparkSession, folder: str, root: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Keep the per (race, driver) stop summary at ``root`` up to date as stop files arrive.

    The aggregation runs in update mode: each batch emits the new totals of the
    keys it touched, which replace the stored rows of those keys.
    """
    use_rocksdb_state(spark)
    table = stop_summary_table(spark, root)

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("raceId", "driverId", F.col("stops").cast("long"), F.col("total_ms").cast("long"),
                            F.expr("total_ms div stops").cast("long").alias("avg_stop_time"))
        table.merge(rows)

    query = (stop_totals_stream(read_arrivals(spark, "pit_stops", folder)).writeStream.outputMode("update")
             .option("checkpointLocation", checkpoint).foreachBatch(merge))
    return _start(query, available_now)


def current_stop_summary(spark: SparkSession, root: str) -> DataFrame | None:
    current = stop_summary_table(spark, root).current()
    return None if current is None else current.select(*STOP_COLUMNS)


def stop_deliveries_stream(spark: SparkSession, folder: str, log: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Log the earliest delivery of every distinct stop, and every delivery, under ``log``.

    State is keyed by the whole stop.  A batch logs only stops that are new or turn out to have been delivered
    earlier than known, so counts given before are corrected, in whatever order deliveries come.
    """
    use_rocksdb_state(spark)
    arrivals = read_arrivals(spark, "stop_deliveries", folder)
    stop = F.struct(*(f.name for f in SCHEMAS["pit_stops"].fields))
    # A delivery counts even if all of its stops are known: it is a key without a stop.
    keys = arrivals.select("deliveryId", F.explode(F.array(F.struct(stop.alias("stop"), F.lit(None).cast("long").alias("delivery")), F.struct(
        F.lit(None).cast(SCHEMAS["pit_stops"]).alias("stop"), F.col("deliveryId").alias("delivery")))).alias("key"))
    earliest = keys.groupBy("key").agg(F.min("deliveryId").alias("deliveryId"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select("key.stop", "deliveryId").write.mode("overwrite").parquet(f"{log}/batch={batch_id}")
    return _start(earliest.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write), available_now)


def late_stop_report(spark: SparkSession, log: str) -> DataFrame:
    """Per delivery: stops that it brought first, those of races that an earlier delivery had, and the number of such races."""
    logged = spark.read.parquet(log)
    stops = logged.where("stop is not null").groupBy("stop").agg(F.min("deliveryId").alias("deliveryId")).select("stop.raceId", "deliveryId")
    counted = stops.groupBy("deliveryId", "raceId").agg(F.count("*").alias("stops"))
    began = counted.groupBy("raceId").agg(F.min("deliveryId").alias("first"))
    late = F.col("deliveryId") > F.col("first")
    totals = counted.join(began, "raceId").groupBy("deliveryId").agg(
        F.sum("stops").alias("stops"), F.sum(F.when(late, F.col("stops"))).alias("late_stops"), F.count_if(late).alias("late_races"))
    return logged.where("stop is null").select("deliveryId").distinct().join(totals, "deliveryId", "left").select(
        "deliveryId", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("stops", "late_stops", "late_races")))


def standings_stream(spark: SparkSession, folder: str, root: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Merge each arriving batch of standings into the keyed table at ``root``."""
    table = KeyedTable(spark, root, ["raceId", "constructorId"], "constructorStandingsId")

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch.select(*STANDINGS_COLUMNS))

    query = (read_arrivals(spark, "constructor_standings", folder).writeStream
             .option("checkpointLocation", checkpoint).foreachBatch(merge))
    return _start(query, available_now)


def enrich_entries_stream(spark: SparkSession, folder: str, races: DataFrame, drivers: DataFrame,
                          table: str, quarantine: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Join arriving entries with race year and driver nationality; quarantine orphans.

    ``races`` and ``drivers`` are read whole (static sides of a stream-static
    join; the planner broadcasts them when they are small).  Output batches go
    to ``<table>/batch=<id>`` and ``<quarantine>/batch=<id>``.
    """
    use_rocksdb_state(spark)
    entries = read_arrivals(spark, "race_results", folder).select("resultId", "raceId", "driverId",
                                                                  "positionOrder").dropDuplicates(["resultId"])
    race_side = races.select("raceId", "year").dropDuplicates(["raceId"]).withColumn("_race", F.lit(True))
    driver_side = drivers.select("driverId", "nationality").dropDuplicates(["driverId"]) \
        .withColumn("_driver", F.lit(True))
    joined = entries.join(race_side, "raceId", "left").join(driver_side, "driverId", "left")
    race_ok, driver_ok = F.col("_race").isNotNull(), F.col("_driver").isNotNull()
    reason = (F.when(~race_ok & ~driver_ok, "unknown_race_and_driver")
              .when(~race_ok, "unknown_race").when(~driver_ok, "unknown_driver"))
    classified = joined.withColumn("reason", reason)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        batch.filter(F.col("reason").isNull()).select(*ENRICHED_COLUMNS) \
            .write.mode("overwrite").parquet(f"{table}/batch={batch_id}")
        batch.filter(F.col("reason").isNotNull()).select("resultId", "raceId", "driverId", "positionOrder",
                                                         "reason") \
            .write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")
        batch.unpersist()

    query = classified.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _start(query, available_now)
