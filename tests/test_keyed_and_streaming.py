"""The keyed merge and the streaming jobs, on small tables the tests build."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F

from paddock.sources.keyed import KeyedTable
from paddock.sources.tables import SCHEMAS
from paddock.streaming import jobs

STANDINGS = ["constructorStandingsId", "raceId", "constructorId", "points", "position", "positionText", "wins"]


def _standings(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["constructor_standings"])


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_keyed_merge_is_idempotent_and_order_free(spark, scratch):
    a = [(1, 10, 1, 5.0, 1, "1", 1), (2, 10, 2, 3.0, 2, "2", 0)]
    b = [(5, 10, 1, 9.0, 1, "1", 2), (3, 11, 1, 1.0, 1, "1", 0)]
    c = [(4, 10, 1, 7.0, 1, "1", 1)]  # an older correction arriving last
    cols = ["raceId", "constructorId", "constructorStandingsId", "points", "wins"]
    results = []
    for order in ([a, b, c], [c, b, a], [b, a, c, b, a]):
        table = KeyedTable(spark, os.path.join(scratch, "keyed", uuid.uuid4().hex), ["raceId", "constructorId"],
                           "constructorStandingsId")
        for batch in order:
            table.merge(_standings(spark, batch).select(*cols))
        results.append(_rows(table.current(), cols))
    assert results[0] == results[1] == results[2]
    assert results[0] == [(10, 1, 5, 9.0, 2), (10, 2, 2, 3.0, 0), (11, 1, 3, 1.0, 0)]


def test_a_stream_with_a_new_checkpoint_keeps_the_table(spark, scratch):
    run = os.path.join(scratch, "standings_again", uuid.uuid4().hex)
    for folder, rows in (("a", [(1, 1, 1, 4.0, 1, "1", 1)]), ("b", [(2, 1, 2, 1.0, 2, "2", 0)])):
        _deliver(spark, rows, "constructor_standings", f"{run}/{folder}")
        jobs.standings_stream(spark, f"{run}/{folder}", f"{run}/table", f"{run}/ckpt-{folder}").awaitTermination()
    table = KeyedTable(spark, f"{run}/table", ["raceId", "constructorId"], "constructorStandingsId")
    assert _rows(table.current(), ["constructorId", "wins"]) == [(1, 1), (2, 0)]


def _deliver(spark, rows, schema_name, folder):
    spark.createDataFrame(rows, SCHEMAS[schema_name]).coalesce(1).write.mode("append").parquet(folder)


def test_results_stream_restart_has_no_loss_or_duplicates(spark, scratch):
    run = os.path.join(scratch, "results_stream", uuid.uuid4().hex)
    incoming, table, ckpt = f"{run}/in", f"{run}/table", f"{run}/ckpt"
    row = lambda rid, ms, speed: (rid, 1, 1, 1, "1", 1, "1", "1", 1, 0.0, 1, None, ms, None, None, None, speed, 1)
    _deliver(spark, [row(1, "100", "200.5"), row(2, "\\N", "x"), row(1, "100", "200.5")], "race_results", incoming)
    jobs.ingest_results_stream(spark, incoming, table, ckpt).awaitTermination()
    _deliver(spark, [row(2, "\\N", "x"), row(3, "12.9", "\\N")], "race_results", incoming)
    jobs.ingest_results_stream(spark, incoming, table, ckpt).awaitTermination()
    got = _rows(spark.read.parquet(table), ["resultId", "milliseconds", "fastestLapSpeed"])
    assert got == [(1, 100, 200.5), (2, None, None), (3, 12, None)]


def test_stop_summary_stream_counts_distinct_rows_once(spark, scratch):
    run = os.path.join(scratch, "stop_stream", uuid.uuid4().hex)
    incoming = f"{run}/in"
    stop = lambda race, drv, n, ms: (race, drv, n, 10 + n, "12:00", str(ms / 1000), ms)
    _deliver(spark, [stop(1, 1, 1, 2000), stop(1, 1, 2, 3001), stop(1, 1, 1, 2000)], "pit_stops", incoming)
    jobs.stop_summary_stream(spark, incoming, f"{run}/table", f"{run}/ckpt").awaitTermination()
    _deliver(spark, [stop(1, 1, 1, 2000), stop(1, 1, 3, 4000), stop(2, 5, 1, 999)], "pit_stops", incoming)
    jobs.stop_summary_stream(spark, incoming, f"{run}/table", f"{run}/ckpt").awaitTermination()
    got = _rows(jobs.current_stop_summary(spark, f"{run}/table"), list(jobs.STOP_COLUMNS))
    assert got == [(1, 1, 3, 9001, 3000), (2, 5, 1, 999, 999)]


def test_standings_stream_keeps_latest_correction(spark, scratch):
    run = os.path.join(scratch, "standings_stream", uuid.uuid4().hex)
    incoming = f"{run}/in"
    _deliver(spark, [(7, 1, 1, 4.0, 1, "1", 1), (2, 1, 2, 1.0, 2, "2", 0)], "constructor_standings", incoming)
    jobs.standings_stream(spark, incoming, f"{run}/table", f"{run}/ckpt").awaitTermination()
    _deliver(spark, [(3, 1, 1, 9.0, 1, "1", 5), (7, 1, 1, 4.0, 1, "1", 1), (9, 1, 2, 2.0, 1, "1", 1)],
             "constructor_standings", incoming)
    jobs.standings_stream(spark, incoming, f"{run}/table", f"{run}/ckpt").awaitTermination()
    table = KeyedTable(spark, f"{run}/table", ["raceId", "constructorId"], "constructorStandingsId")
    got = _rows(table.current(), list(jobs.STANDINGS_COLUMNS))
    assert got == [(1, 1, 7, 4.0, 1, 1), (1, 2, 9, 2.0, 1, 1)]


def test_enrich_stream_quarantines_orphans(spark, scratch):
    run = os.path.join(scratch, "enrich_stream", uuid.uuid4().hex)
    incoming = f"{run}/in"
    # The reference tables are read whole from Parquet, as the job reads them in use.
    spark.createDataFrame([(1, 2001, 1, 1, "GP", None, "\\N", "u")], SCHEMAS["races"]) \
        .write.parquet(f"{run}/races")
    spark.createDataFrame([(1, "a", "\\N", "\\N", "A", "B", None, None, "u")], SCHEMAS["drivers"]) \
        .write.parquet(f"{run}/drivers")
    races, drivers = spark.read.parquet(f"{run}/races"), spark.read.parquet(f"{run}/drivers")
    row = lambda rid, race, drv: (rid, race, drv, 1, "1", 1, "1", "1", 2, 0.0, 1, None, None, None, None, None,
                                  None, 1)
    _deliver(spark, [row(1, 1, 1), row(2, 9, 1), row(3, 1, 9)], "race_results", incoming)
    start = lambda: jobs.enrich_entries_stream(spark, incoming, races, drivers, f"{run}/table", f"{run}/q",
                                               f"{run}/ckpt")
    start().awaitTermination()
    _deliver(spark, [row(1, 1, 1), row(4, 1, 1)], "race_results", incoming)
    start().awaitTermination()
    assert _rows(spark.read.parquet(f"{run}/table"), list(jobs.ENRICHED_COLUMNS)) == [
        (1, 1, 1, 2, 2001, None), (4, 1, 1, 2, 2001, None)]
    assert _rows(spark.read.parquet(f"{run}/q"), ["resultId", "reason"]) == [
        (2, "unknown_race"), (3, "unknown_driver")]
    assert spark.read.parquet(f"{run}/q").filter(F.col("reason").isNull()).count() == 0
