"""The runner-up forecast uses nothing that a race itself decides."""

from __future__ import annotations

import duckdb

from paddock.plans import forecast, preparation
from tests.oracle import SOURCES


def _picks(spark, data_dir):
    return {r["raceId"]: r for r in forecast.second_place_forecast(spark, data_dir).collect()}


def test_outcome_of_a_race_leaves_its_forecast_alone(spark, sf0001, tmp_path):
    before = _picks(spark, sf0001)
    last = max(before.values(), key=lambda r: (r["year"], r["raceId"]))["raceId"]
    for name in SOURCES:
        # Made-up outcome: the finishing order of one race is turned round and its points doubled.
        change = ("REPLACE (CASE WHEN raceId = {0} THEN 30 - positionOrder ELSE positionOrder END AS positionOrder, "
                  "CASE WHEN raceId = {0} THEN 2 * points ELSE points END AS points)").format(last) if name == "race_results" else ""
        duckdb.execute(f"COPY (SELECT * {change} FROM '{sf0001}/{name}.parquet') TO '{tmp_path}/{name}.parquet' (FORMAT parquet)")
    after = _picks(spark, str(tmp_path))
    assert set(after) == set(before)
    assert after[last]["resultId"] == before[last]["resultId"]
    assert abs(after[last]["score"] - before[last]["score"]) < 1e-6


def test_one_forecast_for_each_race_with_entries(spark, sf0001):
    got = _picks(spark, sf0001)
    races = duckdb.execute(f"SELECT DISTINCT raceId FROM '{sf0001}/race_results.parquet' JOIN '{sf0001}/races.parquet' "
                           "USING (raceId) WHERE year BETWEEN 2011 AND 2017").fetchall()
    assert set(got) == {r[0] for r in races}
    assert all(0 <= r["score"] <= 1 and 2011 <= r["year"] <= 2017 for r in got.values())


def test_profile_shows_no_gap_in_the_feature_table(spark, sf0001):
    rows = preparation.feature_table_profile(spark, sf0001).collect()
    assert [r["column_name"] for r in rows] == list(preparation.FEATURE_COLUMNS)
    types = {r["column_name"]: r["data_type"] for r in rows}
    assert types["row_id"] == "bigint" and types["points"] == "double" and types["position"] == "int"
    assert all(r["nulls"] == 0 for r in rows) and len({r["non_null"] for r in rows}) == 1
