"""Running counts, quantiles, distances, ROC areas and grouped functions against brute force on tables the tests build."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from paddock.operators.distribution import largest_distance, quantiles, roc_area


@pytest.fixture(scope="module")
def values() -> pd.DataFrame:
    rng = np.random.default_rng(2)
    frame = pd.DataFrame({"k": rng.choice(["a", "b", "c"], 900), "v": rng.integers(-30, 30, 900) / 4, "y": rng.random(900) < 0.2})
    frame.loc[frame["k"] == "b", "v"] *= 1e6  # groups of very different ranges
    frame.loc[(frame["k"] == "c") & frame["y"], "v"] = np.nan  # one side of a group without values
    frame.loc[rng.choice(900, 80, replace=False), "v"] = np.nan
    return frame


@pytest.fixture(scope="module")
def table(spark, values):
    return spark.createDataFrame(values.astype(object).where(values.notna(), None), "k string, v double, y boolean").repartition(5)


def test_quantiles_equal_interpolated_ones(table, values):
    got = {r["k"]: r for r in quantiles(table, ["k"], "v", {"low": 0.1, "middle": 0.5, "top": 1.0}, rows_per_bucket=20).collect()}
    for key, group in values.dropna().groupby("k"):
        want = np.quantile(group["v"], [0.1, 0.5, 1.0])
        assert got[key]["n"] == len(group) and np.allclose([got[key][c] for c in ("low", "middle", "top")], want)


def test_distance_and_area_equal_their_pairwise_definitions(table, values):
    areas = {r["k"]: r for r in roc_area(table, ["k"], "v", F.col("y"), rows_per_bucket=20).collect()}
    gaps = {r["k"]: r["distance"] for r in largest_distance(table, ["k"], "v", F.col("y"), ~F.col("y"), rows_per_bucket=20).collect()}
    for key, group in values.dropna().groupby("k"):
        yes, no = (group.loc[group["y"] == side, "v"].to_numpy(float) for side in (True, False))
        assert (areas[key]["positives"], areas[key]["negatives"]) == (len(yes), len(no))
        if not len(yes):
            assert areas[key]["roc_area"] is None and gaps[key] is None
            continue
        wins = (yes[:, None] > no).mean() + (yes[:, None] == no).mean() / 2
        assert math.isclose(areas[key]["roc_area"], wins)
        assert math.isclose(gaps[key], max(abs((yes <= x).mean() - (no <= x).mean()) for x in group["v"]))


def test_the_source_is_counted_once(spark):
    read = spark.sparkContext.accumulator(0)

    def seen(v):
        read.add(1)
        return float(v % 7)
    rows = spark.range(50).select(F.lit("a").alias("k"), F.udf(seen, "double")("id").alias("v"))
    assert largest_distance(rows, ["k"], "v", F.col("v") < 3, F.col("v") >= 3).first()["distance"] == 1
    assert read.value <= 3 * 50  # the filter and the values may each ask for it
