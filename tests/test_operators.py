"""Operators checked against brute-force versions on small tables the tests build."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from paddock.operators.neighbours import nearest
from paddock.operators.ordered import forward_fill
from paddock.operators.relational import category_codes, latest_per_key


def _brute_nearest(q: pd.DataFrame, d: pd.DataFrame, cols, k):
    out = {}
    for _, qr in q.iterrows():
        dists = []
        for _, dr in d.iterrows():
            diffs = [(qr[c] - dr[c]) ** 2 for c in cols if not (pd.isna(qr[c]) or pd.isna(dr[c]))]
            if diffs:
                dists.append((sum(diffs) / len(diffs), int(dr["id"])))
        dists.sort()
        out[int(qr["id"])] = [i for _, i in dists[:k]]
    return out


def test_nearest_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    n = 400
    data = pd.DataFrame({"id": np.arange(n), "a": rng.integers(0, 20, n).astype(float),
                         "b": rng.normal(0, 3, n).round(1), "c": rng.integers(0, 3, n).astype(float)})
    # Odd rows: missing cells, one without any value, and exact duplicates of other rows, so ties occur.
    data.loc[rng.choice(n, 60, replace=False), "b"] = np.nan
    data.loc[rng.choice(n, 40, replace=False), "c"] = np.nan
    data.loc[250:299, ["a", "b", "c"]] = data.loc[0:49, ["a", "b", "c"]].values
    data.loc[5, ["a", "b", "c"]] = np.nan
    queries, cols = data[data["b"].isna() | data["c"].isna()], ["a", "b", "c"]
    table = spark.createDataFrame(data.astype(object).where(data.notna(), None), "id long, a double, b double, c double")
    got = nearest(table.where("b is null or c is null"), table, id_col="id", cols=cols, targets=["b", "c"], k=5, leaf_donors=16).collect()
    found = {t: {r["id"]: [d["donor"] for d in r[f"near_{t}"]] for r in got} for t in "bc"}
    for t in "bc":
        wanting, donors = queries[queries[t].isna()], data[data[t].notna()]
        want = {q: near for q, near in _brute_nearest(wanting, donors, cols, 5).items() if near}
        assert {q: found[t][q] for q in want} == want


@pytest.mark.parametrize("k", [3])
def test_larger_tables_visit_a_smaller_share_of_donors(k):
    from paddock.operators import neighbours

    rng, shares = np.random.default_rng(1), []
    for n in (2_000, 32_000):
        points = rng.normal(size=(n, 3))
        leaf = neighbours._cut(points, 50, 3).leaves(points)
        names = np.unique(leaf)
        boxes = neighbours._Boxes(names, np.array([points[leaf == m].min(axis=0) for m in names]),
                                  np.array([points[leaf == m].max(axis=0) for m in names]), np.ones((len(names), 1), bool))
        asked = rng.normal(size=(50, 3))
        kth = np.sort(((asked[:, None] - points) ** 2).mean(axis=2), axis=1)[:, k - 1]
        shares.append((boxes.bounds(asked)[0] <= kth[:, None]).mean())
    assert shares[1] < shares[0] / 4


def test_donors_are_placed_once_however_queries_miss_columns(spark):
    from paddock.operators import neighbours

    rows = [(i, float(i), *(None if i >> bit & 1 else float(i % 7) for bit in range(3))) for i in range(160)]
    table = spark.createDataFrame(rows, "_id long, a double, b double, c double, d double")
    queries, donors = table.where("_id < 80"), table.where("_id >= 80").fillna(0.0)
    _, placed = neighbours._indexed(queries, donors, ["a", "b", "c", "d"], ["b", "c", "d"], 3, None, 16)
    assert placed.count() == donors.count()


def test_close_donors_among_large_values_match_brute_force():
    from paddock.operators import neighbours

    rng = np.random.default_rng(5)
    given = np.column_stack([rng.integers(0, 30, 3_000) + 1e7 * rng.integers(0, 2, 3_000), rng.integers(0, 9, 3_000)]).astype(float)
    asked, ids = given[:200] + rng.integers(0, 2, (200, 2)), rng.permutation(3_000)
    row, column, _ = neighbours._closest(asked, given, ids, np.full(200, np.inf), 5)
    distance = ((asked[:, None] - given) ** 2).mean(axis=2)
    want = [ids[np.lexsort((ids, d))[:5]].tolist() for d in distance]
    assert [ids[column[row == q]].tolist() for q in range(200)] == want


def test_queries_are_compared_with_few_donors_of_a_large_cell(monkeypatch):
    from paddock.operators import neighbours

    rng, compared, pairs = np.random.default_rng(8), neighbours._compared, []
    monkeypatch.setattr(neighbours, "_compared", lambda a, b, *rest: (pairs.append(len(a) * len(b)), compared(a, b, *rest))[1])
    given, asked, ids = rng.integers(0, 900, (8_000, 3)).astype(float), rng.integers(0, 900, (1_000, 3)).astype(float), rng.permutation(8_000)
    row, column, _ = neighbours._closest(asked, given, ids, np.full(1_000, np.inf), 5)
    distance = ((asked[:, None] - given) ** 2).mean(axis=2)
    assert [ids[column[row == q]].tolist() for q in range(1_000)] == [ids[np.lexsort((ids, d))[:5]].tolist() for d in distance]
    assert sum(pairs) < len(asked) * len(given) / 4


def test_numbers_of_entries_are_deduplicated_without_a_sort(spark, tmp_path, capsys):
    from paddock.plans.common import base_entries, sources
    from paddock.sources.tables import RACE_RESULTS

    given = {"resultId": 1, "raceId": 2, "number": "7", "milliseconds": "5000", "time": "+5.000"}
    row = tuple(given.get(c) for c in RACE_RESULTS.names)
    spark.createDataFrame([row, row], RACE_RESULTS).write.parquet(f"{tmp_path}/race_results.parquet")
    rows = base_entries(sources(spark, str(tmp_path))).select("resultId", "number", "milliseconds")
    rows.explain()
    assert "SortAggregate" not in capsys.readouterr().out
    assert [tuple(r) for r in rows.collect()] == [(1, 7, 5000)]


def test_forward_fill_matches_pandas(spark):
    rng = np.random.default_rng(3)
    n = 500
    values = rng.normal(size=n)
    values[rng.random(n) < 0.4] = np.nan
    values[:5] = np.nan  # leading gaps stay null
    pdf = pd.DataFrame({"rid": rng.permutation(n) * 3 + 1, "v": values})
    got = forward_fill(spark.createDataFrame(pdf), ["rid"], ["v"], rows_per_bucket=37).toPandas()
    want = pdf.sort_values("rid").assign(v=lambda d: d["v"].ffill())
    merged = want.merge(got, on="rid", suffixes=("_want", "_got"))
    assert len(merged) == n
    for a, b in zip(merged["v_want"], merged["v_got"]):
        assert (pd.isna(a) and pd.isna(b)) or math.isclose(a, b)


def test_latest_per_key_keeps_largest_version(spark):
    rows = [(1, 1, 10, 5.0), (1, 1, 12, 7.0), (1, 1, 11, 6.0), (1, 2, 3, 1.0), (2, 1, 8, None)]
    df = spark.createDataFrame(rows, "k1 long, k2 long, version long, value double")
    got = sorted(tuple(r) for r in latest_per_key(df, ["k1", "k2"], "version").collect())
    assert got == [(1, 1, 12, 7.0), (1, 2, 3, 1.0), (2, 1, 8, None)]


def test_category_codes_sorted_and_null_is_minus_one(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,), ("b",), ("Z",), ("é",)], "nat string")
    got = sorted((r["nat"] is None, r["nat"] or "", r["code"]) for r in
                 category_codes(df.withColumn("nat", F.col("nat")), "nat", "code").collect())
    codes = {name: code for missing, name, code in got if not missing}
    assert codes == {"Z": 0, "a": 1, "b": 2, "é": 3}
    assert [code for missing, _, code in got if missing] == [-1]


def test_approximate_lap_fill_mostly_equals_exact_fill(spark, sf001):
    from paddock.plans import neighbours

    exact = neighbours.lap_knn_impute(spark, sf001).toPandas().set_index("resultId").sort_index()
    approx = neighbours.lap_knn_impute_approx(spark, sf001).toPandas().set_index("resultId").sort_index()
    assert list(exact.index) == list(approx.index)
    raw = spark.read.parquet(f"{sf001}/race_results.parquet").dropDuplicates(["resultId"]).toPandas() \
        .set_index("resultId").loc[exact.index]
    equal = filled = 0
    for c in ["milliseconds", "fastestLap", "rank", "fastestLapSpeed"]:
        was_missing = ~raw[c].astype(str).str.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
        e, a = exact.loc[was_missing, c], approx.loc[was_missing, c]
        filled += int(e.notna().sum())
        equal += int(((e - a).abs() <= 1e-6 * e.abs().clip(lower=1e-300)).sum())
        assert a.notna().sum() == e.notna().sum()
    assert filled > 0 and equal / filled >= 0.9
