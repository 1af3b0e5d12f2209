"""Neighbour jobs: filling the lap columns and voting on second place.

Both use ``paddock.operators.neighbours.nearest``.  The imputer measures
distance on twelve raw entry columns and fills all four lap columns from one search;
the classifier measures it on standard-scaled features.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions import round_half_even, truncate_to_long
from paddock.operators import sampling as sampling_ops
from paddock.operators.neighbours import nearest, vote, weighted_fill
from paddock.operators.scaling import fit_population_scaling
from paddock.session import cut_lineage
from paddock.plans.common import (
    EXPLANATORY_FEATURES,
    KNN_COLUMNS,
    KNN_TARGETS,
    TEST_YEARS,
    TRAIN_YEARS,
    base_entries,
    explanatory_rows,
    in_years,
    sources,
)

IMPUTE_K = 5
VOTE_K = 5
K_GRID = tuple(range(1, 10))
FOLDS = 5
FOLD_SEED = 1
OVERSAMPLE_SEED = 0


def knn_impute(base: DataFrame, id_col: str, cols, targets, k: int = IMPUTE_K, exact: bool = True) -> DataFrame:
    """Rows with a gap in ``targets``, each gap filled from its k nearest donors.

    Donors for a column are the rows where it is present (original values only).
    The fill is the inverse-distance weighted mean; columns without donors stay
    null.  Returns the id and the target columns as doubles.
    """
    base = base.select(id_col, *[F.col(c).cast("double").alias(c) for c in cols]).persist(
        StorageLevel.MEMORY_AND_DISK)
    gaps = [F.col(t).isNull() for t in targets]
    queries = base.filter(reduce(Column.__or__, gaps))
    near = nearest(queries, base.filter(~reduce(Column.__and__, gaps)), id_col=id_col, cols=cols, targets=targets, k=k, exact=exact)
    return queries.select(id_col, *targets).join(near, id_col, "left").select(
        id_col, *(F.coalesce(F.col(t), weighted_fill(F.col(f"near_{t}"))).alias(t) for t in targets))


def _lap_fill(spark: SparkSession, data_dir: str, exact: bool) -> DataFrame:
    base = base_entries(sources(spark, data_dir))
    original = base.select("resultId", *[F.col(t).alias(f"_orig_{t}") for t in KNN_TARGETS])
    filled = knn_impute(base, "resultId", KNN_COLUMNS, KNN_TARGETS, exact=exact).join(original, "resultId")
    speed = F.when(F.col("_orig_fastestLapSpeed").isNotNull(), F.col("_orig_fastestLapSpeed")) \
        .otherwise(round_half_even("fastestLapSpeed", 3))
    return filled.select("resultId", truncate_to_long("milliseconds").alias("milliseconds"),
                         truncate_to_long("fastestLap").alias("fastestLap"), truncate_to_long("rank").alias("rank"),
                         speed.alias("fastestLapSpeed"))


def lap_knn_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact five-nearest-neighbour fill of race time, fastest lap, lap rank and speed.

    Filled times, laps and ranks are truncated toward zero and speeds rounded to
    three decimals; present cells are unchanged.
    """
    return _lap_fill(spark, data_dir, exact=True)


def lap_knn_impute_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same fill from approximate neighbours: each gap looks only at the few
    groups of donors nearest to its entry, so work per row is bounded."""
    return _lap_fill(spark, data_dir, exact=False)


def _scaled(rows: DataFrame, stats, feats) -> DataFrame:
    return rows.withColumns({f: (F.col(f) - F.lit(stats[f][0])) / F.lit(stats[f][1]) for f in feats})


def scaling_of(rows: DataFrame, feats) -> dict:
    return {r["feature"]: (r["mean"], r["scale"])
            for r in fit_population_scaling(rows, list(feats)).collect()}


def knn_vote_predictions(train: DataFrame, test: DataFrame, id_col: str, k: int, ks=None,
                         features=EXPLANATORY_FEATURES, label_col: str = "label", stats: dict | None = None) -> DataFrame:
    """Scale by the training rows, find each test row's k nearest training rows
    and vote; returns (id, vote_<k> for each k in ``ks``).  ``stats``, (mean, scale) per feature, replaces
    a scaling fitted on ``train``."""
    feats = list(features)
    stats = stats or scaling_of(train, feats)
    # Stored once: both rounds of the search start from these rows instead of the scaling plan.
    train_s = cut_lineage(_scaled(train, stats, feats).select(id_col, *feats, label_col))
    test_s = cut_lineage(_scaled(test, stats, feats).select(id_col, *feats))
    near = nearest(test_s, train_s, id_col=id_col, cols=feats, targets=[label_col], k=k)
    return near.select(id_col, *(vote(F.col(f"near_{label_col}"), n).alias(f"vote_{n}") for n in ks or [k]))


def cv_vote_accuracy(folded: DataFrame, id_col: str, ks=K_GRID, features=EXPLANATORY_FEATURES,
                     label_col: str = "label", folds: int = FOLDS) -> list[tuple[int, float]]:
    """Mean held-out accuracy of the k-nearest vote for every k in ``ks``.

    ``folded`` carries a ``fold`` column.  The max(ks) nearest are found once per
    held-out row and every k is scored from that one search; scaling is refitted
    on each fold's training rows.
    """
    scores = None
    for f in range(folds):
        fit_rows = folded.filter(F.col("fold") != f)
        held = folded.filter(F.col("fold") == f)
        votes = knn_vote_predictions(fit_rows, held, id_col, max(ks), ks, features, label_col)
        scored = held.select(id_col, label_col).join(votes, id_col)
        acc = scored.agg(*[F.avg((F.col(f"vote_{k}") == F.col(label_col)).cast("double")).alias(f"k{k}")
                           for k in ks])
        scores = acc if scores is None else scores.unionByName(acc)
    means = scores.agg(*[F.avg(f"k{k}").alias(f"k{k}") for k in ks]).first()
    return [(k, float(means[f"k{k}"])) for k in ks]


def _train_and_test(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Complete entries of the training and of the test years, joined once and stored for the scaling and the search."""
    rows = cut_lineage(explanatory_rows(sources(spark, data_dir), (TRAIN_YEARS[0], TEST_YEARS[1])))
    return rows.where(in_years("year", TRAIN_YEARS)), rows.where(in_years("year", TEST_YEARS))


def knn_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict 2011-2017 second places by a vote of the five nearest 1950-2010 entries."""
    train, test = _train_and_test(spark, data_dir)
    votes = knn_vote_predictions(train, test, "resultId", VOTE_K)
    return test.select("resultId", F.col("label").alias("actual")).join(votes, "resultId", "left") \
        .select("resultId", "actual", F.col(f"vote_{VOTE_K}").cast("int").alias("predict"))


def neighbour_vote_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """For k from 1 to 9, the 2011-2017 entries whose vote was tied, so that the smaller label won."""
    train, test = _train_and_test(spark, data_dir)
    stats, feats = scaling_of(train, EXPLANATORY_FEATURES), list(EXPLANATORY_FEATURES)
    near = nearest(_scaled(test, stats, feats).select("resultId", *feats), _scaled(train, stats, feats).select("resultId", *feats, "label"),
                   id_col="resultId", cols=feats, targets=["label"], k=max(K_GRID))

    def has_winner(k: int) -> Column:
        votes = F.transform(F.slice("near_label", 1, k), lambda donor: donor["value"])
        return F.count_if(2 * F.size(F.filter(votes, lambda v: v == 0)) != F.size(votes)).alias(f"k{k}")
    rows, decided = test.count(), near.agg(*map(has_winner, K_GRID)).first()
    return spark.createDataFrame([(k, rows, rows - decided[f"k{k}"]) for k in K_GRID], "k int, test_rows bigint, tied bigint")


def knn_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold cross-validated accuracy of k = 1..9 on oversampled, scaled training rows."""
    train = cut_lineage(explanatory_rows(sources(spark, data_dir), TRAIN_YEARS))
    balanced = sampling_ops.random_oversample(train, "resultId", "label", OVERSAMPLE_SEED)
    balanced = sampling_ops.number_copies(balanced, "resultId")
    folded = sampling_ops.stratified_folds(balanced, "_row", "label", FOLDS, FOLD_SEED).persist(
        StorageLevel.MEMORY_AND_DISK)
    values = cv_vote_accuracy(folded, "_row")
    folded.unpersist()
    best = max(values, key=lambda kv: (kv[1], -kv[0]))[0]
    return spark.createDataFrame([(k, v, k == best) for k, v in values], "k int, mean_cv_accuracy double, best boolean")
