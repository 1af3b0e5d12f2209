"""Distributions of a value per group, from counts that run through the values in order.

Rows are first counted per distinct value.  The values are cut into ranges, counted up
inside each range, and continued from the ranges before it, so no task sorts all values
of a group.  Quantiles, distances between two distributions and ROC areas follow exactly
from these counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.ordered import BUCKET, DEFAULT_ROWS_PER_BUCKET, range_bucketize
from paddock.session import cut_lineage


def running_counts(rows: DataFrame, keys: Sequence[str], value: str, counts: dict[str, Column],
                   rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """One row per group and distinct value: each count for it, and ``<count>_until``, that of all values up to it.

    ``counts`` holds aggregates such as ``count_if``; rows without a value are left out.
    """
    keys = list(keys)
    # Stored, because the ranges, the counts inside them and those before them each start from it.
    counted = cut_lineage(rows.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(*(c.cast("long").alias(name) for name, c in counts.items())))
    ranged = range_bucketize(counted, value, rows_per_bucket)
    inside = Window.partitionBy(*keys, BUCKET).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    # One row per group and range.
    carried = ranged.groupBy(*keys, BUCKET).agg(*(F.sum(name).alias(name) for name in counts)).select(
        *keys, BUCKET, *(F.coalesce(F.sum(name).over(before), F.lit(0)).alias(f"_{name}") for name in counts))
    local = ranged.select("*", *(F.sum(name).over(inside).alias(f"{name}_until") for name in counts))
    return local.join(carried, [*keys, BUCKET]).select(
        *keys, value, *counts, *((F.col(f"{name}_until") + F.col(f"_{name}")).alias(f"{name}_until") for name in counts))


def quantiles(rows: DataFrame, keys: Sequence[str], value: str, shares: dict[str, float], **settings) -> DataFrame:
    """Per group: ``n`` values, and the quantile for each share, interpolated at position share * (n - 1)."""
    running = running_counts(rows, keys, value, {"times": F.count("*")}, **settings)
    # One row per group.
    sizes = rows.where(F.col(value).isNotNull()).groupBy(*keys).agg(F.count("*").alias("n"))
    placed = running.join(sizes, list(keys))
    picked, results = [], []
    for name, share in shares.items():
        position = F.lit(share) * (F.col("n") - 1)
        for end, place in (("low", F.floor(position)), ("high", F.ceil(position))):
            held = (F.col("times_until") - F.col("times") <= place) & (place < F.col("times_until"))
            picked.append(F.max(F.when(held, F.col(value))).alias(f"_{name}_{end}"))
        results.append((F.col(f"_{name}_low") + (position - F.floor(position)) * (F.col(f"_{name}_high") - F.col(f"_{name}_low"))).alias(name))
    return placed.groupBy(*keys, "n").agg(*picked).select(*keys, "n", *results)


def largest_distance(rows: DataFrame, keys: Sequence[str], value: str, first: Column, second: Column, **settings) -> DataFrame:
    """Per group: the largest difference, over all values, between two shares of rows up to it.

    ``first`` and ``second`` mark the rows of the two sides.  ``distance`` is null if a side has no value.
    """
    running = running_counts(rows, keys, value, {"a": F.count_if(first), "b": F.count_if(second)}, **settings)
    sizes = running.groupBy(*keys).agg(F.sum("a").alias("all_a"), F.sum("b").alias("all_b"))
    gap = F.abs(F.try_divide("a_until", "all_a") - F.try_divide("b_until", "all_b"))
    return running.join(sizes, list(keys)).groupBy(*keys).agg(F.max(gap).alias("distance"))


def roc_area(rows: DataFrame, keys: Sequence[str], score: str, positive: Column, **settings) -> DataFrame:
    """Per group: positives, negatives, and the share of their pairs in which the positive has the higher score.

    Equal scores count half.  Rows without a score are left out; ``roc_area`` is null if a side is empty.
    """
    running = running_counts(rows, keys, score, {"p": F.count_if(positive), "q": F.count_if(~positive)}, **settings)
    pairs = F.sum(F.col("p").cast("double") * (F.col("q_until") - F.col("q") / 2))
    return running.groupBy(*keys).agg(F.sum("p").alias("positives"), F.sum("q").alias("negatives"), pairs.alias("_pairs")).select(
        *keys, "positives", "negatives", F.try_divide("_pairs", F.col("positives").cast("double") * F.col("negatives")).alias("roc_area"))
