"""Scans in one global order without a single-partition window.

An unpartitioned window sends every row to one task.  These operators cut the
order key into range buckets of bounded size, scan inside each bucket with a
partitioned window, reduce each bucket to one summary row, run the prefix pass
over that small bucket table, and join the carry back by bucket.  The bucket
table has as many rows as buckets, a number chosen here, so it is broadcast
under a known bound.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"
DEFAULT_ROWS_PER_BUCKET = 2_000_000
MAX_BUCKETS = 20_000


def _bucket_count(df: DataFrame, rows: int, rows_per_bucket: int) -> int:
    floor = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(1, min(MAX_BUCKETS, max(floor, math.ceil(rows / max(1, rows_per_bucket)))))


def range_bucketize(df: DataFrame, order_col: str,
                    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Add ``_bucket``: a range bucket of ``order_col`` from approximate quantiles.

    Bucket numbers grow with ``order_col``; equal keys share a bucket.  Sizes are
    balanced to within the sketch's rank error.  Rows with a null key go to the
    last bucket (they sort after every value).
    """
    stats = df.agg(F.count(F.lit(1)).alias("n")).first()
    buckets = _bucket_count(df, stats["n"], rows_per_bucket)
    accuracy = max(10_000, 10 * buckets)
    probs = [i / buckets for i in range(1, buckets)]
    if probs:
        cuts = df.agg(F.percentile_approx(F.col(order_col).cast("double"), probs, accuracy)).first()[0]
        cuts = sorted(set(float(c) for c in (cuts or []) if c is not None))
    else:
        cuts = []
    splits = [-math.inf, *(cuts or [0.0]), math.inf]
    keyed = df.withColumn("_order_key", F.col(order_col).cast("double"))
    bucketizer = Bucketizer(splits=splits, inputCol="_order_key", outputCol="_bucket_d",
                            handleInvalid="keep")
    out = bucketizer.transform(keyed)
    return out.withColumn(BUCKET, F.col("_bucket_d").cast("int")).drop("_order_key", "_bucket_d")


def forward_fill(df: DataFrame, order_cols: Sequence[str], cols: Sequence[str],
                 rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Carry the last non-null value of each column down the whole table.

    The order is ``order_cols`` over all rows (not per group).  Leading nulls stay
    null.  Equivalent to a whole-table forward fill, but every task holds one
    bounded bucket.
    """
    order_cols = list(order_cols)
    b = range_bucketize(df, order_cols[0], rows_per_bucket)
    order = [F.col(c) for c in order_cols]
    w = Window.partitionBy(BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = b.select("*", *[F.last(c, ignorenulls=True).over(w).alias(f"_local_{c}") for c in cols])
    last_key = F.struct(*order)
    summary = local.groupBy(BUCKET).agg(
        *[F.max_by(F.col(f"_local_{c}"), last_key).alias(f"_end_{c}") for c in cols])
    carry_w = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(BUCKET, *[F.last(f"_end_{c}", ignorenulls=True).over(carry_w)
                                    .alias(f"_carry_{c}") for c in cols])
    out = local.join(F.broadcast(carry), BUCKET, "left")
    filled = {c: F.coalesce(F.col(c), F.col(f"_local_{c}"), F.col(f"_carry_{c}")) for c in cols}
    return out.withColumns(filled).select(*df.columns)


def max_of_earlier(df: DataFrame, order_cols: Sequence[str], value_col: str, out_col: str,
                   rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Add ``out_col``: the largest ``value_col`` over all rows strictly earlier in
    the global order (null for the first row)."""
    order_cols = list(order_cols)
    b = range_bucketize(df, order_cols[0], rows_per_bucket)
    order = [F.col(c) for c in order_cols]
    w = Window.partitionBy(BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = b.withColumn("_local_max", F.max(value_col).over(w))
    summary = local.groupBy(BUCKET).agg(F.max(value_col).alias("_bucket_max"))
    carry_w = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(BUCKET, F.max("_bucket_max").over(carry_w).alias("_carry_max"))
    out = local.join(F.broadcast(carry), BUCKET, "left")
    return out.withColumn(out_col, F.greatest("_local_max", "_carry_max")) \
        .drop("_local_max", "_carry_max", BUCKET)


def global_ordinal(df: DataFrame, order_cols: Sequence[str], out_col: str = "ordinal",
                   rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Add a 0-based position in the global order of ``order_cols``."""
    order_cols = list(order_cols)
    b = range_bucketize(df, order_cols[0], rows_per_bucket)
    w = Window.partitionBy(BUCKET).orderBy(*[F.col(c) for c in order_cols])
    local = b.withColumn("_rn", F.row_number().over(w) - 1)
    sizes = local.groupBy(BUCKET).agg(F.count(F.lit(1)).alias("_size"))
    carry_w = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(BUCKET, F.coalesce(F.sum("_size").over(carry_w), F.lit(0)).alias("_offset"))
    out = local.join(F.broadcast(offsets), BUCKET, "left")
    return out.withColumn(out_col, (F.col("_offset") + F.col("_rn")).cast("long")) \
        .drop("_rn", "_offset", BUCKET)


def hashed_ordinal(df: DataFrame, id_col: str, seed: int, partition_cols: Sequence[str] = (),
                   out_col: str = "ordinal", rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Number rows 0.. within ``partition_cols`` in a seeded pseudo-random order.

    The order is a hash of (seed, id), so the numbering depends only on the seed
    and the ids, never on partitioning, file order or session settings.  Buckets
    are ranges of the hash, so even a class holding most rows is numbered by many
    tasks, and their number does not change a row's place.
    """
    partition_cols = list(partition_cols)
    rows = df.count()
    buckets = _bucket_count(df, rows, rows_per_bucket)
    score = F.xxhash64(F.lit(seed), F.col(id_col))
    place = F.shiftright("_score", 33) + (1 << 30)  # 0 .. 2**31 - 1, growing with the hash
    keyed = df.withColumn("_score", score).withColumn(BUCKET, F.shiftright(place * buckets, 31).cast("int"))
    w = Window.partitionBy(*partition_cols, BUCKET).orderBy("_score", id_col)
    local = keyed.withColumn("_rn", F.row_number().over(w) - 1)
    sizes = local.groupBy(*partition_cols, BUCKET).agg(F.count(F.lit(1)).alias("_size"))
    carry_w = Window.partitionBy(*partition_cols).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*partition_cols, BUCKET,
                           F.coalesce(F.sum("_size").over(carry_w), F.lit(0)).alias("_offset"))
    out = local.join(F.broadcast(offsets), [*partition_cols, BUCKET], "left")
    return out.withColumn(out_col, (F.col("_offset") + F.col("_rn")).cast("long")) \
        .drop("_rn", "_offset", "_score", BUCKET)
