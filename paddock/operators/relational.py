"""Generic relational building blocks: dedupe, latest row per key, keyed summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def distinct_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep one row per key, for tables whose rows sharing a key are identical copies.

    Planned as a hash aggregate with a map-side partial phase, so copies are
    dropped before the shuffle and a hot key costs one row per map task.
    """
    return df.dropDuplicates(list(key))


def latest_per_key(df: DataFrame, key: Sequence[str], version_col: str) -> DataFrame:
    """The row with the largest ``version_col`` for each key (later corrections win).

    Uses ``max_by`` in a grouped aggregate rather than a ranking window: the
    aggregate runs a partial phase per map task, so a key with many corrections
    never has to be sorted in one task.
    """
    value_cols = [c for c in df.columns if c not in key]
    packed = F.struct(*[F.col(c) for c in value_cols])
    out = df.groupBy(*key).agg(F.max_by(packed, F.col(version_col)).alias("_latest"))
    return out.select(*key, *[F.col("_latest")[c].alias(c) for c in value_cols]).select(*df.columns)


def keyed_sum_summary(df: DataFrame, key: Sequence[str], count_expr: Column,
                      total_col: str, count_name: str, mean_name: str,
                      total_name: str | None = None) -> DataFrame:
    """Per key: a count (any expression to sum), the total of ``total_col`` and
    the total divided by the count truncated toward zero (null for a zero count)."""
    total = F.sum(total_col).alias("_total")
    out = df.groupBy(*key).agg(F.sum(count_expr).cast("long").alias(count_name), total)
    mean = F.when(F.col(count_name) != 0,
                  F.expr(f"_total div `{count_name}`"))
    cols = [*key, F.col(count_name), mean.cast("long").alias(mean_name)]
    if total_name:
        cols.append(F.col("_total").cast("long").alias(total_name))
    return out.select(*cols)


def category_codes(df: DataFrame, col: str, out_col: str, missing_code: int = -1) -> DataFrame:
    """Replace ``col`` by its category code: the distinct non-null values numbered
    from 0 in code-point order; a null gets ``missing_code``.

    Only the distinct values are numbered (one row per category, reduced map-side
    before the shuffle), and the codes are joined back on the value; the planner
    broadcasts that small table when its measured size allows.
    """
    values = df.select(col).filter(F.col(col).isNotNull()).distinct()
    # Binary comparison orders strings by UTF-8 bytes, which is code-point order.
    order = F.col(col).cast("binary") if dict(df.dtypes)[col] == "string" else F.col(col)
    codes = values.withColumn("_code", (F.row_number().over(Window.orderBy(order)) - 1).cast("int"))
    out = df.join(codes, col, "left").withColumn("_code", F.coalesce(F.col("_code"), F.lit(missing_code)))
    cols = [F.col("_code").alias(out_col) if c == col else F.col(c) for c in df.columns]
    if out_col != col:
        cols = [*[F.col(c) for c in df.columns], F.col("_code").alias(out_col)]
    return out.select(*cols)


def count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def column_profile(df: DataFrame) -> DataFrame:
    """Each column's type, filled cells and nulls, in column order; one aggregate counts every column."""
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(c).alias(c) for c in df.columns])
    stack = ", ".join(f"{i}, '{f.name}', '{f.dataType.simpleString()}', `{f.name}`" for i, f in enumerate(df.schema.fields))
    long = counts.selectExpr("_rows", f"stack({len(df.columns)}, {stack}) as (_pos, column_name, data_type, non_null)")
    return long.orderBy("_pos").select("column_name", "data_type", "non_null", (F.col("_rows") - F.col("non_null")).alias("nulls"))
