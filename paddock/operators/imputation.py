"""Gap filling: constants, group means and whole-table forward fill."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators.ordered import forward_fill as _forward_fill


def constant_fill(df: DataFrame, cols: Sequence[str], value) -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(value)) for c in cols})


def group_mean_fill(df: DataFrame, group_cols: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Replace each null with the mean of the column's non-null values in its group.

    Present values are unchanged (as doubles); a group with no values stays null,
    as do rows with a null group key.  The means come from a grouped aggregate
    joined back on the group key, not from a window, so a group holding a large
    share of rows is pre-reduced map-side instead of sorted in one task; the
    join side has one row per group.
    """
    means = df.groupBy(*group_cols).agg(*[F.avg(c).alias(f"_mean_{c}") for c in cols])
    out = df.join(means, list(group_cols), "left")
    filled = {c: F.coalesce(F.col(c).cast("double"), F.col(f"_mean_{c}")) for c in cols}
    return out.withColumns(filled).select(*df.columns)


def forward_fill(df: DataFrame, order_cols: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Carry the last non-null value down the whole table in ``order_cols`` order."""
    return _forward_fill(df, order_cols, cols)
