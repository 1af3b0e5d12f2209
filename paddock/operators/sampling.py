"""Repeatable sampling: seeded splits, stratified folds and random oversampling.

Randomness comes from a 64-bit hash of (seed, id), never from ``rand()``, so an
assignment depends only on the seed and the ids: not on partitioning, file
order or which executor recomputes a lost partition.  Rows are numbered with
``hashed_ordinal``, which spreads even a dominant class over many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.ordered import hashed_ordinal


def seeded_split(df: DataFrame, id_col: str, test_share: float, seed: int, part_col: str = "part") -> DataFrame:
    """Unstratified split: exactly ceil(test_share * n) rows get 'test', the rest 'train'."""
    n = df.count()
    test_rows = math.ceil(test_share * n)
    numbered = hashed_ordinal(df, id_col, seed, out_col="_ordinal")
    part = F.when(F.col("_ordinal") < test_rows, F.lit("test")).otherwise(F.lit("train"))
    return numbered.withColumn(part_col, part).drop("_ordinal")


def stratified_folds(df: DataFrame, id_col: str, label_col: str, k: int, seed: int,
                     fold_col: str = "fold") -> DataFrame:
    """Assign folds 0..k-1 so each label's rows are spread with sizes differing by at most one."""
    numbered = hashed_ordinal(df, id_col, seed, partition_cols=[label_col], out_col="_ordinal")
    return numbered.withColumn(fold_col, F.pmod(F.col("_ordinal"), F.lit(k)).cast("int")).drop("_ordinal")


def _draws(df: DataFrame, deficits: list[tuple], group_cols: Sequence[str], label_col: str, seed: int) -> DataFrame:
    """Rows drawn with replacement: for each (group, label) with a deficit d and n
    rows, d draws whose ordinal is a seeded hash of the draw number modulo n.

    The draw numbers come from one distributed ``range`` over all deficits; the
    (group, label) of a draw is found from the cumulative offsets, a list with
    one entry per (group, label) pair.
    """
    spark = df.sparkSession
    total = sum(d[-2] for d in deficits)
    if total == 0:
        return None
    draws = spark.range(total).withColumnRenamed("id", "_draw")
    offset = 0
    pick = None
    cols = [*group_cols, label_col]
    for entry in deficits:
        keys, deficit, size = entry[:-2], entry[-2], entry[-1]
        if deficit == 0:
            continue
        cond = (F.col("_draw") >= offset) & (F.col("_draw") < offset + deficit)
        values = F.struct(*[F.lit(v).alias(c) for c, v in zip(cols, keys)], F.lit(offset).alias("_offset"),
                          F.lit(size).alias("_size"))
        pick = F.when(cond, values) if pick is None else pick.when(cond, values)
        offset += deficit
    draws = draws.withColumn("_g", pick).select("_draw", *[F.col(f"_g.{c}").alias(c) for c in cols],
                                                 "_g._offset", "_g._size")
    draws = draws.withColumn("_i", F.col("_draw") - F.col("_offset"))
    draws = draws.withColumn("_ordinal", F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in cols], F.col("_i")),
                                                F.col("_size")))
    return draws.select(*cols, "_ordinal", "_draw")


def _oversample(df: DataFrame, id_col: str, label_col: str, group_cols: Sequence[str], seed: int) -> DataFrame:
    group_cols = list(group_cols)
    counts = df.groupBy(*group_cols, label_col).agg(F.count(F.lit(1)).alias("n")).collect()
    largest: dict[tuple, int] = {}
    for r in counts:
        g = tuple(r[c] for c in group_cols)
        largest[g] = max(largest.get(g, 0), r["n"])
    deficits = sorted((*[r[c] for c in group_cols], r[label_col], largest[tuple(r[c] for c in group_cols)] - r["n"], r["n"])
                      for r in counts)
    originals = df.withColumn("copy_id", F.lit(0).cast("long"))
    draws = _draws(df, deficits, group_cols, label_col, seed)
    if draws is None:
        return originals
    needy = [tuple(d[:-2]) for d in deficits if d[-2] > 0]
    cond = None
    for keys in needy:
        c = F.lit(True)
        for col, v in zip([*group_cols, label_col], keys):
            c = c & (F.col(col) == F.lit(v))
        cond = c if cond is None else cond | c
    numbered = hashed_ordinal(df.filter(cond), id_col, seed, partition_cols=[*group_cols, label_col],
                              out_col="_ordinal")
    copies = numbered.join(draws, [*group_cols, label_col, "_ordinal"], "inner")
    w = Window.partitionBy(*group_cols, id_col).orderBy("_draw")
    copies = copies.withColumn("copy_id", F.row_number().over(w).cast("long")).drop("_ordinal", "_draw")
    return originals.unionByName(copies.select(*originals.columns))


def number_copies(df: DataFrame, id_col: str, out_col: str = "_row") -> DataFrame:
    """Give each (id, copy_id) a number of its own that keeps their order, however often a row was drawn."""
    span = (df.agg(F.max("copy_id")).first()[0] or 0) + 1
    return df.withColumn(out_col, F.col(id_col) * F.lit(span) + F.col("copy_id"))


def random_oversample(df: DataFrame, id_col: str, label_col: str, seed: int) -> DataFrame:
    """Keep every row (copy_id 0) and add seeded draws with replacement of each
    smaller class (copy_id 1, 2, ... per drawn row) until all classes match the largest."""
    return _oversample(df, id_col, label_col, [], seed)


def oversample_within_folds(df: DataFrame, id_col: str, label_col: str, fold_col: str, k: int,
                            seed: int, train_fold_col: str = "fold") -> DataFrame:
    """For each fold f, the training rows (fold != f) balanced by oversampling.

    Copies for fold f are drawn only from fold f's own training rows, so a copy
    never shares a fold with its held-out original.  Each row appears in k - 1
    training sets; the output carries ``train_fold_col`` = f.
    """
    others = F.filter(F.sequence(F.lit(0), F.lit(k - 1)), lambda f: f != F.col(fold_col))
    expanded = df.withColumn("_train_fold", F.explode(others)) \
        .withColumn("_train_fold", F.col("_train_fold").cast("int")).drop(fold_col)
    balanced = _oversample(expanded, id_col, label_col, ["_train_fold"], seed)
    return balanced.withColumnRenamed("_train_fold", train_fold_col)
