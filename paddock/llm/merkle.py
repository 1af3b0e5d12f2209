"""A Merkle tree over the rows of a dataset, and proofs for all of them from one small fetch per partition.

Rows are leaves.  Each group, such as a language, has a tree of its own with eight
children to a node, and the roots of these trees are the leaves of the tree on top.
Leaves are handled in partitions of 4,096 neighbours.  A partition can derive every
node over its own leaves.  What it lacks are the nodes beside its ancestors: it lists
these coordinates once for all of its leaves, fetches them with one join, and
expands the proof of each leaf from them and from the nodes it shares with the others.

Defined results for unusual rows: a missing value counts as "-" in its leaf.  Leaves
come in the order of their id, missing ids last, and rows that repeat an id in the order of
their digest.  A missing group is the first one.  An empty table has no leaves.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.tables import stored
from paddock.operators.ordered import BUCKET, MAX_BUCKETS, range_bucketize

FAN_OUT = 8
# Levels that one partition of leaves, or of nodes, spans.
SPAN = 4
PARTITION = FAN_OUT ** SPAN
TOP = -1
PROOF = "array<struct<before: string, after: string>>"
_NODES = "tree long, size long, level int, place long, digest string"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 over the values, each with its length in bytes before it; a missing one is "-"."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def fold(proof: Column, leaf: Column) -> Column:
    """The root that ``leaf`` leads to, with the siblings in ``proof``."""
    return F.aggregate(proof, leaf, lambda digest, level: F.sha2(F.concat(level["before"], digest, level["after"]), 256))


def siblings(proof: Column) -> Column:
    """All digests of a proof in one text, from the leaf's level up and from left to right."""
    return F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), "")


def _parents(digests: list[str]) -> list[str]:
    return [hashlib.sha256("".join(digests[k:k + FAN_OUT]).encode()).hexdigest() for k in range(0, len(digests), FAN_OUT)]


def _height(size: int) -> int:
    """Levels above the leaves of a tree."""
    levels = 0
    while size > 1:
        size, levels = -(-size // FAN_OUT), levels + 1
    return levels


def _ordered(table: pa.Table) -> tuple[np.ndarray, list[str]]:
    order = np.argsort(table.column("place").to_numpy())
    return order, table.column("digest").take(pa.array(order)).to_pylist()


def _climb(table: pa.Table) -> pa.Table:
    """All nodes up to ``SPAN`` levels above a partition's own."""
    first = table.slice(0, 1).to_pylist()[0]
    digests, place, rows = _ordered(table)[1], first["place"] // PARTITION * PARTITION, []
    for level in range(first["level"] + 1, min(first["level"] + SPAN, _height(first["size"])) + 1):
        digests, place = _parents(digests), place // FAN_OUT
        rows += [(first["tree"], first["size"], level, place + k, digest) for k, digest in enumerate(digests)]
    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.string())
    return pa.table([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["tree", "size", "level", "place", "digest"])


def _partition() -> Column:
    return F.floor(F.col("place") / PARTITION).alias("part")


def _levels(size: Column) -> Column:
    """Levels above the leaves of a tree: the octal digits of the last leaf's place."""
    return F.when(size > 1, F.length(F.conv((size - 1).cast("string"), 10, FAN_OUT))).otherwise(0)


def _above(place: Column, levels: Column) -> Column:
    """The place of a node's ancestor."""
    return F.call_function("shiftright", place, 3 * levels)


def _grow(leaves: DataFrame) -> DataFrame:
    """All inner nodes over ``leaves`` (tree, size, level, place, digest), in as many steps as the largest tree has spans."""
    largest = leaves.agg(F.max("size")).first()[0] or 0
    made, base = [], leaves
    for level in range(0, _height(largest), SPAN):
        base = base.where((F.col("level") == level) & (F.col("size") > FAN_OUT ** level))
        made.append(stored(base.groupBy("tree", _partition()).applyInArrow(_climb, _NODES), "nodes"))
        base = made[-1]
    return reduce(DataFrame.unionByName, made) if made else stored(leaves.limit(0), "nodes")


def _place(docs: DataFrame) -> DataFrame:
    """Number the groups, and the leaves of each one."""
    ranged = range_bucketize(docs, "id").withColumn(BUCKET, F.coalesce(BUCKET, F.lit(MAX_BUCKETS + 1)))
    within = Window.partitionBy("group", BUCKET).orderBy(F.col("id").asc_nulls_last(), "digest")
    before = Window.partitionBy("group").orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    # One row per group and range of ids.
    offsets = ranged.groupBy("group", BUCKET).agg(F.count("*").alias("n")).select(
        F.col("group").alias("same"), F.col(BUCKET).alias("range"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"),
        F.sum("n").over(Window.partitionBy("group")).alias("size"),
        (F.dense_rank().over(Window.orderBy(F.col("group").cast("string").cast("binary").asc_nulls_first())) - 1).cast("long").alias("tree"))
    numbered = ranged.withColumn("row", F.row_number().over(within) - 1)
    return numbered.join(offsets, F.col("group").eqNullSafe(F.col("same")) & (F.col(BUCKET) == F.col("range"))).select(
        "tree", "size", F.lit(0).alias("level"), (F.col("offset") + F.col("row")).alias("place"), "digest", "id", "carried")


def _missing(trees: DataFrame, groups: int) -> DataFrame:
    """Coordinates of the nodes that each partition of leaves has to fetch: those beside its ancestors, up to the top."""
    parts = trees.select("tree", "size", F.explode(F.sequence(F.lit(0).cast("long"), _above(F.col("size") - 1, F.lit(SPAN)))).alias("part"))
    inside = parts.select("tree", "part", F.col("tree").alias("source"), "size", F.lit(SPAN).alias("from"), F.col("part").alias("start"))
    top = parts.select("tree", "part", F.lit(TOP).cast("long").alias("source"), F.lit(groups).cast("long").alias("size"),
                       F.lit(0).alias("from"), F.col("tree").alias("start"))
    path = inside.unionByName(top).where(_levels(F.col("size")) > F.col("from")).select(
        "*", F.explode(F.sequence("from", _levels(F.col("size")) - 1)).alias("level"))
    path = path.withColumn("node", _above(F.col("start"), F.col("level") - F.col("from")))
    first, last = F.col("node") - F.col("node") % FAN_OUT, _above(F.col("size") - 1, F.col("level"))
    return path.select("tree", "part", "source", "level", "node", F.explode(F.sequence(
        first, F.least(first + FAN_OUT - 1, last))).alias("place")).where("place != node").drop("node")


def _expand(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
    """The proof of each leaf of a partition."""
    beside: dict[tuple[bool, int], list[tuple[int, str]]] = {}
    for row in fetched.select(["source", "level", "place", "digest"]).to_pylist():
        beside.setdefault((row["source"] == TOP, row["level"]), []).append((row["place"], row["digest"]))
    first = leaves.slice(0, 1).to_pylist()[0]
    order, digests = _ordered(leaves)
    place, steps = np.arange(len(digests)), []
    for _ in range(min(SPAN, _height(first["size"]))):
        runs = [digests[k:k + FAN_OUT] for k in range(0, len(digests), FAN_OUT)]
        parts = [("".join(run[:k]), "".join(run[k + 1:])) for run in runs for k in range(len(run))]
        steps.append([parts[k] for k in place])
        digests, place = _parents(digests), place // FAN_OUT
    # Above its own nodes a partition has one ancestor per level, so all leaves share the rest of their proofs.
    digest, roots, shared = digests[0], [], []
    for top, start, end, node in ((False, SPAN, _height(first["size"]), first["place"] // PARTITION),
                                  (True, 0, _height(first["groups"]), first["tree"])):
        for level in range(start, end):
            near = sorted(beside.get((top, level), ()))
            shared.append(("".join(d for p, d in near if p < node), "".join(d for p, d in near if p > node)))
            digest, node = hashlib.sha256((shared[-1][0] + digest + shared[-1][1]).encode()).hexdigest(), node // FAN_OUT
        roots.append(digest)
    count, levels = len(order), len(steps) + len(shared)
    pairs = [pair for row in zip(*steps) for pair in (*row, *shared)] if steps else shared * count
    proof = pa.ListArray.from_arrays(pa.array(np.arange(count + 1) * levels, pa.int32()), pa.StructArray.from_arrays(
        [pa.array([p[k] for p in pairs], pa.string()) for k in (0, 1)], names=["before", "after"]))
    leaves = leaves.take(pa.array(order))
    return pa.table([leaves.column("id"), leaves.column("carried"), leaves.column("digest"), pa.array([roots[0]] * count),
                     pa.array([roots[1]] * count), proof], names=["id", "carried", "digest", "subroot", "root", "proof"])


def prove(docs: DataFrame, leaf: Column, group_col: str, id_col: str = "doc_id", carried: Column | None = None) -> DataFrame:
    """(id, carried, leaf, subroot, root, proof) for every row of ``docs``.

    ``leaf`` is the digest of a row, as ``leaf_digest`` makes it, and ``carried`` any
    text to keep beside it.  ``subroot`` is the root of the row's group.  ``fold`` takes
    a proof and a leaf and gives the root again if the leaf is unchanged.
    """
    leaves = stored(_place(docs.select(
        F.col(id_col).alias("id"), F.col(group_col).alias("group"), leaf.alias("digest"),
        (F.lit(None) if carried is None else carried).cast("string").alias("carried"))), "leaves")
    bare = leaves.drop("id", "carried")
    trees = stored(bare.select("tree", "size").distinct(), "trees")
    groups = trees.count()
    inner = _grow(bare)
    tops = inner.where(F.col("level") == _levels(F.col("size"))).unionByName(bare.where("size = 1")).select(
        F.lit(TOP).cast("long").alias("tree"), F.lit(groups).cast("long").alias("size"), F.lit(0).alias("level"), F.col("tree").alias("place"), "digest")
    tops = stored(tops, "tops")
    nodes = inner.unionByName(tops).unionByName(_grow(tops)).select(F.col("tree").alias("source"), "level", "place", "digest")
    fetched = _missing(trees, groups).join(nodes, ["source", "level", "place"])
    kind = docs.schema[id_col].dataType.simpleString()
    return leaves.withColumn("groups", F.lit(groups)).withColumn("part", _partition()).groupBy("tree", "part").cogroup(
        fetched.groupBy("tree", "part")).applyInArrow(
        _expand, f"id {kind}, carried string, digest string, subroot string, root string, proof {PROOF}").select(
        F.col("id").alias(id_col), "carried", F.col("digest").alias("leaf"), "subroot", "root", "proof")
