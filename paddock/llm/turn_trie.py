"""A prefix trie over conversations, built from blocks of turns first.

Each turn gets the hash of everything up to it.  Conversations are grouped by the
hashes of successive blocks of four turns; copies and common openings are one row
from then on.  A block that no other one shares a beginning with is taken apart as it is.
Only where several blocks follow the same beginning are their turns compared, to
find the one at which they part.

What a node sums over its whole subtree comes from its members alone: every
conversation belongs to the nodes on its way, and is the first to visit those after the
turn at which it leaves all smaller ids.  So no step follows the tree level by
level, and very long conversations need no more steps than short ones.

Defined results for unusual rows: a missing role or text is empty.  Turns come by
number, missing ones first, and repeated numbers in the order of role and of a hash of the text.
A conversation without turns belongs to the root only.  Turns without a conversation
are ignored.  Without conversations there is no root either.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.tables import stored

BLOCK_TURNS = 4
# Ids that are joined into one text before a node's text is hashed.
ID_RANGE = 1024
NOTHING = hashlib.sha256(b"").hexdigest()


def _turns(turns: DataFrame, members: DataFrame | None, id_col: str) -> DataFrame:
    """Per turn: the hash of all turns up to it and the one before, and code points so far.

    Each conversation begins with an empty turn, which is the root.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.select(F.col(id_col).alias("conv"), F.lit(1).alias("said"), "turn", role.alias("role"),
                        F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"), F.length(text).cast("long").alias("size")).where("conv is not null")
    ids = turns.select(F.col(id_col).alias("conv")).where("conv is not null")
    begun = (ids if members is None else ids.unionByName(members.select(F.col(id_col).alias("conv")))).distinct().select(
        "conv", F.lit(0).alias("said"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"),
        F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"), F.lit(0).cast("long").alias("size"))
    order = Window.partitionBy("conv").orderBy("said", F.col("turn").asc_nulls_first(), "role", "a", "b")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    placed = said.withColumn("turn", F.col("turn").cast("long")).unionByName(begun).withColumn("depth", F.row_number().over(order) - 1)
    hashed = placed.select("conv", "said", "turn", "role", "depth", "size", "a", "b",
                           F.bit_xor(F.xxhash64("depth", "a")).over(so_far).alias("x"), F.bit_xor(F.xxhash64("depth", "b")).over(so_far).alias("y"),
                           F.sum("size").over(so_far).alias("until"))
    return hashed.select("conv", "depth", "size", "until", F.struct("x", "y").alias("node"),
                         F.lag(F.struct("x", "y")).over(order).alias("parent"), F.lead("depth").over(order).isNull().alias("ends"))


def _blocks(turns: DataFrame) -> DataFrame:
    """One row per conversation and block of turns: what comes before it, its turns, and the hash at its end."""
    turn = F.struct("depth", "node", "size", "until")
    blocks = turns.groupBy("conv", F.floor(F.col("depth") / BLOCK_TURNS).alias("block")).agg(
        F.sort_array(F.collect_list(turn)).alias("turns"), F.min_by("parent", "depth").alias("before"), F.max("ends").alias("ends"),
        F.max("until").alias("until"))
    return blocks.select("conv", "before", "turns", F.element_at("turns", -1)["node"].alias("after"), "ends", "until")


def _classes(blocks: DataFrame) -> DataFrame:
    """Equal blocks after equal beginnings, and whether others follow the same beginning."""
    classes = stored(blocks.groupBy("after", "before", "turns").agg(
        F.count("*").alias("members"), F.min("conv").alias("first"), F.count_if("ends").alias("ended")), "classes")
    alone = classes.groupBy("before").agg(F.count("*").alias("n"), F.min("after.x").alias("x"), F.min("after.y").alias("y")).where(
        "n = 1").select(F.struct("x", "y").alias("after"), F.lit(True).alias("alone"))
    return stored(classes.join(alone, "after", "left").withColumn("alone", F.coalesce("alone", F.lit(False))), "classes")


def _refined(classes: DataFrame, last: dict[str, Column], sums: dict[str, Column], keep: list[str]) -> DataFrame:
    """One row per turn of the trie: blocks that stand alone are taken apart, the others compared turn by turn."""
    rows = classes.select("*", F.posexplode("turns").alias("at", "turn")).select(
        "alone", "turn.*", F.when(F.col("at") == 0, F.col("before")).otherwise(F.get("turns", F.col("at") - 1)["node"]).alias("parent"),
        *keep, *(F.when(F.col("at") == F.size("turns") - 1, value).otherwise(0).alias(name) for name, value in last.items()))
    fixed = ["node", "parent", "depth", "size", "until"]
    names = [*fixed, *sums]
    return rows.where("alone").select(*names).unionByName(rows.where("not alone").groupBy(*fixed).agg(
        *(value.alias(name) for name, value in sums.items())).select(*names))


def _digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the ids of each node; its pieces arrive one after another."""
    node, digest = None, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([node[0]], pa.int64()), pa.array([node[1]], pa.int64()), pa.array([digest.hexdigest()])],
                                          names=["x", "y", "ends"])
    for batch in batches:
        done = []
        for x, y, ids in zip(*(column.to_pylist() for column in batch.columns)):
            if node != (x, y):
                if node is not None:
                    done.append(row())
                node, digest = (x, y), hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield from done
    if node is not None:
        yield row()


def _ends(blocks: DataFrame) -> DataFrame:
    """(node, ends_sha256) for nodes at which a conversation ends."""
    pieces = blocks.where("ends").groupBy("after", F.floor(F.col("conv") / ID_RANGE).alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list("conv")).cast("array<string>"), ",").alias("ids"))
    ordered = pieces.select("after.x", "after.y", "piece", "ids").repartition("x", "y").sortWithinPartitions("x", "y", "piece")
    return ordered.select("x", "y", "ids").mapInArrow(_digest_ids, "x long, y long, ends string").select(
        F.struct("x", "y").alias("node"), F.col("ends").alias("ends_sha256"))


def build_trie(turns: DataFrame, members: DataFrame | None = None, id_col: str = "conv_id") -> DataFrame:
    """One row per distinct beginning of a conversation.

    ``turns`` has the columns turn, role and text beside the id; ``members`` may name
    further conversations, without turns.  Columns: id, the smallest member; depth;
    parent id; n_convs, members; n_children; n_leaves, nodes without children in the
    subtree; saved_tokens, code points in the subtree that are stored once instead of
    once per member; ends_sha256, over the sorted ids of the conversations that end here.
    """
    blocks = stored(_blocks(_turns(turns, members, id_col)), "blocks")
    classes = _classes(blocks)
    nodes = stored(_refined(classes, {"ended": F.col("ended")}, {
        "members": F.sum("members"), "first": F.min("first"), "ended": F.sum("ended")}, ["members", "first"]), "nodes")
    # A conversation is the first one on the nodes that it does not share with smaller ids: the last part of its way.
    owners = nodes.groupBy(F.col("first").alias("conv")).agg(
        F.sum("size").alias("own"), F.max("until").alias("whole"), F.max(F.col("ended") == F.col("members")).cast("long").alias("leaf"))
    ways = blocks.groupBy("conv").agg(F.max("until").alias("whole"))
    shared = ways.join(owners.drop("whole"), "conv", "left").select(
        "conv", (F.col("whole") - F.coalesce("own", F.lit(0))).alias("shared"), F.coalesce("leaf", F.lit(0)).alias("leaf"))
    weights = blocks.select("conv", "after").join(shared, "conv").groupBy("after").agg(
        F.sum("shared").alias("shared"), F.sum("leaf").alias("leaves"))
    sums = _refined(classes.join(weights, "after"), {}, {"shared": F.sum("shared"), "leaves": F.sum("leaves")}, ["shared", "leaves"])
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("children"))
    starts = owners.select(F.col("conv").alias("first"), (F.col("whole") - F.col("own")).alias("start"))
    smallest = nodes.agg(F.min("first")).first()[0]
    # Most nodes can share one parent, the root, whose smallest member is known.
    parents = nodes.select(F.col("node").alias("parent"), F.col("first").alias("parent_first"))
    deep = nodes.where("depth > 1").join(parents, "parent")
    flat = nodes.where("depth <= 1").withColumn("parent_first", F.when(F.col("depth") == 1, F.lit(smallest)).cast("long"))
    whole = deep.unionByName(flat).join(starts, "first").join(sums.select("node", "shared", "leaves"), "node").join(
        children, "node", "left").join(_ends(blocks), "node", "left")
    earlier = F.col("until") - F.col("size")
    return whole.select(
        F.col("first").alias(id_col), F.col("depth").cast("long").alias("depth"), F.col("parent_first").alias(f"parent_{id_col}"),
        F.col("members").alias("n_convs"), F.coalesce("children", F.lit(0)).cast("long").alias("n_children"), F.col("leaves").alias("n_leaves"),
        (F.col("shared") - F.col("start") - (F.col("members") - 1) * earlier).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(NOTHING)).alias("ends_sha256"))
