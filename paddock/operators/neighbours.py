"""Nearest-neighbour search on Spark that compares a query only with the donors around it.

Distance is the mean of squared differences over the columns both rows have
(missing values are null); with no missing values it orders rows exactly like
Euclidean distance.  The search never makes a row per pair.

Donors that have a target are divided into cells by a partition tree, cut each time at the
median of the column that varies most.  The cuts come from a bounded sample; the bounding box of
each cell covers every donor in it, so results do not depend on the sample.  The gap
between a query and a box is a lower bound of the distance to any donor there.

1. Each query is compared with the donors of its own cell.
2. Its k-th distance there limits the search: only cells whose bound is not above
   it can hold a nearer donor, and only these are visited.

Targets that the same donors have share their cells, so a query visits them once for all of these.
A query takes part for the targets it lacks.  Work is cogrouped per (cell, piece of its donors,
shard of its queries), all of bounded size.  Ties are broken by the smaller donor id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELL_DONORS = 8192
# Cells have more donors in tables so large that there would be more cells than this.
MAX_CELLS = 8192
# Donors that the cuts are taken from.
SAMPLE_ROWS = 100_000
PIECE_DONORS = 1 << 16
QUERIES_PER_TASK = 1 << 16
# Cells beside its own that the approximate search visits for a query.
APPROXIMATE_CELLS = 1
# Within a cell, donors are looked at in nooks of about this many.
NOOK_DONORS = 128
# Queries whose donors are put together by one call.
_MERGED_TOGETHER = 1 << 14
_BLOCK_CELLS = 1 << 18
_BUNCHES = 64
_PROBED_TOGETHER = 1024


@dataclass
class _Cuts:
    """The inner nodes of a tree; a row that misses the column of a node goes to its low side."""

    column: np.ndarray
    at: np.ndarray
    below: np.ndarray  # children [low side, high side]; a leaf is ~node

    def leaves(self, values: np.ndarray) -> np.ndarray:
        """The leaf of each row."""
        node = np.full(len(values), 0 if len(self.at) else ~0)
        inner = np.flatnonzero(node >= 0)
        while len(inner):
            at = node[inner]
            node[inner] = self.below[at, (values[inner, self.column[at]] > self.at[at]).astype(int)]
            inner = inner[node[inner] >= 0]
        return ~node


def _presence(values: np.ndarray) -> np.ndarray:
    return (~np.isnan(values)) @ (1 << np.arange(values.shape[1], dtype=np.int64))


def _cut(sample: np.ndarray, leaf_rows: float, width: int, always: int = -1) -> _Cuts:
    """A tree whose leaves hold about ``leaf_rows`` rows of the sample, cut at the first ``width`` columns.

    ``always`` has the bits of the columns that every query has.  Columns that some query or row misses
    are cut only where no other one varies.
    """
    column, at, below, leaves = [], [], [], 0
    common = np.array([always >> c & 1 for c in range(width)], bool)
    work = [(sample, None)]
    while work:
        rows, parent = work.pop()
        known = ~np.isnan(rows[:, :width])
        filled, count = np.where(known, rows[:, :width], 0), np.maximum(known.sum(axis=0), 1)
        spread = np.where(known, filled - filled.sum(axis=0) / count, 0).std(axis=0)
        varies = np.where(known, rows[:, :width], -np.inf).max(axis=0, initial=-np.inf) > np.where(known, rows[:, :width], np.inf).min(axis=0, initial=np.inf)
        widest = int(np.lexsort((spread, varies & common & known.all(axis=0), varies))[-1])
        if len(rows) > max(leaf_rows, 1) and varies[widest]:
            values = np.sort(rows[known[:, widest], widest])
            middle = values[(len(values) - 1) // 2]
            middle = middle if middle < values[-1] else values[values < values[-1]].max()
            node = len(at)
            column.append(widest), at.append(middle), below.append([0, 0])
            high = rows[:, widest] > middle
            work += [(rows[~high], (node, 0)), (rows[high], (node, 1))]
        else:
            node, leaves = ~leaves, leaves + 1
        if parent is not None:
            below[parent[0]][parent[1]] = node
    return _Cuts(np.array(column, np.int64), np.array(at), np.array(below, np.int64).reshape(-1, 2))


@dataclass
class _Boxes:
    """Lowest and highest value of every column in each cell, without limits where a donor misses it; ``some``: columns that any donor has."""

    cell: np.ndarray
    low: np.ndarray
    high: np.ndarray
    some: np.ndarray

    def bounds(self, queries: np.ndarray, reach: float = np.inf) -> tuple[np.ndarray, np.ndarray]:
        """The least distance of each query to a donor of a cell, and the cells: those within ``reach`` of any query.

        All queries have the same columns.
        """
        has = np.flatnonzero(~np.isnan(queries).any(axis=0))
        asked, low, high = queries[:, has], self.low[:, has], self.high[:, has]
        shared = np.broadcast_to(self.some, self.low.shape)[:, has].sum(axis=1)
        apart = np.maximum(np.maximum(low - asked.max(axis=0), asked.min(axis=0) - high), 0)
        # Slightly below the exact bound, so that rounding never hides a cell.
        scale = (1 - 1e-9) / np.maximum(shared, 1)
        cells = np.flatnonzero((shared > 0) & ((apart * apart).sum(axis=1) * scale <= reach))
        near = np.zeros((len(asked), len(cells)))
        for value, least, most in zip(asked.T, low[cells].T, high[cells].T):
            gap = np.clip(value[:, None], least, most)
            gap -= value[:, None]
            gap *= gap
            near += gap
        return near * scale[cells], cells


def _matrix(batch: pa.RecordBatch | pa.Table, names: Sequence[str]) -> np.ndarray:
    columns = [batch.column(name).to_numpy(zero_copy_only=False) if isinstance(batch, pa.RecordBatch) else batch.column(name).to_numpy()
               for name in names]
    return np.column_stack([np.asarray(c, float) for c in columns]) if columns else np.zeros((batch.num_rows, 0))


def _first(row: np.ndarray, column: np.ndarray, distance: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k nearest of each row, nearest first; ties go to the smaller id."""
    order = np.lexsort((ids[column], distance, row))
    row, column, distance = row[order], column[order], distance[order]
    keep = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[keep], column[keep], distance[keep]


def _within(asked: np.ndarray, given: np.ndarray, ids: np.ndarray, reach: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(query, donor, distance) of the k nearest donors within reach, for rows without missing values.

    The k-th distance in its own nook limits the search of a query, so it is compared only with nooks whose box is not beyond that.
    """
    if min(len(asked), len(given) // 4) < NOOK_DONORS:
        yield from _compared(asked, given, ids, reach, k)
        return
    width = given.shape[1]
    tree = _cut(given, NOOK_DONORS, width)
    nook, home = tree.leaves(given), tree.leaves(asked)
    order = np.argsort(nook, kind="stable")
    given, ids, nook = given[order], ids[order], nook[order]
    starts = np.searchsorted(nook, np.arange(nook[-1] + 2))
    low, high = np.minimum.reduceat(given, starts[:-1]), np.maximum.reduceat(given, starts[:-1])
    queries = np.argsort(home, kind="stable")
    for own in np.split(queries, np.flatnonzero(np.diff(home[queries])) + 1):
        near = given[starts[home[own[0]]]:starts[home[own[0]] + 1]]
        limit = reach[own]
        if len(near) >= k:
            middle = near.mean(axis=0)
            a, b = asked[own] - middle, near - middle
            size_a, size_b = (a * a).sum(axis=1), (b * b).sum(axis=1)
            kth = np.partition(size_b - 2 * a @ b.T, k - 1, axis=1)[:, k - 1] + size_a
            limit = np.minimum(limit, (np.maximum(kth, 0) + 4e-14 * (size_a + size_b.max())) / width * (1 + 1e-9))
        # Queries with a like limit go together, so that a few far ones do not widen the search of all.
        like = np.argsort(limit, kind="stable")
        for part in np.split(like, range(NOOK_DONORS, len(like), NOOK_DONORS)):
            rows = own[part]
            apart = np.maximum(np.maximum(low - asked[rows].max(axis=0), asked[rows].min(axis=0) - high), 0)
            close = np.flatnonzero((apart * apart).sum(axis=1) * ((1 - 1e-9) / width) <= limit[part[-1]])
            if len(close):
                donors = np.concatenate([np.arange(starts[c], starts[c + 1]) for c in close])
                for row, column, distance in _compared(asked[rows], given[donors], ids[donors], limit[part], k):
                    yield rows[row], order[donors[column]], distance


def _compared(asked: np.ndarray, given: np.ndarray, ids: np.ndarray, reach: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, ...]]:
    """What ``_within`` finds, from a comparison of every query with every donor.

    A matrix product finds the squared distances but for rounding; those that may count are then worked out exactly.
    """
    width, middle = asked.shape[1], given.mean(axis=0)
    a, b = asked - middle, given - middle
    size_a, size_b = (a * a).sum(axis=1), (b * b).sum(axis=1)
    # Columns after the last donor are far from everything; they fill up the bunches.
    right = np.zeros((width + 2, -(-len(b) // _BUNCHES) * _BUNCHES))
    right[:width, :len(b)], right[width, :len(b)], right[width, len(b):], right[width + 1] = b.T, size_b, 1e300, 1
    left, rounding = np.column_stack([-2 * a, np.ones(len(a)), size_a]), 4e-14 * (size_a + size_b.max())
    donors = right.shape[1]
    step = max(1, _BLOCK_CELLS // donors)
    for start in range(0, len(a), step):
        part = slice(start, start + step)
        near, limit = left[part] @ right, reach[part] * width * (1 + 1e-9)
        if len(b) > k and np.isinf(limit).any():
            # The least of k bunches are k donors, so the k-th nearest is not farther.
            least = near.reshape(len(near), -1, _BUNCHES).min(axis=1) if donors > _BUNCHES > k else near
            limit = np.minimum(limit, np.partition(least, k - 1, axis=1)[:, k - 1])
        close = (near <= (limit + rounding[part])[:, None]).reshape(-1, 8)
        # Few donors are close, so eight are looked at together first.
        eight = np.flatnonzero(close.view(np.uint64))
        word, bit = np.nonzero(close[eight])
        row, column = np.divmod(eight[word] * 8 + bit, donors)
        row, column = row[column < len(b)], column[column < len(b)]
        distance = np.zeros(len(row))
        for c in range(width):
            gap = asked[start + row, c] - given[column, c]
            distance += gap * gap
        yield _first(start + row, column, distance / width, ids, k)


def _closest(asked: np.ndarray, given: np.ndarray, ids: np.ndarray, reach: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """(query, donor, distance) of the k nearest donors of each query, over the columns both have."""
    found = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
    kinds, theirs = _presence(asked), _presence(given)
    for kind in np.unique(kinds):
        mine, shared = np.flatnonzero(kinds == kind), theirs & kind
        for both in np.unique(shared[shared > 0]):
            columns, donors = [c for c in range(asked.shape[1]) if both >> c & 1], np.flatnonzero(shared == both)
            found += [(mine[row], donors[column], distance) for row, column, distance in _within(
                asked[np.ix_(mine, columns)], given[np.ix_(donors, columns)], ids[donors], reach[mine], k)]
    return _first(*(np.concatenate(c) for c in zip(*found)), ids, k)


def _further(boxes: _Boxes, home: int, asked: np.ndarray, reach: np.ndarray, most: int | None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(query, cell) for the other cells within reach of each query, or the ``most`` nearest of them."""
    kinds = _presence(asked)
    order = np.lexsort((reach, kinds))
    for kind in np.unique(kinds):
        rows = order[kinds[order] == kind]
        # Queries with a like reach are probed together, so that a few far ones do not widen the search of all.
        for start in range(0, len(rows), _PROBED_TOGETHER):
            part = rows[start:start + _PROBED_TOGETHER]
            near, cells = boxes.bounds(asked[part], reach[part[-1]])
            within = (near <= reach[part][:, None]) & (boxes.cell[cells] != home)
            if most is not None and near.shape[1] > most:
                limit = np.partition(np.where(within, near, np.inf), most - 1, axis=1)[:, most - 1]
                within &= near <= limit[:, None]
            row, cell = np.nonzero(within)
            yield part[row], boxes.cell[cells[cell]]


@dataclass
class _Plan:
    """What the tasks need to know: the columns, the targets of each group, and its tree and boxes."""

    cols: list[str]
    targets: list[str]
    groups: list[list[int]]
    trees: list[_Cuts]
    boxes: list[_Boxes]
    k: int
    most: int | None
    queries: int = 0

    @property
    def wide(self) -> list[str]:
        """Distance columns, then the targets that are none."""
        return [*self.cols, *(f"_t_{t}" for t in self.targets if t not in self.cols)]

    def values_of(self, target: int) -> str:
        name = self.targets[target]
        return name if name in self.cols else f"_t_{name}"

    def place(self, lacking: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        """Rows with their cell, once for each group of which they lack a target, or have one."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                values = _matrix(batch, self.cols)
                for number, (group, tree) in enumerate(zip(self.groups, self.trees)):
                    missing = np.isnan(_matrix(batch, [self.values_of(t) for t in group]))
                    rows = np.flatnonzero((missing if lacking else ~missing).any(axis=1))
                    cell = tree.leaves(values[rows]) * len(self.groups) + number
                    yield pa.RecordBatch.from_arrays([pa.array(cell), *(c.take(pa.array(rows)) for c in batch.columns)], names=["_cell", *batch.schema.names])
        return run

    def schema(self) -> str:
        return "_cell long, _id long" + "".join(f", `{c}` double" for c in self.cols) + ", _reach double, _dist array<double>, _donor array<long>" + "".join(
            f", `_v_{t}` array<double>" for t in self.targets)

    def compare(self, probing: bool) -> Callable[[tuple, pa.Table, pa.Table], pa.Table]:
        """The nearest donors of each query in one cell and, with ``probing``, a row without donors for each further cell it has to visit."""
        def run(key: tuple, queries: pa.Table, donors: pa.Table) -> pa.Table:
            cell, piece = key[0].as_py(), key[1].as_py()
            group, boxes = self.groups[cell % len(self.groups)], self.boxes[cell % len(self.groups)]
            asked, reach = _matrix(queries, self.cols), queries.column("_reach").to_numpy()
            ids = donors.column("_id").to_numpy()
            row, column, distance = _closest(asked, _matrix(donors, self.cols), ids, reach, self.k)
            sizes = np.bincount(row, minlength=len(asked))
            offsets, found = pa.array(np.append(0, sizes[sizes > 0].cumsum()), pa.int32()), np.flatnonzero(sizes)

            def lists(values: np.ndarray) -> pa.Array:
                return pa.ListArray.from_arrays(offsets, pa.array(values))
            asking, cells = [np.zeros(0, int)], [np.zeros(0, int)]
            if probing and piece == 0 and len(asked):
                reach = np.full(len(asked), np.inf)
                full = sizes >= self.k
                reach[full] = distance[(sizes.cumsum() - 1)[full]]
                for some, where in _further(boxes, cell, asked, reach, self.most):
                    asking.append(some), cells.append(where)
            asking, cells = np.concatenate(asking), np.concatenate(cells)
            near = {"_dist": lists(distance), "_donor": lists(ids[column])} | {
                f"_v_{self.targets[t]}": lists(donors.column(self.values_of(t)).to_numpy()[column]) for t in group}
            schema = pa.schema([("_cell", pa.int64()), ("_id", pa.int64()), *((c, pa.float64()) for c in self.cols), ("_reach", pa.float64()), (
                "_dist", pa.list_(pa.float64())), ("_donor", pa.list_(pa.int64())), *((f"_v_{t}", pa.list_(pa.float64())) for t in self.targets)])

            def table(rows: np.ndarray, known: dict) -> pa.Table:
                known["_id"] = queries.column("_id").take(pa.array(rows))
                return pa.table([known[f.name] if f.name in known else pa.nulls(len(rows), f.type) for f in schema], schema=schema)
            return pa.concat_tables([table(found, near), table(asking, {"_cell": pa.array(cells, pa.int64()), "_reach": pa.array(reach[asking])} | {
                c: pa.array(asked[asking, i], from_pandas=True) for i, c in enumerate(self.cols)})])
        return run


def _visit(plan: _Plan, probes: DataFrame, donors: DataFrame, probing: bool) -> DataFrame:
    """Compare queries with the donors of the cells they ask for.

    The table of pieces and shards has one row per cell, at most ``MAX_CELLS`` per group and a few, so it is broadcast.
    """
    shards = probes.groupBy("_cell").agg(F.ceil(F.count("*") / QUERIES_PER_TASK).cast("int").alias("_shards"))
    asked = probes.join(F.broadcast(shards.join(donors.select("_cell", "_pieces").distinct(), "_cell")), "_cell").select(
        "_cell", F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1)).alias("_piece"),
        F.pmod(F.xxhash64("_id"), "_shards").cast("int").alias("_shard"), "_id", *plan.cols, "_reach")
    given = donors.join(F.broadcast(shards), "_cell").select(
        "_cell", "_piece", F.explode(F.sequence(F.lit(0), F.col("_shards") - 1)).alias("_shard"), "_id", *plan.wide)
    key = ("_cell", "_piece", "_shard")
    return asked.groupBy(*key).cogroup(given.groupBy(*key)).applyInArrow(plan.compare(probing), plan.schema())


def _best(found: DataFrame, targets: Sequence[str], k: int, queries: int) -> DataFrame:
    """Per query and target, the k nearest donors that have it, nearest first."""
    donor = pa.struct([("dist", pa.float64()), ("donor", pa.int64()), ("value", pa.float64())])

    def merge(part: pa.Table) -> pa.Table:
        part = part.combine_chunks()
        ids, query = np.unique(part.column("_id").to_numpy(), return_inverse=True)
        merged = {"_id": pa.array(ids, pa.int64())}
        for t in targets:
            rows = part.filter(part.column(f"_v_{t}").is_valid())
            lists = [rows.column(c).combine_chunks() for c in ("_dist", "_donor", f"_v_{t}")]
            at = np.repeat(query[part.column(f"_v_{t}").is_valid().to_numpy()], lists[0].value_lengths().to_numpy())
            dist, donors, values = (c.flatten().to_numpy(zero_copy_only=False) for c in lists)
            order = np.lexsort((values, donors, dist, at))
            at = at[order]
            kept = np.arange(len(at)) - np.searchsorted(at, at) < k
            order, at = order[kept], at[kept]
            near = pa.StructArray.from_arrays([pa.array(c[order], f.type) for c, f in zip((dist, donors, values), donor)], fields=list(donor))
            merged[f"near_{t}"] = pa.ListArray.from_arrays(pa.array(np.searchsorted(at, np.arange(len(ids) + 1)), pa.int32()), near)
        return pa.table(merged)
    bunch = F.pmod(F.xxhash64("_id"), F.lit(queries // _MERGED_TOGETHER + 1))
    return found.select("_id", "_dist", "_donor", *(f"_v_{t}" for t in targets)).groupBy(bunch.alias("_bunch")).applyInArrow(
        merge, "_id long" + "".join(f", `near_{t}` array<struct<dist:double,donor:bigint,value:double>>" for t in targets))


def _bits(columns: Sequence[Column]) -> Column:
    return reduce(Column.__add__, (F.when(c.isNull() | F.isnan(c), 0).otherwise(1 << i) for i, c in enumerate(columns))).cast("long")


def _indexed(queries: DataFrame, donors: DataFrame, cols: list[str], targets: list[str], k: int, most: int | None,
             cell_donors: int) -> tuple[_Plan, DataFrame]:
    """The plan of a search, and the donors with their cell and piece in each group."""
    plan = _Plan(cols, targets, [], [], [], k, most)
    patterns = donors.groupBy(_bits([F.col(plan.values_of(t)) for t in range(len(targets))]).alias("has")).count().collect()
    alike: dict[tuple, list[int]] = {}
    for t in range(len(targets)):
        alike.setdefault(tuple(r["has"] >> t & 1 for r in patterns), []).append(t)
    plan.groups = list(alike.values())
    size = sum(r["count"] for r in patterns)
    always, plan.queries = queries.agg(F.bit_and(_bits([F.col(c) for c in cols])), F.count("*")).first()
    share = max(1, -(-size // SAMPLE_ROWS))
    sample = _matrix(donors.where(F.pmod(F.xxhash64("_id"), F.lit(share)) == 0).select(*plan.wide).toArrow(), plan.wide)
    for group in plan.groups:
        having = sample[~np.isnan(sample[:, plan.wide.index(plan.values_of(group[0]))])]
        plan.trees.append(_cut(having[:, :len(cols)], max(cell_donors, size / MAX_CELLS) / share, len(cols), always or 0))
    placed = donors.mapInArrow(plan.place(lacking=False), "_cell long, _id long" + "".join(f", `{c}` double" for c in plan.wide)).persist(
        StorageLevel.MEMORY_AND_DISK)
    table = placed.groupBy("_cell").agg(F.count("*").alias("n"), *(f(c).alias(f"{name}{c}") for c in cols for name, f in (
        ("low", F.min), ("high", F.max), ("count", F.count)))).toArrow()
    cell, n = table.column("_cell").to_numpy(), table.column("n").to_numpy()
    low, high, count = (_matrix(table, [f"{name}{c}" for c in cols]) for name in ("low", "high", "count"))
    complete = count == n[:, None]
    for number in range(len(plan.groups)):
        own = cell % len(plan.groups) == number
        plan.boxes.append(_Boxes(cell[own], np.where(complete, low, -np.inf)[own], np.where(complete, high, np.inf)[own], count[own] > 0))
    pieces = donors.sparkSession.createDataFrame(pa.table([pa.array(cell, pa.int64()), pa.array(np.ceil(n / PIECE_DONORS).astype(np.int32))], names=["_cell", "_pieces"]))
    return plan, placed.join(F.broadcast(pieces), "_cell").withColumn("_piece", F.pmod(F.xxhash64("_id"), "_pieces").cast("int"))


def nearest(queries: DataFrame, donors: DataFrame, *, id_col: str, cols: Sequence[str], targets: Sequence[str], k: int,
            exact: bool = True, leaf_donors: int = CELL_DONORS) -> DataFrame:
    """The k nearest donors of every query, for each target column it lacks.

    Both tables carry an integer id and the distance columns ``cols`` (nulls
    allowed).  A donor counts for a target it has a value of; a query wants the
    targets that it has no value or no column of.  Returns the id and, per target, ``near_<target>``: an array of
    (dist, donor, value), nearest first.  Queries without any donor are left out.
    ``exact=False`` stops after the nearest few cells, so the work per query is bounded.
    """
    cols, targets = list(cols), list(targets)

    def shaped(df: DataFrame) -> DataFrame:
        return df.select(F.col(id_col).cast("long").alias("_id"), *(F.nanvl(F.col(c).cast("double"), F.lit(None)).alias(c) for c in cols), *(
            F.nanvl((F.col(t) if t in df.columns else F.lit(None)).cast("double"), F.lit(None)).alias(f"_t_{t}") for t in targets if t not in cols))
    asking = shaped(queries)
    plan, placed = _indexed(asking, shaped(donors), cols, targets, k, None if exact else APPROXIMATE_CELLS, leaf_donors)
    homes = asking.mapInArrow(plan.place(lacking=True), "_cell long, _id long" + "".join(f", `{c}` double" for c in plan.wide)).withColumn(
        "_reach", F.lit(float("inf"))).persist(StorageLevel.MEMORY_AND_DISK)
    found = _visit(plan, homes, placed, True).persist(StorageLevel.MEMORY_AND_DISK)
    further = _visit(plan, found.where("_cell is not null"), placed, False)
    return _best(found.where("_cell is null").unionByName(further), targets, k, plan.queries).withColumnRenamed("_id", id_col)


def weighted_fill(near: Column, floor: float = 1e-6) -> Column:
    """sum(w * value) / sum(w) with w = 1 / max(dist, floor), added in neighbour order; null without neighbours."""
    def weight(donor: Column) -> Column:
        return F.lit(1.0) / F.greatest(donor["dist"], F.lit(floor))
    total = F.aggregate(near, F.lit(0.0), lambda sum_, donor: sum_ + weight(donor) * donor["value"])
    return F.try_divide(total, F.aggregate(near, F.lit(0.0), lambda sum_, donor: sum_ + weight(donor)))


def vote(near: Column, k: int) -> Column:
    """The most frequent value among the first k neighbours; ties go to the smaller one."""
    values = F.transform(F.slice(near, 1, k), lambda donor: donor["value"])
    counts = F.transform(F.array_distinct(values), lambda v: F.struct(
        F.size(F.filter(values, lambda other: other == v)).alias("count"), (-v).alias("order"), v.alias("value")))
    return F.array_max(counts)["value"]
