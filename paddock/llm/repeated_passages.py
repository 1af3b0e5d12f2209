"""Remove long passages that occur more than once in a corpus, exactly, at the level of bytes.

A byte goes when it lies in a string of ``length`` bytes that also starts somewhere
else.  In suffix order, the nearest smaller position before or after a suffix holds its
longest previous factor: if that has ``length`` bytes or more, the suffix starts a later
copy, and the smaller position an earlier one.

One order of the whole corpus would be a global sort of every byte.  Instead, each string
is represented by an anchor, the smallest hash among its short substrings, which equal
strings share.  Neighbouring strings with one anchor form a run.  Runs that are equal as a
whole are found by grouping; runs whose anchor occurs with other surroundings too are dealt
into buckets by anchor, and each bucket gets its own suffix order.  An anchor with more
surroundings than a bucket holds has its strings grouped by fingerprint instead.

``keep_first`` keeps the first copy, by id and place, of every repeated string.
Defined results for unusual rows: a missing text is empty; texts shorter than
``length`` bytes keep all.  Matches never cross texts.  Ids must be unique; rows that
repeat an id are copies of each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm import words
from paddock.llm.tables import shuffled, stored

LENGTH = 200
ANCHOR_BYTES = 32
# Runs that one task orders at most twice of: some 1 MB of text, and 50 MB with their ranks.
BUCKET_RUNS = 4_000
_BASE = 0x9FB21C651E98DF25
_INVERSE = pow(_BASE, -1, 1 << 64)
_VALUES = words.mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03))
_tables: dict[str, np.ndarray] = {}


def _power(name: str, base: int, size: int) -> np.ndarray:
    if len(_tables.get(name, ())) < size:
        _tables[name] = words.powers(base, size)
    return _tables[name][:size]


class _Prints:
    """Fingerprints of any substring of some bytes from one pass of prefix sums."""

    def __init__(self, data: np.ndarray):
        sums = np.cumsum(_VALUES[data] * _power("up", _BASE, len(data)), dtype=np.uint64)
        self.sums = np.concatenate([np.zeros(1, np.uint64), sums])

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        down = _power("down", _INVERSE, len(self.sums))
        return words.mix((self.sums[stop] - self.sums[start]) * down[start])


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours, from running minima of blocks in both directions."""
    size = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(back[:size], ahead[width - 1:width - 1 + size])


def _runs(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in words.slices(whole, "text"):
                data, offsets = words.text_bytes(batch.column(1))
                if len(data) < length:
                    continue
                prints = _Prints(data)
                at = np.arange(len(data) - ANCHOR_BYTES + 1)
                hashes = prints.of(at, at + ANCHOR_BYTES)
                low = np.uint64((1 << max(24, len(data).bit_length())) - 1)
                # The place in the low bits makes equal hashes differ; the first one wins in every copy.
                anchor = (_window_minimum((hashes & ~low) | at.astype(np.uint64), length - ANCHOR_BYTES + 1) & low).astype(np.int64)
                text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(anchor)]
                starts = np.flatnonzero(np.arange(len(anchor)) + length <= offsets[text + 1])
                if not len(starts):
                    continue
                anchor, text = anchor[starts], text[starts]
                first = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])))
                count = np.diff(np.append(first, len(starts)))
                begin, anchor, text = starts[first], anchor[first], text[first]
                content = prints.of(begin, begin + count + length - 1)
                content = words.mix(content + (anchor - begin).astype(np.uint64) * np.uint64(1 << 32) + count.astype(np.uint64))
                yield pa.RecordBatch.from_arrays([
                    pa.array(hashes[anchor].view(np.int64)), pa.array(content.view(np.int64)),
                    batch.column(0).take(pa.array(text)), pa.array(begin - offsets[text], pa.int32()),
                    pa.array(count, pa.int32())], names=["anchor", "content", "id", "start", "count"])
    return run


def _cut_out(length: int):
    """The bytes of each run that has to be compared string by string."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, runs in zip(*batch.columns):
                data = text.as_py().encode()
                rows = [(r["anchor"], doc.as_py(), r["start"], r["count"], r["single"], r["hot"],
                         data[r["start"]:r["start"] + r["count"] + length - 1]) for r in runs.as_py()]
                kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.bool_(), pa.bool_(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=[
                    "anchor", "id", "start", "count", "single", "hot", "bytes"])
    return run


def _string_starts(table: pa.Table | pa.RecordBatch, length: int) -> tuple[np.ndarray, ...]:
    """The runs' bytes in a row, and (start there, run, offset in the run) of every string of ``length`` bytes."""
    count = table.column("count").to_numpy().astype(np.int64)
    data = np.frombuffer(b"".join(table.column("bytes").to_pylist()), np.uint8)
    run = np.repeat(np.arange(len(count)), count)
    offset = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
    return data, (np.cumsum(count + length - 1) - (count + length - 1))[run] + offset, run, offset


def _order(keys: np.ndarray) -> np.ndarray:
    """The indexes that sort ``keys``, equal ones as they stand."""
    bits = len(keys).bit_length()
    if not len(keys) or int(keys.max()).bit_length() + bits > 64:
        return np.argsort(keys, kind="stable")
    # Sorting numbers that hold their own index is several times faster than sorting indexes.
    packed = np.sort(keys << np.uint64(bits) | np.arange(len(keys), dtype=np.uint64))
    return (packed & np.uint64((1 << bits) - 1)).astype(np.int64)


def _ranks(keys: np.ndarray) -> np.ndarray:
    """The place of each key among the distinct ones, in their order."""
    order = _order(keys)
    ordered = keys[order]
    ranks = np.empty(len(keys), np.uint64)
    ranks[order] = np.cumsum(np.append(False, ordered[1:] != ordered[:-1]))
    return ranks


def _smaller_neighbours(order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number, smaller): each number of ``order`` with the nearest smaller one before it and after it, if any."""
    open_, number, smaller = [], [], []
    for at in order.tolist():
        while open_ and open_[-1] > at:
            number.append(open_.pop())
            smaller.append(at)
        if open_:
            number.append(at)
            smaller.append(open_[-1])
        open_.append(at)
    return np.array(number, np.int64), np.array(smaller, np.int64)


def _previous_factors(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(later, earlier): indexes of ascending ``starts`` where an earlier factor of ``length`` bytes or more stands again.

    Suffixes are ranked by their first 4, 8, 16... bytes, each time from the ranks of
    both halves, until twice the last width exceeds ``length``; what lies beyond can't matter.
    """
    keys, width = np.append(data, np.zeros(2 * length, np.uint8)).astype(np.uint64), 1
    bits = np.uint64(len(keys).bit_length())
    while 2 * width <= length:
        if width >= 4:
            keys = _ranks(keys)
        keys = keys[:-width] << (bits if width >= 4 else np.uint64(8 * width)) | keys[width:]
        width *= 2
    ranks = _ranks(keys)
    head, middle, tail = (ranks[starts + shift] for shift in (0, length - width, width))

    def shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (head[a] == head[b]) & (middle[a] == middle[b])

    order = _order(head << bits | tail)
    beside = shared(order[1:], order[:-1])
    # A suffix that shares less with both neighbours has no factor of that length.
    later, earlier = _smaller_neighbours(order[np.append(False, beside) | np.append(beside, False)[:len(order)]])
    found = shared(later, earlier)
    return later[found], earlier[found]


def _compare(length: int, keep_first: bool):
    """Strings of single runs that another run in the bucket holds too."""
    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("id", "ascending"), ("start", "ascending")])
        data, begin, run, offset = _string_starts(table, length)
        doc, start = table.column("id").to_numpy()[run], table.column("start").to_numpy()[run] + offset
        later, earlier = _previous_factors(data, begin, length)
        gone = np.zeros(len(run), bool)
        gone[later] = True
        if not keep_first:
            gone[earlier] = True
        gone &= table.column("single").to_numpy(zero_copy_only=False)[run]
        at = np.flatnonzero(gone)
        heads = np.flatnonzero(np.append(True, (np.diff(at) != 1) | (np.diff(run[at]) != 0)))[:len(at)]
        return pa.table({"id": doc[at[heads]], "start": start[at[heads]].astype(np.int32),
                         "count": np.diff(np.append(heads, len(at))).astype(np.int32)})
    return compare


def _print_rows(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, begin, run, offset = _string_starts(batch, length)
            prints, at = _Prints(data).of(begin, begin + length), pa.array(run)
            yield pa.RecordBatch.from_arrays([
                batch.column("anchor").take(at), pa.array(prints.view(np.int64)), batch.column("id").take(at),
                pa.array((batch.column("start").to_numpy()[run] + offset).astype(np.int32)), batch.column("single").take(at)],
                names=["anchor", "print", "id", "start", "single"])
    return run


def _remove(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            rows = []
            for text, runs in zip(whole.column(1), whole.column(2)):
                data, kept, at, spans = (text.as_py() or "").encode(), [], 0, 0
                for run in sorted((r["start"], r["start"] + r["count"] + length - 1) for r in runs.as_py() or ()):
                    if run[0] > at or not spans:
                        kept.append(data[at:run[0]])
                        spans += 1
                    at = max(at, run[1])
                kept.append(data[at:])
                left = b"".join(kept)
                rows.append((len(data), len(data) - len(left), spans, hashlib.sha256(left).hexdigest(), left.decode("utf-8", "ignore")))
            columns = list(zip(*rows)) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [whole.column(0), *(pa.array(c, k) for c, k in zip(columns, (pa.int64(),) * 3 + (pa.string(),) * 2))],
                names=["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"])
    return run


def remove_repeats(docs: DataFrame, length: int = LENGTH, keep_first: bool = True, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept_sha256, kept_text) for every document.

    ``kept_text`` leaves out what is left of a character that a cut went through;
    ``kept_sha256`` is taken from the bytes themselves.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    runs = stored(source.mapInArrow(_runs(length), "anchor long, content long, id long, start int, count int"))
    where = F.struct("id", "start", "count")
    classes = stored(runs.groupBy("anchor", "content").agg(F.count("*").alias("copies"), F.min(where).alias("first")))
    # Runs that are equal as a whole, with all around them.
    equal = runs.join(classes.where("copies > 1"), ["anchor", "content"])
    equal = (equal.where(where != F.col("first")) if keep_first else equal).select("id", "start", "count")
    # Runs that share an anchor but not their surroundings; one of each class stands for its copies.
    shared = classes.groupBy("anchor").agg(F.count("*").alias("classes")).where("classes > 1")
    differing = classes.join(shared, "anchor").select("first.id", F.struct(
        "anchor", "first.start", "first.count", (F.lit(keep_first) | (F.col("copies") == 1)).alias("single"),
        (F.col("classes") > BUCKET_RUNS).alias("hot")).alias("run")).groupBy("id").agg(F.collect_list("run").alias("runs"))
    cut = stored(shuffled(source).join(differing, "id").select("id", "text", "runs").mapInArrow(
        _cut_out(length), "anchor long, id long, start int, count int, single boolean, hot boolean, bytes binary"))
    buckets = max(1, cut.count() // BUCKET_RUNS)
    some = cut.where("not hot").withColumn("bucket", F.pmod("anchor", F.lit(buckets))).groupBy("bucket").applyInArrow(
        _compare(length, keep_first), "id long, start int, count int")
    # An anchor with very many surroundings is compared by an aggregate over single strings instead.
    prints = cut.where("hot").mapInArrow(_print_rows(length), "anchor long, print long, id long, start int, single boolean")
    again = prints.groupBy("anchor", "print").agg(F.count("*").alias("n"), F.min(F.struct("id", "start")).alias("first")).where("n > 1")
    many = prints.where("single").join(again, ["anchor", "print"])
    many = (many.where(F.struct("id", "start") != F.col("first")) if keep_first else many).select(
        "id", "start", F.lit(1).alias("count"))
    gone = stored(equal.unionByName(some).unionByName(many).groupBy("id").agg(
        F.collect_list(F.struct("start", "count")).alias("runs")))
    return shuffled(source).join(gone, "id", "left").select("id", "text", "runs").mapInArrow(
        _remove(length), "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string"
    ).withColumnRenamed("id", id_col)
