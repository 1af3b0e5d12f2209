"""Similarity join of documents on their word n-grams.

Two documents are linked when the Jaccard similarity of their sets of five-word
shingles is at least the threshold (0.8).  MinHash signatures cut into bands
find candidates: the band count and rows per band are chosen for a target
recall, and only band hashes are shuffled.  Candidates are then compared on
their full shingle sets, block against block with a matrix product, so a large
group of near copies never becomes a table of pairs.

Defined results for unusual rows: texts with the same words in the same order
are copies and always linked.  A text of one to four words has one shingle, all
of it.  A missing text, or one without words, is linked to nothing.  Case of
A-Z is ignored.  Only the id and text columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm import words
from paddock.llm.components import connected_components
from paddock.llm.tables import shuffled, stored

SHINGLE_WORDS = 5
THRESHOLD = 0.8
RECALL = 0.999
MAX_HASHES = 160
BLOCK_BYTES = 4 << 20
BLOCK_DOCS = 1024
_COLUMNS = 4096


def choose_bands(threshold: float = THRESHOLD, recall: float = RECALL, max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """(bands, rows): the most selective bands that still find a pair at the threshold with this probability."""
    best = None
    for rows in range(1, 33):
        bands = int(np.ceil(np.log(1 - recall) / np.log1p(-threshold ** rows)))
        if bands * rows <= max_hashes:
            best = (max(bands, 1), rows)
    if best is None:
        raise ValueError("max_hashes is too small for this recall")
    return best


def _signatures(grams: np.ndarray, bounds: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """Band hashes [text, band] of texts that each have a shingle."""
    seeds = words.mix(np.arange(1, 2 * bands * rows + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    factors = (seeds[::2] >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    shifts = (seeds[1::2] >> np.uint64(32)).astype(np.uint32)
    low = (grams >> np.uint64(32)).astype(np.uint32)
    joint = words.powers(0xC2B2AE3D27D4EB4F, rows + 1)[1:]
    out = np.empty((len(bounds) - 1, bands), np.uint64)
    for band in range(bands):
        total = np.full(len(bounds) - 1, band + 1, np.uint64)
        for row in range(rows):
            k = band * rows + row
            least = np.minimum.reduceat((low ^ shifts[k]) * factors[k], bounds[:-1])
            total += least.astype(np.uint64) * joint[row]
        out[:, band] = words.mix(total)
    return out


def _sketch(bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in words.slices(whole, "text"):
                data, offsets = words.text_bytes(batch.column(1))
                hashes, bounds = words.hash_words(data, offsets)
                full = np.flatnonzero(np.diff(bounds) > 0)
                if not len(full):
                    continue
                grams, gram_bounds = words.shingles(hashes, bounds, SHINGLE_WORDS)
                # Texts without words have no shingles, so the others' bounds stay adjacent.
                gram_bounds = np.append(gram_bounds[full], gram_bounds[-1])
                place = np.arange(len(hashes)) - np.repeat(bounds[:-1], np.diff(bounds))
                longest = int(np.diff(bounds).max())
                same = [np.add.reduceat(hashes * words.powers(base, longest)[place], bounds[full])
                        for base in (0xA0761D6478BD642F, 0xE7037ED1A0B428DB)]
                bands_of = _signatures(grams, gram_bounds, bands, rows)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(full)),
                    pa.array(words.mix(same[0]).view(np.int64)), pa.array(words.mix(same[1]).view(np.int64)),
                    pa.array(np.diff(offsets)[full]),
                    pa.ListArray.from_arrays(pa.array(np.arange(0, bands_of.size + 1, bands, dtype=np.int32)),
                                             pa.array(bands_of.reshape(-1).view(np.int64))),
                ], names=["id", "same1", "same2", "bytes", "bands"])
    return run


def _overlaps(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Shared shingles [text, text] and shingles per text."""
    data, offsets = words.text_bytes(texts)
    grams, bounds = words.shingles(*words.hash_words(data, offsets), SHINGLE_WORDS)
    n = len(bounds) - 1
    owner = np.repeat(np.arange(n), np.diff(bounds))
    order = np.lexsort((owner, grams))
    grams, owner = grams[order], owner[order]
    new_gram = np.append(True, grams[1:] != grams[:-1])
    fresh = new_gram | np.append(True, owner[1:] != owner[:-1])
    column, owner = (np.cumsum(new_gram) - 1)[fresh], owner[fresh]
    sizes = np.bincount(owner, minlength=n)
    shared = np.bincount(column) > 1
    keep = shared[column]
    column, owner = (np.cumsum(shared) - 1)[column[keep]], owner[keep]
    common = np.zeros((n, n), np.float32)
    for start in range(0, int(shared.sum()), _COLUMNS):
        low, high = np.searchsorted(column, [start, start + _COLUMNS])
        block = np.zeros((n, _COLUMNS), np.float32)
        block[owner[low:high], column[low:high] - start] = 1
        common += block @ block.T
    return common, sizes


def _compare(threshold: float):
    def run(table: pa.Table) -> pa.Table:
        table = table.take(np.unique(table.column("id").to_numpy(), return_index=True)[1])
        ids = table.column("id").to_numpy()
        copies, block = table.column("copies").to_numpy(), table.column("block").to_numpy()
        common, sizes = _overlaps(table.column("text"))
        union = sizes[:, None] + sizes[None, :] - common
        linked = common >= threshold * union - 1e-6
        np.fill_diagonal(linked, False)
        first, second = int(table.column("first")[0].as_py()), int(table.column("second")[0].as_py())
        if first != second:  # pairs inside a block are counted where the block meets itself
            linked &= block[:, None] != block[None, :]
        near = linked @ copies
        root = np.arange(len(ids))
        while True:  # the smallest label reaches every text that links lead to
            lowest = np.minimum(root, np.where(linked, root[None, :], len(ids)).min(axis=1))
            if (lowest == root).all():
                break
            root = lowest
        return pa.table({"id": ids, "near": near.astype(np.int64), "root": ids[root]})
    return run


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD,
                      recall: float = RECALL) -> DataFrame:
    """(id, class_id, n_links) for every document.

    ``n_links`` counts the other documents with a similarity of at least
    ``threshold``; ``class_id`` is the smallest id that links lead to.
    """
    bands, rows = choose_bands(threshold, recall)
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = stored(source.mapInArrow(
        _sketch(bands, rows), "id long, same1 long, same2 long, bytes long, bands array<long>"))
    # Texts with the same words are one class of copies, compared once.
    distinct = stored(sketches.groupBy("same1", "same2").agg(
        F.min("id").alias("rep"), F.count("*").alias("copies"), F.first("bytes").alias("bytes"),
        F.first("bands").alias("bands")))
    hits = distinct.select("rep", F.explode("bands").alias("band"))
    buckets = hits.groupBy("band").agg(F.min("rep").alias("centre"), F.max("rep").alias("last")).where("centre < last")
    near = connected_components(hits.join(buckets, "band").where("rep != centre").select(
        F.col("rep").alias("a"), F.col("centre").alias("b")).distinct())
    # Candidate groups are cut into blocks of bounded size; each pair of blocks is one task's work.
    members = stored(near.join(distinct.select(F.col("rep").alias("node"), "copies", "bytes"), "node"))
    parts = members.groupBy("component").agg(F.greatest(
        F.ceil(F.sum("bytes") / BLOCK_BYTES), F.ceil(F.count("*") / BLOCK_DOCS)).cast("int").alias("blocks"))
    placed = members.join(parts, "component").withColumn(
        "block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "component", F.col("node").alias("id"), "copies", "block", F.least("block", "other").alias("first"),
        F.greatest("block", "other").alias("second"))
    compared = stored(shuffled(source).join(placed, "id").groupBy("component", "first", "second").applyInArrow(
        _compare(threshold), "id long, near long, root long"))
    links = compared.groupBy("id").agg(F.sum("near").alias("near"))
    classes = connected_components(compared.select(F.col("id").alias("a"), F.col("root").alias("b")))
    found = links.join(classes, links.id == classes.node).select(F.col("id").alias("rep"), "near", "component")
    by_copy = distinct.select("same1", "same2", "rep", "copies").join(found, "rep", "left").select(
        "same1", "same2", (F.col("copies") - 1 + F.coalesce("near", F.lit(0))).alias("n_links"),
        F.coalesce("component", "rep").alias("class_id")).where("n_links > 0")
    linked = sketches.join(by_copy, ["same1", "same2"]).select("id", "class_id", "n_links")
    return source.select("id").join(linked.distinct(), "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))
