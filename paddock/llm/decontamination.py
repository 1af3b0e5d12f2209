"""Find passages of a benchmark in a corpus, also where some words were replaced.

Every benchmark item and document is hashed with a few fixed masks that skip some
word positions (spaced seeds), so a replaced word under a gap still lets the seed
match.  Seeds of the corpus first pass a bitmap of fixed size made from the
benchmark's seeds; those left are joined on their hash.  Around each hit, item and
document are laid side by side and the longest stretch that mostly agrees decides.

Defined results for unusual rows: missing texts, and texts without words, match
nothing.  An item shorter than the masks is looked for as a whole, without gaps.
Repeated items or documents each give their own rows.  Case of A-Z, ASCII
punctuation and white space are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm import words
from paddock.llm.tables import shuffled, stored

MASKS = ("1111011", "1101110011", "1011001111")
MIN_WORDS = 10
MIN_AGREEMENT = 0.75
_BITS = 24

_BREAK = np.zeros(256, dtype=bool)
_BREAK[:128] = True
_BREAK[[*range(48, 58), *range(65, 91), *range(97, 123)]] = False


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return words.hash_words(*words.text_bytes(column), breaks=_BREAK)


def _seeds(hashes: np.ndarray, bounds: np.ndarray, mask: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(seed hash, text, first word) for each place where the mask lies within a text."""
    room = np.maximum(np.diff(bounds) - len(mask) + 1, 0)
    text = np.repeat(np.arange(len(room)), room)
    first = np.arange(room.sum()) - np.repeat(np.cumsum(room) - room, room)
    at, total = bounds[text] + first, np.full(len(text), len(mask), np.uint64)
    factors = words.powers(0xA0761D6478BD642F, len(mask) + 1)[1:]
    for k, used in enumerate(mask):
        if used == "1":
            total += hashes[at + k] * factors[k]
    return words.mix(total ^ np.uint64(int("1" + mask, 2))), text, first


def _benchmark_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shortest_mask = max(map(len, MASKS))
    for batch in batches:
        hashes, bounds = _tokens(batch.column(1))
        sizes = np.diff(bounds)
        for mask in (*MASKS, *("1" * n for n in range(1, shortest_mask))):
            seed, text, first = _seeds(hashes, bounds, mask)
            if mask not in MASKS:  # whole short items
                keep = sizes[text] == len(mask)
                seed, text, first = seed[keep], text[keep], first[keep]
            if len(seed):
                yield pa.RecordBatch.from_arrays([
                    pa.array(seed.view(np.int64)), batch.column(0).take(pa.array(text)), pa.array(first),
                    pa.array(np.full(len(seed), len(mask) if mask not in MASKS else 0)),
                ], names=["seed", "item", "item_word", "whole"])


def _document_seeds(bitmap, masks: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = bitmap.value
        for whole in batches:
            for batch in words.slices(whole, "text"):
                hashes, bounds = _tokens(batch.column(1))
                for mask in masks:
                    seed, text, first = _seeds(hashes, bounds, mask)
                    keep = np.flatnonzero(known[(seed >> np.uint64(64 - _BITS)).astype(np.int64)])
                    if len(keep):
                        yield pa.RecordBatch.from_arrays([
                            pa.array(seed[keep].view(np.int64)), batch.column(0).take(pa.array(text[keep])),
                            pa.array(first[keep])], names=["seed", "id", "word"])
    return run


def _best_stretch(agree: np.ndarray, penalty: float) -> tuple[int, int]:
    """[start, stop) with the highest sum when agreeing words count 1 and others ``-penalty``."""
    sums = np.concatenate([[0.0], np.cumsum(np.where(agree, 1.0, -penalty))])
    lowest = np.minimum.accumulate(sums)
    stop = int(np.argmax(sums - lowest))
    return int(np.argmin(sums[:stop + 1])), stop


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    penalty = MIN_AGREEMENT / (1 - MIN_AGREEMENT)
    for whole in batches:
        for batch in words.slices(whole, "text"):
            hashes, bounds = _tokens(batch.column(1))
            rows = []
            for k, hits in enumerate(batch.column(2)):
                doc = hashes[bounds[k]:bounds[k + 1]]
                hits = hits.as_py()
                items, cuts = _tokens(pa.array([hit["item_text"] for hit in hits]))
                best: dict = {}
                for j, hit in enumerate(hits):
                    item, shift = items[cuts[j]:cuts[j + 1]], hit["shift"]
                    low, high = max(0, -shift), min(len(item), len(doc) - shift)
                    agree = item[low:high] == doc[low + shift:high + shift]
                    start, stop = _best_stretch(agree, penalty)
                    matched = int(agree[start:stop].sum())
                    if stop - start >= min(MIN_WORDS, len(item)) and matched > best.get(hit["item"], (0,))[0]:
                        best[hit["item"]] = (matched, low + start + shift, stop - start)
                doc_id = batch.column(0)[k].as_py()
                rows += [(doc_id, item, *found) for item, found in best.items()]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)],
                                                 names=["id", "item", "n_matched", "first_word", "n_words"])


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """(doc id, item id, first_word, n_words, n_matched): the best overlap of each document with each item it holds."""
    spark = docs.sparkSession
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col(item_id).cast("long").alias("item"), F.col(item_text).alias("text"))
    wanted = stored(items.mapInArrow(_benchmark_seeds, "seed long, item long, item_word long, whole long"))
    # The bitmap has 2**24 cells whatever the benchmark's size; the join below is exact.
    cells = wanted.select(F.shiftrightunsigned("seed", 64 - _BITS).alias("cell")).distinct()
    bitmap = np.zeros(1 << _BITS, dtype=bool)
    bitmap[cells.toPandas()["cell"].to_numpy(dtype=np.int64)] = True
    short = [row[0] for row in wanted.where("whole > 0").select("whole").distinct().collect()]
    masks = [*MASKS, *("1" * n for n in sorted(short))]
    hits = source.mapInArrow(_document_seeds(spark.sparkContext.broadcast(bitmap), masks),
                             "seed long, id long, word long").join(wanted, "seed").select(
        "id", "item", (F.col("word") - F.col("item_word")).alias("shift")).distinct()
    grouped = stored(hits.join(items.withColumnRenamed("text", "item_text"), "item").groupBy("id").agg(
        F.collect_list(F.struct("item", "shift", "item_text")).alias("hits")))
    return shuffled(source).join(grouped, "id").select("id", "text", "hits").mapInArrow(
        _verify, "id long, item long, n_matched long, first_word long, n_words long").select(
        F.col("id").alias(id_col), F.col("item").alias(item_id), "first_word", "n_words", "n_matched")
