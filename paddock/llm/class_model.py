"""Class-based bigram language model: the next word's class follows the last one's, the word follows its class.

The most frequent words are put into classes by exchange clustering: each moves to
the class that raises the likelihood of the class bigrams most, until none moves.
Every other word of the training texts joins the class that fits best, by the same measure,
all its neighbours among these words.  Counts cover every training text.  The vocabulary
grows with the corpus and is never broadcast, except for a fixed number of common words:
documents are handled in chunks, each chunk asks for the other words it holds and gets
their counts and classes through a join.

Defined results for unusual rows: a missing or empty text is one end token.  Words
never seen in training share one slot in the class with most words seen once, and words never
seen beside a frequent one belong to that class.  Without training texts every word is unseen.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.tables import shuffled, stored
from paddock.llm.words import hash_words, slices, text_bytes

CLUSTERED_WORDS = 1024
CLASSES = 48
SWEEPS = 12
BACKOFF = 20.0
# Words that every task knows.
COMMON_WORDS = 50_000
# A longer text is a chunk of its own, so a chunk has 64 million characters at most.
CHUNK_IDS = 4096
LONG_TEXT = 1 << 14
_HELD_WORDS = 400_000
END = b""
_END_ID = np.uint64(0)


def tokens(text: str | None) -> list[bytes]:
    """Words with A-Z in lower case, then the end token."""
    found = (text or "").encode().lower().split()  # bytes.split cuts at the six ASCII white-space characters
    found.append(END)
    return found


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: Counter = Counter()

    def out() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(held), pa.binary()), pa.array(list(held.values()), pa.int64())],
                                          names=["word", "count"])
    for batch in batches:
        for text in batch.column(0):
            held.update(tokens(text.as_py()))
            if len(held) > _HELD_WORDS:
                yield out()
                held.clear()
    if held:
        yield out()


def _with_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the 64-bit hash of each word."""
    for batch in batches:
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(word_ids(batch.column(0)).view(np.int64))],
                                         names=["word", "count", "id"])


def word_ids(column: pa.Array) -> np.ndarray:
    """The hash of each word; the end token has its own."""
    data, offsets = text_bytes(column.cast(pa.string()))
    ids = np.full(len(column), _END_ID)
    ids[np.diff(offsets) > 0] = hash_words(data, offsets)[0]
    return ids


def _steps(batches: Iterator[pa.RecordBatch], core: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the words of many texts, an end token around each text, and their places in ``core`` or -1."""
    order = np.argsort(core)
    for whole in batches:
        for batch in slices(whole, "text"):
            hashes, bounds = hash_words(*text_bytes(batch.column(0)))
            ids = np.insert(hashes, bounds, _END_ID)
            near = order[np.minimum(np.searchsorted(core, ids, sorter=order), len(core) - 1)]
            yield ids, np.where(core[near] == ids, near, -1)


def _count_pairs(core: np.ndarray):
    size = len(core)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, np.int64)
        for _, at in _steps(batches, core):
            known = (at[:-1] >= 0) & (at[1:] >= 0)
            np.add.at(total, at[:-1][known] * size + at[1:][known], 1)
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], names=["cell", "count"])
    return run


def _contexts(core: np.ndarray, classes: np.ndarray):
    """A row per step between a core word and ``word``, outside the core.

    ``cell`` is the class of a core word after ``word``, or ``CLASSES`` more for one before it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, at in _steps(batches, core):
            kind, ids, inside = np.where(at >= 0, classes[at], -1), ids.view(np.int64), at >= 0
            first, second = np.flatnonzero(~inside[:-1] & inside[1:]), np.flatnonzero(inside[:-1] & ~inside[1:])
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([ids[first], ids[second + 1]])),
                pa.array(np.concatenate([kind[first + 1], CLASSES + kind[second]]).astype(np.int32))], names=["word", "cell"])
    return run


def _bits(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def _join_best(joint: np.ndarray):
    """The class of each word with the highest gain in likelihood, given counts [class, next class]."""
    beside, totals = np.concatenate([joint.T, joint]), (joint.sum(axis=1), joint.sum(axis=0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 2000):
                batch = whole.slice(start, 2000)
                lists = batch.column(1)
                cells, sizes = lists.flatten(), np.diff(lists.offsets.to_numpy())
                cell, count = (cells.field(k).to_numpy().astype(np.int64) for k in (0, 1))
                heads, rest = np.cumsum(sizes) - sizes, beside[cell]
                gain = np.add.reduceat(_bits(rest + count[:, None]) - _bits(rest), heads)
                for total, side in zip(totals, (cell < CLASSES, cell >= CLASSES)):
                    gain -= _bits(total + np.add.reduceat(count * side, heads)[:, None]) - _bits(total)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(gain.argmax(axis=1).astype(np.int32))],
                                                 names=["word", "kind"])
    return run


def _join_classes(learned: DataFrame, core: np.ndarray, classes: np.ndarray, pairs: np.ndarray) -> DataFrame:
    """(word, kind) for the hash of every word outside the core that comes beside one of the core."""
    member = np.eye(CLASSES)[classes]
    # There are 2 * CLASSES cells, so the list of a word is short.
    near = learned.mapInArrow(_contexts(core, classes), "word long, cell int").groupBy("word", "cell").agg(F.count("*").alias("n")).groupBy(
        "word").agg(F.collect_list(F.struct("cell", "n")).alias("cells"))
    return near.mapInArrow(_join_best(member.T @ pairs @ member), "word long, kind int")


def exchange_classes(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """The class of each word, given counts [word, next word]; words come in order of frequency."""
    size = len(pairs)
    chosen = np.arange(size) % classes
    after, before = np.zeros((size, classes)), np.zeros((classes, size))
    for c in range(classes):
        after[:, c] = pairs[:, chosen == c].sum(axis=1)
        before[c] = pairs[chosen == c].sum(axis=0)
    joint = np.stack([after[chosen == c].sum(axis=0) for c in range(classes)])

    for _ in range(sweeps):
        moved = 0
        for w in range(size):
            old, own = chosen[w], pairs[w, w]
            row, column = after[w].copy(), before[:, w].copy()
            row[old] -= own
            column[old] -= own
            rest = joint.copy()
            rest[old] -= row
            rest[:, old] -= column
            rest[old, old] -= own
            # Likelihood change of the class bigrams, and of the class totals, for a move into each class.
            diagonal = np.diag(rest)
            gain = (_bits(rest + row) - _bits(rest)).sum(axis=1) + (_bits(rest + column[:, None]) - _bits(rest)).sum(axis=0)
            gain -= _bits(diagonal + row) + _bits(diagonal + column) - _bits(diagonal + row + column + own) - _bits(diagonal)
            for axis, part in ((1, row.sum() + own), (0, column.sum() + own)):
                sums = rest.sum(axis=axis)
                gain -= _bits(sums + part) - _bits(sums)
            new = int(np.argmax(gain))
            if gain[new] <= gain[old] + 1e-9:
                new = old
            rest[new] += row
            rest[:, new] += column
            rest[new, new] += own
            joint = rest
            if new != old:
                moved += 1
                chosen[w] = new
                after[:, old] -= pairs[:, w]
                after[:, new] += pairs[:, w]
                before[old] -= pairs[w]
                before[new] += pairs[w]
        if not moved:
            break
    return chosen


def _ask(common: Broadcast):
    """The different words of each chunk that are not common, as far as one batch holds them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = common.value[0].keys()
        for batch in batches:
            held: dict = {}
            for chunk, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                held.setdefault(chunk, set()).update(tokens(text.as_py()))
            for chunk, words in held.items():
                words -= known
                yield pa.RecordBatch.from_arrays([pa.array([chunk] * len(words), pa.int64()), pa.array(list(words), pa.binary())],
                                                 names=["chunk", "word"])
    return run


def _look_up(common: Broadcast, total: int, distinct: int, unseen_kind: int, unseen: float):
    def run(texts: pa.Table, known: pa.Table) -> pa.Table:
        names = ["id", "training", "n_tokens", "n_known", "base_score", "emission", "classes"]
        first, *columns = common.value
        place = {word: k for k, word in enumerate(known.column("word").to_pylist(), len(first))}
        counts, kinds, emits = (np.concatenate([column, known.column(name).to_numpy(), [last]]) for column, name, last in zip(
            columns, ("count", "kind", "emission"), (0, unseen_kind, unseen)))
        base = np.log10((counts + 0.5) / (total + 0.5 * (distinct + 1)))
        rows = []
        for text in texts.column("text"):
            words = tokens(text.as_py())
            at = np.array([k if (k := first.get(word)) is not None else place.get(word, -1) for word in words], np.int64)
            rows.append((len(words), int((counts[at] > 0).sum()), float(base[at].sum()), float(emits[at].sum()),
                         kinds[at].astype(np.uint8).tobytes()))
        columns = list(zip(*rows)) if rows else [[]] * 5
        types = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.binary())
        return pa.table([texts.column("id"), texts.column("training"), *map(pa.array, columns, types)], names=names)
    return run


def _follow(row_classes: bytes) -> np.ndarray:
    """One number per step from a class to the next; a text begins after an end token."""
    kinds = np.frombuffer(row_classes, np.uint8).astype(np.int64)
    return np.concatenate([kinds[-1:], kinds[:-1]]) * CLASSES + kinds


def _count_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(CLASSES ** 2, np.int64)
    for batch in batches:
        for kinds in batch.column(0):
            total += np.bincount(_follow(kinds.as_py()), minlength=len(total))
    cells = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], names=["cell", "count"])


def _summed(df: DataFrame, size: int) -> np.ndarray:
    """Counts by cell on the driver; there are ``size`` cells at most."""
    table, out = df.groupBy("cell").agg(F.sum("count").alias("count")).toArrow(), np.zeros(size)
    out[table.column("cell").to_numpy()] = table.column("count").to_numpy()
    return out


def score_documents(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, training, n_tokens, n_known, train_tokens, base_score, score) for every document.

    ``training`` marks the documents to learn from.  ``base_score`` is the log10
    probability under smoothed word frequencies, ``score`` that under this model.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(training, F.lit(False)).alias("training"),
                         F.col(text_col).alias("text"))
    learned = source.where("training").select("text")
    counts = stored(learned.mapInArrow(_count, "word binary, count long").groupBy("word").agg(F.sum("count").alias("count")))
    total, distinct = (value or 0 for value in counts.agg(F.sum("count"), F.count("*")).first())
    top = [bytes(row["word"]) for row in counts.orderBy(F.desc("count"), "word").limit(CLUSTERED_WORDS).collect()]
    frequent = [END, *(word for word in top if word != END)]
    core = word_ids(pa.array(frequent, pa.binary()))
    pairs = _summed(learned.mapInArrow(_count_pairs(core), "cell long, count long"), len(core) ** 2).reshape(len(core), -1)
    classes = exchange_classes(pairs)
    joined = _join_classes(learned, core, classes, pairs)

    named = spark.createDataFrame([(word, int(kind)) for word, kind in zip(frequent, classes)], "word binary, cluster int")
    vocabulary = stored(counts.mapInArrow(_with_ids, "word binary, count long, id long").join(
        F.broadcast(named), "word", "left").join(joined.select(F.col("word").alias("id"), "kind"), "id", "left").select(
        "word", "count", F.coalesce("cluster", "kind").alias("kind")))
    sizes = {row["kind"]: (row["tokens"], row["words"], row["once"]) for row in vocabulary.groupBy("kind").agg(
        F.sum("count").alias("tokens"), F.count("*").alias("words"), F.count_if(F.col("count") == 1).alias("once")).collect()}
    # The class of unseen words leaves half a count to each of its words and to their slot.
    alone = sizes.pop(None, (0, 0, 0))
    unseen_kind = max(sizes, key=lambda kind: (sizes[kind][2], -kind), default=0)
    sizes[unseen_kind] = tuple(map(sum, zip(sizes.get(unseen_kind, (0, 0, 0)), alone)))
    open_tokens, open_words, _ = sizes.get(unseen_kind, (0, 0, 0))
    open_mass = open_tokens + 0.5 * (open_words + 1)
    mass = F.create_map(*(F.lit(x) for kind, (size, *_) in {**sizes, -1: (1,)}.items() for x in (
        kind, float(open_mass if kind == unseen_kind else size))))
    vocabulary = vocabulary.withColumn("kind", F.coalesce("kind", F.lit(unseen_kind)))
    emission = F.log10((F.col("count") + F.when(F.col("kind") == unseen_kind, 0.5).otherwise(0.0)) / mass[F.col("kind")])
    unseen = float(np.log10(0.5 / open_mass))

    vocabulary = vocabulary.withColumn("emission", emission)
    common = vocabulary.orderBy(F.desc("count"), "word").limit(COMMON_WORDS).toArrow()
    shared = spark.sparkContext.broadcast(({word: k for k, word in enumerate(common.column("word").to_pylist())},
                                           *(common.column(name).to_numpy() for name in ("count", "kind", "emission"))))
    chunk = F.when(F.length("text") > LONG_TEXT, -1 - F.abs("id")).otherwise(F.floor(F.col("id") / CHUNK_IDS)).cast("long")
    chunked = source.withColumn("chunk", chunk)
    answers = shuffled(chunked.select("chunk", "text").mapInArrow(_ask(shared), "chunk long, word binary")).join(vocabulary, "word")
    looked = stored(chunked.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        _look_up(shared, total, distinct, unseen_kind, unseen), "id long, training boolean, n_tokens long, n_known long, base_score double, "
                                                                "emission double, classes binary"))
    steps = _summed(looked.where("training").select("classes").mapInArrow(_count_steps, "cell long, count long"),
                    CLASSES ** 2).reshape(CLASSES, CLASSES)
    share = (steps.sum(axis=0) + 0.5) / (steps.sum() + 0.5 * CLASSES)
    follow = np.log10((steps + BACKOFF * share) / (steps.sum(axis=1, keepdims=True) + BACKOFF)).reshape(-1)

    def add_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = [emitted.as_py() + float(follow[_follow(row.as_py())].sum())
                     for emitted, row in zip(batch.column(5), batch.column(6))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(whole, pa.float64())],
                                             names=[*batch.schema.names[:5], "score"])
    return looked.mapInArrow(add_steps, "id long, training boolean, n_tokens long, n_known long, base_score double, "
                                        "score double").select(
        F.col("id").alias(id_col), "training", "n_tokens", "n_known", F.lit(int(total)).cast("long").alias("train_tokens"),
        "base_score", "score")
