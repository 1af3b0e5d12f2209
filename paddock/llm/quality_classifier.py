"""A text-quality classifier: naive Bayes features with a linear support vector machine on top.

A text is the set of its byte n-grams, plus one feature for a word that comes three
times in a row, hashed into a fixed number of cells.  Each cell is scaled by the log
ratio of its smoothed counts in the two classes; a hinge-loss linear model is then
fitted by dual coordinate descent.  A logistic curve fitted on rows left out of
that fit turns its margin into a probability.

The fit reads at most ``max_rows`` labelled texts per class, drawn by a hash of the
id; scoring reads every text whole.  Defined results for unusual rows: a missing
text scores as an empty one.  Rows without a label, or with a label other than 0
and 1, take no part in the fit.  With one class only, every score is that class's
value, and without any labelled row 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm import words

MAX_ROWS = 2500
GRAMS = (3, 4)
CELLS = 1 << 18
# Added to a text's squared length, so that a few words can't weigh as much as a page.
DAMPING = 50.0
COST = 4.0
_SHIFT = np.uint32(32 - 18)


@dataclass(frozen=True)
class Model:
    weights: np.ndarray
    slope: float
    offset: float


def _cells(data: np.ndarray) -> np.ndarray:
    """The cell of every byte n-gram of one text, repeats included."""
    wide, found = data.astype(np.uint32), []
    for size in GRAMS:
        if len(wide) >= size:
            gram = np.full(len(wide) - size + 1, size, np.uint32)
            for k in range(size):
                gram = gram * np.uint32(0x01000193) ^ wide[k:len(wide) - size + 1 + k]
            found.append(gram * np.uint32(0x9E3779B1) >> _SHIFT)
    return np.concatenate(found).astype(np.int64) if found else np.zeros(0, np.int64)


def _features(column: pa.Array) -> Iterator[np.ndarray]:
    """For each text the distinct cells that it fills."""
    data, offsets = words.text_bytes(column)
    hashes, bounds = words.hash_words(data, offsets)
    again = np.flatnonzero((hashes[2:] == hashes[1:-1]) & (hashes[1:-1] == hashes[:-2]))
    place = np.zeros(CELLS, np.int64)
    for k in range(len(offsets) - 1):
        cells = _cells(data[offsets[k]:offsets[k + 1]])
        order = np.arange(len(cells))
        place[cells] = order
        cells = cells[place[cells] == order]
        low, high = np.searchsorted(again, [bounds[k], max(bounds[k + 1] - 2, bounds[k])])
        yield np.append(cells, 0) if high > low else cells[cells != 0]


def _scaled(row: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """The values of a text's features, of length below 1."""
    return ratios[row] / np.sqrt((ratios[row] ** 2).sum() + DAMPING)


def _descend(rows: list[np.ndarray], ratios: np.ndarray, signs: np.ndarray, cost: np.ndarray, epochs: int) -> np.ndarray:
    """Weights, the last for the constant, of the hinge-loss model."""
    weights, alpha = np.zeros(CELLS + 1), np.zeros(len(rows))
    values = [_scaled(row, ratios).astype(np.float32) for row in rows]
    curves = [float(value @ value) + 1 for value in values]
    draw = np.random.default_rng(0)
    for _ in range(epochs):
        moved = 0.0
        for i in draw.permutation(len(rows)):
            row, value, sign = rows[i], values[i], signs[i]
            slope = sign * (weights[row] @ value + weights[-1]) - 1
            new = min(max(alpha[i] - slope / curves[i], 0), cost[i])
            step = (new - alpha[i]) * sign
            if step:
                weights[row] += step * value
                weights[-1] += step
                alpha[i] = new
                moved = max(moved, abs(step))
        if moved < 1e-3:
            break
    return weights


def _margins(rows: list[np.ndarray], ratios: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.array([weights[row] @ _scaled(row, ratios) for row in rows]) + weights[-1]


def _logistic(margins: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton steps with a little ridge."""
    x = np.column_stack([margins, np.ones(len(margins))])
    theta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        gradient = x.T @ (weight * (p - labels)) + 0.01 * theta
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), gradient)
        theta -= step
        if abs(step).max() < 1e-8:
            break
    return float(theta[0]), float(theta[1])


def fit(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id", text_col: str = "text",
        max_rows: int = MAX_ROWS, epochs: int = 30) -> Model:
    """Fit on at most ``max_rows`` labelled documents of each class; class shares come from all of ``labels``."""
    ratios = np.zeros(CELLS + 1)
    labels = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)")
    shares = {row[0]: row[1] for row in labels.groupBy("label").count().collect()}
    drawn = [labels.where(F.col("label") == label).withColumn("draw", F.xxhash64("id")).orderBy("draw", "id").limit(max_rows)
             for label in (0, 1)]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # The drawn ids number 2 * max_rows at most.
    sample = texts.join(F.broadcast(drawn[0].unionByName(drawn[1])), "id").toArrow().sort_by([("draw", "ascending"), (
        "text", "ascending")])
    seen = set(sample.column("label").to_pylist())
    if len(seen) < 2:
        return Model(np.zeros((2, CELLS + 1)), 0.0, {0: -30.0, 1: 30.0}[seen.pop()] if seen else 0.0)
    rows = [row.astype(np.int32) for part in sample.to_batches() for piece in words.slices(part, "text")
            for row in _features(piece.column("text"))]
    marks = sample.column("label").to_numpy().astype(float)
    counts = np.ones((2, CELLS))
    for row, label in zip(rows, marks):
        counts[int(label), row] += 1
    counts /= counts.sum(axis=1, keepdims=True)
    ratios[:CELLS] = np.log(counts[1] / counts[0])
    shares_drawn = np.where(marks == 1, marks.mean(), 1 - marks.mean())
    # Rows count by their class's share among all labelled rows, not in the sample.
    prior = np.where(marks == 1, shares[1], shares[0]) / (shares[0] + shares[1]) / shares_drawn
    apart = np.arange(len(rows)) % 4 == 0
    kept = np.flatnonzero(~apart)
    weights = _descend([rows[i] for i in kept], ratios, np.where(marks[kept] == 1, 1.0, -1.0), COST * prior[kept], epochs)
    held = np.flatnonzero(apart)
    slope, offset = _logistic(_margins([rows[i] for i in held], ratios, weights), marks[held], prior[held])
    return Model(np.stack([weights * np.append(ratios[:CELLS], 1.0), ratios ** 2]), slope, offset)


def score_rows(docs: DataFrame, model: Model, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with a column ``score_col``: the probability of label 1.  It replaces a column of that name."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        weights, squares = fitted.weights
        for whole in batches:
            for batch in words.slices(whole, text_col):
                texts = batch.column(batch.schema.get_field_index(text_col))
                margins = np.array([weights[row].sum() / np.sqrt(squares[row].sum() + DAMPING)
                                    for row in _features(texts)]) + weights[-1]
                values = 1 / (1 + np.exp(-np.clip(fitted.slope * margins + fitted.offset, -30, 30)))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values)], names=[*batch.schema.names, score_col])

    columns = [column for column in docs.columns if column != score_col]
    schema = docs.select(columns).schema.add(score_col, "double")
    return docs.select(columns).mapInArrow(run, schema)


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) for every row."""
    return score_rows(docs.select(id_col, text_col), model, text_col).select(id_col, "score")
