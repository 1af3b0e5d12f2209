"""Rules for keeping documents: plain counts first, then likeness to trusted text.

Likeness is the mean, over a document's words and word pairs, of the log ratio of
two multinomials over hashed n-grams: one from trusted documents, one from the
whole corpus.  A fixed threshold decides every document.  All work is done with
SQL functions in the JVM.  Texts meet the trusted ids in a sort-merge join at every size.

Defined results for unusual rows: a missing or empty text has no words and fails
the plain rules.  Repeated rows each get the same result.  With no trusted
document both multinomials are alike, so only the plain rules decide.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.tables import shuffled

CELLS = 1 << 14
THRESHOLD = -0.04
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# The six ASCII white-space characters; anything else belongs to a word.
_GAP = r"[\x20\x09-\x0D]+"
_WORD = r"[^\x20\x09-\x0D]"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, _GAP), "")


def _pairs(values: Column) -> Column:
    """A hash for each value with the next one; the last stands alone."""
    after = F.slice(values, 2, F.greatest(F.size(values), F.lit(1)))
    return F.zip_with(values, after, lambda value, following: F.xxhash64(value, following))


def _grams(word: Column, pairs: Column) -> Column:
    """Hashes of all words and of all pairs of neighbouring words."""
    return F.concat(F.transform(word, lambda w: F.xxhash64(w)), pairs)


def _cell(gram: Column) -> Column:
    return F.pmod(gram, F.lit(CELLS)).cast("int")


def fit_log_ratios(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> list[float]:
    """The log ratio of each cell: its share in trusted documents over its share in the corpus.

    ``trusted`` names trusted documents by id.  Both counts cover every document they stand for.
    """
    target = trusted.select(F.col(id_col).alias("id")).distinct()
    counted = shuffled(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))).join(
        target.withColumn("target", F.lit(1)), "id", "left").select(
        "target", _words(F.col("text")).alias("word")).select(
        "target", F.explode(_grams(F.col("word"), _pairs(F.col("word")))).alias("gram")).groupBy(
        _cell(F.col("gram")).alias("cell")).agg(
        F.count("*").alias("corpus"), F.count("target").alias("target"))
    corpus, wanted = [1] * CELLS, [1] * CELLS
    for row in counted.collect():  # one row per cell
        corpus[row["cell"]] += row["corpus"]
        wanted[row["cell"]] += row["target"]
    if sum(wanted) == CELLS:
        return [0.0] * CELLS
    shift = math.log(sum(corpus) / sum(wanted))
    return [math.log(t / c) + shift for t, c in zip(wanted, corpus)]


def judge(docs: DataFrame, log_ratios: list[float], threshold: float = THRESHOLD, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """Counts, likeness and verdict for every document.

    Columns: id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, likeness.
    """
    text, word = F.col("text"), F.col("word")
    ratios = F.from_json(F.lit("[" + ",".join(f"{v:.5f}" for v in log_ratios) + "]"), "array<double>")
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(_WORD))
    step = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    step = step.select("id", _words(text).alias("word"), lines.alias("line"),
                       (F.length(text) - F.length(F.regexp_replace(text, "[#*$%&|<>]+", ""))).alias("n_symbols"))
    step = step.select("id", "word", "n_symbols", _pairs(word).alias("pairs"),
                       (F.size("line") - F.size(F.array_distinct("line"))).alias("n_dup_lines"))
    step = step.select(
        "id", F.size("word").alias("n_words"), F.length(F.array_join("word", "")).alias("word_chars"), "n_symbols",
        "n_dup_lines", F.slice(_pairs(F.col("pairs")), 1, F.greatest(F.size("pairs") - 2, F.lit(0))).alias("runs"),
        F.aggregate(_grams(word, F.col("pairs")), F.lit(0.0),
                    lambda total, gram: total + F.get(ratios, _cell(gram))).alias("total"))
    # A run is three words, from two pairs that overlap.  Runs are sorted with their place in the low bits, so equal ones meet; places that repeat are kept.
    bits = F.ceil(F.log2(F.size("runs") + 1)).cast("int")
    step = step.withColumn("bits", bits).withColumn("sorted", F.when(
        F.size(F.array_distinct("runs")) < F.size("runs"), F.sort_array(F.transform("runs", lambda run, i: F.call_function(
            "shiftleft", run, F.col("bits")).bitwiseOR(i.cast("long"))))))

    def high(value: Column) -> Column:
        return F.call_function("shiftrightunsigned", value, F.col("bits"))
    place = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bits")) - 1
    step = step.withColumn("places", F.sort_array(F.transform(F.filter("sorted", lambda value, i: (
        high(value) == F.coalesce(high(F.get("sorted", i - 1)), F.lit(-1))) | (
        high(value) == F.coalesce(high(F.get("sorted", i + 1)), F.lit(-1)))), lambda value: value.bitwiseAND(place))))
    covered = F.aggregate("places", F.struct(F.lit(-3).cast("long").alias("last"), F.lit(0).cast("long").alias("n")),
                          lambda state, at: F.struct(at.alias("last"), (state["n"] + F.least(
                              at - state["last"], F.lit(3).cast("long"))).alias("n")), lambda state: state["n"])
    step = step.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    likeness = F.col("total") / F.greatest(2 * F.col("n_words"), F.lit(1))
    return step.select(
        F.col("id").alias(id_col), *(F.col(name).cast("long").alias(name) for name in (
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        failed.alias("base_failed"), (~failed & (likeness >= threshold)).alias("kept"), likeness.alias("likeness"))
