"""Each corpus operator applied to its whole table, with the parameters used in production.

Every function takes (spark, data_dir), where ``data_dir`` holds one Parquet file or
folder per table, and returns the full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import (
    byte_pairs, class_model, decontamination, main_text, near_duplicates, personal_data, quality_classifier, quality_rules,
)
from paddock.llm import repeated_passages as repeated

RANK_FILE = "byte_bpe_50k.tiktoken"
QUALITY_CUT = 0.7


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _fold(count: int):
    return F.crc32(F.col("doc_id").cast("string")) % count


def rank_file(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain text counts, likeness to documents labelled good, and whether each document is kept."""
    docs = _table(spark, data_dir, "documents")
    trusted = _table(spark, data_dir, "labels").where("quality = 1")
    return quality_rules.judge(docs, quality_rules.fit_log_ratios(docs, trusted))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_pages(_table(spark, data_dir, "pages"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near duplicates and number of similar documents, for every document."""
    return near_duplicates.similar_documents(_table(spark, data_dir, "documents"))


def personal_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs).withColumnRenamed("doc_id", "found_id")
    names = F.array(*map(F.lit, personal_data.KINDS))

    def listed(spans: str):
        return F.coalesce(F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ","), F.lit(""))

    def count(kind: int):
        return F.coalesce(F.size(F.filter("seeds", lambda s: s["kind"] == kind)), F.lit(0)).cast("long")
    joined = docs.select("doc_id").join(found, F.col("doc_id") == F.col("found_id"), "left")
    return joined.select("doc_id", *(count(k).alias(f"n_{kind}") for k, kind in enumerate(personal_data.KINDS)),
                         F.sha2(listed("seeds"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the encoding and of what it decodes to, for every document."""
    return byte_pairs.encode_documents(_table(spark, data_dir, "documents"), rank_file(), with_tokens=False)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of good quality for every document; a quarter of the labels stays out of the fit."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels").where(_fold(4) != 2).select("doc_id", "quality")
    model = quality_classifier.fit(docs, labels, "quality")
    return quality_classifier.score(docs, model).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= QUALITY_CUT).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages found in documents, one row per document and item."""
    return decontamination.benchmark_overlaps(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under word frequencies and under the class model, learnt from four fifths."""
    docs = _table(spark, data_dir, "documents")
    return class_model.score_documents(docs, _fold(5) != 1).select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages of 200 bytes that the corpus holds more than once."""
    docs = _table(spark, data_dir, "documents")
    return repeated.remove_repeats(docs, keep_first=False).drop("kept_text")
