"""Raw documents to training tokens in five stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; what it returns
is written as Parquet and read again as the next stage's ``docs``.  All stages but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import byte_pairs, decontamination, near_duplicates, personal_data, quality_classifier
from paddock.llm.queries import QUALITY_CUT, rank_file
from paddock.llm.tables import discard, shuffled, stored


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier takes for good ones."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    score = max(docs.columns, key=len) + "_score"  # longer than any name, so it replaces no column
    scores = quality_classifier.score_rows(docs, quality_classifier.fit(docs, labels, "quality"), score_col=score)
    return scores.where(F.col(score) >= QUALITY_CUT).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near duplicates."""
    copies = near_duplicates.similar_documents(docs).where("class_id != doc_id").select("doc_id")
    return shuffled(docs).join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark; items of a few words also occur in clean text."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    leaks = decontamination.benchmark_overlaps(docs, benchmark).where(
        F.col("n_words") >= decontamination.MIN_WORDS).select("doc_id").distinct()
    return shuffled(docs).join(leaks, "doc_id", "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind, as in ``<email>``; ``n_chars`` follows the new text."""
    masked = personal_data.redact(docs, personal_data.find_personal_data(docs))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document that is left."""
    return byte_pairs.encode_documents(docs, rank_file())


STAGES = [
    ("quality classifier", drop_low_quality),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", mask_personal_data),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        done = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
        discard(spark, keep=[done])
        docs = done
    return docs
