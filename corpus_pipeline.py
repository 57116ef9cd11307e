"""Preparing a text corpus for training: filter, deduplicate, decontaminate, redact, encode.

Each stage takes (spark, docs, root), where root holds the labels and the
benchmark, and returns the documents that it keeps; the last one returns their
pieces. ``run`` stores every stage's result before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from booklake.llm import decontamination, near_duplicates, personal_data, quality, tokens
from booklake.llm.labelled import held_out
from booklake.llm.shared import keep


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that are more likely of good quality than not."""
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out())
    return quality.drop_low_quality(docs, labels.select("doc_id", F.col("quality").alias("label")))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of every group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def redact(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return personal_data.redact_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each document's SentencePiece ids, in parts."""
    return tokens.encode_texts(docs, tokens.read_model()).select("doc_id", "part", "ids")


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("personal_data", redact),
    ("tokens", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, root), name)
    return docs
