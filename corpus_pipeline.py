"""From raw documents to a tokenized training mix.

Each stage is a function of (spark, docs, base_dir) that works on all documents
the stage before it kept. Its result is written as Parquet before the next one
reads it. All stages but the last return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import line_dedup, mixing, pieces, quality, shingle_join
from tripmart.llm.queries import piece_model_path
from tripmart.llm.storage import stored
from tripmart.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that a classifier, trained on `labels`, takes for poor ones."""
    labels = read_table(spark, base_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    scored = quality.with_quality(docs.select(F.struct("*").alias("row"), "text"), quality.train(docs, labels))
    return scored.where("quality >= 0.5").select("row.*")


def own_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the lines that ten or more documents share from all but the first of them; n_chars follows the text.

    So of a text with many copies one stays whole, for the next stage to keep.
    """
    kept = line_dedup.without_frequent_lines(docs, keep_first=True).select(*docs.columns)
    return kept.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else kept


def distinct_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one of each group of documents that share four fifths of their five-word shingles."""
    return shingle_join.one_of_each_group(docs, size=5, percent=80)


def weighted_mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take documents as often as the weights of their sources ask."""
    return mixing.mixed(docs)


def token_ids(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Add the SentencePiece ids of every text."""
    return pieces.encoded(docs, piece_model_path())


STAGES = [
    ("quality", good_documents),
    ("lines", own_lines),
    ("near duplicates", distinct_documents),
    ("mix", weighted_mix),
    ("pieces", token_ids),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents in base_dir."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), "corpus-" + name.replace(" ", "-"))
    return docs
