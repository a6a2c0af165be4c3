"""Jobs over the text and embedding tables: each takes (spark, base_dir) and returns a DataFrame."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import hash_tree, language, line_dedup, mixing, nearest, pieces, prefix_trie, pseudonyms, quality, shingle_join, token_files, url_filter, vector_dedup
from tripmart.sources.files import new_run_folder
from tripmart.sources.tables import read_table


def held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the part that models never learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def mix_by_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    mix = mixing.with_copies(docs, F.col("size"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def tokenized_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as a token folder and report what it holds of each."""
    path = new_run_folder(spark, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_tokens(read_table(spark, base_dir, "documents"), path, tokenizer)
    return token_files.read_tokens(spark, path)


def documents_without_frequent_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document after dropping lines that ten or more documents share."""
    kept = line_dedup.without_frequent_lines(read_table(spark, base_dir, "documents"))
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return kept.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles have a Jaccard similarity of 0.85 or more."""
    return shingle_join.similar_groups(read_table(spark, base_dir, "documents"), size=4, percent=85)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each document is of good quality, by a model that a third of the documents had no part in."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, base_dir, "labels").where(~held_out(3, 1)).select("doc_id", F.col("quality").alias("label"))
    scored = quality.with_quality(docs, quality.train(docs, labels))
    return scored.select("doc_id", held_out(3, 1).alias("held_out"), F.col("quality").alias("score"), (F.col("quality") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of each document, by a model that a quarter of the documents had no part in."""
    docs = read_table(spark, base_dir, "documents")
    model = language.train(docs.where(~held_out(4, 2)))
    named = language.with_language(docs.select("doc_id", "text"), *model)
    return named.select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def pseudonymized_documents(spark: SparkSession, base_dir: str, key: str = "sample key") -> DataFrame:
    """All documents with personal data replaced by pseudonyms; give a secret key of your own for real data."""
    return pseudonyms.pseudonymized(read_table(spark, base_dir, "documents").select("doc_id", "text"), key)


def piece_model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The SentencePiece ids of each document, and whether they decode to its text."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    both = pieces.encoded(docs, piece_model_path(), decode=True)
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return both.select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces", same.alias("restored"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty nearest vectors found of every twentieth vector, by inner product."""
    return nearest.nearest(read_table(spark, base_dir, "embeddings"), every=20, k=20)


def duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of vectors that are linked by cosines of 0.95 or more, and the vector that each group keeps."""
    return vector_dedup.duplicate_groups(read_table(spark, base_dir, "embeddings"), least=0.95)


def trie_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the conversations' trie, with a hash of the conversations that end there."""
    nodes, ends = prefix_trie.prefix_trie(turns, conversations)
    hashes = prefix_trie.ends_hashes(ends)
    none = F.sha2(F.lit("").cast("binary"), 256)
    return nodes.join(hashes, ["conv_id", "depth"], "left").withColumn("ends_sha256", F.coalesce("ends_sha256", none))


def checked_manifest(docs: DataFrame, now: Mapping[str, Column]) -> DataFrame:
    """The manifest of docs, and whether each row, as it reads now, still leads to the same root."""
    folded = F.coalesce(F.try_element_at("copied", F.lit(-1)), F.col("root"))
    rows = hash_tree.versions(docs, now).withColumn("folded_root", folded).withColumn("verified", F.col("folded_root") == F.col("root"))
    return rows.drop("copied")


# Whole top-level domains and language editions that the sample crawl leaves out or keeps.
PAGE_RULES = (
    url_filter.Rule("block", "net", "/"),
    url_filter.Rule("allow", "example.net", "/en/"),
    url_filter.Rule("block", "example.com", "/de/"),
    url_filter.Rule("allow", "org", "/fr/"),
)


def judged_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page may enter the corpus, judged by its address."""
    pages = url_filter.judged(read_table(spark, base_dir, "pages").select("page_id", "url"), PAGE_RULES)
    return pages.select("page_id", "judged.host", "judged.path", "judged.rule", "judged.verdict", "judged.terms")
