"""Every operator on empty tables, and on tables whose further columns have names that operators use themselves."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tripmart.llm import language, line_dedup, mixing, nearest, pieces, pseudonyms, quality, shingle_join, token_files, vector_dedup

CLASHES = ["_of", "_node", "_row", "_found", "_new", "_source", "node", "n", "size", "copies", "target", "group", "shingle", "key", "label", "quality", "lang_pred", "pieces", "vector", "code"]


def tokens(docs, folder):
    token_files.write_tokens(docs, str(folder / "tokens"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return token_files.read_tokens(docs.sparkSession, str(folder / "tokens"))


def scored(docs, folder):
    labels = docs.select("doc_id", F.lit(1).alias("label"))
    return quality.with_quality(docs, quality.train(docs, labels))


OPERATORS = {
    "mix": lambda docs, folder: mixing.with_copies(docs, mixing.word_count(F.col("text"))),
    "tokens": tokens,
    "quality": scored,
    "lines": lambda docs, folder: line_dedup.without_frequent_lines(docs),
    "language": lambda docs, folder: language.with_language(docs, *language.train(docs)),
    "shingles": lambda docs, folder: shingle_join.similar_groups(docs, size=5, percent=80),
    "pieces": lambda docs, folder: pieces.encoded(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")),
    "pseudonyms": lambda docs, folder: pseudonyms.pseudonymized(docs, "a"),
    "nearest": lambda docs, folder: nearest.nearest(docs, every=1, k=1),
    "vector groups": lambda docs, folder: vector_dedup.duplicate_groups(docs, 0.95),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables_and_clashing_columns(spark, tmp_path, name):
    texts = ["one two three four five six", "one two three four five six", None, "", "ein ganz anderer Text"]
    rows = [(i, t, "s", "en", i, [float(i + 1), 1.0]) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, vec_id long, embedding array<double>")
    docs = docs.select("*", *(F.lit("clash").alias(c) for c in CLASHES))
    (tmp_path / "empty").mkdir()
    assert OPERATORS[name](docs, tmp_path).count() == len(rows)
    assert OPERATORS[name](docs.where("doc_id < 0"), tmp_path / "empty").count() == 0
