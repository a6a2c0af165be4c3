"""A quality classifier: hashed word n-gram logistic regression trained with FTRL-proximal updates.

The features of a text are the relative frequencies of its hashed word n-grams.
They are taken twice: over the words themselves, and over their shapes (which
kinds of characters a word holds, and whether it repeats the word before), so
that shouting, symbol noise and repetition count even in unseen words.

Training takes a bounded sample of labelled documents. It is split into shards;
each learns a model from a stream of its documents, and the models are averaged.
A score is a sparse dot product of the whole text with the weights.

Defined results: a null or empty text has no n-grams and scores the bias alone;
repeated rows score alike; without labelled documents every score is 0.5.
Added columns replace input columns of the same name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmart.llm.batches import small_parts
from tripmart.llm.shingles import block_words, blocks, mixed, text_buffer
from tripmart.llm.storage import stored

FEATURE_BITS = 18
WORD_ORDERS = (1, 2)
SHAPE_ORDERS = (1, 2, 3)
# Labelled documents used for training at most; a random sample by a hash of doc_id.
MAX_LABELLED = 10_000
SHARDS = 8
EPOCHS = 4
ALPHA, BETA, L1, L2 = 1.0, 1.0, 1e-4, 1e-3

# One bit for each kind of character: capital, other letter, digit, and groups of signs.
_KINDS = np.full(256, 1 << 1, np.uint64)
for _kind, _signs in enumerate((bytes(range(65, 91)), b"", bytes(range(48, 58)), b".", b",;:", b"!?", b"#$%&*", b"|", b"'\"()-", b"@=_+/\\<>[]{}~^`")):
    for _sign in _signs:
        _KINDS[_sign] = 1 << _kind
_KINDS[[32, 9, 10, 11, 12, 13]] = 0


def block_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For one block of texts: feature numbers, the text each belongs to, and its weight (1 / words of the text)."""
    words, at = block_words(data, offsets)
    n = len(offsets) - 1
    counts = np.diff(np.append(at[:-1], len(words)))
    if not len(words):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    of = np.repeat(np.arange(n), counts)
    text = data[offsets[0] : offsets[-1]]
    kinds = _KINDS[text]
    fresh = np.ones(len(text), bool)
    fresh[1:] = kinds[:-1] == 0
    inner = offsets[:-1] - offsets[0]
    fresh[inner[inner < len(text)]] = True
    shapes = np.bitwise_or.reduceat(kinds, np.flatnonzero(fresh & (kinds != 0)))
    again = np.zeros(len(words), np.uint64)
    again[1:] = (words[1:] == words[:-1]) & (of[1:] == of[:-1])
    shapes = mixed(shapes * np.uint64(2) + again + np.uint64(1 << 40))
    features, texts = [], []
    for tokens, orders in ((words, WORD_ORDERS), (shapes, SHAPE_ORDERS)):
        for k in orders:
            m = len(tokens) - k + 1
            if m <= 0:
                continue
            h = np.full(m, k, np.uint64)
            for j in range(k):
                h = h * np.uint64(0x9E3779B97F4A7C15) + tokens[j : j + m]
            whole = of[:m] == of[k - 1 :]
            features.append((mixed(h)[whole] >> np.uint64(64 - FEATURE_BITS)).astype(np.int64))
            texts.append(of[:m][whole])
    texts = np.concatenate(texts)
    return np.concatenate(features), texts, 1.0 / counts[texts]


def learn(examples: list[tuple[np.ndarray, np.ndarray, int]]) -> np.ndarray:
    """Weights (the last is the bias) after FTRL-proximal updates over sparse examples (features, values, label)."""
    z, n = np.zeros((1 << FEATURE_BITS) + 1), np.zeros((1 << FEATURE_BITS) + 1)

    def weights(i=slice(None)) -> np.ndarray:
        return np.where(np.abs(z[i]) <= L1, 0.0, -(z[i] - np.sign(z[i]) * L1) / ((BETA * 0.1 + np.sqrt(n[i])) / ALPHA + L2))

    for _ in range(EPOCHS):
        for i, x, label in examples:
            w = weights(i)
            g = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
            z[i] += g - (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / ALPHA * w
            n[i] += g * g
    return weights()


def train(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> np.ndarray:
    """Weights learned from labels (doc_id, label 0 or 1) of docs (doc_id, text)."""
    chosen = labels.select(F.col("doc_id").alias("_of"), F.col("label").cast("int").alias("_label")).where("_label is not null")
    chosen = stored(chosen.orderBy(F.xxhash64("_of")).limit(max_labelled), "labelled")
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_of"))

    def fit(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("doc_id")
        data, offsets = text_buffer(table["text"].combine_chunks())
        labels, examples = table["_label"].to_pylist(), []
        for row in np.random.default_rng(7).permutation(len(labels)).tolist():
            features, _, values = block_features(data, offsets[row : row + 2])
            found, inverse = np.unique(features, return_inverse=True)
            x = np.append(np.bincount(inverse, weights=values, minlength=len(found)), 1.0)
            examples.append((np.append(found, 1 << FEATURE_BITS), x, labels[row]))
        return pa.table({"weights": pa.array([learn(examples).astype("<f4").tobytes()], pa.binary())})

    shard = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(SHARDS)).alias("shard")
    models = sample.select(shard, "doc_id", "text", "_label").groupBy("shard").applyInArrow(fit, "weights binary").collect()
    return np.mean([np.frombuffer(m[0], "<f4") for m in models] or [np.zeros((1 << FEATURE_BITS) + 1, "<f4")], axis=0)


def with_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """docs with quality: how likely a text's label is 1, from 0 to 1."""
    docs = docs.drop("quality")
    names = docs.columns

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_parts(batches):
            data, offsets = text_buffer(batch["text"])
            sums = np.zeros(batch.num_rows)
            for first, last in blocks(offsets):
                features, of, values = block_features(data, offsets[first : last + 1])
                sums[first:last] = np.bincount(of, weights=weights[features] * values, minlength=last - first)
            quality = 1 / (1 + np.exp(-np.clip(sums + weights[-1], -30, 30)))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in names), pa.array(quality)], [*names, "quality"])

    return docs.mapInArrow(score, StructType(list(docs.schema.fields)).add("quality", "double"))
