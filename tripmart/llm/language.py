"""Language identification with string kernels.

Two texts are compared by the character n-grams (one to three characters) that
both hold, each counted once: a blended-spectrum presence kernel, scaled to 1
for equal texts. A bounded sample of labelled texts is mapped into the space
spanned by some landmark texts (Nystroem's method), where one ridge regression
per language is fitted against the rest. The landmarks are multiplied into the
weights once, so that a batch of texts is scored by a single matrix product.

Defined results: a text that is null or has no letter is `und` with score 0;
repeated rows get the same answer; without labelled texts every answer is `und`.
Added columns replace input columns of the same name.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmart.llm.shingles import mixed
from tripmart.llm.storage import stored

GRAM_BITS = 15
ORDERS = (1, 2, 3)
# Labelled texts of each language used for training at most, and landmarks among them all.
MAX_PER_LANGUAGE = 600
MAX_LANGUAGES = 200
LANDMARKS = 384
RIDGE = 1e-3
ROWS = 256
UNKNOWN = "und"


def presence(texts: Iterable[str | None]) -> np.ndarray:
    """One row per text with 1 for each hashed character n-gram it holds, scaled to length 1."""
    texts = list(texts)
    out = np.zeros((len(texts), 1 << GRAM_BITS), np.float32)
    for row, text in zip(out, texts):
        codes = np.frombuffer((text or "").lower().encode("utf-32-le"), np.uint32).astype(np.uint64)
        for k in ORDERS:
            m = len(codes) - k + 1
            if m > 0:
                h = np.full(m, k, np.uint64)
                for j in range(k):
                    h = (h << np.uint64(21)) + codes[j : j + m]
                row[(mixed(h) >> np.uint64(64 - GRAM_BITS)).astype(np.int64)] = 1
        row /= max(1.0, np.sqrt(np.count_nonzero(row)))
    return out


def train(docs: DataFrame, max_per_language: int = MAX_PER_LANGUAGE) -> tuple[list[str], np.ndarray]:
    """Languages and their weights per n-gram, learned from docs (doc_id, text, lang) with non-null lang."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = docs.select("doc_id", "lang").where("lang is not null").withColumn("place", F.row_number().over(order))
    chosen = stored(chosen.where(F.col("place") <= max_per_language).select(F.col("doc_id").alias("_of"), F.col("lang").alias("_lang"), "place"), "languages")
    chosen = chosen.orderBy("place", "_lang").limit(max_per_language * MAX_LANGUAGES)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_of"))

    def fit(table: pa.Table) -> pa.Table:
        rows = sorted(zip(*(table[c].to_pylist() for c in ("place", "_lang", "text"))), key=lambda r: (r[0], r[1], r[2] or ""))
        names = sorted({r[1] for r in rows})
        texts = [r[2] for r in rows]
        landmarks = presence(texts[:LANDMARKS])
        values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
        kept = values > 1e-6 * values[-1]
        root = vectors[:, kept] / np.sqrt(values[kept])
        mapped = np.concatenate([presence(texts[i : i + ROWS]) @ landmarks.T for i in range(0, len(texts), ROWS)]) @ root
        mapped = np.column_stack([mapped, np.ones(len(mapped))])
        target = np.array([[1.0 if r[1] == name else -1.0 for name in names] for r in rows])
        balance = np.array([1 / np.sqrt(sum(r[1] == s[1] for r in rows[:: max(1, len(rows) // 500)]) + 1) for s in rows])[:, None]
        a = (mapped * balance).T @ (mapped * balance)
        solved = np.linalg.solve(a + RIDGE * np.trace(a) / len(a) * np.eye(len(a)), (mapped * balance).T @ (target * balance))
        weights = np.vstack([landmarks.T @ (root @ solved[:-1]), solved[-1:]]).T.astype("<f4")
        return pa.table({"lang": pa.array(names, pa.string()), "weights": pa.array([w.tobytes() for w in weights], pa.binary())})

    grouped = sample.select(F.lit(0).alias("all"), "place", "_lang", "text").groupBy("all")
    models = sorted(grouped.applyInArrow(fit, "lang string, weights binary").collect())
    return [m[0] for m in models], np.array([np.frombuffer(m[1], "<f4") for m in models]).T


def with_language(docs: DataFrame, languages: list[str], weights: np.ndarray) -> DataFrame:
    """docs with lang_pred, the likeliest learned language, and lang_score, its share among all from 0 to 1."""
    docs = docs.drop("lang_pred", "lang_score")
    names = docs.columns

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, found, scores = batch["text"].to_pylist(), [], []
            for i in range(0, len(texts) if languages else 0, ROWS):
                margins = presence(texts[i : i + ROWS]) @ weights[:-1] + weights[-1]
                shares = np.exp(4 * (margins - margins.max(axis=1, keepdims=True)))
                scores += (shares.max(axis=1) / shares.sum(axis=1)).tolist()
                found += [languages[j] for j in margins.argmax(axis=1)]
            for i, text in enumerate(texts):
                if not languages:
                    found.append(UNKNOWN)
                    scores.append(0.0)
                elif text is None or not any(map(str.isalpha, text)):
                    found[i], scores[i] = UNKNOWN, 0.0
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in names), pa.array(found, pa.string()), pa.array(scores, pa.float64())], [*names, "lang_pred", "lang_score"])

    return docs.mapInArrow(classify, StructType(list(docs.schema.fields)).add("lang_pred", "string").add("lang_score", "double"))
