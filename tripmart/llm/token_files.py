"""Token-id files: concatenated ids with Elias-Fano encoded document boundaries.

A token folder holds blocks in ascending doc_id order, as rows of a Parquet
table so that any storage Spark can write will do. A block holds the ids of
whole documents one after another (`ids`, little-endian unsigned 16- or 32-bit)
and the end of each document as an Elias-Fano sequence (`ends`): about
2 + log2(ids per document) bits each, with a select structure for random access.

Defined results: a null or empty text is a document of only the end id; null
doc_ids come first; repeated doc_ids are separate documents; an empty table
gives a folder without documents.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.llm.word_memory import WordMemory

END_ID = 1
BLOCK_IDS = 1 << 21
TEXTS_AT_ONCE = 128
WORD_END = "</w>"
STOPS = ".,"
BLOCK_SCHEMA = "part int, block int, id_bytes int, n_ids long, doc_ids array<long>, ends binary, ids binary"


class EliasFano:
    """A non-decreasing sequence of whole numbers in near-minimal space.

    Each number's low bits are stored as they are; the rest is a bit vector in
    which the i-th set bit lies at (number >> low) + i. `select(i)` finds that
    bit from a sample of every 64th, reading a short stretch of the vector.
    """

    STEP = 64

    def __init__(self, n: int, low: int, lows: np.ndarray, high: np.ndarray, samples: np.ndarray) -> None:
        self.n, self.low, self.lows, self.high, self.samples = n, low, lows, high, samples

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        values = np.asarray(values, np.int64)
        n = len(values)
        low = max(0, int(values[-1] // n).bit_length() - 1) if n else 0
        bits = (values[:, None] >> np.arange(low)) & 1
        ones = (values >> low) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        high[ones] = 1
        pack = lambda x: np.packbits(x.astype(np.uint8).ravel(), bitorder="little")
        return cls(n, low, pack(bits), pack(high), ones[:: cls.STEP].astype("<u4"))

    def to_bytes(self) -> bytes:
        head = np.array([self.n, self.low, len(self.lows), len(self.high)], "<u4")
        return b"".join(x.tobytes() for x in (head, self.lows, self.high, self.samples))

    @classmethod
    def from_bytes(cls, data: bytes) -> "EliasFano":
        n, low, a, b = np.frombuffer(data, "<u4", 4).tolist()
        lows, high = np.frombuffer(data, np.uint8, a, 16), np.frombuffer(data, np.uint8, b, 16 + a)
        return cls(n, low, lows, high, np.frombuffer(data, "<u4", -1, 16 + a + b))

    def _low_bits(self, i: int) -> int:
        first = i * self.low
        word = int.from_bytes(self.lows[first // 8 : (first + self.low + 7) // 8].tobytes(), "little")
        return (word >> first % 8) & ((1 << self.low) - 1)

    def select(self, i: int) -> int:
        """The i-th number."""
        left, at = i % self.STEP, int(self.samples[i // self.STEP])
        byte = at // 8
        while True:
            ones = np.flatnonzero(np.unpackbits(self.high[byte : byte + 32], bitorder="little")) + byte * 8
            ones = ones[ones >= at]
            if left < len(ones):
                return (int(ones[left]) - i << self.low) | self._low_bits(i)
            left, byte = left - len(ones), byte + 32
            at = byte * 8

    def all(self) -> np.ndarray:
        """Every number, in order."""
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.n]
        bits = np.unpackbits(self.lows, bitorder="little")[: self.n * self.low].reshape(self.n, self.low)
        return (ones - np.arange(self.n) << self.low) | (bits.astype(np.int64) << np.arange(self.low)).sum(axis=1)


class WordEncoder:
    """Encodes texts with a tokenizer that never joins text across white space, word by word.

    Words seen before come from a bounded memory, and new words of letters only
    are encoded in one go and told apart by their last pieces, which carry the
    mark of a word's end. That is several times faster than encoding every text anew.
    """

    def __init__(self, path: str, end_id: int = END_ID) -> None:
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.is_last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.is_last[[i for piece, i in vocabulary.items() if piece.endswith(WORD_END)]] = True
        self.dtype = np.dtype("<u2" if len(self.is_last) <= 1 << 16 else "<u4")
        self.end = np.array([end_id], self.dtype).tobytes()
        self.memory = WordMemory(self._words)
        self.stops = dict(zip(STOPS, self._each(list(STOPS))))

    def _each(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, self.dtype).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _words(self, words: list[str]) -> list[bytes]:
        """The ids of single words. A full stop or comma after letters stands alone for the tokenizer too."""
        stems = {w: w[:-1] for w in words if w[-1:] in self.stops and w[:-1].isalpha()}
        known = {stem: self.memory.known[stem] for stem in stems.values() if stem in self.memory.known}
        plain = list({stems.get(w, w) for w in words if w in stems or w.isalpha()} - known.keys())
        ids = np.frombuffer(b"".join(self._each([" ".join(plain)])), self.dtype)
        ends = (np.flatnonzero(self.is_last[ids]) + 1) * self.dtype.itemsize
        if len(ends) == len(plain):
            data = ids.tobytes()
            known.update((w, data[i:j]) for w, i, j in zip(plain, [0, *ends.tolist()], ends.tolist()))
            known.update((w, known[stem] + self.stops[w[-1]]) for w, stem in stems.items())
        rest = [w for w in words if w not in known]
        known.update(zip(rest, self._each(rest)))
        return [known[w] for w in words]

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text and the end id, as bytes."""
        for i in range(0, len(texts), TEXTS_AT_ONCE):
            for ids in self.memory.join([(t or "").replace("\n", " ").split(" ") for t in texts[i : i + TEXTS_AT_ONCE]]):
                yield ids + self.end


@lru_cache(maxsize=1)
def word_encoder(path: str, end_id: int) -> WordEncoder:
    """The encoder that all tasks of a worker process share."""
    return WordEncoder(path, end_id)


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = END_ID, block_ids: int = BLOCK_IDS) -> None:
    """Encode every whole text of docs (doc_id, text) and write the token folder `path`."""

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number = word_encoder(tokenizer_path, end_id), TaskContext.get().partitionId(), 0
        width = encoder.dtype.itemsize
        doc_ids, pieces, size = [], [], 0

        def block() -> pa.RecordBatch:
            ends = np.cumsum([len(p) // width for p in pieces])
            row = {"part": part, "block": number, "id_bytes": width, "n_ids": int(ends[-1]), "doc_ids": doc_ids, "ends": EliasFano.of(ends).to_bytes(), "ids": b"".join(pieces)}
            types = [pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types)], list(row))

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"].to_pylist())):
                doc_ids.append(doc_id)
                pieces.append(ids)
                size += len(ids) // width
                if size >= block_ids:
                    yield block()
                    doc_ids, pieces, size, number = [], [], 0, number + 1
        if pieces:
            yield block()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(to_blocks, BLOCK_SCHEMA).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a token folder: doc_id, start (ids of all documents before it), n_tokens and ids_crc32.

    ids_crc32 is the unsigned CRC-32 of the ids as little-endian unsigned 32-bit numbers.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in batch.to_pylist():
                ids = np.frombuffer(b["ids"], f"<u{b['id_bytes']}").astype("<u4")
                ends = EliasFano.from_bytes(b["ends"]).all()
                starts = np.concatenate([[0], ends[:-1]])
                crc = [zlib.crc32(ids[s:e]) for s, e in zip(starts.tolist(), ends.tolist())]
                n = len(ends)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([b["part"]] * n, pa.int32()), pa.array([b["block"]] * n, pa.int32()), pa.array(b["doc_ids"], pa.int64()), pa.array(starts), pa.array(ends - starts), pa.array(crc, pa.int64())],
                    ["part", "block", "doc_id", "start", "n_tokens", "ids_crc32"],
                )

    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # One row per block of about two million ids.
    earlier = Window.orderBy("part", "block").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select("part", "block", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("before"))
    found = blocks.mapInArrow(documents, "part int, block int, doc_id long, start long, n_tokens long, ids_crc32 long")
    return found.join(before, ["part", "block"]).select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
