"""SentencePiece encoding and decoding, with giant documents encoded in parallel chunks.

Ordinary texts go through the library. A giant text is cut into chunks that
different tasks encode. A chunk can't know where its first piece begins, so it
computes a transfer matrix: from every piece that may end just before the chunk
to every piece that may end just before the next one, 0 if valid pieces lead
from the one to the other, and minus infinity if not. These matrices combine in
the max-plus algebra. One scan along a document's matrices and back finds the
boundary next to every cut, and then each chunk encodes what lies between its own.

For a byte-pair model the encoding of a text is the one sequence in which each
two neighbouring pieces are also what their joined text encodes to. The scores
are therefore only 0 and minus infinity, and a set of paths is a bit mask.

Defined results: a null or empty text has no pieces and decodes to an empty
text; repeated rows are encoded alike. The character U+2581 stands for a blank
in such models and decodes to one. Added columns replace input columns of the
same name.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from tripmart.llm.storage import stored
from tripmart.llm.word_memory import WordMemory

GIANT_CHARS = 50_000
CHUNK_CHARS = 16_384
TEXTS_AT_ONCE = 64
# Worker processes outlive a stage, so what they remember also burdens the stages after it.
KNOWN_WORDS = 100_000
BLANK = "▁"

# A place between two pieces: its position, and the piece that ends there.
Node = tuple[int, str]


class PieceModel:
    """A SentencePiece byte-pair model whose pieces hold blanks only at their start."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_file=path)
        ids = range(self.library.get_piece_size())
        special = lambda i: self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i)
        self.pieces = {self.library.id_to_piece(i) for i in ids if not special(i)}
        self.longest = max(map(len, self.pieces))
        self.lead = len(self.library.encode("\n"))
        self.follows = lru_cache(maxsize=100_000)(self._follows)
        self.memory = WordMemory(lambda words: (np.array(ids, "<i4").tobytes() for ids in self.library.encode(words, num_threads=1)), KNOWN_WORDS)
        self.texts = [bytes([int(p[3:5], 16)]) if self.library.is_byte(i) else b"" if self.library.is_control(i) else p.encode() for i, p in enumerate(map(self.library.id_to_piece, ids))]
        self.whole = lru_cache(maxsize=100_000)(lambda piece: len(piece) == 1 or len(self.ids(piece)) == 1)

    def ids(self, text: str) -> list[int]:
        """The ids of a text that starts at a piece, without the blank that the library puts before a text."""
        return self.library.encode("\n" + text.replace(BLANK, " "))[self.lead :]

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text as 32-bit numbers. Words are encoded once, since pieces part before each single blank."""
        split = [(t or "").split(" ") for t in texts]
        # Runs of blanks join up to pieces of their own, so such texts are encoded whole.
        simple = ["" not in words and BLANK not in text for text, words in zip(map(str, texts), split)]
        joined = iter(self.memory.join([words for words, s in zip(split, simple) if s]))
        for text, s in zip(texts, simple):
            yield next(joined) if s else np.array(self.library.encode(text or ""), "<i4").tobytes()

    def decode(self, ids: list[int]) -> str:
        """The text that ids stand for."""
        return b"".join(map(self.texts.__getitem__, ids)).decode("utf-8", "replace").replace(BLANK, " ")[1:]

    def _follows(self, a: str, b: str) -> bool:
        """Whether b may be the piece after a."""
        if not a or self.hard(a[-1], b[0]):
            return True
        return self.ids(a + b) == self.ids(a) + self.ids(b)

    def hard(self, a: str, b: str) -> bool:
        """Whether pieces always part between the characters a and b."""
        return (b == BLANK and a != BLANK) or a not in self.pieces or b not in self.pieces

    def ending(self, text: str, at: int) -> Iterator[str]:
        """The pieces that may end at a position; a character outside the model is a piece of its own."""
        for n in range(1, min(self.longest, at) + 1):
            piece = text[at - n : at]
            if n == 1 or (piece in self.pieces and self.whole(piece)):
                yield piece

    def nodes(self, text: str, cut: int) -> list[Node]:
        """Every node that may be the last one before a cut."""
        return [(at, piece) for at in range(max(1, cut - self.longest + 1), cut + 1) for piece in self.ending(text, at)]

    def transfer(self, text: str, first: list[Node], cut: int, end: int) -> dict[Node, int]:
        """For each last node before `end`: which of the nodes `first` lead to it, as a bit mask.

        Only the stretches up to the first and from the last sure boundary are
        searched: every path goes through both.
        """
        reached = defaultdict(dict)
        for i, (at, piece) in enumerate(first):
            reached[at][piece] = 1 << i
        at = cut
        while at < end:
            at += 1
            for piece in self.ending(text, at):
                mask = 0
                for last, known in reached.get(at - len(piece), {}).items():
                    if self.follows(last, piece):
                        mask |= known
                if mask:
                    reached[at][piece] = mask
            if at < end and self.hard(text[at - 1], text[at]):
                sure = next(i for i in range(min(end, len(text) - 1), at - 1, -1) if self.hard(text[i - 1], text[i]))
                mask = 0
                for known in reached[at].values():
                    mask |= known
                at, reached = sure, defaultdict(dict, {sure: {text[sure - 1]: mask}})
        return {(i, piece): mask for i, found in reached.items() if end - self.longest < i <= end for piece, mask in found.items()}


@lru_cache(maxsize=1)
def piece_model(path: str) -> PieceModel:
    """The model that all tasks of a worker process share."""
    return PieceModel(path)


def chunk_rows(text: str, size: int, context: int) -> Iterator[tuple[int, int, str]]:
    """(start, cut, stretch): each chunk of a text with `context` characters before it and one after.

    start is where the stretch begins in the text, cut where the chunk begins in the stretch.
    """
    for cut in range(0, len(text), size):
        start = max(0, cut - context)
        yield start, cut - start, text[start : cut + size + 1]


def boundaries(chunks: list[tuple[int, list[Node], dict[Node, int]]]) -> list[int]:
    """Where the pieces next to each cut part, from the chunks' transfer matrices in order.

    Each chunk gives its start in the text, its first nodes and the masks of its last nodes.
    """
    open_nodes, seen = {(0, "")}, []
    for start, first, masks in chunks:
        from_here = sum(1 << i for i, (at, piece) in enumerate(first) if (start + at, piece) in open_nodes)
        seen.append((start, first, masks, from_here))
        open_nodes = {(start + at, piece) for (at, piece), mask in masks.items() if mask & from_here}
    node = max(open_nodes)
    cuts = [node[0]]
    for start, first, masks, from_here in reversed(seen):
        mask = masks[node[0] - start, node[1]] & from_here
        at, piece = first[mask.bit_length() - 1]
        node = (start + at, piece)
        cuts.append(node[0])
    return cuts[::-1]


def _giant_pieces(giants: DataFrame, path: str, chunk_chars: int) -> DataFrame:
    """(_row, pieces) of giant texts (_row, text)."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = 2 * piece_model(path).longest
        for batch in batches:
            for row, text in zip(batch["_row"].to_pylist(), batch["text"].to_pylist()):
                for k, (start, cut, stretch) in enumerate(chunk_rows(BLANK + text.replace(" ", BLANK), chunk_chars, context)):
                    yield pa.RecordBatch.from_pylist([{"_row": row, "chunk": k, "start": start, "cut": cut, "stretch": stretch}], chunk_schema)

    def matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(path)
        for batch in batches:
            found = []
            for c in batch.to_pylist():
                text, cut = c["stretch"], c["cut"]
                first = model.nodes(text, cut) if cut else [(0, "")]
                masks = model.transfer(text, first, cut, min(len(text), cut + chunk_chars))
                found.append(json.dumps([c["start"], first, [[at, piece, mask] for (at, piece), mask in masks.items()]]))
            yield pa.RecordBatch.from_arrays([batch["_row"], batch["chunk"], pa.array(found, pa.string())], ["_row", "chunk", "matrix"])

    def scan(table: pa.Table) -> pa.Table:
        rows = sorted(zip(table["chunk"].to_pylist(), table["matrix"].to_pylist()))
        chunks = [(s, [tuple(n) for n in first], {(at, piece): mask for at, piece, mask in last}) for s, first, last in (json.loads(m) for _, m in rows)]
        cuts = boundaries(chunks)
        n = len(rows)
        return pa.table({"_row": table["_row"].slice(0, 1).to_pylist() * n, "chunk": pa.array(range(n), pa.int32()), "from": cuts[:-1], "to": cuts[1:]})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(path)
        for batch in batches:
            ids = [model.ids(c["stretch"][c["from"] - c["start"] : c["to"] - c["start"]]) for c in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["_row"], batch["chunk"], pa.array(ids, pa.list_(pa.int32()))], ["_row", "chunk", "ids"])

    chunk_schema = pa.schema([("_row", pa.int64()), ("chunk", pa.int32()), ("start", pa.int64()), ("cut", pa.int64()), ("stretch", pa.string())])
    chunks = giants.select("_row", "text").mapInArrow(split, "_row long, chunk int, start long, cut long, stretch string")
    chunks = stored(chunks.repartition("_row", "chunk"), "piece-chunks")
    found = chunks.mapInArrow(matrices, "_row long, chunk int, matrix string").groupBy("_row").applyInArrow(scan, "_row long, chunk int, from long, to long")
    encoded = chunks.join(found, ["_row", "chunk"]).mapInArrow(encode, "_row long, chunk int, ids array<int>")
    in_order = F.array_sort(F.collect_list(F.struct("chunk", "ids")))
    return encoded.groupBy("_row").agg(F.flatten(F.transform(in_order, lambda c: c["ids"])).alias("pieces"))


def encoded(docs: DataFrame, path: str, giant_chars: int = GIANT_CHARS, chunk_chars: int = CHUNK_CHARS, decode: bool = False) -> DataFrame:
    """docs with pieces, the ids of each whole text under the model file `path`.

    With decode, also adds what decoded() does; one worker process then does both, which halves their memory.
    """
    docs = docs.drop("pieces", "_row", *(["decoded"] if decode else []))
    names = docs.columns
    added = [*names, "pieces", *(["decoded"] if decode else [])]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(path)
        for batch in batches:
            for i in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(i, TEXTS_AT_ONCE)
                ids = list(model.encode(part["text"].to_pylist()))
                ends = pa.array(np.cumsum([0, *(len(x) // 4 for x in ids)]), pa.int32())
                found = [pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(ids), "<i4")))]
                if decode:
                    found.append(pa.array([model.decode(np.frombuffer(x, "<i4").tolist()) for x in ids], pa.string()))
                yield pa.RecordBatch.from_arrays([*(part[c] for c in names), *found], added)
        pa.default_memory_pool().release_unused()

    giant = F.coalesce(F.length("text") > giant_chars, F.lit(False))
    schema = StructType(list(docs.schema.fields)).add("pieces", ArrayType(IntegerType()))
    usual = docs.where(~giant).mapInArrow(encode, schema.add("decoded", "string") if decode else schema)
    giants = stored(docs.where(giant).withColumn("_row", F.monotonically_increasing_id()), "giant-texts")
    joined = giants.join(_giant_pieces(giants, path, chunk_chars), "_row").select(*names, "pieces")
    return usual.unionAll(decoded(joined, path) if decode else joined)


def decoded(docs: DataFrame, path: str) -> DataFrame:
    """docs with decoded, the text that its pieces stand for."""
    docs = docs.drop("decoded")
    names = docs.columns

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(path)
        for batch in batches:
            for i in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(i, TEXTS_AT_ONCE)
                texts = [model.decode(p or []) for p in part["pieces"].to_pylist()]
                yield pa.RecordBatch.from_arrays([*(part[c] for c in names), pa.array(texts, pa.string())], [*names, "decoded"])

    return docs.mapInArrow(decode, StructType(list(docs.schema.fields)).add("decoded", "string"))
