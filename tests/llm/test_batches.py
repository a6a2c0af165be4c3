"""Large batches of texts need little memory beyond the batch itself."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa

from tripmart.llm.batches import small_parts
from tripmart.llm.shingles import text_words


def test_parts_hold_all_rows_in_order():
    batches = [pa.RecordBatch.from_pydict({"n": pa.array(range(a, b), pa.int64())}) for a, b in ((0, 1200), (1200, 1200), (1200, 1201))]
    parts = list(small_parts(batches, rows=500))
    assert [p.num_rows for p in parts] == [500, 500, 200, 0, 1]
    assert [n for p in parts for n in p["n"].to_pylist()] == list(range(1201))


def test_hashing_words_takes_less_memory_than_the_texts():
    texts = pa.array(["some words of a text " * 100] * 4000)
    tracemalloc.start()
    n = sum(len(words) for words in text_words(texts))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n == 4000 * 500 and peak < texts.nbytes
