"""Working through large Arrow batches in small parts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa

# Rows of a part. Spark hands over up to 10,000 texts at a time, and what is made of them can take several times their room.
PART_ROWS = 500


def small_parts(batches: Iterable[pa.RecordBatch], rows: int = PART_ROWS) -> Iterator[pa.RecordBatch]:
    """The batches in parts of at most `rows` rows; an empty batch stays one part.

    In the end, memory that Arrow holds in reserve goes back to the system, as worker processes outlive their tasks.
    """
    for batch in batches:
        for i in range(0, max(batch.num_rows, 1), rows):
            yield batch.slice(i, rows)
    pa.default_memory_pool().release_unused()
