"""Broadcast joins behind a size check.

A dimension is shipped to every task only after counting that it holds at
most `max_rows` rows; a larger one is joined by a shuffle instead, so a
dimension that unexpectedly grows with the data cannot exhaust executor
memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.sources.files import ensure_checkpoint_dir

# Zone, region and similar dimensions hold hundreds of rows; a million rows
# of a few narrow columns is still a few tens of megabytes per executor.
DIMENSION_MAX_ROWS = 1_000_000
LOCAL_ROWS = 2_000


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when df has no more than max_rows rows (reads at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = DIMENSION_MAX_ROWS) -> DataFrame:
    """df computed once, and marked for broadcast if its row count is at most max_rows.

    A dimension of up to LOCAL_ROWS rows becomes part of the plans that use it,
    which takes a single small job. A larger one is checkpointed in the shared folder, so
    later plans read the stored rows instead of computing them again. One that exceeds
    max_rows is returned unmarked, leaving the join to a shuffle.
    """
    rows = df.limit(LOCAL_ROWS + 1).toArrow()
    if rows.num_rows <= min(LOCAL_ROWS, max_rows):
        return F.broadcast(df.sparkSession.createDataFrame(rows, df.schema))
    ensure_checkpoint_dir(df.sparkSession)
    stored = df.checkpoint(eager=True)
    return F.broadcast(stored) if row_count_at_most(stored, max_rows) else stored
