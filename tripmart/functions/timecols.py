"""Calendar helpers for wall-clock (timestamp_ntz) trip times.

Trip times carry no zone, so every helper reads the stored fields directly;
nothing passes through the session time zone, and a time inside a
daylight-saving gap keeps its hour.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def year_month(ts: Column | str) -> Column:
    """'yyyy-MM' of a timestamp; NULL for NULL."""
    t = _c(ts)
    return F.when(t.isNotNull(), F.format_string("%04d-%02d", F.year(t), F.month(t)))


def ts_literal(text: str) -> Column:
    """A timestamp_ntz literal from 'yyyy-MM-dd HH:mm:ss'."""
    return F.lit(text).cast("timestamp_ntz")


def in_range(ts: Column | str, start: str, end: str) -> Column:
    """start <= ts < end, as a plain range so Parquet scans can skip row groups."""
    t = _c(ts)
    return (t >= ts_literal(start)) & (t < ts_literal(end))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from start to end (negative when end is earlier)."""
    return F.timestamp_diff("SECOND", _c(start), _c(end))


def hour_start(ts: Column | str) -> Column:
    """The timestamp truncated to its hour, built from its fields so no time zone is involved."""
    t = _c(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def without_seconds(ts: Column | str) -> Column:
    """The timestamp with its seconds set to 0; a fraction of a second stays."""
    t = _c(ts)
    return t - F.make_dt_interval(secs=F.second(t))
