"""Event-time windows over topic tables, with the lateness rule of a running stream job.

Windows are epoch-aligned and half-open, [start, start + size). A record is kept in a window unless
the window had already expired when the record arrived: window end + grace <= stream time (see
`busline.operators.lateness`). Hopping windows give each record one row per window it falls in, and
lateness is judged per window, so a record may be late for one window and kept in the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from busline.functions.time import US_PER_DAY, duration_us
from busline.operators.lateness import expired


def default_grace(size: str) -> int:
    """Grace used when none is configured: one day minus the window size, in microseconds."""
    return US_PER_DAY - duration_us(size)


def assign_windows(
    records: DataFrame, size: str, slide: str | None = None, grace: str | int | None = None
) -> DataFrame:
    """One row per record and window holding it, with `window_start` and `window_end`, minus late rows.

    `records` must carry `ts` and `stream_time` (from `with_stream_time`).
    """
    grace_us = default_grace(size) if grace is None else duration_us(grace)
    window = F.window("ts", size, slide) if slide else F.window("ts", size)
    framed = (
        records.withColumn("_w", window)
        .withColumn("window_start", F.col("_w.start"))
        .withColumn("window_end", F.col("_w.end"))
        .drop("_w")
    )
    return framed.where(~expired(F.col("window_end"), F.col("stream_time"), grace_us))


def closed_by(window_end: Column, grace: str | int, watermark: Column) -> Column:
    """True when the window has closed: end + grace <= watermark (the largest ts seen)."""
    return (F.unix_micros(window_end) + F.lit(duration_us(grace))) <= F.unix_micros(watermark)


def largest_ts(records: DataFrame) -> Column:
    """Scalar subquery: the largest ts of a table, evaluated once per query."""
    return records.select(F.max("ts")).scalar()
