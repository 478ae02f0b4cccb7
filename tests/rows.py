"""Small hand-made topic tables for edge-case tests."""

from __future__ import annotations

import datetime as dt

from busline.schemas import ENVELOPE

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    """The instant `seconds` after 2024-01-01 00:00:00 UTC, as a naive UTC datetime."""
    return (BASE + dt.timedelta(seconds=seconds)).replace(tzinfo=None)


def envelope(spark, rows):
    """Rows of (key, value, seconds, partition, offset) as an envelope DataFrame."""
    data = [(k, v, at(s), p, o) for k, v, s, p, o in rows]
    return spark.createDataFrame(data, ENVELOPE)


def in_order(values_and_seconds, key=None, partition=0):
    """Rows in arrival order in one partition: offsets 0, 1, 2, ..."""
    return [(key, v, s, partition, i) for i, (v, s) in enumerate(values_and_seconds)]
