"""busline: Spark jobs for message-bus topics and their landing tables.

The package turns the raw record logs of a message bus (key, value, ts, partition, offset) into
decoded deliveries, windowed counts and batches, sessions, delayed-delivery outcomes and consumer
position reports. Every job is a DataFrame-in, DataFrame-out function built from Spark's own
expressions, so the same plan runs on a laptop and on a cluster; the streaming module runs the same
transformations as Structured Streaming queries with checkpoints.
"""

from busline.schemas import (
    COMMITTED_OFFSETS,
    DELIVERY,
    DELIVERY_BATCH,
    ENVELOPE,
    LOG_ENTRY,
    LOG_BATCH,
)

__all__ = [
    "COMMITTED_OFFSETS",
    "DELIVERY",
    "DELIVERY_BATCH",
    "ENVELOPE",
    "LOG_ENTRY",
    "LOG_BATCH",
]
