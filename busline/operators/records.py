"""Record identity and arrival order of topic tables.

A record is identified by (partition, offset). Landing folders are written at least once, so a
record may appear several times; copies are identical in every column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECORD_ID = ("partition", "offset")

# Arrival order across partitions: event time, then partition, then offset.
ARRIVAL_ORDER = ("ts", "partition", "offset")


def dedupe_records(records: DataFrame) -> DataFrame:
    """One row per record. Copies are equal in every column, so this is a plain distinct.

    Its partial step drops copies before the shuffle, so a record copied very often reaches the task
    that keeps it at most once per map task.
    """
    return records.distinct()


def arrival_key(*extra: str) -> Column:
    """Struct that sorts rows in arrival order (ts, partition, offset), then the extra columns."""
    return F.struct(*[F.col(c) for c in ARRIVAL_ORDER + tuple(extra)])


def ordered_collect(item: Column, order: Column | None = None) -> Column:
    """Aggregate: items of the group sorted by an order struct (arrival order by default).

    The list is collected with a map-side partial aggregate; sorting happens once on the final list.
    """
    order = arrival_key() if order is None else order
    collected = F.collect_list(F.struct(order.alias("o"), item.alias("i")))
    return F.transform(F.array_sort(collected), lambda e: e["i"])
