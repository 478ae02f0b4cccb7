"""Stream time and lateness on topic tables.

A stream job advances its clock per partition as records arrive: the stream time seen by a record
is the largest `ts` among records at lower offsets of the same partition. A record is late for a
window when that window has already expired by then (window end + grace <= stream time).

A plain running maximum partitioned by topic partition would put a whole partition in one task.
Instead offsets are cut into fixed-size buckets: the running maximum is taken inside each bucket,
and a small per-bucket table carries the maximum of all earlier buckets. Work per task is bounded by
the bucket size whatever the size or skew of a partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from busline.functions.time import duration_us
from busline.operators.records import dedupe_records

# Offsets per bucket of the stream-time scan.
OFFSET_BUCKET = 1 << 16


def with_stream_time(
    records: DataFrame,
    bucket_size: int = OFFSET_BUCKET,
    partition_cols: tuple[str, ...] = ("partition",),
) -> DataFrame:
    """Drop copies of a (partition, offset) and add `stream_time`.

    stream_time = largest ts among records with lower offsets in the same partition, null for the
    first record of a partition. `partition_cols` names the columns that identify a partition, for
    example ("topic", "partition") on a union of topics.
    """
    part = list(partition_cols)
    # Copies share their bucket, so they are removed before the scan: otherwise one record copied
    # very often would make one task hold all of its copies.
    unique_records = dedupe_records(records)
    bucket = F.expr(f"`offset` div {int(bucket_size)}")
    tagged = unique_records.withColumn("_bucket", bucket)
    in_bucket = Window.partitionBy(*part, "_bucket").orderBy("offset")
    unique = tagged.withColumn(
        "_local_max", F.max("ts").over(in_bucket.rowsBetween(Window.unboundedPreceding, -1))
    )
    earlier = Window.partitionBy(*part).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    bucket_max = (
        records.withColumn("_bucket", bucket)
        .groupBy(*part, "_bucket")
        .agg(F.max("ts").alias("_bucket_max"))
        .select(*part, "_bucket", F.max("_bucket_max").over(earlier).alias("_prior_max"))
    )
    return (
        unique.join(bucket_max, [*part, "_bucket"], "left")
        .withColumn("stream_time", F.greatest("_local_max", "_prior_max"))
        .drop("_bucket", "_local_max", "_prior_max")
    )


def expired(window_end: Column, stream_time: Column, grace: str | int) -> Column:
    """True when window_end + grace <= stream_time; false when stream_time is null."""
    limit = F.unix_micros(window_end) + F.lit(duration_us(grace))
    return F.coalesce(limit <= F.unix_micros(stream_time), F.lit(False))


def lateness_seconds(ts: Column, stream_time: Column) -> Column:
    """How far ts lies below the stream time, in seconds; null when not late."""
    gap = (F.unix_micros(stream_time) - F.unix_micros(ts)) / F.lit(1e6)
    return F.when(gap > 0, gap)
