"""Consumer positions and offset scans of topic partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from busline.operators.lateness import OFFSET_BUCKET


def latest_positions(commits: DataFrame) -> DataFrame:
    """Position per (application_id, topic, partition): the offset of its latest commit.

    Latest is by committed_at, ties broken by the larger offset; exact repeats count once (they
    cannot change a maximum). Adds `last_commit_at`.
    """
    latest = F.max_by(F.struct("offset", "committed_at"), F.struct("committed_at", "offset"))
    return (
        commits.groupBy("application_id", "topic", "partition")
        .agg(latest.alias("c"))
        .select(
            "application_id",
            "topic",
            "partition",
            F.col("c.offset").alias("position"),
            F.col("c.committed_at").alias("last_commit_at"),
        )
    )


def offset_gaps(ids: DataFrame, partition_cols=("topic", "partition"), bucket_size: int = OFFSET_BUCKET) -> DataFrame:
    """Maximal runs of absent offsets between the smallest and largest offset of each partition.

    `ids` holds partition columns and `offset`; copies are harmless. The next offset is found inside
    fixed offset buckets, and across a bucket edge from a small per-bucket table of first offsets,
    so no task holds a whole partition.
    """
    part = list(partition_cols)
    # Copies are dropped first (a narrow distinct whose map-side step collapses them), so a record
    # copied very often cannot fill one bucket's task.
    unique = ids.select(*part, "offset").distinct()
    tagged = unique.withColumn("_bucket", F.expr(f"`offset` div {bucket_size}"))
    in_bucket = Window.partitionBy(*part, "_bucket").orderBy("offset")
    local = tagged.withColumn("_next_local", F.lead("offset").over(in_bucket))
    by_bucket = Window.partitionBy(*part).orderBy("_bucket")
    firsts = (
        tagged.groupBy(*part, "_bucket")
        .agg(F.min("offset").alias("_first"))
        .select(*part, "_bucket", F.lead("_first").over(by_bucket).alias("_next_bucket_first"))
    )
    nxt = F.coalesce("_next_local", "_next_bucket_first")
    joined = local.join(firsts, [*part, "_bucket"], "left").withColumn("_next", nxt)
    return joined.where(F.col("_next") > F.col("offset") + 1).select(
        *part,
        (F.col("offset") + 1).alias("gap_start"),
        (F.col("_next") - 1).alias("gap_end"),
        (F.col("_next") - F.col("offset") - 1).alias("missing"),
    )


def with_position_reached(
    ids: DataFrame, positions: DataFrame, partition_cols=("topic", "partition"), offset: str = "offset"
) -> DataFrame:
    """Add `reached`: the largest position of the partition's consumers at or below the record's offset.

    It is null below all positions. A consumer at position p has yet to read exactly the records with
    `reached` >= p, so records can be counted once for all consumers. `positions` has one row per consumer
    and partition; the lists made from it are broadcast and don't grow with the records.
    """
    part = list(partition_cols)
    known = F.broadcast(positions.groupBy(*part).agg(F.collect_set("position").alias("_positions")))
    reached = F.array_max(F.filter("_positions", lambda p: p <= F.col(offset)))
    return ids.join(known, part, "left").withColumn("reached", reached).drop("_positions")
