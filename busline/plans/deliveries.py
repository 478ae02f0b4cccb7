"""Jobs over the `delivery_requests` topic: decoding and rejects, batching per queue, and the
delayed-delivery outcome reports (releases, backlog, schedule, history)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from busline.functions.json import encode_json, windowed_key
from busline.functions.time import (
    seconds_between,
    utc_day,
    utc_hour,
    utc_hour_ceil,
    utc_instant,
)
from busline.operators.delay import held_intervals, version_outcomes
from busline.operators.deliveries import (
    accepted_versions,
    decoded_requests,
    request_reject_reason,
)
from busline.operators.lateness import with_stream_time
from busline.operators.records import arrival_key, ordered_collect
from busline.operators.sequences import with_positions
from busline.operators.windows import assign_windows
from busline.sources.topics import read_topic

# The instant at which the delayed-delivery reports are taken.
AS_OF = "2024-03-08 00:00:00"

# Hour boundaries of the backlog report: the week 2024-03-04 01:00 to 2024-03-11 00:00 UTC.
BACKLOG_FIRST_HOUR = "2024-03-04 01:00:00"
BACKLOG_LAST_HOUR = "2024-03-11 00:00:00"


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_topic(spark, folder, "delivery_requests")


# ---------------------------------------------------------------- decoding and rejects


def decode_requests(requests: DataFrame) -> DataFrame:
    """Requests whose value is one JSON object, as typed delivery columns with `due_at`."""
    return decoded_requests(requests).where(F.col("is_object")).select(
        "partition", "offset", "key", "ts", "uuid", "queue", "context", "time", "due_at"
    )


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Requests that cannot be processed, with the first reason that applies."""
    decoded = decoded_requests(requests)
    return (
        decoded.withColumn("reason", request_reject_reason(decoded))
        .where(F.col("reason").isNotNull())
        .select("partition", "offset", "ts", "value", "reason")
    )


def fail_on_reject(rejects: DataFrame) -> DataFrame:
    """The rejects, with a projection that fails the job on the first row instead."""
    return rejects.withColumn(
        "reason",
        F.raise_error(
            F.concat(
                F.lit("rejected record "),
                F.col("partition").cast("string"),
                F.lit(":"),
                F.col("offset").cast("string"),
                F.lit(" "),
                F.col("reason"),
            )
        ).cast("string"),
    )


def reject_rates_hourly(requests: DataFrame) -> DataFrame:
    """Per UTC hour: records, rejected records and their share."""
    decoded = decoded_requests(requests, dedupe=False)
    flagged = decoded.select(
        "ts", "partition", "offset", request_reject_reason(decoded).isNotNull().alias("_rejected")
    ).distinct()
    rejected = F.col("_rejected")
    return (
        flagged.groupBy(utc_hour(F.col("ts")).alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count(F.when(rejected, 1)).alias("rejected"),
        )
        .withColumn("share", F.col("rejected") / F.col("records"))
    )


def canonical_json(requests: DataFrame) -> DataFrame:
    """Each readable request re-encoded as a JSON object of its four fields, nulls omitted."""
    decoded = decoded_requests(requests).where(F.col("is_object"))
    fields = F.struct("uuid", "queue", "context", "time")
    return decoded.select("partition", "offset", encode_json(fields).alias("json"))


# ---------------------------------------------------------------- batching per queue


def _queued(requests: DataFrame) -> DataFrame:
    # The stream-time scan drops copies itself, so the raw rows are not de-duplicated first.
    decoded = decoded_requests(requests, dedupe=False)
    accepted = F.col("is_object") & F.col("queue").isNotNull()
    return with_stream_time(
        decoded.select(
            "ts",
            "partition",
            "offset",
            F.when(accepted, F.col("queue")).alias("queue"),
            F.when(accepted, F.struct("uuid", "queue", "context", "time")).alias("item"),
        )
    )


def queue_batches(
    requests: DataFrame, size: str = "2 minutes", slide: str = "1 minute", grace=None
) -> DataFrame:
    """Deliveries per queue and hopping window in arrival order, under a windowed key.

    Lateness is judged on every record of the partition, accepted or not, since a stream job's
    clock advances with each record it reads.
    """
    kept = assign_windows(_queued(requests), size, slide, grace).where(F.col("queue").isNotNull())
    batches = kept.groupBy("queue", "window_start", "window_end").agg(
        ordered_collect(F.col("item")).alias("items")
    )
    return batches.select(
        "queue",
        "window_start",
        "window_end",
        "items",
        windowed_key(F.col("queue"), F.col("window_start"), F.col("window_end")).alias("window_key"),
        encode_json(F.col("items")).alias("batch_json"),
    )


def queue_batch_items(
    requests: DataFrame, size: str = "2 minutes", slide: str = "1 minute", grace=None
) -> DataFrame:
    """The batches of `queue_batches` in long form: one row per delivery of each queue and window,
    with its 1-based position in arrival order, under the batch's windowed key.

    A hot queue's batch is numbered by many tasks instead of being collected into one row.
    """
    kept = assign_windows(_queued(requests), size, slide, grace).where(F.col("queue").isNotNull())
    numbered = with_positions(kept, ["queue", "window_start"])
    return numbered.select(
        "queue",
        "window_start",
        "window_end",
        "position",
        windowed_key(F.col("queue"), F.col("window_start"), F.col("window_end")).alias("window_key"),
        "item.uuid",
        "item.context",
        "item.time",
        "partition",
        "offset",
    )


def queue_window_counts(
    requests: DataFrame, size: str = "2 minutes", slide: str = "1 minute", grace=None
) -> DataFrame:
    """Requests per queue and hopping window: the counter form of `queue_batches`."""
    kept = assign_windows(_queued(requests), size, slide, grace).where(F.col("queue").isNotNull())
    return kept.groupBy("queue", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("requests")
    )


# ---------------------------------------------------------------- delayed delivery


def outcomes(requests: DataFrame, as_of: Column) -> DataFrame:
    """Every accepted version with its outcome at `as_of`."""
    return version_outcomes(accepted_versions(requests), as_of)


def delayed_releases(requests: DataFrame, as_of: Column) -> DataFrame:
    """Releases of the delayed delivery up to `as_of`, one row per released version."""
    released = outcomes(requests, as_of).where(F.col("outcome") == "released")
    return released.select(
        "uuid", "queue", "context", "time", "ts", "partition", "offset", "released_at"
    )


def delivery_outcomes(requests: DataFrame, as_of: Column) -> DataFrame:
    """Released, superseded or pending, for every accepted version."""
    return outcomes(requests, as_of).select(
        "uuid", "partition", "offset", "ts", "due_at", "outcome", "released_at"
    )


def pending(requests: DataFrame, as_of: Column) -> DataFrame:
    """The version still held per uuid at `as_of`: future or unparseable due times."""
    held = outcomes(requests, as_of).where(F.col("outcome") == "pending")
    return held.select("uuid", "queue", "context", "time", "due_at", "ts", "partition", "offset")


def backlog_by_queue(requests: DataFrame, as_of: Column) -> DataFrame:
    """Held versions per queue at `as_of`: count, unparseable, earliest and latest due time."""
    return (
        pending(requests, as_of)
        .groupBy("queue")
        .agg(
            F.count(F.lit(1)).alias("pending"),
            F.count(F.when(F.col("due_at").isNull(), 1)).alias("unparseable"),
            F.min("due_at").alias("earliest_due"),
            F.max("due_at").alias("latest_due"),
        )
    )


def due_schedule_hourly(requests: DataFrame, as_of: Column) -> DataFrame:
    """Held versions per queue and UTC hour of their due time."""
    return (
        pending(requests, as_of)
        .where(F.col("due_at").isNotNull())
        .groupBy("queue", utc_hour(F.col("due_at")).alias("due_hour"))
        .agg(F.count(F.lit(1)).alias("deliveries"))
    )


def release_delays(requests: DataFrame, as_of: Column) -> DataFrame:
    """Per queue: releases, mean and largest wait after the due time, mean hold after arrival."""
    released = outcomes(requests, as_of).where(F.col("outcome") == "released")
    wait = seconds_between(F.col("released_at"), F.col("due_at"))
    hold = seconds_between(F.col("released_at"), F.col("ts"))
    return released.groupBy("queue").agg(
        F.count(F.lit(1)).alias("releases"),
        F.avg(wait).alias("avg_wait_s"),
        F.max(wait).alias("max_wait_s"),
        F.avg(hold).alias("avg_hold_s"),
    )


def backlog_hourly(requests: DataFrame, first_hour: Column, last_hour: Column) -> DataFrame:
    """Held uuids per queue at every hour boundary from `first_hour` to `last_hour`.

    Each version is held over [ts, min(next ts, release)), so it adds one at the first boundary at
    or after its ts and removes one at the first boundary at or after the end of that span. Summing
    those steps per queue in hour order gives the backlog; each constant stretch is then spread over
    the hours it covers. Work grows with versions and output rows, not with versions x hours.
    """
    spans = held_intervals(accepted_versions(requests))
    starts = spans.select("queue", utc_hour_ceil(F.col("held_from")).alias("hour"), F.lit(1).alias("d"))
    ends = spans.where(F.col("held_until").isNotNull()).select(
        "queue", utc_hour_ceil(F.col("held_until")).alias("hour"), F.lit(-1).alias("d")
    )
    # Steps before the first boundary only set its starting level; steps after the last never show.
    steps = (
        starts.unionByName(ends)
        .where(F.col("hour") <= last_hour)
        .withColumn("hour", F.greatest(F.col("hour"), first_hour))
        .groupBy("queue", "hour")
        .agg(F.sum("d").alias("d"))
    )
    by_queue = Window.partitionBy("queue").orderBy("hour")
    levels = steps.select(
        "queue",
        "hour",
        F.sum("d").over(by_queue.rowsBetween(Window.unboundedPreceding, 0)).alias("held"),
        F.lead("hour").over(by_queue).alias("next_hour"),
    ).where(F.col("held") > 0)
    span_end = F.coalesce(F.col("next_hour") - F.expr("INTERVAL 1 HOUR"), last_hour)
    span_start = F.col("hour")
    hours = F.sequence(span_start, span_end, F.expr("INTERVAL 1 HOUR"))
    return levels.where(span_start <= span_end).select(
        F.explode(hours).alias("as_of"), "queue", "held"
    )


def _narrow_versions(requests: DataFrame, *fields: str) -> DataFrame:
    """Accepted versions reduced to their id, arrival and the given fields, without copies.

    Values are parsed first and only the narrow columns are de-duplicated, so the raw payloads
    (contexts can be tens of kilobytes) never cross a shuffle.
    """
    versions = accepted_versions(requests, dedupe=False)
    return versions.select("uuid", "ts", "partition", "offset", *fields).distinct()


def rescheduled(requests: DataFrame) -> DataFrame:
    """Uuids sent more than once: versions, first and last arrival and time text, partitions."""
    versions = _narrow_versions(requests, "time")
    order = arrival_key()
    return (
        versions.groupBy("uuid")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min_by("ts", order).alias("first_ts"),
            F.max_by("ts", order).alias("last_ts"),
            F.min_by("time", order).alias("first_time"),
            F.max_by("time", order).alias("last_time"),
            F.countDistinct("partition").alias("partitions"),
        )
        .where(F.col("versions") >= 2)
    )


def history(requests: DataFrame) -> DataFrame:
    """The full version history of each uuid, in arrival order."""
    versions = _narrow_versions(requests, "queue", "time")
    entry = F.struct("ts", "partition", "offset", "queue", "time")
    grouped = versions.groupBy("uuid").agg(ordered_collect(entry).alias("versions"))
    last = F.element_at(F.col("versions"), -1)
    return grouped.select(
        "uuid",
        "versions",
        F.size("versions").alias("version_count"),
        last["queue"].alias("last_queue"),
        last["time"].alias("last_time"),
    )


def overdue_on_arrival(requests: DataFrame) -> DataFrame:
    """Per queue and UTC day: requests, unparseable due times, overdue arrivals, worst overdue."""
    decoded = (
        decoded_requests(requests, dedupe=False)
        .where(F.col("is_object") & F.col("uuid").isNotNull() & F.col("queue").isNotNull())
        .select("queue", "ts", "partition", "offset", "due_at")
        .distinct()
    )
    overdue = F.col("due_at") < F.col("ts")
    return decoded.groupBy("queue", utc_day(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("due_at").isNull(), 1)).alias("unparseable"),
        F.count(F.when(overdue, 1)).alias("overdue"),
        F.max(F.when(overdue, seconds_between(F.col("ts"), F.col("due_at")))).alias("max_overdue_s"),
    )


def distinct_uuids_daily(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct uuids per queue and UTC day (HyperLogLog++); copies cannot change it."""
    decoded = decoded_requests(requests, dedupe=False).where(
        F.col("is_object") & F.col("uuid").isNotNull() & F.col("queue").isNotNull()
    )
    return decoded.groupBy("queue", utc_day(F.col("ts")).alias("day")).agg(
        F.approx_count_distinct("uuid", rsd).cast("double").alias("est_uuids")
    )


# ---------------------------------------------------------------- (spark, folder) forms


def decode_delivery_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Typed delivery columns of every readable request."""
    return decode_requests(_requests(spark, folder))


def rejected_delivery_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Bad delivery requests with the reason."""
    return rejected_requests(_requests(spark, folder))


def request_reject_rates_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly share of delivery requests that cannot be processed."""
    return reject_rates_hourly(_requests(spark, folder))


def canonical_delivery_json(spark: SparkSession, folder: str) -> DataFrame:
    """Readable requests re-encoded as clean JSON objects."""
    return canonical_json(_requests(spark, folder))


def delivery_batches_by_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries batched per queue in 2-minute windows every minute."""
    return queue_batches(_requests(spark, folder))


def delivery_batch_items(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries of each queue's 2-minute windows (every minute), one row each with position."""
    return queue_batch_items(_requests(spark, folder))


def queue_window_counts_2m(spark: SparkSession, folder: str) -> DataFrame:
    """Requests counted per queue in 2-minute windows every minute."""
    return queue_window_counts(_requests(spark, folder))


def delayed_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Releases of the delayed delivery up to the report instant."""
    return delayed_releases(_requests(spark, folder), utc_instant(AS_OF))


def delivery_outcomes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome of every accepted version at the report instant."""
    return delivery_outcomes(_requests(spark, folder), utc_instant(AS_OF))


def pending_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Requests still held at the report instant."""
    return pending(_requests(spark, folder), utc_instant(AS_OF))


def backlog_by_queue_job(spark: SparkSession, folder: str) -> DataFrame:
    """Held requests per queue at the report instant."""
    return backlog_by_queue(_requests(spark, folder), utc_instant(AS_OF))


def due_schedule_hourly_job(spark: SparkSession, folder: str) -> DataFrame:
    """Release load forecast per queue and due hour."""
    return due_schedule_hourly(_requests(spark, folder), utc_instant(AS_OF))


def release_delay_by_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Release delays per queue at the report instant."""
    return release_delays(_requests(spark, folder), utc_instant(AS_OF))


def backlog_hourly_job(spark: SparkSession, folder: str) -> DataFrame:
    """Held backlog per queue at every hour of the week."""
    return backlog_hourly(
        _requests(spark, folder), utc_instant(BACKLOG_FIRST_HOUR), utc_instant(BACKLOG_LAST_HOUR)
    )


def rescheduled_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Uuids sent more than once and how their schedule changed."""
    return rescheduled(_requests(spark, folder))


def delivery_history(spark: SparkSession, folder: str) -> DataFrame:
    """Version history per uuid."""
    return history(_requests(spark, folder))


def overdue_on_arrival_job(spark: SparkSession, folder: str) -> DataFrame:
    """Requests already overdue on arrival, per queue and day."""
    return overdue_on_arrival(_requests(spark, folder))


def approx_distinct_uuids_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct uuids per queue and day."""
    return distinct_uuids_daily(_requests(spark, folder))
