"""Jobs over the `messages` topic: marking, windowed counts, concatenations and batches of identical
messages, sessions, per-producer alerts, running results, lateness and message statistics.

Jobs that group by the raw value aggregate values equal to their own key, so a group's concatenation
or list is fully described by the key and its count. Those jobs keep one counter per group (a
map-side partial count) and build the text or list once at the end, instead of carrying every
copy through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from busline.functions.json import decode_log_entry, encode_json, is_object, windowed_key, with_parsed
from busline.functions.time import duration_us, epoch_millis, utc_day, utc_hour
from busline.operators.lateness import expired, with_stream_time
from busline.operators.records import dedupe_records, ordered_collect
from busline.operators.sequences import sessionize, with_positions
from busline.operators.windows import assign_windows, closed_by, default_grace, largest_ts
from busline.sources.topics import read_topic

PROCESSED_SUFFIX = " - Processed"


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_topic(spark, folder, "messages")


# ---------------------------------------------------------------- transformation


def mark_processed(messages: DataFrame, suffix: str = PROCESSED_SUFFIX) -> DataFrame:
    """Every record once, its value followed by the suffix; a null value reads as 'null'."""
    return dedupe_records(messages).select(
        "key",
        F.concat(F.coalesce(F.col("value"), F.lit("null")), F.lit(suffix)).alias("value"),
        "ts",
        "partition",
        "offset",
    )


# ---------------------------------------------------------------- windowed aggregates by value


def kept_in_windows(
    messages: DataFrame, size: str, grace: str | int | None = None, slide: str | None = None
) -> DataFrame:
    """Non-null messages in their windows, without copies and without records that came too late."""
    records = with_stream_time(messages.select("value", "ts", "partition", "offset"))
    return assign_windows(records, size, slide, grace).where(F.col("value").isNotNull())


def value_window_counts(
    messages: DataFrame, size: str, grace: str | int | None = None
) -> DataFrame:
    """Count of kept records per raw value and window."""
    kept = kept_in_windows(messages, size, grace)
    return kept.groupBy("value", "window_start", "window_end").agg(F.count(F.lit(1)).alias("count"))


def message_counts(messages: DataFrame, size: str = "10 seconds", grace=None) -> DataFrame:
    """Count identical messages per tumbling window: the last update of every group."""
    return value_window_counts(messages, size, grace).select(
        "value", "window_start", "window_end", "count"
    )


def concat_final(messages: DataFrame, size: str, grace: str | int | None = None) -> DataFrame:
    """Concatenate identical messages per window, only for windows closed by the input's largest ts."""
    grace_us = default_grace(size) if grace is None else duration_us(grace)
    counts = value_window_counts(messages, size, grace_us)
    closed = counts.where(closed_by(F.col("window_end"), grace_us, largest_ts(messages)))
    return closed.select(
        "value",
        "window_start",
        "window_end",
        F.repeat(F.col("value"), F.col("count").cast("int")).alias("concat"),
        "count",
    )


def print_line(value: Column, window_start: Column, window_end: Column, result: Column) -> Column:
    """The printed form of a windowed result: [key@startMs/endMs], value."""
    return F.concat(
        F.lit("["),
        value,
        F.lit("@"),
        epoch_millis(window_start).cast("string"),
        F.lit("/"),
        epoch_millis(window_end).cast("string"),
        F.lit("], "),
        result,
    )


def window_print_lines(messages: DataFrame, size: str = "1 minute", grace="1 second") -> DataFrame:
    """Final concatenations rendered as printed lines."""
    final = concat_final(messages, size, grace)
    return final.select(
        "value",
        "window_start",
        print_line(F.col("value"), F.col("window_start"), F.col("window_end"), F.col("concat")).alias(
            "line"
        ),
    )


def string_batches(messages: DataFrame, size: str = "1 minute", grace="1 minute") -> DataFrame:
    """Lists of identical raw strings per window: the last update of every group."""
    counts = value_window_counts(messages, size, grace)
    return counts.select(
        "value",
        "window_start",
        "window_end",
        F.array_repeat(F.col("value"), F.col("count").cast("int")).alias("strings"),
        "count",
    )


def log_batches(messages: DataFrame, size: str = "10 seconds", grace=None) -> DataFrame:
    """Batches of identical JSON log lines per window, with a windowed key and the batch as JSON.

    Values that are not one JSON object are left out (see `rejected_log_lines`). Validity depends on
    the value alone, so lines are parsed once per group after counting.
    """
    counts = value_window_counts(messages, size, grace)
    parsed = counts.withColumn("_entry", decode_log_entry(F.col("value"))).where(
        is_object(F.col("_entry"))
    )
    entries = F.array_repeat(
        F.struct(F.col("_entry.message").alias("message")), F.col("count").cast("int")
    )
    return parsed.select(
        F.col("value").alias("key"),
        "window_start",
        "window_end",
        entries.alias("entries"),
    ).select(
        "key",
        "window_start",
        "window_end",
        "entries",
        windowed_key(F.col("key"), F.col("window_start"), F.col("window_end")).alias("window_key"),
        encode_json(F.col("entries")).alias("batch_json"),
    )


# ---------------------------------------------------------------- log lines


def decode_log_entries(messages: DataFrame) -> DataFrame:
    """Messages that are JSON log lines, with their message text."""
    parsed = with_parsed(dedupe_records(messages), "_entry", decode_log_entry(F.col("value")))
    return parsed.where(is_object(F.col("_entry"))).select(
        "partition", "offset", "ts", "key", "value", F.col("_entry.message").alias("message")
    )


def rejected_log_lines(messages: DataFrame) -> DataFrame:
    """Messages the log jobs cannot read, with the reason: null_value or not_object."""
    parsed = with_parsed(dedupe_records(messages), "_entry", decode_log_entry(F.col("value")))
    reason = F.when(F.col("value").isNull(), F.lit("null_value")).when(
        ~is_object(F.col("_entry")), F.lit("not_object")
    )
    return (
        parsed.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("partition", "offset", "ts", "value", "reason")
    )


# ---------------------------------------------------------------- sessions


def _kept_for_sessions(messages: DataFrame, allowed: str | int) -> DataFrame:
    """Records without copies, minus those arriving more than `allowed` behind the stream time."""
    records = with_stream_time(messages.select("key", "value", "ts", "partition", "offset"))
    too_late = (F.unix_micros("ts") + F.lit(duration_us(allowed))) < F.unix_micros("stream_time")
    return records.where(~F.coalesce(too_late, F.lit(False)))


def log_sessions(messages: DataFrame, gap: str = "15 seconds", retention="24 hours") -> DataFrame:
    """Sessions of identical JSON log lines: a gap over `gap` starts a new session.

    Every session is reported, open or closed. Sessions are found on the raw value first and the
    value is parsed once per session.
    """
    kept = _kept_for_sessions(messages, retention).where(F.col("value").isNotNull())
    sessions = (
        sessionize(kept, ["value"], gap)
        .groupBy("value", "session_no")
        .agg(
            F.min("ts").alias("session_start"),
            F.max("ts").alias("session_end"),
            F.count(F.lit(1)).alias("count"),
        )
    )
    parsed = sessions.withColumn("_entry", decode_log_entry(F.col("value"))).where(
        is_object(F.col("_entry"))
    )
    return parsed.select(
        F.col("value").alias("key"),
        "session_start",
        "session_end",
        F.array_repeat(
            F.struct(F.col("_entry.message").alias("message")), F.col("count").cast("int")
        ).alias("entries"),
        "count",
    )


def short_sessions(
    messages: DataFrame, gap: str = "3 seconds", grace: str = "3 seconds", max_count: int = 3
) -> DataFrame:
    """Closed per-producer sessions with fewer than `max_count` records."""
    allowed = duration_us(gap) + duration_us(grace)
    kept = _kept_for_sessions(messages, allowed).where(F.col("key").isNotNull())
    sessions = (
        sessionize(kept, ["key"], gap)
        .groupBy("key", "session_no")
        .agg(
            F.min("ts").alias("session_start"),
            F.max("ts").alias("session_end"),
            F.count(F.lit(1)).alias("count"),
        )
    )
    closes = (F.unix_micros("session_end") + F.lit(allowed)) < F.unix_micros(largest_ts(messages))
    return sessions.where(closes & (F.col("count") < max_count)).select(
        "key", "session_start", "session_end", "count"
    )


# ---------------------------------------------------------------- per-producer windows


def window_alerts(messages: DataFrame, size: str = "10 minutes", grace="10 minutes") -> DataFrame:
    """Each producer's messages per closed window, in arrival order: one row per alert."""
    records = with_stream_time(messages.select("key", "value", "ts", "partition", "offset"))
    kept = assign_windows(records.where(F.col("key").isNotNull()), size, None, grace)
    grouped = kept.groupBy("key", "window_start", "window_end").agg(
        ordered_collect(F.struct(F.col("value").alias("message"))).alias("messages"),
        F.count(F.lit(1)).alias("count"),
    )
    return grouped.where(closed_by(F.col("window_end"), grace, largest_ts(messages)))


def window_alert_messages(
    messages: DataFrame, size: str = "10 minutes", grace="10 minutes"
) -> DataFrame:
    """The alerts of `window_alerts` in long form: one row per message of each closed producer
    window, with its 1-based position in arrival order.

    Nothing is collected into one row, so a producer sending a large share of all messages is
    handled by many tasks; collecting the rows of one window by position gives its message list.
    """
    records = with_stream_time(messages.select("key", "value", "ts", "partition", "offset"))
    kept = assign_windows(records.where(F.col("key").isNotNull()), size, None, grace)
    closed = kept.where(closed_by(F.col("window_end"), grace, largest_ts(messages)))
    numbered = with_positions(closed, ["key", "window_start"])
    return numbered.select(
        "key", "window_start", "window_end", "position", F.col("value").alias("message"),
        "partition", "offset",
    )


def window_fold(
    messages: DataFrame,
    key: str,
    size: str,
    initial: Column,
    step,
    grace: str | int | None = None,
) -> DataFrame:
    """Apply an initial value and a fold step to each key's records of each window, in arrival order.

    `step(acc, record)` receives the accumulator and a struct of the record's columns and returns the
    new accumulator as a Column expression; the fold runs inside the JVM.
    """
    records = with_stream_time(messages.select("key", "value", "ts", "partition", "offset"))
    kept = assign_windows(records.where(F.col(key).isNotNull()), size, None, grace)
    grouped = kept.groupBy(key, "window_start", "window_end").agg(
        ordered_collect(F.struct("key", "value", "ts", "partition", "offset")).alias("_records")
    )
    return grouped.select(
        key, "window_start", "window_end", F.aggregate("_records", initial, step).alias("result")
    )


# ---------------------------------------------------------------- running results


def running_counts(messages: DataFrame, size: str = "10 seconds", grace=None) -> DataFrame:
    """The running count each kept record reaches in its value's window, in arrival order."""
    kept = kept_in_windows(messages, size, grace)
    numbered = with_positions(kept, ["value", "window_start"], span=size)
    return numbered.select(
        "partition", "offset", "value", "window_start", F.col("position").alias("running_count")
    )


def running_concat(messages: DataFrame, size: str = "1 minute", grace="1 second") -> DataFrame:
    """The accumulated concatenation after each kept record of its value's window."""
    counts = running_counts(messages, size, grace)
    return counts.select(
        "partition",
        "offset",
        "value",
        "window_start",
        F.repeat(F.col("value"), F.col("running_count").cast("int")).alias("running"),
    )


def late_records(messages: DataFrame, size: str = "1 minute", grace="1 second") -> DataFrame:
    """Messages dropped as late from their tumbling window, with the stream time they missed."""
    return late_for_windows(with_stream_time(messages.select("value", "ts", "partition", "offset")), size, grace)


def late_for_windows(records: DataFrame, size: str, grace: str | int) -> DataFrame:
    """The non-null records, with their `stream_time`, that come too late for their window."""
    window = F.window("ts", size)
    return (
        records.where(F.col("value").isNotNull())
        .withColumn("_w", window)
        .select(
            "partition",
            "offset",
            "value",
            "ts",
            F.col("_w.start").alias("window_start"),
            F.col("_w.end").alias("window_end"),
            "stream_time",
        )
        .where(expired(F.col("window_end"), F.col("stream_time"), grace))
    )


# ---------------------------------------------------------------- message statistics


def _daily_counts(messages: DataFrame) -> DataFrame:
    unique = dedupe_records(messages.select("value", "ts", "partition", "offset"))
    return (
        unique.where(F.col("value").isNotNull())
        .groupBy(utc_day(F.col("ts")).alias("day"), "value")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def top_messages(messages: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent texts per UTC day; ties by text in byte order."""
    order = Window.partitionBy("day").orderBy(F.desc("records"), F.asc("value"))
    ranked = _daily_counts(messages).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("day", "rank", "value", "records")


def heavy_messages(messages: DataFrame, share: float = 0.01) -> DataFrame:
    """Texts making up at least `share` of their day's non-null messages, with their counts.

    Counts are exact, which is within any error bound the approximate report allows.
    """
    counts = _daily_counts(messages)
    # One row per UTC day of the input: bounded by the time span, so it always fits a broadcast and
    # the (day, text) counts are never shuffled by day.
    totals = F.broadcast(counts.groupBy("day").agg(F.sum("records").alias("_n")))
    return (
        counts.join(totals, "day")
        .where(F.col("records") >= F.col("_n") * F.lit(share))
        .select("day", "value", F.col("records").alias("est_records"))
    )


def distinct_messages_hourly(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct texts per UTC hour (HyperLogLog++, relative error `rsd`)."""
    return (
        messages.where(F.col("value").isNotNull())
        .groupBy(utc_hour(F.col("ts")).alias("hour"))
        .agg(F.approx_count_distinct("value", rsd).cast("double").alias("est_distinct"))
    )


# ---------------------------------------------------------------- (spark, folder) forms


def mark_processed_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every message with ' - Processed' appended."""
    return mark_processed(_messages(spark, folder))


def message_counts_10s(spark: SparkSession, folder: str) -> DataFrame:
    """Identical messages counted per 10-second window."""
    return message_counts(_messages(spark, folder), "10 seconds")


def log_batches_10s(spark: SparkSession, folder: str) -> DataFrame:
    """Identical JSON log lines batched per 10-second window."""
    return log_batches(_messages(spark, folder), "10 seconds")


def concat_final_1m_grace_1s(spark: SparkSession, folder: str) -> DataFrame:
    """Final concatenations per 1-minute window with 1 s grace."""
    return concat_final(_messages(spark, folder), "1 minute", "1 second")


def concat_final_5m(spark: SparkSession, folder: str) -> DataFrame:
    """Final concatenations per 5-minute window with the default grace."""
    return concat_final(_messages(spark, folder), "5 minutes")


def concat_final_1m(spark: SparkSession, folder: str) -> DataFrame:
    """Final concatenations per 1-minute window with the default grace."""
    return concat_final(_messages(spark, folder), "1 minute")


def string_batches_1m(spark: SparkSession, folder: str) -> DataFrame:
    """Identical raw strings listed per 1-minute window with 1-minute grace."""
    return string_batches(_messages(spark, folder), "1 minute", "1 minute")


def log_sessions_15s(spark: SparkSession, folder: str) -> DataFrame:
    """Identical JSON log lines collected into 15-second-gap sessions."""
    return log_sessions(_messages(spark, folder), "15 seconds")


def short_sessions_3s(spark: SparkSession, folder: str) -> DataFrame:
    """Closed per-producer sessions (3 s gap, 3 s grace) with fewer than 3 records."""
    return short_sessions(_messages(spark, folder), "3 seconds", "3 seconds", 3)


def window_alerts_10m(spark: SparkSession, folder: str) -> DataFrame:
    """One alert per producer and closed 10-minute window (10-minute grace)."""
    return window_alerts(_messages(spark, folder), "10 minutes", "10 minutes")


def window_print_lines_1m(spark: SparkSession, folder: str) -> DataFrame:
    """Printed lines of final 1-minute concatenations with 1 s grace."""
    return window_print_lines(_messages(spark, folder), "1 minute", "1 second")


def running_count_10s(spark: SparkSession, folder: str) -> DataFrame:
    """Running counts per identical message and 10-second window."""
    return running_counts(_messages(spark, folder), "10 seconds")


def running_concat_1m(spark: SparkSession, folder: str) -> DataFrame:
    """Running concatenations per identical message and 1-minute window, 1 s grace."""
    return running_concat(_messages(spark, folder), "1 minute", "1 second")


def late_records_1m(spark: SparkSession, folder: str) -> DataFrame:
    """Messages dropped as late by 1-minute windows with 1 s grace."""
    return late_records(_messages(spark, folder), "1 minute", "1 second")


def decode_log_entries_job(spark: SparkSession, folder: str) -> DataFrame:
    """JSON log lines decoded to their message."""
    return decode_log_entries(_messages(spark, folder))


def rejected_log_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that are not JSON log lines, with the reason."""
    return rejected_log_lines(_messages(spark, folder))


def top_messages_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent message texts per day."""
    return top_messages(_messages(spark, folder), 10)


def approx_heavy_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Texts making up at least 1% of a day's messages."""
    return heavy_messages(_messages(spark, folder), 0.01)


def approx_distinct_messages_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct message texts per hour."""
    return distinct_messages_hourly(_messages(spark, folder))


def window_alert_messages_10m(spark: SparkSession, folder: str) -> DataFrame:
    """Messages of each closed producer window (10 minutes, 10-minute grace), one row each."""
    return window_alert_messages(_messages(spark, folder), "10 minutes", "10 minutes")


def producer_window_stats(spark: SparkSession, folder: str) -> DataFrame:
    """A caller-defined fold per producer and 1-minute window: record count, total characters of
    the values and the longest value, folded in arrival order."""
    initial = F.struct(
        F.lit(0).cast("long").alias("records"),
        F.lit(0).cast("long").alias("chars"),
        F.lit(0).alias("longest"),
    )

    def step(acc, rec):
        size = F.coalesce(F.length(rec["value"]), F.lit(0))
        return F.struct(
            (acc["records"] + 1).alias("records"),
            (acc["chars"] + size).alias("chars"),
            F.greatest(acc["longest"], size).alias("longest"),
        )

    folded = window_fold(_messages(spark, folder), "key", "1 minute", initial, step)
    return folded.select(
        "key",
        "window_start",
        "window_end",
        F.col("result.records").alias("records"),
        F.col("result.chars").alias("chars"),
        F.col("result.longest").alias("longest"),
    )
