"""Streaming jobs over topic streams (envelope columns), each with its own checkpoint.

Differences from the table forms, which follow a running job record by record:

The watermark is declared on the source, before any filter, so every record read advances the
clock, as in the table rule where all records of a partition count towards its stream time.

- Lateness uses Spark's watermark, which is global and advances between micro-batches, not the
  per-partition stream time; a late record may be accepted if it arrives in the same micro-batch
  as the records that would close its window.
- Update output emits each changed group once per micro-batch, not once per record.
- Windowed jobs hold the watermark back by one window beyond the grace, because copies are removed
  before grouping: a record must still be known while its window is open. Final output therefore
  comes one window later. `delay` holds it back further, for partitions that lag behind others.

Every job writes through a checkpoint, so a stopped job restarts where it left off: file sinks and
`foreachBatch` writers keyed by batch id give exactly-once output on restart.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from busline.functions.json import decode_delivery, decode_log_entry, encode_json, is_object, windowed_key
from busline.functions.time import US_PER_DAY, duration_us
from busline.operators.deliveries import (
    batch_items,
    batch_rejects,
    decoded_batches,
    decoded_requests,
    request_reject_reason,
)
from busline.operators.lateness import expired, with_stream_time
from busline.operators.windows import assign_windows
from busline.plans.messages import PROCESSED_SUFFIX, late_for_windows, print_line
from busline.schemas import DELIVERY_FIELDS
from busline.streaming.delay import NEVER, RELEASED, DelayedDelivery, bucket_of, by_bucket
from busline.streaming.state import growing_lists, open_sessions, running_fold, with_clock

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def keep_after_watermark(frame: DataFrame, condition: Column) -> DataFrame:
    """Filter rows of a watermarked stream without hiding them from the watermark.

    Spark moves filters that do not read the event-time column below the watermark operator, so the
    records they drop would never advance the stream's clock. Expressing the condition through the
    event-time column keeps the filter above the watermark: every record read moves the clock, as
    in the table rule where all records of a partition count towards its stream time.
    """
    return frame.where(F.when(condition, F.col("ts")).isNotNull())


def start(
    frame: DataFrame,
    checkpoint: str,
    output_mode: str = "append",
    path: str | None = None,
    fmt: str = "parquet",
    each_batch: Callable[[DataFrame, int], None] | None = None,
    available_now: bool = True,
    name: str | None = None,
    state_partitions: int | None = None,
    wall_clock: bool = False,
) -> StreamingQuery:
    """Start a streaming query with a checkpoint; `each_batch` writes through foreachBatch.

    With `available_now` it ends when it has read what is there. A query whose timers follow the
    `wall_clock` would go on for as long as any is set, so it then runs a single micro-batch.

    `state_partitions` fixes the number of shuffle and state-store partitions of a new query (a
    query keeps the number it started with in its checkpoint). It is applied to the query's own
    copy of the session settings, taken at start, and the session's value is restored afterwards.
    """
    writer = frame.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(once=True) if wall_clock else writer.trigger(availableNow=True)
    if each_batch is not None:
        writer = writer.foreachBatch(each_batch)
    elif path is None:
        writer = writer.format(fmt)
    else:
        writer = writer.format(fmt).option("path", path)
    if state_partitions is None:
        return writer.start()
    conf = frame.sparkSession.conf
    previous = conf.get("spark.sql.shuffle.partitions")
    conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return writer.start()
    finally:
        conf.set("spark.sql.shuffle.partitions", previous)


def per_row(action: Callable[[Row], None]) -> Callable[[DataFrame, int], None]:
    """A foreachBatch writer that calls `action` on every row, on the executors."""

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.foreach(action)

    return run


def append_batches(path: str, fmt: str = "parquet") -> Callable[[DataFrame, int], None]:
    """A foreachBatch writer that stores each micro-batch under its batch id.

    A batch is written to a hidden folder first and then given its name in one step. So a batch that is
    replayed after a restart is either there as a whole and skipped, or not there at all, and output is
    neither lost nor repeated. What an attempt that died has left stays hidden, or is hidden now if it
    lacks the marker of a finished write; nothing is deleted.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        spark, root = batch.sparkSession, path.rstrip("/")
        place = spark._jvm.org.apache.hadoop.fs.Path
        target, attempt = place(f"{root}/batch_id={batch_id}"), f"{root}/_attempt-{batch_id}-{uuid4().hex}"
        files = target.getFileSystem(spark._jsc.hadoopConfiguration())
        if files.exists(place(target, "_SUCCESS")):
            return
        if files.exists(target):
            files.rename(target, place(f"{attempt}-unfinished"))
        batch.withColumn("batch_id", F.lit(batch_id)).write.format(fmt).save(attempt)
        if not files.rename(place(attempt), target):
            raise OSError(f"cannot rename {attempt} to {target}")

    return run


# ---------------------------------------------------------------- messages


def with_landing_time(source: DataFrame) -> DataFrame | None:
    """A folder's stream with the time `_landed` of each record's file; None for a broker's topic,
    which gives every offset once and needs no removal of copies.

    Some stores give no time, or 0, which Spark would take for late from the first record on."""
    least = F.timestamp_micros(F.lit(US_PER_DAY))
    try:
        return source.select("*", F.greatest(F.col("_metadata.file_modification_time"), least).alias("_landed"))
    except AnalysisException:
        return None


def without_copies(source: DataFrame, within: str = "1 day") -> DataFrame:
    """A stream's records once each, if their copies land within `within` of each other.

    The clock is the time at which files land, not the records' own: a partition that lags behind the
    others loses nothing.
    """
    landed = with_landing_time(source)
    if landed is None:
        return source
    unique = landed.withWatermark("_landed", within).dropDuplicatesWithinWatermark(["partition", "offset"])
    return unique.drop("_landed")


def for_windows(source: DataFrame, size: str, grace: str, delay: str | None = None) -> DataFrame:
    """A stream's records once each, under the watermark that windows of `size` with `grace` need.

    The removal of copies drops what lies behind the watermark, so the delay is at least size plus
    grace: then every record of a window that still takes records gets through. `delay` raises it.
    """
    least = duration_us(size) + duration_us(grace)
    timed = source.withWatermark("ts", f"{max(least, duration_us(delay or 0))} microseconds")
    return timed if with_landing_time(source) is None else timed.dropDuplicatesWithinWatermark(["partition", "offset"])


def marked(source: DataFrame, dedupe_within: str = "1 day") -> DataFrame:
    """Messages with the processed suffix; copies that land within `dedupe_within` count once."""
    return without_copies(source, dedupe_within).select(
        "key",
        F.concat(F.coalesce(F.col("value"), F.lit("null")), F.lit(PROCESSED_SUFFIX)).alias("value"),
        "ts",
        "partition",
        "offset",
    )


def value_counts(
    source: DataFrame, size: str, grace: str, slide: str | None = None, delay: str | None = None
) -> DataFrame:
    """Running counts of identical messages per window, copies counted once."""
    window = F.window("ts", size, slide) if slide else F.window("ts", size)
    return (
        keep_after_watermark(for_windows(source, size, grace, delay), F.col("value").isNotNull())
        .groupBy("value", window.alias("w"))
        .agg(F.count(F.lit(1)).alias("count"))
        .select("value", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "count")
    )


def concat_lines(source: DataFrame, size: str, grace: str, delay: str | None = None) -> DataFrame:
    """Final concatenations (append mode) with their printed line."""
    counts = value_counts(source, size, grace, delay=delay)
    concat = F.repeat(F.col("value"), F.col("count").cast("int"))
    return counts.select(
        "value",
        "window_start",
        "window_end",
        concat.alias("concat"),
        "count",
        print_line(F.col("value"), F.col("window_start"), F.col("window_end"), concat).alias("line"),
    )


def string_lists(source: DataFrame, size: str, grace: str, delay: str | None = None) -> DataFrame:
    """Growing lists of identical raw strings per window (update mode)."""
    counts = value_counts(source, size, grace, delay=delay)
    return counts.select(
        "value",
        "window_start",
        "window_end",
        F.array_repeat(F.col("value"), F.col("count").cast("int")).alias("strings"),
        "count",
    )


def log_lines(source: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted log lines with `message`, rejected lines with reason)."""
    parsed = source.withColumn("_entry", decode_log_entry(F.col("value")))
    ok = is_object(F.col("_entry"))
    accepted = (
        keep_after_watermark(parsed, ok).withColumn("message", F.col("_entry.message")).drop("_entry")
    )
    rejected = parsed.where(~ok | F.col("value").isNull()).select(
        "partition",
        "offset",
        "ts",
        "value",
        F.when(F.col("value").isNull(), "null_value").otherwise("not_object").alias("reason"),
    )
    return accepted, rejected


def log_batches(source: DataFrame, size: str = "10 seconds", grace: str = "86390 seconds") -> DataFrame:
    """Growing batches of identical log lines per window, with windowed key and JSON batch."""
    accepted, _ = log_lines(for_windows(source, size, grace))
    grouped = (
        accepted.groupBy(F.col("value").alias("key"), F.window("ts", size).alias("w"))
        .agg(F.count(F.lit(1)).alias("count"), F.first("message").alias("message"))
    )
    entries = F.array_repeat(F.struct(F.col("message").alias("message")), F.col("count").cast("int"))
    return grouped.select(
        "key",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        entries.alias("entries"),
    ).select(
        "*",
        windowed_key(F.col("key"), F.col("window_start"), F.col("window_end")).alias("window_key"),
        encode_json(F.col("entries")).alias("batch_json"),
    )


def sessions(source: DataFrame, key: str, gap: str, grace: str, delay: str | None = None) -> DataFrame:
    """Final sessions per key (append mode); the end is the last record, not last + gap."""
    return (
        keep_after_watermark(for_windows(source, gap, grace, delay), F.col(key).isNotNull())
        .groupBy(F.col(key).alias("key"), F.session_window("ts", gap).alias("s"))
        .agg(
            F.min("ts").alias("session_start"),
            F.max("ts").alias("session_end"),
            F.count(F.lit(1)).alias("count"),
        )
        .drop("s")
    )


def window_messages(
    source: DataFrame, size: str = "10 minutes", grace: str = "10 minutes", delay: str | None = None
) -> DataFrame:
    """Each producer's messages per window in arrival order (append mode: one row per alert)."""
    order = F.struct("ts", "partition", "offset")
    collected = F.collect_list(F.struct(order.alias("o"), F.struct(F.col("value").alias("message")).alias("i")))
    return (
        keep_after_watermark(for_windows(source, size, grace, delay), F.col("key").isNotNull())
        .groupBy("key", F.window("ts", size).alias("w"))
        .agg(collected.alias("_c"), F.count(F.lit(1)).alias("count"))
        .select(
            "key",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            F.transform(F.array_sort("_c"), lambda e: e["i"]).alias("messages"),
            "count",
        )
    )


def window_fold(
    source: DataFrame,
    key: str,
    size: str,
    initial: Column,
    step: Callable[[Column, Column], Column],
    grace: str,
    delay: str | None = None,
) -> DataFrame:
    """A caller's fold over each key's records of each window, in arrival order (update or append mode).

    `step(acc, record)` gets the accumulator and a struct of the record's columns, as in the table form.
    """
    order, record = F.struct("ts", "partition", "offset"), F.struct("key", "value", "ts", "partition", "offset")
    grouped = (
        keep_after_watermark(for_windows(source, size, grace, delay), F.col(key).isNotNull())
        .groupBy(key, F.window("ts", size).alias("w"))
        .agg(F.collect_list(F.struct(order.alias("o"), record.alias("r"))).alias("_c"))
    )
    records = F.transform(F.array_sort("_c"), lambda e: e["r"])
    return grouped.select(
        key,
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        F.aggregate(records, initial, step).alias("result"),
    )


# ---------------------------------------------------------------- deliveries


def request_rejects(source: DataFrame, reasons: Sequence[str]) -> DataFrame:
    """A stream's requests that have one of `reasons` as their first problem, copies once."""
    decoded = decoded_requests(without_copies(source), dedupe=False)
    rejected = decoded.select("partition", "offset", "ts", "value", request_reject_reason(decoded).alias("reason"))
    return rejected.where(F.col("reason").isin(*reasons))


def queue_batches(
    source: DataFrame, size: str = "2 minutes", slide: str = "1 minute", grace: str = "86280 seconds"
) -> DataFrame:
    """Growing delivery batches per queue and hopping window (update mode)."""
    decoded = keep_after_watermark(
        decoded_requests(for_windows(source, size, grace), dedupe=False),
        F.col("is_object") & F.col("queue").isNotNull(),
    )
    order = F.struct("ts", "partition", "offset")
    item = F.struct("uuid", "queue", "context", "time")
    grouped = (
        decoded.groupBy("queue", F.window("ts", size, slide).alias("w"))
        .agg(F.collect_list(F.struct(order.alias("o"), item.alias("i"))).alias("_c"))
    )
    items = F.transform(F.array_sort("_c"), lambda e: e["i"])
    return grouped.select(
        "queue",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        items.alias("items"),
    ).select(
        "*",
        windowed_key(F.col("queue"), F.col("window_start"), F.col("window_end")).alias("window_key"),
        encode_json(F.col("items")).alias("batch_json"),
    )


def due_from_batches(source: DataFrame, as_of: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """(due deliveries of each batch record as JSON objects, rejected records and items)."""
    now = F.current_timestamp() if as_of is None else as_of
    decoded = decoded_batches(without_copies(source), dedupe=False)
    due = batch_items(decoded).where(F.col("due_at") < now).drop("ts")
    return due, batch_rejects(decoded)


def delayed_releases(
    source: DataFrame, event_time: bool = False, tick_ms: int = 1000, watermark: str = "0 seconds",
    remember: str = "1 day", taken_over: DataFrame | None = None, buckets: int = 1024,
) -> DataFrame:
    """Releases of the delayed delivery: one row per released version, keyed by uuid.

    With `event_time` the watermark drives timers (deterministic replays); otherwise the wall clock.
    A copy of a version counts once if it lands within `remember` of the release. `taken_over` is what an
    earlier job held (`delay.held_versions`), for the first start of its successor.
    A micro-batch rewrites the `buckets` that its uuids fall into: raise their number for a job that holds
    many millions of requests. It stays the same for as long as a checkpoint is used.
    The session must use the RocksDB state store provider (see `use_rocksdb`).
    """
    if event_time:
        source = source.withWatermark("ts", watermark)
    decoded = keep_after_watermark(
        decoded_requests(source, dedupe=False), F.col("is_object") & F.col("uuid").isNotNull()
    )
    held = decoded.select(
        bucket_of(F.col("uuid"), buckets),
        "uuid",
        "queue",
        "context",
        "time",
        F.unix_millis("ts").alias("ts_ms"),
        F.col("partition").cast("long").alias("partition"),
        "offset",
        F.coalesce(F.unix_millis("due_at"), F.lit(NEVER)).alias("due_ms"),
        "ts",
    )
    released = held.groupBy("bucket").transformWithStateInPandas(
        statefulProcessor=DelayedDelivery(tick_ms, event_time, duration_us(remember) // 1000),
        outputStructType=RELEASED,
        outputMode="Append",
        timeMode="EventTime" if event_time else "ProcessingTime",
        initialState=None if taken_over is None else by_bucket(taken_over, buckets).groupBy("bucket"),
    )
    return released.select(
        "uuid",
        "queue",
        "context",
        "time",
        F.timestamp_millis("ts_ms").alias("ts"),
        F.col("partition").cast("int").alias("partition"),
        "offset",
        F.timestamp_millis("released_ms").alias("released_at"),
    )


def use_rocksdb(spark) -> None:
    """Select the RocksDB state store, which the stateful delivery operator requires."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


# ---------------------------------------------------------------- record by record, as the table jobs


def in_windows(source: DataFrame, size: str, grace: str | int | None = None, slide: str | None = None) -> DataFrame:
    """A stream's records in their windows, without copies and late ones, by the clock of their partition."""
    return assign_windows(with_clock(source), size, slide, grace)


def running_counts(source: DataFrame, size: str = "10 seconds", grace: str | int | None = None) -> DataFrame:
    """The count that each record reaches in its value's window: equal messages of one micro-batch give 1, 2, 3."""
    kept = in_windows(source, size, grace).where(F.col("value").isNotNull())
    counted = running_fold(kept, ["value", "window_start", "window_end"], "running_count long", (0,), lambda count, record: (count[0] + 1,))
    return counted.select("partition", "offset", "value", "window_start", "running_count")


def running_concat(source: DataFrame, size: str = "1 minute", grace: str | int | None = "1 second") -> DataFrame:
    """The accumulated concatenation after each record of its value's window."""
    running = F.repeat("value", F.col("running_count").cast("int")).alias("running")
    return running_counts(source, size, grace).select("partition", "offset", "value", "window_start", running)


def late_records(source: DataFrame, size: str = "1 minute", grace: str | int = "1 second") -> DataFrame:
    """The records that windows of `size` drop as late, by the clock of their partition."""
    return late_for_windows(with_clock(source), size, grace)


def log_sessions(source: DataFrame, gap: str = "15 seconds", retention: str = "24 hours") -> DataFrame:
    """Every change of the sessions of equal log lines, open ones included; a count of 0 takes one back."""
    readable = with_clock(source).where(is_object(decode_log_entry(F.col("value"))))
    sessions = open_sessions(readable, "value", gap, retention)
    entry = F.struct(decode_log_entry(F.col("value"))["message"].alias("message"))
    entries = F.array_repeat(entry, F.col("count").cast("int")).alias("entries")
    return sessions.select(F.col("value").alias("key"), "session_start", "session_end", entries, "count")


def queue_lists(
    source: DataFrame, size: str = "2 minutes", slide: str = "1 minute", grace: str | int | None = None
) -> DataFrame:
    """Each queue's whole batch per hopping window whenever it grows; only new deliveries are written to state."""
    parsed = in_windows(source, size, grace, slide).withColumn("_d", decode_delivery(F.col("value")))
    items = parsed.where(is_object(F.col("_d")) & F.col("_d.queue").isNotNull())
    fields = [F.col(f"_d.{name}") for name in DELIVERY_FIELDS]
    rows = items.select("ts", "partition", "offset", "window_start", "window_end", *fields)
    # A record falls into windows next to each other, so a queue's windows of half an hour are kept together.
    near = [F.col("queue"), F.floor(F.unix_seconds("window_start") / 1800)]
    lists = growing_lists(rows, ["queue", "window_start", "window_end"], DELIVERY_FIELDS, near)
    return lists.select(
        "*",
        windowed_key(F.col("queue"), F.col("window_start"), F.col("window_end")).alias("window_key"),
        encode_json(F.col("items")).alias("batch_json"),
    )


# ---------------------------------------------------------------- observing a running job


def record_updates(
    frame: DataFrame,
    checkpoint: str,
    log_path: str,
    output_mode: str = "update",
    state_partitions: int | None = None,
) -> DataFrame:
    """Run a streaming aggregation to the end of its input and return every row it emitted, with the
    micro-batch id that emitted it."""
    start(
        frame, checkpoint, output_mode, each_batch=append_batches(log_path),
        state_partitions=state_partitions,
    ).awaitTermination()
    return frame.sparkSession.read.parquet(log_path)


def accepted_offsets(source: DataFrame, size: str = "1 minute", grace: str = "1 second") -> DataFrame:
    """A windowed aggregation under a watermark of `grace` that keeps the offsets it aggregated,
    per topic partition and window (update mode)."""
    return (
        source.withWatermark("ts", grace)
        .groupBy("partition", F.window("ts", size).alias("w"))
        .agg(F.collect_list("offset").alias("offsets"))
        .select("partition", F.col("w.end").alias("window_end"), "offsets")
    )


def watermark_acceptance(
    source: DataFrame,
    records: DataFrame,
    checkpoint: str,
    log_path: str,
    size: str = "1 minute",
    grace: str = "1 second",
    state_partitions: int | None = None,
) -> DataFrame:
    """Which records a running windowed aggregation under a watermark actually accepted.

    Spark only promises to keep records within the watermark delay; older ones may or may not be
    dropped, depending on micro-batch boundaries. So acceptance is observed, not predicted: the
    aggregation keeps the offsets it aggregated, every update is logged, and each input record
    (`records`, the same data as a table) is matched against them. Returns partition, offset, ts,
    window_end, stream_time, late (the table rule: window end + grace <= stream time), accepted, and
    the first micro-batch whose output held the record.
    """
    log = record_updates(
        accepted_offsets(source, size, grace), checkpoint, log_path, state_partitions=state_partitions
    )
    seen = (
        log.select("partition", F.explode("offsets").alias("offset"), "batch_id")
        .groupBy("partition", "offset")
        .agg(F.min("batch_id").alias("accepted_in_batch"))
    )
    timed = with_stream_time(records.select("partition", "offset", "ts"))
    window_end = F.window("ts", size).end
    return timed.join(seen, ["partition", "offset"], "left").select(
        "partition",
        "offset",
        "ts",
        window_end.alias("window_end"),
        "stream_time",
        expired(window_end, F.col("stream_time"), grace).alias("late"),
        F.col("accepted_in_batch").isNotNull().alias("accepted"),
        "accepted_in_batch",
    )
