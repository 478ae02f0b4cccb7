"""Runnable streaming jobs: a topic stream in, results and side outputs out, each query with its
own checkpoint folder under `checkpoint_root`."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from busline.functions.json import encode_json, windowed_key
from busline.sources.jsonl import import_deliveries, numbered, placed_lines
from busline.streaming import jobs


def _ckpt(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def print_count(row: Row) -> None:
    """Print an updated count as `key : count`."""
    print(f"{row['value']} : {row['count']}")


def print_result(row: Row) -> None:
    """Print every field of a result in full, or the rendered line alone if it has one."""
    print(row["line"] if "line" in row else "\t".join(map(str, row)))


def mark_processed(source: DataFrame, out: str, checkpoint_root: str, **kw) -> StreamingQuery:
    return jobs.start(jobs.marked(source), _ckpt(checkpoint_root, "marked"), path=out, **kw)


def message_counts(
    source: DataFrame, checkpoint_root: str, on_update: Callable[[Row], None] = print_count, **kw
) -> StreamingQuery:
    counts = jobs.value_counts(source, "10 seconds", "86390 seconds")
    return jobs.start(counts, _ckpt(checkpoint_root, "counts"), "update", each_batch=jobs.per_row(on_update), **kw)


def concat_final(
    source: DataFrame, checkpoint_root: str, size: str, grace: str,
    on_line: Callable[[Row], None] = print_result, **kw
) -> StreamingQuery:
    """Final concatenations printed as `[key@start/end], value` lines, all of them and in full."""
    lines = jobs.concat_lines(source, size, grace).select("line")
    return jobs.start(lines, _ckpt(checkpoint_root, "concat"), "append", each_batch=jobs.per_row(on_line), **kw)


def string_batches(
    source: DataFrame, checkpoint_root: str, on_update: Callable[[Row], None] = print_result, **kw
) -> StreamingQuery:
    """Growing lists of identical strings, each update printed."""
    lists = jobs.string_lists(source, "1 minute", "1 minute")
    return jobs.start(lists, _ckpt(checkpoint_root, "strings"), "update", each_batch=jobs.per_row(on_update), **kw)


def log_batches(
    source: DataFrame, out: str, rejects_out: str, checkpoint_root: str, **kw
) -> tuple[StreamingQuery, StreamingQuery]:
    """Publish growing log batches keyed by window key; rejected lines go to a side folder."""
    batches = jobs.log_batches(source).select(
        F.col("window_key").alias("key"), F.col("batch_json").alias("value")
    )
    _, rejected = jobs.log_lines(jobs.without_copies(source))
    return (
        jobs.start(batches, _ckpt(checkpoint_root, "log-batches"), "update",
                   each_batch=jobs.append_batches(out), **kw),
        jobs.start(rejected, _ckpt(checkpoint_root, "log-rejects"), path=rejects_out, **kw),
    )


def log_sessions(
    source: DataFrame, out: str, rejects_out: str, checkpoint_root: str, gap: str = "15 seconds",
    grace: str = "24 hours", **kw
) -> tuple[StreamingQuery, StreamingQuery]:
    """Publish final log sessions as JSON arrays under a windowed key; rejected lines aside."""
    accepted, _ = jobs.log_lines(jobs.for_windows(source, gap, grace))
    _, rejected = jobs.log_lines(jobs.without_copies(source))
    sessions = (
        accepted.groupBy(F.col("value").alias("key"), F.session_window("ts", gap).alias("s"))
        .agg(F.min("ts").alias("session_start"), F.max("ts").alias("session_end"),
             F.count(F.lit(1)).alias("count"), F.first("message").alias("message"))
    )
    entries = F.array_repeat(F.struct(F.col("message").alias("message")), F.col("count").cast("int"))
    published = sessions.select(
        windowed_key(F.col("key"), F.col("session_start"), F.col("session_end")).alias("key"),
        encode_json(entries).alias("value"),
    )
    return (
        jobs.start(published, _ckpt(checkpoint_root, "sessions"), path=out, **kw),
        jobs.start(rejected, _ckpt(checkpoint_root, "session-rejects"), path=rejects_out, **kw),
    )


def short_sessions(source: DataFrame, out: str, checkpoint_root: str, **kw) -> StreamingQuery:
    """Closed producer sessions (3 s gap, 3 s grace) with fewer than 3 records."""
    rare = jobs.sessions(source, "key", "3 seconds", "3 seconds").where(F.col("count") < 3)
    return jobs.start(rare, _ckpt(checkpoint_root, "short-sessions"), path=out, **kw)


def window_alerts(
    source: DataFrame, checkpoint_root: str, alert: Callable[[Row], None], **kw
) -> StreamingQuery:
    """Call `alert` once per producer and closed 10-minute window."""
    closed = jobs.window_messages(source, "10 minutes", "10 minutes")
    return jobs.start(closed, _ckpt(checkpoint_root, "alerts"), "append", each_batch=jobs.per_row(alert), **kw)


def delivery_batches(
    source: DataFrame, out: str, rejects_out: str, checkpoint_root: str, **kw
) -> tuple[StreamingQuery, StreamingQuery]:
    """Publish whole batches per queue and window after each change; rejected requests aside."""
    batches = jobs.queue_batches(source).select(
        F.col("window_key").alias("key"), F.col("batch_json").alias("value")
    )
    rejected = jobs.request_rejects(source, ["null_value", "not_object", "missing_queue"])
    return (
        jobs.start(batches, _ckpt(checkpoint_root, "batches"), "update",
                   each_batch=jobs.append_batches(out), **kw),
        jobs.start(rejected, _ckpt(checkpoint_root, "batch-rejects"), path=rejects_out, **kw),
    )


def imported_requests(
    spark: SparkSession, path: str, out: str, rejects_out: str, checkpoint_root: str, **kw
) -> StreamingQuery:
    """Import delivery requests from JSON-lines files as they land, each file once; rejected lines aside."""

    def write(lines: DataFrame, batch_id: int) -> None:
        for rows, folder in zip(import_deliveries(numbered(lines)), (out, rejects_out)):
            jobs.append_batches(folder)(rows, batch_id)

    return jobs.start(placed_lines(spark.readStream, path), _ckpt(checkpoint_root, "import"), each_batch=write, **kw)


def due_deliveries(
    source: DataFrame, out: str, rejects_out: str, checkpoint_root: str, as_of: Column | None = None, **kw
) -> tuple[StreamingQuery, StreamingQuery]:
    """Write due deliveries of each batch record as JSON objects; bad records and items aside."""
    due, rejected = jobs.due_from_batches(source, as_of)
    return (
        jobs.start(due.select("uuid", "result_json"), _ckpt(checkpoint_root, "due"), path=out, fmt="json", **kw),
        jobs.start(rejected, _ckpt(checkpoint_root, "due-rejects"), path=rejects_out, **kw),
    )


def delayed_delivery(
    source: DataFrame, out: str, rejects_out: str, checkpoint_root: str, event_time: bool = False, **kw
) -> tuple[StreamingQuery, StreamingQuery]:
    """Write each release as a JSON object keyed by uuid; requests it cannot hold go aside."""
    jobs.use_rocksdb(source.sparkSession)
    released = jobs.delayed_releases(source, event_time=event_time)
    record = released.select(
        F.col("uuid").alias("key"),
        encode_json(F.struct("uuid", "queue", "context", "time")).alias("value"),
        "released_at",
    )
    rejected = jobs.request_rejects(source, ["null_value", "not_object", "missing_uuid"])
    return (
        jobs.start(record, _ckpt(checkpoint_root, "releases"), path=out, fmt="json", wall_clock=not event_time, **kw),
        jobs.start(rejected, _ckpt(checkpoint_root, "release-rejects"), path=rejects_out, **kw),
    )
