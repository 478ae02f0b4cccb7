"""Streaming forms: restart from a checkpoint, stream equals table, final emission, delayed delivery.
All payloads in these tests are made up.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from busline.plans import messages
from busline.sources.topics import stream_topic
from busline.streaming import jobs
from tests.rows import at, envelope, in_order


def write_batches(spark, folder, batches):
    """Write each list of envelope rows as its own Parquet file, in order."""
    for i, rows in enumerate(batches):
        envelope(spark, rows).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, "input", f"part{i:03d}")
        )


def source(spark, folder):
    return stream_topic(spark, os.path.join(folder, "input", "*"), max_files_per_trigger=1)


def test_mark_processed_restarts_without_loss_or_repeats(spark, scratch_dir):
    rows = in_order([(f"m{i}", i) for i in range(12)])
    write_batches(spark, scratch_dir, [rows[:4], rows[4:8] + rows[2:3]])
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    jobs.start(jobs.marked(source(spark, scratch_dir)), ckpt, path=out).awaitTermination(120)
    write_batches(spark, scratch_dir, [rows[:4], rows[4:8] + rows[2:3], rows[8:]])
    jobs.start(jobs.marked(source(spark, scratch_dir)), ckpt, path=out).awaitTermination(120)
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    want = sorted(tuple(r) for r in messages.mark_processed(envelope(spark, rows)).collect())
    assert got == want


def test_update_output_ends_at_the_table_counts(spark, scratch_dir):
    values = ["a", "b", "a", "a", None, "b", "a", "c"]
    rows = in_order([(v, i * 4) for i, v in enumerate(values)])
    write_batches(spark, scratch_dir, [rows[:3], rows[3:6], rows[6:]])
    log = os.path.join(scratch_dir, "log")
    stream = jobs.value_counts(source(spark, scratch_dir), "10 seconds", "86390 seconds")
    jobs.start(stream, os.path.join(scratch_dir, "ckpt"), "update",
               each_batch=jobs.append_batches(log)).awaitTermination(120)
    updates = spark.read.parquet(log)
    last = updates.groupBy("value", "window_start").agg(F.max_by("count", "batch_id").alias("count"))
    got = sorted((r["value"], r["window_start"], r["count"]) for r in last.collect())
    table = messages.message_counts(envelope(spark, rows), "10 seconds").collect()
    assert got == sorted((r["value"], r["window_start"], r["count"]) for r in table)


def test_final_output_emits_closed_windows_once(spark, scratch_dir):
    rows = in_order([("k", 10), ("k", 20), ("k", 61), ("k", 70), ("k", 200)])
    write_batches(spark, scratch_dir, [rows[:2], rows[2:4], rows[4:], []])
    out = os.path.join(scratch_dir, "out")
    stream = jobs.concat_lines(source(spark, scratch_dir), "1 minute", "1 second")
    jobs.start(stream, os.path.join(scratch_dir, "ckpt"), "append", path=out).awaitTermination(120)
    got = sorted((r["window_start"], r["concat"], r["line"]) for r in spark.read.parquet(out).collect())
    assert got == [
        (at(0), "kk", "[k@1704067200000/1704067260000], kk"),
        (at(60), "kk", "[k@1704067260000/1704067320000], kk"),
    ]


def test_delayed_delivery_stream_releases_each_version_once_across_restart(spark, scratch_dir):
    jobs.use_rocksdb(spark)

    def req(uuid, due):
        return json.dumps({"uuid": uuid, "queue": "q", "time": at(due).strftime("%Y-%m-%dT%H:%M:%S")})

    first = [(None, req("a", 5), 1, 0, 0), (None, req("b", 100), 2, 0, 1)]
    second = [(None, req("b", 30), 20, 0, 2), (None, req("c", 40), 21, 0, 3)]
    closing = [(None, req("z", 10_000), 1_000, 0, 4)]
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    write_batches(spark, scratch_dir, [first, second])
    stream = jobs.delayed_releases(source(spark, scratch_dir), event_time=True)
    jobs.start(stream, ckpt, "append", path=out).awaitTermination(180)
    write_batches(spark, scratch_dir, [first, second, closing, []])
    stream = jobs.delayed_releases(source(spark, scratch_dir), event_time=True)
    jobs.start(stream, ckpt, "append", path=out).awaitTermination(180)
    got = sorted((r["uuid"], r["offset"], r["released_at"]) for r in spark.read.parquet(out).collect())
    assert got == [("a", 0, at(6)), ("b", 2, at(31)), ("c", 3, at(41))]
