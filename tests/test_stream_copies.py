"""Windowed streams over partitions that land one behind another, with copied records: each record
counts once and none is lost. All payloads in these tests are made up.
"""

from __future__ import annotations

import json
import os

import pytest

from busline.plans import deliveries, messages
from busline.streaming import jobs
from tests.rows import at, envelope
from tests.test_streaming import source, write_batches

LOG = '{"message":"m"}'


@pytest.fixture()
def landed(spark, scratch_dir):
    """Writes four partitions as one micro-batch each, every file with a copy of the one before."""

    def write(value_of, closing=()):
        parts = [[(f"p{p}", value_of(p, i), i * 9 + p, p, i) for i in range(8)] for p in range(4)]
        files = [part + (parts[p - 1][:5] if p else part[:2]) for p, part in enumerate(parts)]
        write_batches(spark, scratch_dir, [*files, *([r] for r in closing)])
        return envelope(spark, [row for part in parts for row in part] + list(closing))

    return write


def last_updates(spark, folder, frame, key, value):
    log = jobs.record_updates(frame, os.path.join(folder, "ckpt"), os.path.join(folder, "log"))
    last = {}
    for r in sorted(log.collect(), key=lambda r: r["batch_id"]):
        last[r[key], r["window_start"]] = r[value]
    return last


def test_counts_and_lists_of_strings(spark, scratch_dir, landed):
    rows = landed(lambda p, i: "ab"[i % 2])
    stream = jobs.string_lists(source(spark, scratch_dir), "1 minute", "1 minute")
    table = messages.string_batches(rows, "1 minute", "1 minute").collect()
    got = last_updates(spark, scratch_dir, stream, "value", "strings")
    assert got == {(r["value"], r["window_start"]): r["strings"] for r in table}


def test_log_batches(spark, scratch_dir, landed):
    rows = landed(lambda p, i: LOG if i % 3 else "plain")
    table = messages.log_batches(rows, "10 seconds").collect()
    got = last_updates(spark, scratch_dir, jobs.log_batches(source(spark, scratch_dir)), "key", "batch_json")
    assert got == {(r["key"], r["window_start"]): r["batch_json"] for r in table}


def test_queue_batches(spark, scratch_dir, landed):
    rows = landed(lambda p, i: json.dumps({"uuid": f"u{p}-{i}", "queue": "qr"[i % 2], "time": "2024-01-01T00:05:00"}))
    table = deliveries.queue_batches(rows).collect()
    got = last_updates(spark, scratch_dir, jobs.queue_batches(source(spark, scratch_dir)), "queue", "items")
    assert got == {(r["queue"], r["window_start"]): r["items"] for r in table}


def test_final_concatenations_sessions_and_alerts(spark, scratch_dir, landed):
    closing = [("p9", None, 90_000, 9, 0), ("p9", None, 90_001, 9, 1)]
    rows = landed(lambda p, i: "ab"[i % 2], closing)
    stream = source(spark, scratch_dir)

    def final(frame, name):
        out = os.path.join(scratch_dir, name)
        jobs.start(frame, os.path.join(scratch_dir, f"ck-{name}"), path=out).awaitTermination(120)
        return spark.read.parquet(out).where("window_start < '2024-01-02'" if "sessions" != name else "key <> 'p9'").collect()

    lines = final(jobs.concat_lines(stream, "1 minute", "1 second", delay="10 minutes"), "lines")
    table = messages.concat_final(rows, "1 minute", "1 hour").collect()
    assert sorted((r["value"], r["window_start"], r["concat"]) for r in lines) == sorted(
        (r["value"], r["window_start"], r["concat"]) for r in table
    )
    alerts = final(jobs.window_messages(stream), "alerts")
    assert sorted((r["key"], r["count"]) for r in alerts) == [(f"p{p}", 8) for p in range(4)]
    sessions = final(jobs.sessions(stream, "key", "10 seconds", "3 seconds", delay="10 minutes"), "sessions")
    assert sorted((r["key"], r["session_start"], r["count"]) for r in sessions) == [(f"p{p}", at(p), 8) for p in range(4)]
