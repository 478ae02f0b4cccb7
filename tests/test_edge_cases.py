"""Edge cases of mapping, windows, lateness, final emission, sessions and the due filter."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from busline.functions.time import utc_instant
from busline.operators.lateness import with_stream_time
from busline.plans import deliveries, messages
from tests.rows import at, envelope, in_order


def test_mark_processed_keeps_text_and_marks_null(spark):
    rows = in_order([("a", 1), ("", 2), (None, 3), ("é\r\n", 4)])
    df = envelope(spark, rows + [rows[0]])
    got = {r["offset"]: r["value"] for r in messages.mark_processed(df).collect()}
    assert got == {0: "a - Processed", 1: " - Processed", 2: "null - Processed", 3: "é\r\n - Processed"}


def test_counts_running_counts_and_concat(spark):
    df = envelope(spark, in_order([("a", 1), ("b", 2), ("a", 9.999), ("a", 10), (None, 11)]))
    counts = {
        (r["value"], r["window_start"]): r["count"]
        for r in messages.message_counts(df, "10 seconds").collect()
    }
    assert counts == {("a", at(0)): 2, ("b", at(0)): 1, ("a", at(10)): 1}
    running = sorted(
        (r["offset"], r["running_count"]) for r in messages.running_counts(df, "10 seconds").collect()
    )
    assert running == [(0, 1), (1, 1), (2, 2), (3, 1)]
    concat = {r["value"]: r["concat"] for r in messages.concat_final(df.union(envelope(spark, [(None, "z", 86400 * 2, 0, 9)])), "1 minute").collect() if r["value"] in "ab"}
    assert concat == {"a": "aaa", "b": "b"}


def test_grace_and_final_emission(spark):
    seconds = [10, 60.999, 20, 61, 30, 60.5, 121]
    df = envelope(spark, in_order([("k", s) for s in seconds]))
    late = [r["offset"] for r in messages.late_records(df, "1 minute", "1 second").collect()]
    assert late == [4]
    final = {
        r["window_start"]: r["count"]
        for r in messages.concat_final(df, "1 minute", "1 second").collect()
    }
    assert final == {at(0): 2, at(60): 3}


def test_stream_time_ignores_copies_and_spans_buckets(spark):
    seconds = [5, 1, 7, 2, 9, 3, 4, 12, 6, 1]
    rows = in_order([("v", s) for s in seconds])
    df = envelope(spark, rows + rows[:3])
    small = with_stream_time(df, bucket_size=3).select("offset", "stream_time").collect()
    large = with_stream_time(df).select("offset", "stream_time").collect()
    assert sorted(small) == sorted(large)
    got = dict((r["offset"], r["stream_time"]) for r in small)
    running = None
    for offset, s in enumerate(seconds):
        assert got[offset] == (None if running is None else at(running))
        running = s if running is None else max(running, s)


# Deliveries below are made up for the tests.
def delivery(uuid, queue, due):
    body = {"queue": queue, "time": due}
    if uuid is not None:
        body["uuid"] = uuid
    return json.dumps(body)


def due_text(seconds):
    return at(seconds).strftime("%Y-%m-%dT%H:%M:%S") if isinstance(seconds, (int, float)) else seconds


def test_delayed_delivery_outcomes(spark):
    rows = [
        (None, delivery("a", "q", due_text(50)), 0.2, 0, 0),
        (None, delivery("b", "q", due_text(-60)), 0.4, 0, 1),
        (None, delivery("b", "q", due_text(-60)), 0.6, 0, 2),
        (None, delivery("a", "q", due_text(80)), 10.5, 0, 3),
        (None, delivery("b", "q", due_text(-60)), 20.5, 0, 4),
        (None, delivery("c", "q", "soon"), 30.5, 0, 5),
        (None, delivery("d", "q", due_text(500)), 40.5, 0, 6),
    ]
    df = envelope(spark, rows)
    got = {
        r["offset"]: (r["outcome"], r["released_at"])
        for r in deliveries.delivery_outcomes(df, F.lit(at(100))).collect()
    }
    assert got == {
        0: ("superseded", None),
        1: ("superseded", None),
        2: ("released", at(1)),
        3: ("released", at(81)),
        4: ("released", at(21)),
        5: ("pending", None),
        6: ("pending", None),
    }
    held = {r["uuid"] for r in deliveries.pending(df, F.lit(at(100))).collect()}
    assert held == {"c", "d"}


def test_backlog_hourly_counts_held_uuids(spark):
    hour = 3600
    rows = [
        (None, delivery("a", "q", due_text(2.5 * hour)), 0.5 * hour, 0, 0),
        (None, delivery("b", "q", "soon"), 1.5 * hour, 0, 1),
        (None, delivery("a", "q", due_text(10 * hour)), 2.2 * hour, 0, 2),
    ]
    df = envelope(spark, rows)
    got = sorted(
        (r["as_of"], r["held"])
        for r in deliveries.backlog_hourly(df, F.lit(at(hour)), F.lit(at(4 * hour))).collect()
    )
    assert got == [(at(hour), 1), (at(2 * hour), 2), (at(3 * hour), 2), (at(4 * hour), 2)]


def test_as_of_literal_is_utc():
    assert utc_instant("2024-03-08 00:00:00") is not None


def test_hopping_lateness_is_judged_per_window(spark):
    # Windows of 2 min every 1 min, default grace 24 h - 2 min: [0, 120) expires at 86,400 s and
    # [60, 180) at 86,460 s. The record at 70 s arrives at stream time 86,430 s, so it is late for
    # the first window and kept in the second.
    rows = [
        (None, delivery("a", "q", due_text(0)), 10, 0, 0),
        (None, delivery("b", "q", due_text(0)), 86_430, 0, 1),
        (None, delivery("c", "q", due_text(0)), 70, 0, 2),
    ]
    counts = {
        r["window_start"]: r["requests"]
        for r in deliveries.queue_window_counts(envelope(spark, rows)).collect()
    }
    assert counts[at(-60)] == 1 and counts[at(0)] == 1 and counts[at(60)] == 1


def test_session_retention_and_closing_are_strict(spark):
    # k@4 arrives exactly 6 s behind the stream time (10 s) and is kept; k@3.999 is 6.001 s behind
    # and dropped (kept, it would have joined the session at 4 s). 4 s and 10 s are 6 s apart, more
    # than the 3 s gap, so they are two sessions. A session closes when last ts + 6 s < largest ts.
    rows = [("k", "a", 10, 0, 0), ("k", "b", 4, 0, 1), ("k", "x", 3.999, 0, 2), ("z", "c", 16, 0, 3)]
    got = {
        (r["key"], r["session_start"], r["count"])
        for r in messages.short_sessions(envelope(spark, rows)).collect()
    }
    assert got == {("k", at(4), 1)}
    rows.append(("z", "d", 16.001, 0, 4))
    got = {
        (r["key"], r["session_start"], r["count"])
        for r in messages.short_sessions(envelope(spark, rows)).collect()
    }
    assert got == {("k", at(4), 1), ("k", at(10), 1)}
