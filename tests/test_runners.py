"""Runnable jobs: side outputs, write-once results, compaction upserts and quarantine.
All payloads in these tests are made up.
"""

from __future__ import annotations

import json
import os

import pytest

from busline.plans import deliveries, outputs
from busline.streaming import runners
from tests.rows import at, envelope, in_order
from tests.test_streaming import source, write_batches


def test_append_once_and_compaction(spark, scratch_dir):
    first = envelope(spark, [("k1", "[1]", 1, 0, 0), ("k2", "[2]", 2, 0, 1)])
    later = envelope(spark, [("k1", "[1,3]", 3, 0, 2), ("k2", None, 4, 0, 3), ("k3", "[5]", 5, 1, 0)])
    v1 = os.path.join(scratch_dir, "v1")
    outputs.compact_into(spark, first, v1)
    v2 = outputs.compact_into(spark, later, os.path.join(scratch_dir, "v2"), v1)
    assert sorted((r["key"], r["value"]) for r in v2.collect()) == [("k1", "[1,3]"), ("k3", "[5]")]
    path = os.path.join(scratch_dir, "once")
    a = spark.createDataFrame([("u1", 1), ("u2", 1)], "uuid string, copies long")
    b = spark.createDataFrame([("u2", 2), ("u3", 1)], "uuid string, copies long")
    outputs.append_once(spark, a, path)
    outputs.append_once(spark, b, path, exists=True)
    assert sorted(r["uuid"] for r in spark.read.parquet(path).collect()) == ["u1", "u2", "u3"]


def test_quarantine_or_fail(spark, scratch_dir):
    df = envelope(spark, in_order([("oops", 1), ('{"uuid":"a","queue":"q","time":"2024-01-01T00:00:00"}', 2)]))
    rejects = deliveries.rejected_requests(df)
    path = os.path.join(scratch_dir, "q")
    outputs.write_quarantine(rejects, path)
    assert spark.read.parquet(path).count() == 1
    with pytest.raises(Exception, match="rejected record"):
        outputs.write_quarantine(rejects, path, fail=True)


def test_log_and_delivery_batch_runners_publish_and_set_aside(spark, scratch_dir):
    log_rows = in_order([('{"message":"x"}', 1), ("plain", 2), (None, 3), ('{"message":"x"}', 4)])
    logs = os.path.join(scratch_dir, "logs")
    write_batches(spark, logs, [log_rows])
    out, rej = os.path.join(scratch_dir, "log-out"), os.path.join(scratch_dir, "log-rej")
    for q in runners.log_batches(source(spark, logs), out, rej, os.path.join(scratch_dir, "ck1")):
        q.awaitTermination(120)
    published = spark.read.parquet(out).collect()
    assert [json.loads(r["value"]) for r in published] == [[{"message": "x"}, {"message": "x"}]]
    assert json.loads(published[0]["key"])["key"] == '{"message":"x"}'
    assert sorted(r["reason"] for r in spark.read.parquet(rej).collect()) == ["not_object", "null_value"]

    def req(uuid, queue):
        body = {"uuid": uuid, "time": "2024-01-01T00:01:00"}
        if queue:
            body["queue"] = queue
        return json.dumps(body)

    req_rows = in_order([(req("u1", "q"), 1), (req("u2", None), 2), ("oops", 3), (req("u3", "q"), 4)])
    reqs = os.path.join(scratch_dir, "reqs")
    write_batches(spark, reqs, [req_rows])
    out, rej = os.path.join(scratch_dir, "b-out"), os.path.join(scratch_dir, "b-rej")
    for q in runners.delivery_batches(source(spark, reqs), out, rej, os.path.join(scratch_dir, "ck2")):
        q.awaitTermination(120)
    batches_out = sorted((json.loads(r["key"])["window_start"], [d["uuid"] for d in json.loads(r["value"])])
                         for r in spark.read.parquet(out).collect())
    assert batches_out == [("2023-12-31T23:59:00.000Z", ["u1", "u3"]), ("2024-01-01T00:00:00.000Z", ["u1", "u3"])]
    assert sorted(r["reason"] for r in spark.read.parquet(rej).collect()) == ["missing_queue", "not_object"]


def test_delayed_delivery_runner_writes_json_keyed_by_uuid(spark, scratch_dir):
    def req(uuid, due):
        return json.dumps({"uuid": uuid, "queue": "q", "time": at(due).strftime("%Y-%m-%dT%H:%M:%S")})

    rows = [(None, req("a", 3), 1, 0, 0), (None, "oops", 2, 0, 1), (None, req("z", 9999), 500, 0, 2)]
    write_batches(spark, scratch_dir, [rows[:2], rows[2:], []])
    out, rej = os.path.join(scratch_dir, "rel"), os.path.join(scratch_dir, "rej")
    for q in runners.delayed_delivery(source(spark, scratch_dir), out, rej,
                                      os.path.join(scratch_dir, "ck"), event_time=True):
        q.awaitTermination(180)
    released = spark.read.json(out).collect()
    assert [(r["key"], json.loads(r["value"])["uuid"]) for r in released] == [("a", "a")]
    assert [r["reason"] for r in spark.read.parquet(rej).collect()] == ["not_object"]


def test_replayed_micro_batch_is_not_written_twice(spark, scratch_dir):
    from busline.streaming.jobs import append_batches

    writer = append_batches(os.path.join(scratch_dir, "log"))
    batch = spark.createDataFrame([("a", 1)], "k string, n int")
    writer(batch, 0)
    writer(batch, 0)
    writer(batch, 1)
    assert spark.read.parquet(os.path.join(scratch_dir, "log")).count() == 2


def test_session_runners(spark, scratch_dir):
    rows = [
        ("p1", '{"message":"m"}', 0, 0, 0),
        ("p1", '{"message":"m"}', 10, 0, 1),
        ("p2", "plain", 11, 0, 2),
        ("p1", '{"message":"m"}', 40, 0, 3),
        ("p2", "plain", 20, 0, 4),
        ("p3", "end", 200_000, 0, 5),
    ]
    write_batches(spark, scratch_dir, [rows[:3], rows[3:5], rows[5:], []])
    out, rej = os.path.join(scratch_dir, "sess"), os.path.join(scratch_dir, "rej")
    for q in runners.log_sessions(source(spark, scratch_dir), out, rej, os.path.join(scratch_dir, "ck1")):
        q.awaitTermination(180)
    got = sorted(
        (json.loads(r["key"])["window_start"], json.loads(r["key"])["window_end"], len(json.loads(r["value"])))
        for r in spark.read.parquet(out).collect()
    )
    assert got == [
        ("2024-01-01T00:00:00.000Z", "2024-01-01T00:00:10.000Z", 2),
        ("2024-01-01T00:00:40.000Z", "2024-01-01T00:00:40.000Z", 1),
    ]
    assert sorted(r["reason"] for r in spark.read.parquet(rej).collect()) == ["not_object"] * 3
    short = os.path.join(scratch_dir, "short")
    runners.short_sessions(source(spark, scratch_dir), short, os.path.join(scratch_dir, "ck2")).awaitTermination(180)
    got = sorted((r["key"], r["session_start"], r["session_end"], r["count"]) for r in spark.read.parquet(short).collect())
    assert got == [("p1", at(0), at(0), 1), ("p1", at(10), at(10), 1), ("p1", at(40), at(40), 1), ("p2", at(11), at(11), 1), ("p2", at(20), at(20), 1)]
