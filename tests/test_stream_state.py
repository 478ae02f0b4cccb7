"""Streams with state of their own end at the results of the table jobs, whatever the micro-batches are.
All payloads in these tests are made up.
"""

from __future__ import annotations

import json
import os
import random

import pytest
from pyspark.sql import functions as F
from busline.plans import deliveries, messages
from busline.streaming import jobs, runners
from tests.rows import at, envelope
from tests.test_streaming import source, write_batches


def updates(spark, folder, frame, name="a"):
    """Every row that a stream puts out, with its micro-batch."""
    return jobs.record_updates(
        frame, os.path.join(folder, f"ckpt-{name}"), os.path.join(folder, f"log-{name}"), "append", state_partitions=2
    )


def rows_of(frame, *columns):
    return sorted(tuple(r) for r in frame.select(*columns).collect())


@pytest.fixture()
def landed(spark, scratch_dir):
    """Two partitions in three files, the second far behind the first, with late and copied records."""
    jobs.use_rocksdb(spark)

    def write(values, step=4):
        draw = random.Random(2)
        parts = [[(f"k{i % 2}", draw.choice(values), i * step - 400 * p - 90 * (i % 5 == 4), p, i) for i in range(30)] for p in range(2)]
        first, second = parts
        write_batches(spark, scratch_dir, [first[:12] + second[:3], second[2:20] + first[11:12], first[12:] + second[20:]])
        return envelope(spark, first + second)

    return write


def test_every_record_shows_its_running_result(spark, scratch_dir, landed):
    table = landed(["a", "a", "b", None])
    place = ("partition", "offset", "value", "window_start")
    stream = updates(spark, scratch_dir, jobs.running_concat(source(spark, scratch_dir), "1 minute", "1 second"))
    # Records of a later micro-batch come later, even if their own time is earlier.
    counts = stream.withColumn("n", F.length("running")).groupBy("value", "window_start").agg(F.sort_array(F.collect_list("n")).alias("n"))
    expected = messages.running_concat(table, "1 minute", "1 second")
    assert rows_of(stream, *place) == rows_of(expected, *place)
    assert all(r["n"] == list(range(1, len(r["n"]) + 1)) for r in counts.collect())


def test_late_records_follow_each_partitions_own_clock(spark, scratch_dir, landed):
    table = landed(["a", "b", None])
    late = messages.late_records(table, "1 minute", "1 second")
    assert late.count() > 3
    assert rows_of(updates(spark, scratch_dir, jobs.late_records(source(spark, scratch_dir))), *late.columns) == rows_of(late, *late.columns)


def test_sessions_appear_while_open_and_end_at_the_table_result(spark, scratch_dir, landed):
    table = landed(['{"message":"m"}', '{"message":1}', "no log line"], step=7)
    changes = updates(spark, scratch_dir, jobs.log_sessions(source(spark, scratch_dir)))
    last = changes.groupBy("key", "session_start").agg(F.max_by(F.struct("session_end", "entries", "count"), "batch_id").alias("s"))
    columns = ["key", "session_start", "session_end", "entries", "count"]
    assert rows_of(last.select("key", "session_start", "s.*").where("count > 0"), *columns) == rows_of(messages.log_sessions(table), *columns)
    assert changes.where("batch_id = 0").count() > 0


def test_batches_grow_to_the_table_result(spark, scratch_dir, landed):
    table = landed(['{"uuid":"u","queue":"q"}', '{"uuid":"v","queue":"q","time":"soon"}', '{"queue":"r"}', "[]"])
    lists = updates(spark, scratch_dir, jobs.queue_lists(source(spark, scratch_dir)))
    last = lists.groupBy("window_key").agg(F.max_by("batch_json", "batch_id").alias("batch_json"))
    assert rows_of(last, "window_key", "batch_json") == rows_of(deliveries.queue_batches(table), "window_key", "batch_json")
    kept = spark.read.format("statestore").option("path", os.path.join(scratch_dir, "ckpt-a")).option("stateVarName", "items").load()
    assert kept.count() == sum(len(json.loads(r["batch_json"])) for r in last.collect())


def request(uuid, due):
    return json.dumps({"uuid": uuid, "queue": "q", "time": at(due).strftime("%Y-%m-%dT%H:%M:%S")})


def test_a_run_by_the_wall_clock_ends(spark, scratch_dir):
    write_batches(spark, scratch_dir, [[(None, request("future", 10**9), 1, 0, 0)]])
    queries = runners.delayed_delivery(source(spark, scratch_dir), os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "rejects"), scratch_dir)
    assert all(q.awaitTermination(90) for q in queries)


def test_an_unfinished_micro_batch_is_written_again(spark, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    frame = spark.range(3)
    frame.write.parquet(os.path.join(out, "batch_id=0"))
    os.remove(os.path.join(out, "batch_id=0", "_SUCCESS"))
    for _ in range(2):
        jobs.append_batches(out)(frame, 0)
    assert rows_of(spark.read.parquet(out), "id") == [(0,), (1,), (2,)]
