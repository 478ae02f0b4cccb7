"""More streaming forms: batches per queue, per-producer windows and watermark acceptance.
All payloads in these tests are made up.
"""

from __future__ import annotations

import json
import os

from busline.plans import deliveries, messages
from busline.streaming import jobs
from tests.rows import envelope, in_order
from tests.test_streaming import source, write_batches


def test_queue_batches_last_update_equals_table(spark, scratch_dir):
    def req(uuid, queue):
        return json.dumps({"uuid": uuid, "queue": queue, "time": "2024-01-01T00:05:00"})

    rows = in_order([(req(f"u{i}", "q" if i % 3 else "r"), i * 20) for i in range(12)] + [("oops", 250)])
    write_batches(spark, scratch_dir, [rows[:5], rows[5:9], rows[9:]])
    log = os.path.join(scratch_dir, "log")
    stream = jobs.queue_batches(source(spark, scratch_dir))
    updates = jobs.record_updates(stream, os.path.join(scratch_dir, "ck"), log)
    last = {}
    for r in updates.collect():
        k = (r["queue"], r["window_start"])
        if k not in last or r["batch_id"] > last[k][0]:
            last[k] = (r["batch_id"], [i["uuid"] for i in r["items"]])
    table = deliveries.queue_batches(envelope(spark, rows)).collect()
    assert {k: v[1] for k, v in last.items()} == {
        (r["queue"], r["window_start"]): [i["uuid"] for i in r["items"]] for r in table
    }


def test_window_messages_final_equals_table(spark, scratch_dir):
    rows = in_order([(f"m{i}", i * 100) for i in range(20)], key="p") + [("p", "end", 5000, 0, 20)]
    write_batches(spark, scratch_dir, [rows[:10], rows[10:20], rows[20:]])
    out = os.path.join(scratch_dir, "out")
    stream = jobs.window_messages(source(spark, scratch_dir), "10 minutes", "10 minutes")
    jobs.start(stream, os.path.join(scratch_dir, "ck"), "append", path=out).awaitTermination(120)
    got = sorted((r["window_start"], [m["message"] for m in r["messages"]]) for r in spark.read.parquet(out).collect())
    table = messages.window_alerts(envelope(spark, rows), "10 minutes", "10 minutes").collect()
    want = sorted((r["window_start"], [m["message"] for m in r["messages"]]) for r in table)
    assert got == want


def test_watermark_acceptance_agrees_with_dropped_rows(spark, scratch_dir):
    rows = in_order([("a", 100), ("a", 200), ("a", 50), ("a", 250), ("a", 130), ("a", 400), ("a", 260)])
    rows += [("p", "late", 5, 1, 0), ("p", "end", 900, 1, 1)]
    write_batches(spark, scratch_dir, [rows[:2], rows[2:4], rows[4:6], rows[6:]])
    report = jobs.watermark_acceptance(
        source(spark, scratch_dir), envelope(spark, rows), os.path.join(scratch_dir, "ck"),
        os.path.join(scratch_dir, "log"), "1 minute", "1 second",
    )
    dropped = {(r["partition"], r["offset"]) for r in report.where("NOT accepted").collect()}
    assert report.count() == len(rows)
    query = jobs.start(
        jobs.accepted_offsets(source(spark, scratch_dir), "1 minute", "1 second"),
        os.path.join(scratch_dir, "ck2"), "update", fmt="noop",
    )
    query.awaitTermination(120)
    spark_dropped = sum(
        op.get("numRowsDroppedByWatermark", 0)
        for p in query.recentProgress
        for op in p.get("stateOperators", [])
    )
    assert spark_dropped == len(dropped)
    assert (0, 0) not in dropped and (0, 1) not in dropped


def test_acceptance_report_carries_the_table_rule(spark, scratch_dir):
    rows = in_order([("a", 100), ("a", 200), ("a", 50), ("a", 250)])
    write_batches(spark, scratch_dir, [rows[:2], rows[2:]])
    report = jobs.watermark_acceptance(
        source(spark, scratch_dir), envelope(spark, rows), os.path.join(scratch_dir, "ck"),
        os.path.join(scratch_dir, "log"), "1 minute", "1 second",
    )
    late = {r["offset"]: r["late"] for r in report.collect()}
    assert late == {0: False, 1: False, 2: True, 3: False}


def test_string_lists_and_log_batches_last_updates_equal_tables(spark, scratch_dir):
    values = ["x", '{"message":"m"}', "x", None, '{"message":"m"}', "plain", "x", '{"message":"m"}']
    rows = in_order([(v, i * 7) for i, v in enumerate(values)])
    write_batches(spark, scratch_dir, [rows[:3], rows[3:6], rows[6:]])

    def last_updates(frame, name, key_col, value_of):
        log = jobs.record_updates(frame, os.path.join(scratch_dir, f"ck-{name}"), os.path.join(scratch_dir, f"log-{name}"))
        best = {}
        for r in log.collect():
            k = (r[key_col], r["window_start"])
            if k not in best or r["batch_id"] > best[k][0]:
                best[k] = (r["batch_id"], value_of(r))
        return {k: v for k, (_, v) in best.items()}

    lists = last_updates(jobs.string_lists(source(spark, scratch_dir), "1 minute", "1 minute"), "s", "value",
                         lambda r: list(r["strings"]))
    table = messages.string_batches(envelope(spark, rows), "1 minute", "1 minute").collect()
    assert lists == {(r["value"], r["window_start"]): list(r["strings"]) for r in table}
    batches = last_updates(jobs.log_batches(source(spark, scratch_dir)), "l", "key",
                           lambda r: json.loads(r["batch_json"]))
    table = messages.log_batches(envelope(spark, rows), "10 seconds").collect()
    assert batches == {(r["key"], r["window_start"]): json.loads(r["batch_json"]) for r in table}
