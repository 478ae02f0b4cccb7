"""Backlog, schedule, delay and due reports and the published records, on rows whose results are
known. All payloads in these tests are made up.
"""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from busline.plans import deliveries, publishing
from tests.rows import at, envelope, in_order


def text(seconds):
    return at(seconds).strftime("%Y-%m-%dT%H:%M:%S")


def request(uuid, queue, time):
    return json.dumps({"uuid": uuid, "queue": queue, "time": time})


@pytest.fixture()
def requests(spark):
    rows = in_order([
        (request("early", "q", text(10)), 5),
        (request("overdue", "q", text(20)), 50),
        (request("later", "q", text(5000)), 60),
        (request("unclear", "q", "soon"), 61),
        (request("other", "r", text(9000)), 62),
    ])
    return envelope(spark, rows + rows[2:3])


def test_backlog_by_queue(requests):
    rows = deliveries.backlog_by_queue(requests, F.lit(at(100))).collect()
    assert sorted(map(tuple, rows)) == [("q", 2, 1, at(5000), at(5000)), ("r", 1, 0, at(9000), at(9000))]


def test_due_schedule(requests):
    rows = deliveries.due_schedule_hourly(requests, F.lit(at(100))).collect()
    assert sorted(map(tuple, rows)) == [("q", at(3600), 1), ("r", at(7200), 1)]


def test_release_delays(requests):
    # Released at seconds 11 and 51: 1 and 31 seconds after they were due, 6 and 1 after arrival.
    assert [tuple(r) for r in deliveries.release_delays(requests, F.lit(at(100))).collect()] == [("q", 2, 16.0, 31.0, 3.5)]


def test_published_records(spark, scratch_dir):
    log = '{"message":"m"}'
    tables = {
        "messages": [("p", log, 1, 0, 0)],
        "delivery_requests": [(None, request("u", "q", text(90)), 70, 0, 0)],
        "delivery_batches": [("k", json.dumps([{"uuid": "a", "time": text(5)}]), 1, 0, 0)],
    }
    for name, rows in tables.items():
        envelope(spark, rows + rows).write.parquet(os.path.join(scratch_dir, f"{name}.parquet"))
    sent = sorted(map(tuple, publishing.outgoing_records(spark, scratch_dir).select("topic", "key", "value").collect()))
    assert [topic for topic, _, _ in sent] == ["delivery-batches"] * 2 + ["delivery-results", "log-batches", "messages-processed"]
    windows = [json.loads(key) for _, key, _ in sent[:2]]
    assert [w["window_start"] for w in windows] == ["2024-01-01T00:00:00.000Z", "2024-01-01T00:01:00.000Z"]
    assert [[d["uuid"] for d in json.loads(value)] for _, _, value in sent[:2]] == [["u"], ["u"]]
    assert sent[2][1] == "a" and json.loads(sent[2][2])["uuid"] == "a"
    assert json.loads(sent[3][1])["key"] == log and json.loads(sent[3][2]) == [{"message": "m"}]
    assert sent[4][1] == "p" and json.loads(sent[4][2]) == {"value": f"{log} - Processed"}
