"""Approximate reports stay within their error bounds; the custom fold matches plain Python."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from busline.operators.lateness import with_stream_time
from busline.plans import deliveries, messages
from busline.sources.topics import read_topic
from tests.conftest import data_dir

FOLDERS = ("sf0.01", "odd")


def hour_of(t: dt.datetime) -> dt.datetime:
    return t.replace(minute=0, second=0, microsecond=0)


def rank_ok(sorted_values, value, q):
    """True when `value` occurs and one of its ranks is within 1% of n of the exact q-rank."""
    n = len(sorted_values)
    target = max(math.ceil(q * n), 1)
    ranks = [i + 1 for i, v in enumerate(sorted_values) if v == value]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= max(0.01 * n, 1)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_messages_hourly_within_five_percent(spark, folder):
    msgs = read_topic(spark, data_dir(folder), "messages").collect()
    exact = defaultdict(set)
    for r in msgs:
        if r["value"] is not None:
            exact[hour_of(r["ts"])].add(r["value"])
    got = {r["hour"]: r["est_distinct"] for r in messages.approx_distinct_messages_hourly(spark, data_dir(folder)).collect()}
    assert set(got) == set(exact)
    for h, values in exact.items():
        assert abs(got[h] - len(values)) <= 0.05 * len(values)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_uuids_daily_within_five_percent(spark, folder):
    decoded = deliveries.decode_requests(read_topic(spark, data_dir(folder), "delivery_requests"))
    exact = defaultdict(set)
    for r in decoded.where(F.col("uuid").isNotNull() & F.col("queue").isNotNull()).collect():
        exact[(r["queue"], r["ts"].date())].add(r["uuid"])
    got = {(r["queue"], r["day"]): r["est_uuids"] for r in deliveries.approx_distinct_uuids_daily(spark, data_dir(folder)).collect()}
    assert set(got) == set(exact)
    for k, ids in exact.items():
        assert abs(got[k] - len(ids)) <= 0.05 * len(ids)


def test_custom_fold_matches_python(spark):
    path = data_dir("sf0.01")
    folded = {
        (r["key"], r["window_start"]): (r["records"], r["chars"], r["longest"])
        for r in messages.producer_window_stats(spark, path).collect()
    }
    timed = with_stream_time(read_topic(spark, path, "messages")).collect()
    want = defaultdict(lambda: [0, 0, 0])
    for r in timed:
        if r["key"] is None:
            continue
        start = r["ts"].replace(second=0, microsecond=0)
        end = start + dt.timedelta(minutes=1)
        if r["stream_time"] is not None and end + dt.timedelta(hours=24) - dt.timedelta(minutes=1) <= r["stream_time"]:
            continue
        size = len(r["value"]) if r["value"] is not None else 0
        acc = want[(r["key"], start)]
        acc[0] += 1
        acc[1] += size
        acc[2] = max(acc[2], size)
    assert folded == {k: tuple(v) for k, v in want.items()}
