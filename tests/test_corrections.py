"""Reports on producers and corrections against plain Python, on the odd tables and on made-up texts."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import defaultdict
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from busline.plans import producers
from busline.sources.topics import read_topic
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def messages(spark):
    return read_topic(spark, data_dir("odd"), "messages")


@pytest.fixture(scope="module")
def records(messages):
    return sorted({tuple(r) for r in messages.collect()}, key=lambda r: (r[3], r[4]))


def rows_of(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


def test_silences(messages, records):
    end, expected = max(r[2] for r in records), []
    for key in {r[0] for r in records} - {None}:
        times = sorted({r[2] for r in records if r[0] == key})
        for time, following in zip(times, [*times[1:], None]):
            length = ((following or end) - time).total_seconds()
            if length > 21600:
                expected.append((key, time, following, length))
    assert expected and rows_of(producers.silences(messages)) == sorted(expected, key=repr)


@pytest.mark.parametrize("bucket", [3, 1 << 16])
def test_collapsed_repeats(messages, records, bucket):
    own, expected = defaultdict(list), []
    for r in records:
        if r[0] is not None:
            own[r[3], r[0]].append(r)
    for (partition, key), rows in own.items():
        for value, run in groupby(rows, lambda r: r[1]):
            run = list(run)
            expected.append((partition, key, run[0][4], run[-1][4], value, len(run), run[0][2], run[-1][2]))
    assert rows_of(producers.collapsed_repeats(messages, bucket)) == sorted(expected, key=repr)


def test_templates(spark, messages):
    texts = ["job sms-77 took 30s", "é1 a1b2_c3", "", "no digits", "x" * 50_000]
    frame = spark.createDataFrame([(t,) for t in texts], "t string").select(producers.template(F.col("t")))
    assert [r[0] for r in frame.collect()] == [re.sub("[A-Za-z0-9]+", lambda m: "#" if re.search("[0-9]", m[0]) else m[0], t) for t in texts]
    daily = producers.daily_templates(messages).collect()
    assert sum(r["records"] for r in daily) == messages.distinct().where("value is not null").count()
