"""Archive, wider topics, payload fields and flood alarms against plain Python, on the odd tables."""

from __future__ import annotations

import json
from collections import defaultdict
from types import SimpleNamespace
from zlib import crc32

import pandas as pd
import pytest
from pyspark.sql import functions as F

from busline.plans import archiving, payloads
from busline.schemas import TOPICS
from busline.sources.topics import read_committed_offsets, read_topic, read_topics
from busline.streaming import floods, jobs
from tests.conftest import data_dir
from tests.rows import envelope
from tests.test_streaming import source, write_batches


@pytest.fixture(scope="module")
def messages(spark):
    return read_topic(spark, data_dir("odd"), "messages")


@pytest.fixture(scope="module")
def records(messages):
    """Each message once, by partition and offset."""
    return sorted({tuple(r) for r in messages.collect()}, key=lambda r: (r[3], r[4]))


def rows_of(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


def test_an_archive_ends_up_whole_after_copies_and_a_crash(spark, scratch_dir, monkeypatch):
    topics = read_topics(spark, data_dir("odd"), TOPICS)
    groups = defaultdict(list)
    for topic, _, value, ts, partition, offset in {tuple(r) for r in topics.collect()}:
        groups[topic, ts.date(), partition].append((offset, ts, len((value or "").encode())))
    expected = [
        (*place, len(held), min(o for o, _, _ in held), max(o for o, _, _ in held), min(t for _, t, _ in held), max(t for _, t, _ in held), sum(n for _, _, n in held))
        for place, held in groups.items()
    ]
    archiving.archive(topics.where("offset % 3 = 0"), scratch_dir)
    move, moved = archiving.move_into_place, []

    def dies(files, attempt, target):
        if len(moved) == 2:
            raise OSError("stopped for the test")
        moved.append(target)
        move(files, attempt, target)

    monkeypatch.setattr(archiving, "move_into_place", dies)
    with pytest.raises(OSError):
        archiving.archive(topics, scratch_dir)
    monkeypatch.undo()
    for _ in range(2):
        archiving.archive(topics, scratch_dir)
        held = archiving.archived(spark, scratch_dir)
        assert rows_of(archiving.manifest(held)) == sorted(expected, key=repr)
    assert rows_of(held.select(topics.columns)) == rows_of(topics.distinct())


def test_consumers_resume_in_a_wider_topic(spark, messages, records):
    partitions, latest, arrived = 2 * len({r[3] for r in records}), {}, []
    for key, value, ts, partition, offset in records:
        latest[partition] = max(ts, latest.get(partition, ts))
        target = (offset if key is None else crc32(key.encode())) % partitions
        arrived.append((target, latest[partition], partition, offset, key, value, ts))
    new, table = defaultdict(list), []
    for target, _, partition, offset, key, value, ts in sorted(arrived, key=lambda r: r[:4]):
        table.append((key, value, ts, target, len(new[target]), partition, offset))
        new[target].append((partition, offset))
    moved = archiving.spread(messages)
    assert rows_of(moved) == sorted(table, key=repr)
    commits = read_committed_offsets(spark, data_dir("odd")).where("topic = 'messages'")
    # A consumer that has a commit for one partition only has read nothing of the others.
    commits = commits.union(commits.where("partition = 0 and offset > 5").limit(1).withColumn("application_id", F.lit("new")))
    at, expected = {}, []
    for app, _, partition, offset, committed in sorted(map(tuple, commits.collect()), key=lambda c: (c[4], c[3])):
        at[app, partition] = offset
    for app in {a for a, _ in at}:
        for target, held in new.items():
            consumed = [offset < at.get((app, partition), -1) for partition, offset in held]
            position = consumed.index(False) if False in consumed else len(held)
            expected.append((app, target, position, sum(consumed[position:])))
    assert rows_of(archiving.translated_positions(commits, moved)) == sorted(expected, key=repr)


def test_json_paths():
    assert payloads.json_paths(' [{"a": 1, "a": "{}"}, null, [true]]\n') == {
        ("$", "array"), ("$[]", "object"), ("$[].a", "number"), ("$[].a", "string"), ("$[]", "null"), ("$[]", "array"), ("$[][]", "boolean"),
    }
    assert payloads.json_paths("9" * 5000) == {("$", "number")}
    for text in ("", " ", "NaN", "-Infinity", "{a: 1}", "{'a': 1}", "01", "1 2", "[1,]", '"\t"', "﻿1", " 1", "[" * 9, "[" * 200_000):
        assert payloads.json_paths(text) == set(), text


def test_payload_fields(spark, messages, records):
    expected = defaultdict(list)
    for _, value, ts, _, _ in records:
        for field in payloads.json_paths(value or ""):
            expected[field].append(ts)
    found = payloads.fields_of(messages.select(F.lit("messages").alias("topic"), "*"))
    assert expected and rows_of(found) == sorted((("messages", *f, len(t), min(t), max(t)) for f, t in expected.items()), key=repr)
    # Half a surrogate pair in a name, made up for the test.
    odd = envelope(spark, [(None, json.dumps({"\ud800": 1}), 0, 0, 0)]).select(F.lit("t").alias("topic"), "*")
    assert [r["path"] for r in payloads.fields_of(odd).orderBy("path").collect()] == ["$", "$.?"]


def expected_alarms(rows, limit):
    sent, before, expected = defaultdict(list), {}, []
    for key, _, at, partition, offset in rows:
        own = sent[partition, key]
        own.append(at)
        recent = sum(at - 60 < t <= at for t in own)
        if recent >= limit > before.get((partition, key), 0):
            expected.append((partition, offset, key, recent))
        before[partition, key] = recent
    return sorted(expected, key=repr)


def test_flood_alarms_do_not_depend_on_micro_batches(spark, scratch_dir):
    # Made-up bursts of two producers, with pauses, late records and one without a key. A third one is so
    # busy that its times are kept by the day, by the hour and by the minute in turn.
    rows = [("ab"[i % 3 == 0], "x", i * 4 + 90 * (i // 40) - 55 * (i % 7 == 0), i % 2, i) for i in range(160)]
    rows += [("busy", None, 86_000 + i // 2 + 80 * (i // 60) - 3_000 * (i % 11 == 0), 0, 200 + i) for i in range(900)]
    expected = expected_alarms(rows, 5)
    rows.insert(160, (None, "x", 1, 0, 160))
    jobs.use_rocksdb(spark)

    def alarms():
        raised = jobs.record_updates(floods.flood_alarms(source(spark, scratch_dir), 5), f"{scratch_dir}/ckpt", f"{scratch_dir}/log", "append", 2)
        return rows_of(raised.select("partition", "offset", "key", "recent"))

    write_batches(spark, scratch_dir, [rows[:50], rows[45:120], rows[120:600], rows[590:]])
    assert len(expected) > 20 and alarms() == expected
    assert alarms() == expected


class Held(dict):
    """A stand-in for a map in state that counts the calls."""

    calls = 0

    def exists(self):
        return bool(self)

    def getValue(self, key):
        self.calls += 1
        return self.get(key)

    def updateValue(self, key, value):
        self.calls += 1
        self[key] = value


def fed(times, wide, narrow, last=None):
    """The alarms for a producer's further record times, in seconds, with what state holds."""
    producer = floods.RecentRecords(10, 60_000_000)
    producer.last = SimpleNamespace(get=lambda: last, update=lambda value: None)
    producer.wide, producer.times = wide, narrow
    first = last[0] + 1 if last else 0
    records = pd.DataFrame({"offset": range(first, first + len(times)), "at": [t * 1_000_000 for t in times]})
    return [tuple(alarm) for out in producer.handleInputRows((0, "k"), iter([records]), None) for alarm in out.itertuples(index=False)]


def test_flood_alarms_rarely_call_state():
    """A quiet producer's day is one row in state; a busy one's rows stay short."""
    quiet, busy = range(0, 86_400, 1_200), range(0, 36_000, 6)
    for times, alarms, calls in ((quiet, [], 3), (busy, [(0, 9, "k", 54_000_000, 10)], 800)):
        wide, narrow = Held(), Held()
        assert fed(times, wide, narrow) == alarms
        assert wide.calls + narrow.calls <= calls
        held = [row for (row,) in [*wide.values(), *narrow.values()] if row is not None]
        assert sorted(at // 1_000_000 for row in held for at in row) == list(times) and max(map(len, held)) <= 256


def test_flood_alarms_go_on_from_rows_of_a_minute():
    """A checkpoint may hold a row for each minute and no wider ones."""
    wide, narrow = Held(), Held({(0,): ([t * 1_000_000 for t in range(50, 59)],)})
    assert fed([60, 61], wide, narrow, last=(8, 9)) == [(0, 9, "k", 60_000_000, 10)]
    assert not wide and narrow[(1,)] == ([60_000_000, 61_000_000],)
