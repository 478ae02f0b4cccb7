"""Streams started from the command line, and the caller's fold on a stream. Payloads are made up."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from busline.plans import messages
from busline.streaming import cli, jobs
from tests.rows import envelope, in_order
from tests.test_streaming import source, write_batches


@pytest.mark.parametrize(
    ("job", "value", "sent"),
    [
        ("mark_processed", "x", {"value": "x - Processed"}),
        ("log_batches_10s", '{"message":"m"}', [{"message": "m"}]),
    ],
)
def test_started_again_a_job_publishes_new_records_only(spark, scratch_dir, job, value, sent):
    write_batches(spark, scratch_dir, [in_order([(value, 1)], key="k")])
    out = os.path.join(scratch_dir, "out")
    for _ in range(2):
        cli.main([job, os.path.join(scratch_dir, "input", "*"), out, os.path.join(scratch_dir, "ckpt"), "--once"])
    values = [json.loads(r["value"]) for r in spark.read.parquet(out).collect()]
    assert [{k: v for k, v in r.items() if v is not None} if isinstance(r, dict) else r for r in values] == [sent]


def test_fold_on_a_stream_ends_at_the_table_result(spark, scratch_dir):
    rows = in_order([(c, i * 7) for i, c in enumerate("streams")], key="k")
    write_batches(spark, scratch_dir, [rows[:3], rows[2:5], rows[4:]])
    fold = ("key", "1 minute", F.lit(""), lambda text, record: F.concat(text, record["value"]), "1 hour")
    stream = jobs.window_fold(source(spark, scratch_dir), *fold)
    updates = jobs.record_updates(stream, os.path.join(scratch_dir, "ckpt"), os.path.join(scratch_dir, "log"))
    last = updates.groupBy("key", "window_start").agg(F.max_by("result", "batch_id")).collect()
    table = messages.window_fold(envelope(spark, rows), *fold).select("key", "window_start", "result").collect()
    assert list(map(tuple, last)) == list(map(tuple, table)) and last[0][2] == "streams"
