"""Queries see what lands between two runs of one session, and start no job while they are built."""

from __future__ import annotations

import datetime as dt
import shutil

from busline.plans.messages import mark_processed_job
from busline.streaming import jobs

AT = dt.datetime(2024, 3, 7, 12)


def _land(spark, folder, offsets):
    rows = [("k", f"made-up text {o}", AT, 0, o) for o in offsets]
    frame = spark.createDataFrame(rows, "key string, value string, ts timestamp, partition int, offset long")
    frame.coalesce(1).write.mode("append").parquet(f"{folder}/messages.parquet")


def test_a_copied_file_changes_nothing(spark, tmp_path):
    _land(spark, tmp_path, [0, 1])
    assert mark_processed_job(spark, str(tmp_path)).count() == 2
    part = next((tmp_path / "messages.parquet").glob("part-*"))
    shutil.copy(part, part.with_name("part-copy.parquet"))
    assert mark_processed_job(spark, str(tmp_path)).count() == 2


def test_marking_stream_keeps_lagging_partitions_and_drops_copies(spark, tmp_path):
    schema = "key string, value string, ts timestamp, partition int, offset long"
    for partition, days in enumerate([3, 0, 2, 1]):
        rows = [("k", "made-up text", AT - dt.timedelta(days=days), partition, o) for o in (0, 1, 1)]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    source = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "in"))
    jobs.start(jobs.marked(source), str(tmp_path / "ckpt"), path=str(tmp_path / "out")).awaitTermination(120)
    assert spark.read.parquet(str(tmp_path / "out")).count() == 8
