"""JSON-lines import: per-file line numbers stay exact when files are read as many splits."""

from __future__ import annotations

import os

from busline.streaming import runners
from busline.sources.jsonl import import_deliveries, numbered_lines


def test_line_numbers_across_splits(spark, scratch_dir):
    # Made-up delivery lines, with blank, broken and multi-line content mixed in.
    lines_a = []
    for i in range(400):
        if i % 7 == 0:
            lines_a.append("")
        elif i % 11 == 0:
            lines_a.append("{\"uuid\": \"cut")
        else:
            lines_a.append('{"uuid":"a%d","queue":"q","time":"2024-03-05T10:00:00"}' % i)
    lines_b = ['{"uuid":"b%d"}' % i for i in range(250)]
    os.makedirs(os.path.join(scratch_dir, "in"))
    for name, lines in (("a.jsonl", lines_a), ("b.jsonl", lines_b)):
        with open(os.path.join(scratch_dir, "in", name), "w", encoding="utf-8") as f:
            f.write("".join(line + "\n" for line in lines))
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        numbered = numbered_lines(spark, os.path.join(scratch_dir, "in"))
        got = {(os.path.basename(r["file"]), r["line_no"]): r["value"] for r in numbered.collect()}
        accepted, rejected = import_deliveries(numbered)
        uuids = {(os.path.basename(r["file"]), r["line_no"]): r["uuid"] for r in accepted.collect()}
        reasons = {r["reason"] for r in rejected.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    want = {("a.jsonl", i + 1): v for i, v in enumerate(lines_a)}
    want.update({("b.jsonl", i + 1): v for i, v in enumerate(lines_b)})
    assert got == want
    assert uuids[("b.jsonl", 250)] == "b249"
    assert uuids[("a.jsonl", 2)] == "a1"
    assert ("a.jsonl", 1) not in uuids and ("a.jsonl", 12) not in uuids
    assert reasons == {"empty_line", "not_object"}


def test_files_that_land_later_are_imported_once(spark, scratch_dir):
    """The lines are made up."""
    folder, out, bad = (os.path.join(scratch_dir, name) for name in ("in", "out", "bad"))
    os.makedirs(folder)
    for number, text in enumerate(['{"uuid":"a"}\n\n{"uuid":"b"}', 'oops\n{"uuid":"c"}\n']):
        with open(os.path.join(folder, f"{number}.jsonl"), "w", encoding="utf-8") as file:
            file.write(text)
        runners.imported_requests(spark, folder, out, bad, scratch_dir).awaitTermination()
    assert sorted((r["uuid"], r["line_no"]) for r in spark.read.parquet(out).collect()) == [("a", 1), ("b", 3), ("c", 2)]
    assert sorted((r["reason"], r["line_no"]) for r in spark.read.parquet(bad).collect()) == [("empty_line", 2), ("not_object", 1)]
