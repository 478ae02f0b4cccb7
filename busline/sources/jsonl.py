"""Bulk import of delivery requests from JSON-lines text files.

Each line (separated by a line feed) is one record. Line numbers are per file and start at 1.
Spark reads a large file as several splits, so numbering cannot rely on one task seeing a whole
file: each split numbers its own lines from its position in the scan, and a small table with one
row per (file, split) supplies how many lines come before the split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from busline.functions.json import decode_delivery, is_object


PLACES = ("file", "_split")


def placed_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Lines of the text files under `path` with their `file` and the start of the `_split` they were read in."""
    raw = reader.option("lineSep", "\n").option("encoding", "UTF-8").text(path)
    return raw.select("*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("_split"))


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under `path`: `file`, `line_no` (1-based per file), `value`,
    plus any partition columns discovered from the folder names."""
    return numbered(placed_lines(spark.read, path))


def numbered(placed: DataFrame) -> DataFrame:
    """Numbers the lines of whole files, from `placed_lines`; a micro-batch of a stream holds whole files too."""
    extra = [c for c in placed.columns if c not in ("value", *PLACES)]
    lines = placed.withColumn("_id", F.monotonically_increasing_id())
    splits = lines.groupBy("file", "_split").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first_id")
    )
    earlier = Window.partitionBy("file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(
        "file", "_split", "_first_id", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    numbered = lines.join(splits, ["file", "_split"])
    return numbered.select(
        "file",
        (F.col("_before") + (F.col("_id") - F.col("_first_id")) + 1).alias("line_no"),
        "value",
        *extra,
    )


def import_deliveries(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted delivery rows, rejected lines with file, line number and reason).

    A line is accepted when it is one JSON object; empty lines and anything else are rejected.
    """
    parsed = lines.withColumn("_d", decode_delivery(F.col("value")))
    ok = is_object(F.col("_d"))
    kept = [c for c in lines.columns if c not in ("value",)]
    accepted = parsed.where(ok).select(
        *kept,
        F.col("_d.uuid").alias("uuid"),
        F.col("_d.queue").alias("queue"),
        F.col("_d.context").alias("context"),
        F.col("_d.time").alias("time"),
    )
    rejected = parsed.where(~ok).select(
        "file",
        "line_no",
        F.when(F.col("value") == "", "empty_line").otherwise("not_object").alias("reason"),
    )
    return accepted, rejected
