"""Writing job results: result folders, quarantine folders, compacted and write-once tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from busline.plans.batches import compact_latest
from busline.plans.deliveries import fail_on_reject
from busline.plans.topics import dedupe_topics


def write_results(results: DataFrame, path: str, fmt: str = "parquet", partition_by=None) -> None:
    """Write a result table to a new folder; an existing folder is an error, never replaced."""
    writer = results.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_quarantine(rejects: DataFrame, path: str, fail: bool = False) -> None:
    """Write rejected records to a quarantine folder, or fail the job on the first one."""
    if fail:
        fail_on_reject(rejects).write.format("noop").mode("overwrite").save()
        return
    rejects.write.mode("append").parquet(path)


def write_deduped_topics(topics: DataFrame, root: str) -> None:
    """One folder per topic holding exactly one copy of each record (envelope columns)."""
    dedupe_topics(topics).write.mode("errorifexists").partitionBy("topic").parquet(root)


def compact_into(
    spark: SparkSession, new_records: DataFrame, out_path: str, current_path: str | None = None
) -> DataFrame:
    """Upsert new batch records into a compacted table and write the result to `out_path`.

    Rows of the current table compete with the new records for each (partition, key): the largest
    offset wins and a null value deletes the key. The result goes to a new folder, so a reader of
    the current table is never disturbed and nothing is deleted.
    """
    records = new_records.select("key", "value", "ts", "partition", "offset")
    if current_path is not None:
        current = spark.read.parquet(current_path).select("key", "value", "ts", "partition", "offset")
        records = current.unionByName(records)
    table = compact_latest(records)
    table.write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)


def append_once(
    spark: SparkSession, results: DataFrame, path: str, key: str = "uuid", exists: bool = False
) -> None:
    """Append result rows whose key the folder does not hold yet, so a rerun adds no second copy."""
    fresh = results
    if exists:
        seen = spark.read.parquet(path).select(key).distinct()
        fresh = results.join(seen, key, "left_anti")
    fresh.write.mode("append").parquet(path)


def json_lines(results: DataFrame, key: str, value: str) -> DataFrame:
    """Rows of (key, JSON value) for a JSON result folder."""
    return results.select(F.col(key).alias("key"), F.col(value).alias("value"))
