"""Reports on what producers send: silences, repeated messages and message templates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from busline.functions.json import decode_log_entry, is_object, with_parsed
from busline.functions.time import duration_us, seconds_between, utc_day
from busline.operators.lateness import OFFSET_BUCKET
from busline.operators.records import dedupe_records
from busline.operators.sequences import with_next_arrival
from busline.operators.windows import largest_ts
from busline.sources.topics import read_topic


def silences(messages: DataFrame, longest: str = "6 hours") -> DataFrame:
    """Times of more than `longest` in which a producer sent nothing, up to the largest time of the input.

    `silent_until` is null if the producer has not come back.
    """
    # Only times matter here, so records of equal time are one.
    sent = messages.where(F.col("key").isNotNull()).select("key", "ts").distinct()
    placed = sent.select("*", F.lit(0).alias("partition"), F.lit(0).alias("offset"))
    following = with_next_arrival(placed, ["key"], "6 hours")
    length = seconds_between(F.coalesce("next_ts", largest_ts(messages)), F.col("ts"))
    return following.select(
        "key", F.col("ts").alias("silent_from"), F.col("next_ts").alias("silent_until"), length.alias("silence_s")
    ).where(F.col("silence_s") > duration_us(longest) / 1e6)


def collapsed_repeats(messages: DataFrame, bucket: int = OFFSET_BUCKET) -> DataFrame:
    """One row per run of equal messages that follow each other from one producer in a partition.

    Runs are found inside buckets of offsets first; a table with one row per producer and bucket joins
    those that go on in the next, so a producer of many messages is worked on by many tasks.
    """
    own, place = ["partition", "key"], F.struct("value").alias("said")
    records = dedupe_records(messages.select(*own, "offset", "ts", "value")).where(F.col("key").isNotNull())
    tagged = records.select(*own, "offset", "ts", place, F.expr(f"`offset` div {int(bucket)}").alias("bucket"))
    inside = Window.partitionBy(*own, "bucket").orderBy("offset")
    # A null value equals a null value; the struct itself is null only before the first record.
    begins = F.lag("said").over(inside).isNull() | ~F.lag("said").over(inside).eqNullSafe(F.col("said"))
    numbered = tagged.withColumn("begins", begins.cast("int")).withColumn("run", F.sum("begins").over(inside))
    ends = {"first": F.min(F.struct("offset", "ts")), "last": F.max(F.struct("offset", "ts"))}
    pieces = numbered.groupBy(*own, "bucket", "run").agg(
        F.first("said").alias("said"), F.count("*").alias("repeats"), *[e.alias(name) for name, e in ends.items()]
    )
    # A run's pieces are the last of a bucket, whole buckets of one run, and the first of another.
    along = Window.partitionBy(*own).orderBy("bucket", "run")
    new = F.lag("said").over(along).isNull() | ~F.lag("said").over(along).eqNullSafe(F.col("said"))
    joined = pieces.withColumn("new", new.cast("int")).withColumn("run", F.sum("new").over(along))
    runs = joined.groupBy(*own, "run").agg(
        F.first("said").alias("said"), F.sum("repeats").alias("repeats"), F.min("first").alias("first"), F.max("last").alias("last")
    )
    return runs.select(
        *own, F.col("first.offset").alias("first_offset"), F.col("last.offset").alias("last_offset"), "said.value", "repeats",
        F.col("first.ts").alias("first_ts"), F.col("last.ts").alias("last_ts"),
    )


def template(text: Column) -> Column:
    """The text with `#` for every run of ASCII letters and digits that holds a digit."""
    return F.regexp_replace(text, "(?<![A-Za-z0-9])[A-Za-z]*+[0-9][A-Za-z0-9]*", "#")


def daily_templates(messages: DataFrame) -> DataFrame:
    """How many records, different texts and producers each message template has per day.

    A log line counts by its message, any other value by itself.
    """
    records = dedupe_records(messages.select("partition", "offset", "ts", "key", "value")).where(F.col("value").isNotNull())
    parsed = with_parsed(records, "_entry", decode_log_entry(F.col("value")))
    text = F.when(is_object(F.col("_entry")), F.coalesce("_entry.message", "value")).otherwise(F.col("value"))
    texts = parsed.select(utc_day(F.col("ts")).alias("day"), text.alias("text"), "key")
    # Equal texts of a producer are counted first, so the distinct counts work on few rows.
    equal = texts.groupBy("day", "text", "key").agg(F.count("*").alias("records"))
    return equal.groupBy("day", template(F.col("text")).alias("template")).agg(
        F.sum("records").alias("records"), F.count_distinct("text").alias("texts"), F.count_distinct("key").alias("producers")
    )


def silent_producers(spark: SparkSession, folder: str) -> DataFrame:
    return silences(read_topic(spark, folder, "messages"))


def collapse_repeated_messages(spark: SparkSession, folder: str) -> DataFrame:
    return collapsed_repeats(read_topic(spark, folder, "messages"))


def message_templates_daily(spark: SparkSession, folder: str) -> DataFrame:
    return daily_templates(read_topic(spark, folder, "messages"))
