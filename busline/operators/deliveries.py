"""Decoding and validation of delivery requests and delivery batches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from busline.functions.json import (
    decode_delivery,
    decode_delivery_batch,
    encode_json,
    is_object,
    read_windowed_key,
    with_parsed,
)
from busline.functions.time import parse_due_time
from busline.operators.records import dedupe_records


def decoded_requests(requests: DataFrame, dedupe: bool = True) -> DataFrame:
    """Delivery requests with the decoded fields, `is_object` and `due_at`, without copies unless
    `dedupe` is off (for callers that drop copies themselves or are not affected by them).

    Each value is parsed once; every later step reads the parsed columns.
    """
    unique = dedupe_records(requests) if dedupe else requests
    parsed = with_parsed(unique, "_d", decode_delivery(F.col("value")))
    return parsed.select(
        "key",
        "value",
        "ts",
        "partition",
        "offset",
        is_object(F.col("_d")).alias("is_object"),
        F.col("_d.uuid").alias("uuid"),
        F.col("_d.queue").alias("queue"),
        F.col("_d.context").alias("context"),
        F.col("_d.time").alias("time"),
        parse_due_time(F.col("_d.time")).alias("due_at"),
    )


def request_reject_reason(decoded: DataFrame) -> Column:
    """The first problem of a decoded request, or null when it can be processed."""
    return (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(~F.col("is_object"), F.lit("not_object"))
        .when(F.col("uuid").isNull(), F.lit("missing_uuid"))
        .when(F.col("queue").isNull(), F.lit("missing_queue"))
        .when(F.col("due_at").isNull(), F.lit("bad_time"))
    )


def accepted_versions(requests: DataFrame, dedupe: bool = True) -> DataFrame:
    """Requests that are one JSON object with a uuid: the versions a delayed-delivery job holds."""
    decoded = decoded_requests(requests, dedupe)
    return decoded.where(F.col("is_object") & F.col("uuid").isNotNull())


def decoded_batches(batches: DataFrame, dedupe: bool = True) -> DataFrame:
    """Batch records with `items` (array of deliveries, null when unreadable), without copies
    unless `dedupe` is off (for callers that remove copies on narrower columns later)."""
    unique = dedupe_records(batches) if dedupe else batches
    return unique.select(
        F.col("key").alias("batch_key"),
        "value",
        "ts",
        "partition",
        "offset",
        decode_delivery_batch(F.col("value")).alias("items"),
    )


def item_count(items: Column) -> Column:
    """Array length counting null items; null when the array is null."""
    return F.when(items.isNotNull(), F.size(items))


def batch_items(decoded: DataFrame) -> DataFrame:
    """One row per non-null item: record id, batch key, 0-based position and delivery fields."""
    exploded = decoded.select(
        "partition", "offset", "ts", "batch_key", F.posexplode("items").alias("position", "item")
    )
    return exploded.where(F.col("item").isNotNull()).select(
        "partition",
        "offset",
        "ts",
        "batch_key",
        F.col("position").cast("int").alias("position"),
        F.col("item.uuid").alias("uuid"),
        F.col("item.queue").alias("queue"),
        F.col("item.context").alias("context"),
        F.col("item.time").alias("time"),
        parse_due_time(F.col("item.time")).alias("due_at"),
        encode_json(F.col("item")).alias("result_json"),
    )


def batch_rejects(decoded: DataFrame) -> DataFrame:
    """Unreadable batch records (position null) and bad items inside batches, with the reason."""
    records = decoded.where(F.col("items").isNull()).select(
        "partition",
        "offset",
        F.lit(None).cast("int").alias("position"),
        F.when(F.col("value").isNull(), F.lit("null_value")).otherwise(F.lit("not_array")).alias("reason"),
        F.lit(None).cast("string").alias("uuid"),
    )
    items = decoded.select("partition", "offset", F.posexplode("items").alias("position", "item")).select(
        "partition",
        "offset",
        F.col("position").cast("int").alias("position"),
        F.when(F.col("item").isNull(), F.lit("null_item"))
        .when(parse_due_time(F.col("item.time")).isNull(), F.lit("bad_time"))
        .alias("reason"),
        F.col("item.uuid").alias("uuid"),
    )
    return records.unionByName(items.where(F.col("reason").isNotNull()))


def batch_queue(batch_key: Column) -> Column:
    """The queue named in a windowed batch key, or null."""
    return read_windowed_key(batch_key)["queue"]
