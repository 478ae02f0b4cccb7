"""The records each job publishes for downstream consumers: topic, key and JSON value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from busline.functions.json import encode_json
from busline.functions.time import utc_instant
from busline.plans import batches, deliveries, messages
from busline.sources.broker import broker_records
from busline.sources.topics import read_topic

# Output topics of the publishing jobs.
MARKED_TOPIC = "messages-processed"
LOG_BATCH_TOPIC = "log-batches"
DELIVERY_BATCH_TOPIC = "delivery-batches"
DUE_DELIVERY_TOPIC = "delivery-results"


def outgoing_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record the message and delivery jobs publish, as (topic, key, value)."""
    msgs = read_topic(spark, folder, "messages")
    requests = read_topic(spark, folder, "delivery_requests")
    sent = read_topic(spark, folder, "delivery_batches")
    marked = messages.mark_processed(msgs)
    logs = messages.log_batches(msgs, "10 seconds")
    queued = deliveries.queue_batches(requests)
    due = batches.due_deliveries(sent, utc_instant(batches.AS_OF))
    return (
        broker_records(marked, MARKED_TOPIC, F.col("key"), encode_json(F.struct("value")))
        .unionByName(broker_records(logs, LOG_BATCH_TOPIC, F.col("window_key"), F.col("batch_json")))
        .unionByName(
            broker_records(queued, DELIVERY_BATCH_TOPIC, F.col("window_key"), F.col("batch_json"))
        )
        .unionByName(broker_records(due, DUE_DELIVERY_TOPIC, F.col("uuid"), F.col("result_json")))
    )
