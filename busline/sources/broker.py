"""Publishing job results to broker topics.

Results become records with a string key and a JSON value. Writes go through Spark's Kafka sink,
which delivers at least once: a retried task or a restarted stream may write a record again, so
consumers must tolerate repeats (every published value carries its own identity in its key).
The Kafka connector must be on the classpath.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def broker_records(results: DataFrame, topic: str, key: Column, value: Column) -> DataFrame:
    """Records (topic, key, value) ready for the Kafka sink."""
    return results.select(
        F.lit(topic).alias("topic"), key.cast("string").alias("key"), value.cast("string").alias("value")
    )


def publish(records: DataFrame, bootstrap_servers: str) -> None:
    """Write (topic, key, value) records from a table."""
    records.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).save()


def publish_stream(
    records: DataFrame, bootstrap_servers: str, checkpoint: str, output_mode: str = "append"
) -> StreamingQuery:
    """Write (topic, key, value) records from a stream, resuming from its checkpoint."""
    return (
        records.writeStream.format("kafka")
        .outputMode(output_mode)
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("checkpointLocation", checkpoint)
        .start()
    )
