"""Read topic tables and broker topics as envelope DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from busline.schemas import COMMITTED_OFFSETS, ENVELOPE, TOPICS


def table_path(folder: str, name: str) -> str:
    """Location of a table stored as `<folder>/<name>.parquet`."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table of the landing folder, as stored."""
    return spark.read.parquet(table_path(folder, name))


def read_topic(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A topic table projected to the envelope (key, value, ts, partition, offset)."""
    table = read_table(spark, folder, name)
    return table.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in ENVELOPE.fields])


def read_topics(spark: SparkSession, folder: str, names=TOPICS) -> DataFrame:
    """Union of topic tables with a leading `topic` column holding each table's name."""
    frames = [read_topic(spark, folder, n).select(F.lit(n).alias("topic"), "*") for n in names]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def read_committed_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """The consumer position log."""
    table = read_table(spark, folder, "committed_offsets")
    return table.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in COMMITTED_OFFSETS.fields]
    )


def stream_topic(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of topic files (Parquet, envelope columns) read as a stream."""
    reader = spark.readStream.schema(ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def kafka_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    streaming: bool = True,
) -> DataFrame:
    """A broker topic as an envelope DataFrame (needs the Kafka connector on the classpath).

    Starting from the earliest offset matches a consumer that has never committed; a streaming query
    with a checkpoint resumes from its own committed offsets after a restart.
    """
    source = spark.readStream if streaming else spark.read
    raw = (
        source.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return raw.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("ts"),
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("long").alias("offset"),
    )
