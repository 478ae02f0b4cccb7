"""Moving whole topics: into a daily archive that holds each record once, and to more partitions."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from busline.functions.time import utc_day
from busline.operators.lateness import with_stream_time
from busline.operators.offsets import latest_positions, with_position_reached
from busline.operators.sequences import with_positions
from busline.schemas import ENVELOPE, TOPICS
from busline.session import result_folder
from busline.sources.topics import read_committed_offsets, read_topic, read_topics

ARCHIVED = StructType([*ENVELOPE.fields, StructField("topic", StringType()), StructField("day", DateType())])


def _files(spark: SparkSession, root: str):
    """Hadoop's path class and the file system that holds `root`."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    return path, path(root).getFileSystem(spark._jsc.hadoopConfiguration())


def archived(spark: SparkSession, root: str) -> DataFrame:
    """The records of an archive, with `topic` and `day`; none if there is no archive yet."""
    path, files = _files(spark, root)
    files.mkdirs(path(root))
    return spark.read.schema(ARCHIVED).parquet(root).select(*ARCHIVED.fieldNames())


def move_into_place(files, source, target) -> None:
    """Give a finished folder its final name, in one step."""
    files.mkdirs(target.getParent())
    if not files.rename(source, target):
        raise OSError(f"cannot rename {source} to {target}")


def archive(topics: DataFrame, root: str) -> None:
    """Add the records that an archive lacks to it, in one folder per topic and UTC day.

    A run writes to a hidden folder first and then moves its days in, one by one. If it dies midway, the
    next run adds what is missing; what the dead one left stays hidden. Only one run may write at a time.
    """
    spark, ids, days = topics.sparkSession, ["topic", "day", "partition", "offset"], ["topic", "day"]
    landed = topics.withColumn("day", utc_day(F.col("ts")))
    # Only the days that the new records belong to are looked up in the archive.
    touched = F.broadcast(landed.select(*days).distinct())
    held = archived(spark, root).join(touched, days, "left_semi").select(*ids)
    new = landed.join(held, ids, "left_anti").select(*ARCHIVED.fieldNames()).distinct()
    run = uuid4().hex
    attempt = f"{root.rstrip('/')}/_attempt-{run}"
    new.hint("rebalance", *days).write.partitionBy(*days).parquet(attempt)
    path, files = _files(spark, root)
    for folder in files.globStatus(path(f"{attempt}/topic=*/day=*")) or []:
        day = folder.getPath()
        move_into_place(files, day, path(f"{root.rstrip('/')}/{day.getParent().getName()}/{day.getName()}/run=r{run}"))


def manifest(records: DataFrame) -> DataFrame:
    """What an archive holds per topic, day and partition."""
    return records.groupBy("topic", "day", "partition").agg(
        F.count("*").alias("records"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("long").alias("value_bytes"),
    )


def spread(records: DataFrame, factor: int = 2) -> DataFrame:
    """The topic with `factor` times its partitions, each record once, with its old place beside the new.

    A key goes to the partition that its CRC-32 names, so its records stay together; records without a
    key go by their offset. New offsets follow arrival: the time that a record's old partition had
    reached with it, then its old place.
    """
    # Partitions are few, so this counts to one number on Spark's driver.
    partitions = factor * records.select("partition").distinct().count()
    target = F.pmod(F.coalesce(F.crc32("key"), F.col("offset")), F.lit(max(partitions, 1))).cast("int")
    timed = with_stream_time(records.select(*ENVELOPE.fieldNames()))
    arrived = timed.select(
        "key", "value", F.col("ts").alias("sent"), F.greatest("ts", "stream_time").alias("ts"), "partition", "offset", target.alias("target")
    )
    return with_positions(arrived, ["target"]).select(
        "key", "value", F.col("sent").alias("ts"), F.col("target").alias("partition"), (F.col("position") - 1).alias("offset"),
        F.col("partition").alias("old_partition"), F.col("offset").alias("old_offset"),
    )


def translated_positions(commits: DataFrame, moved: DataFrame) -> DataFrame:
    """Where each consumer of the old topic resumes in each partition of the `spread` one.

    That is at the first record it has not consumed; `replayed` counts those after it that it has.
    """
    old = latest_positions(commits).select("application_id", F.col("partition").alias("old_partition"), "position")
    placed = with_position_reached(moved.drop("key", "value", "ts"), old, ["old_partition"], "old_offset")
    spans = placed.groupBy("partition", "old_partition", "reached").agg(F.count("*").alias("records"), F.min("offset").alias("first"))
    # Every consumer gets every partition. The spans are counts, so this grows with partitions and consumers only.
    pairs = spans.crossJoin(F.broadcast(old.select("application_id").distinct()))
    known = pairs.join(F.broadcast(old), ["application_id", "old_partition"], "left")
    consumed = F.col("position").isNotNull() & F.coalesce(F.col("reached") < F.col("position"), F.lit(True))
    sums = known.groupBy("application_id", "partition").agg(
        F.min(F.when(~consumed, F.col("first"))).alias("unread"),
        F.sum("records").alias("records"),
        F.sum(F.when(consumed, F.col("records")).otherwise(0)).alias("consumed"),
    )
    # New offsets have no gaps: as many records lie below a position as it says, all of them consumed.
    position = F.coalesce("unread", "records")
    return sums.select("application_id", "partition", position.alias("position"), (F.col("consumed") - position).alias("replayed"))


def archive_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Archives the three topics and returns the archive's manifest."""
    root = result_folder(spark, "archive")
    archive(read_topics(spark, folder, TOPICS), root)
    return manifest(archived(spark, root))


def expand_topic_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the messages topic with twice its partitions and returns its consumers' new positions."""
    root = result_folder(spark, "expanded-messages")
    spread(read_topic(spark, folder, "messages")).write.parquet(root)
    commits = read_committed_offsets(spark, folder).where(F.col("topic") == "messages")
    return translated_positions(commits, spark.read.parquet(root))
