"""Reading the tables that the named jobs work on."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


BATCH_BYTES = 8 << 20


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def in_small_batches(spark: SparkSession) -> None:
    """From now on, Python tasks of this session get about 8 MB of rows at a time, unless it has a limit of its own.

    By default 10,000 rows go together, up to 64 MB of long texts, of which both sides hold several copies.
    """
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    if limit not in spark.conf.getAll:
        spark.conf.set(limit, BATCH_BYTES)


def row_id() -> Column:
    """The `doc_id`, or for rows without one a number made from the text, from 2^62 on: equal texts share it."""
    made = F.xxhash64(F.coalesce("text", F.lit(""))).bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    return F.coalesce("doc_id", made)


def tokenizer_definition(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """A vocabulary file's content, which travels to the executors with the job (1-2 MB)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder's path on the storage that all executors share (spark.checkpoint.dir)."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = os.path.join(os.environ.get("TMPDIR", "/tmp"), "checkpoints")
    from uuid import uuid4

    return f"{base.rstrip('/')}/{name}-{uuid4().hex}"


def written(frame: DataFrame, name: str) -> DataFrame:
    """The frame, computed once and kept as Parquet in the shared folder, so lost executors cost nothing."""
    path = shared_folder(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def with_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose `doc_id` is among `ids`; most others are left out before anything is shuffled.

    The ids set bits of a map of at most 2 MB, which every task gets. Past some ten million ids it lets
    more rows through to the join, which decides.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 24))
    bit = F.expr("bit_or(shiftleft(1L, cast(place & 63 as int)))")
    marks = ids.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("word")).agg(bit.alias("marks"))
    probed = rows.withColumn("place", place).join(F.broadcast(marks), F.expr("word = shiftright(place, 6) and getbit(marks, cast(place & 63 as int)) = 1"), "left_semi")
    return probed.drop("place").join(ids, "doc_id", "left_semi")


def shards_of(texts: DataFrame, size: int) -> int:
    """How many shards of about `size` bytes of text a table needs, so that they don't grow with it."""
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(1, -(-total // size))
