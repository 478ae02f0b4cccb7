"""From raw documents to packed training sequences: five stages, each written before the next reads it.

    quality classifier -> near-duplicates -> repeated passages -> source weights -> packing

Each stage takes the session, what its predecessor kept and the folder of tables, and all but the
last return the columns of `documents`. Documents without a `doc_id` get one made from their text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from busline.llm import minhash, mixing, packing, passages, perplexity
from busline.llm.tables import in_small_batches, row_id, table, tokenizer_definition, written


def of_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose perplexity and toxicity are usual for good text of their language."""
    in_small_batches(spark)
    docs = docs.withColumn("doc_id", row_id())
    rejected = perplexity.classified(docs, table(spark, folder, "labels")).where("not kept").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares at least 80 % of its five-word shingles: the smallest id, one row of it."""
    in_small_batches(spark)
    docs = docs.withColumn("doc_id", row_id())
    kept = minhash.near_duplicates(docs).where("kept").select("doc_id").distinct()
    # A repeated row left here would lose its text as a repeated passage.
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The same documents without passages of 50 words or more that occur anywhere else."""
    in_small_batches(spark)
    kept = passages.without_repeats(docs)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mixed_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mix takes it: not at all, once, or up to three times."""
    chosen = mixing.mix(docs.withColumn("size", mixing.word_count(F.col("text"))))
    copies = F.explode(F.sequence(F.lit(1), F.col("copies")))
    return chosen.where("copies > 0").select(*docs.columns, copies.alias("copy")).drop("copy")


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document stands in the training sequences."""
    in_small_batches(spark)
    return packing.pack(docs, tokenizer_definition())


STAGES = [
    ("quality", of_good_quality),
    ("near-duplicates", without_near_duplicates),
    ("passages", without_repeated_passages),
    ("source weights", mixed_to_weights),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over `documents`; returns the last one's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
