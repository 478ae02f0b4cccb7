"""Phrases of two to four words that occur together more often than their parts suggest.

Texts are lower-cased (A-Z) and split at punctuation and line ends into pieces, and those into words.
All counts are taken from a weighted de Bruijn graph per language:

1. Its edges are the runs of four words, which join the nodes of their first and last three. Each slice
   of the corpus adds up its own edges.
2. Shorter counts follow from the flow: a run of three words occurs as often as the edges that leave it
   weigh, and once more for each piece that ends with it; and so on down to single words, and to the
   number of all words.
3. Slices deal their sums to shards by hash, where those of equal runs meet. A run of any frequency puts
   one entry per slice into its shard.
4. What is frequent is read back from one document that holds it. A phrase whose flow goes almost
   wholly into one longer phrase is a part of an unbranched path, and is left to the longer one.

Runs are told apart by 64-bit hashes, so at 10^12 different runs a count is off by a chance match
about once in 10^7. Texts without words and null texts have no phrases; a null language is `und`.
Repeated rows count each time.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from busline.llm.tables import row_id, shards_of, table, written
from busline.llm.words import Words, from_planes, in_parts, mixed, to_planes

LONGEST, LEAST_COUNT, PER_LANGUAGE = 4, 30, 2000
# A phrase is left to a longer one that has this percentage of its occurrences.
ABSORBED = 80
SHARD_BYTES, SLICE_BYTES = 8 << 20, 2 << 20
# What a task hands over at a time.
ENTRIES = 1 << 17
_BETWEEN_PIECES = np.isin(np.arange(256), [*b".,;:!?", *range(10, 14)])
_BETWEEN_WORDS = _BETWEEN_PIECES | np.isin(np.arange(256), [9, 32])
_FILTER = 1 << 16


class Runs:
    """The word runs of a batch of texts: for each word, how many words are `left` in its piece, itself included."""

    def __init__(self, texts: pa.Array, languages: list[str]) -> None:
        self.words = words = Words(texts, lower=True, spaces=_BETWEEN_WORDS)
        self.owner = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
        breaks = np.searchsorted(np.flatnonzero(_BETWEEN_PIECES[words.raw]), words.starts)
        count = len(words.starts)
        first = np.ones(count + 1, bool)
        first[1:-1] = (breaks[1:] != breaks[:-1]) | (self.owner[1:] != self.owner[:-1])
        edges = np.flatnonzero(first)
        self.left = np.repeat(edges[1:], np.diff(edges)) - np.arange(count)
        salts = {lang: int.from_bytes(blake2b(lang.encode(), digest_size=8).digest(), "little") for lang in set(languages)}
        self.salt = np.array([salts[lang] for lang in languages], np.uint64)[self.owner]

    def hashes(self, size: int) -> np.ndarray:
        """A hash of the language and the `size` words from each word on; of the language alone for 0."""
        own = self.salt + np.uint64(size)
        return mixed(own if size == 0 else own ^ self.words.windows(size))

    def text(self, at: int, size: int) -> str:
        return b" ".join(
            bytes(self.words.raw[a:b]) for a, b in zip(self.words.starts[at : at + size], self.words.ends[at : at + size])
        ).decode("utf-8", "replace").translate(_LOWER)


_LOWER = {c: c + 32 for c in range(65, 91)}


def _flows(runs: Runs) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each length from the longest to 0, the hashes of its distinct runs, one place of each and its count."""
    places, weights = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for size in range(LONGEST, -1, -1):
        ends = np.flatnonzero(runs.left >= size if size == LONGEST else runs.left == size)
        places, weights = np.append(places, ends), np.append(weights, np.ones(len(ends), np.int64))
        if not len(places):
            continue
        hashes = runs.hashes(size)[places]
        order = np.argsort(hashes)
        hashes = hashes[order]
        first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
        places, weights = places[order][first], np.add.reduceat(weights[order], first)
        yield hashes[first], places, weights


def _languages(column: pa.Array) -> list[str]:
    return ["und" if lang is None else lang for lang in column.to_pylist()]


def frequent_runs(documents: DataFrame, least: int) -> DataFrame:
    """Hash and `times` of runs of up to four words that occur `least` times in their language, and a document with each."""
    shards = shards_of(documents, SHARD_BYTES)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for batch in batches for part in in_parts(batch, 2, SLICE_BYTES)):
            runs, docs = Runs(batch.column(2), _languages(batch.column(1))), batch.column(0).to_numpy()
            sums = [(hashes, weights.astype(np.int32), docs[runs.owner[places]]) for hashes, places, weights in _flows(runs)]
            if not sums:
                continue
            hashes, weights, docs = map(np.concatenate, zip(*sums))
            del runs, sums
            shard = (hashes % np.uint64(shards)).astype(np.int32)
            order = np.argsort(shard, kind="stable")
            cuts, rows, entries = np.searchsorted(shard[order], np.arange(shards + 1)), [], 0
            filled = np.flatnonzero(np.diff(cuts)).tolist()
            for number in filled:
                own = order[cuts[number] : cuts[number + 1]]
                rows.append((number, to_planes(hashes[own]), to_planes(weights[own]), to_planes(docs[own])))
                entries += len(own)
                if entries >= ENTRIES or number == filled[-1]:
                    kinds = (pa.int32(), pa.binary(), pa.binary(), pa.binary())
                    yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(zip(*rows), kinds)], ["shard", "hashes", "times", "docs"])
                    rows, entries = [], 0

    def counted(shard: pd.DataFrame) -> pd.DataFrame:
        hashes = np.concatenate([from_planes(p, np.uint64) for p in shard["hashes"]])
        order = np.argsort(hashes)
        hashes = hashes[order]
        first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
        times = np.concatenate([from_planes(p, np.int32) for p in shard["times"]])[order].astype(np.int64)
        times = np.add.reduceat(times, first)
        docs = np.minimum.reduceat(np.concatenate([from_planes(p, np.int64) for p in shard["docs"]])[order], first)
        often = times >= least
        return pd.DataFrame({"hash": hashes[first][often].view(np.int64), "times": times[often], "doc_id": docs[often]})

    rows = documents.select(row_id().alias("doc_id"), "lang", "text")
    packed = rows.mapInArrow(dealt, "shard int, hashes binary, times binary, docs binary")
    return packed.groupBy("shard").applyInPandas(counted, "hash long, times long, doc_id long")


def with_texts(frequent: DataFrame, documents: DataFrame) -> DataFrame:
    """`lang`, `phrase`, `size` and `times` of frequent runs, read from the documents that were kept with them."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for batch in batches for part in in_parts(batch, 1, SLICE_BYTES)):
            languages = _languages(batch.column(0))
            runs, found = Runs(batch.column(1), languages), []
            wanted = batch.column(2).flatten()
            hashes, at = np.unique(wanted.field("hash").to_numpy().view(np.uint64), return_index=True)
            times = wanted.field("times").to_numpy()[at]
            for size in range(LONGEST + 1):
                places = np.flatnonzero(runs.left >= max(size, 1))
                own, first = np.unique(runs.hashes(size)[places], return_index=True)
                _, here, there = np.intersect1d(own, hashes, assume_unique=True, return_indices=True)
                for place, count in zip(places[first[here]].tolist(), times[there].tolist()):
                    found.append((languages[runs.owner[place]], runs.text(place, size), size, count))
            kinds = (pa.string(), pa.string(), pa.int32(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(zip(*found) if found else [[]] * 4, kinds)], ["lang", "phrase", "size", "times"])

    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(_FILTER)).alias("bucket")
    per_document = frequent.groupBy("doc_id").agg(F.collect_list(F.struct("hash", "times")).alias("runs"))
    # At most 65,536 numbers, which spare most texts the join where few documents are wanted.
    wanted = F.broadcast(frequent.select(bucket).distinct())
    rows = documents.select(row_id().alias("doc_id"), "lang", "text").withColumn("bucket", bucket).join(wanted, "bucket", "left_semi")
    texts = rows.join(per_document, "doc_id").select("lang", "text", "runs")
    return texts.mapInArrow(read, "lang string, phrase string, size int, times long").distinct()


def phrases(documents: DataFrame, least: int = LEAST_COUNT, per_language: int = PER_LANGUAGE) -> DataFrame:
    """The phrases of each language whose words belong together most, with a `score` of up to a million.

    A phrase that occurs `a` times is cut in two where its parts, which occur `l` and `r` times, give the
    lowest score, 2,000,000 * a / (l + r). Ties go to the first cut; equal scores are ranked by `a`, then by text.
    """
    frequent = written(frequent_runs(documents, least), "frequent-runs")
    runs = written(with_texts(frequent, documents), "phrases")
    words = F.split("phrase", " ")
    candidates = runs.where("size > 1").select("lang", "phrase", "size", F.col("times").alias("a"), words.alias("words"))

    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    cut = candidates.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cut = cut.select("lang", "phrase", "size", "a", "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
    times = lambda phrase, name: runs.select("lang", F.col("phrase").alias(phrase), F.col("times").alias(name))
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)").alias("score")
    scored = cut.join(times("first", "l"), ["lang", "first"]).join(times("rest", "r"), ["lang", "rest"]).withColumn("score", score)
    scored = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    places = F.expr("flatten(transform(sequence(2, size - 1), n -> transform(sequence(1, size - n + 1), i -> array_join(slice(words, i, n), ' '))))")
    inside = candidates.where("size > 2").select("lang", F.explode(places).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    absorbed = F.coalesce(F.expr(f"cast(longer as decimal(20, 0)) * 100 >= cast(a as decimal(20, 0)) * {ABSORBED}"), F.lit(False))
    kept = scored.join(inside, ["lang", "phrase"], "left").where(~absorbed)

    rank = F.row_number().over(W.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    ranked = kept.withColumn("rank", rank.cast("long")).where(F.col("rank") <= per_language)
    words_of = runs.where("size = 0").select("lang", F.col("times").alias("n"))
    return ranked.join(words_of, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", F.col("cut.score").cast("long").alias("score"))


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The first 2,000 phrases of each language of the documents."""
    return phrases(table(spark, folder, "documents").select("doc_id", "lang", "text"))
