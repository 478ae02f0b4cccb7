"""Near-duplicate documents by circulant MinHash, confirmed by their exact Jaccard similarity.

A document is the set of its distinct word shingles. All signature coordinates come from two
permutations of the 32-bit numbers: the first spreads the shingles, the second gives coordinate k
after a circular shift by k. Documents that agree in a band of coordinates are candidates; with
32 bands of 4, two documents of similarity 0.8 fail to meet with a probability below 1 in 10 million.

Documents with equal sets are one class and are compared as one. In each bucket every class is first
compared with the smallest, the hub; of those that this leaves apart, only pairs that can be similar
by what they share with the hub are compared, so a large group of near copies costs about as many
comparisons as it has members. Two bits of every coordinate tell which of those pairs are far from
similar: a similar pair is taken for one with a probability of about 1 in a million. Links are confirmed
on whole sets, and each group is a connected component of links.

A text with fewer words than a shingle is one shingle; a text without words, or null, is linked with
nothing. Upper-case A-Z counts as lower case. Repeated rows are copies of each other. Rows without a
`doc_id` are compared under a number made from their text, which comes after usual ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from math import floor, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from busline.llm.components import components
from busline.llm.tables import row_id, table, with_ids, written
from busline.llm.words import Words, in_parts, mixed

SHINGLE_WORDS = 5
PERCENT = 80
BANDS, ROWS = 32, 4
SLICE_BYTES = 1 << 21
_SHIFTS = np.arange(BANDS * ROWS, dtype=np.uint32)[:, None]


def _permuted(x: np.ndarray, first: int, second: int) -> np.ndarray:
    """A permutation of the 32-bit numbers, in place."""
    for shift, factor in ((16, first), (15, second)):
        x ^= x >> np.uint32(shift)
        x *= np.uint32(factor)
    x ^= x >> np.uint32(16)
    return x


def signature(shingles: np.ndarray) -> np.ndarray:
    """The circulant MinHash coordinates of a non-empty set of 64-bit shingle hashes."""
    spread = _permuted((shingles >> np.uint64(32)).astype(np.uint32), 0x7FEB352D, 0x846CA68B)
    least = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    for begin in range(0, len(spread), 2048):
        shifted = spread[None, begin : begin + 2048] + _SHIFTS
        np.minimum(least, _permuted(shifted, 0x21F0AAAD, 0x735A2D97).min(axis=1), out=least)
    return least


def sketch(least: np.ndarray) -> np.ndarray:
    """The lowest two bits of every coordinate of a signature, 32 coordinates to a number."""
    bits = (least & np.uint32(3)).astype(np.uint64).reshape(-1, 32) << np.arange(0, 64, 2, dtype=np.uint64)
    return np.bitwise_or.reduce(bits, axis=1).view(np.int64)


def sketches_near(percent: int) -> str:
    """SQL: whether the sketches of `x` and `y` agree as often as those of similar sets, give or take five deviations."""
    size = BANDS * ROWS
    chance = percent / 100 + (1 - percent / 100) / 4
    least = floor(size * chance - 5 * sqrt(size * chance * (1 - chance)))
    unlike = [f"(x.sketch[{i}] ^ y.sketch[{i}])" for i in range(size // 32)]
    counts = [f"bit_count(({z} | shiftrightunsigned({z}, 1)) & {0x5555555555555555}L)" for z in unlike]
    return f"{' + '.join(counts)} <= {size - least}"


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes."""
    words = Words(texts, lower=True)
    windows, bounds = words.windows(size), words.bounds
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if 0 < end - start < size:
            few = np.frombuffer(blake2b(words.hashes[start:end].tobytes(), digest_size=8).digest(), np.uint64)
            yield few
        else:
            yield np.unique(windows[start : max(start, end - size + 1)])


def signatures(documents: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """Per document, the size and a digest of its shingle set, a key for each of its bands, its sketch, and the id it was `given`."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salts = np.arange(BANDS, dtype=np.uint64) << np.uint64(32)
        for batch in (part for batch in batches for part in in_parts(batch, 1, SLICE_BYTES)):
            counts, digests, bands, sketches = [], [], [], []
            for shingles in shingle_sets(batch.column(1), size):
                counts.append(len(shingles))
                digests.append(blake2b(shingles.tobytes(), digest_size=16).digest())
                keys = np.zeros(BANDS if len(shingles) else 0, np.uint64)
                least = signature(shingles) if len(shingles) else np.zeros(0, np.uint32)
                if len(shingles):
                    for row in least.reshape(BANDS, ROWS).T:
                        keys = mixed(keys + row + salts)
                bands.append(keys.view(np.int64))
                sketches.append(sketch(least))
            lists = [pa.array(c, pa.list_(pa.int64())) for c in (bands, sketches)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()), *lists, batch.column(2)],
                ["doc_id", "n_shingles", "digest", "bands", "sketch", "given"],
            )

    rows = documents.select(row_id().alias("id"), "text", F.col("doc_id").cast("long"))
    return rows.mapInArrow(signed, "doc_id long, n_shingles long, digest binary, bands array<long>, sketch array<long>, given long")


def sets_of(documents: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """The whole shingle sets of the documents whose `doc_id` is among `ids`."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for batch in batches for part in in_parts(batch, 1, SLICE_BYTES)):
            sets = [s.view(np.int64) for s in shingle_sets(batch.column(1), size)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "shingles"])

    wanted = with_ids(documents.select(row_id().alias("doc_id"), "text"), ids)
    return wanted.mapInArrow(listed, "doc_id long, shingles array<long>")


def compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs `a`, `b` with their set sizes `n_a`, `n_b`, their intersection's size `common`, and both sets."""
    one = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a"), F.size("shingles").alias("n_a"))
    other = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b"), F.size("shingles").alias("n_b"))
    # Many pairs share their `a`: its set is read once for all, and only the others' sets travel to it.
    return pairs.join(other, "b").join(one, "a").withColumn("common", F.size(F.array_intersect("of_a", "of_b")))


def _similar(percent: int) -> Column:
    return F.col("common") * 100 >= (F.col("n_a") + F.col("n_b") - F.col("common")) * percent


def _left_apart(to_hub: DataFrame, found: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs that could still be similar, of documents of one hub that lie in different components.

    The shingles that two documents share lie in their hub's set or outside it. Either what each shares
    with the hub is alone enough, or both hold some number of common shingles outside. With those in
    order of their frequency around the hub, one of them then comes at least that number of places
    before the most frequent end of either's list. All other pairs are ruled out without comparing, and so
    are those whose sketches differ too much.
    """
    names = found.select(F.col("node"), F.col("component"))
    named = (
        to_hub.join(names.select(F.col("node").alias("b"), F.col("component").alias("own")), "b", "left")
        .join(names.select(F.col("node").alias("a"), F.col("component").alias("main")), "a", "left")
        .withColumn("own", F.coalesce("own", "b"))
        .withColumn("apart", F.col("own") != F.coalesce("main", "a"))
    )
    smallest = named.groupBy("a").agg(F.min("n_b").alias("least")).join(named.where("apart").select("a").distinct(), "a", "left_semi")
    members = written(named.join(smallest, "a").join(sketches, "b"), "members")
    needed = F.greatest(F.lit(1), F.ceil((F.col("n_b") + F.col("least")) * percent / (100 + percent)).cast("int") - F.col("common"))
    each = members.select("a", "b", "own", "apart", "sketch", needed.alias("needed"), F.explode("outside").alias("token"))
    often = each.groupBy("a", "token").agg(F.count("*").alias("times")).where("times > 1")
    place = F.row_number().over(W.partitionBy("a", "b").orderBy(F.desc("times"), "token"))
    tokens = written(each.join(often, ["a", "token"]).withColumn("place", place).where("place >= needed"), "outside-shingles")
    near = sketches_near(percent)
    outside = tokens.where("apart").alias("x").join(tokens.alias("y"), F.expr(f"x.a = y.a and x.token = y.token and x.own <> y.own and {near}"))
    enough = f"least(x.common, y.common) * (100 + {percent}) >= (x.n_b + y.n_b) * {percent}"
    able = members.where(F.expr(f"apart and common * (100 + {percent}) >= (n_b + least) * {percent}"))
    inside = able.alias("x").join(members.alias("y"), F.expr(f"x.a = y.a and x.own <> y.own and {enough} and {near}"))
    ends = [F.least("x.b", "y.b").alias("a"), F.greatest("x.b", "y.b").alias("b")]
    return outside.select(*ends).union(inside.select(*ends)).distinct()


def near_duplicates(documents: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Per document `n_shingles`, `component_id` (the smallest doc_id that links reach) and `kept`."""
    signed = written(signatures(documents, size), "signatures")
    # Of documents with equal sets the smallest stands for all; its sets are read from its own text.
    classes = written(
        signed.where("n_shingles > 0").groupBy("digest").agg(F.min(F.struct("doc_id", "n_shingles", "bands", "sketch")).alias("first")).select("digest", "first.*"),
        "classes",
    )
    in_bands = classes.select("doc_id", F.explode("bands").alias("band"))
    shared = in_bands.groupBy("band").agg(F.count("*").alias("members"), F.min("doc_id").alias("hub")).where("members > 1")
    buckets = written(in_bands.join(shared.select("band", "hub"), "band").select("doc_id", "hub").distinct(), "buckets")
    sets = written(sets_of(documents, buckets.select("doc_id").distinct(), size).dropDuplicates(["doc_id"]), "shingle-sets")

    pairs = buckets.where("doc_id > hub").select(F.col("hub").alias("a"), F.col("doc_id").alias("b"))
    outside = F.array_except("of_b", "of_a").alias("outside")
    to_hub = written(compared(pairs, sets).select("a", "b", "n_a", "n_b", "common", outside), "to-hubs")
    links = to_hub.where(_similar(percent)).select("a", "b")
    sketches = classes.select(F.col("doc_id").alias("b"), "sketch")
    rest = compared(_left_apart(to_hub, components(links), sketches, percent), sets).where(_similar(percent)).select("a", "b")
    found = components(links.union(rest))
    reached = classes.join(found, F.col("doc_id") == F.col("node"), "left").select("digest", F.coalesce("component", "doc_id").alias("component"))
    component = F.coalesce("component", "doc_id")
    return signed.join(reached, "digest", "left").select(
        F.col("given").alias("doc_id"), "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their four-word shingles."""
    return near_duplicates(table(spark, folder, "documents"), size=4)
