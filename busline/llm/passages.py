"""Removing passages that occur more than once, in one document or in several.

A window is a number of consecutive words of one document. Every word is removed that lies in a
window whose words also start anywhere else. The search goes in two steps:

1. Reference blocks of half a window's length, one behind another, are indexed, and every rolling
   window of that length probes them. A repeated window always holds a whole reference block that a
   window elsewhere equals, so all other places are ruled out by short hashes alone.
2. Around each hit, the windows that hold the block are compared on their full length, which
   extends the hit word by word to the whole repeated passage.

Hashes are dealt to shards that count them. What a task already knows to repeat it does not send, so
a passage of any frequency puts only a row or two per task into its shard. Texts without a repeat,
empty and null texts stay as they are; repeated rows are repeats of each other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from busline.llm.mixing import word_count
from busline.llm.tables import row_id, table, written
from busline.llm.words import WORD, Words, from_planes, in_parts, to_planes

WINDOW_WORDS = 50
_WORDS = re.compile(WORD.encode())
_HASHED = "shard int, hashes binary, docs binary, places binary, known boolean"
_PLACES = "part int, docs binary, places binary"


def _dealt(hashes: np.ndarray, docs: np.ndarray, places: np.ndarray, shards: int, known: bool) -> Iterator[tuple]:
    """Rows of a frame that `_HASHED` describes, a shard each."""
    shard = (hashes % np.uint64(shards)).astype(np.int64)
    order = np.lexsort((hashes, shard))
    cuts = np.searchsorted(shard[order], np.arange(shards + 1))
    for number in np.flatnonzero(np.diff(cuts)).tolist():
        own = order[cuts[number] : cuts[number + 1]]
        yield number, to_planes(hashes[own]), to_planes(docs[own]), to_planes(places[own].astype(np.int32)), known


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.bool_()]
    return pa.RecordBatch.from_arrays(
        [pa.array(list(c), k) for c, k in zip(zip(*rows) if rows else [[]] * 5, kinds)], ["shard", "hashes", "docs", "places", "known"]
    )


def _probes(documents: DataFrame, size: int, shards: int) -> DataFrame:
    """Short hashes of all rolling windows (without places), and the reference blocks that they probe."""

    def dealt(ids: np.ndarray, texts: pa.Array) -> pa.RecordBatch:
        words = Words(texts)
        hashes, whole, bounds = words.windows(size), words.whole(size), words.bounds
        del words
        counts = np.diff(bounds) // size
        doc = np.repeat(np.arange(len(ids)), counts)
        blocks = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
        own, block = ids[doc], hashes[bounds[doc] + blocks * size]
        hashes = hashes[whole]
        hashes.sort()
        again = hashes[1:][hashes[1:] == hashes[:-1]]
        at = np.searchsorted(again, block)
        known = again[np.minimum(at, len(again) - 1)] == block if len(again) else np.zeros(len(at), bool)
        rows = list(_dealt(block[~known], own[~known], blocks[~known], shards, False))
        rows += _dealt(block[known], own[known], blocks[known], shards, True)
        # Two of each window are enough to know that it repeats.
        few = np.ones(len(hashes), bool)
        few[2:] = hashes[2:] != hashes[:-2]
        hashes = hashes[few]
        kind = np.min_scalar_type(shards)
        shard = (hashes % np.uint64(shards)).astype(kind)
        short = (hashes >> np.uint64(32)).astype(np.uint32)
        del hashes
        order = np.argsort(shard, kind="stable")
        cuts = np.searchsorted(shard[order], np.arange(shards + 1, dtype=kind))
        for number in np.flatnonzero(np.diff(cuts)).tolist():
            ordered = short[order[cuts[number] : cuts[number + 1]]]
            rows.append((number, to_planes(np.diff(ordered, prepend=np.uint32(0))), None, None, False))
        return _batch(rows)

    def probed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for batch in batches for part in in_parts(batch, 1)):
            yield dealt(batch.column(0).to_numpy(zero_copy_only=False), batch.column(1))

    return documents.select("doc_id", "text").mapInArrow(probed, _HASHED)


def _hits(rows: pd.DataFrame, again: np.ndarray, short: bool, shards: int) -> pd.DataFrame:
    """The places of a shard that are known to repeat or whose hash is in `again`, dealt by document."""
    docs = np.concatenate([from_planes(d, np.int64) for d in rows["docs"]] or [np.zeros(0, np.int64)])
    places = np.concatenate([from_planes(p, np.int32) for p in rows["places"]] or [np.zeros(0, np.int32)])
    hashes = np.concatenate([from_planes(h, np.uint64) for h in rows["hashes"]] or [np.zeros(0, np.uint64)])
    known = np.repeat(rows["known"].to_numpy(bool), [len(d) // 8 for d in rows["docs"]])
    hashes = (hashes >> np.uint64(32)).astype(np.uint32) if short else hashes
    hit = known | (again[np.searchsorted(again, hashes) % len(again)] == hashes) if len(again) else known
    docs, places = docs[hit], places[hit]
    part = docs % shards
    order = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[order], np.arange(shards + 1))
    found = [(n, order[cuts[n] : cuts[n + 1]]) for n in np.flatnonzero(np.diff(cuts)).tolist()]
    return pd.DataFrame([(n, to_planes(docs[o]), to_planes(places[o])) for n, o in found], columns=["part", "docs", "places"])


def _gathered(rows: pd.DataFrame) -> pd.DataFrame:
    """A row per document with its places, as 32-bit numbers."""
    docs = np.concatenate([from_planes(d, np.int64) for d in rows["docs"]])
    places = np.concatenate([from_planes(p, np.int32) for p in rows["places"]])
    order = np.argsort(docs, kind="stable")
    ids, cuts = np.unique(docs[order], return_index=True)
    return pd.DataFrame({"doc_id": ids, "places": [p.tobytes() for p in np.split(places[order], cuts[1:])]})


def _repeats(shards: int, short: bool):
    def repeated(rows: pd.DataFrame) -> pd.DataFrame:
        """The places of one shard whose hash occurs more than once in it."""
        placed = rows["docs"].notna()
        if short:
            hashes = [np.cumsum(from_planes(h, np.uint32), dtype=np.uint32) for h in rows["hashes"][~placed]]
        else:
            hashes = [from_planes(h, np.uint64) for h in rows["hashes"][~placed | ~rows["known"].astype(bool)]]
        ordered = np.sort(np.concatenate(hashes)) if hashes else np.zeros(0, np.uint64)
        return _hits(rows[placed], np.unique(ordered[1:][ordered[1:] == ordered[:-1]]), short, shards)

    return repeated


def _by_document(hashed: DataFrame, shards: int, short: bool) -> DataFrame:
    """`doc_id` and `places` of what repeats; shards and documents meet in packed rows."""
    found = hashed.groupBy("shard").applyInPandas(_repeats(shards, short), _PLACES)
    return found.groupBy("part").applyInPandas(_gathered, "doc_id long, places binary")


def _extended(hits: DataFrame, window: int, block: int, shards: int) -> DataFrame:
    """Hashes and places of all whole windows that hold a repeated reference block (`places`)."""

    def dealt(ids: np.ndarray, texts: pa.Array, places: pa.Array) -> pa.RecordBatch:
        words = Words(texts)
        hit = np.zeros(len(words.hashes) + 2 * block, bool)
        for begin, blocks in zip(words.bounds[:-1].tolist(), places.to_pylist()):
            hit[begin + np.frombuffer(blocks, np.int32) * block] = True
        # A window's first whole block starts up to block - 1 words after the window does.
        sums = np.cumsum(hit, dtype=np.int32)
        near = sums[block - 1 : block - 1 + len(words.hashes)] - np.append(np.int32(0), sums)[: len(words.hashes)] > 0
        at = np.flatnonzero(near & words.whole(window))
        hashes, bounds = words.windows(window)[at], words.bounds
        del words, hit, sums, near
        doc = np.searchsorted(bounds, at, "right") - 1
        place, own = (at - bounds[doc]).astype(np.int32), ids[doc]
        del at, doc
        order = np.argsort(hashes, kind="stable")
        same = hashes[order][1:] == hashes[order][:-1]
        known = np.zeros(len(hashes), bool)
        known[order] = np.append(same, False) | np.append(False, same) if len(hashes) else False
        first = np.zeros(len(hashes), bool)
        first[order[:1]], first[order[1:]] = True, ~same
        del order, same
        rows = list(_dealt(hashes[~known], own[~known], place[~known], shards, False))
        rows += _dealt(hashes[known], own[known], place[known], shards, True)
        # One of each known window tells the shard's others.
        told = known & first
        rows += [(s, h, None, None, True) for s, h, _, _, _ in _dealt(hashes[told], own[told], place[told], shards, True)]
        return _batch(rows)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for batch in batches for part in in_parts(batch, 1)):
            yield dealt(batch.column(0).to_numpy(zero_copy_only=False), batch.column(1), batch.column(2))

    return hits.select("doc_id", "text", "places").mapInArrow(hashed, _HASHED)


def repeated_windows(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """`doc_id` and `places` of documents with repeats: the word numbers at which a repeated window starts."""
    shards = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block = (window + 1) // 2
    hits = written(_by_document(_probes(documents, block, shards), shards, short=True), "repeated-blocks")
    around = _extended(documents.select("doc_id", "text").join(hits, "doc_id"), window, block, shards)
    return written(_by_document(around, shards, short=False), "repeated-windows")


def _cut_out(text: str, starts: bytes, window: int) -> str:
    """The text without the words of the windows; each removed run goes with the space after it."""
    raw = text.encode()
    begins = np.array([m.start() for m in _WORDS.finditer(raw)] + [len(raw)])
    change = np.zeros(len(begins) + window, np.int64)
    at = np.unique(np.frombuffer(starts, np.int32))
    change[at] += 1
    change[at + window] -= 1
    gone = np.cumsum(change)[: len(begins) - 1] > 0
    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]])))
    cuts = [0, *begins[edges].tolist(), len(raw)]
    return b"".join(raw[a:b] for a, b in zip(cuts[::2], cuts[1::2])).decode()


def without_repeats(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The documents, their `text` without repeated passages of at least `window` words."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, starts: pd.Series) -> pd.Series:
        return pd.Series([t if s is None or t is None else _cut_out(t, s, window) for t, s in zip(texts, starts)], dtype=object)

    starts = repeated_windows(documents.select(row_id().alias("doc_id"), "text"), window).withColumnsRenamed({"doc_id": "repeated_id", "places": "repeated_starts"})
    joined = documents.join(starts, row_id() == F.col("repeated_id"), "left")
    return joined.withColumn("text", cut("text", "repeated_starts")).select(*documents.columns)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words, those in repeated passages of 35 words or more, and a digest of the others."""
    documents = table(spark, folder, "documents").select("doc_id", "text", word_count(F.col("text")).alias("n_words"))
    kept = without_repeats(documents, 35)
    plain = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", "n_words", (F.col("n_words") - word_count(F.col("text"))).alias("n_removed"), F.sha2(plain, 256).alias("kept_sha256"))
