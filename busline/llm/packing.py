"""Packing tokenised documents into training sequences of a fixed length, by sums of squares.

Each document's rest (what is left of it after whole sequences) goes into the open sequence that
makes the sum of squares of the numbers of open sequences per residual gap smallest; longer rests go
first, and a new sequence is opened only for a rest that fits into none. That keeps all gaps in
stock, so that few sequences end with unused room. Documents are dealt by hash to shards of a
bounded size, and each shard packs its own in one task; a shard leaves a few sequences unfilled,
which is lost in its tens of thousands.

Null and empty texts are a single end token; repeated rows are packed as often as they occur.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from busline.llm.byte_bpe import byte_bpe
from busline.llm.tables import table, tokenizer_definition

SEQUENCE_TOKENS = 1024
END_ID = 2
SHARD_DOCUMENTS = 100_000


def token_pieces(documents: DataFrame, definition: str, length: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Per document (`doc_id`, `text`), its token count and its pieces' checksums.

    The ids end with `end_id`. A document longer than `length` is cut into pieces of that length,
    of which the first takes the rest. Checksums are CRC-32 over unsigned 32-bit ids.
    """
    end = np.array([end_id], "<u4").tobytes()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_bpe(definition)
        for batch in batches:
            counts, sums = [], []
            for text in batch.column(1).to_pylist():
                ids = memoryview((encoder.encode(text) if text else b"") + end)
                first = (len(ids) // 4 - 1) % length + 1
                cuts = [0, *range(first * 4, len(ids) + 1, length * 4)]
                counts.append(len(ids) // 4)
                sums.append([zlib.crc32(ids[a:b]) for a, b in zip(cuts, cuts[1:])])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(sums, pa.list_(pa.int64()))], ["doc_id", "n_tokens", "sums"]
            )

    return documents.select("doc_id", "text").mapInArrow(encoded, "doc_id long, n_tokens long, sums array<long>")


def sum_of_squares(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the place in it of each size (1 to capacity), taken in the given order."""
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    counts = np.zeros(capacity + 1)
    empty = np.full(capacity + 1, np.inf)
    empty[capacity] = 2 * len(sizes) + 2  # dearer than any open bin
    bins, places, used = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64), 0
    for item, size in enumerate(sizes.tolist()):
        # Half of the growth of the sum of squares, for each gap that the size fits.
        growth = counts[: capacity + 1 - size] + empty[size:]
        growth[0] -= 0.5
        gap = size + int(growth.argmin())
        if gap == capacity:
            bins[item], used = used, used + 1
        else:
            bins[item] = open_bins[gap].pop()
            counts[gap] -= 1
            empty[gap] = 1 - counts[gap] if open_bins[gap] else np.inf
        places[item] = capacity - gap
        if rest := gap - size:
            open_bins[rest].append(bins[item])
            counts[rest] += 1
            empty[rest] = 1 - counts[rest]
    return bins, places


def packed(pieces: DataFrame, shards: int, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of `token_pieces`: where it starts in its document, and its sequence and offset there."""

    def shard(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["n_tokens", "doc_id"], ascending=[False, True], kind="stable", ignore_index=True)
        tokens = rows["n_tokens"].to_numpy()
        first = (tokens - 1) % length + 1
        order = np.argsort(-first, kind="stable")
        bins, places = np.empty(len(rows), np.int64), np.empty(len(rows), np.int64)
        bins[order], places[order] = sum_of_squares(first[order], length)
        n = (tokens - 1) // length + 1
        row, piece = np.repeat(np.arange(len(rows)), n), np.arange(n.sum()) - np.repeat(n.cumsum() - n, n)
        later = piece > 0
        sequence = bins[row]
        sequence[later] = bins.max() + 1 + np.arange(later.sum())
        return pd.DataFrame(
            {
                "doc_id": rows["doc_id"].to_numpy()[row],
                "piece": piece.astype("int32"),
                "start": np.where(later, first[row] + (piece - 1) * length, 0),
                "length": np.where(later, length, first[row]),
                "ids_crc32": np.concatenate(rows["sums"].to_numpy()).astype("int64"),
                "sequence_id": sequence + (int(rows["shard"].iloc[0]) << 40),
                "offset": np.where(later, 0, places[row]),
            }
        )

    dealt = pieces.withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int"))
    return dealt.groupBy("shard").applyInPandas(
        shard, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )


def pack(documents: DataFrame, definition: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise and pack documents; the number of shards follows their number."""
    shards = documents.count() // SHARD_DOCUMENTS + 1
    return packed(token_pieces(documents, definition, length), shards, length)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens."""
    return pack(table(spark, folder, "documents"), tokenizer_definition())
