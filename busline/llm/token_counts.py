"""Token counts of whole documents.

A huge document is encoded as overlapping chunks, each with its tokens' offsets, so that neither the
encoder's memory nor its time grows faster than the text. Two neighbouring chunks are spliced where
both start a word of the split pattern at the same place: the pattern reads from left to right and
never looks back, so from there on the two encodings agree with that of the whole text. Where an
overlap holds no such place (say, one endless word), it is doubled until it does.

Null and empty texts have 0 tokens; repeated rows and further columns stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from busline.llm.byte_bpe import ByteBpe, byte_bpe
from busline.llm.tables import table, tokenizer_definition

CHUNK_CHARS = 65_536
OVERLAP_CHARS = 256


class Chunk(NamedTuple):
    start: int
    end: int
    #: Position in the text and token number of each word's first token.
    words: dict[int, int]
    ids: list[int]


def _encoded(encoder: ByteBpe, text: str, start: int, end: int) -> Chunk:
    found = encoder.tokenizer.encode(text[start:end], add_special_tokens=False)
    words, before = {}, None
    for number, (word, (at, _)) in enumerate(zip(found.word_ids, found.offsets)):
        if word != before:
            words.setdefault(start + at, number)
            before = word
    return Chunk(start, min(end, len(text)), words, found.ids)


def _common_start(left: Chunk, right: Chunk, after: int, margin: int) -> int | None:
    """The first place where both start a word, clear of the cut ends of either chunk."""
    return min((p for p in right.words if max(after, right.start) < p < left.end - margin and p in left.words), default=None)


def spliced_ids(encoder: ByteBpe, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> list[int]:
    """The ids of a whole text, from its overlapping chunks."""
    margin = max([2, *(len(s) + 1 for s in encoder.special)])
    left, out, kept = _encoded(encoder, text, 0, chunk + overlap), [], 0
    begin = chunk
    while left.end < len(text):
        right = _encoded(encoder, text, begin, begin + chunk + overlap)
        width = overlap
        while (cut := _common_start(left, right, kept, margin)) is None and left.end < len(text):
            width *= 2
            left = _encoded(encoder, text, left.start, begin + width)
            if right.end < left.end:
                right = _encoded(encoder, text, begin, left.end + overlap)
        if cut is None:
            break
        out += left.ids[left.words.get(kept, 0) : left.words[cut]]
        left, kept = right, cut
        begin = max(begin + chunk, right.end - overlap)
    return out + left.ids[left.words.get(kept, 0) :]


def token_count(text: Column, definition: str, chunk: int = CHUNK_CHARS) -> Column:
    """The number of tokens of a text column, given the content of a byte-level BPE vocabulary file."""

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = byte_bpe(definition)
        for texts in batches:
            yield pd.Series(
                [
                    0 if not t else len(encoder.encode(t)) // 4 if len(t) <= chunk else len(spliced_ids(encoder, t, chunk))
                    for t in texts
                ],
                dtype="int64",
            )

    return counted(text)


def document_token_counts(spark: SparkSession, folder: str, limit: int = 512) -> DataFrame:
    """Size and token count of every document, and whether it has more tokens than a model's window."""
    text = F.coalesce("text", F.lit(""))
    counted = table(spark, folder, "documents").select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"), token_count(text, tokenizer_definition()).alias("n_tokens")
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
