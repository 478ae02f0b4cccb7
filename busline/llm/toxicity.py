"""Toxicity of texts by the word stems that toxic documents hold and others do not.

A stem is the first six bytes of a word, so that a word counts whatever its ending. For each language,
and for all together, it is counted how many toxic and how many trusted documents hold a stem. Its
weight is the logarithm of how much likelier a toxic document holds it, less two standard errors: what
a few documents show by chance weighs nothing. In scripts of wide characters, many of which set no
spaces, a stem starts at every character.

A text's score sums the weights of its stems, a repeated one by the logarithm of its count. Long
texts gather more by chance, so the sum is divided by the fourth root of the number of words.

Weights are learnt from all labelled documents up to about `LEARNT` toxic and as many others, and from a
random sample of that size where there are more. Their ids then fit into every task, so no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from busline.llm.tables import written
from busline.llm.words import LOWER, in_parts, text_bytes

STEM_BYTES = 6
LEAST_WEIGHT = 0.5
LEARNT = 100_000
SLICE_BYTES = 1 << 21
_LETTER = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
# The first lead byte of characters that take three bytes or more.
_WIDE = 0xE0


def stems(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The stem of every word as a number above 0, and the number of its text."""
    raw, bounds = text_bytes(texts)
    raw = LOWER[raw]
    solid = _LETTER[raw]
    first = solid.copy()
    first[1:] &= ~solid[:-1] | (raw[1:] >= _WIDE)
    begins = bounds[:-1][bounds[:-1] < len(raw)]
    first[begins] = solid[begins]
    at = np.flatnonzero(first)
    owner = np.searchsorted(bounds, at, "right") - 1
    stem, inside = np.zeros(len(at), np.int64), np.ones(len(at), bool)
    for i in range(STEM_BYTES):
        place = np.minimum(at + i, len(raw) - 1)
        inside &= (at + i < bounds[owner + 1]) & solid[place]
        stem |= np.where(inside, raw[place].astype(np.int64), 0) << (8 * i)
    return stem, owner


def _counted(labelled: DataFrame) -> DataFrame:
    """Per language and stem, how many `toxic` and `usual` documents hold it; stem 0 counts all documents."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for batch in batches for part in in_parts(batch, 1, SLICE_BYTES)):
            stem, owner = stems(batch.column(1))
            held = pd.DataFrame({"stem": np.append(stem, np.zeros(batch.num_rows, np.int64)), "owner": np.append(owner, np.arange(batch.num_rows))})
            held = held.drop_duplicates()
            held["lang"] = batch.column(0).to_pandas().to_numpy(object)[held["owner"]]
            held["toxic"] = batch.column(2).to_numpy(zero_copy_only=False).astype("int64")[held["owner"]]
            sums = held.groupby(["lang", "stem"], dropna=False)["toxic"].agg(["sum", "count"]).reset_index()
            columns = [pa.array(sums["lang"], pa.string(), from_pandas=True), *[pa.array(c, pa.int64()) for c in (sums["stem"], sums["sum"], sums["count"] - sums["sum"])]]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "stem", "toxic", "usual"])

    rows = labelled.select("lang", "text", "toxic").mapInArrow(counted, "lang string, stem long, toxic long, usual long")
    return rows.groupBy("lang", "stem").agg(F.sum("toxic").alias("toxic"), F.sum("usual").alias("usual"))


def _sample(labelled: DataFrame, size: int) -> DataFrame:
    """About `size` toxic and `size` other documents at most, chosen by a hash of their ids."""
    totals = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic"), size / max(size, totals.get(True, 0))).otherwise(size / max(size, totals.get(False, 0)))
    return labelled.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) < share * (1 << 30))


def _weights(counts: DataFrame) -> pd.DataFrame:
    """`lang`, `stem` and `weight` of the stems that tell toxic documents from others."""
    totals = counts.where("stem = 0").select(F.col("lang").alias("of"), F.col("toxic").alias("all_toxic"), F.col("usual").alias("all_usual"))
    share = lambda held, total: F.log((F.col(held) + 0.5) / (F.col(total) + 1))
    error = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("usual") + 0.5))
    weighed = counts.where("stem > 0 and toxic > 1").join(F.broadcast(totals), F.col("lang").eqNullSafe(F.col("of")))
    weight = share("toxic", "all_toxic") - share("usual", "all_usual") - 2 * error
    return weighed.select("lang", "stem", weight.alias("weight")).where(F.col("weight") > LEAST_WEIGHT).orderBy("stem").toPandas()


def toxic_words(documents: DataFrame, labelled: DataFrame, learnt: int = LEARNT) -> Column:
    """How toxic the words of `documents` are, learnt from those whose `doc_id` is in `labelled`, `toxic` or trusted.

    A stem weighs what it does in the text's language or in all together, whichever is more.
    """
    sample = _sample(labelled.select("doc_id", "toxic"), learnt)
    counts = written(_counted(documents.select("doc_id", "lang", "text").join(F.broadcast(sample), "doc_id")), "stem-counts")
    together = counts.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("usual").alias("usual")).withColumn("lang", F.lit(None).cast("string"))
    arrays = lambda rows: (rows["stem"].to_numpy(np.int64), rows["weight"].to_numpy(np.float64))
    general = arrays(_weights(together))
    special = {lang: arrays(rows) for lang, rows in _weights(counts).groupby("lang")}

    def weighed(stem: np.ndarray, model: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        known, weights = model
        if not len(known):
            return np.zeros(len(stem))
        at = np.minimum(np.searchsorted(known, stem), len(known) - 1)
        return np.where(known[at] == stem, weights[at], 0.0)

    def sums(texts: pa.Array, langs: np.ndarray) -> np.ndarray:
        stem, owner = stems(texts)
        weight, lang = weighed(stem, general), langs[owner]
        for name, model in special.items():
            own = np.flatnonzero(lang == name)
            weight[own] = np.maximum(weight[own], weighed(stem[own], model))
        hit = weight > 0
        times = pd.DataFrame({"owner": owner[hit], "stem": stem[hit], "weight": weight[hit]}).groupby(["owner", "stem"])["weight"].agg(["first", "size"])
        sums = np.bincount(times.index.get_level_values("owner").to_numpy(np.int64), times["first"] * (1 + np.log(times["size"])), len(texts))
        return sums / (np.bincount(owner, minlength=len(texts)) + 20) ** 0.25

    @F.arrow_udf("double")
    def scored(texts: pa.Array, langs: pa.Array) -> pa.Array:
        parts = in_parts(pa.RecordBatch.from_arrays([texts, langs], ["text", "lang"]), 0, SLICE_BYTES)
        return pa.array(np.concatenate([np.zeros(0), *(sums(p.column(0), p.column(1).to_pandas().to_numpy(object)) for p in parts)]))

    return scored("text", "lang")
