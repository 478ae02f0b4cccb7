"""Mixing sources to target weights, counted in words.

Each source takes whole documents until its words meet its target. A target above the source's size
first takes every document as often as it fits. The budget that remains is a subset-sum problem over
the number of documents of each exact length: an even share over all lengths is taken first, and
dynamic programming over what is left (a bounded knapsack) fills the last few thousand words as
exactly as lengths allow. Which documents of a length are taken is decided by a seeded hash, so
reruns agree. Only the counts per source and length meet in one task, never the documents.

A null source is a source of its own, the last in order. Documents without words have size 0 and are
taken 0 times. Repeated rows count, and are taken, row by row.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from busline.llm.tables import table, written
from busline.llm.words import WORD

WEIGHTS = (5, 2, 1)
LARGEST_MULTIPLE = 3
DYNAMIC_WORDS = 20_000


def word_count(text: Column) -> Column:
    """Runs of characters other than spaces; each starts the text or follows a space."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: dict[str | None, int], weights: tuple[float, ...] = WEIGHTS, multiple: float = LARGEST_MULTIPLE) -> dict[str | None, float]:
    """Shares of the sum of all sizes by repeating weights; what exceeds a source's limit is shared anew."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    targets, open_ = {s: 0.0 for s in names}, [s for s in names if sizes[s]]
    left = float(sum(sizes.values()))
    while open_:
        share = left / sum(weight[s] for s in open_)
        if not (full := [s for s in open_ if share * weight[s] > multiple * sizes[s]]):
            return targets | {s: share * weight[s] for s in open_}
        for s in full:
            targets[s] = float(multiple * sizes[s])
            left -= targets[s]
        open_ = [s for s in open_ if s not in full]
    return targets


def fitted_counts(lengths: np.ndarray, counts: np.ndarray, budget: int, dynamic: int = DYNAMIC_WORDS) -> np.ndarray:
    """How many documents of each length to take so that their words come nearest to the budget."""
    total = int(lengths @ counts)
    if budget >= total:
        return counts.copy()
    # An even share over all lengths, which leaves a budget that is large enough to choose from.
    share = max(0, budget - dynamic // 2) / max(1, total)
    taken = np.diff(np.floor(np.cumsum(counts) * share).astype(np.int64), prepend=0)
    while (rest := budget - int(lengths @ taken)) < 0:
        taken[np.flatnonzero(taken)[lengths[taken > 0].argmax()]] -= 1
    # Copies of a length are offered in lots of 1, 2, 4, ...; each sum remembers the lot that first reached it.
    limit = 2 * rest
    reached, lots = np.full(limit + 1, -1), []
    reached[0] = 0
    for i in np.argsort(-lengths, kind="stable"):
        spare, lot = min(int(counts[i] - taken[i]), limit // int(lengths[i])), 1
        while spare > 0 and reached[rest] < 0:
            lot = min(lot, spare)
            words = lot * int(lengths[i])
            lots.append((i, lot, words))
            new = np.flatnonzero((reached[words:] < 0) & (reached[: limit + 1 - words] >= 0)) + words
            reached[new] = len(lots)
            spare, lot = spare - lot, lot * 2
    sums = np.flatnonzero(reached >= 0)
    at = int(sums[np.abs(sums - rest).argmin()])
    while at:
        i, lot, words = lots[reached[at] - 1]
        taken[i] += lot
        at -= words
    return taken


def _plan(lengths: pd.DataFrame) -> pd.DataFrame:
    """For one source's lengths: whole passes over the source, and documents taken once more."""
    lengths = lengths.sort_values("size", ignore_index=True)  # rows come in any order
    size, target = int(lengths["source_size"].iloc[0]), float(lengths["target"].iloc[0])
    passes = int(target // size)
    extra = fitted_counts(lengths["size"].to_numpy(), lengths["documents"].to_numpy(), round(target - passes * size))
    return lengths[["source", "size"]].assign(passes=passes, extra=extra)


def mix(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, multiple: float = LARGEST_MULTIPLE, seed: int = 7) -> DataFrame:
    """The documents with `source_size`, `target` and `copies`: how often the mix takes each.

    `documents` has `doc_id`, `source` and `size` (see `word_count`); its other columns are kept. The
    sources' sizes are gathered, one row each; documents never are. Rows of one doc_id go together.
    """
    spark = documents.sparkSession
    # The caller's other columns travel in one of their own, apart from the names used here.
    own = ["doc_id", "source", "size"]
    others = [F.struct(*[F.col(c) for c in documents.columns if c not in own]).alias("row")] if set(documents.columns) - set(own) else []
    hashed = documents.select(*own, *others, F.xxhash64("doc_id", F.lit(seed)).alias("order"))
    keys = written(hashed.select("source", "size", "order"), "mixing-keys")
    # A part is a range of hashes, so that no length of a hot source is sorted in one task.
    parts = keys.groupBy("source", "size", F.shiftright("order", 56).alias("part")).agg(F.count("*").alias("documents"))
    lengths = parts.groupBy("source", "size").agg(F.sum("documents").alias("documents"))
    sums = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("documents")).alias("source_size")).collect()
    sizes = {row["source"]: row["source_size"] for row in sums}
    targets = [(s, sizes[s], t) for s, t in source_targets(sizes, weights, multiple).items()]
    per_source = F.broadcast(spark.createDataFrame(targets, "source string, source_size long, target double"))
    plan = (
        _joined(lengths.where("size > 0"), per_source, ["source"])
        .groupBy("source")
        .applyInPandas(_plan, "source string, size long, passes long, extra long")
    )
    # The documents taken once more are those up to a hash: the one that stands `need`th in its part.
    before = F.sum("documents").over(W.partitionBy("source", "size").orderBy("part")) - F.col("documents")
    edges = (
        _joined(parts.withColumn("before", before), plan.where("extra > 0"), ["source", "size"])
        .withColumn("need", F.col("extra") - F.col("before"))
        .where("need between 1 and documents")
        .select("source", "size", "part", "need")
    )
    place = F.row_number().over(W.partitionBy("source", "size", "part").orderBy("order"))
    ranked = _joined(keys.withColumn("part", F.shiftright("order", 56)), edges, ["source", "size", "part"]).withColumn("place", place)
    last = ranked.where("place = need").select("source", "size", F.col("order").alias("last"))
    chosen = _joined(hashed, _joined(plan, last, ["source", "size"], "left"), ["source", "size"], "left")
    copies = F.coalesce("passes", F.lit(0)) + F.coalesce(F.col("order") <= F.col("last"), F.lit(False)).cast("long")
    return _joined(chosen.withColumn("copies", copies), per_source, ["source"], "left").select(
        *[F.col(c) if c in own else F.col("row")[c].alias(c) for c in documents.columns], "source_size", "target", "copies"
    )


def _joined(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """A join in which a null key equals a null key, with the keys once in the result."""
    renamed = right.withColumnsRenamed({k: f"other_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"other_{k}")) for k in keys]
    return left.join(renamed, same, how).drop(*[f"other_{k}" for k in keys])


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources by weights 5, 2, 1 takes."""
    documents = table(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    chosen = mix(written(documents, "document-sizes"))
    return chosen.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
