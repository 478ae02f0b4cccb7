"""Near-duplicate vectors by an inverted multi-index, confirmed by their exact cosine similarity.

Each half of the vectors has a codebook of its own; a vector lies in the cell of its two nearest
codes, so two small codebooks part the space into the square of their size. A vector probes cells in
the order of their distance, as a multi-sequence traversal visits them, and as many as it takes to
find the target share of neighbours at exactly the similarity asked for (nearer ones are found more
often). How many that is, is measured on the sample that the codebooks are fitted on. Every vector is
indexed and probes; each pair found is compared in double precision.

Equal vectors of a label are one class with a count. The classes of a cell are compared in blocks of
a bounded size, of which only counts and one spanning link per class leave the task.

Vectors that are null, zero, without a label, or hold null or non-finite components link with
nothing. Repeated rows are copies of each other, with one id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from busline.llm.components import components
from busline.llm.tables import table, written

COSINE = 0.93
TARGET_RECALL = 0.995
SAMPLE_VECTORS = 10_000
BLOCK_VECTORS = 2_000
_CELLED = "id long, n long, label string, vector array<double>, cell int, cells array<int>"
_FOUND = "id long, links long, other long"


def unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _distances(rows: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return (rows**2).sum(1)[:, None] - 2 * rows @ codes.T + (codes**2).sum(1)


def codebook(rows: np.ndarray, size: int, seed: int) -> np.ndarray:
    """k-means codes of the rows."""
    codes = rows[np.random.default_rng(seed).choice(len(rows), min(size, len(rows)), replace=False)]
    for _ in range(10):
        nearest = _distances(rows, codes).argmin(1)
        counts = np.bincount(nearest, minlength=len(codes))
        sums = np.zeros_like(codes)
        np.add.at(sums, nearest, rows)
        codes = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], codes)
    return codes


def nearest_cells(rows: np.ndarray, books: list[np.ndarray], count: int) -> np.ndarray:
    """Each row's `count` nearest cells, in order.

    The cell of the i-th and j-th nearest codes has (i + 1) * (j + 1) - 1 cells that are no farther, so
    only pairs with a small product of ranks come into question.
    """
    half = books[0].shape[1]
    first, second = _distances(rows[:, :half], books[0]), _distances(rows[:, half:], books[1])
    by_first, by_second = first.argsort(1, kind="stable"), second.argsort(1, kind="stable")
    i, j = np.array([(i, j) for i in range(first.shape[1]) for j in range(second.shape[1]) if (i + 1) * (j + 1) <= count]).T
    total = np.take_along_axis(first, by_first[:, i], 1) + np.take_along_axis(second, by_second[:, j], 1)
    order = total.argsort(1, kind="stable")[:, :count]
    return np.take_along_axis(by_first[:, i] * second.shape[1] + by_second[:, j], order, 1)


def probes_needed(rows: np.ndarray, books: list[np.ndarray], cosine: float, recall: float) -> int:
    """How many cells must be probed so that of two vectors of the given cosine one finds the other."""
    noise = np.random.default_rng(3).normal(size=rows.shape)
    noise -= (noise * rows).sum(1, keepdims=True) * rows
    others = cosine * rows + np.sqrt(1 - cosine**2) * noise / np.maximum(np.linalg.norm(noise, axis=1, keepdims=True), 1e-300)
    cells = len(books[0]) * len(books[1])
    there, back = nearest_cells(rows, books, cells), nearest_cells(others, books, cells)
    ranks = np.minimum((there == back[:, :1]).argmax(1), (back == there[:, :1]).argmax(1))
    return int(np.quantile(ranks, recall)) + 1


def _roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Joins the sets of each a and b; a set's root is its smallest member."""
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        np.minimum.at(root, high, low)
        while (root != root[root]).any():
            root = root[root]
        open_ = root[a] != root[b]
        a, b = a[open_], b[open_]
    return root


def _compare(cosine: float):
    def compared(rows: pd.DataFrame) -> pd.DataFrame:
        """One block of a cell's classes against one block of those that probe it."""
        mine, other = rows[~rows["probes"]], rows[rows["probes"]]
        if not len(mine) or not len(other):
            return pd.DataFrame({"id": [], "links": [], "other": []})
        one, two = np.stack(mine["vector"].to_numpy()), np.stack(other["vector"].to_numpy())
        a, b = np.nonzero(one @ two.T >= cosine)
        ids, others = mine["id"].to_numpy(), other["id"].to_numpy()
        # If each finds the other, the pair counts where the larger one is the probe.
        home = other["cell"].to_numpy()
        reach = {k: set(c) for k, c in zip(ids, mine["cells"])}
        both = np.array([home[y] in reach[ids[x]] for x, y in zip(a, b)], bool)
        own = np.where(both, others[b] > ids[a], others[b] != ids[a])
        a, b = a[own], b[own]
        sizes, others_sizes = mine["n"].to_numpy(), other["n"].to_numpy()
        names = np.unique(np.concatenate([ids[a], others[b]]))
        x, y = np.searchsorted(names, ids[a]), np.searchsorted(names, others[b])
        links = np.bincount(x, others_sizes[b], len(names)) + np.bincount(y, sizes[a], len(names))
        return pd.DataFrame({"id": names, "links": links.astype("int64"), "other": names[_roots(np.arange(len(names)), x, y)]})

    return compared


def near_duplicate_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Per row of `vec_id`, `embedding`, `label`: `n_links`, `component_id` and whether it is `kept`."""
    spark = vectors.sparkSession
    sound = F.expr("label is not null and embedding is not null and exists(embedding, x -> x <> 0) and forall(embedding, x -> x is not null and abs(x) < double('inf'))")
    usable = vectors.where(F.coalesce(sound, F.lit(False))).select("vec_id", F.col("label").cast("string").alias("label"), F.col("embedding").cast("array<double>").alias("vector"))
    classes = written(usable.distinct().groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("n")), "vector-classes")
    members = usable.join(classes, ["label", "vector"]).select("vec_id", "id", "n").distinct()
    total = classes.count()
    if not total:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    sample = unit(classes.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_VECTORS).select("vector").toPandas()["vector"])
    half, codes = max(1, sample.shape[1] // 2), int(np.clip((total / 200) ** 0.5, 2, 64))
    books = [codebook(sample[:, :half], codes, 1), codebook(sample[:, half:], codes, 2)]
    probes = probes_needed(sample[:2000], books, cosine, TARGET_RECALL)

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                vector = unit(rows["vector"])
                cells = nearest_cells(vector, books, probes).astype("int32")
                yield rows[["id", "n", "label"]].assign(vector=list(vector), cell=cells[:, 0], cells=list(cells))

    placed_ = written(classes.select("id", "n", "label", "vector").mapInPandas(placed, _CELLED), "vector-cells")
    # Cells of many classes are split into blocks, on the side of the members and on that of the probes.
    blocks = F.ceil(F.count("*") / BLOCK_VECTORS).cast("int")
    into = placed_.groupBy("label", F.col("cell").alias("at")).agg(blocks.alias("mine"))
    probing = placed_.withColumn("at", F.explode("cells"))
    sizes = F.broadcast(into.join(probing.groupBy("label", "at").agg(blocks.alias("theirs")), ["label", "at"]))  # a row per label and cell
    block = lambda of: F.pmod(F.xxhash64("id"), F.col(of)).cast("int")
    every = lambda of: F.explode(F.sequence(F.lit(0), F.col(of) - 1))
    columns = ["id", "n", "vector", "cell", "cells", "label", "at"]
    stay = placed_.withColumn("at", F.col("cell")).join(sizes, ["label", "at"]).select(*columns, F.lit(False).alias("probes"), block("mine").alias("x"), every("theirs").alias("y"))
    visit = probing.join(sizes, ["label", "at"]).select(*columns, F.lit(True).alias("probes"), every("mine").alias("x"), block("theirs").alias("y"))
    found = written(stay.union(visit).groupBy("label", "at", "x", "y").applyInPandas(_compare(cosine), _FOUND), "vector-links")

    linked = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("id").alias("a"), F.col("other").alias("b"))).withColumnRenamed("node", "id")
    known = members.join(linked, "id", "left").join(groups, "id", "left").select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    result = vectors.select("vec_id").join(known, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )
    return result.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine similarity of 0.93 or more."""
    return near_duplicate_vectors(table(spark, folder, "embeddings"))
