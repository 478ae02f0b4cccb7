"""Quality classifier: perplexity under an interpolated modified Kneser-Ney model of trusted text.

The model is over characters and of order 3. It is counted on all trusted documents but a held-out
share, which sets each language's threshold: the quantile of its perplexities and a margin, since few
texts show a quantile only roughly. A document above its language's threshold is rejected.

Insults in ordinary prose hardly raise a whole text's perplexity. A second model of the same kind, of
texts labelled toxic, brings them out: a text's toxicity sums how much likelier that model finds its
characters, counting only those that it finds clearly likelier. By chance this sum grows with the
square root of a text's length, so it is divided by that. Its thresholds come from the same held-out
texts. Three characters tell noise well but miss insults made of a language's usual syllables, so whole
words are weighed too, for each language; see `toxicity`. Their threshold is the quantile without a
margin. Without labelled toxic texts both scores are 0.

No task needs the model or the corpus as a whole. Documents are turned into blocks of trigrams with
the documents that hold them, each split into shards by trigram. Marks of the labelled documents come to
their blocks, never the texts to the labels. For the scores, groups of blocks meet one shard of the
log-probabilities at a time, and each document's sums from all shards are added up.

Texts of fewer than 40 characters say too little to be judged by their characters, so only their words
are. Empty and null texts have no scores and are kept. Null is a language of its own; a language with fewer than ten held-out
texts takes the thresholds of all languages together. Repeated rows are scored alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from busline.llm.tables import row_id, table, written
from busline.llm.toxicity import toxic_words
from busline.llm.words import from_planes, in_parts, to_planes

QUANTILE = 0.995
MARGIN = 1.25
JUDGED_CHARS = 40
FEWEST_HELD_OUT = 10
# The least difference of log-probabilities that counts towards toxicity.
CLEARLY_LIKELIER = 1.0
HELD_OUT_FIFTH = 0
SHARDS = 32
# Blocks hold about 2 MB of text; so many of them are scored in one task for each shard.
BLOCK_BYTES, BLOCKS_IN_GROUP = 1 << 21, 256
# Marks before and after a text: Unicode's noncharacters, which texts do not hold.
_START, _END = "\ufdd0", "\ufdd1"
_BITS, _MASK = 21, (1 << 21) - 1


def _trigrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct pairs of trigram and text number, and how often each occurs."""
    points = np.frombuffer("".join(f"{_START}{_START}{t}{_END}" if t else "" for t in texts).encode("utf-32-le"), np.uint32)
    lengths = np.array([len(t) + 3 if t else 0 for t in texts])
    text = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)
    present = np.zeros(int(points.max(initial=0)) + 1, bool)
    present[points] = True
    letters = np.flatnonzero(present)
    small = (np.cumsum(present, dtype=np.int32) - 1)[points]
    keys = small[:-2].astype(np.int64)
    for factor, digit in ((len(letters), small[1:-1]), (len(letters), small[2:]), (len(texts), text[2:])):
        keys *= factor
        keys += digit
    keys = keys[text[2:] == text[:-2]]
    keys.sort()
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    grams, owner = np.divmod(keys[first], len(texts))
    high, low = np.divmod(grams, len(letters))
    high, middle = np.divmod(high, len(letters))
    grams = (letters[high] << 2 * _BITS) | (letters[middle] << _BITS) | letters[low] if len(first) else grams
    return grams, owner, np.diff(np.append(first, len(keys)))


def _packed(values: np.ndarray) -> bytes:
    return pa.compress(to_planes(values.astype(np.int32)), "zstd", asbytes=True)


def _unpacked(packed: bytes, count: int) -> np.ndarray:
    return from_planes(pa.decompress(packed, 4 * count, "zstd", asbytes=True), np.int32)


_BLOCK = "block long, shard int, ids binary, grams binary, sizes binary, steps binary, times binary"


def _blocks(documents: DataFrame) -> DataFrame:
    """Blocks of documents: per shard its trigrams, in how many documents each is, which, and how often."""

    def blocked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for block, batch in enumerate((part for batch in batches for part in in_parts(batch, 1, BLOCK_BYTES)), first):
            ids, rows = to_planes(batch.column(0).to_numpy(zero_copy_only=False)), []
            grams, owner, times = _trigrams(batch.column(1).to_pylist())
            shard = (grams ^ (grams >> _BITS) ^ (grams >> 2 * _BITS)) % SHARDS
            for number in range(SHARDS):
                own = np.flatnonzero(shard == number)
                distinct, sizes = np.unique(grams[own], return_counts=True)
                steps = np.diff(owner[own], prepend=0)
                rows.append((block, number, ids, to_planes(distinct), to_planes(sizes.astype(np.int32)), _packed(steps), _packed(times[own])))
            kinds = [pa.int64(), pa.int32(), *[pa.binary()] * 5]
            yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(zip(*rows), kinds)], ["block", "shard", "ids", "grams", "sizes", "steps", "times"])

    return documents.select("doc_id", "text").mapInArrow(blocked, _BLOCK)


def _opened(row: tuple) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A block's document ids and trigrams, and for each pair of both the numbers of either and the count."""
    grams = from_planes(row.grams, np.int64)
    gram = np.repeat(np.arange(len(grams)), from_planes(row.sizes, np.int32))
    return from_planes(row.ids, np.int64), grams, gram, np.cumsum(_unpacked(row.steps, len(gram))), _unpacked(row.times, len(gram))


def _grams(blocks: DataFrame) -> DataFrame:
    """Every trigram of the blocks, once."""

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for grams in (packed for batch in batches for packed in batch.column(0).to_pylist()):
            yield pa.RecordBatch.from_arrays([pa.array(from_planes(grams, np.int64))], ["gram"])

    return blocks.select("grams").mapInArrow(opened, "gram long").distinct()


def _counted(blocks: DataFrame, labelled: DataFrame) -> DataFrame:
    """How often each trigram occurs in `labelled` documents, toxic or not."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            ids = from_planes(row["ids"], np.int64)
            yield pa.RecordBatch.from_pydict({"block": np.full(len(ids), row["block"]), "place": np.arange(len(ids), dtype=np.int32), "doc_id": ids})

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (row for batch in batches for row in batch.itertuples()):
            docs, grams, gram, owner, times = _opened(row)
            for toxic, marked in ((False, row.usual), (True, row.toxic)):
                own = np.isin(np.arange(len(docs)), marked)[owner]
                n = np.bincount(gram[own], times[own], len(grams)).astype("int64")
                yield pd.DataFrame({"toxic": toxic, "gram": grams[n > 0], "n": n[n > 0]})

    known = blocks.where("shard = 0").select("block", "ids").mapInArrow(places, "block long, place int, doc_id long").join(labelled, "doc_id")
    marks = known.groupBy("block").agg(*[F.collect_list(F.when(c, F.col("place"))).alias(n) for n, c in (("toxic", F.col("toxic")), ("usual", ~F.col("toxic")))])
    counts = blocks.join(marks, "block").mapInPandas(counted, "toxic boolean, gram long, n long")
    return counts.groupBy("toxic", "gram").agg(F.sum("n").alias("n"))


def _order(counts: DataFrame, context: Column, name: str) -> tuple[DataFrame, DataFrame]:
    """Of n-grams with counts `n`: each one's discounted share, and each context's weight for the next order."""
    seen = {r["n"]: r["count"] for r in counts.where("n <= 4").groupBy("n").count().collect()}
    n1, n2, n3, n4 = (seen.get(i, 0) + 1 for i in range(1, 5))
    y = n1 / (n1 + 2 * n2)
    # The discounts of Chen and Goodman, kept within the counts they are taken from.
    cuts = [min(i + 0.95, max(0.05, v)) for i, v in enumerate((1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3))]
    cut = F.when(F.col("n") == 1, cuts[0]).when(F.col("n") == 2, cuts[1]).otherwise(cuts[2])
    split = counts.withColumn("context", context).withColumn("cut", cut)
    contexts = split.groupBy("context").agg(F.sum("n").alias("total"), (F.sum("cut") / F.sum("n")).alias(f"rest{name}"))
    shares = split.join(contexts, "context").select("gram", ((F.col("n") - F.col("cut")) / F.col("total")).alias(f"share{name}"))
    return shares, contexts.select("context", f"rest{name}")


def log_probabilities(counts: DataFrame, wanted: DataFrame) -> DataFrame:
    """log P of the last character of every trigram (`gram`) in `wanted`, after its first two."""
    pairs = counts.groupBy(F.col("gram").bitwiseAND(F.lit((1 << 2 * _BITS) - 1)).alias("gram")).agg(F.count("*").alias("n"))
    singles = pairs.groupBy(F.col("gram").bitwiseAND(F.lit(_MASK)).alias("gram")).agg(F.count("*").alias("n"))
    letters = singles.count() + 1
    by3, rest3 = _order(counts, F.shiftright("gram", _BITS), "3")
    by2, rest2 = _order(pairs, F.shiftright("gram", _BITS), "2")
    by1, rest1 = _order(singles, F.lit(0), "1")
    last = rest1.first()
    keys = {"pair": F.col("gram").bitwiseAND(F.lit((1 << 2 * _BITS) - 1)), "letter": F.col("gram").bitwiseAND(F.lit(_MASK))}
    found = wanted.select("gram", F.shiftright("gram", _BITS).alias("two"), *[c.alias(k) for k, c in keys.items()])
    found = found.withColumn("one", F.shiftright("pair", _BITS)).join(by3, "gram", "left")
    for frame, key, own in ((rest3, "two", "context"), (by2, "pair", "gram"), (rest2, "one", "context"), (by1, "letter", "gram")):
        found = found.join(frame.withColumnRenamed(own, key), key, "left")
    p1 = F.coalesce("share1", F.lit(0.0)) + (last["rest1"] if last else 1.0) / letters
    p2 = F.coalesce("share2", F.lit(0.0)) + F.coalesce("rest2", F.lit(1.0)) * p1
    p3 = F.coalesce("share3", F.lit(0.0)) + F.coalesce("rest3", F.lit(1.0)) * p2
    return found.select("gram", F.log(p3).alias("logp"))


def scores(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """`doc_id`, `perplexity` per character, `toxicity` and `n` characters of every text.

    `labelled` holds the `doc_id` of the documents to learn from and whether they are `toxic` or trusted.
    """
    blocks = written(_blocks(documents), "trigram-blocks")
    counts = written(_counted(blocks, labelled), "trigram-counts")

    def summed(mine: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        known, parts = known.sort_values("gram"), []
        for row in mine.itertuples():
            docs, grams, gram, owner, times = _opened(row)
            at = np.searchsorted(known["gram"].to_numpy(), grams)
            n = np.bincount(owner, times, len(docs))
            sums = {c: np.bincount(owner, times * known[c].to_numpy()[at][gram], len(docs)) for c in ("logp", "likelier")}
            parts.append(pd.DataFrame({"doc_id": docs, **sums, "n": n.astype("int64")})[n > 0])
        return pd.concat(parts) if parts else pd.DataFrame({"doc_id": [], "logp": [], "likelier": [], "n": []})

    wanted = written(_grams(blocks), "trigrams")
    gram = F.col("gram")
    shard = (gram.bitwiseXOR(F.shiftright(gram, _BITS)).bitwiseXOR(F.shiftright(gram, 2 * _BITS)) % SHARDS).cast("int")
    usual, toxic = counts.where("not toxic"), counts.where("toxic")
    known = log_probabilities(usual, wanted).withColumn("likelier", F.lit(0.0))
    if not toxic.isEmpty():
        more = F.col("toxic_logp") - F.col("logp")
        known = known.join(log_probabilities(toxic, wanted).withColumnRenamed("logp", "toxic_logp"), "gram")
        known = known.select("gram", "logp", F.when(more > CLEARLY_LIKELIER, more).otherwise(0.0).alias("likelier"))
    known = written(known.withColumn("shard", shard), "trigram-logs")
    groups = -(-blocks.where("shard = 0").count() // BLOCKS_IN_GROUP)
    known = known.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(max(groups, 1) - 1))))
    dealt = blocks.withColumn("part", F.pmod(F.xxhash64("block"), F.lit(max(groups, 1))).cast("int"))
    sums = dealt.groupBy("part", "shard").cogroup(known.groupBy("part", "shard")).applyInPandas(summed, "doc_id long, logp double, likelier double, n long")
    return sums.groupBy("doc_id").agg(
        F.exp(-F.sum("logp") / F.sum("n")).alias("perplexity"), (F.sum("likelier") / F.sqrt(F.sum("n"))).alias("toxicity"), F.sum("n").alias("n")
    )


def classified(documents: DataFrame, labels: DataFrame, quantile: float = QUANTILE, margin: float = MARGIN) -> DataFrame:
    """Per document `lang`, `perplexity`, `toxicity`, `toxic_words`, its language's limits of each and whether it is `kept`.

    Trusted are documents that `labels` calls of quality 1 and not toxic, and never otherwise.
    """
    toxic = F.coalesce(F.col("toxic"), F.lit(0)) != 0
    good = F.coalesce((F.col("quality") == 1) & ~toxic, F.lit(False))
    labelled = labels.where("doc_id is not null").groupBy("doc_id").agg(F.min(good).alias("good"), F.max(toxic).alias("toxic")).where("good or toxic")
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == HELD_OUT_FIFTH
    learnt = labelled.where(~held_out)
    known = scores(documents.select(row_id().alias("doc_id"), "text"), learnt).withColumnRenamed("doc_id", "row_id")
    words = F.when(F.length("text") > 0, toxic_words(documents, learnt)).alias("toxic_words")
    scored = documents.select("doc_id", "lang", words, row_id().alias("row_id")).join(known, "row_id", "left")
    scored = written(scored.select("doc_id", "lang", "perplexity", "toxicity", "toxic_words", "n"), "text-scores")
    judged = F.col("n") > JUDGED_CHARS
    measured = scored.join(labelled.where(held_out & F.col("good")).select("doc_id"), "doc_id", "left_semi")
    limits = {
        "threshold": F.percentile_approx(F.when(judged, F.col("perplexity")), quantile, 10_000) * margin,
        "toxic_threshold": F.percentile_approx(F.when(judged, F.col("toxicity")), quantile, 10_000) * margin,
        "toxic_words_threshold": F.percentile_approx("toxic_words", quantile, 10_000),
    }
    own = measured.groupBy(F.col("lang").alias("of")).agg(F.count("*").alias("texts"), *[limit.alias(f"own_{name}") for name, limit in limits.items()])
    general = measured.agg(*[limit.alias(f"any_{name}") for name, limit in limits.items()])
    limited = scored.join(own.where(F.col("texts") >= FEWEST_HELD_OUT), F.col("lang").eqNullSafe(F.col("of")), "left").crossJoin(F.broadcast(general))
    limited = limited.select(*scored.columns, *[F.coalesce(f"own_{name}", f"any_{name}").alias(name) for name in limits])
    above = (F.col("perplexity") > F.col("threshold")) | (F.col("toxicity") > F.col("toxic_threshold"))
    rejected = F.coalesce(judged & above, F.lit(False)) | F.coalesce(F.col("toxic_words") > F.col("toxic_words_threshold"), F.lit(False))
    return limited.withColumn("kept", ~rejected).drop("n")


def classified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's perplexity and toxicity by models of the labelled ones, and the verdict on it."""
    return classified(table(spark, folder, "documents"), table(spark, folder, "labels"))
