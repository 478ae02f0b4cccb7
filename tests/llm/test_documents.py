"""Operators on documents against plain Python, on small made-up texts with every odd case."""

from __future__ import annotations

import math
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from busline.llm import minhash, mixing, packing, passages, perplexity, token_counts
from busline.llm.byte_bpe import ByteBpe
from busline.llm.fingerprints import Prefixes, common_extension, fingerprint_of, likeness_of
from busline.llm.tables import tokenizer_definition, with_ids

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, size string"


def made_up_texts() -> list[str | None]:
    """Invented words: copies, near copies, shared passages, white space of all kinds, and nothing."""
    draw = random.Random(5)
    word = lambda: "".join(draw.choices("abcdeé", k=draw.randint(1, 4)))
    base = [word() for _ in range(120)]
    near = [base[:i] + ["Edit"] + base[i + 1 :] for i in (3, 60, 118)]
    other = [word() for _ in range(90)]
    shared = other[:20] + base[30:90] + other[40:]
    rare = [" ".join(base), "\n".join(base), *map(" ".join, near), " ".join(other), " ".join(shared)]
    return [*rare, None, "", " \t\n", "one", "one", "Two words", "two WORDS", "a b c d e", "x" * 3000, "it's <|endoftext|> 12  , ok !"]


@pytest.fixture(scope="module")
def documents(spark):
    """With a column named like one that operators add, and one repeated row."""
    rows = [(i, t, ["en", None][i % 2], ["b", None, "a"][i % 3], "x") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame([*rows, rows[0]], SCHEMA)


def test_encoder_equals_the_library():
    definition = tokenizer_definition()
    plain, own = Tokenizer.from_str(definition), ByteBpe(definition)
    draw = random.Random(1)
    parts = [" ", "  ", "\n", " \n", "a", "b'll", "é", "１", "\t", "..", "<|endoftext|>", "\0", "\x1c", "\xa0", " the", "日本", "x" * 70]
    for _ in range(300):
        text = "".join(draw.choices(parts, k=draw.randint(0, 60)))
        ids = plain.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(own.encode(text), "<u4").tolist() == ids
        for chunk, overlap in ((40, 8), (17, 3)):
            assert token_counts.spliced_ids(own, text, chunk, overlap) == ids


def test_packed_pieces_are_the_documents(documents):
    definition = tokenizer_definition()
    plain, end = Tokenizer.from_str(definition), [2]
    rows = packing.pack(documents, definition, length=64).toPandas().sort_values(["sequence_id", "offset"])
    assert (rows["offset"] == rows.groupby("sequence_id")["length"].cumsum() - rows["length"]).all()
    assert rows.groupby("sequence_id")["length"].sum().max() <= 64
    expected = Counter()
    for doc, text in [(r.doc_id, r.text) for r in documents.collect()]:
        ids, at = plain.encode(text or "", add_special_tokens=False).ids + end, 0
        first = (len(ids) - 1) % 64 + 1
        for piece, stop in enumerate(range(first, len(ids) + 1, 64)):
            expected[doc, piece, at, stop - at, zlib.crc32(np.array(ids[at:stop], "<u4").tobytes())] += 1
            at = stop
    assert Counter(rows[["doc_id", "piece", "start", "length", "ids_crc32"]].itertuples(index=False, name=None)) == expected


def test_near_duplicates_equal_brute_force(documents):
    sets = {}
    for row in documents.collect():
        words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), row.text or ""))
        sets[row.doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    rows = minhash.near_duplicates(documents).collect()
    assert len(rows) == documents.count()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_repeated_passages_equal_brute_force(documents):
    texts = [(r.doc_id, r.text) for r in documents.collect()]
    windows = Counter(tuple(w[i : i + 30]) for _, t in texts if (w := WORDS.findall(t or "")) for i in range(len(w) - 29))
    expected = Counter()
    for doc, text in texts:
        words = WORDS.findall(text or "")
        gone = {k for i in range(len(words) - 29) if windows[tuple(words[i : i + 30])] > 1 for k in range(i, i + 30)}
        expected[doc, " ".join(w for i, w in enumerate(words) if i not in gone)] += 1
    kept = passages.without_repeats(documents, 30)
    assert kept.columns == documents.columns
    assert Counter((r.doc_id, " ".join(WORDS.findall(r.text or ""))) for r in kept.collect()) == expected


def test_mix_meets_targets(documents):
    sized = documents.withColumn("size", mixing.word_count(documents["text"]))
    rows = mixing.mix(sized.dropDuplicates(["doc_id"])).toPandas()
    assert rows["copies"].max() <= 3
    for _, own in rows.groupby("source", dropna=False):
        target, passes = own["target"].max(), own["target"].max() // own["size"].sum()
        sums = {passes * own["size"].sum()}
        for size in own["size"]:
            sums |= {s + size for s in sums}
        assert abs((own["copies"] * own["size"]).sum() - target) <= min(abs(s - target) for s in sums) + 1


def test_mix_leaves_the_callers_columns(spark):
    rows = [(i, "a", 5, f"o{i}", i, f"p{i}") for i in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, order string, last long, part string")
    assert sorted(tuple(r)[:6] for r in mixing.mix(docs).collect()) == rows


def test_budget_is_filled_exactly():
    lengths, counts = np.array([3, 7, 50, 400]), np.array([10, 10, 100, 5])
    for budget in (0, 3, 1234, 6999, 7100):
        taken = mixing.fitted_counts(lengths, counts, budget)
        assert (taken <= counts).all() and lengths @ taken == budget


def test_classifier_rejects_noise_and_keeps_good_text(spark):
    draw = random.Random(2)
    good = lambda: " ".join("".join(draw.choices(["ba", "do", "ri", "en"], k=2)) for _ in range(60))
    noise = lambda: "".join(chr(draw.randint(33, 300)) for _ in range(300))
    rows = [(i, noise() if i % 10 == 0 else good(), "en") for i in range(200)] + [(200, None, "en"), (201, "", None), (202, "#", "en")]
    # Languages without any labelled text.
    rows += [(203, noise(), "xx"), (204, noise(), None), (205, good(), "xx")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 10 != 0), None) for i in range(100)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id: r.kept for r in perplexity.classified(docs, labels).collect()}
    held_out = range(100, 200)
    assert not any(kept[i] for i in held_out if i % 10 == 0)
    assert sum(kept[i] for i in held_out if i % 10) >= 85
    assert kept[200] and kept[201] and kept[202]
    assert not kept[203] and not kept[204] and kept[205]


def test_classifier_rejects_toxic_prose(spark):
    draw = random.Random(4)
    words = lambda: ["".join(draw.choices(["ba", "do", "ri", "en"], k=2)) for _ in range(60)]
    # Every tenth text holds two made-up insults among its words.
    rows = [(i, " ".join(words() + ["zukkig", "wopfuz"] * (i % 10 == 0)), "en") for i in range(400)]
    rows += [(400, "zukkig wopfuz bado", "en"), (401, "bado rien", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1, int(i % 10 == 0)) for i in range(300)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id: r.kept for r in perplexity.classified(docs, labels).collect()}
    assert not any(kept[i] for i in range(300, 400, 10))
    assert sum(kept[i] for i in range(300, 400) if i % 10) >= 80
    assert not kept[400] and kept[401]
    unnamed = docs.selectExpr("nullif(doc_id, 399) as doc_id", "text", "lang").coalesce(1)
    rows = perplexity.classified(unnamed, labels).collect()
    assert len(rows) == 402 and all(r.perplexity for r in rows)


def test_classifier_rejects_toxic_prose_of_a_rarer_language(spark):
    draw = random.Random(6)
    parts = {"en": ["ba", "do", "ri", "en"], "xx": ["zuk", "wop", "kig", "fuz", "ig"]}
    words = lambda lang: ["".join(draw.choices(parts[lang], k=3)) for _ in range(120)]
    # Every fifth text holds made-up insults, which in the rarer language are built from its usual syllables.
    insults = {"en": ["grumpf", "snarlo"], "xx": ["fuzfuzwop", "fuzfuzig", "fuzfuzkig"]}
    plain = lambda lang: [w for w in words(lang) if not w.startswith("fuzfuz")]
    langs = ["xx" if i % 4 == 0 else "en" for i in range(1200)]
    rows = [(i, " ".join(plain(lang) + insults[lang] * (i % 5 == 0)), lang) for i, lang in enumerate(langs)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(800)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id: r.kept for r in perplexity.classified(docs, labels).collect()}
    assert not any(kept[i] for i in range(800, 1200, 20))
    assert sum(kept[i] for i in range(804, 1200, 4) if i % 5) >= 70


def test_operators_take_empty_tables(documents, spark):
    empty = documents.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert packing.pack(empty, tokenizer_definition()).count() == 0
    assert minhash.near_duplicates(empty).count() == 0
    assert passages.without_repeats(empty).count() == 0
    assert mixing.mix(empty.withColumn("size", mixing.word_count(empty["text"]))).count() == 0
    assert perplexity.classified(empty, labels).count() == 0


def test_fingerprints():
    text, edited = "abcdefgh" * 500, "abcdefgh" * 400 + "x" * 800
    assert fingerprint_of(text) == fingerprint_of("abcdefgh" * 500) != fingerprint_of(edited)
    assert likeness_of(fingerprint_of(text), fingerprint_of(text)) == 1
    assert 0.7 <= likeness_of(fingerprint_of(text), fingerprint_of(edited)) <= 0.8
    assert likeness_of(fingerprint_of(text), fingerprint_of("")) == 0
    one, other = Prefixes("xxhello world", 31), Prefixes("hello there", 31)
    assert common_extension(one, other, 2, 0) == len("hello ")


def test_likeness_counts_what_stands_between_edits():
    draw = random.Random(8)
    words = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(2000)]
    for count, least in ((2000, 0.8), (300, 0.7)):
        text = words[:count]
        edited = ["first", *text[1:-1], "last"]
        edited[50::100] = ["edit"] * len(edited[50::100])
        assert least <= likeness_of(fingerprint_of(" ".join(text)), fingerprint_of(" ".join(edited))) < 1
    moved = words[1000:] + words[:1000]
    assert likeness_of(fingerprint_of(" ".join(words)), fingerprint_of(" ".join(moved))) > 0.95
    assert likeness_of(fingerprint_of(" ".join(words[:1000])), fingerprint_of(" ".join(words[1000:]))) < 0.05


def test_pipeline_hands_long_texts_over_in_small_batches(spark):
    """Each stage bounds what its Python tasks hold, however long the texts are."""
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    docs = spark.createDataFrame([(1, "one two", "en", "a", 7)], "doc_id long, text string, lang string, source string, n_chars long")
    long_texts = spark.range(0, 300, 1, 1).select(F.repeat(F.lit("x"), 100_000).alias("text"))
    sizes = lambda batches: (pa.RecordBatch.from_pydict({"size": [b.nbytes]}) for b in batches)
    for stage in (corpus_pipeline.without_near_duplicates, corpus_pipeline.without_repeated_passages, corpus_pipeline.packed_sequences):
        spark.conf.unset(limit)
        stage(spark, docs, "")
        found = [r["size"] for r in long_texts.mapInArrow(sizes, "size long").collect()]
        assert sum(found) >= 30_000_000 and max(found) < 9_000_000
    spark.conf.set(limit, "1m")
    corpus_pipeline.packed_sequences(spark, docs, "")
    assert spark.conf.get(limit) == "1m"
    spark.conf.unset(limit)


def test_passage_search_holds_little_beside_the_texts():
    """What a Python task needs at most for a batch of 8 MB of texts."""

    class Texts:
        """Stands for a frame of one batch, whose function runs in this process."""

        def select(self, *names):
            return self

        def mapInArrow(self, run, schema):
            return run(iter([batch]))

    numbers = np.random.default_rng(3).integers(10_000, 99_999, (2_000, 660))
    batch = pa.RecordBatch.from_pydict({"doc_id": range(len(numbers)), "text": [" ".join(map(str, row)) for row in numbers.tolist()]})
    tracemalloc.start()
    rows = sum(part.num_rows for part in passages._probes(Texts(), 25, 8))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == 16 and peak < 100_000_000, peak


def test_pipeline_keeps_a_repeated_row_once(spark):
    text = " ".join(f"word{i}" for i in range(80))
    docs = spark.createDataFrame([(1, text, 0), (1, text, 0), (2, "another text", 0)], "doc_id long, text string, n_chars long")
    single = corpus_pipeline.without_near_duplicates(spark, docs, "")
    rows = corpus_pipeline.without_repeated_passages(spark, single, "").collect()
    assert sorted((r.doc_id, r.text) for r in rows) == [(1, text), (2, "another text")]


def test_repeated_passages_go_from_rows_without_an_id(spark):
    shared = " ".join(f"word{i}" for i in range(40))
    rows = [(2**60 + 1, f"one {shared}"), (None, f"two {shared}"), (2**60 + 3, "three"), (None, None)]
    kept = passages.without_repeats(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), 30).collect()
    assert Counter((r.doc_id, r.text and r.text.strip()) for r in kept) == Counter([(2**60 + 1, "one"), (None, "two"), (2**60 + 3, "three"), (None, None)])


def test_rows_without_an_id_are_neither_lost_nor_kept_twice(spark):
    texts = [" ".join(f"{name}{i}" for i in range(20)) for name in "abc"]
    rows = [(None, texts[0]), (5, texts[0]), (7, texts[0]), (None, texts[1]), (None, texts[1]), (9, texts[2])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [(r.doc_id, r.component_id, r.kept) for r in minhash.near_duplicates(docs).collect()]
    assert len(found) == 6 and {(None, 5, False), (5, 5, True), (7, 5, False), (9, 9, True)} <= set(found)
    kept = corpus_pipeline.without_near_duplicates(spark, docs, "").collect()
    assert sorted(r.text for r in kept) == texts and {5, 9} < {r.doc_id for r in kept}


def plain_perplexity(trusted, text):
    """Interpolated modified Kneser-Ney over three characters, one text at a time."""
    grams = lambda t: ["".join(g) for g in zip(*(f"\ufdd0\ufdd0{t}\ufdd1"[i:] for i in range(3)))]
    counts = [Counter(g for t in trusted for g in grams(t))]
    counts += [Counter(g[1:] for g in counts[0])]
    counts += [Counter(g[1:] for g in counts[1])]

    def chance(gram, order):
        if order == 3:
            return 1 / (len(counts[2]) + 1)
        of = Counter(counts[order].values())
        n = [of[i] + 1 for i in range(1, 5)]
        y = n[0] / (n[0] + 2 * n[1])
        cuts = [min(i + 0.95, max(0.05, i + 1 - (i + 2) * y * n[i + 1] / n[i])) for i in range(3)]
        same = [c for g, c in counts[order].items() if g[:-1] == gram[:-1]]
        rest = sum(cuts[min(c, 3) - 1] for c in same) / sum(same) if same else 1.0
        own = counts[order][gram]
        return (own - cuts[min(own, 3) - 1] if own else 0) / max(1, sum(same)) + rest * chance(gram[1:], order + 1)

    return math.exp(-sum(math.log(chance(g, 0)) for g in grams(text)) / len(grams(text)))


def test_perplexity_equals_a_plain_model(spark):
    draw = random.Random(8)
    texts = ["".join(draw.choices("abcde é", [9, 5, 3, 2, 1, 4, 1], k=draw.randint(1, 90))) for _ in range(40)] + ["zzz", "a"]
    docs = spark.createDataFrame([*enumerate(texts), (50, ""), (51, None)], "doc_id long, text string")
    labelled = spark.createDataFrame([(i, False) for i in range(20)] + [(99, False)], "doc_id long, toxic boolean")
    found = {r.doc_id: r.perplexity for r in perplexity.scores(docs, labelled).collect()}
    assert found == pytest.approx({i: plain_perplexity(texts[:20], t) for i, t in enumerate(texts)})


def test_rows_with_ids_are_exactly_those_listed(spark):
    rows = spark.range(-500, 3000).selectExpr("nullif(id, 7) as doc_id", "'text' as text")
    ids = spark.range(-500, 3000, 13).selectExpr("id as doc_id")
    assert sorted(r.doc_id for r in with_ids(rows, ids).collect()) == [i for i in range(-500, 3000, 13) if i != 7]
