"""Phrases against plain counting, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from busline.llm import phrases

SCHEMA = "doc_id long, lang string, text string, words string"


def plain_phrases(rows: list[tuple], least: int, top: int) -> list[tuple]:
    times, all_words = {}, Counter()
    for _, lang, text, _ in rows:
        own = times.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            all_words[lang or "und"] += len(words)
            for size in range(1, 5):
                own.update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, own in times.items():
        candidates = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        gone = set()
        for longer, a in candidates.items():
            for size in range(2, len(longer)):
                gone |= {p for i in range(len(longer) - size + 1) if 100 * a >= 80 * own[p := longer[i : i + size]]}
        rated = []
        for p, a in candidates.items():
            score, k = min((2000000 * a // (own[p[:k]] + own[p[k:]]), k) for k in range(1, len(p)))
            rated.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]], p in gone))
        left = sorted(r for r in rated if not r[5])[:top]
        out += [(lang, i, p.decode(), -a, l, r, all_words[lang], -score) for i, (score, a, p, l, r, _) in enumerate(left, 1)]
    return sorted(out)


def made_up_rows() -> list[tuple]:
    draw, rows = random.Random(9), []
    words = ["New", "new", "york", "of", "the", "Ünit", "é", "a", "B", "the\tend", "x" * 50]
    for i in range(400):
        parts = draw.choices(words, [9, 9, 9, 20, 20, 3, 3, 9, 9, 5, 1], k=draw.randint(0, 25))
        text = "".join(w + draw.choice([" ", " ", " ", "  ", ", ", "\n", ".", "! "]) for w in parts)
        rows.append((i, draw.choice(["en", "en", "fr", None, "und"]), text + draw.choice(["", " new york city hall"]), "x"))
    return rows + [(400, "en", None, "x"), (401, "en", "", "x"), (None, "en", "no id at all", "x"), rows[0], (402, "xx", "of the " * 3000, "x")]


def test_phrases_equal_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(phrases, "SHARD_BYTES", 5000)
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for least, top in ((5, 2000), (12, 7)):
        found = phrases.phrases(docs, least, top).collect()
        assert sorted(map(tuple, found)) == plain_phrases(rows, least, top)


def test_no_documents(spark):
    assert phrases.phrases(spark.createDataFrame([], SCHEMA)).count() == 0
