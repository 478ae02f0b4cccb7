"""Repaired conversations against a plain search for the cheapest edits, on made-up turns."""

from __future__ import annotations

import random
import re
from functools import cache
from hashlib import sha256

from busline.llm import repair

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_report(rows: list[tuple]) -> tuple:
    """Faults and edits of one conversation, its rows in order."""
    faults, seen = [], set()
    for _, role, text in rows:
        solid = re.sub(r"[\x20\x09-\x0D]", "", text)
        faults.append("blank" if not solid else "duplicate" if (role, text) in seen else "truncated" if solid[-1] not in ".!?" else "")
        seen.add((role, text))
    follows = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}

    @cache
    def best(i: int, state: str, added: int = 0) -> tuple:
        """Cost, edits and result from row i on; at most three insertions in a row."""
        ways = [(0, "", ())] if i == len(rows) and state in ("", "a") else []
        new = "a" if state == "u" else "u"
        name = {"u": "user", "a": "assistant"}[new]
        if added < 3:
            cost, edits, result = best(i, new, added + 1)
            ways.append((3 + cost, "I" + edits, (f"{name}:", *result)))
        if i < len(rows):
            _, role, text = rows[i]
            cost, edits, result = best(i + 1, state)
            ways.append((4 + cost, "D" + edits, result))
            if faults[i] in ("", "truncated"):
                flaw = 3 * (faults[i] == "truncated")
                cost, edits, result = best(i + 1, new)
                ways.append((3 + flaw + cost, "R" + edits, (f"{name}:{text}", *result)))
                then = follows.get((state, role[:1]))
                if then:
                    cost, edits, result = best(i + 1, then)
                    ways.append((flaw + cost, "K" + edits, (f"{role}:{text}", *result)))
        return min(ways) if ways else (10**9, "", ())

    cost, audit, result = best(0, "")
    numbers = {turn for turn, _, _ in rows if turn is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (gaps, *[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost, audit, sha256("\n".join(result).encode()).hexdigest())


def made_up_turns() -> list[tuple]:
    draw, rows = random.Random(6), []
    for conv in range(150):
        texts = draw.choices(["Yes.", "No!", "Why", "", " \t", "Ok. \n", "é?", "Then. What", None], k=9)
        roles = draw.choice([["user", "assistant"], ["user"], ["system"], ["user", "assistant", "system", "tool", None]])
        for i in range(draw.randint(1, 9)):
            turn = draw.choice([i, i, i, i + 1, None])
            rows.append((conv, turn, roles[i % 2 % len(roles)] if draw.random() < 0.7 else draw.choice(roles), texts[i]))
    return rows + [(None, 1, "user", "Hm.")] + [(900, 2, "user", "Again and again.")] * 40


def test_reports_equal_plain_search_at_any_chunk_size(spark):
    rows = made_up_turns()
    expected = {}
    for conv in {r[0] for r in rows}:
        own = [(turn, role or " ", " " if text is None else text) for c, turn, role, text in rows if c == conv]
        expected[conv] = plain_report(sorted(own, key=lambda r: (r[0] is not None, r[0] or 0, *r[1:])))
    turns = spark.createDataFrame(rows, SCHEMA)
    for chunk in (2, 1 << 16):
        assert {r[0]: tuple(r[1:]) for r in repair.reports(turns, chunk).collect()} == expected


def test_costs_settle_from_any_guess():
    draw = random.Random(1)
    turns = "".join(draw.choices("suaxSUAX", k=400))
    true = repair.costs_before(turns, repair.AT_END)
    guess = repair.costs_before(turns, (0, 0, 0, 0))
    assert repair.costs_before(turns, repair.AT_END, ((0, 0, 0, 0), guess)) == true


def test_no_turns(spark):
    assert repair.reports(spark.createDataFrame([], SCHEMA)).count() == 0
