"""Repair of a conversation's structure: an optional system turn, then user and assistant by turns.

Turns are taken by number (nulls first; ties by role and text). A turn is at fault if it is `blank`, a
`duplicate` of an earlier one or `truncated` (its last character ends no sentence). The cheapest edits
then give a well-formed conversation: keep a turn, change its role (3), delete it (4; blank ones and
duplicates always) or insert an empty turn (3). A truncated turn that stays costs 3. Of equally cheap
edits the alphabetically first are taken, written as `D`, `I`, `K` and `R` (role).

The edits are a shortest path through four states (start, after system, user and assistant). Chunks of
all conversations are solved side by side by rank convergence:

1. Each chunk is solved from its end to its start, from guessed costs of what follows it.
2. Chunks whose guess was wrong start again with their neighbour's result and stop as soon as their
   costs differ from the earlier ones by a constant only, which is usually after a few turns. This is
   repeated until no chunk's costs change.
3. The paths are then traced forward along these costs, with guesses for the states in which chunks begin.

Equal rows are counted before they are dealt out, so copies of one turn never gather in a task. Null
roles and texts count as one space, a null conversation is one of its own. Turns may repeat.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import cache
from hashlib import sha256

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from busline.llm.tables import written

CHUNK = 1 << 16
SOLID = r"[^\x20\x09-\x0D]"
START, SYSTEM, USER, ASSISTANT = range(4)
# Where a role's initial leads from each state, and where an added user or assistant turn leads.
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
ADDED = (USER, USER, ASSISTANT, USER)
INSERT = REROLE = TRUNCATED = 3
DELETE = 4
# The costs of finishing a conversation from each state.
AT_END = (0, 2 * INSERT, INSERT, 0)
# A move names the role of an inserted turn (U, A) or of a changed one (u, a), or keeps (k) or deletes (d) one.
MOVES, EDITS = "UAuakd", "IIRRKD"
_LAST = (1 << 63) - 1

Costs = tuple[int, int, int, int]


@cache
def _choices(after: Costs, turn: str, state: int) -> list[tuple[str, int, int]]:
    """Edit, cost and next state of all ways to go on at a turn (upper case: truncated) but insertions."""
    flaw = TRUNCATED * turn.isupper()
    ways = [("D", DELETE + after[state], state), ("R", REROLE + flaw + after[ADDED[state]], ADDED[state])]
    kept = KEPT.get((state, turn.lower()))
    return ways if kept is None else [*ways, ("K", flaw + after[kept], kept)]


@cache
def _before(after: Costs, turn: str) -> tuple[Costs, Costs]:
    """The costs from each state on before a turn, as they are and less their minimum."""
    costs = [min(way[1] for way in _choices(after, turn, state)) for state in range(4)]
    for _ in range(2):
        costs = [min(cost, INSERT + costs[ADDED[state]]) for state, cost in enumerate(costs)]
    return tuple(costs), tuple(cost - min(costs) for cost in costs)


@cache
def _moved(after: Costs, turn: str, state: int) -> tuple[str, int]:
    """The moves up to and including a turn, and the state after it."""
    costs, moves = _before(after, turn)[0], ""
    while True:
        ways = [*_choices(after, turn, state), ("I", INSERT + costs[ADDED[state]], ADDED[state])]
        edit, _, then = min(way for way in ways if way[1] == costs[state])
        role = "ua"[then == ASSISTANT]
        moves += {"D": "d", "K": "k", "R": role, "I": role.upper()}[edit]
        state = then
        if edit != "I":
            return moves, state


def costs_before(turns: str, after: Costs, known: Sequence[Costs] | None = None) -> Costs:
    """The relative costs before a chunk of turns; `known` are costs after and before it from an earlier pass."""
    old = known and known[0]
    for turn in reversed(turns):
        if after == old:
            return known[1]
        after = _before(after, turn)[1]
        old = old and _before(old, turn)[1]
    return after


def traced(turns: str, after: Costs, state: int) -> tuple[list[str], int]:
    """The moves at each turn of a chunk that begins in a state, and the state after it."""
    following = [after]
    for turn in reversed(turns[1:]):
        following.append(_before(following[-1], turn)[1])
    moves = []
    for turn, costs in zip(turns, reversed(following)):
        move, state = _moved(costs, turn, state)
        moves.append(move)
    return moves, state


def _initial(role: Column) -> Column:
    return F.when(role.rlike("^[sua]"), F.substring(role, 1, 1)).otherwise("x")


def ordered_turns(turns: DataFrame) -> DataFrame:
    """Distinct rows in order of `place`, with their number of `times` and whether they are `blank` or `truncated`."""
    filled = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    order = ["conv_id", "turn", "role", "text"]
    counted = filled.groupBy(*order).agg(F.count("*").alias("times"))
    placed = counted.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    blank = ~F.col("text").rlike(SOLID)
    return written(placed.select("*", blank.alias("blank"), (~blank & ~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("truncated")), "turns")


def _settled(chunks: DataFrame, given: str, result: str, neighbour: Column, solve: Callable[..., Column]) -> DataFrame:
    """Solves chunks again with their neighbour's result until all were given what it is."""
    while True:
        chunks = written(chunks, f"chunks-{result}")
        moved = chunks.withColumn("now", F.coalesce(neighbour, F.col(given)))
        if moved.where(F.col("now") != F.col(given)).isEmpty():
            return chunks
        chunks = moved.withColumn("solved", solve("now", given, result)).drop(given, result).withColumnsRenamed({"now": given, "solved": result})


def _moves(live: DataFrame, chunk: int) -> DataFrame:
    """`place` and `moves` of the turns that can stay, and of each conversation's end if turns are missing there."""

    @F.pandas_udf("array<int>")
    def solved(turns: pd.Series, after: pd.Series) -> pd.Series:
        return pd.Series([costs_before(t, tuple(a.tolist())) for t, a in zip(turns, after)])

    @F.pandas_udf("array<int>")
    def again(turns: pd.Series, after: pd.Series, old: pd.Series, result: pd.Series) -> pd.Series:
        each = zip(turns, *[[tuple(v.tolist()) for v in column] for column in (after, old, result)])
        return pd.Series([costs_before(t, a, known) for t, a, *known in each])

    @F.pandas_udf("int")
    def left_in(turns: pd.Series, after: pd.Series, state: pd.Series) -> pd.Series:
        return pd.Series([traced(t, tuple(a.tolist()), s)[1] for t, a, s in zip(turns, after, state)], dtype="int32")

    @F.pandas_udf("array<string>")
    def moves(turns: pd.Series, after: pd.Series, state: pd.Series) -> pd.Series:
        return pd.Series([traced(t, tuple(a.tolist()), s)[0] for t, a, s in zip(turns, after, state)])

    costs = lambda values: F.array(*[F.lit(v) for v in values])
    order = W.partitionBy("conv_id").orderBy("chunk")
    rows = F.array_sort(F.collect_list(F.struct("place", "code")))
    chunks = live.groupBy("conv_id", F.expr(f"place div {int(chunk)}").alias("chunk")).agg(rows.alias("rows"))
    chunks = chunks.select("conv_id", "chunk", F.col("rows.place").alias("places"), F.array_join("rows.code", "").alias("turns"))
    guessed = chunks.withColumn("after", F.when(F.lead("chunk").over(order).isNull(), costs(AT_END)).otherwise(costs((0, 0, 0, 0))))
    known = _settled(
        guessed.withColumn("before", solved("turns", "after")), "after", "before", F.lead("before").over(order), lambda now, old, result: again("turns", now, old, result)
    )
    entered = known.withColumn("enters", F.when(F.lag("chunk").over(order).isNull(), START).otherwise(ASSISTANT))
    paths = _settled(
        entered.withColumn("leaves", left_in("turns", "after", "enters")), "enters", "leaves", F.lag("leaves").over(order), lambda now, *_: left_in("turns", "after", now)
    )
    each = paths.select("conv_id", F.explode(F.arrays_zip("places", moves("turns", "after", "enters").alias("moves"))).alias("at"))
    missing = F.when(F.col("leaves") == USER, "A").when(F.col("leaves") == SYSTEM, "UA")
    ends = paths.select("conv_id", F.lit(_LAST).alias("place"), F.when(F.lead("chunk").over(order).isNull(), missing).alias("moves"))
    return each.select("conv_id", F.col("at.places").alias("place"), "at.moves").union(ends.where("moves is not null"))


def repaired(turns: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """Each distinct row of `turns` with its faults and what becomes of it, in order of `place`.

    `edits` has a letter for each turn that is kept, changed, deleted or inserted here, `result` the `role`
    and `text` of those that remain. A last row without a turn holds what is inserted at the end.
    """
    rows = ordered_turns(turns)
    code = F.when(F.col("truncated"), F.upper(_initial(F.col("role")))).otherwise(_initial(F.col("role")))
    first = F.min(F.struct("place", code.alias("code")))
    live = rows.where("not blank").groupBy("conv_id", "role", F.sha2("text", 256)).agg(first.alias("first")).select("conv_id", "first.*")
    found = _moves(live, chunk).withColumnRenamed("conv_id", "of")

    def turn(move: Column) -> Column:
        role = F.when(move == "k", F.col("role")).when(F.lower(move) == "u", "user").otherwise("assistant")
        return F.struct(role.alias("role"), F.when(F.upper(move) == move, "").otherwise(F.col("text")).alias("text"))

    copies = F.repeat(F.lit("d"), (F.coalesce("times", F.lit(0)) - F.when(F.col("moves").isNull(), 0).otherwise(F.col("times").isNotNull().cast("int"))).cast("int"))
    all_moves = F.concat(F.coalesce("moves", F.lit("")), copies)
    steps = F.filter(F.split(F.coalesce("moves", F.lit("")), ""), lambda m: (m != "d") & (m != ""))
    return rows.join(found, "place", "full").select(
        F.when(F.col("times").isNull(), F.col("of")).otherwise(F.col("conv_id")).alias("conv_id"),
        "place", "turn", "role", "times", "blank",
        (F.col("moves").isNotNull() & F.col("truncated")).alias("truncated"),
        F.when(~F.col("blank"), F.col("times") - F.col("moves").isNotNull().cast("int")).otherwise(0).alias("duplicates"),
        F.translate(all_moves, MOVES, EDITS).alias("edits"),
        F.transform(steps, turn).alias("result"),
    )


REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def reports(turns: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """Per conversation its faults, the cost of its edits, these in order (`audit`) and a digest of the result.

    `gaps` counts missing turn numbers, `illegal` neighbours whose roles can't follow each other. The
    digest is of all `role:text`, joined by line ends. It can only be taken in order, so a conversation's
    rows pass through one task, which keeps none of them.
    """
    costs = {"D": DELETE, "I": INSERT, "R": REROLE, "K": 0}

    def reported(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in REPORT.split(", ")]
        kinds = [pa.int64()] * 7 + [pa.string()] * 2
        now = audit = digest = None

        def closed() -> tuple:
            gaps = now["high"] - now["low"] + 1 - now["numbers"] if now["numbers"] else 0
            return (now["conv_id"], gaps, *[now[n] for n in names[2:7]], "".join(audit), digest.hexdigest())

        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if now is None or row["conv_id"] != now["conv_id"]:
                    if now:
                        done.append(closed())
                    now = dict.fromkeys([*names[1:7], "numbers"], 0) | {"conv_id": row["conv_id"], "low": None, "high": None, "role": None, "some": False}
                    audit, digest = [], sha256()
                audit.append(row["edits"])
                now["cost"] += sum(costs[e] * row["edits"].count(e) for e in costs)
                if row["times"]:
                    times, role = row["times"], row["initial"]
                    now["blank"] += times * row["blank"]
                    now["duplicate"] += row["duplicates"]
                    now["truncated"] += row["truncated"]
                    now["cost"] += TRUNCATED * (row["truncated"] and row["stays"])
                    now["illegal"] += times - 1 + (now["role"] is not None and now["role"] + role not in ("su", "ua", "au"))
                    now["role"] = role
                    if row["turn"] is not None and row["turn"] != now["high"]:
                        now["numbers"] += 1
                        now["low"], now["high"] = row["turn"] if now["low"] is None else now["low"], row["turn"]
                if row["said"] is not None:
                    digest.update(("\n" * now["some"] + row["said"]).encode())
                    now["some"] = True
            yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(zip(*done) if done else [[]] * 9, kinds)], names)
        if now:
            yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(closed(), kinds)], names)

    said = F.array_join(F.transform("result", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    rows = repaired(turns, chunk).select(
        F.col("conv_id").cast("long"), "place", F.col("turn").cast("long"), _initial(F.col("role")).alias("initial"), "times", "blank", "truncated", "duplicates", "edits",
        F.when(F.size("result") > 0, said).alias("said"),
        # A turn that was there stays if any letter but an insertion's or a deletion's is among its edits.
        F.col("edits").rlike("[KR]").alias("stays"),
    )
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(reported, REPORT)
