"""Finding secrets in whole texts, with built-in Spark expressions only.

Known forms come first: assignments to names like `password`, access keys and long lower-case hexadecimal
numbers. Then every other long run of letters and digits is judged by how random it looks:

1. Its alphabet tells its encoding (hexadecimal, base 32 or base 64).
2. Three tests ask whether its symbols could have been drawn at random: chi-squared for an even use of
   the alphabet, the number of runs in its upper and lower half, and the correlation of neighbours.
   Fisher's method combines their p-values.
3. Random strings have evenly spread p-values; names, paths and numbered words crowd near 0. For each
   encoding and length, the strings above the middle tell how many random ones there are, and the
   least p-value is taken above which at most a tenth of the strings are expected to be none. Short
   strings, on which the tests say little, so need more than long ones. Copies count once here.

Null texts count as empty and have no spans. Positions count code points, ends are exclusive, and a span
covers the whole match, an assignment's name included. Every row gives one row, repeated ones too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from busline.llm.tables import table, written

KINDS = ("assign", "access", "hex", "random")
ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
LEAST_ASSIGNED = 12
# Runs of one class of characters match as a whole, so their least length can stand in the pattern.
ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
HEXADECIMAL = r"[0-9a-f]{16,}"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"

DIGITS, LETTERS = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# What a string of each encoding looks like, and its symbols in order. The first that fits counts.
ENCODINGS = {
    "hex": (r"^[0-9a-f]+$", DIGITS + "abcdef"),
    "HEX": (r"^[0-9A-F]+$", DIGITS + "ABCDEF"),
    "base32": (r"^[A-Z2-7]+$", LETTERS + "234567"),
    "base64": (r"^[A-Za-z0-9+/]+$", LETTERS + LETTERS.lower() + DIGITS + "+/"),
}
FALSE_SHARE = 0.1
# Strings less likely than this are never random; p-values are counted in so many steps.
LEAST_P, STEPS = 0.001, 20

_SPANS = "array<struct<start:int,kind:int,end:int,found:string>>"


def matches(text: Column, pattern: str, kind: str, value: int = 0, least: int = 0) -> Column:
    """Spans of a pattern's matches, from left to right, whose group `value` has `least` characters.

    The text between matches and the matches themselves take turns, so their lengths give the places.
    """
    found = [F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) for group in (0, value)]
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("before"), found[0].alias("match"), found[1].alias("value"))
    nothing = F.array().cast(_SPANS)

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["before"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"), part["match"].alias("found"))
        counts = part["match"].isNotNull() & (F.length(part["value"]) >= least)
        return F.struct(end.alias("at"), F.when(counts, F.array_append(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), nothing.alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(parts, start, step, lambda done: done["spans"])).otherwise(nothing)


def _p_value(z: Column) -> Column:
    """How likely a normal variable lies at least `z` from its mean on either side, within 0.005."""
    return F.exp(-0.717 * F.abs(z) - 0.416 * z * z)


def randomness(symbols: Column, alphabet: Column) -> Column:
    """The combined p-value of the three tests for a string over an alphabet, given as text."""
    size = F.length(alphabet).cast("double")
    ranks = F.transform(F.split(symbols, ""), lambda s: F.position(s, alphabet).cast("double"))
    squares = F.aggregate(F.split(alphabet, ""), F.lit(0.0), lambda sum_, s: sum_ + F.pow(F.length(symbols) - F.length(F.replace(symbols, s, F.lit(""))), F.lit(2)))
    start = F.struct(*[F.lit(0.0).alias(name) for name in ("n", "upper", "changes", "last", "sum", "squares", "products")])

    def step(seen: Column, rank: Column) -> Column:
        half, both = size / 2, seen["last"] > 0
        sums = {
            "n": seen["n"] + 1,
            "upper": seen["upper"] + (rank > half).cast("double"),
            "changes": seen["changes"] + (both & ((rank > half) != (seen["last"] > half))).cast("double"),
            "last": rank,
            "sum": seen["sum"] + rank,
            "squares": seen["squares"] + rank * rank,
            "products": seen["products"] + rank * seen["last"],
        }
        return F.struct(*[value.alias(name) for name, value in sums.items()])

    def tested(seen: Column) -> Column:
        n = seen["n"]
        uneven = (squares * size / n - n - (size - 1)) / F.sqrt(2 * (size - 1) * (n - 1) / n)
        usual = 2 * seen["upper"] * (n - seen["upper"]) / n + 1
        runs = (seen["changes"] + 1 - usual) / F.sqrt(F.greatest((usual - 1) * (usual - 2) / (n - 1), F.lit(0.01)))
        # The string counts as closed to a ring by its mean, which changes little and needs no second pass.
        mean = seen["sum"] / n
        serial = ((seen["products"] - (n - 1) * mean * mean) / F.greatest(seen["squares"] - n * mean * mean, F.lit(0.01)) + 1 / n) * F.sqrt(n)
        return F.struct(*[F.greatest(F.log(_p_value(z)), F.lit(-100.0)).alias(name) for name, z in (("uneven", uneven), ("runs", runs), ("serial", serial))])

    logs = F.aggregate(ranks, start, step, tested)
    fisher = lambda e: F.exp(-e) * (1 + e + e * e / 2)
    return F.transform(F.transform(F.array(logs), lambda p: -(p["uneven"] + p["runs"] + p["serial"])), fisher)[0]


def judged(spans: Column) -> Column:
    """Candidate spans of a known encoding that mix letters and digits, each with its class and p-value."""
    mixed = F.filter(spans, lambda s: s["found"].rlike("[0-9]") & s["found"].rlike("[A-Za-z]"))
    symbols = F.transform(mixed, lambda s: F.struct(s.alias("span"), F.rtrim(F.translate(s["found"], "-_", "+/"), F.lit("=")).alias("symbols")))

    def encoding(text: Column) -> Column:
        known = [F.when(text.rlike(looks), F.struct(F.lit(name).alias("name"), F.lit(alphabet).alias("alphabet"))) for name, (looks, alphabet) in ENCODINGS.items()]
        return F.coalesce(*known)

    # Each step's results are kept in a list of their own: an expression inside a lambda would run again for every symbol.
    encoded = F.transform(symbols, lambda s: F.struct(s["span"].alias("span"), s["symbols"].alias("symbols"), encoding(s["symbols"]).alias("encoding")))
    return F.transform(
        F.filter(encoded, lambda s: s["encoding"].isNotNull()),
        lambda s: F.struct(
            s["span"]["start"].alias("start"),
            s["span"]["end"].alias("end"),
            F.concat_ws(":", s["encoding"]["name"], F.floor(F.log2(F.length(s["symbols"])))).alias("class"),
            randomness(s["symbols"], s["encoding"]["alphabet"]).alias("p"),
            F.xxhash64(s["symbols"]).alias("hash"),
        ),
    )


def least_p_values(candidates: DataFrame) -> DataFrame:
    """Per `class` the step of `p` from which on at most `FALSE_SHARE` of the strings are expected not to be random.

    Classes are encodings and powers of two of the length, so there are at most some hundred.
    """
    steps = F.least(F.floor(F.col("p") * STEPS), F.lit(STEPS - 1))
    counts = candidates.where(F.col("p") >= LEAST_P).groupBy("class", steps.alias("step")).agg(F.count_distinct("hash").alias("n"))
    above = F.sum("n").over(W.partitionBy("class").orderBy(F.desc("step")))
    # One more than seen: a class of a single string can't tell, and is believed.
    random = 1 + 2 * F.sum(F.when(F.col("step") >= STEPS // 2, F.col("n")).otherwise(0)).over(W.partitionBy("class"))
    rated = counts.select("class", "step", above.alias("above"), random.alias("random"))
    enough = F.col("above") - F.col("random") * (1 - F.col("step") / STEPS) <= FALSE_SHARE * F.col("above")
    return rated.where(enough).groupBy("class").agg((F.min("step") / STEPS).alias("least"))


def secrets(documents: DataFrame) -> DataFrame:
    """The columns of `documents` but `text`, with `known` and `random`: the spans of known forms and of random strings.

    Both are lists of `start`, `kind` (its place in `KINDS`) and `end`, in order.
    """
    text = F.coalesce("text", F.lit(""))
    known = F.concat(
        matches(text, ASSIGNED, "assign", 1, LEAST_ASSIGNED), matches(text, ACCESS_KEY, "access"), matches(text, HEXADECIMAL, "hex")
    )
    others = [F.col(c) for c in documents.columns if c != "text"]
    found = documents.select(F.struct(*others).alias("row"), known.alias("known"), judged(matches(text, CANDIDATE, "random")).alias("judged"))
    found = written(found, "secret-spans")
    least = least_p_values(found.select(F.inline("judged"))).agg(F.map_from_entries(F.collect_list(F.struct("class", "least")))).scalar()

    limited = found.withColumn("least", least)
    apart = lambda s: ~F.exists("known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
    secret = lambda s: (s["p"] >= F.greatest(F.try_element_at("least", s["class"]), F.lit(LEAST_P))) & F.try_element_at("least", s["class"]).isNotNull() & apart(s)
    span = lambda s, kind: F.struct(s["start"].alias("start"), kind.alias("kind"), s["end"].alias("end"))
    return limited.select(
        "row.*",
        F.array_sort(F.transform("known", lambda s: span(s, s["kind"]))).alias("known"),
        F.transform(F.filter("judged", secret), lambda s: span(s, F.lit(KINDS.index("random")))).alias("random"),
    )


def described(spans: Column) -> Column:
    """Spans as text: `kind:start:end`, joined by commas."""
    name = lambda s: F.element_at(F.array(*[F.lit(k) for k in KINDS]), s["kind"] + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its spans, how many there are of each known form, and a digest of those."""
    found = secrets(table(spark, folder, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *[count(kind) for kind in KINDS[:3]],
        F.sha2(described(F.col("known")), 256).alias("base_sha256"),
        described(F.array_sort(F.concat("known", "random"))).alias("spans"),
    )
