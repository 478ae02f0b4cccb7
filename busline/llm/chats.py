"""Formatting chats of any known layout for training, with built-in Spark expressions only.

Sources write chats in different layouts: a row per turn, a prompt with its completion, an
instruction with its output, or a list of messages. A record's layout is recognised by its
fingerprint, a hash of the nested field paths that it fills, and the layout's mapping turns the record
into canonical turns of `role` and `text`.

A chat is written as `<|im_start|>role`, a line end, the text and `<|im_end|>` per turn. Control
strings inside roles and texts (those of this template and of other common ones) get a backslash
after their first character, or one more if they have some already, so that reading takes exactly
one away and every text comes back unchanged.

Null texts and roles count as empty. Records of unknown layouts give no turns and are listed by
`unknown_layouts`. Turns of equal number are put in order by role and text; repeated rows are turns
of their own. Chats without turns are not in the result.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, END = "<|im_start|>", "<|im_end|>\n"
#: What follows the first character of each control string: ChatML, end-of-text and instruction marks.
CONTROL = r"\|im_start\|>|\|im_end\|>|\|endoftext\|>|s>|/s>|/?INST\]"
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


@dataclass(frozen=True)
class Layout:
    """The field paths of a layout, those of them that may be null, and its turns as a SQL array."""

    paths: tuple[str, ...]
    turns: str
    nullable: tuple[str, ...] = field(default=())


LAYOUTS = {
    "turn": Layout(("role", "text"), "array(struct(role, text))", ("role", "text")),
    "prompt": Layout(("prompt", "completion"), "array(struct('user' as role, prompt as text), struct('assistant' as role, completion as text))"),
    "instruction": Layout(
        ("instruction", "input", "output"),
        "array(struct('user' as role, concat_ws('\n\n', instruction, input) as text), struct('assistant' as role, output as text))",
        ("input",),
    ),
    "messages": Layout(("messages[].role", "messages[].content"), "transform(messages, m -> struct(m.role as role, m.content as text))"),
    "conversations": Layout(("conversations[].from", "conversations[].value"), "transform(conversations, m -> struct(m.from as role, m.value as text))"),
}


def field_paths(schema: T.StructType, before: str = "") -> list[str]:
    """The nested paths of all leaves of a schema; `[]` stands for the elements of an array."""
    paths = []
    for f in schema:
        path, kind = before + f.name, f.dataType
        while isinstance(kind, T.ArrayType):
            path, kind = path + "[]", kind.elementType
        paths += field_paths(kind, path + ".") if isinstance(kind, T.StructType) else [path]
    return paths


def _filled(path: str) -> Column:
    """Whether a record fills a path; a list's fields count as filled if the list is there."""
    return F.col(path.split("[]")[0]).isNotNull()


def fingerprint(schema: T.StructType, layouts: dict[str, Layout]) -> Column:
    """A hash of the paths that a record fills, among those that any layout knows."""
    known = {p for layout in layouts.values() for p in layout.paths}
    paths = sorted(known.intersection(field_paths(schema)))
    return F.sha2(F.concat_ws("\n", *[F.when(_filled(p), F.lit(p)) for p in paths]), 256)


def _fingerprints(layout: Layout) -> list[Column]:
    """Those of a layout with any of its nullable fields null."""
    subsets = [set(s) for n in range(len(layout.nullable) + 1) for s in combinations(layout.nullable, n)]
    return [F.sha2(F.lit("\n".join(sorted(set(layout.paths) - s))), 256) for s in subsets]


def _usable(schema: T.StructType, layouts: dict[str, Layout]) -> dict[str, Layout]:
    return {n: layout for n, layout in layouts.items() if set(layout.paths) <= set(field_paths(schema))}


def canonical_turns(records: DataFrame, chat: str, turn: str, layouts: dict[str, Layout] = LAYOUTS) -> DataFrame:
    """Turns (`chat`, `turn`, `part`, `role`, `text`) of records that have a chat's id and a turn number."""
    mark, turns = fingerprint(records.schema, layouts), F.lit(None)
    for layout in _usable(records.schema, layouts).values():
        mapped = F.expr(layout.turns).cast("array<struct<role: string, text: string>>")
        turns = F.when(F.col("fingerprint").isin(_fingerprints(layout)), mapped).otherwise(turns)
    found = records.withColumn("fingerprint", mark).select(F.col(chat).alias("chat"), F.col(turn).alias("turn"), F.posexplode(turns).alias("part", "said"))
    role = F.coalesce("said.role", F.lit(""))
    for own, usual in ROLES.items():
        role = F.when(F.col("said.role") == own, usual).otherwise(role)
    return found.select("chat", "turn", "part", role.alias("role"), F.coalesce("said.text", F.lit("")).alias("text"))


def unknown_layouts(records: DataFrame, layouts: dict[str, Layout] = LAYOUTS) -> DataFrame:
    """The records that no layout fits, with their `fingerprint`."""
    known = [f for layout in _usable(records.schema, layouts).values() for f in _fingerprints(layout)]
    return records.withColumn("fingerprint", fingerprint(records.schema, layouts)).where(~F.col("fingerprint").isin(known))


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[]\\*)(?={CONTROL})", r"$1\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[]\\*)\\(?={CONTROL})", "$1")


def formatted_chats(turns: DataFrame, trained: str = "assistant") -> DataFrame:
    """Per chat its `formatted` text and `loss_spans`: where the `trained` role's texts are, in UTF-8 bytes."""
    head = F.concat(F.lit(START), escaped(F.translate("role", "\n", " ")), F.lit("\n"))
    text = escaped(F.col("text"))
    sized = turns.select("chat", "turn", "part", "role", "text", head.alias("head"), text.alias("body"))
    piece = F.octet_length("head") + F.octet_length("body") + len(END)
    order = W.partitionBy("chat").orderBy("turn", "part", "role", "text").rowsBetween(W.unboundedPreceding, W.currentRow)
    placed = sized.withColumn("end", F.sum(piece.cast("long")).over(order))
    start = F.col("end") - len(END) - F.octet_length("body")
    rows = placed.select(
        "chat",
        F.struct(
            "end", F.concat("head", "body", F.lit(END)).alias("piece"), (F.col("role") == trained).alias("trained"),
            start.alias("start"), F.octet_length("body").alias("length"),
        ).alias("row"),
    )
    chats = rows.groupBy("chat").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    spans = F.transform(F.filter("rows", lambda r: r["trained"]), lambda r: F.struct(r["start"], r["length"]))
    return chats.select("chat", F.array_join(F.transform("rows", lambda r: r["piece"]), "").alias("formatted"), spans.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted chat, as an array of `role` and `text`."""
    parts = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda _, place: place > 0)

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        text = F.substr(part, F.length(role) + 2, F.length(part) - F.length(role) - 1 - len(END))
        return F.struct(unescaped(role).alias("role"), unescaped(text).alias("text"))

    return F.transform(parts, turn)


def loss_texts(formatted: Column, spans: Column) -> Column:
    """The texts under the loss mask, unescaped and in order."""
    cut = lambda data, span: unescaped(F.decode(F.substring(data, span["start"].cast("int") + 1, span["length"]), "UTF-8"))
    return F.flatten(F.transform(F.array(F.encode(formatted, "UTF-8")), lambda data: F.transform(spans, lambda span: cut(data, span))))
