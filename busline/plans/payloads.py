"""Which fields the JSON payloads of a topic really hold."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from busline.operators.records import dedupe_records
from busline.schemas import TOPICS
from busline.sources.topics import read_topics


def _no_number(name: str):
    raise ValueError(f"{name} is no JSON")


def json_paths(text: str) -> set[tuple[str, str]]:
    """Path and type of every value in a JSON text; empty unless the whole text is one valid JSON value.

    Texts nested deeper than Python's reader goes (thousands of levels) are taken for invalid.
    """
    try:
        # Objects come as tuples of pairs, so repeated names all count. Numbers are never computed.
        whole = json.loads(text, object_pairs_hook=tuple, parse_int=float, parse_constant=_no_number)
    except (ValueError, RecursionError):
        return set()
    found, waiting = set(), [("$", whole)]
    while waiting:
        path, value = waiting.pop()
        if isinstance(value, tuple):
            kind = "object"
            waiting += [(f"{path}.{name}", inner) for name, inner in value]
        elif isinstance(value, list):
            kind = "array"
            waiting += [(f"{path}[]", inner) for inner in value]
        else:
            kind = {str: "string", float: "number", bool: "boolean"}.get(type(value), "null")
        found.add((path, kind))
    return found


def _partial_fields(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts of each Arrow batch, so that few rows leave a task."""
    for batch in batches:
        fields: dict[tuple, list[int]] = {}
        for topic, value, at in batch.itertuples(index=False):
            for field in json_paths(value):
                held = fields.setdefault((topic, *field), [0, at, at])
                held[:] = held[0] + 1, min(held[1], at), max(held[2], at)
        # Half a surrogate pair, which only an escape can give, is no text.
        rows = [(topic, path.encode("utf-8", "replace").decode(), kind, *held) for (topic, path, kind), held in fields.items()]
        yield pd.DataFrame(rows, columns=["topic", "path", "json_type", "records", "first_us", "last_us"])


def fields_of(topics: DataFrame) -> DataFrame:
    """Per topic, path and JSON type: how many records hold it, and the first and last of their times.

    `$` is the whole payload, `.name` a field of an object, `[]` any element of an array. Payloads that are
    not one valid JSON value don't count; JSON held in a string stays a string.
    """
    records = dedupe_records(topics.select("topic", "partition", "offset", "value", "ts"))
    # Plain text that can't begin a JSON value needn't leave the JVM.
    likely = records.where(F.col("value").rlike(r'\A[ \t\r\n]*[\[{"tfn0-9-]'))
    partial = likely.select("topic", "value", F.unix_micros("ts").alias("at")).mapInPandas(
        _partial_fields, "topic string, path string, json_type string, records long, first_us long, last_us long"
    )
    return partial.groupBy("topic", "path", "json_type").agg(
        F.sum("records").alias("records"),
        F.timestamp_micros(F.min("first_us")).alias("first_ts"),
        F.timestamp_micros(F.max("last_us")).alias("last_ts"),
    )


def payload_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Fields of the three topics' payloads."""
    return fields_of(read_topics(spark, folder, TOPICS))
