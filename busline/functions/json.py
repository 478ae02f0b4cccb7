"""JSON codecs for message payloads.

Decoding follows one rule set everywhere: a value is read with a fixed schema, field names are
case-sensitive, unquoted or single-quoted names are accepted, text after the first complete value is
ignored, and a non-string where a string is expected is kept as its JSON text. Each decoder returns
the parsed struct and a flag that tells whether the text was one JSON object at all, so callers can
split accepted records from rejects without a second parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from busline.functions.time import iso_millis_utc, parse_iso_instant
from busline.schemas import DELIVERY, DELIVERY_BATCH, LOG_ENTRY, WINDOWED_KEY_TEXT

CORRUPT = "_corrupt_record"

# Reader options shared by all decoders.
READ_OPTIONS = {
    "allowUnquotedFieldNames": "true",
    "allowSingleQuotes": "true",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
}


def _with_corrupt(schema: StructType) -> StructType:
    return StructType(list(schema.fields) + [StructField(CORRUPT, StringType())])


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse text as one JSON object with the schema, keeping a corrupt-record marker."""
    return F.from_json(text, _with_corrupt(schema), READ_OPTIONS)


def is_object(parsed: Column) -> Column:
    """True when the parsed text was one JSON object (not null, empty, an array or broken)."""
    return parsed.isNotNull() & parsed[CORRUPT].isNull()


def decode_delivery(text: Column) -> Column:
    """Struct of uuid, queue, context, time plus the corrupt marker, from one delivery object."""
    return parse_object(text, DELIVERY)


def decode_log_entry(text: Column) -> Column:
    """Struct of message plus the corrupt marker, from one log line."""
    return parse_object(text, LOG_ENTRY)


def decode_delivery_batch(text: Column) -> Column:
    """Array of deliveries; a single object reads as a one-element array, null items stay null.

    Null, empty, cut-short or otherwise unreadable text gives null.
    """
    return F.from_json(text, DELIVERY_BATCH, READ_OPTIONS)


def delivery_struct(parsed: Column) -> Column:
    """Drop the corrupt marker from a decoded delivery."""
    return F.struct(*[parsed[name].alias(name) for name in DELIVERY.fieldNames()])


def encode_json(value: Column) -> Column:
    """JSON text of a struct or array; null fields are omitted."""
    return F.to_json(value, {"ignoreNullFields": "true"})


def windowed_key(key: Column, window_start: Column, window_end: Column) -> Column:
    """JSON key {key, window_start, window_end} with ISO millisecond UTC times."""
    return F.to_json(
        F.struct(
            key.alias("key"),
            iso_millis_utc(window_start).alias("window_start"),
            iso_millis_utc(window_end).alias("window_end"),
        ),
        {"ignoreNullFields": "false"},
    )


def read_windowed_key(text: Column) -> Column:
    """Struct (queue, window_start, window_end) from a windowed key; fields null when unreadable."""
    parsed = F.from_json(text, WINDOWED_KEY_TEXT, READ_OPTIONS)
    return F.struct(
        parsed["key"].alias("queue"),
        parse_iso_instant(parsed["window_start"]).alias("window_start"),
        parse_iso_instant(parsed["window_end"]).alias("window_end"),
    )


def with_parsed(records: DataFrame, name: str, parsed: Column) -> DataFrame:
    """Adds a parsed column that is computed once per record.

    Spark copies a plain column into every filter that reads it and parses again there; it moves no
    filter below an explode.
    """
    return records.select("*", F.explode(F.array(parsed)).alias(name))
