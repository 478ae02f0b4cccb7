"""Decoding rules for delivery requests, batches, log lines and windowed keys."""

from __future__ import annotations

from pyspark.sql import functions as F

from busline.functions.json import read_windowed_key, windowed_key
from busline.functions.time import parse_due_time
from busline.plans import deliveries, messages
from tests.rows import at, envelope, in_order

# Made-up request payloads covering malformed and unusual input.
REQUESTS = [
    ("oops", "not_object"),
    ('[{"uuid":"a","queue":"q","time":"2024-03-05T10:27:19"}]', "not_object"),
    ("", "not_object"),
    ("null", "not_object"),
    (None, "null_value"),
    ('{"UUID":"a","queue":"q","time":"2024-03-05T10:27:19"}', "missing_uuid"),
    ("{'uuid':'a','queue':'q','time':'2024-03-05T10:27:19'}", None),
    ('{uuid:"a",queue:"q",time:"2024-03-05T10:27:19"}', None),
    ('{"uuid":"a","queue":"q","time":"2024-03-05T10:27:19"} trailing', None),
    ('{"uuid":"a","time":"2024-03-05T10:27:19"}', "missing_queue"),
    ('{"uuid":"","queue":"","time":"2024-03-05T10:27:19"}', None),
    ('{"uuid":"a","queue":"q","time":"2024-03-05T10:27:19Z"}', "bad_time"),
    ('{"uuid":"a","queue":"q","time":"2024-02-30T10:00:00"}', "bad_time"),
    ('{"uuid":"a","queue":"q","time":"2024-3-5T1:2:3"}', "bad_time"),
    ('{"uuid":"a","queue":"q","time":"2024-03-05 10:27:19"}', "bad_time"),
    ('{"uuid":"a","queue":"q","time":"2024-03-05T10:27:19.123"}', "bad_time"),
    ('{"uuid":"a","queue":"q","time":"2024-03-05T10:27:19 "}', "bad_time"),
    ('{"uuid":"a","queue":"q"}', "bad_time"),
    ('{"uuid":1.50,"queue":"q","time":"2024-03-05T10:27:19"}', None),
    ('{"uuid":"a","queue":"q","time":"2024-03-05T10:27:19"', "not_object"),
]


def test_request_reject_reasons(spark):
    df = envelope(spark, in_order([(v, i) for i, (v, _) in enumerate(REQUESTS)]))
    got = {r["offset"]: r["reason"] for r in deliveries.rejected_requests(df).collect()}
    want = {i: reason for i, (_, reason) in enumerate(REQUESTS) if reason}
    assert got == want


def test_decoded_fields_and_canonical_json(spark):
    df = envelope(spark, in_order([(v, i) for i, (v, _) in enumerate(REQUESTS)]))
    decoded = {r["offset"]: r for r in deliveries.decode_requests(df).collect()}
    assert decoded[6]["uuid"] == "a" and decoded[7]["queue"] == "q"
    assert decoded[18]["uuid"] == "1.5"
    assert decoded[8]["due_at"] is not None
    assert 0 not in decoded and 2 not in decoded and 3 not in decoded
    canon = {r["offset"]: r["json"] for r in deliveries.canonical_json(df).collect()}
    assert canon[9] == '{"uuid":"a","time":"2024-03-05T10:27:19"}'


def test_due_time_is_strict_utc(spark):
    df = spark.createDataFrame([("2024-03-05T10:27:19",), ("2024-03-05T10:27:19+03:00",)], "t string")
    got = [r[0] for r in df.select(parse_due_time(F.col("t"))).collect()]
    assert got == [at(0).replace(month=3, day=5, hour=10, minute=27, second=19), None]


# Made-up batch payloads.
BATCHES = [
    "[]",
    "[null]",
    '[{"uuid":"a","time":"2024-01-01T00:00:00"},null]',
    '{"uuid":"b","time":"2024-01-01T00:00:00"}',
    '[{"uuid":"c","time":"2024-01-01T00:00:00"}',
    "oops",
    None,
    '[{"uuid":"d","time":"soon"}]',
]


def test_log_lines(spark):
    values = ['{"message":"x"}', '{ "message" : "x" }', '{"message":"\\u0078"}', "plain", "[1]", "null",
              '{"Message":"x"}', '{"message":1.50}', None, '{message:"y"} tail']
    df = envelope(spark, in_order([(v, i) for i, v in enumerate(values)]))
    decoded = {r["offset"]: r["message"] for r in messages.decode_log_entries(df).collect()}
    assert decoded == {0: "x", 1: "x", 2: "x", 6: None, 7: "1.5", 9: "y"}
    rejects = {r["offset"]: r["reason"] for r in messages.rejected_log_lines(df).collect()}
    assert rejects == {3: "not_object", 4: "not_object", 5: "not_object", 8: "null_value"}


def test_windowed_key_round_trip(spark):
    df = spark.createDataFrame([("q", at(60), at(180))], "k string, s timestamp, e timestamp")
    key = df.select(windowed_key(F.col("k"), F.col("s"), F.col("e")).alias("j")).first()["j"]
    assert key == '{"key":"q","window_start":"2024-01-01T00:01:00.000Z","window_end":"2024-01-01T00:03:00.000Z"}'
    back = spark.createDataFrame([(key,), ("notify.sms",), (None,)], "j string").select(
        read_windowed_key(F.col("j")).alias("k")
    ).collect()
    assert tuple(back[0]["k"]) == ("q", at(60), at(180))
    assert tuple(back[1]["k"]) == (None, None, None)
