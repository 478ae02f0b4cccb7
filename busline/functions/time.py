"""UTC time helpers built from Spark expressions.

All helpers are independent of `spark.sql.session.timeZone`: they work on epoch microseconds or
parse with an explicit zone, so a job gives the same answer whatever zone the session uses.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layout of a delivery due time: local date and time to the second, no zone.
DUE_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ssX"

US_PER_SECOND = 1_000_000
US_PER_HOUR = 3_600 * US_PER_SECOND
US_PER_DAY = 24 * US_PER_HOUR

_UNITS = {
    "ms": 1_000,
    "millisecond": 1_000,
    "milliseconds": 1_000,
    "s": US_PER_SECOND,
    "second": US_PER_SECOND,
    "seconds": US_PER_SECOND,
    "min": 60 * US_PER_SECOND,
    "minute": 60 * US_PER_SECOND,
    "minutes": 60 * US_PER_SECOND,
    "h": US_PER_HOUR,
    "hour": US_PER_HOUR,
    "hours": US_PER_HOUR,
    "day": US_PER_DAY,
    "days": US_PER_DAY,
}


def duration_us(duration: str | int) -> int:
    """Microseconds in a duration such as "10 seconds", "2 minutes" or "24 hours"."""
    if isinstance(duration, int):
        return duration
    total = 0
    parts = duration.split()
    if len(parts) % 2:
        raise ValueError(f"cannot read duration {duration!r}")
    for amount, unit in zip(parts[::2], parts[1::2]):
        if unit.lower() not in _UNITS:
            raise ValueError(f"unknown unit in duration {duration!r}")
        total += int(float(amount) * _UNITS[unit.lower()])
    return total


def utc_instant(text: str) -> Column:
    """A timestamp literal for an ISO date-time read in UTC, e.g. "2024-03-08 00:00:00"."""
    moment = datetime.fromisoformat(text).replace(tzinfo=timezone.utc)
    return F.timestamp_micros(F.lit(int(moment.timestamp()) * US_PER_SECOND + moment.microsecond))


def parse_due_time(text: Column) -> Column:
    """Due time read strictly as yyyy-MM-dd'T'HH:mm:ss in UTC; anything else gives null.

    A zone suffix, milliseconds, a space instead of T, one-digit fields, trailing text and
    impossible dates (30 February) all give null.
    """
    return F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(DUE_TIME_PATTERN))


def utc_hour(ts: Column) -> Column:
    """The timestamp truncated to the UTC hour."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / US_PER_HOUR) * US_PER_HOUR)


def utc_hour_ceil(ts: Column) -> Column:
    """The first UTC hour boundary at or after the timestamp."""
    return F.timestamp_micros(F.ceil(F.unix_micros(ts) / US_PER_HOUR) * US_PER_HOUR)


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of the timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / US_PER_DAY).cast("int"))


def next_whole_second(ts: Column) -> Column:
    """The first whole second strictly after the timestamp."""
    return F.timestamp_micros((F.floor(F.unix_micros(ts) / US_PER_SECOND) + 1) * US_PER_SECOND)


def seconds_between(later: Column, earlier: Column) -> Column:
    """later - earlier in seconds, as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(US_PER_SECOND))


def epoch_millis(ts: Column) -> Column:
    """Epoch milliseconds of the timestamp."""
    return F.unix_millis(ts)


def iso_millis_utc(ts: Column) -> Column:
    """ISO 8601 text with milliseconds and a Z suffix, e.g. 2024-03-07T14:56:00.000Z."""
    return F.to_json(
        F.struct(ts.alias("t")),
        {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'", "timeZone": "UTC"},
    ).substr(7, 24)


def parse_iso_instant(text: Column) -> Column:
    """An ISO 8601 date-time with a zone (Z or an offset) as an instant; otherwise null."""
    has_zone = text.rlike(r"T[0-9:.]+(Z|[+-][0-9]{2}(:?[0-9]{2})?)$")
    return F.when(has_zone, F.try_to_timestamp(text))
