"""Time parsing and calendar bucketing, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Feed times: minute precision, optional seconds and fraction, then 'Z' or a
# +-HH:mm offset. Anything else is not a time.
FEED_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm[:ss[.SSSSSSSSS]]XXX"

FEED_TIME_SHAPE = r"^\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d{1,9})?)?(Z|[+-]\d\d:\d\d)$"

_SECONDS_PER_DAY = 86400
_SECONDS_PER_HOUR = 3600


def feed_time(text: Column) -> Column:
    """Parse feed time text to an instant; NULL when the text does not match."""
    # The pattern alone also takes lower-case letters, signs and longer years.
    return F.when(text.rlike(FEED_TIME_SHAPE), F.try_to_timestamp(text, F.lit(FEED_TIME_PATTERN)))


def duration_seconds(begin: Column, end: Column) -> Column:
    """End minus begin in whole seconds, as INT; may be negative, NULL if either is NULL."""
    return (F.unix_seconds(end) - F.unix_seconds(begin)).try_cast("int")


def minutes_between(begin: Column, end: Column) -> Column:
    """End minus begin in minutes, fractions kept."""
    return (F.unix_micros(end) - F.unix_micros(begin)) / F.lit(60_000_000.0)


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(_SECONDS_PER_DAY)).cast("int"))


def utc_month(ts: Column) -> Column:
    """The first day of the UTC month of an instant."""
    return F.trunc(utc_day(ts), "month")


def utc_hour(ts: Column) -> Column:
    """An instant truncated to the start of its UTC hour."""
    hours = F.floor(F.unix_seconds(ts) / F.lit(_SECONDS_PER_HOUR))
    return F.timestamp_seconds(hours * F.lit(_SECONDS_PER_HOUR))
