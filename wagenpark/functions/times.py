"""Time arithmetic that does not depend on the session's time zone."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from wagenpark.functions.rules import first_match

_SECONDS_PER_DAY = 86_400
_MICROS_PER_HOUR = 3_600_000_000


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional hours from `start` to `end`; negative if `end` is earlier."""
    return (F.unix_micros(end) - F.unix_micros(start)) / _MICROS_PER_HOUR


def first_after(timestamp: Column, candidates: Iterable[datetime]) -> Column:
    """Return the earliest candidate strictly after `timestamp`, or null if there is none."""
    return first_match((timestamp < ts, ts) for ts in sorted(candidates)).cast(
        "timestamp_ltz"
    )


def last_before(timestamp: Column, candidates: Iterable[datetime]) -> Column:
    """Return the latest candidate strictly before `timestamp`, or null if there is none."""
    return first_match(
        (timestamp > ts, ts) for ts in sorted(candidates, reverse=True)
    ).cast("timestamp_ltz")
