"""Arithmetic on ``timestamp_ntz`` values that represent UTC.

Spark's built-in truncation and difference functions convert these values through the session time
zone, which gives wrong results around DST transitions. These functions are time zone independent.
"""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def _to_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def timestamp_literal(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal in UTC. Naive datetimes are assumed to be UTC."""
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(timezone.utc).replace(tzinfo=None)
    return F.lit(timestamp.isoformat(" ")).cast("timestamp_ntz")


def to_epoch_micros(timestamp: Column | str) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return F.call_function(
        "div", _to_column(timestamp) - F.expr(_EPOCH), F.expr(_MICROSECOND)
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return F.call_function(
        "div", _to_column(end) - _to_column(start), F.expr(_MICROSECOND)
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return micros_between(start, end) / SECOND


def add_micros(timestamp: Column | str, micros: Column) -> Column:
    """Add ``micros`` microseconds to a timestamp."""
    return _to_column(timestamp) + F.expr(_MICROSECOND) * micros


def add_seconds(timestamp: Column | str, seconds: Column | str) -> Column:
    """Add a whole number of seconds to a timestamp."""
    return add_micros(timestamp, _to_column(seconds).cast("bigint") * SECOND)


def truncate_to_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its hour."""
    return add_micros(timestamp, -F.pmod(to_epoch_micros(timestamp), F.lit(HOUR)))


def minute_bucket(timestamp: Column | str) -> Column:
    """Return the index of a roughly one-minute time bucket. The index never decreases over time."""
    return F.shiftright(to_epoch_micros(timestamp), 26)


def to_zoned_timestamp(timestamp: Column | str) -> Column:
    """Convert to a time-zone-aware ``timestamp`` for the same instant, as required by watermarks."""
    return F.timestamp_micros(to_epoch_micros(timestamp))
