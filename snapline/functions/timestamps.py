"""Timestamp helpers.

The jobs run with a UTC session time zone, so a zoneless timestamp holds the
UTC wall-clock time of an instant.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

_MICROS_PER_HOUR = 3_600_000_000.0


def iso_to_utc(col: Column | str) -> Column:
    """ISO 8601 text to a zoneless UTC timestamp.

    'Z' means UTC and an offset is subtracted (10:00:00+02:00 becomes 08:00:00);
    fractional seconds are kept to the microsecond.  Text that is not a
    timestamp gives null.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_timestamp(c).cast("timestamp_ntz")


def epoch_micros(col: Column) -> Column:
    """Microseconds since the epoch of a zoneless UTC (or zoned) timestamp."""
    return F.unix_micros(col.cast("timestamp"))


def hours_between(start: Column, end: Column) -> Column:
    """(end - start) in fractional hours."""
    return (epoch_micros(end) - epoch_micros(start)) / F.lit(_MICROS_PER_HOUR)
