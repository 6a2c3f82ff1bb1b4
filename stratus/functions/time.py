"""Time expressions that do not depend on the session time zone.

Observation times are epoch seconds; stored timestamps are TIMESTAMP_NTZ meant as
UTC.  All conversions go through arithmetic on TIMESTAMP_NTZ values, so the result
is the same whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS = 1_000_000


def epoch_ntz() -> Column:
    """1970-01-01 00:00:00 as TIMESTAMP_NTZ."""
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def ntz_literal(value: dt.datetime | dt.date | str) -> Column:
    """A TIMESTAMP_NTZ literal from a Python datetime (or ISO text)."""
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else str(value)
    return F.lit(text).cast("timestamp_ntz")


def utc_from_epoch(seconds: Column) -> Column:
    """UTC wall-clock time (TIMESTAMP_NTZ) of an epoch-seconds value."""
    return F.timestamp_add("SECOND", seconds, epoch_ntz())


def local_from_epoch(seconds: Column, zone: str) -> Column:
    """Wall-clock time in ``zone`` (an IANA name) of an epoch-seconds value.

    Two instants an hour apart can share a wall-clock time when clocks fall back.
    """
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_from_epoch(seconds))


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (TIMESTAMP_NTZ), rounded down."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return ((micros - F.pmod(micros, F.lit(_MICROS))) / F.lit(_MICROS)).cast("bigint")


def epoch_seconds(ts: Column) -> Column:
    """Epoch seconds of a UTC TIMESTAMP_NTZ, rounded down."""
    return seconds_between(epoch_ntz(), ts)


def calendar_columns(ts: Column) -> list[Column]:
    """date, hour, day (of month), month and year of a TIMESTAMP_NTZ."""
    return [
        F.to_date(ts).alias("date"),
        F.hour(ts).alias("hour"),
        F.dayofmonth(ts).alias("day"),
        F.month(ts).alias("month"),
        F.year(ts).alias("year"),
    ]


def hours_between(start: Column, end: Column) -> Column:
    """Hours from ``start`` to ``end`` as a double (microsecond precision)."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(3600.0 * _MICROS)
