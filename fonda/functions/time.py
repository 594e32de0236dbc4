"""Time expressions. Event times are zone-less; arrival times are UTC instants.

All UTC conversions work on epoch microseconds, so they do not depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_US = 86_400_000_000
_HOUR_US = 3_600_000_000


def parse_ntz(c: Column) -> Column:
    """Read ISO text as a zone-less time, with or without a fraction.

    A trailing 'Z' or offset is ignored and a date alone reads as midnight;
    anything that is not a valid time (e.g. '31/02/2025 10:00') is null.
    """
    return c.try_cast("timestamp_ntz")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / _DAY_US).cast("int"))


def _micros_of_day(ts: Column) -> Column:
    return F.pmod(F.unix_micros(ts), F.lit(_DAY_US))


def utc_wall(ts: Column) -> Column:
    """The UTC wall-clock time of an instant, as a zone-less timestamp."""
    midnight = utc_date(ts).cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", _micros_of_day(ts), midnight)


def utc_time_text(ts: Column) -> Column:
    """The UTC time of day of an instant as 'HH:MM:SS.ffffff'."""
    us = _micros_of_day(ts)
    secs = F.floor(us / 1_000_000)
    return F.format_string(
        "%02d:%02d:%02d.%06d",
        F.floor(secs / 3600).cast("int"),
        F.floor(F.pmod(secs, 3600) / 60).cast("int"),
        F.pmod(secs, 60).cast("int"),
        F.pmod(us, 1_000_000).cast("int"),
    )


def wall_micros(c: Column) -> Column:
    """Microseconds of a zone-less time since 1970, whatever the session's time
    zone: differences don't jump when clocks change."""
    seconds = F.unix_date(c.cast("date")).cast("long") * 86_400 + F.hour(c) * 3_600 + F.minute(c) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), c) * 1_000_000).cast("long")


def utc_hour(ts: Column) -> Column:
    """An instant truncated to its UTC hour, still an instant."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(_HOUR_US)))
