"""Parsing stamped ``date_time`` text into zone-free timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STAMP_PATTERN = "yyyy-MM-dd_HH:mm:ssX"


def _epoch() -> Column:
    return F.make_timestamp_ntz(F.lit(1970), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def parse_stamp(text: Column) -> Column:
    """``yyyy-MM-dd_HH:mm:ss`` as TIMESTAMP_NTZ; NULL for other shapes or impossible dates.

    The text is parsed once, as a UTC instant (a ``Z`` offset is appended), and
    turned into zone-free wall-clock time with integer arithmetic, so neither
    the session time zone nor daylight-saving gaps can shift it.  The input is
    referenced only once, which keeps generated code small when it is itself a
    decoded JSON field.
    """
    instant = F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(STAMP_PATTERN))
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), _epoch())


def as_instant(ntz: Column) -> Column:
    """A TIMESTAMP_NTZ read as UTC wall-clock time, as a TIMESTAMP (needed for watermarks).

    The conversion is integer arithmetic on microseconds, so it is monotonic
    and independent of the session time zone.
    """
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch(), ntz))


def hour_start(ntz: Column) -> Column:
    """The start of the hour of a TIMESTAMP_NTZ, as TIMESTAMP_NTZ (no time-zone conversion)."""
    return F.make_timestamp_ntz(
        F.year(ntz), F.month(ntz), F.dayofmonth(ntz), F.hour(ntz), F.lit(0), F.lit(0)
    )
