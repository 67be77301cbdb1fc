"""Time expressions.  Everything is UTC and independent of the session time zone:
dates are derived from epoch microseconds, and event times are read with an
explicit zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# An ISO-8601 local date-time: date, 'T', time, optional fraction; digits beyond microseconds are cut.
ISO_LOCAL_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    micros = F.unix_micros(_c(ts))
    day = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(day.cast("int"))


def utc_month(ts: Column | str) -> Column:
    """The first day of the UTC month of a timestamp."""
    return F.trunc(utc_date(ts), "MM")


def parse_event_time(text: Column | str) -> Column:
    """Read an ISO-8601 date-time without zone as a UTC timestamp; null when it does
    not have that form or names no real instant."""
    t = _c(text)
    return F.when(t.rlike(ISO_LOCAL_PATTERN), F.try_to_timestamp(F.concat(F.substring(t, 1, 26), F.lit("Z")))).otherwise(
        F.lit(None).cast("timestamp")
    )


def iso_local_text(ts: Column | str) -> Column:
    """A timestamp as ISO-8601 local text in UTC: ``yyyy-MM-ddTHH:mm:ss`` with six
    fraction digits, or none when the microseconds are zero."""
    micros = F.unix_micros(_c(ts))
    of_day = F.pmod(micros, F.lit(MICROS_PER_DAY))
    day = ((micros - of_day) / F.lit(MICROS_PER_DAY)).cast("int")
    seconds = (of_day / F.lit(1_000_000)).cast("long")
    fraction = F.pmod(of_day, F.lit(1_000_000))

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    clock = F.concat_ws(
        ":",
        two((seconds / 3600).cast("long")),
        two(F.pmod(seconds / 60, F.lit(60)).cast("long")),
        two(F.pmod(seconds, F.lit(60))),
    )
    frac_text = F.when(fraction == 0, F.lit("")).otherwise(
        F.concat(F.lit("."), F.lpad(fraction.cast("string"), 6, "0"))
    )
    return F.when(
        micros.isNotNull(),
        F.concat(F.date_from_unix_date(day).cast("string"), F.lit("T"), clock, frac_text),
    )
