"""UTC calendar arithmetic that does not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTES_PER_DAY = 24 * 60
MICROS_PER_MINUTE = 60_000_000


def interval_start(ts: Column | str, minutes: Column | int) -> Column:
    """Floor ``ts`` to the start of its interval, aligned to the Unix epoch (UTC midnight)."""
    micros = F.unix_micros(ts)
    interval_micros = F.lit(minutes).cast("long") * MICROS_PER_MINUTE
    return F.timestamp_micros(micros - F.pmod(micros, interval_micros))


def utc_day(ts: Column | str) -> Column:
    """Return the number of whole UTC days since the Unix epoch."""
    return F.floor(F.unix_seconds(ts) / (MINUTES_PER_DAY * 60)).cast("int")


def utc_date(ts: Column | str) -> Column:
    return F.date_from_unix_date(utc_day(ts))


def utc_midnight(date: Column | str) -> Column:
    """Return the timestamp of 00:00 UTC on ``date``."""
    return F.timestamp_seconds(F.unix_date(date).cast("long") * MINUTES_PER_DAY * 60)


def utc_year(ts: Column | str) -> Column:
    return F.year(utc_date(ts))


def more_than_minutes_apart(
    start_ts: Column | str, end_ts: Column | str, minutes: int
) -> Column:
    return F.unix_micros(end_ts) - F.unix_micros(start_ts) > minutes * MICROS_PER_MINUTE
