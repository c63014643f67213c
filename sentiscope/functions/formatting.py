"""Number and date formatting that matches the report page."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pct_text(numerator: Column, denominator: Column) -> Column:
    """100 * numerator / denominator rounded to one decimal, as text.

    The division is done the way the report page does it (multiply first,
    then divide, in double precision). ``format_number`` rounds the exact
    binary value half-to-even, which is how Python's ``round(x, 1)`` behaves;
    ``round`` and ``bround`` in Spark SQL round a decimal image of the value
    instead and differ on values like 6.25 or 0.15. Null when the denominator
    is 0.
    """
    value = F.try_divide((numerator * 100).cast("double"), denominator.cast("double"))
    return F.when(denominator != 0, F.regexp_replace(F.format_number(value, 1), ",", ""))


def pct(numerator: Column, denominator: Column) -> Column:
    """The value of ``pct_text`` as a double."""
    return pct_text(numerator, denominator).cast("double")


def utc_wall_clock(ts: Column) -> Column:
    """A timestamp whose rendering in the session time zone is ``ts``'s UTC
    wall-clock time, so formatting does not depend on the session zone."""
    return F.to_utc_timestamp(ts, F.current_timezone())


def report_datetime(ts: Column) -> Column:
    """Day/month/year hour.minute:second in UTC without zero padding."""
    return F.date_format(utc_wall_clock(ts), "d/M/yyyy H.m:s")


def hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts``."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)
