"""Date, time-of-day and calendar period expressions, all independent of the session time zone."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    dayofmonth,
    expr,
    floor,
    lit,
    make_dt_interval,
    make_ym_interval,
    quarter,
    regexp_extract,
    replace,
    substring,
    substring_index,
    trunc,
    try_make_timestamp_ntz,
    unix_date,
    when,
)

from gristwork.functions.text import strip_whitespace

MINUTES_PER_DAY = 1440
GRAIN_MINUTES = {"hour": 60, "day": MINUTES_PER_DAY, "week": 7 * MINUTES_PER_DAY}
GRAIN_MONTHS = {"month": 1, "quarter": 3, "year": 12}
DATE_PARTS = {"year": F.year, "quarter": quarter, "month": F.month, "day": dayofmonth}
# Sentinel start time for unparseable time blocks, chosen so that they sort after valid ones.
MALFORMED_BLOCK_START = 9999


def day_first_date(text: Column) -> Column:
    """Parse a dd-MM-yyyy date, accepting ``/`` in place of ``-``. Invalid input returns null."""
    normalized = replace(text, lit("/"), lit("-"))
    day, month, year = (
        substring(text, start, size).try_cast("int")
        for start, size in ((1, 2), (4, 2), (7, 4))
    )
    midnight = try_make_timestamp_ntz(year, month, day, lit(0), lit(0), lit(0))
    return when(normalized.rlike(r"\A\d\d-\d\d-\d{4}\z"), midnight.cast("date"))


def month_first_timestamp(text: Column) -> Column:
    """Parse MM/dd/yyyy hh:mm:ss AM/PM as a ``timestamp_ntz``. Invalid input returns null."""
    fields = ((1, 2), (4, 2), (7, 4), (12, 2), (15, 2), (18, 2))
    month, day, year, hour, minute, second = (
        substring(text, start, size).try_cast("int") for start, size in fields
    )
    hour_of_day = hour % 12 + when(text.endswith("PM"), 12).otherwise(0)
    well_formed = text.rlike(
        r"\A\d\d/\d\d/\d{4} (0[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AP]M\z"
    )
    return when(
        well_formed,
        try_make_timestamp_ntz(year, month, day, hour_of_day, minute, second),
    )


def epoch_days(date: Column) -> Column:
    """Return the number of days since 1970-01-01."""
    return unix_date(date.cast("date"))


def epoch_seconds(moment: Column) -> Column:
    """Convert a date or ``timestamp_ntz``, interpreted as UTC, to whole seconds since 1970-01-01."""
    return (
        moment.cast("timestamp_ntz") - expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    ).cast("long")


def period_start(moment: Column, grain: str) -> Column:
    """Truncate a ``timestamp_ntz`` to the start of its period.

    ``grain`` is a divisor of an hour such as ``30min``, or ``hour``, ``day``, ``week`` (starting Monday), ``month``,
    ``quarter`` or ``year``.
    """
    day = moment.cast("date")
    if grain in ("week", "month", "quarter", "year"):
        return trunc(day, grain).cast("timestamp_ntz")
    if grain == "day":
        return day.cast("timestamp_ntz")
    minute = F.minute(moment)
    return day.cast("timestamp_ntz") + make_dt_interval(
        lit(0), F.hour(moment), minute - minute % _parse_grain_minutes(grain)
    )


def periods_between(start: Column, end: Column, grain: str) -> Column:
    """Return the number of periods from ``start`` to ``end``, both already truncated to ``grain``."""
    if grain in GRAIN_MONTHS:
        months = 12 * (F.year(end) - F.year(start)) + F.month(end) - F.month(start)
        return (months / GRAIN_MONTHS[grain]).cast("long")
    return (
        (epoch_seconds(end) - epoch_seconds(start)) / (60 * _parse_grain_minutes(grain))
    ).cast("long")


def add_periods(start: Column, count: Column, grain: str) -> Column:
    """Add ``count`` periods to ``start``, a ``timestamp_ntz`` at the start of a period."""
    if grain in GRAIN_MONTHS:
        return start + make_ym_interval(lit(0), lit(GRAIN_MONTHS[grain])) * count
    return (
        start
        + make_dt_interval(lit(0), lit(0), lit(_parse_grain_minutes(grain))) * count
    )


def _parse_grain_minutes(grain: str) -> int:
    if grain in GRAIN_MINUTES:
        return GRAIN_MINUTES[grain]
    match = re.fullmatch(r"([1-9]\d?)min", grain)
    if match is None or 60 % int(match[1]):
        raise ValueError(f"Unknown grain: {grain}")
    return int(match[1])


def clock_minutes(hhmm: Column) -> Column:
    """Convert an HHMM number such as 1745 to minutes since midnight. Invalid times, including 2400, return null."""
    hhmm_int = floor(hhmm)
    minute = hhmm_int % 100
    return when(
        (hhmm >= 0) & (hhmm < 2400) & (minute < 60), floor(hhmm_int / 100) * 60 + minute
    )


def block_start(block: Column) -> Column:
    """Extract the start of a time block such as ``0600-0659`` as an HHMM number."""
    digits = regexp_extract(
        strip_whitespace(substring_index(block, "-", 1)), r"\A\d+\z", 0
    )
    return coalesce(digits.try_cast("double"), lit(MALFORMED_BLOCK_START))
