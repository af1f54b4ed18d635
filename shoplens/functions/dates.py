"""Date and time texts: parsing, day keys, digit stamps, ranges."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ACTION_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def parse_time(c: Column, fmt: str = ACTION_TIME_FORMAT) -> Column:
    """Timestamp of a text in ``fmt`` (session time zone, UTC for these jobs); null when it fails."""
    return F.try_to_timestamp(c, F.lit(fmt))


def parse_day_prefix(c: Column) -> Column:
    """Date of the first ten characters when they form a valid ``yyyy-MM-dd``; else null."""
    head = F.substring(c, 1, 10)
    return F.when(head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                  F.try_to_date(head, "yyyy-MM-dd"))


def day_key(d: Column, default: str = "") -> Column:
    """``yyyyMMdd`` text of a date/timestamp; ``default`` when null."""
    return F.coalesce(F.date_format(d, "yyyyMMdd"), F.lit(default))


def digits_stamp(c: Column) -> Column:
    """Text with '-', ':', '.' and spaces removed, first 14 characters."""
    return F.substring(F.regexp_replace(c, r"[-:. ]", ""), 1, 14)


def epoch_millis(ts: Column) -> Column:
    return F.unix_millis(ts)


def as_date(value) -> Column:
    """A date literal from a ``datetime.date`` or ``yyyy-MM-dd`` text."""
    if isinstance(value, _dt.date):
        value = value.isoformat()
    return F.to_date(F.lit(value))


def day_range(start: Column, end: Column) -> Column:
    """Inclusive list of days from ``start`` to ``end``; empty when start > end."""
    return F.when(start <= end, F.sequence(start, end, F.expr("INTERVAL 1 DAY"))) \
            .otherwise(F.array().cast("array<date>"))


def minute_key(ts: Column) -> Column:
    """'MMddHHmm' text of a timestamp (the compact minute key; it has no year, so jobs group
    on the truncated minute timestamp instead)."""
    return F.date_format(ts, "MMddHHmm")


def date_shift(d: Column, days: int | Column) -> Column:
    """The date ``days`` days after ``d`` (before it when negative)."""
    return F.date_add(d, days if isinstance(days, Column) else F.lit(days))


def past_days(d: Column, n: int) -> Column:
    """The ``n`` days before ``d`` (d-n .. d-1) in ascending order; empty when n <= 0."""
    if n <= 0:
        return F.array().cast("array<date>")
    return F.sequence(F.date_sub(d, n), F.date_sub(d, 1), F.expr("INTERVAL 1 DAY"))


def days_between(start: Column, end: Column) -> Column:
    """Whole days from timestamp ``start`` to ``end``, rounded down."""
    return F.floor((F.unix_timestamp(end) - F.unix_timestamp(start)) / 86400).cast("bigint")


def minutes_between_capped(start: Column, end: Column, cap: int = 29) -> Column:
    """Whole minutes from ``start`` to ``end``, rounded down and capped at ``cap``."""
    minutes = F.floor((F.unix_timestamp(end) - F.unix_timestamp(start)) / 60).cast("bigint")
    return F.least(minutes, F.lit(cap).cast("bigint"))
