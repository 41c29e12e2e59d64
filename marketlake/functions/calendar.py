"""Calendar expressions over timestamps without zone.

All of them work on ``timestamp_ntz`` and ``date`` values, so results do not
depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Days counted as the weekend by default: Friday, Saturday and Sunday
# (Spark's dayofweek numbers them 6, 7 and 1).
WEEKEND_DAYOFWEEK = (6, 7, 1)


def ts(value: str) -> Column:
    """A timestamp-without-zone literal, e.g. ts('2026-01-01 00:00:00')."""
    return F.lit(value).cast("timestamp_ntz")


def day(value: str | dt.date) -> Column:
    return F.lit(str(value)).cast("date")


def week_start(col: Column) -> Column:
    """Monday of the week holding the timestamp or date."""
    return F.trunc(F.to_date(col), "week")


def month_start(col: Column) -> Column:
    return F.trunc(F.to_date(col), "month")


def month_number(col: Column, origin: str = "2024-01-01") -> Column:
    """Calendar months from the origin's month to the value's month, plus 1, at least 1."""
    o = dt.date.fromisoformat(origin)
    months = (F.year(col) - o.year) * 12 + (F.month(col) - o.month) + 1
    return F.greatest(months, F.lit(1)).cast("int")


def iso_weekday(col: Column) -> Column:
    """1 = Monday ... 7 = Sunday."""
    return ((F.dayofweek(col) + 5) % 7 + 1).cast("int")


def is_weekend(col: Column, weekend_days=WEEKEND_DAYOFWEEK) -> Column:
    return F.dayofweek(col).isin(list(weekend_days))


def season(col: Column) -> Column:
    m = F.month(col)
    return (F.when(m.isin(12, 1, 2), "winter")
            .when(m.isin(3, 4, 5), "spring")
            .when(m.isin(6, 7, 8), "summer")
            .otherwise("fall"))


EPOCH = "1970-01-01 00:00:00"


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole days elapsed from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("DAY", start.cast("timestamp_ntz"), end.cast("timestamp_ntz")).cast("int")


def micros(col: Column) -> Column:
    """Microseconds since 1970-01-01 of a timestamp without zone."""
    return F.timestamp_diff("MICROSECOND", ts(EPOCH), col.cast("timestamp_ntz"))


def seconds_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("SECOND", start, end)


def minutes_after(col: Column, minutes: Column) -> Column:
    """The timestamp ``minutes`` (integer column) later."""
    return F.timestamp_add("MINUTE", minutes, col)


def hour_start(col: Column) -> Column:
    """The timestamp truncated to the hour, without any time-zone conversion."""
    return F.make_timestamp_ntz(F.year(col), F.month(col), F.dayofmonth(col), F.hour(col), F.lit(0), F.lit(0))
