"""Calendar expressions: reporting periods, ages, tenure and period windows.

Every time-dependent expression takes the reporting date explicitly; nothing
reads the clock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DateLike = dt.date | str

# Spanish month names, January to December; used as sheet headers and labels.
MONTHS_ES = ("enero", "febrero", "marzo", "abril", "mayo", "junio", "julio",
             "agosto", "septiembre", "octubre", "noviembre", "diciembre")


def to_date(value: DateLike) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def period_of(value: DateLike) -> dt.date:
    """The reporting period of a date: the 15th of its month."""
    d = to_date(value)
    return d.replace(day=15)


def month_start(value: DateLike) -> dt.date:
    return to_date(value).replace(day=1)


def add_months(value: DateLike, n: int) -> dt.date:
    d = to_date(value)
    m = d.year * 12 + (d.month - 1) + n
    y, mo = divmod(m, 12)
    last = [31, 29 if (y % 4 == 0 and (y % 100 != 0 or y % 400 == 0)) else 28,
            31, 30, 31, 30, 31, 31, 30, 31, 30, 31][mo]
    return dt.date(y, mo + 1, min(d.day, last))


def next_month_start(value: DateLike) -> dt.date:
    return add_months(month_start(value), 1)


def week_monday(value: DateLike) -> dt.date:
    d = to_date(value)
    return d - dt.timedelta(days=d.weekday())


def last_week_sunday(value: DateLike) -> dt.date:
    """The Sunday that starts the week before the date's week (weeks start Sunday)."""
    d = to_date(value)
    this_sunday = d - dt.timedelta(days=(d.weekday() + 1) % 7)
    return this_sunday - dt.timedelta(days=7)


def reporting_period(ts: Column, lag_days: int = 0) -> Column:
    """The 15th of the month of ``ts`` after subtracting ``lag_days``."""
    d = F.to_date(ts)
    if lag_days:
        d = F.date_sub(d, lag_days)
    return F.make_date(F.year(d), F.month(d), F.lit(15))


def age_years(birth: Column, at: Column | DateLike) -> Column:
    """Completed years at ``at``; a birthday on ``at`` counts.

    Integer arithmetic on year, month and day, so 29 February behaves as the
    calendar says (``months_between`` does not).
    """
    a = at if isinstance(at, Column) else F.lit(to_date(at))
    before_birthday = (F.month(a) < F.month(birth)) | (
        (F.month(a) == F.month(birth)) & (F.dayofmonth(a) < F.dayofmonth(birth)))
    return (F.year(a) - F.year(birth) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def months_between_calendar(start: Column, end: Column | DateLike) -> Column:
    """Calendar month difference that ignores the day of month."""
    e = end if isinstance(end, Column) else F.lit(to_date(end))
    return ((F.year(e) - F.year(start)) * 12 + F.month(e) - F.month(start)).cast("int")


def whole_months(start: Column, end: Column | DateLike) -> Column:
    """Whole months elapsed from ``start`` to ``end`` (a partial month does not count)."""
    e = end if isinstance(end, Column) else F.lit(to_date(end))
    raw = months_between_calendar(start, e)
    return (raw - F.when(F.dayofmonth(e) < F.dayofmonth(start), 1).otherwise(0)).cast("int")


def tenure_flag(hired: Column, as_of: DateLike) -> tuple[Column, Column]:
    """(whole months employed, 0 if unknown; 1 if at most 4 months else 2)."""
    months = F.coalesce(whole_months(hired, as_of), F.lit(0)).cast("int")
    return months, F.when(months <= 4, 1).otherwise(2).cast("int")


def whole_days(start: Column, end: Column) -> Column:
    """Whole 24-hour spans between two timestamps."""
    seconds = F.unix_micros(end.cast("timestamp")) - F.unix_micros(start.cast("timestamp"))
    return F.floor(seconds / F.lit(86_400_000_000)).cast("bigint")


def month_name_es(d: Column) -> Column:
    """Lower-case Spanish month name of a date."""
    return F.element_at(F.array(*[F.lit(m) for m in MONTHS_ES]), F.month(d))


def in_range(col: Column, start: DateLike | dt.datetime, end: DateLike | dt.datetime) -> Column:
    """Half-open range ``[start, end)`` on a date or timestamp column.

    Bounds are literals so Catalyst pushes them into the parquet scan.
    """
    return (col >= F.lit(start)) & (col < F.lit(end))


def day_start(d: DateLike) -> dt.datetime:
    d = to_date(d)
    return dt.datetime(d.year, d.month, d.day)


def ts_range(col: Column, start: DateLike, end: DateLike) -> Column:
    """``[start, end)`` on a timestamp column with day bounds."""
    return (col >= F.lit(day_start(start))) & (col < F.lit(day_start(end)))


def period_window(kind: str, as_of: DateLike, n: int = 1,
                  overlap_days: int = 0) -> tuple[dt.date, dt.date]:
    """Half-open date window of a named kind relative to ``as_of``.

    Kinds: today, yesterday, this_week (Monday start), last_week (the Sunday to
    Saturday week before; ``overlap_days=1`` reaches the following Sunday too),
    this_month, last_month, this_year, trailing_days (``n`` days up to and
    including ``as_of``), trailing_months (``n`` whole months before this one
    plus this month).
    """
    d = to_date(as_of)
    one = dt.timedelta(days=1)
    if kind == "today":
        return d, d + one
    if kind == "yesterday":
        return d - one, d
    if kind == "this_week":
        mon = week_monday(d)
        return mon, mon + dt.timedelta(days=7)
    if kind == "last_week":
        sun = last_week_sunday(d)
        return sun, sun + dt.timedelta(days=7 + overlap_days)
    if kind == "this_month":
        return month_start(d), next_month_start(d)
    if kind == "last_month":
        return add_months(month_start(d), -1), month_start(d)
    if kind == "this_year":
        return dt.date(d.year, 1, 1), dt.date(d.year + 1, 1, 1)
    if kind == "trailing_days":
        return d - dt.timedelta(days=n - 1), d + one
    if kind == "trailing_months":
        return add_months(month_start(d), -n), next_month_start(d)
    raise ValueError(f"unknown period kind {kind!r}")


def ts_lit(value: dt.datetime | DateLike) -> Column:
    """A timestamp literal of the feeds' naive timestamp type.

    Comparing a ``timestamp_ntz`` column with a zoned literal would cast the
    column and defeat parquet filter pushdown; this keeps the literal naive.
    """
    if not isinstance(value, dt.datetime):
        value = day_start(value)
    return F.lit(value).cast("timestamp_ntz")


def drop_timezone(ts: Column) -> Column:
    """A zoned timestamp as a naive one with the same clock time (the session zone is UTC)."""
    return ts.cast("timestamp_ntz")
