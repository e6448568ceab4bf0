"""Date column functions: month carry, ISO week labels, day and month spines, interval clipping."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(value: str | dt.date | Column) -> Column:
    """A date literal from text or a date, or a column passed through."""
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        value = value.date()
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def in_window(ts: Column | str, start, end) -> Column:
    """Half-open window test ``start <= ts < end`` on a timestamp or date column.

    Bounds are compared as timestamps so that Parquet min/max statistics prune row groups.
    """
    c = _col(ts)
    return (c >= as_date(start).cast("timestamp_ntz")) & (c < as_date(end).cast("timestamp_ntz"))


def carry_month_date(text: Column | str) -> Column:
    """'Y-M-D' text whose month may exceed 12, with months carried into the year.

    Null when the text lacks three integer parts, the month is below 1 or the day does
    not exist in the carried month.
    """
    parts = F.split(_col(text), "-")
    y, m, d = (F.get(parts, i).try_cast("int") for i in range(3))
    ok = (F.size(parts) == 3) & y.isNotNull() & m.isNotNull() & d.isNotNull() & (m >= 1)
    year = y + F.floor((m - 1) / 12).cast("int")
    month = ((m - 1) % 12) + 1
    ts = F.try_make_timestamp_ntz(year, month, d, F.lit(0), F.lit(0), F.lit(0))
    return F.when(ok, F.to_date(ts))


def iso_week_label(ts: Column | str) -> Column:
    """ISO week-based year and two-digit ISO week, e.g. 2024-12-30 gives '2025-01'."""
    day = F.to_date(_col(ts))
    week_year = F.extract(F.lit("YEAROFWEEK"), day)
    return F.when(day.isNotNull(), F.format_string("%d-%02d", week_year, F.weekofyear(day)))


def day_spine(start: Column, end: Column) -> Column:
    """Array of every day d with start <= d < end (empty when end is not after start)."""
    return F.when(end > start, F.sequence(start, F.date_sub(end, 1))).otherwise(F.array().cast("array<date>"))


def month_spine(start: Column, end: Column, include_end: bool = False) -> Column:
    """Array of month starts from start's month, stepping a month, while before end's month.

    With ``include_end`` the end month is included.  The start month is always present.
    """
    first = F.trunc(start, "MM")
    last_month = F.trunc(end, "MM")
    last = last_month if include_end else F.add_months(last_month, -1)
    return F.sequence(first, F.greatest(first, last), F.expr("interval 1 month"))


def clipped_days(period_start: Column, period_end: Column, window_start, window_end) -> Column:
    """Whole days of [period_start, period_end) inside [window_start, window_end); 0 when none.

    A null period end is open and runs to the window end.
    """
    lo = F.greatest(period_start, as_date(window_start))
    hi = F.least(F.coalesce(period_end, as_date(window_end)), as_date(window_end))
    return F.greatest(F.datediff(hi, lo), F.lit(0))


def format_timestamps(df: DataFrame, pattern: str = "yyyy-MM-dd HH:mm:ss", dates: bool = False) -> DataFrame:
    """Every timestamp column of ``df`` as text in ``pattern`` (for reports read by people); others unchanged.

    ``dates`` does the same to date columns.
    """
    stamp_types = ("timestamp", "timestamp_ntz", *(["date"] if dates else []))
    return df.select(*[F.date_format(F.col(name), pattern).alias(name) if dtype in stamp_types else F.col(name)
                       for name, dtype in df.dtypes])
