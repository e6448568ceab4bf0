"""Maintenance of the stored daily fact sets and stored results.

* ``refresh_overseas_days`` recomputes overseas order lines for a payment window and
  replaces exactly those days of the store (emptied days are dropped).
* ``fill_missing_days`` adds only the days that a store of daily results lacks.
* ``backfill_by_month`` loads a purchase-date feed month by month into a pay-date
  store, replaces each month wherever its orders were paid, and resumes after a stop.
* ``refresh_ship_window`` does the same for a ship-date feed.
* ``cached_period_result`` reuses a stored result keyed by both window bounds.
* ``store_snapshot`` keeps one copy of a result per run date in one table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlake.sources import store
from sellerlake.sources.versions import Store


def _date(d) -> dt.date:
    if isinstance(d, dt.datetime):
        return d.date()
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def days_between(start, end) -> list[dt.date]:
    """Every day of [start, end) (a window's worth of partition values, not data)."""
    s, e = _date(start), _date(end)
    return [s + dt.timedelta(days=i) for i in range((e - s).days)]


def refresh_overseas_days(spark: SparkSession, table: str, lines: DataFrame, start, end) -> DataFrame:
    """Make every day of [start, end) in ``table`` hold exactly ``lines`` of that pay date."""
    s, e = _date(start), _date(end)
    new_rows = lines.where((F.col("pay_date") >= F.lit(s)) & (F.col("pay_date") < F.lit(e)))
    return store.overwrite_days(spark, table, new_rows, "pay_date", days_between(s, e))


def fill_missing_days(spark: SparkSession, table: str, compute: Callable[[dt.date, dt.date], DataFrame], day_col: str,
                      start, end) -> DataFrame:
    """Add the days of [start, end) that the store ``table`` hasn't covered yet; the others stay as they are.

    ``compute(s, e)`` gives the rows of [s, e) and runs once, from the first missing day to the
    last.  Days without rows count as covered, too.  To renew days, use ``store.overwrite_days``.
    """
    target = Store(spark, table, part=day_col)
    covered = set(target.note["covered"]) if target.note else set()
    missing = [d for d in days_between(start, end) if d.isoformat() not in covered]
    if missing:
        rows = compute(missing[0], missing[-1] + dt.timedelta(days=1)).where(F.col(day_col).isin(missing))
        days = [d.isoformat() for d in missing]
        target.replace(rows, parts=days, note={"covered": sorted(covered | set(days))})
    return spark.table(table)


def month_windows(first_month, last_month) -> list[tuple[dt.date, dt.date]]:
    """[month start, next month start) for every month from ``first_month`` to ``last_month`` inclusive."""
    f, last = _date(first_month).replace(day=1), _date(last_month).replace(day=1)
    out = []
    while f <= last:
        nxt = (f.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        out.append((f, nxt))
        f = nxt
    return out


def backfill_by_month(spark: SparkSession, table: str, feed: Callable[[dt.date, dt.date], DataFrame],
                      first_month, last_month, window_col: str) -> DataFrame:
    """Run ``feed(s, e)`` for each calendar month and make the pay-date store ``table`` hold its rows.

    The store is divided by the month of ``window_col``, and within it by pay date.  A month's
    load replaces all stored rows of that month, on whatever days they were paid, and touches
    no other row; a store divided otherwise is rewritten once.  Finished months are noted in
    the same step, so a run over the same months resumes behind the last one after a stop; a
    completed run starts afresh the next time.
    """
    month, formula = "_month", f"date_format(`{window_col}`, 'yyyy-MM')"
    target = Store(spark, table, month, formula, also_by=["pay_date"])
    if target.formula != formula:
        target.replace_all(target.rows(), part=month, formula=formula, also_by=["pay_date"])
    run = f"{_date(first_month):%Y-%m}..{_date(last_month):%Y-%m}"
    done = target.note["done"] if target.note and target.note["run"] == run else []
    windows = [(f"{s:%Y-%m}", s, e) for s, e in month_windows(first_month, last_month)]
    for label, s, e in windows:
        if label not in done:
            done = [*done, label]
            target.replace(feed(s, e), parts=[label], note={"run": run, "done": done} if len(done) < len(windows) else None)
    return spark.table(table)


def refresh_ship_window(spark: SparkSession, table: str, lines: DataFrame, start, end,
                        window_col: str = "ship_time") -> DataFrame:
    """Load a ship-date window into the pay-date store, keeping rows other windows own."""
    return store.replace_window(spark, table, lines, "pay_date", window_col, start, end)


def cache_table_name(prefix: str, start, end) -> str:
    return f"{prefix}_{_date(start):%Y%m%d}_{_date(end):%Y%m%d}"


def cached_period_result(spark: SparkSession, prefix: str, start, end,
                         compute: Callable[[dt.date, dt.date], DataFrame]) -> DataFrame:
    """The stored result for exactly (start, end), computing and storing it only when absent."""
    name = cache_table_name(prefix, start, end)
    if not store.table_exists(spark, name):
        store.write_table(compute(_date(start), _date(end)), name)
    return spark.table(name)


def store_snapshot(spark: SparkSession, table: str, result: DataFrame, snapshot_date) -> DataFrame:
    """Store ``result`` as the snapshot of ``snapshot_date``, replacing only that date's snapshot."""
    d = _date(snapshot_date)
    rows = result.select(F.lit(d).alias("snapshot_date"), *result.columns)
    return store.overwrite_days(spark, table, rows, "snapshot_date", [d])
