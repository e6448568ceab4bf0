"""Versioned stores: every load is one step, and a stop before it leaves the old rows readable."""

import datetime as dt

import pytest

from sellerlake.plans import maintenance
from sellerlake.session import run_database

DAY = [dt.date(2024, 1, d) for d in range(10)[1:]]


def lines(spark, data):
    return spark.createDataFrame(data, "pay_date date, order_id string, t timestamp_ntz")


def held(spark, name):
    return sorted((r.pay_date.day, r.order_id) for r in spark.table(name).collect())


NEW = [(DAY[0], "new", dt.datetime(2024, 1, 1)), (DAY[2], "new", dt.datetime(2024, 1, 1))]


def test_only_missing_days_are_worked_out(spark):
    name, asked = f"{run_database(spark, 'filled')}.daily", []

    def compute(s, e):
        asked.append((s.day, e.day))
        return lines(spark, [(d, f"{s.day}", None) for d in DAY if s <= d < e and d.day != 4])

    maintenance.fill_missing_days(spark, name, compute, "pay_date", DAY[1], DAY[4])
    maintenance.fill_missing_days(spark, name, compute, "pay_date", DAY[1], DAY[4])
    maintenance.fill_missing_days(spark, name, compute, "pay_date", DAY[0], DAY[6])
    assert asked == [(2, 5), (1, 7)]
    assert held(spark, name) == [(1, "1"), (2, "2"), (3, "2"), (5, "1"), (6, "1")]
