"""Numeric column functions: numbers held as text, effective profit, preferred rates, unit formulas."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,4)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def numtext_money(c: Column | str) -> Column:
    """Money held as text: trimmed and parsed; blank, null or not a number gives null."""
    return F.trim(_col(c)).try_cast(MONEY)


def numtext_double(c: Column | str) -> Column:
    """A rate held as text, as double; blank, null or not a number gives null.

    Parsing goes through a decimal, which takes neither ``NaN`` nor suffixes such as ``5d``.
    """
    return F.trim(_col(c)).try_cast("decimal(38,18)").cast("double")


def numtext_long(c: Column | str) -> Column:
    """A count held as text, such as ``100`` or ``100.0``; fractional or bad text gives null."""
    number = F.trim(_col(c)).try_cast("decimal(38,18)")
    return F.when(number == F.floor(number), number.try_cast("bigint"))


def effective_profit(true_shipping_fee: Column | str, actual_profit: Column | str, profit: Column | str) -> Column:
    """Actual profit once a real shipping fee is known, else the estimate; 0 when that is missing."""
    fee = numtext_money(true_shipping_fee)
    chosen = F.when(fee > 0, numtext_money(actual_profit)).otherwise(numtext_money(profit))
    return F.coalesce(chosen, F.lit(0).cast(MONEY))


def profit_rate(profit: Column, price: Column) -> Column:
    """Profit over price as double, 0 when the price is 0 (null inputs give null)."""
    return F.when(price == 0, F.lit(0.0)).otherwise(profit.cast("double") / price.cast("double"))


def preferred_rate(actual_rate: Column | str, estimated_rate: Column | str) -> Column:
    """The actual rate unless it is missing or numerically 0, else the estimated rate."""
    actual = numtext_double(actual_rate)
    return F.when(actual.isNotNull() & (actual != 0), actual).otherwise(numtext_double(estimated_rate))


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double; null when either is null or the denominator is 0."""
    return F.when(denominator != 0, numerator.cast("double") / denominator.cast("double"))


def whole_count(c: Column | str) -> Column:
    """A count held as text, rounded up; blank, null, bad text or a value below 1 becomes 1."""
    number = F.ceil(F.trim(_col(c)).try_cast("decimal(38,18)")).try_cast("bigint")
    return F.when(number >= 1, number).otherwise(F.lit(1).cast("bigint"))


def count_or_one(c: Column | str) -> Column:
    """A minimum-order style count held as text: 0, blank, null, '无' or bad text becomes 1."""
    v = numtext_long(c)
    return F.when(v.isNull() | (v == 0), F.lit(1).cast("bigint")).otherwise(v)
