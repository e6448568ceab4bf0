"""Rule checks on the raw order tables, run before the feeds: counts per rule and the violating rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerlake.functions import lookups as L

PROFIT_NUMBER_FIELDS = ["total_price", "true_shipping_fee", "profit", "estimated_profit", "actual_profit",
                        "estimated_rate", "actual_rate"]


def _repeats(df: DataFrame, keys: list[str]) -> DataFrame:
    """Groups of rows sharing ``keys`` more than once, with the number of extra copies."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1).withColumn("extra", F.col("copies") - 1))


def order_input_violations(orders: DataFrame, details: DataFrame, skus: DataFrame, profit: DataFrame,
                           ledger: DataFrame) -> dict[str, tuple[str, DataFrame, bool]]:
    """rule -> (table name, violating rows, whether the rows carry an ``extra`` copy count)."""
    unparsable = reduce(lambda a, b: a | b, [
        F.trim(F.col(c)).isNotNull() & (F.trim(F.col(c)) != "") & F.trim(F.col(c)).try_cast("double").isNull()
        for c in PROFIT_NUMBER_FIELDS])
    return {
        "order_null_time": ("shop_orders", orders.where(F.col("purchase_time").isNull()
                                                        | F.col("payment_time").isNull()), False),
        "ship_before_purchase": ("shop_orders", orders.where(F.col("ship_time") < F.col("purchase_time")), False),
        "detail_orphan": ("order_details", details.join(orders.select("order_id"), "order_id", "left_anti"), False),
        "sku_orphan": ("order_skus", skus.join(details.select(F.col("id").alias("order_detail_id")),
                                               "order_detail_id", "left_anti"), False),
        "sku_repeat": ("order_skus", _repeats(skus, skus.columns), True),
        "profit_sentinel": ("order_profit", profit.where(F.col("profit") == L.PROFIT_SENTINEL), False),
        "profit_unparsable": ("order_profit", profit.where(F.coalesce(unparsable, F.lit(False))), False),
        "ledger_repeat": ("profit_ledger", _repeats(ledger, ["channel", "order_id", "seller_sku"]), True),
    }


def violation_counts(violations: dict[str, tuple[str, DataFrame, bool]]) -> DataFrame:
    """One row per rule (0 when clean), all counts computed in one job."""
    parts = []
    for rule, (table, rows, has_extra) in violations.items():
        n = F.coalesce(F.sum("extra"), F.lit(0)) if has_extra else F.count(F.lit(1))
        parts.append(rows.agg(n.cast("bigint").alias("violations"))
                     .select(F.lit(rule).alias("rule"), F.lit(table).alias("table_name"), "violations"))
    return reduce(lambda a, b: a.unionByName(b), parts)
