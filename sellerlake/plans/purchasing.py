"""What to buy: sales over the lead time against stock, in whole cartons."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerlake.functions import lookups as L
from sellerlake.functions.codes import lookup
from sellerlake.functions.numbers import whole_count
from sellerlake.operators.relational import first_per_key
from sellerlake.plans.inventory import DEFAULT_PRICE
from sellerlake.plans.sales import selling_day_units


def purchase_plan(daily: DataFrame, stock_value: DataFrame, products: DataFrame, as_of, cover_days: int = 90,
                  top_days: int = 7, relabel: Mapping[str, str] = L.STOCK_MARKET_TO_SALES_MARKET) -> DataFrame:
    """Units to order per SKU so that each market's stock lasts ``cover_days`` days.

    ``daily`` holds profitable units per (sku, pay_date, market); the latest ``top_days``
    selling days give the daily demand.  ``stock_value`` is the four-stage stock value, its
    markets relabelled to sales markets.  A market's surplus serves no other market.  The
    order is the smallest number of whole cartons that covers the need and the supplier's minimum.
    """
    sold = selling_day_units(daily, as_of, top_days=top_days).where(F.col("sku").isNotNull())
    stock = (stock_value.select("sku", lookup("market", relabel, F.col("market")).alias("market"), "total_units")
             .groupBy("sku", "market").agg(F.sum("total_units").alias("stock")))
    # Demand is units * cover_days / top_days; whole numbers keep the rounding exact.
    short = F.col("top_units") * cover_days - F.coalesce("stock", F.lit(0)) * top_days
    need = (sold.join(stock, ["sku", "market"], "left").select("sku", short.alias("short")).where("short > 0")
            .groupBy("sku").agg(F.sum(F.expr(f"(short + {top_days - 1}) div {top_days}")).alias("need_qty")))
    terms = first_per_key(products.select(
        "sku", "last_price", "supplier_code", whole_count("starting_qty").alias("min_order"),
        whole_count("inside_number").alias("carton_qty")), ["sku"], [("last_price", "desc")])
    one = F.lit(1).cast("bigint")
    plan = need.join(terms, "sku", "left").select(
        "sku", "supplier_code", "need_qty", F.coalesce("min_order", one).alias("min_order"),
        F.coalesce("carton_qty", one).alias("carton_qty"),
        F.when(F.col("last_price") != 0, F.col("last_price").cast("double")).otherwise(float(DEFAULT_PRICE)).alias("price"))
    ordered = plan.withColumn(
        "order_qty", F.expr("(greatest(need_qty, min_order) + carton_qty - 1) div carton_qty * carton_qty"))
    return ordered.select("sku", "supplier_code", "need_qty", "min_order", "carton_qty", "order_qty",
                          (F.col("order_qty") * F.col("price")).alias("order_value"))
