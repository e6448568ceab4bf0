"""Dimensions: warehouses with their physical parents, accounts, business lines, supplier flags."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerlake.functions import lookups as L
from sellerlake.functions.text import account_name_eu as eu_name
from sellerlake.functions.text import clean_sku, site_of


def warehouse_dim(warehouses: DataFrame, inherit_from_parent: bool = True) -> DataFrame:
    """Each main-registry warehouse with its physical parent and a 'country + 仓' label.

    A parent is a main row pointing to itself; a row's parent is the parent whose id is
    the row's ``real_warehouse_id``.  With ``inherit_from_parent`` the country and
    enabled flag come from the parent (null without one), otherwise from the row.
    The warehouse table is a small fixed dimension, so the self-join is a broadcast.
    """
    main = warehouses.where(F.col("registry") == "main")
    parents = (main.where(F.col("real_warehouse_id") == F.col("id"))
               .select(F.col("id").alias("p_id"), F.col("name").alias("p_name"), F.col("code").alias("p_code"),
                       F.col("country").alias("p_country"), F.col("enabled").alias("p_enabled")))
    joined = main.join(F.broadcast(parents), main["real_warehouse_id"] == parents["p_id"], "left")
    country = F.col("p_country") if inherit_from_parent else F.col("country")
    enabled = F.col("p_enabled") if inherit_from_parent else F.col("enabled")
    return joined.select(
        F.col("id").alias("warehouse_id"),
        F.col("name").alias("warehouse_name"),
        F.col("code").alias("warehouse_code"),
        F.col("type"),
        F.col("p_id").alias("real_warehouse_id"),
        F.col("p_name").alias("real_warehouse_name"),
        F.col("p_code").alias("real_warehouse_code"),
        country.alias("country"),
        enabled.alias("enabled"),
        F.concat(country, F.lit("仓")).alias("warehouse_label"),
        F.col("create_time"),
    )


def account_dim(accounts: DataFrame) -> DataFrame:
    """Every account id with its pan-European account name and the site named inside it."""
    name_eu = eu_name("account_name")
    return accounts.select(
        "account_id", "account_name",
        name_eu.alias("account_name_eu"),
        site_of(name_eu).alias("site"),
    )


def sku_business_lines(products: DataFrame) -> DataFrame:
    """(sku, business_line) for every product SKU text: line_b when any row has a line-b source."""
    is_b = F.col("develop_source").isin(*L.LINE_B_SOURCES)
    return (products.groupBy("sku")
            .agg(F.max(F.coalesce(is_b, F.lit(False))).alias("_b"))
            .select("sku", F.when(F.col("_b"), F.lit(L.LINE_B)).otherwise(F.lit(L.DEFAULT_LINE))
                    .alias("business_line")))


def attach_business_line(df: DataFrame, products: DataFrame, sku_col: str = "sku") -> DataFrame:
    """Left-join the business line by exact SKU; SKUs without a product are the default line."""
    lines = sku_business_lines(products).withColumnRenamed("sku", "_bl_sku")
    joined = df.join(lines, df[sku_col] == lines["_bl_sku"], "left").drop("_bl_sku")
    return joined.withColumn("business_line", F.coalesce(F.col("business_line"), F.lit(L.DEFAULT_LINE)))


def development_source(order_skus: DataFrame, products: DataFrame) -> DataFrame:
    """Business line of each distinct sold SKU from its development source code."""
    skus = order_skus.select("sku").distinct()
    return attach_business_line(skus, products).select("sku", "business_line")


def supplier_payment_flag(products: DataFrame, corporate_suppliers: Iterable[str]) -> DataFrame:
    """Known products (cleaned SKU, supplier) flagged when the supplier needs corporate payment."""
    suppliers = sorted(set(corporate_suppliers))
    cleaned = (products.select(clean_sku("sku").alias("sku"), "supplier_code")
               .where(F.col("sku") != "").distinct())
    flag = F.col("supplier_code").isin(*suppliers) if suppliers else F.lit(False)
    return cleaned.withColumn(
        "payment_flag", F.when(F.coalesce(flag, F.lit(False)), F.lit("required")).otherwise(F.lit("not required")))
