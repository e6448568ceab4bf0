"""Order feeds: validity rules and the order-line facts built from the order tables.

Every feed is one lazy plan: a windowed, filtered order scan (pushed into Parquet),
a warehouse-scope semi-join against the small warehouse dimension, and equi-joins
to details, SKU rows and profit rows.  Order, detail and profit joins share the
``order_id`` key, so they reuse one hash partitioning; only the SKU join re-keys
on the detail id.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerlake.functions import lookups as L
from sellerlake.functions.codes import code_label, lookup, order_status_label
from sellerlake.functions.dates import in_window
from sellerlake.functions.numbers import (effective_profit, numtext_money, preferred_rate, profit_rate)
from sellerlake.operators.relational import rows_of_keys
from sellerlake.plans.dimensions import account_dim

VALID_STATUSES = (30, 50, 60, 70)
VALID_TYPES = (1, 2, 3)
VALID_REFUNDS = (0, 2)
FBA_WAREHOUSE_ID = 323


def _all(*tests: Column) -> Column:
    """Conjunction where any null makes the result false, never null."""
    out = tests[0]
    for t in tests[1:]:
        out = out & t
    return F.coalesce(out, F.lit(False))


def _core_checks(platform_status_test: Column) -> list[Column]:
    return [
        F.col("order_status").isin(*VALID_STATUSES),
        F.col("order_type").isin(*VALID_TYPES),
        platform_status_test,
        F.col("payment_status") == 1,
        F.col("is_abnormal") == 0,
        F.col("is_intercept") == 0,
        F.col("refund_status").isin(*VALID_REFUNDS),
    ]


def not_reshipment(order_id: Column | str = "order_id") -> Column:
    c = F.col(order_id) if isinstance(order_id, str) else order_id
    return ~c.contains("-RE")


def fba_rule(fba_warehouse_id: int = FBA_WAREHOUSE_ID) -> Column:
    """Valid marketplace-fulfilled order (window not included)."""
    return _all(
        F.col("platform_code") == "AMAZON",
        F.col("warehouse_id") == fba_warehouse_id,
        F.col("is_ship_process") == 0,
        *_core_checks(F.col("platform_status") != "Canceled"),
    )


def overseas_status_rule() -> Column:
    """Order-level checks of the overseas feed (warehouse scope is a separate semi-join)."""
    return _all(F.col("order_status") != 80, F.col("refund_status") != 3)


def tt_market_rule() -> Column:
    """Order-level checks of the TT market feed (warehouse scope is a separate semi-join)."""
    return _all(
        *_core_checks(F.upper(F.col("platform_status")) != "CANCELED"),
        F.col("total_price") != 0,
        not_reshipment(),
        F.col("order_id") != "",
        F.col("account_id") != 0,
    )


def ym_rule() -> Column:
    """Order-level checks of the YM feed (warehouse scope is a separate semi-join)."""
    return _all(
        *_core_checks(F.col("platform_status") != "Canceled"),
        F.col("total_price") != 0,
        not_reshipment(),
    )


def tt_rule() -> Column:
    """Order-level checks of the TT feed (warehouse scope is a separate semi-join)."""
    return _all(F.col("payment_status") == 1, F.col("order_status") != 80)


def _listing_checks() -> list[Column]:
    return [
        not_reshipment(),
        F.col("platform_code") == "AMAZON",
        F.col("order_type").isin(*VALID_TYPES),
        F.col("platform_status") != "Canceled",
        F.col("refund_status").isin(*VALID_REFUNDS),
        F.col("order_status").isin(*VALID_STATUSES),
        F.col("is_abnormal") == 0,
        F.col("is_intercept") == 0,
        F.col("total_price") != 0,
    ]


def listing_rule(fba_warehouse_id: int = FBA_WAREHOUSE_ID) -> Column:
    """Orders counted for listing sales: marketplace warehouse, no payment or fulfilment-flag test."""
    return _all(F.col("warehouse_id") == fba_warehouse_id, *_listing_checks())


def fbm_rule(fba_warehouse_id: int = FBA_WAREHOUSE_ID) -> Column:
    """Merchant-fulfilled orders: listing checks without the warehouse test, and not marketplace-shipped."""
    fulfilled_by_marketplace = (F.col("warehouse_id") == fba_warehouse_id) & (F.col("is_ship_process") == 0)
    return _all(*_listing_checks(), F.col("warehouse_id").isNotNull(), F.col("is_ship_process").isNotNull(),
                ~fulfilled_by_marketplace)


# ---------------------------------------------------------------- warehouse scopes

def overseas_scope(wdim: DataFrame) -> DataFrame:
    """Warehouses of type third or overseas, with name and label (one row per id)."""
    return wdim.where(F.col("type").isin("third", "overseas"))


def ym_scope(wdim: DataFrame, allow_ids: Iterable[int] = ()) -> DataFrame:
    """Enabled third or overseas warehouses outside China, plus always-allowed ids."""
    allowed = list(allow_ids)
    test = (F.col("type").isin("third", "overseas") & (F.col("enabled") == 1) & (F.col("country") != "中国"))
    if allowed:
        test = test | F.col("warehouse_id").isin(*allowed)
    return wdim.where(F.coalesce(test, F.lit(False)))


def tt_scope(warehouses: DataFrame, deny_ids: Iterable[int] = ()) -> DataFrame:
    """Allowed TT warehouse ids: main type 2 or 3, or second-registry type 8 quoted as '10000' + id."""
    main = (warehouses.where((F.col("registry") == "main") & F.col("type_code").isin(2, 3))
            .select(F.col("id").alias("warehouse_id")))
    second = (warehouses.where((F.col("registry") == "second") & (F.col("type_code") == 8))
              .select(F.concat(F.lit("10000"), F.col("id").cast("string")).cast("bigint").alias("warehouse_id")))
    ids = main.unionByName(second).distinct()
    denied = list(deny_ids)
    if denied:
        ids = ids.where(~F.col("warehouse_id").isin(*denied))
    return ids


# ---------------------------------------------------------------- child rows

def _order_profit_cols(profit: DataFrame) -> DataFrame:
    return profit.select(
        "order_id",
        F.col("total_price").alias("p_total_price"),
        "true_shipping_fee", "profit", "estimated_profit", "actual_profit", "estimated_rate", "actual_rate",
    )


def child_rows_of(order_ids: DataFrame, details: DataFrame, skus: DataFrame,
                  profit: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame | None]:
    """The detail, SKU and profit rows that may belong to the given orders, picked while they are scanned.

    For short windows: what follows then groups and shuffles the window's child rows and not
    whole tables.  SKU rows are picked by detail, as that is what they are joined on.
    """
    of_orders = rows_of_keys(details, "order_id", order_ids)
    return (of_orders, rows_of_keys(skus, "order_detail_id", of_orders.select("id")),
            rows_of_keys(profit, "order_id", order_ids) if profit is not None else None)


def overseas_orders(orders: DataFrame, wdim: DataFrame, start, end) -> DataFrame:
    """Overseas-feed orders paid in [start, end), with their warehouse name and label."""
    scope = overseas_scope(wdim).select("warehouse_id", "warehouse_name", "warehouse_label")
    return (orders.where(in_window("payment_time", start, end) & overseas_status_rule())
            .select("order_id", "platform_code", "account_id", "ship_country", "warehouse_id", "payment_time",
                    "order_status")
            .join(F.broadcast(scope), "warehouse_id", "inner"))


def overseas_profit_rows(profit: DataFrame) -> DataFrame:
    """Distinct profit rows.

    The distinct combines on the map side before its shuffle, so even a group of
    identical copies holding a large share of the table leaves each task as one row.
    """
    return _order_profit_cols(profit).distinct()


def overseas_sku_rows(skus: DataFrame) -> DataFrame:
    """Distinct SKU rows of listing lines (combined on the map side before the shuffle)."""
    return (skus.select("sku", "order_detail_id", "sales_status", "quantity").distinct()
            .withColumnRenamed("quantity", "sku_quantity"))


def overseas_detail_sku_rows(details: DataFrame, skus: DataFrame) -> DataFrame:
    """Listing lines (detail ids are unique) left-joined to their distinct SKU rows, keyed by order_id."""
    d = details.select("order_id", "seller_sku", "quantity", "id")
    s = overseas_sku_rows(skus)
    return d.join(s, d["id"] == s["order_detail_id"], "left").drop("order_detail_id")


def _overseas_columns(lines: DataFrame) -> DataFrame:
    order_total = F.coalesce(numtext_money("p_total_price"), F.lit(0).cast("decimal(18,4)"))
    order_profit = effective_profit("true_shipping_fee", "actual_profit", "profit")
    return (lines
            .withColumn("order_total", order_total)
            .withColumn("order_profit", order_profit)
            .select(
                F.to_date("payment_time").alias("pay_date"),
                "order_id", "platform_code", "account_id", "ship_country", "warehouse_id", "warehouse_name",
                "warehouse_label", "payment_time",
                order_status_label("order_status").alias("order_status_label"),
                "seller_sku",
                F.col("quantity").alias("listing_quantity"),
                "order_total", "true_shipping_fee", "order_profit",
                profit_rate(F.col("order_profit"), F.col("order_total")).alias("profit_rate"),
                "sku", "sku_quantity", "sales_status",
            ))


def overseas_order_lines(orders: DataFrame, details: DataFrame, skus: DataFrame, profit: DataFrame,
                         wdim: DataFrame, start, end, short_window: bool = False) -> DataFrame:
    """Overseas-warehouse orders paid in [start, end) with listing, SKU, profit and warehouse columns.

    Distinct detail, profit and SKU rows are left-joined, so an unmatched side is null
    and missing money counts as 0.  Order totals and profits repeat on every SKU row.
    The windowed orders meet profit and detail rows on one ``order_id`` partitioning;
    only the (already filtered) result is re-keyed by detail id for the SKU rows.
    Repeated child rows are collapsed before any shuffle, so copies never pile up in
    one task.  ``short_window`` says that the window holds a small share of all orders, so
    that their child rows are worth picking out first.
    """
    o = overseas_orders(orders, wdim, start, end)
    if short_window:
        details, skus, profit = child_rows_of(o.select("order_id"), details, skus, profit)
    d = details.select("order_id", "seller_sku", "quantity", "id")
    s = overseas_sku_rows(skus)
    od = o.join(overseas_profit_rows(profit), "order_id", "left").join(d, "order_id", "left")
    return _overseas_columns(od.join(s, od["id"] == s["order_detail_id"], "left"))


def overseas_lines_from_prepared(orders: DataFrame, profit_rows: DataFrame, detail_sku_rows: DataFrame) -> DataFrame:
    """Overseas order lines from filtered orders and prepared child rows (both keyed by order_id)."""
    return _overseas_columns(orders.join(profit_rows, "order_id", "left").join(detail_sku_rows, "order_id", "left"))


def fba_order_lines(orders: DataFrame, details: DataFrame, skus: DataFrame, start, end,
                    fba_warehouse_id: int = FBA_WAREHOUSE_ID) -> DataFrame:
    """Valid marketplace-fulfilled orders bought in [start, end), one row per matching SKU row."""
    o = (orders.where(in_window("purchase_time", start, end) & fba_rule(fba_warehouse_id))
         .select("order_id", "account_id", "purchase_time"))
    d = (details.where(F.col("quantity") > 0)
         .select("order_id", F.col("id").alias("detail_id"), "seller_sku", "asin",
                 F.col("quantity").alias("listing_quantity")))
    s = skus.select(F.col("order_detail_id").alias("detail_id"), "sku", F.col("quantity").alias("sku_quantity"))
    return (o.join(d, "order_id").join(s, "detail_id")
            .select("order_id", "account_id", F.to_date("purchase_time").alias("purchase_date"), "purchase_time",
                    "seller_sku", "asin", "listing_quantity", "sku", "sku_quantity"))


def ship_name_market(name: Column | str = "ship_country_name") -> Column:
    """Market code of an English ship-country name; null when the name is not a known market."""
    c = F.col(name) if isinstance(name, str) else name
    return F.when(c.isin(*L.SHIP_NAMES_EUROPE), F.lit("eu")).otherwise(lookup(c, L.SHIP_NAME_MARKETS))


def tt_market_order_lines(orders: DataFrame, details: DataFrame, skus: DataFrame, profit: DataFrame,
                          wdim: DataFrame, start, end) -> DataFrame:
    """Valid overseas orders bought in [start, end) with SKU and preferred rate, by market."""
    scope = overseas_scope(wdim).select("warehouse_id")
    o = (orders.where(in_window("purchase_time", start, end) & tt_market_rule())
         .withColumn("market", ship_name_market())
         .where(F.col("market").isNotNull())
         .join(F.broadcast(scope), "warehouse_id", "left_semi")
         .select("order_id", "platform_order_id", "account_id", "platform_code", "purchase_time", "payment_time",
                 "ship_country_name", "market", "warehouse_id", "total_price"))
    d = details.select("order_id", F.col("id").alias("detail_id"), "seller_sku")
    s = skus.select(F.col("order_detail_id").alias("detail_id"), "sku", "quantity")
    p = profit.select("order_id", "profit", "actual_rate", "estimated_rate")
    lines = o.join(p, "order_id").join(d, "order_id").join(s, "detail_id")
    return lines.select(
        "order_id", "platform_order_id", "account_id", "seller_sku", "sku", "platform_code", "quantity",
        "purchase_time", "payment_time", F.to_date("payment_time").alias("pay_date"), "ship_country_name",
        "market", "warehouse_id", "total_price", "profit",
        preferred_rate("actual_rate", "estimated_rate").alias("profit_rate"))


def ym_order_lines(orders: DataFrame, details: DataFrame, skus: DataFrame, profit: DataFrame,
                   wdim: DataFrame, start, end, allow_ids: Iterable[int] = ()) -> DataFrame:
    """YM feed: valid orders bought in [start, end) in enabled overseas warehouses, keyed by pay date."""
    scope = ym_scope(wdim, allow_ids).select(
        "warehouse_id", F.col("warehouse_label").alias("warehouse"), "real_warehouse_name")
    o = (orders.where(in_window("purchase_time", start, end) & ym_rule() & F.col("payment_time").isNotNull())
         .select("order_id", "account_id", "platform_code", "ship_country", "warehouse_id", "purchase_time",
                 "payment_time", "total_price")
         .join(F.broadcast(scope), "warehouse_id", "inner"))
    d = details.select("order_id", F.col("id").alias("detail_id"), "seller_sku")
    s = skus.select(F.col("order_detail_id").alias("detail_id"), "sku", F.col("quantity").alias("sku_quantity"))
    p = (profit.where(~F.coalesce(F.col("profit") == L.PROFIT_SENTINEL, F.lit(False)))
         .select("order_id", "profit", "actual_rate", "estimated_rate"))
    lines = o.join(p, "order_id").join(d, "order_id").join(s, "detail_id")
    return lines.select(
        F.to_date("payment_time").alias("pay_date"), "order_id", "account_id", "platform_code", "ship_country",
        "warehouse_id", "warehouse", "real_warehouse_name", "purchase_time", "seller_sku", "sku", "sku_quantity",
        "total_price", numtext_money("profit").alias("profit"),
        preferred_rate("actual_rate", "estimated_rate").alias("profit_rate"))


def tt_order_lines(orders: DataFrame, details: DataFrame, skus: DataFrame, profit: DataFrame,
                   warehouses: DataFrame, start, end, deny_ids: Iterable[int] = ()) -> DataFrame:
    """TT feed: paid, uncancelled orders shipped in [start, end) from allowed warehouses, per detail line."""
    scope = tt_scope(warehouses, deny_ids)
    o = (orders.where(in_window("ship_time", start, end) & tt_rule())
         .join(F.broadcast(scope), "warehouse_id", "left_semi")
         .select("order_id", "account_id", "platform_code", "ship_country", "warehouse_id", "payment_time",
                 "ship_time"))
    d = details.select("order_id", F.col("id").alias("detail_id"), "seller_sku",
                       F.col("total_price").alias("line_price"))
    s = skus.select(F.col("order_detail_id").alias("s_detail_id"), "sku", F.col("quantity").alias("sku_quantity"))
    p = profit.select("order_id", "actual_rate", "estimated_rate")
    od = o.join(p, "order_id", "left").join(d, "order_id", "left")
    lines = od.join(s, od["detail_id"] == s["s_detail_id"], "left")
    return lines.select(
        F.to_date("payment_time").alias("pay_date"), "ship_time", "order_id", "account_id", "platform_code",
        "ship_country", "warehouse_id", "seller_sku", "sku", "sku_quantity", "line_price",
        preferred_rate("actual_rate", "estimated_rate").alias("profit_rate"))


def seller_sku_sales(orders: DataFrame, details: DataFrame, skus: DataFrame, accounts: DataFrame, start, end,
                     seller_skus: DataFrame | None = None) -> DataFrame:
    """Marketplace-fulfilled units per order, pan-European account, listing, ASIN and day.

    Bundles count once: per key the detail with the highest id supplies the quantity.
    ``seller_skus`` (a one-column DataFrame of listing ids) restricts the listings by
    a semi-join, so a key list of any size stays distributed.
    """
    o = (orders.where(in_window("purchase_time", start, end) & listing_rule())
         .select("order_id", "account_id", F.to_date("purchase_time").alias("day")))
    d = details.where(F.col("quantity") > 0).select("order_id", "id", "seller_sku", "asin", "quantity")
    if seller_skus is not None:
        d = d.join(seller_skus.select(F.col(seller_skus.columns[0]).alias("seller_sku")).distinct(),
                   "seller_sku", "left_semi")
    with_sku = d.join(skus.select(F.col("order_detail_id").alias("id")).distinct(), "id", "left_semi")
    acc = account_dim(accounts).select("account_id", "account_name_eu").where(F.col("account_name_eu").isNotNull())
    rows = o.join(with_sku, "order_id").join(acc, "account_id")
    key = ["order_id", "account_name_eu", "seller_sku", "asin", "day"]
    best = rows.groupBy(*key).agg(F.max(F.struct("id", "quantity")).alias("_b"))
    return best.select(*key, F.col("_b.quantity").cast("bigint").alias("quantity"))


def asin_fbm_orders(orders: DataFrame, details: DataFrame, accounts: DataFrame, start, end,
                    asins: DataFrame | None = None) -> DataFrame:
    """Merchant-fulfilled order lines for the given ASINs (all when none given), with account names."""
    o = (orders.where(in_window("purchase_time", start, end) & fbm_rule())
         .select("order_id", "account_id", "purchase_time"))
    d = details.where(F.col("quantity") > 0).select("order_id", "seller_sku", "asin", "quantity", "total_price")
    if asins is not None:
        d = d.join(asins.select(F.col(asins.columns[0]).alias("asin")).distinct(), "asin", "left_semi")
    acc = account_dim(accounts).select("account_id", "account_name", "account_name_eu")
    return (o.join(acc, "account_id").join(d, "order_id")
            .select("order_id", "account_id", "account_name", "account_name_eu", "purchase_time", "seller_sku",
                    "asin", "quantity", "total_price"))


# ---------------------------------------------------------------- per-order views

def order_status_labels(orders: DataFrame) -> DataFrame:
    """Status, type and refund codes of every order decoded to labels."""
    return orders.select(
        "order_id",
        code_label("order_status", L.ORDER_STATUS_LABELS).alias("status_label"),
        code_label("order_type", L.ORDER_TYPE_LABELS).alias("type_label"),
        code_label("refund_status", L.REFUND_LABELS).alias("refund_label"))


def order_validity_flags(orders: DataFrame, warehouses: DataFrame, wdim: DataFrame) -> DataFrame:
    """Per order, whether it passes each feed's order-level rule set (windows and child joins aside)."""
    def scope_flag(ids: DataFrame, name: str) -> DataFrame:
        return ids.select("warehouse_id").distinct().withColumn(name, F.lit(True))

    flagged = (orders
               .join(F.broadcast(scope_flag(overseas_scope(wdim), "_in_overseas")), "warehouse_id", "left")
               .join(F.broadcast(scope_flag(ym_scope(wdim), "_in_ym")), "warehouse_id", "left")
               .join(F.broadcast(scope_flag(tt_scope(warehouses), "_in_tt")), "warehouse_id", "left"))

    def scoped(rule: Column, flag: str) -> Column:
        return rule & F.coalesce(F.col(flag), F.lit(False))

    return flagged.select(
        "order_id",
        fba_rule().alias("fba"),
        scoped(overseas_status_rule(), "_in_overseas").alias("overseas"),
        scoped(tt_market_rule(), "_in_overseas").alias("tt_market"),
        scoped(ym_rule(), "_in_ym").alias("ym"),
        scoped(tt_rule(), "_in_tt").alias("tt"),
        listing_rule().alias("listing"))


def effective_order_profit(profit: DataFrame) -> DataFrame:
    """Effective profit and profit rate of every order profit row."""
    price = F.coalesce(numtext_money("total_price"), F.lit(0).cast("decimal(18,4)"))
    eff = effective_profit("true_shipping_fee", "actual_profit", "profit")
    return profit.select("order_id", price.alias("price"), eff.alias("effective_profit")).withColumn(
        "profit_rate", profit_rate(F.col("effective_profit"), F.col("price")))


def preferred_profit_rate(profit: DataFrame) -> DataFrame:
    """Preferred profit rate of every order profit row."""
    return profit.select("order_id", "actual_rate", "estimated_rate",
                         preferred_rate("actual_rate", "estimated_rate").alias("preferred_rate"))


def shared_feed_rows(orders: DataFrame, details: DataFrame, skus: DataFrame, profit: DataFrame, wdim: DataFrame,
                     warehouses: DataFrame, start, end, allow_ids: Iterable[int] = (),
                     deny_ids: Iterable[int] = (), paid: tuple | None = None) -> DataFrame:
    """Rows of the overseas, YM and TT feeds over one window, from one scan of each order table.

    Each order is flagged with every feed's rule and scope.  Profit and SKU rows are
    reduced to distinct rows with their repeat counts, joined once, and each line gives
    one row per feed.  The overseas feed reads distinct rows.  In the YM and TT feeds,
    which read every row, one row stands for all copies of a line and holds their whole
    quantity, so copies are never written out.  The YM feed keeps only lines with a profit
    row, a detail and a SKU row, and drops the profit sentinel.  Quantities add up to those
    of the union of the three feeds by name.  ``paid`` = (first day, day after the last)
    keeps only orders paid then, and picks out their child rows first.
    """
    if paid:
        orders = orders.where(in_window("payment_time", *paid))
    ov = overseas_scope(wdim).select("warehouse_id", F.col("warehouse_label").alias("_ov_label"),
                                     F.lit(True).alias("_in_ov"))
    ym = ym_scope(wdim, allow_ids).select("warehouse_id", F.col("warehouse_label").alias("_ym_label"),
                                          F.lit(True).alias("_in_ym"))
    tt = tt_scope(warehouses, deny_ids).withColumn("_in_tt", F.lit(True))
    o = (orders.join(F.broadcast(ov), "warehouse_id", "left").join(F.broadcast(ym), "warehouse_id", "left")
         .join(F.broadcast(tt), "warehouse_id", "left"))
    flags = {
        "main": _all(in_window("payment_time", start, end), overseas_status_rule(), F.col("_in_ov")),
        "ym": _all(in_window("purchase_time", start, end), ym_rule(), F.col("payment_time").isNotNull(),
                   F.col("_in_ym")),
        "tt": _all(in_window("ship_time", start, end), tt_rule(), F.col("_in_tt")),
    }
    o = (o.select("order_id", "ship_country", "payment_time", "_ov_label", "_ym_label",
                  *[v.alias(f"_is_{k}") for k, v in flags.items()])
         .where(F.col("_is_main") | F.col("_is_ym") | F.col("_is_tt")))
    if paid:
        details, skus, profit = child_rows_of(o.select("order_id"), details, skus, profit)
    p_cols = [c for c in profit.columns if c != "order_id"]
    # Repeat counts combine on the map side, so a large group of identical copies is
    # reduced inside each task before the shuffle.
    p = profit.groupBy("order_id", *p_cols).agg(F.count(F.lit(1)).alias("_np"))
    d = details.select("order_id", F.col("id").alias("_detail_id"))
    k = (skus.groupBy("order_detail_id", "sku", "sales_status", "quantity")
         .agg(F.count(F.lit(1)).alias("_nk")))
    od = o.join(p, "order_id", "left").join(d, "order_id", "left")
    lines = od.join(k, od["_detail_id"] == k["order_detail_id"], "left")
    all_rows = F.coalesce(F.col("_np"), F.lit(1)) * F.coalesce(F.col("_nk"), F.lit(1))
    ym_ok = (F.col("_is_ym") & F.col("_np").isNotNull() & F.col("_detail_id").isNotNull() & F.col("_nk").isNotNull()
             & ~F.coalesce(F.col("profit") == L.PROFIT_SENTINEL, F.lit(False)))
    copies = F.array(
        F.struct(F.lit("main").alias("feed"), F.when(F.col("_is_main"), F.lit(1)).alias("n")),
        F.struct(F.lit("ym").alias("feed"), F.when(ym_ok, F.col("_np") * F.col("_nk")).alias("n")),
        F.struct(F.lit("tt").alias("feed"), F.when(F.col("_is_tt"), all_rows).alias("n")))
    fanned = lines.withColumn("_c", F.explode(F.filter(copies, lambda c: c["n"].isNotNull())))
    quantity = F.col("quantity") * F.col("_c.n")
    feed = F.col("_c.feed")
    total = F.coalesce(numtext_money("total_price"), F.lit(0).cast("decimal(18,4)"))
    effective = profit_rate(effective_profit("true_shipping_fee", "actual_profit", "profit"), total)
    return fanned.select(
        feed.alias("feed"), F.to_date("payment_time").alias("pay_date"), "order_id", "sku", "ship_country",
        F.when(feed == "main", F.col("_ov_label")).when(feed == "ym", F.col("_ym_label")).alias("warehouse"),
        F.when(feed != "ym", quantity).alias("quantity"),
        F.when(feed == "ym", quantity).alias("sku_quantity"),
        F.when(feed == "main", effective).otherwise(preferred_rate("actual_rate", "estimated_rate"))
        .alias("profit_rate"))
