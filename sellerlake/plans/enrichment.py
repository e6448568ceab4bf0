"""Listing and order enrichment: clearance, traffic, ASINs, profit attribution, classes, lead times, stock, purchase facts."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerlake.functions import lookups as L
from sellerlake.functions.codes import band, fold_account_europe
from sellerlake.functions.dates import as_date, clipped_days, iso_week_label
from sellerlake.functions.numbers import count_or_one, ratio
from sellerlake.functions.text import clean_sku
from sellerlake.operators.relational import first_per_key
from sellerlake.plans.dimensions import account_dim


def order_listings(orders: DataFrame, details: DataFrame) -> DataFrame:
    """(account_id, seller_sku) of every order line joined to its order."""
    return details.select("order_id", "seller_sku").join(orders.select("order_id", "account_id"), "order_id") \
        .select("account_id", "seller_sku")


def clearance_days(listings: DataFrame, periods: DataFrame, accounts: DataFrame, start, end) -> DataFrame:
    """Days each listing spent in loss-making clearance within [start, end), per pan-European account.

    ``periods`` holds (account_id, seller_sku, start_date, end_date), a null end being
    open.  Days are summed per account id (overlaps add up), then the maximum is taken
    across regional accounts sharing a pan-European name.  ``listings`` (account_id,
    seller_sku) fixes the output grain; null names form their own group.
    """
    acc = account_dim(accounts).select("account_id", "account_name_eu")
    days = clipped_days(F.col("start_date"), F.col("end_date"), start, end)
    per_account = (periods.withColumn("days", days).where(F.col("days") > 0)
                   .groupBy("account_id", "seller_sku").agg(F.sum("days").alias("days")))
    per_name = (per_account.join(acc, "account_id", "left")
                .groupBy("account_name_eu", "seller_sku").agg(F.max("days").alias("days")))
    grain = listings.join(acc, "account_id", "left").select("account_name_eu", "seller_sku").distinct()
    joined = grain.join(
        per_name.withColumnRenamed("account_name_eu", "_n").withColumnRenamed("seller_sku", "_s"),
        grain["account_name_eu"].eqNullSafe(F.col("_n")) & (grain["seller_sku"] == F.col("_s")), "left")
    counted = F.col("days").isNotNull()
    cdays = F.coalesce(F.col("days"), F.lit(0)).cast("int")
    return joined.select(
        "account_name_eu", "seller_sku",
        F.when(counted, F.lit("in clearance")).otherwise(F.lit("not in clearance")).alias("clearance_status"),
        cdays.alias("clearance_days"),
        band(cdays, L.CLEARANCE_BANDS).alias("day_band"))


def listing_sessions(traffic: DataFrame, accounts: DataFrame, start_date) -> DataFrame:
    """Maximum sessions per pan-European account, listing and ASIN for the month starting ``start_date``.

    ``traffic`` holds (account_id, seller_sku, asin, month_start, sessions).  Regional
    accounts sharing a name never add up: the maximum is taken across them.
    """
    acc = account_dim(accounts).select("account_id", "account_name_eu")
    month = traffic.where(F.col("month_start") == as_date(start_date))
    return (month.join(acc, "account_id", "left")
            .groupBy("account_name_eu", "seller_sku", "asin")
            .agg(F.max("sessions").cast("bigint").alias("sessions")))


def asin_backfill(rows: DataFrame, listings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Attach ASINs to listing-sales rows by Europe-folded account name and listing.

    ``listings`` holds (account_id, seller_sku, asin).  Several ASINs give several rows;
    none gives one row with a null ASIN.
    """
    acc = account_dim(accounts).select("account_id", "account_name_eu")
    names = (listings.join(acc, "account_id", "left")
             .select(fold_account_europe("account_name_eu").alias("_name"), F.col("seller_sku").alias("_sku"),
                     F.col("asin").alias("_asin"))
             .distinct())
    folded = rows.withColumn("account_name_eu", fold_account_europe("account_name_eu"))
    joined = folded.join(names, (F.col("account_name_eu") == F.col("_name")) & (F.col("seller_sku") == F.col("_sku")),
                         "left")
    return joined.select("order_id", "account_name_eu", "seller_sku", "day", "quantity", F.col("_asin").alias("asin"))


def _ledger(ledger: DataFrame, channel: str, prefix: str) -> DataFrame:
    rows = (ledger.where(F.col("channel") == channel)
            .select("order_id", "seller_sku", "net_profit", "sales",
                    ratio(F.col("net_profit"), F.col("sales")).alias("net_rate")))
    best = first_per_key(rows, ["order_id", "seller_sku"], [("net_rate", "asc"), ("net_profit", "asc"),
                                                            ("sales", "asc")])
    return best.select(F.col("order_id").alias(f"{prefix}_o"), F.col("seller_sku").alias(f"{prefix}_s"),
                       F.lit(True).alias(f"{prefix}_hit"),
                       *(F.col(c).alias(f"{prefix}_{c}") for c in ("net_profit", "sales", "net_rate")))


def order_profit_attribution(rows: DataFrame, ledger: DataFrame, unmatched_rate: float | None = None,
                             ledger_order: tuple[str, str] = ("FBA", "FBM")) -> DataFrame:
    """Net profit, sales and net rate per listing-sales row: the first ledger, else the second.

    Each ledger keeps its lowest-rate row per (order_id, seller_sku).  A row whose
    entry in the first ledger (marketplace, by default) is missing or has no rate
    takes the second ledger's entry; with neither rated it is 'neither' and, unless
    ``unmatched_rate`` is given, carries null values.  Every input row appears once.
    """
    first, second = ledger_order
    fa = _ledger(ledger, first, "a")
    sb = _ledger(ledger, second, "m")
    j = (rows.join(fa, (rows["order_id"] == F.col("a_o")) & (rows["seller_sku"] == F.col("a_s")), "left")
         .join(sb, (rows["order_id"] == F.col("m_o")) & (rows["seller_sku"] == F.col("m_s")), "left"))
    use_a = F.col("a_net_rate").isNotNull()
    use_m = ~use_a & F.col("m_net_rate").isNotNull()
    ledger_col = F.when(use_a, F.lit(first)).when(use_m, F.lit(second)).otherwise(F.lit("neither"))

    def pick(c: str) -> Column:
        return F.when(use_a, F.col(f"a_{c}")).when(use_m, F.col(f"m_{c}"))

    rate = pick("net_rate")
    if unmatched_rate is not None:
        rate = F.when(use_a | use_m, rate).otherwise(F.lit(float(unmatched_rate)))
    return j.select(
        rows["order_id"], "account_name_eu", rows["seller_sku"], "asin", "day", "quantity",
        ledger_col.alias("ledger"),
        pick("net_profit").cast("decimal(18,4)").alias("net_profit"),
        pick("sales").cast("decimal(18,4)").alias("sales"),
        rate.cast("double").alias("net_rate"))


def with_order_class(attributed: DataFrame, promotion_days: Iterable = (),
                     unmatched_rate: float | None = None) -> DataFrame:
    """Add ``order_class``: promotion day, else ledger and sign of the net rate (0 is negative)."""
    days = [as_date(d) for d in promotion_days]
    positive = F.coalesce(F.col("net_rate") > 0, F.lit(False))
    neither = F.lit(L.UNATTRIBUTED)
    if unmatched_rate is not None:
        neither = F.lit(L.FBM_POSITIVE if unmatched_rate > 0 else L.FBM_NEGATIVE)
    by_ledger = (F.when(F.col("ledger") == "FBA", F.when(positive, F.lit(L.FBA_POSITIVE)).otherwise(L.FBA_NEGATIVE))
                 .when(F.col("ledger") == "FBM", F.when(positive, F.lit(L.FBM_POSITIVE)).otherwise(L.FBM_NEGATIVE))
                 .otherwise(neither))
    is_promo = F.col("day").isin(*days) if days else F.lit(False)
    cls = F.when(F.coalesce(is_promo, F.lit(False)), F.lit(L.PROMOTION_DAY_CLASS)).otherwise(by_ledger)
    return attributed.withColumn("order_class", cls)


def order_classification(attributed: DataFrame, promotion_days: Iterable = (),
                         unmatched_rate: float | None = None) -> DataFrame:
    """Label each attributed row: promotion day, else ledger and sign of the net rate (0 is negative)."""
    return with_order_class(attributed, promotion_days, unmatched_rate).select(
        "order_id", "account_name_eu", "seller_sku", "asin", "day", "ledger", "net_rate", "order_class")


def listing_class_summary(classified: DataFrame) -> DataFrame:
    """Units, orders and net profit per pan-European account, listing and order class."""
    return (classified.groupBy("account_name_eu", "seller_sku", "order_class")
            .agg(F.sum("quantity").cast("bigint").alias("units"),
                 F.countDistinct("order_id").alias("orders"),
                 F.sum("net_profit").cast("decimal(38,4)").alias("net_profit")))


def route_key(site: Column, ship_mode: Column, order_type: Column) -> Column:
    """site + ship mode + order type; 'Middle East' is read as 'UAE'; any null part gives null."""
    s = F.when(site == "Middle East", F.lit("UAE")).otherwise(site)
    return F.concat(s, ship_mode, order_type)


def suggested_lead_time(shipments: DataFrame, matrix: DataFrame, default_days: int = 90) -> DataFrame:
    """Lead time for each shipment from a wide route-by-ISO-week matrix.

    ``matrix`` has a ``route_key`` column and one column per week label.  It is
    unpivoted to (route_key, week_label, lead_time) rows, null cells kept, and joined
    on the shipment's route and dispatch week.  A missing route or week gives
    ``default_days``; a present null cell stays null.
    """
    weeks = [c for c in matrix.columns if c != "route_key"]
    cells = (matrix.unpivot("route_key", weeks, "week_label", "lead_time")
             .where(F.col("route_key").isNotNull())
             .select(F.col("route_key").alias("_rk"), F.col("week_label").alias("_wk"),
                     F.col("lead_time").cast("int").alias("_lt"), F.lit(True).alias("_hit")))
    s = shipments.withColumn("_key", route_key(F.col("site"), F.col("ship_mode"), F.col("order_type"))) \
        .withColumn("week_label", iso_week_label("dispatch_time"))
    j = s.join(cells, (F.col("_key") == F.col("_rk")) & (F.col("week_label") == F.col("_wk")), "left")
    matched = F.coalesce(F.col("_hit"), F.lit(False))
    return j.select("site", "ship_mode", "order_type", "dispatch_time", "week_label",
                    F.when(matched, F.col("_lt")).otherwise(F.lit(default_days)).alias("lead_time"),
                    matched.alias("matched"))


def cloud_stock(pairs: DataFrame, stock: DataFrame, owner_id: int = 8) -> DataFrame:
    """Available stock of one cargo owner for each (sku, warehouse_id) pair; 0 without a stock row."""
    owned = (stock.where(F.col("cargo_owner_id") == owner_id)
             .groupBy("sku", "warehouse_id").agg(F.sum("available_stock").alias("_stock")))
    return (pairs.join(owned, ["sku", "warehouse_id"], "left")
            .select("sku", "warehouse_id", F.coalesce(F.col("_stock"), F.lit(0)).cast("bigint")
                    .alias("available_stock")))


PURCHASE_COLUMNS = ["last_price", "min_order", "carton_qty", "box_size", "box_weight", "package_m3",
                    "rebate_eligible", "rebate_min", "invoice_point", "points_maintained", "supplier_code"]


def purchase_facts(products: DataFrame) -> DataFrame:
    """Distinct purchase attribute rows per cleaned SKU."""
    def d(c: str) -> Column:
        return F.col(c).cast("double")

    rebate = F.when((d("tax_rate") != 0) & (d("last_price") != 0),
                    F.lit(500.0) / (d("tax_rate") / 100) * (1 + d("ticketed_point") / 100) / d("last_price"))
    return products.select(
        clean_sku("sku").alias("sku"),
        "last_price",
        count_or_one("starting_qty").alias("min_order"),
        count_or_one("inside_number").alias("carton_qty"),
        "box_size", "box_weight",
        (d("length") * d("width") * d("height") / 1000000).alias("package_m3"),
        (F.col("is_drawback") != 0).alias("rebate_eligible"),
        rebate.alias("rebate_min"),
        (d("ticketed_point") / 100).alias("invoice_point"),
        (F.col("maintain_ticketed_point") != 0).alias("points_maintained"),
        "supplier_code",
    ).distinct()


def purchase_attributes(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Purchase facts left-joined to each normalised request by cleaned SKU (fan-out kept)."""
    facts = purchase_facts(products).withColumnRenamed("sku", "_psku")
    return (requests.select("request_no", "sku")
            .join(facts, F.col("sku") == F.col("_psku"), "left")
            .select("request_no", "sku", *PURCHASE_COLUMNS))


def _lead_cells(shipments: DataFrame) -> DataFrame:
    key = route_key(F.col("site"), F.col("ship_mode"), F.col("order_type"))
    micros = F.timestamp_diff("MICROSECOND", F.col("purchase_time"), F.col("dispatch_time"))
    days = F.floor(micros / 86400000000).cast("int")
    return (shipments.select(key.alias("route_key"), iso_week_label("purchase_time").alias("week_label"),
                             days.alias("days"))
            .groupBy("route_key", "week_label").agg(F.max("days").alias("lead_days")))


def route_week_lead_times(shipments: DataFrame) -> DataFrame:
    """Longest whole days from purchase to dispatch per route key and ISO week of purchase (long form).

    ``shipments`` holds site, ship_mode, order_type, purchase_time and dispatch_time.
    Whole days are the floor of the elapsed time; a route or week without a dispatched
    shipment has a null cell.
    """
    return _lead_cells(shipments).where(F.col("route_key").isNotNull())


def lead_time_matrix(shipments: DataFrame) -> DataFrame:
    """The same cells as a matrix: a row per route and a column per purchase week of any shipment, routed or not."""
    wide = _lead_cells(shipments).groupBy("route_key").pivot("week_label").agg(F.first("lead_days"))
    return wide.where(F.col("route_key").isNotNull())
