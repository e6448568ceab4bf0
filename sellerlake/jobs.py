"""Packaged jobs: each reads the input tables under one folder and runs one report with default parameters.

Every function takes ``(spark, tables_dir)`` and returns a lazy DataFrame, except
the jobs whose purpose is to write (refreshes, backfills, stores and streams):
those run their writes and return the stored result read back.  Parameters come
from ``sellerlake.plans.defaults`` and cover the whole order history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlake.functions.codes import canonical_country_code
from sellerlake.functions.dates import carry_month_date, day_spine, iso_week_label, month_spine
from sellerlake.functions.text import split_listing_identifier
from sellerlake.plans import (compliance, defaults as D, dimensions, enrichment, inventory, maintenance, orders,
                              purchasing, sales, validation)
from sellerlake.session import run_database, run_folder
from sellerlake.sources import files, reports, store
from sellerlake.sources.shards import land_orders
from sellerlake.sources.tables import SCHEMAS, Tables, table_path
from sellerlake.streaming import jobs as streams

#: Tables of a full load; the weekly stock history and the logistics reviews are kept apart.
INPUT_TABLES = [name for name in SCHEMAS if name not in ("stock_snapshots", "logistics_reviews")]


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


def _wdim(t: Tables) -> DataFrame:
    return dimensions.warehouse_dim(t.warehouses)


def overseas_lines(t: Tables, start=D.START, end=D.END, short_window: bool = False) -> DataFrame:
    return orders.overseas_order_lines(t.shop_orders, t.order_details, t.order_skus, t.order_profit, _wdim(t),
                                       start, end, short_window)


def ym_lines(t: Tables, start=D.START, end=D.END) -> DataFrame:
    return orders.ym_order_lines(t.shop_orders, t.order_details, t.order_skus, t.order_profit, _wdim(t), start, end)


def tt_lines(t: Tables, start=D.START, end=D.END) -> DataFrame:
    return orders.tt_order_lines(t.shop_orders, t.order_details, t.order_skus, t.order_profit, t.warehouses,
                                 start, end)


def feed_rows(t: Tables, start=D.START, end=D.END, paid: tuple | None = None) -> DataFrame:
    """The three feeds' rows over one window, from one pass over the order tables; copies of a line are one row."""
    rows = orders.shared_feed_rows(t.shop_orders, t.order_details, t.order_skus, t.order_profit, _wdim(t),
                                   t.warehouses, start, end, paid=paid)
    return sales.normalise_feed_rows(rows, "bigint")


def listing_sales(t: Tables, start=D.START, end=D.END) -> DataFrame:
    return orders.seller_sku_sales(t.shop_orders, t.order_details, t.order_skus, t.accounts, start, end)


def requests_normalised(t: Tables) -> DataFrame:
    return compliance.audit_request_normalise(t.audit_requests)


# ---------------------------------------------------------------- dimensions and per-row views

def run_warehouse_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _wdim(_t(spark, tables_dir))


def run_account_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.account_dim(_t(spark, tables_dir).accounts)


def run_development_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return dimensions.development_source(t.order_skus, t.products)


def run_supplier_payment_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.supplier_payment_flag(_t(spark, tables_dir).products, D.CORPORATE_SUPPLIERS)


def run_sku_cleanup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compliance.sku_cleanup(_t(spark, tables_dir).audit_requests)


def run_effective_order_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.effective_order_profit(_t(spark, tables_dir).order_profit)


def run_preferred_profit_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.preferred_profit_rate(_t(spark, tables_dir).order_profit)


def run_listing_identifier_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = _t(spark, tables_dir).order_details
    return d.select("id", "item_id", split_listing_identifier("item_id").alias("p")).select(
        "id", "item_id", "p.prefix", "p.account", "p.sku", "p.seller_sku", "p.asin")


def run_launch_month_normalise(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _t(spark, tables_dir).products
    return p.select("sku", "launch_month", carry_month_date("launch_month").alias("launch_date"))


def run_dispatch_iso_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    o = _t(spark, tables_dir).shop_orders
    return o.select("order_id", "ship_time", iso_week_label("ship_time").alias("week_label"))


def run_day_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    o = _t(spark, tables_dir).shop_orders
    spine = day_spine(F.to_date("purchase_time"), F.to_date("ship_time"))
    return o.where(F.col("ship_time").isNotNull()).select("order_id", F.explode(spine).alias("day"))


def run_month_spine(spark: SparkSession, tables_dir: str, include_end: bool = False) -> DataFrame:
    o = _t(spark, tables_dir).shop_orders
    spine = month_spine(F.to_date("purchase_time"), F.to_date("payment_time"), include_end)
    return (o.where(F.col("purchase_time").isNotNull() & F.col("payment_time").isNotNull())
            .select("order_id", F.explode(spine).alias("month_start")))


def run_ship_country_canonical(spark: SparkSession, tables_dir: str) -> DataFrame:
    o = _t(spark, tables_dir).shop_orders
    return (o.groupBy("ship_country").agg(F.count(F.lit(1)).alias("orders"))
            .select("ship_country", canonical_country_code("ship_country").alias("country_code"), "orders"))


def run_order_status_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.order_status_labels(_t(spark, tables_dir).shop_orders)


def run_order_validity_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return orders.order_validity_flags(t.shop_orders, t.warehouses, _wdim(t))


# ---------------------------------------------------------------- feeds

def run_fba_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Marketplace-fulfilled lines of the whole range, in one pass over the order tables."""
    t = _t(spark, tables_dir)
    return orders.fba_order_lines(t.shop_orders, t.order_details, t.order_skus, D.START, D.END)


def run_overseas_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overseas_lines(_t(spark, tables_dir))


def run_tt_market_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return orders.tt_market_order_lines(t.shop_orders, t.order_details, t.order_skus, t.order_profit, _wdim(t),
                                        D.START, D.END)


def run_ym_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ym_lines(_t(spark, tables_dir))


def run_tt_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tt_lines(_t(spark, tables_dir))


def run_seller_sku_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listing_sales(_t(spark, tables_dir))


def run_asin_fbm_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return orders.asin_fbm_orders(t.shop_orders, t.order_details, t.accounts, D.START, D.END)


# ---------------------------------------------------------------- enrichment

def run_order_profit_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return enrichment.order_profit_attribution(listing_sales(t), t.profit_ledger)


def run_order_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    attributed = enrichment.order_profit_attribution(listing_sales(t), t.profit_ledger)
    return enrichment.order_classification(attributed, D.PROMOTION_DAYS)


def run_listing_class_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    attributed = enrichment.order_profit_attribution(listing_sales(t), t.profit_ledger)
    return enrichment.listing_class_summary(enrichment.with_order_class(attributed, D.PROMOTION_DAYS))


def run_cloud_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    pairs = (overseas_lines(t).select("sku", "warehouse_id")
             .where(F.col("sku").isNotNull() & F.col("warehouse_id").isNotNull()).distinct())
    return enrichment.cloud_stock(pairs, t.stock_levels, D.OWNER_ID)


def run_purchase_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return enrichment.purchase_attributes(requests_normalised(t), t.products)


# ---------------------------------------------------------------- compliance

def run_audit_request_normalise(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests_normalised(_t(spark, tables_dir))


def run_customs_registration(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return compliance.customs_registration(requests_normalised(t), t.registrations)


def run_infringement_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return compliance.infringement_flags(requests_normalised(t), t.sku_risks)


def run_prohibited_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return compliance.prohibited_flags(requests_normalised(t), t.sku_risks)


def run_margin_velocity(spark: SparkSession, tables_dir: str, database: str | None = None, as_of=D.AS_OF) -> DataFrame:
    """Margins and velocity per request, from daily sums that are kept by pay date.

    With the name of an existing ``database``, days that it holds are read and only the others
    are worked out and added.
    """
    t = _t(spark, tables_dir)
    name = f"{database or run_database(spark, 'margin')}.daily_margins"
    lo = as_of - dt.timedelta(days=30)
    maintenance.fill_missing_days(
        spark, name, lambda s, e: compliance.daily_margins(overseas_lines(t, s, e, short_window=True)), "pay_date", lo, as_of)
    daily = spark.table(name).where((F.col("pay_date") >= F.lit(lo)) & (F.col("pay_date") < F.lit(as_of)))
    return compliance.margin_velocity(requests_normalised(t), daily, as_of)


# ---------------------------------------------------------------- stock and sales

def run_four_stage_stock_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return inventory.four_stage_stock_value(t.stock_levels, t.warehouses, t.products)


def run_daily_sku_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return sales.daily_sku_volume(overseas_lines(t), t.products)


def run_cross_feed_cogs(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return sales.cross_feed_cogs(feed_rows(t), t.products, D.COGS_AFTER)


def run_high_margin_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.high_margin_daily_sales(feed_rows(_t(spark, tables_dir)), D.START, D.END)


def run_selling_day_velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    lo = D.AS_OF - dt.timedelta(days=30)
    daily = sales.high_margin_daily_sales(feed_rows(t, paid=(lo, D.AS_OF)), lo, D.AS_OF)
    return sales.selling_day_velocity(daily, D.AS_OF)


def run_profitable_volume_by_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return sales.profitable_volume_by_market(feed_rows(t), t.products, D.START, D.END)


def run_market_monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.market_monthly_sales(overseas_lines(_t(spark, tables_dir)))


# ---------------------------------------------------------------- stores and files

def run_table_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Existence and row count of each input table registered in the catalog, plus one name never stored."""
    db = run_database(spark, "facts")
    for name in INPUT_TABLES:
        spark.catalog.createTable(f"{db}.{name}", path=table_path(tables_dir, name), source="parquet")
    names = [f"{db}.{n}" for n in INPUT_TABLES] + [f"{db}.clearance_periods"]
    facts = store.table_facts(spark, names)
    return facts.select(F.regexp_replace("table_name", f"^{db}\\.", "").alias("table_name"), "exists", "row_count")


def run_export_by_extension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the daily SKU volume report with no extension (CSV and Parquet) and read the CSV back."""
    t = _t(spark, tables_dir)
    report = sales.daily_sku_volume(overseas_lines(t)).select("pay_date", "sku", "ship_country", "units", "month")
    targets = files.export_by_extension(report, f"{run_folder(spark, 'export')}/daily_sku_volume")
    return files.read_export(spark, "csv", targets["csv"], report.schema)


def run_overseas_order_refresh(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    t = _t(spark, tables_dir)
    db = database or run_database(spark, "overseas_store")
    name = f"{db}.overseas_daily"
    cols = ["pay_date", "order_id", "account_id", "ship_country", "warehouse_id", "warehouse_label", "seller_sku",
            "order_total", "order_profit", "profit_rate", "sku", "sku_quantity"]
    lines = overseas_lines(t).select(*cols)
    maintenance.refresh_overseas_days(spark, name, lines, D.START, D.END)
    return spark.table(name).select(*cols)


def run_ym_monthly_backfill(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    t = _t(spark, tables_dir)
    db = database or run_database(spark, "ym_store")
    name = f"{db}.ym_daily"
    cols = ["pay_date", "order_id", "purchase_time", "warehouse", "sku", "sku_quantity", "profit_rate"]

    staged = f"{run_folder(spark, 'ym_lines')}/lines"
    staged_schema = ym_lines(t).select(*cols).schema.add("month", "date")
    begun = []

    def feed(s, e):
        if not begun:  # the child tables are read once for all months that are left, and each month then reads its own rows
            begun.append(s)
            lines = ym_lines(t, s, maintenance.month_windows(D.LAST_MONTH, D.LAST_MONTH)[0][1]).select(*cols)
            lines.withColumn("month", F.trunc("purchase_time", "month")).write.partitionBy("month").parquet(staged)
        return spark.read.schema(staged_schema).parquet(staged).where(F.col("month") == F.lit(s)).select(*cols)

    maintenance.backfill_by_month(spark, name, feed, D.FIRST_MONTH, D.LAST_MONTH, "purchase_time")
    return spark.table(name).select(*cols)


def run_tt_order_refresh(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    t = _t(spark, tables_dir)
    db = database or run_database(spark, "tt_store")
    name = f"{db}.tt_daily"
    cols = ["pay_date", "ship_time", "order_id", "sku", "sku_quantity", "line_price", "profit_rate"]
    maintenance.refresh_ship_window(spark, name, tt_lines(t).select(*cols), D.START, D.END)
    return spark.table(name).select(*cols)


def run_period_result_cache(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    t = _t(spark, tables_dir)
    db = database or run_database(spark, "period_cache")
    cols = ["pay_date", "order_id", "sku", "sku_quantity", "order_profit", "profit_rate"]
    return maintenance.cached_period_result(spark, f"{db}.overseas_lines", D.START, D.END,
                                            lambda s, e: overseas_lines(t, s, e).select(*cols))


def run_dated_snapshot(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    db = database or run_database(spark, "snapshots")
    result = run_selling_day_velocity(spark, tables_dir)
    stored = maintenance.store_snapshot(spark, f"{db}.selling_day_velocity", result, D.AS_OF)
    return stored.select("snapshot_date", "sku", "market", "velocity_7", "total_units")


def run_sharded_order_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    children = {"order_details": t.order_details, "order_skus": t.order_skus, "order_profit": t.order_profit}
    shards = [r.shard for r in t.shop_orders.select("shard").distinct().collect()]  # a handful of names
    landed = land_orders(spark, t.shop_orders, children, shards, D.START, D.END,
                         run_folder(spark, "landing"))
    return landed.select("order_id", "shard", "purchase_time", "account_id", "warehouse_id", "total_price")


# ---------------------------------------------------------------- streams

# Each stream starts a store and a checkpoint of its own.  To go on with those of earlier runs, pass the name of
# their database or their folder, and the checkpoint's folder; rows that were taken then are not read again.

def run_order_line_stream(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    t = _t(spark, tables_dir)
    folder = run_folder(spark, "order_line_stream")
    kept = store_dir or f"{folder}/store"
    q = streams.stream_order_lines(spark, table_path(tables_dir, "shop_orders"), t.order_details, t.order_skus,
                                   t.order_profit, _wdim(t), D.START, D.END, kept, checkpoint or f"{folder}/checkpoint",
                                   static_db=run_database(spark, "order_line_sides"))
    q.awaitTermination()
    return spark.read.parquet(kept).select(*streams.ORDER_LINE_COLUMNS)


def run_daily_volume_stream(spark: SparkSession, tables_dir: str, database: str | None = None,
                            checkpoint: str | None = None) -> DataFrame:
    t = _t(spark, tables_dir)
    name = f"{database or run_database(spark, 'volume_stream')}.daily_volume"
    q = streams.stream_daily_volume(spark, table_path(tables_dir, "order_skus"), t.shop_orders, t.order_details,
                                    t.order_profit, _wdim(t), D.START, D.END, name,
                                    checkpoint or f"{run_folder(spark, 'daily_volume_stream')}/checkpoint",
                                    static_db=run_database(spark, "volume_sides"))
    q.awaitTermination()
    return spark.table(name).select("pay_date", "sku", "ship_country", "units", "month")


def run_registration_latest_stream(spark: SparkSession, tables_dir: str, database: str | None = None,
                                   checkpoint: str | None = None) -> DataFrame:
    name = f"{database or run_database(spark, 'registration_stream')}.latest_registrations"
    q = streams.stream_latest_registrations(spark, table_path(tables_dir, "registrations"), name,
                                            checkpoint or f"{run_folder(spark, 'registration_stream')}/checkpoint")
    q.awaitTermination()
    return spark.table(name).select("sku", "country", "forwarder", "reg_id", "reg_time", "status_label", "reg_result")


def run_stock_movement_stream(spark: SparkSession, tables_dir: str, database: str | None = None,
                              checkpoint: str | None = None) -> DataFrame:
    """Monthly stock received and issued per SKU, warehouse and owner, kept current as stock counts arrive."""
    name = f"{database or run_database(spark, 'stock_movements')}.movements"
    q = streams.stream_stock_movements(spark, table_path(tables_dir, "stock_snapshots"), name,
                                       checkpoint or f"{run_folder(spark, 'stock_movements')}/checkpoint")
    q.awaitTermination()
    return spark.table(name)


# ---------------------------------------------------------------- input checks

def run_order_input_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count rule violations in the raw order tables and write each rule's violating rows to a quarantine table."""
    t = _t(spark, tables_dir)
    db = run_database(spark, "quarantine")
    found = validation.order_input_violations(t.shop_orders, t.order_details, t.order_skus, t.order_profit,
                                              t.profit_ledger)
    for rule, (_, rows, _) in found.items():
        store.write_table(rows, f"{db}.{rule}")
    quarantined = {rule: (table, spark.table(f"{db}.{rule}"), extra) for rule, (table, _, extra) in found.items()}
    return validation.violation_counts(quarantined)


# ---------------------------------------------------------------- further reports

def run_stored_table_report(spark: SparkSession, tables_dir: str, sql: str = reports.STOPPED_SELLING, **parameters) -> DataFrame:
    """An analyst's SQL on the stored daily volume; by default, SKUs that stopped selling in a country.

    The stored table's name is the parameter ``daily_volume``; ``as_of`` and ``idle_days`` have
    defaults, and further parameters are passed on.
    """
    name = f"{run_database(spark, 'reports')}.daily_sku_volume"
    store.write_table(run_daily_sku_volume(spark, tables_dir), name)
    return reports.sql_report(spark, sql, **{"daily_volume": name, "as_of": D.AS_OF, "idle_days": 60, **parameters})


def run_fbm_listing_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return sales.fbm_listing_sales(orders.asin_fbm_orders(t.shop_orders, t.order_details, t.accounts, D.START, D.END))


def run_stock_cover_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    value = inventory.four_stage_stock_value(t.stock_levels, t.warehouses, t.products)
    lines = overseas_lines(t, D.AS_OF - dt.timedelta(days=30), D.AS_OF, short_window=True)
    return sales.stock_cover_days(lines, value, D.AS_OF)


def run_route_week_lead_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    o = _t(spark, tables_dir).shop_orders
    shipments = o.select(F.col("ship_country").alias("site"), F.col("platform_code").alias("ship_mode"),
                         F.col("order_type").cast("string").alias("order_type"), "purchase_time",
                         F.col("ship_time").alias("dispatch_time"))
    return enrichment.route_week_lead_times(shipments)


def run_fbm_order_profit_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchant-fulfilled order lines attributed from the merchant ledger first, the marketplace ledger next."""
    t = _t(spark, tables_dir)
    lines = orders.asin_fbm_orders(t.shop_orders, t.order_details, t.accounts, D.START, D.END)
    rows = lines.select("order_id", "account_name_eu", "seller_sku", "asin", F.to_date("purchase_time").alias("day"),
                        F.col("quantity").cast("bigint").alias("quantity"))
    return enrichment.order_profit_attribution(rows, t.profit_ledger, ledger_order=("FBM", "FBA"))


def run_warehouse_stock_ageing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory.warehouse_stock_ageing(_t(spark, tables_dir).stock_snapshots, D.AS_OF, D.OWNER_ID)


def run_stock_compliance_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return compliance.stock_compliance_exposure(t.stock_levels, t.warehouses, t.products, t.registrations, t.sku_risks)


def run_infringing_listing_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return compliance.infringing_listing_sales(t.shop_orders, t.order_details, t.order_skus, t.sku_risks, D.AS_OF)


def run_purchase_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    lo = D.AS_OF - dt.timedelta(days=30)
    daily = sales.high_margin_daily_sales(feed_rows(t, paid=(lo, D.AS_OF)), lo, D.AS_OF)
    value = inventory.four_stage_stock_value(t.stock_levels, t.warehouses, t.products)
    return purchasing.purchase_plan(daily, value, t.products, D.AS_OF)
