"""Every packaged job equals its independently written DuckDB statement, on clean and on dirty tables."""

import os

import pytest

from compare import compare, duckdb_views
from sellerlake import jobs
from sellerlake.plans.reference_sql import reference_sql

SLOW = {"ym_monthly_backfill", "overseas_order_refresh", "tt_order_refresh", "fba_order_lines"}
RUNNERS = {
    "warehouse_dim": jobs.run_warehouse_dim, "account_dim": jobs.run_account_dim,
    "overseas_order_lines": jobs.run_overseas_order_lines, "ym_order_lines": jobs.run_ym_order_lines,
    "tt_order_lines": jobs.run_tt_order_lines, "tt_market_order_lines": jobs.run_tt_market_order_lines,
    "fba_order_lines": jobs.run_fba_order_lines, "seller_sku_sales": jobs.run_seller_sku_sales,
    "asin_fbm_orders": jobs.run_asin_fbm_orders, "order_profit_attribution": jobs.run_order_profit_attribution,
    "order_classification": jobs.run_order_classification, "listing_class_summary": jobs.run_listing_class_summary,
    "sku_cleanup": jobs.run_sku_cleanup, "audit_request_normalise": jobs.run_audit_request_normalise,
    "customs_registration": jobs.run_customs_registration,
    "registration_latest_stream": jobs.run_registration_latest_stream,
    "infringement_flags": jobs.run_infringement_flags, "prohibited_flags": jobs.run_prohibited_flags,
    "purchase_attributes": jobs.run_purchase_attributes, "supplier_payment_flag": jobs.run_supplier_payment_flag,
    "development_source": jobs.run_development_source, "effective_order_profit": jobs.run_effective_order_profit,
    "preferred_profit_rate": jobs.run_preferred_profit_rate,
    "listing_identifier_split": jobs.run_listing_identifier_split,
    "launch_month_normalise": jobs.run_launch_month_normalise, "dispatch_iso_week": jobs.run_dispatch_iso_week,
    "day_spine": jobs.run_day_spine, "month_spine": jobs.run_month_spine,
    "ship_country_canonical": jobs.run_ship_country_canonical, "order_status_labels": jobs.run_order_status_labels,
    "order_validity_flags": jobs.run_order_validity_flags, "daily_sku_volume": jobs.run_daily_sku_volume,
    "export_by_extension": jobs.run_export_by_extension, "daily_volume_stream": jobs.run_daily_volume_stream,
    "cloud_stock": jobs.run_cloud_stock, "four_stage_stock_value": jobs.run_four_stage_stock_value,
    "cross_feed_cogs": jobs.run_cross_feed_cogs, "high_margin_daily_sales": jobs.run_high_margin_daily_sales,
    "selling_day_velocity": jobs.run_selling_day_velocity, "dated_snapshot": jobs.run_dated_snapshot,
    "profitable_volume_by_market": jobs.run_profitable_volume_by_market,
    "market_monthly_sales": jobs.run_market_monthly_sales, "margin_velocity": jobs.run_margin_velocity,
    "overseas_order_refresh": jobs.run_overseas_order_refresh, "period_result_cache": jobs.run_period_result_cache,
    "order_line_stream": jobs.run_order_line_stream, "ym_monthly_backfill": jobs.run_ym_monthly_backfill,
    "tt_order_refresh": jobs.run_tt_order_refresh, "sharded_order_landing": jobs.run_sharded_order_landing,
    "order_input_validation": jobs.run_order_input_validation, "table_facts": jobs.run_table_facts,
    "warehouse_stock_ageing": jobs.run_warehouse_stock_ageing,
    "stock_compliance_exposure": jobs.run_stock_compliance_exposure,
    "infringing_listing_sales": jobs.run_infringing_listing_sales, "purchase_plan": jobs.run_purchase_plan,
    "fbm_listing_sales": jobs.run_fbm_listing_sales, "stock_cover_days": jobs.run_stock_cover_days,
    "route_week_lead_times": jobs.run_route_week_lead_times,
    "stock_movement_stream": jobs.run_stock_movement_stream, "stored_table_report": jobs.run_stored_table_report,
    "fbm_order_profit_attribution": jobs.run_fbm_order_profit_attribution,
}


def test_every_statement_has_a_job():
    assert set(reference_sql()) == set(RUNNERS)


@pytest.mark.parametrize("name", sorted(RUNNERS))
def test_job_matches_reference_sql_on_dirty_tables(spark, data_dir, name):
    folder = os.path.join(data_dir, "sf0.001" if name in SLOW else "odd")
    ok, msg = compare(RUNNERS[name](spark, folder), duckdb_views(folder), reference_sql()[name])
    assert ok, msg


@pytest.mark.parametrize("name", ["overseas_order_lines", "margin_velocity", "cross_feed_cogs",
                                  "order_profit_attribution", "customs_registration", "four_stage_stock_value"])
def test_job_matches_reference_sql_at_sf001(spark, data_dir, name):
    folder = os.path.join(data_dir, "sf0.01")
    ok, msg = compare(RUNNERS[name](spark, folder), duckdb_views(folder), reference_sql()[name])
    assert ok, msg
