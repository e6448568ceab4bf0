"""Physical plans stay in Spark's own operators: no Python UDFs, no cartesian products, pruned and pushed scans."""

import re

import pytest

from sellerlake import jobs
from sellerlake.sources.tables import Tables

PLANNED = ["run_overseas_order_lines", "run_ym_order_lines", "run_tt_order_lines", "run_tt_market_order_lines",
           "run_seller_sku_sales", "run_order_profit_attribution", "run_customs_registration",
           "run_infringement_flags", "run_four_stage_stock_value", "run_cross_feed_cogs",
           "run_selling_day_velocity", "run_daily_sku_volume", "run_order_validity_flags"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("runner", PLANNED)
def test_no_python_or_cartesian_operators(spark, data_dir, runner):
    plan = plan_text(getattr(jobs, runner)(spark, f"{data_dir}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_order_window_and_columns_reach_the_scan(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.001")
    plan = plan_text(jobs.overseas_lines(t, "2024-01-01", "2024-02-01"))
    order_scan = [line for line in plan.split("\n") if "shop_orders" in line and "FileScan" in line][0]
    assert "GreaterThanOrEqual(payment_time" in order_scan and "LessThan(payment_time" in order_scan
    read_schema = order_scan.split("ReadSchema: ")[1]
    assert "ship_country_name" not in read_schema and "platform_order_id" not in read_schema


def test_store_reads_prune_partitions(spark, data_dir):
    import datetime as dt
    from pyspark.sql import functions as F
    from sellerlake.plans import maintenance
    from sellerlake.session import run_database
    t = Tables(spark, f"{data_dir}/sf0.001")
    name = f"{run_database(spark, 'prune')}.daily"
    maintenance.refresh_overseas_days(spark, name, jobs.overseas_lines(t), "2024-01-01", "2024-03-01")
    df = spark.table(name).where((F.col("pay_date") >= F.lit(dt.date(2024, 2, 1))))
    assert re.search(r"PartitionFilters: \[.*\(pay_date#\d+ >= 2024-02-01\)", plan_text(df))
    every, read = (set(re.findall(r"pay_date=([\d-]+)", " ".join(x.inputFiles()))) for x in (spark.table(name), df))
    assert read == {day for day in every if day >= "2024-02-01"} and read < every


def test_short_windows_pick_child_rows_before_any_shuffle(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.01")
    whole, short = (jobs.overseas_lines(t, "2024-03-01", "2024-03-08", short_window=x) for x in (False, True))
    assert whole.exceptAll(short).isEmpty() and short.exceptAll(whole).isEmpty()
    # Under each scan of a child table the filter comes first, then the grouping of copies and the exchange.
    tree = plan_text(short).split("\n")
    for table in ("order_skus", "order_profit"):
        at = max(i for i, line in enumerate(tree) if table in line and "FileScan" in line)
        above = [line for line in tree[:at][::-1] if re.search("Aggregate|Exchange hashpartitioning|BroadcastHashJoin", line)]
        assert "BroadcastHashJoin" in above[0] and "LeftSemi" in above[0]
    skus = t.order_skus
    picked = jobs.orders.child_rows_of(t.shop_orders.where("payment_time < '2023-01-10'").select("order_id"), t.order_details, skus)[1]
    assert 0 < picked.count() < 0.1 * skus.count()


def test_filter_by_keys_keeps_all_rows_of_the_keys(spark):
    from sellerlake.operators.relational import rows_of_keys
    rows = spark.range(5000).selectExpr("cast(if(id = 7, null, id) as string) as k", "id")
    keys = spark.range(0, 5000, 5).selectExpr("cast(id as string) as k")
    for bits in (24, 8):  # with few bits more rows stay, and none gets lost
        kept = {r.id for r in rows_of_keys(rows, "k", keys, bits).collect()}
        assert set(range(0, 5000, 5)) <= kept and (bits == 8 or len(kept) < 1100)
    assert rows_of_keys(rows, "k", keys.limit(0)).count() == 0
