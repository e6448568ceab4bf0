"""Business rules of the jobs on small hand-made tables."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from sellerlake.operators.relational import first_per_key
from sellerlake.plans import dimensions, enrichment, orders
from sellerlake.sources.tables import SCHEMAS


def frame(spark, name, rows):
    """Rows given as dicts; missing columns are null."""
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def test_first_per_key_is_deterministic_and_skips_nulls(spark):
    df = spark.createDataFrame([("k", None, 5), ("k", 2.0, 9), ("k", 2.0, 1), ("j", None, 3)], "k string, r double, v int")
    low = {r.k: (r.r, r.v) for r in first_per_key(df, ["k"], [("r", "asc")]).collect()}
    assert low == {"k": (2.0, 1), "j": (None, 3)}
    high = {r.k: (r.r, r.v) for r in first_per_key(df, ["k"], [("r", "desc")]).collect()}
    assert high == {"k": (2.0, 9), "j": (None, 3)}


def test_warehouse_dim_inherits_from_parent(spark):
    wh = frame(spark, "warehouses", [
        {"id": 1, "name": "美国1号仓", "code": "W1", "type": "overseas", "country": "美国", "real_warehouse_id": 1,
         "enabled": 1, "registry": "main"},
        {"id": 2, "name": "child", "code": "W2", "type": "third", "country": "德国", "real_warehouse_id": 1,
         "enabled": 0, "registry": "main"},
        {"id": 3, "name": "orphan", "code": "W3", "type": "third", "country": "法国", "real_warehouse_id": 99,
         "enabled": 1, "registry": "main"},
        {"id": 4, "name": "nullparent", "code": "W4", "type": "third", "country": "法国", "real_warehouse_id": None,
         "enabled": 1, "registry": "main"},
        {"id": 1, "name": "partner", "code": "P1", "type": "overseas", "country": "英国", "registry": "second"}])
    got = {r.warehouse_id: r for r in dimensions.warehouse_dim(wh).collect()}
    assert set(got) == {1, 2, 3, 4}
    assert (got[2].country, got[2].enabled, got[2].real_warehouse_name, got[2].warehouse_label) == (
        "美国", 1, "美国1号仓", "美国仓")
    assert got[3].country is None and got[3].warehouse_label is None and got[4].real_warehouse_id is None
    own = {r.warehouse_id: r for r in dimensions.warehouse_dim(wh, inherit_from_parent=False).collect()}
    assert (own[2].country, own[2].enabled) == ("德国", 0)


def test_bundles_count_once_in_listing_sales(spark):
    # One detail of quantity 2 holding three SKU rows gives quantity 2.
    o = frame(spark, "shop_orders", [{
        "order_id": "O1", "platform_code": "AMAZON", "platform_status": "Shipped", "account_id": 1,
        "warehouse_id": 323, "purchase_time": dt.datetime(2024, 3, 1, 10), "order_status": 60, "order_type": 1,
        "payment_status": 1, "refund_status": 0, "is_abnormal": 0, "is_intercept": 0, "is_ship_process": 0,
        "total_price": Decimal("10")}])
    d = frame(spark, "order_details", [{"id": 11, "order_id": "O1", "seller_sku": "L1", "asin": "B1", "quantity": 2}])
    s = frame(spark, "order_skus", [{"order_detail_id": 11, "order_id": "O1", "sku": k, "quantity": 1}
                                    for k in ("S1", "S2", "S3")])
    a = frame(spark, "accounts", [{"account_id": 1, "account_name": "Shop德国站"}])
    rows = orders.seller_sku_sales(o, d, s, a, "2024-01-01", "2025-01-01").collect()
    assert [(r.account_name_eu, r.quantity) for r in rows] == [("shop德国", 2)]


def test_attribution_and_classification(spark):
    sales_rows = spark.createDataFrame(
        [("O1", "acc", "L1", "B1", dt.date(2024, 3, 1), 1), ("O2", "acc", "L2", "B2", dt.date(2024, 7, 16), 1),
         ("O3", "acc", "L3", "B3", dt.date(2024, 3, 2), 1), ("O4", "acc", "L4", "B4", dt.date(2024, 3, 2), 1)],
        "order_id string, account_name_eu string, seller_sku string, asin string, day date, quantity bigint")
    ledger = frame(spark, "profit_ledger", [
        {"order_id": "O1", "seller_sku": "L1", "channel": "FBA", "net_profit": Decimal("0"), "sales": Decimal("5")},
        {"order_id": "O2", "seller_sku": "L2", "channel": "FBA", "net_profit": Decimal("1"), "sales": Decimal("0")},
        {"order_id": "O2", "seller_sku": "L2", "channel": "FBM", "net_profit": Decimal("1"), "sales": Decimal("4")},
        {"order_id": "O4", "seller_sku": "L4", "channel": "FBM", "net_profit": Decimal("-1"), "sales": Decimal("4")},
        {"order_id": "O4", "seller_sku": "L4", "channel": "FBM", "net_profit": Decimal("3"), "sales": Decimal("4")}])
    attributed = enrichment.order_profit_attribution(sales_rows, ledger)
    got = {r.order_id: (r.ledger, r.net_rate) for r in attributed.collect()}
    assert got == {"O1": ("FBA", 0.0), "O2": ("FBM", 0.25), "O3": ("neither", None), "O4": ("FBM", -0.25)}
    classes = {r.order_id: r.order_class for r in
               enrichment.order_classification(attributed, [dt.date(2024, 7, 16)]).collect()}
    assert classes == {"O1": "FBA负利润订单", "O2": "活动日订单", "O3": "unattributed", "O4": "FBM负利润订单"}
    legacy = enrichment.order_profit_attribution(sales_rows, ledger, unmatched_rate=99)
    legacy_cls = {r.order_id: r.order_class for r in enrichment.order_classification(legacy, [], 99).collect()}
    assert legacy_cls["O3"] == "FBM正利润订单"


def test_suggested_lead_time_defaults(spark):
    matrix = spark.createDataFrame([("USAMAZON1", 12, None)], "route_key string, `2024-10` int, `2024-11` int")
    ships = spark.createDataFrame(
        [("US", "AMAZON", "1", dt.datetime(2024, 3, 5)), ("US", "AMAZON", "1", dt.datetime(2024, 3, 12)),
         ("XX", "AMAZON", "1", dt.datetime(2024, 3, 5)), ("US", "AMAZON", "1", dt.datetime(2024, 6, 5)),
         ("US", "AMAZON", "1", None)],
        "site string, ship_mode string, order_type string, dispatch_time timestamp_ntz")
    got = [(r.lead_time, r.matched) for r in enrichment.suggested_lead_time(ships, matrix).collect()]
    assert got == [(12, True), (None, True), (90, False), (90, False), (90, False)]


def test_clearance_days_sum_per_account_then_max_per_name(spark):
    accounts = frame(spark, "accounts", [{"account_id": 1, "account_name": "Shop德国站"},
                                         {"account_id": 2, "account_name": "SHOP德国站 "}])
    listings = spark.createDataFrame([(1, "L1"), (2, "L1"), (3, "L9")], "account_id long, seller_sku string")
    periods = spark.createDataFrame(
        [(1, "L1", dt.date(2024, 5, 20), dt.date(2024, 6, 11)), (1, "L1", dt.date(2024, 6, 25), None),
         (2, "L1", dt.date(2024, 6, 1), dt.date(2024, 6, 13)), (1, "L1", dt.date(2024, 8, 1), None)],
        "account_id long, seller_sku string, start_date date, end_date date")
    got = {(r.account_name_eu, r.seller_sku): (r.clearance_status, r.clearance_days, r.day_band) for r in
           enrichment.clearance_days(listings, periods, accounts, "2024-06-01", "2024-07-01").collect()}
    assert got == {("shop德国", "L1"): ("in clearance", 16, "F 15--20"),
                   (None, "L9"): ("not in clearance", 0, "A 0")}


def test_copies_of_order_rows_multiply_without_being_written_out(spark, data_dir):
    from sellerlake import jobs
    from sellerlake.sources.tables import Tables
    t = Tables(spark, f"{data_dir}/sf0.001")
    line = jobs.tt_lines(t).where("sku_quantity > 0").select("order_id").first()
    few = lambda df: df.where(F.col("order_id") == line.order_id)
    order, details = few(t.shop_orders).limit(1), few(t.order_details)
    skus = t.order_skus.join(details.select(F.col("id").alias("order_detail_id")), "order_detail_id", "left_semi")
    args = (jobs.dimensions.warehouse_dim(t.warehouses), t.warehouses, "2000-01-01", "2100-01-01")
    total = lambda p, k: (orders.shared_feed_rows(order, details, k, p, *args).where("feed = 'tt'")
                          .agg(F.sum("quantity"), F.count("*")).first())
    many = spark.range(60_000).select(F.col("id").alias("copy"))
    once = total(few(t.order_profit), skus.select(t.order_skus.columns))
    often = total(few(t.order_profit).crossJoin(many).drop("copy"),
                  skus.select(t.order_skus.columns).crossJoin(many).drop("copy"))
    assert tuple(often) == (once[0] * 60_000 ** 2, once[1])


def test_lead_time_matrix_has_a_column_for_weeks_of_unrouted_shipments(spark):
    day = dt.datetime
    rows = [("DE", "sea", "1", day(2024, 1, 2), day(2024, 1, 9)), (None, None, None, day(2024, 3, 5), None)]
    wide = enrichment.lead_time_matrix(spark.createDataFrame(
        rows, "site string, ship_mode string, order_type string, purchase_time timestamp_ntz, dispatch_time timestamp_ntz"))
    assert len(wide.columns) == 3
    assert [sorted(r[1:], key=str) for r in wide.collect()] == [[7, None]]
