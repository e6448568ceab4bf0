"""The order feeds on hand-made orders: one that every feed takes, and for each rule one that breaks it."""

import datetime as dt
import tempfile
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sellerlake.plans import dimensions, orders
from test_plans_edge import frame

START, END = "2024-03-01", "2024-04-01"
NOON = dt.datetime(2024, 3, 10, 12)
LATER = dt.datetime(2024, 4, 1)

#: Order id -> (what sets it apart from a good order, the feeds that take it).
CASES = {
    "good": ({}, "overseas market ym tt"),
    "dispatched": ({"order_status": 80}, ""),
    "pending": ({"order_status": 40}, "overseas tt"),
    "refunded": ({"refund_status": 3}, "tt"),
    "other type": ({"order_type": 9}, "overseas tt"),
    "unpaid": ({"payment_status": 0}, "overseas"),
    "abnormal": ({"is_abnormal": 1}, "overseas tt"),
    "stopped": ({"is_intercept": 1}, "overseas tt"),
    "cancelled": ({"platform_status": "Canceled"}, "overseas tt"),
    "cancelled in capitals": ({"platform_status": "CANCELED"}, "overseas ym tt"),
    "sent again-RE": ({}, "overseas tt"),
    "free": ({"total_price": Decimal(0)}, "overseas tt"),
    "no account": ({"account_id": 0}, "overseas ym tt"),
    "from home": ({"warehouse_id": 2}, ""),
    "from a closed warehouse": ({"warehouse_id": 3}, "overseas market tt"),
    "from China": ({"warehouse_id": 4}, "overseas market tt"),
    "from a partner": ({"warehouse_id": 100009}, "tt"),
    "to nowhere": ({"ship_country_name": "Atlantis"}, "overseas ym tt"),
    "no payment time": ({"payment_time": None}, "market tt"),
    "paid later": ({"payment_time": LATER}, "market ym tt"),
    "bought later": ({"purchase_time": LATER}, "overseas tt"),
    "shipped later": ({"ship_time": LATER}, "overseas market ym"),
    "null status": ({"order_status": None}, ""),
}

GOOD = {"platform_code": "EBAY", "platform_status": "Shipped", "account_id": 5, "warehouse_id": 1, "ship_country": "US",
        "ship_country_name": "United States", "purchase_time": NOON, "payment_time": NOON, "ship_time": NOON, "order_status": 60,
        "order_type": 1, "payment_status": 1, "refund_status": 0, "is_abnormal": 0, "is_intercept": 0, "is_ship_process": 0,
        "total_price": Decimal(10)}


@pytest.fixture(scope="module")
def tables(spark):
    ids = list(CASES)
    house = lambda i, **more: {"id": i, "name": f"W{i}", "code": f"C{i}", "type": "overseas", "type_code": 3, "country": "美国",
                               "real_warehouse_id": i, "enabled": 1, "registry": "main", "create_time": NOON, **more}
    return {
        "orders": frame(spark, "shop_orders", [{"order_id": i, **GOOD, **CASES[i][0]} for i in ids]),
        "details": frame(spark, "order_details", [
            {"id": n, "order_id": i, "seller_sku": "L", "asin": "B0", "quantity": 3, "total_price": Decimal(7)} for n, i in enumerate(ids)]),
        "skus": frame(spark, "order_skus", [{"order_detail_id": n, "order_id": i, "sku": "S", "quantity": 2} for n, i in enumerate(ids)]),
        "profit": frame(spark, "order_profit", [
            {"order_id": i, "total_price": "10", "true_shipping_fee": "1", "profit": "9", "actual_profit": "4", "actual_rate": "0",
             "estimated_rate": "0.3"} for i in ids]),
        "warehouses": frame(spark, "warehouses", [
            house(1), house(2, type="domestic", type_code=1), house(3, type="third", type_code=2, enabled=0), house(4, country="中国"),
            house(9, registry="second", type="third", type_code=8)]),
    }


@pytest.mark.parametrize("feed", ["overseas", "market", "ym", "tt"])
def test_each_rule_keeps_its_orders_out(tables, feed):
    wdim = dimensions.warehouse_dim(tables["warehouses"])
    build = {"overseas": orders.overseas_order_lines, "market": orders.tt_market_order_lines, "ym": orders.ym_order_lines,
             "tt": orders.tt_order_lines}[feed]
    children = (tables["orders"], tables["details"], tables["skus"], tables["profit"])
    rows = build(*children, tables["warehouses"] if feed == "tt" else wdim, START, END).collect()
    assert sorted(r.order_id for r in rows) == sorted(i for i, (_, feeds) in CASES.items() if feed in feeds.split())
    good = next(r for r in rows if r.order_id == "good")
    day = dt.date(2024, 3, 10)
    if feed == "overseas":
        assert (good.pay_date, good.warehouse_label, good.order_total, good.order_profit, good.profit_rate, good.sku_quantity) == (
            day, "美国仓", 10, 4, 0.4, 2)
    elif feed == "market":
        assert (good.market, good.sku, good.quantity, good.profit_rate) == ("us", "S", 2, 0.3)
    elif feed == "ym":
        assert (good.pay_date, good.warehouse, good.real_warehouse_name, good.profit, good.profit_rate) == (day, "美国仓", "W1", 9, 0.3)
    else:
        assert (good.pay_date, good.line_price, good.sku_quantity, good.profit_rate) == (day, 7, 2, 0.3)


def test_merchant_fulfilled_orders_are_those_the_marketplace_did_not_ship(spark, tables):
    amazon = lambda i, **more: {"order_id": i, **GOOD, "platform_code": "AMAZON", "warehouse_id": 323, **more}
    bought = frame(spark, "shop_orders", [
        amazon("marketplace"), amazon("own parcel", is_ship_process=1), amazon("own stock", warehouse_id=1),
        amazon("other shop", warehouse_id=1, platform_code="EBAY"), amazon("no warehouse", warehouse_id=None),
        amazon("again-RE", warehouse_id=1), amazon("unpaid", warehouse_id=1, payment_status=0)])
    details = frame(spark, "order_details", [
        {"id": n, "order_id": r.order_id, "seller_sku": "L", "asin": asin, "quantity": 1} for n, r in enumerate(bought.collect())
        for asin in ("B0", "B1")])
    accounts = frame(spark, "accounts", [{"account_id": 5, "account_name": "Shop德国站"}])
    wanted = spark.createDataFrame([("B0",), ("B0",)], "asin string")
    found = orders.asin_fbm_orders(bought, details, accounts, START, END, wanted).collect()
    assert sorted(r.order_id for r in found) == ["own parcel", "own stock", "unpaid"] and {r.asin for r in found} == {"B0"}
    skus = details.select(F.col("id").alias("order_detail_id"), "order_id", F.lit("S").alias("sku"), "quantity", F.lit(0).alias("sales_status"))
    shipped = orders.fba_order_lines(bought, details.where("asin = 'B0'"), skus.distinct(), START, END)
    assert [r.order_id for r in shipped.collect()] == ["marketplace"]
