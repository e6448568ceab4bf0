"""Stock ageing, purchase plans, compliance findings and store repair on small hand-made tables."""

import datetime as dt
from decimal import Decimal

from sellerlake.plans import  purchasing
from test_plans_edge import frame


def test_purchase_plan_orders_whole_cartons(spark):
    day = dt.date(2024, 12, 20)
    daily = spark.createDataFrame(
        [("A", day, "US", 14), ("A", day, "GB", 1), ("B", day, "US", 1), ("C", day, "US", 7), (None, day, "US", 9)],
        "sku string, pay_date date, market string, units bigint")
    # Over 90 days A needs 180 in the US and 12.9 in Britain, where a surplus doesn't serve the US.
    stock = spark.createDataFrame([("A", "美国", 50), ("A", "美国", 13), ("A", "英国", 900), ("C", "美国", 90)],
                                  "sku string, market string, total_units bigint")
    products = frame(spark, "products", [
        {"sku": "A", "supplier_code": "S1", "last_price": Decimal("2.5"), "starting_qty": " 100 ", "inside_number": "49.5"}])
    got = purchasing.purchase_plan(daily, stock, products, dt.date(2025, 1, 1)).collect()
    assert sorted(map(tuple, got)) == [("A", "S1", 117, 100, 50, 150, 375.0), ("B", None, 13, 1, 1, 13, 520.0)]
