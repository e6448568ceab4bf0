"""Declared schemas of the input tables and a loader that applies them.

Reading with a declared schema (instead of inferring one) keeps every job's column
types fixed, lets Parquet prune columns and push filters, and fails fast when a
source drifts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I = T.StringType(), T.LongType(), T.IntegerType()
_TS, _DEC = T.TimestampNTZType(), T.DecimalType(18, 4)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": _schema(
        ("order_id", _S), ("platform_order_id", _S), ("platform_code", _S), ("platform_status", _S),
        ("account_id", _L), ("warehouse_id", _L), ("ship_country", _S), ("ship_country_name", _S), ("shard", _S),
        ("purchase_time", _TS), ("payment_time", _TS), ("ship_time", _TS), ("order_status", _I),
        ("order_type", _I), ("payment_status", _I), ("refund_status", _I), ("is_abnormal", _I),
        ("is_intercept", _I), ("is_ship_process", _I), ("total_price", _DEC)),
    "order_details": _schema(
        ("id", _L), ("order_id", _S), ("seller_sku", _S), ("item_id", _S), ("asin", _S), ("platform_code", _S),
        ("quantity", _I), ("total_price", _DEC)),
    "order_skus": _schema(
        ("order_detail_id", _L), ("order_id", _S), ("sku", _S), ("quantity", _I), ("sales_status", _I)),
    "order_profit": _schema(
        ("order_id", _S), ("total_price", _S), ("true_shipping_fee", _S), ("profit", _S), ("estimated_profit", _S),
        ("actual_profit", _S), ("estimated_rate", _S), ("actual_rate", _S)),
    "profit_ledger": _schema(
        ("order_id", _S), ("seller_sku", _S), ("channel", _S), ("net_profit", _DEC), ("sales", _DEC)),
    "warehouses": _schema(
        ("id", _L), ("name", _S), ("code", _S), ("type", _S), ("type_code", _I), ("country", _S),
        ("real_warehouse_id", _L), ("enabled", _I), ("registry", _S), ("create_time", _TS)),
    "accounts": _schema(("account_id", _L), ("account_name", _S)),
    "products": _schema(
        ("sku", _S), ("name", _S), ("supplier_code", _S), ("box_size", _S), ("last_price", _DEC),
        ("tax_rate", _DEC), ("ticketed_point", _DEC), ("box_weight", _DEC), ("box_volume", _DEC),
        ("length", _DEC), ("width", _DEC), ("height", _DEC), ("weight", _DEC), ("starting_qty", _S),
        ("inside_number", _S), ("is_drawback", _I), ("maintain_ticketed_point", _I), ("develop_source", _I),
        ("launch_month", _S)),
    "stock_levels": _schema(
        ("sku", _S), ("warehouse_id", _L), ("cargo_owner_id", _L), ("available_stock", _L),
        ("destination_warehouse", _S), ("purchase_in_transit", _L), ("hub_stock", _L),
        ("overseas_in_transit", _L), ("overseas_stock", _L), ("snapshot_time", _TS)),
    "stock_snapshots": _schema(
        ("sku", _S), ("warehouse_id", _L), ("cargo_owner_id", _L), ("snapshot_time", _TS), ("available_stock", _L)),
    "audit_requests": _schema(("request_no", _L), ("sku", _S), ("site", _S), ("note", _S)),
    "registrations": _schema(
        ("reg_id", _L), ("sku", _S), ("country_code", _S), ("company", _S), ("message", _S), ("remarks", _S),
        ("return_reason", _S), ("reg_status", _I), ("reg_time", _TS)),
    "sku_risks": _schema(
        ("sku", _S), ("record_type", _S), ("scope_code", _S), ("risk_grade", _S), ("reason", _S), ("is_del", _I)),
    "logistics_reviews": _schema(
        ("sku", _S), ("station_code", _S), ("destination_warehouse_code", _S), ("company_name", _S),
        ("audit_attr_status", _I), ("shipping_status", _I), ("is_risk", _I), ("publish_attr_id", _I),
        ("is_commodity_inspection", _I), ("is_fumigating", _I)),
}


def table_path(root: str, name: str) -> str:
    """Location of one input table under a folder of ``<name>.parquet`` datasets."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy access to the input tables under one folder: ``Tables(spark, root).shop_orders``.

    Each table is opened once per loader, so a plan that uses a table several times
    shares one relation (and one file listing).
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def get(self, name: str) -> DataFrame:
        return self.__getattr__(name)
