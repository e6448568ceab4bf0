"""Landing sharded order tables (live, archive and yearly shards) into Parquet for a window."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlake.functions.dates import in_window
from sellerlake.sources.tables import SCHEMAS

CHILD_TABLES = ("order_details", "order_skus", "order_profit")


def shards_for_window(shards: list[str], start: dt.date, end: dt.date) -> list[str]:
    """Shards worth reading: yearly shards ('y2023') only when the window meets that year."""
    keep = []
    for s in shards:
        if s.startswith("y") and s[1:].isdigit():
            year = int(s[1:])
            if not (dt.date(year, 1, 1) < end and start < dt.date(year + 1, 1, 1)):
                continue
        keep.append(s)
    return keep


def land_orders(spark: SparkSession, order_source: DataFrame, children: dict[str, DataFrame], shards: list[str],
                start, end, out_root: str) -> DataFrame:
    """Land window orders from every shard, and the child rows of exactly those orders.

    ``order_source`` is the order table as the source exposes it, with a ``shard``
    column; each shard is read by its own pushed-down filter and cast to the declared
    schema.  Writes ``orders``, ``order_details``, ``order_skus`` and ``order_profit``
    under ``out_root`` by overwrite, so a restarted landing never duplicates rows.
    Returns the landed orders read back.
    """
    start_d = start if isinstance(start, dt.date) else dt.date.fromisoformat(start)
    end_d = end if isinstance(end, dt.date) else dt.date.fromisoformat(end)
    schema = SCHEMAS["shop_orders"]
    parts = []
    for shard in shards_for_window(shards, start_d, end_d):
        part = order_source.where(F.col("shard") == shard)
        parts.append(part.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]))
    if parts:
        orders = parts[0]
        for p in parts[1:]:
            orders = orders.unionByName(p)
    else:
        orders = spark.createDataFrame([], schema)
    landed = orders.where(F.col("order_id").isNotNull() & F.col("purchase_time").isNotNull()
                          & in_window("purchase_time", start_d, end_d))
    (landed.hint("rebalance", "shard").write.mode("overwrite")
     .option("partitionOverwriteMode", "static")  # a smaller landing leaves no shard of an earlier one
     .partitionBy("shard").parquet(f"{out_root}/orders"))
    stored = spark.read.schema(schema).parquet(f"{out_root}/orders")
    keys = stored.select("order_id").distinct()
    for name in CHILD_TABLES:
        child = children[name]
        child.join(keys, "order_id", "left_semi").write.mode("overwrite").parquet(f"{out_root}/{name}")
    return stored
