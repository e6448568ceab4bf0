"""Stores, files, JDBC and streams: round trips, idempotent refreshes and restarts."""

import datetime as dt
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from sellerlake.plans import maintenance
from sellerlake.sources import jdbc


def fresh_db(spark):
    name = f"t_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name}")
    return name


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def day_rows(spark, data):
    return spark.createDataFrame(data, "pay_date date, order_id string, t timestamp_ntz")


def test_month_backfill_keeps_rows_across_month_boundaries(spark):
    # Orders bought 01-31 and 02-01, both paid 02-01, loaded month by month: both survive.
    db = fresh_db(spark)
    name = f"{db}.ym"
    bought = {"jan": dt.datetime(2024, 1, 31, 12), "feb": dt.datetime(2024, 2, 1, 9)}
    all_rows = day_rows(spark, [(dt.date(2024, 2, 1), k, v) for k, v in bought.items()])

    def feed(s, e):
        return all_rows.where((F.col("t") >= F.lit(s).cast("timestamp_ntz")) & (F.col("t") < F.lit(e).cast(
            "timestamp_ntz")))

    maintenance.backfill_by_month(spark, name, feed, dt.date(2024, 1, 1), dt.date(2024, 2, 1), "t")
    assert rows(spark.table(name), "order_id") == [("feb",), ("jan",)]
    maintenance.backfill_by_month(spark, name, feed, dt.date(2024, 2, 1), dt.date(2024, 2, 1), "t")
    assert rows(spark.table(name), "order_id") == [("feb",), ("jan",)]


def month_feed(spark, data, calls=None, stop_at=None):
    """A feed over rows (pay date, order, purchase time) that notes its calls and fails at one month."""
    def feed(s, e):
        if calls is not None:
            calls.append(s.month)
        if s.month == stop_at:
            raise RuntimeError("stopped")
        frame = day_rows(spark, data)
        return frame.where((F.col("t") >= F.lit(s).cast("timestamp_ntz")) & (F.col("t") < F.lit(e).cast("timestamp_ntz")))
    return feed


def test_month_backfill_resumes_after_a_stop_and_loads_finished_months_again(spark):
    name, d = f"{fresh_db(spark)}.ym", dt.date
    data = [(d(2024, m, 9), f"o{m}", dt.datetime(2024, m, 8)) for m in (1, 2, 3)]
    calls = []
    with pytest.raises(RuntimeError):
        maintenance.backfill_by_month(spark, name, month_feed(spark, data, calls, stop_at=2), d(2024, 1, 1), d(2024, 3, 1), "t")
    assert rows(spark.table(name), "order_id") == [("o1",)]
    maintenance.backfill_by_month(spark, name, month_feed(spark, data, calls), d(2024, 1, 1), d(2024, 3, 1), "t")
    assert rows(spark.table(name), "order_id") == [("o1",), ("o2",), ("o3",)] and calls == [1, 2, 2, 3]
    changed = [(day, order + "'", t) for day, order, t in data]
    maintenance.backfill_by_month(spark, name, month_feed(spark, changed, calls), d(2024, 1, 1), d(2024, 3, 1), "t")
    assert rows(spark.table(name), "order_id") == [("o1'",), ("o2'",), ("o3'",)]


def test_jdbc_round_trip_on_embedded_derby(spark):
    url = f"jdbc:derby:memory:db{uuid.uuid4().hex[:8]};create=true"
    df = spark.createDataFrame([(i, f"s{i}") for i in range(20)], "id int, name string")
    jdbc.write_jdbc(df, url, "T1", mode="overwrite")
    back = jdbc.read_jdbc(spark, url, table="T1", partition_column="id", lower_bound=0, upper_bound=20,
                          num_partitions=4)
    assert back.rdd.getNumPartitions() == 4
    assert sorted((r["id"], r["name"]) for r in back.collect()) == [(i, f"s{i}") for i in range(20)]
    q = jdbc.read_jdbc(spark, url, query='SELECT "id" FROM T1 WHERE "id" < 3')
    assert sorted(r[0] for r in q.collect()) == [0, 1, 2]
    with pytest.raises(KeyError):
        jdbc.read_named_source(spark, {}, "unknown", "SELECT 1")


def test_cached_period_result_keys_on_both_bounds(spark):
    db = fresh_db(spark)
    calls = []

    def compute(s, e):
        calls.append((s, e))
        return spark.createDataFrame([(str(s), str(e))], "s string, e string")

    a = maintenance.cached_period_result(spark, f"{db}.c", "2024-01-01", "2024-02-01", compute)
    b = maintenance.cached_period_result(spark, f"{db}.c", "2024-01-01", "2024-02-01", compute)
    c = maintenance.cached_period_result(spark, f"{db}.c", "2024-01-01", "2024-03-01", compute)
    assert len(calls) == 2 and a.collect() == b.collect() and c.collect()[0].e == "2024-03-01"


def test_snapshot_replaces_only_its_date(spark):
    db = fresh_db(spark)
    name = f"{db}.snap"
    r1 = spark.createDataFrame([("S1", 1.0)], "sku string, v double")
    maintenance.store_snapshot(spark, name, r1, dt.date(2024, 1, 1))
    maintenance.store_snapshot(spark, name, r1.withColumn("v", F.lit(2.0)), dt.date(2024, 1, 2))
    maintenance.store_snapshot(spark, name, r1.withColumn("v", F.lit(3.0)), dt.date(2024, 1, 2))
    assert rows(spark.table(name), "snapshot_date", "v") == [(dt.date(2024, 1, 1), 1.0), (dt.date(2024, 1, 2), 3.0)]


def test_landing_skips_year_shards_outside_the_window():
    from sellerlake.sources.shards import shards_for_window
    assert shards_for_window(["live", "archive", "y2023"], dt.date(2024, 1, 1), dt.date(2024, 6, 1)) == [
        "live", "archive"]
    assert shards_for_window(["y2023"], dt.date(2023, 12, 1), dt.date(2024, 1, 2)) == ["y2023"]


def test_landing_takes_every_shard_and_keeps_none_of_an_earlier_one(spark, data_dir):
    from sellerlake.sources.shards import land_orders
    from sellerlake.sources.tables import Tables
    t = Tables(spark, f"{data_dir}/odd")
    orders = t.shop_orders.withColumn("shard", F.regexp_replace("shard", "live", "y2024"))
    children = {"order_details": t.order_details, "order_skus": t.order_skus, "order_profit": t.order_profit}
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    shards = ["archive", "y2023", "y2024"]
    for start, end in (("2023-01-01", "2026-01-01"), ("2023-02-01", "2023-02-10")):
        due = orders.where(f"purchase_time >= '{start}' and purchase_time < '{end}' and shard in ('archive', 'y2023', 'y2024')")
        if start > "2023-01-01":
            due = due.where("shard <> 'y2024'")  # that year's shard can't hold the window
        assert land_orders(spark, orders, children, shards, start, end, folder).count() == due.count()


def test_a_named_store_is_used_again(spark, data_dir):
    from sellerlake import jobs
    from sellerlake.session import run_database
    database = run_database(spark, "kept_results")
    first, second = (jobs.run_period_result_cache(spark, f"{data_dir}/sf0.001", database) for _ in range(2))
    assert first.inputFiles() and sorted(first.inputFiles()) == sorted(second.inputFiles())
