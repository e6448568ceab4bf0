"""Relational-database sources read over JDBC.

A query result becomes a DataFrame.  A numeric ``partition_column`` with bounds
splits the read into ``num_partitions`` parallel range queries; ``fetchsize`` sets
rows per round trip.  Connection settings are supplied by the caller: nothing here
stores hosts or credentials.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str | None = None, query: str | None = None,
              partition_column: str | None = None, lower_bound: int | None = None, upper_bound: int | None = None,
              num_partitions: int | None = None, fetchsize: int = 10000,
              options: Mapping[str, str] | None = None) -> DataFrame:
    """Read a table or a query over JDBC; exactly one of ``table`` and ``query`` is required."""
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table and query")
    reader = spark.read.format("jdbc").option("url", url).option("fetchsize", str(fetchsize))
    if table is not None:
        reader = reader.option("dbtable", table)
    else:
        if partition_column is not None:
            reader = reader.option("dbtable", f"({query}) q")
        else:
            reader = reader.option("query", query)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partition column needs bounds and a partition count")
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound)).option("numPartitions", str(num_partitions)))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def read_named_source(spark: SparkSession, sources: Mapping[str, Mapping[str, str]], name: str,
                      query: str) -> DataFrame:
    """Run ``query`` on the source registered under ``name``; an unknown name raises."""
    if name not in sources:
        raise KeyError(f"unknown source {name!r}")
    conf = dict(sources[name])
    url = conf.pop("url")
    return read_jdbc(spark, url, query=query, options=conf)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
               options: Mapping[str, str] | None = None) -> None:
    """Write a DataFrame to a JDBC table."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).mode(mode)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()
