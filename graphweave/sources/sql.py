"""Rows of any SQL query, from registered tables or a JDBC database.

Graph definitions are written as SQL. ``sql_source`` runs such text with
``spark.sql`` over the catalogue registered as temporary views, so Catalyst
plans it like any DataFrame job. For a relational database, ``jdbc_source``
reads the query's rows in parallel partitions: the query is wrapped as a
``dbtable`` sub-select (Spark's ``query`` option cannot be partitioned) and
split on a numeric column into ``num_partitions`` range reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graphweave.sources.catalog import Catalog


def sql_source(spark: SparkSession, sql: str, catalog: Catalog | None = None) -> DataFrame:
    """Run ``sql`` over the catalogue tables, registered under their own names."""
    if catalog is not None:
        catalog.register_views()
    return spark.sql(sql)


def jdbc_source(
    spark: SparkSession,
    url: str,
    sql: str,
    partition_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: dict[str, str] | None = None,
    fetch_size: int = 10000,
) -> DataFrame:
    """Read the rows of ``sql`` from a database in ``num_partitions`` parallel reads.

    ``partition_column`` must be a numeric column of the query's result; the
    bounds only decide the split points, rows outside them are still read.
    """
    if num_partitions < 1:
        raise ValueError("num_partitions must be at least 1")
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", f"({sql}) src")
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(lower_bound))
        .option("upperBound", str(upper_bound))
        .option("numPartitions", str(num_partitions))
        .option("fetchsize", str(fetch_size))
    )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()
