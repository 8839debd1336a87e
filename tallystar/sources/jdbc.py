"""Parallel import of warehouse tables from a relational database.

A table is read in ``num_partitions`` key ranges, one query per task, with
Spark's JDBC source. The range bounds come from one pushed-down
``MIN``/``MAX`` query, so no rows pass through the driver; rows outside the
bounds still land in the first or last range, so nothing is lost if the table
grows between the two queries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallystar.schema import PRIMARY_KEYS


def key_bounds(spark: SparkSession, url: str, table: str, key: str,
               properties: dict[str, str]) -> tuple[int, int] | None:
    """Smallest and largest key of ``table`` (None for an empty table)."""
    query = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def read_jdbc(spark: SparkSession, url: str, table: str, key: str, num_partitions: int = 64,
              properties: dict[str, str] | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Read ``table`` in parallel ranges of integer column ``key``."""
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    bounds = key_bounds(spark, url, table, key, props)
    if bounds is None:
        return spark.read.jdbc(url, table, properties=props)
    lo, hi = bounds
    parts = max(1, min(num_partitions, hi - lo + 1))
    return spark.read.jdbc(url, table, column=key, lowerBound=lo, upperBound=hi + 1,
                           numPartitions=parts, properties=props)


def import_warehouse(spark: SparkSession, url: str, tables: dict[str, str],
                     num_partitions: int = 64,
                     properties: dict[str, str] | None = None) -> dict[str, DataFrame]:
    """Read each warehouse table (our name to the server's name) by its primary key."""
    return {name: read_jdbc(spark, url, source, PRIMARY_KEYS[name][0], num_partitions, properties)
            for name, source in tables.items()}
