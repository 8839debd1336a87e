"""Region assignment: fill missing or dangling regions reproducibly.

A customer or sale without a usable region gets one region row drawn
uniformly from the region dimension, with its key, city and group taken
together from that row. The draws are seeded hashes of the row's identity,
so they do not change with partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.operators.sampling import random_lookup


def random_region_lookup(customer: DataFrame, region: DataFrame, seed: int = 7) -> DataFrame:
    """Customers whose region is null or unknown, each with one drawn region."""
    known = region.select(F.col("region_key").alias("_rk"), F.lit(True).alias("_known"))
    lacking = (customer.select("customer_key", "region_key")
               .join(known, F.col("region_key") == F.col("_rk"), "left")
               .where(F.col("_known").isNull()).select("customer_key"))
    drawn = random_lookup(lacking, region.select("region_key", "city", "region_group"),
                          ["region_key"], seed, "customer_region", ["customer_key"])
    return drawn.select("customer_key", "region_key", "city", "region_group")


def resolve_sale_region(fact: DataFrame, customer: DataFrame, region: DataFrame,
                        seed: int = 11) -> DataFrame:
    """Sale rows with a null region, resolved to the customer's region when it
    exists in the region dimension, else to a region drawn per row."""
    missing = fact.where(F.col("region_key").isNull()).select(
        "fact_sales_key", "loaded_at", "customer_key")
    valid = (customer.select("customer_key", F.col("region_key").alias("_cust_region"))
             .join(region.select(F.col("region_key").alias("_cust_region")), "_cust_region"))
    with_customer = missing.join(valid, "customer_key", "left")
    has = with_customer.where(F.col("_cust_region").isNotNull()).select(
        "fact_sales_key", "loaded_at", F.col("_cust_region").alias("region_key"))
    lacking = with_customer.where(F.col("_cust_region").isNull()).select(
        "fact_sales_key", "loaded_at")
    drawn = random_lookup(lacking, region.select("region_key"), ["region_key"], seed,
                          "sale_region", ["fact_sales_key", "loaded_at"])
    return has.unionByName(drawn.select("fact_sales_key", "loaded_at", "region_key"))
