"""Approximate analytics: distinct buyers, amount quantiles, heavy customers, samples.

* Distinct counts use mergeable HLL sketches (``hll_sketch_agg``): one
  sketch per (product, ...) key is built with partial aggregation, and
  sketches are unioned per category, so a customer seen in many tasks is
  never shuffled row by row. ``lg_k = 14`` gives a relative standard error
  near 0.8%.
* Quantiles use ``percentile_approx`` whose buffers merge map-side; an
  accuracy of 10,000 bounds the rank error by 1/10,000 of the count.
* Heavy customers use Spark's frequent-items sketch (:mod:`tallystar.operators.sketches`).
* The sampled revenue keeps each stored row independently with a seeded
  draw over its file's place in the table and its row index, so identical copies are
  sampled independently, and neither the split layout nor moving the table matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.draws import draw_unit
from tallystar.operators.calendar import Calendar
from tallystar.operators.sketches import heavy_hitters
from tallystar.plans.reports import on_calendar, with_amount

HLL_LG_K = 14


def approx_distinct_customers_by_category(fact: DataFrame, product: DataFrame,
                                          lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct non-null buying customers per category."""
    per_product = (fact.where(F.col("customer_key").isNotNull())
                   .groupBy("product_key")
                   .agg(F.hll_sketch_agg("customer_key", lg_k).alias("_sketch")))
    return (per_product.join(product.select("product_key", "category"), "product_key")
            .groupBy("category")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("_sketch")).cast("double")
                 .alias("distinct_customers")))


def approx_distinct_buyers_daily(spark: SparkSession, fact: DataFrame, calendar: Calendar,
                                 lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct customers per calendar day with a sale."""
    lines = on_calendar(spark, fact.select("date_key", "customer_key"), calendar)
    return (lines.groupBy("full_date")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_key", lg_k)).cast("double")
                 .alias("distinct_customers")))


def approx_sales_amount_quantiles(fact: DataFrame, product: DataFrame,
                                  accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile amount per category, with the exact count."""
    lines = with_amount(fact.select("product_key", "quantity", "unit_price", "discount"))
    joined = (lines.where(F.col("sales_amount").isNotNull())
              .join(product.select("product_key", "category"), "product_key"))
    q = F.percentile_approx("sales_amount", [0.5, 0.9, 0.99], accuracy)
    return (joined.groupBy("category").agg(q.alias("_q"), F.count(F.lit(1)).alias("sale_rows"))
            .select("category", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"), "sale_rows"))


def approx_heavy_customers(fact: DataFrame, share: float = 0.01,
                           slack: float = 0.001) -> DataFrame:
    """Customers with at least ``share`` of all rows, in one bounded-memory pass."""
    return heavy_hitters(fact, "customer_key", share, slack)


def revenue_by_category_sampled(fact: DataFrame, product: DataFrame, rate: float = 0.01,
                                seed: int = 5) -> DataFrame:
    """Category revenue estimated from a seeded Bernoulli sample of stored rows.

    ``fact`` must carry ``_row_file`` and ``_row_pos``
    (:func:`tallystar.sources.tables.with_row_position`).
    """
    file = F.substring_index("_row_file", "/fact_sales.parquet", -1)
    kept = fact.where(draw_unit(seed, "sample_row", file, "_row_pos") < F.lit(float(rate)))
    per_product = (with_amount(kept).groupBy("product_key")
                   .agg(F.sum("sales_amount").alias("revenue")))
    return (per_product.join(product.select("product_key", "category"), "product_key")
            .groupBy("category")
            .agg((F.sum("revenue").cast("double") / F.lit(float(rate))).alias("est_revenue")))
