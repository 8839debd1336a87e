"""Standard revenue reports over the star schema.

Every report reads the fact as given: repeated rows count each time and no
row is validated. Joins are inner and match keys exactly, so a day, customer
or category without sales is absent rather than zero.

Plan shape. Sums are first taken per foreign key on the fact, with Spark's
partial (map-side) aggregation, and only the per-key results meet the
dimension. At scale the fact is the only large input; pre-aggregating by key
bounds what is shuffled by the number of distinct keys per task instead of
by fact rows, and a hot key (one account holding a third of all rows) is
collapsed map-side before any shuffle. The calendar is generated from its
bounds, so it is broadcast with a known size; trailing periods are also
applied as a literal ``date_key`` range so the filter reaches the Parquet scan.
Reports by day or category also take the published daily totals in place of the fact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.money import revenue, sales_amount
from tallystar.operators.calendar import Calendar

# -- reference SQL (DuckDB) -------------------------------------------------
# The reports' results restated in SQL over tables registered as views under
# their names, for tests. The calendar is that of the sample load,
# 2023-01-01 to the load day 2026-06-30.

CALENDAR_SQL = (
    "SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date, "
    "CAST(year(d) AS SMALLINT) AS year, CAST(month(d) AS TINYINT) AS month_number, "
    "'Q' || CAST(quarter(d) AS VARCHAR) AS quarter_name, dayofweek(d) IN (0, 6) AS is_weekend "
    "FROM range(DATE '2023-01-01', DATE '2026-07-01', INTERVAL 1 DAY) t(d)")

AMOUNT_SQL = "CAST(ROUND(f.quantity * f.unit_price * (1 - f.discount), 2) AS DECIMAL(12,2))"

TABLE_COUNTS_SQL = f"""
SELECT 'dim_date' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({CALENDAR_SQL})
UNION ALL SELECT 'dim_region', count(*) FROM dim_region
UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'dim_channel', count(*) FROM dim_channel
UNION ALL SELECT 'fact_sales', count(*) FROM fact_sales
"""

RECENT_SALES_COUNT_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS row_count
FROM fact_sales f JOIN ({CALENDAR_SQL}) c ON c.date_key = f.date_key
WHERE c.full_date >= DATE '2026-06-30' - INTERVAL 90 DAY
"""

CATEGORY_REVENUE_RECENT_SQL = f"""
SELECT p.category, CAST(sum({AMOUNT_SQL}) AS DECIMAL(22,2)) AS revenue
FROM fact_sales f JOIN dim_product p ON p.product_key = f.product_key
JOIN ({CALENDAR_SQL}) c ON c.date_key = f.date_key
WHERE c.full_date >= DATE '2026-06-30' - INTERVAL 90 DAY
GROUP BY p.category ORDER BY revenue DESC NULLS LAST, p.category
"""

CATEGORY_REVENUE_AS_OF_SQL = f"""
SELECT p.category, CAST(sum({AMOUNT_SQL}) AS DECIMAL(22,2)) AS revenue
FROM fact_sales f JOIN dim_product p ON p.product_key = f.product_key
JOIN ({CALENDAR_SQL}) c ON c.date_key = f.date_key
WHERE c.full_date >= DATE '2026-05-15' - INTERVAL 90 DAY
GROUP BY p.category ORDER BY revenue DESC NULLS LAST, p.category
"""

CATEGORY_REVENUE_ALL_TIME_SQL = f"""
SELECT p.category, CAST(sum({AMOUNT_SQL}) AS DECIMAL(22,2)) AS revenue
FROM fact_sales f JOIN dim_product p ON p.product_key = f.product_key
GROUP BY p.category ORDER BY revenue DESC NULLS LAST, p.category
"""

TOP_CUSTOMERS_SQL = f"""
SELECT c.customer_id, c.first_name, c.last_name, c.segment,
       CAST(sum({AMOUNT_SQL}) AS DECIMAL(22,2)) AS spend
FROM fact_sales f JOIN dim_customer c ON c.customer_key = f.customer_key
GROUP BY c.customer_id, c.first_name, c.last_name, c.segment
ORDER BY spend DESC NULLS LAST, c.customer_id, c.first_name, c.last_name, c.segment
LIMIT 10
"""

TOP_CUSTOMERS_BRIEF_SQL = f"""
SELECT c.customer_id, c.first_name, c.last_name, CAST(sum({AMOUNT_SQL}) AS DECIMAL(22,2)) AS spend
FROM fact_sales f JOIN dim_customer c ON c.customer_key = f.customer_key
GROUP BY c.customer_id, c.first_name, c.last_name
ORDER BY spend DESC NULLS LAST, c.customer_id, c.first_name, c.last_name
LIMIT 10
"""

CHANNEL_MIX_SQL = f"""
SELECT r.region_group, ch.channel_name, CAST(sum({AMOUNT_SQL}) AS DECIMAL(22,2)) AS revenue
FROM fact_sales f JOIN dim_region r ON r.region_key = f.region_key
JOIN dim_channel ch ON ch.channel_key = f.channel_key
GROUP BY r.region_group, ch.channel_name
ORDER BY r.region_group ASC NULLS FIRST, revenue DESC NULLS LAST, ch.channel_name
"""

DAILY_REVENUE_RECENT_SQL = f"""
SELECT c.full_date, CAST(sum({AMOUNT_SQL}) AS DECIMAL(22,2)) AS revenue
FROM fact_sales f JOIN ({CALENDAR_SQL}) c ON c.date_key = f.date_key
WHERE c.full_date >= DATE '2026-06-30' - INTERVAL 7 DAY
GROUP BY c.full_date ORDER BY c.full_date
"""

DAILY_REVENUE_AS_OF_SQL = f"""
SELECT c.full_date, CAST(sum({AMOUNT_SQL}) AS DECIMAL(22,2)) AS revenue
FROM fact_sales f JOIN ({CALENDAR_SQL}) c ON c.date_key = f.date_key
WHERE c.full_date >= DATE '2026-06-15' - INTERVAL 30 DAY
GROUP BY c.full_date ORDER BY c.full_date
"""


# -- shared plan pieces ------------------------------------------------------

def with_amount(fact: DataFrame) -> DataFrame:
    """The lines with ``sales_amount``: the stored one, or worked out for raw lines."""
    return fact if "sales_amount" in fact.columns else fact.withColumn("sales_amount", sales_amount())


def priced(fact: DataFrame, *keys: str) -> DataFrame:
    """Only the columns that sums of amounts by ``keys`` and period need."""
    amount = ["sales_amount"] if "sales_amount" in fact.columns else ["quantity", "unit_price", "discount"]
    return fact.select(*keys, *amount, *[c for c in ("month_key", "sale_rows") if c in fact.columns])


def line_count(fact: DataFrame) -> Column:
    """The number of sale lines; rows of daily totals tell how many each stands for."""
    return F.coalesce(F.sum("sale_rows"), F.lit(0)) if "sale_rows" in fact.columns else F.count(F.lit(1))


def in_period(fact: DataFrame, period: Calendar) -> DataFrame:
    """Keep lines whose ``date_key`` lies in the period's key range.

    A literal range the Parquet reader can use for row-group skipping; the
    calendar join that follows removes keys that are not real days. The published
    fact is stored by month, and only the period's months are opened.
    """
    if "month_key" in fact.columns:
        fact = fact.where(F.col("month_key").between(period.start_key // 100, period.end_key // 100))
    return fact.where(F.col("date_key").between(period.start_key, period.end_key))


def on_calendar(spark: SparkSession, fact: DataFrame, calendar: Calendar,
                columns: tuple[str, ...] = ("full_date",)) -> DataFrame:
    """Inner join with the calendar (broadcast; its size is known from its bounds)."""
    cal = calendar.frame(spark).select("date_key", *columns)
    if calendar.days <= 100_000:
        cal = F.broadcast(cal)
    return in_period(fact, calendar).join(cal, "date_key")


def sums_by(fact: DataFrame, keys: list[str]) -> DataFrame:
    """Partial sums per key: revenue and sale-line count."""
    return (with_amount(fact).groupBy(*keys)
            .agg(F.sum("sales_amount").alias("revenue"), line_count(fact).alias("sale_rows")))


# -- reports -------------------------------------------------------------------

def table_counts(spark: SparkSession, tables: dict[str, DataFrame],
                 calendar: Calendar) -> DataFrame:
    """Row count of each warehouse table; ``dim_date`` is the calendar."""
    frames = [calendar.frame(spark).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit("dim_date").alias("table_name"), "row_count")]
    for name in ("dim_region", "dim_customer", "dim_product", "dim_channel", "fact_sales"):
        frames.append(tables[name].agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "row_count"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def recent_sales_count(spark: SparkSession, fact: DataFrame, calendar: Calendar,
                       days: int = 90, as_of: dt.date | None = None) -> DataFrame:
    """Sale lines on calendar days of the trailing period (0 if none)."""
    period = calendar.trailing(days, as_of)
    lines = on_calendar(spark, priced(fact, "date_key"), period, columns=())
    return lines.agg(line_count(lines).alias("row_count"))


def category_revenue(spark: SparkSession, fact: DataFrame, product: DataFrame,
                     calendar: Calendar | None = None, days: int | None = None,
                     as_of: dt.date | None = None) -> DataFrame:
    """Revenue by product category, highest first.

    With ``days`` the sales are those on calendar days from ``anchor - days``
    to the calendar's end, the anchor being the calendar's last day or
    ``as_of``; without it every sale counts and dates are not checked.
    """
    lines = priced(fact, "date_key", "product_key")
    if days is not None:
        lines = on_calendar(spark, lines, calendar.trailing(days, as_of), columns=())
    per_product = sums_by(lines, ["product_key"])
    out = (per_product.join(product.select("product_key", "category"), "product_key")
           .groupBy("category").agg(revenue(F.sum("revenue")).alias("revenue")))
    return out.orderBy(F.desc_nulls_last("revenue"), F.asc("category"))


def top_customers(fact: DataFrame, customer: DataFrame, k: int = 10,
                  with_segment: bool = True) -> DataFrame:
    """The ``k`` largest all-time spenders, ties broken by the grouping columns.

    Groups are (customer_id, first_name, last_name[, segment]) as stored, so
    equal values from several customer rows merge. Spend is summed per
    customer key first; only those sums meet the customer dimension.
    """
    group = ["customer_id", "first_name", "last_name"] + (["segment"] if with_segment else [])
    per_key = sums_by(priced(fact, "customer_key"), ["customer_key"])
    spend = (per_key.join(customer.select("customer_key", *group), "customer_key")
             .groupBy(*group).agg(revenue(F.sum("revenue")).alias("spend")))
    return spend.orderBy(F.desc_nulls_last("spend"), *[F.asc(c) for c in group]).limit(k)


def channel_mix(fact: DataFrame, region: DataFrame, channel: DataFrame) -> DataFrame:
    """All-time revenue by region group and channel, as amounts.

    Uses the sale's own region; a null region key matches nothing and a
    null region group is its own group, sorted first.
    """
    per_key = sums_by(priced(fact, "region_key", "channel_key"), ["region_key", "channel_key"])
    out = (per_key.join(region.select("region_key", "region_group"), "region_key")
           .join(channel.select("channel_key", "channel_name"), "channel_key")
           .groupBy("region_group", "channel_name")
           .agg(revenue(F.sum("revenue")).alias("revenue")))
    return out.orderBy(F.asc_nulls_first("region_group"), F.desc_nulls_last("revenue"),
                       F.asc("channel_name"))


def daily_revenue(spark: SparkSession, fact: DataFrame, calendar: Calendar, days: int = 7,
                  as_of: dt.date | None = None) -> DataFrame:
    """Revenue per calendar day of the trailing period, oldest first."""
    lines = priced(fact, "date_key")
    per_day = on_calendar(spark, lines, calendar.trailing(days, as_of))
    out = (with_amount(per_day).groupBy("full_date")
           .agg(revenue(F.sum("sales_amount")).alias("revenue")))
    return out.orderBy("full_date")

EXPORT_REPORT_SQL = f"""
SELECT CAST(1 AS INTEGER) AS line_number, 'region_group | channel_name | revenue' AS line
UNION ALL
SELECT CAST(1 + row_number() OVER (ORDER BY region_group ASC NULLS FIRST, revenue DESC NULLS LAST,
                                   channel_name) AS INTEGER),
       coalesce(region_group, 'NULL') || ' | ' || coalesce(channel_name, 'NULL') || ' | '
       || coalesce(CAST(revenue AS VARCHAR), 'NULL')
FROM ({CHANNEL_MIX_SQL})
"""
