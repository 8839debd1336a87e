"""Further revenue and behaviour analytics over the raw fact.

Same conventions as :mod:`tallystar.plans.reports`: the fact counts as given,
joins are inner on exact keys, and sums are pre-aggregated per foreign key
before a dimension is joined. Windows appear only over already-aggregated
results whose size is bounded by a dimension (days, channels, categories),
never over raw sale lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.functions.money import gross_amount, revenue
from tallystar.operators.calendar import Calendar
from tallystar.plans.reports import AMOUNT_SQL, CALENDAR_SQL, on_calendar, sums_by, with_amount

MONEY_COLS = ["quantity", "unit_price", "discount"]

# -- reference SQL (DuckDB) ------------------------------------------------------

MONTHLY_CATEGORY_REVENUE_SQL = f"""
SELECT c.year, c.month_number, p.category, CAST(sum({AMOUNT_SQL}) AS DECIMAL(22,2)) AS revenue,
       CAST(sum(f.quantity) AS BIGINT) AS units, CAST(count(*) AS BIGINT) AS sale_rows
FROM fact_sales f JOIN ({CALENDAR_SQL}) c ON c.date_key = f.date_key
JOIN dim_product p ON p.product_key = f.product_key
GROUP BY c.year, c.month_number, p.category
"""

REVENUE_BY_QUARTER_SQL = f"""
SELECT c.year, c.quarter_name, CAST(sum({AMOUNT_SQL}) AS DECIMAL(22,2)) AS revenue
FROM fact_sales f JOIN ({CALENDAR_SQL}) c ON c.date_key = f.date_key
GROUP BY ROLLUP (c.year, c.quarter_name)
"""

WEEKEND_REVENUE_SQL = f"""
SELECT ch.channel_name, c.is_weekend, CAST(sum({AMOUNT_SQL}) AS DECIMAL(22,2)) AS revenue,
       CAST(count(*) AS BIGINT) AS sale_rows, CAST(count(DISTINCT c.date_key) AS BIGINT) AS days
FROM fact_sales f JOIN ({CALENDAR_SQL}) c ON c.date_key = f.date_key
JOIN dim_channel ch ON ch.channel_key = f.channel_key
GROUP BY ch.channel_name, c.is_weekend
"""

SEGMENT_REVENUE_SQL = f"""
SELECT cu.segment, CAST(sum({AMOUNT_SQL}) AS DECIMAL(22,2)) AS revenue,
       CAST(count(*) AS BIGINT) AS sale_rows, CAST(count(DISTINCT f.customer_key) AS BIGINT) AS customers
FROM fact_sales f JOIN dim_customer cu ON cu.customer_key = f.customer_key
GROUP BY cu.segment
"""

BRAND_REVENUE_SQL = f"""
SELECT p.category, p.brand, CAST(sum({AMOUNT_SQL}) AS DECIMAL(22,2)) AS revenue,
       CAST(sum(f.quantity) AS BIGINT) AS units
FROM fact_sales f JOIN dim_product p ON p.product_key = f.product_key
GROUP BY p.category, p.brand
"""

TOP_PRODUCTS_SQL = f"""
SELECT product_key, sku, product_name, category, revenue,
       CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, product_key) AS INTEGER) AS rank
FROM (SELECT p.product_key, p.sku, p.product_name, p.category,
             CAST(sum({AMOUNT_SQL}) AS DECIMAL(22,2)) AS revenue
      FROM fact_sales f JOIN dim_product p ON p.product_key = f.product_key
      GROUP BY p.product_key, p.sku, p.product_name, p.category)
ORDER BY revenue DESC NULLS LAST, product_key LIMIT 20
"""

CUSTOMER_PURCHASE_SUMMARY_SQL = f"""
SELECT f.customer_key, min(c.full_date) AS first_day, max(c.full_date) AS last_day,
       CAST(count(DISTINCT c.full_date) AS BIGINT) AS active_days, CAST(count(*) AS BIGINT) AS sale_rows,
       CAST(sum({AMOUNT_SQL}) AS DECIMAL(22,2)) AS spend,
       CAST(DATE '2026-06-30' - max(c.full_date) AS INTEGER) AS days_since_last
FROM fact_sales f JOIN ({CALENDAR_SQL}) c ON c.date_key = f.date_key
GROUP BY f.customer_key
"""

REGION_REVENUE_SQL = f"""
SELECT r.region_key, r.country, r.state_province, r.city, r.region_group,
       CAST(sum({AMOUNT_SQL}) AS DECIMAL(22,2)) AS revenue, CAST(count(*) AS BIGINT) AS sale_rows
FROM fact_sales f JOIN dim_region r ON r.region_key = f.region_key
GROUP BY r.region_key, r.country, r.state_province, r.city, r.region_group
"""

CHANNEL_DAILY_REVENUE_SQL = f"""
SELECT c.full_date, ch.channel_name, CAST(sum({AMOUNT_SQL}) AS DECIMAL(22,2)) AS revenue,
       CAST(count(*) AS BIGINT) AS sale_rows
FROM fact_sales f JOIN ({CALENDAR_SQL}) c ON c.date_key = f.date_key
JOIN dim_channel ch ON ch.channel_key = f.channel_key
WHERE c.full_date >= DATE '2026-06-30' - INTERVAL 30 DAY
GROUP BY c.full_date, ch.channel_name
"""

DAILY_REVENUE_RUNNING_TOTAL_SQL = f"""
WITH daily AS (
  SELECT c.full_date, coalesce(sum({AMOUNT_SQL}), 0) AS revenue
  FROM ({CALENDAR_SQL}) c LEFT JOIN fact_sales f ON f.date_key = c.date_key
  GROUP BY c.full_date)
SELECT full_date, CAST(revenue AS DECIMAL(22,2)) AS revenue,
       CAST(sum(revenue) OVER (ORDER BY full_date) AS DECIMAL(22,2)) AS running_revenue,
       CAST(sum(revenue) OVER (ORDER BY full_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
            AS DECIMAL(22,2)) AS trailing_7d
FROM daily ORDER BY full_date
"""

PRODUCT_MIX_BY_CHANNEL_SQL = f"""
WITH g AS (
  SELECT ch.channel_name, p.category, CAST(sum({AMOUNT_SQL}) AS DECIMAL(22,2)) AS revenue
  FROM fact_sales f JOIN dim_product p ON p.product_key = f.product_key
  JOIN dim_channel ch ON ch.channel_key = f.channel_key
  GROUP BY ch.channel_name, p.category)
SELECT channel_name, category, revenue,
       CAST(revenue AS DOUBLE) / nullif(CAST(sum(revenue) OVER (PARTITION BY channel_name) AS DOUBLE), 0)
         AS share
FROM g
"""

DISCOUNT_IMPACT_SQL = f"""
SELECT p.category, f.discount, CAST(sum(f.quantity * f.unit_price) AS DECIMAL(22,2)) AS gross,
       CAST(sum({AMOUNT_SQL}) AS DECIMAL(22,2)) AS revenue,
       CAST(sum(f.quantity * f.unit_price) - sum({AMOUNT_SQL}) AS DECIMAL(22,2)) AS discount_given,
       CAST(count(*) AS BIGINT) AS sale_rows
FROM fact_sales f JOIN dim_product p ON p.product_key = f.product_key
WHERE f.quantity IS NOT NULL AND f.unit_price IS NOT NULL AND f.discount IS NOT NULL
GROUP BY p.category, f.discount
"""

NEW_CUSTOMER_REVENUE_MONTHLY_SQL = f"""
WITH s AS (
  SELECT f.customer_key, c.year, c.month_number, CAST(c.year AS INTEGER) * 100 + c.month_number AS month_key,
         {AMOUNT_SQL} AS amount
  FROM fact_sales f JOIN ({CALENDAR_SQL}) c ON c.date_key = f.date_key),
firsts AS (SELECT customer_key, min(month_key) AS first_month FROM s GROUP BY customer_key),
cm AS (
  SELECT s.year, s.month_number, s.customer_key, s.month_key = fi.first_month AS is_new,
         sum(s.amount) AS amount
  FROM s JOIN firsts fi USING (customer_key)
  GROUP BY s.year, s.month_number, s.customer_key, s.month_key = fi.first_month)
SELECT year, month_number,
       CAST(count(*) FILTER (WHERE is_new) AS BIGINT) AS new_customers,
       CAST(count(*) FILTER (WHERE NOT is_new) AS BIGINT) AS returning_customers,
       CAST(sum(amount) FILTER (WHERE is_new) AS DECIMAL(22,2)) AS new_revenue,
       CAST(sum(amount) FILTER (WHERE NOT is_new) AS DECIMAL(22,2)) AS returning_revenue
FROM cm GROUP BY year, month_number
"""

CUSTOMER_CONCENTRATION_SQL = f"""
WITH per AS (
  SELECT f.customer_key, count(*) AS rows, sum({AMOUNT_SQL}) AS revenue
  FROM fact_sales f GROUP BY f.customer_key),
tot AS (SELECT count(*) AS n, sum({AMOUNT_SQL}) AS rev FROM fact_sales f)
SELECT per.customer_key, CAST(per.rows AS BIGINT) AS rows,
       CAST(per.rows AS DOUBLE) / tot.n AS row_share,
       CAST(per.revenue AS DECIMAL(22,2)) AS revenue,
       CAST(per.revenue AS DOUBLE) / CAST(tot.rev AS DOUBLE) AS revenue_share
FROM per, tot WHERE per.rows >= 0.01 * tot.n
"""

REVENUE_TOTAL_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS row_count, CAST(count({AMOUNT_SQL}) AS BIGINT) AS priced_rows,
       CAST(sum({AMOUNT_SQL}) AS DECIMAL(22,2)) AS revenue
FROM fact_sales f
"""

LATE_ARRIVALS_SQL = f"""
SELECT CAST(f.date_key // 100 AS INTEGER) AS month_key, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE f.loaded_at - CAST(c.full_date AS TIMESTAMP) >= INTERVAL 3 DAY)
            AS BIGINT) AS late_rows,
       CAST(max(floor(epoch(f.loaded_at - CAST(c.full_date AS TIMESTAMP)) / 86400)) AS INTEGER)
         AS max_delay_days
FROM fact_sales f JOIN ({CALENDAR_SQL}) c ON c.date_key = f.date_key
GROUP BY 1
"""

PRICE_DRIFT_SQL = """
SELECT p.product_key, p.unit_price AS current_price, CAST(count(*) AS BIGINT) AS sales_rows,
       CAST(count(*) FILTER (WHERE f.unit_price IS DISTINCT FROM p.unit_price) AS BIGINT) AS drift_rows,
       min(f.unit_price) AS min_sale_price, max(f.unit_price) AS max_sale_price
FROM fact_sales f JOIN dim_product p ON p.product_key = f.product_key
GROUP BY p.product_key, p.unit_price
HAVING count(*) FILTER (WHERE f.unit_price IS DISTINCT FROM p.unit_price) > 0
"""

REGION_DRIFT_SQL = """
SELECT c.customer_key, CAST(count(*) AS BIGINT) AS compared_rows,
       CAST(count(*) FILTER (WHERE f.region_key <> c.region_key) AS BIGINT) AS other_region_rows,
       CAST(count(DISTINCT f.region_key) FILTER (WHERE f.region_key <> c.region_key) AS BIGINT)
         AS other_regions
FROM fact_sales f JOIN dim_customer c ON c.customer_key = f.customer_key
WHERE f.region_key IS NOT NULL AND c.region_key IS NOT NULL
GROUP BY c.customer_key
HAVING count(*) FILTER (WHERE f.region_key <> c.region_key) > 0
"""


# -- plans ---------------------------------------------------------------------------

def _lines(fact: DataFrame, *keys: str) -> DataFrame:
    return fact.select(*keys, *MONEY_COLS)


def monthly_category_revenue(spark: SparkSession, fact: DataFrame, product: DataFrame,
                             calendar: Calendar) -> DataFrame:
    """Revenue, units and lines by calendar month and category."""
    lines = on_calendar(spark, _lines(fact, "date_key", "product_key"), calendar,
                        columns=("year", "month_number"))
    per_key = (with_amount(lines).groupBy("year", "month_number", "product_key")
               .agg(F.sum("sales_amount").alias("revenue"), F.sum("quantity").alias("units"),
                    F.count(F.lit(1)).alias("sale_rows")))
    return (per_key.join(product.select("product_key", "category"), "product_key")
            .groupBy("year", "month_number", "category")
            .agg(revenue(F.sum("revenue")).alias("revenue"),
                 F.sum("units").cast("bigint").alias("units"),
                 F.sum("sale_rows").cast("bigint").alias("sale_rows")))


def revenue_by_quarter(spark: SparkSession, fact: DataFrame, calendar: Calendar) -> DataFrame:
    """Revenue by (year, quarter) with yearly subtotals and a grand total.

    Quarter sums are taken on the fact first; the rollup then runs over at
    most a few rows per quarter instead of expanding every sale line.
    """
    lines = on_calendar(spark, _lines(fact, "date_key"), calendar,
                        columns=("year", "quarter_name"))
    per_quarter = with_amount(lines).groupBy("year", "quarter_name").agg(
        F.sum("sales_amount").alias("revenue"))
    return (per_quarter.rollup("year", "quarter_name")
            .agg(revenue(F.sum("revenue")).alias("revenue")))


def weekend_revenue(spark: SparkSession, fact: DataFrame, channel: DataFrame,
                    calendar: Calendar) -> DataFrame:
    """Weekend against weekday revenue, lines and active days per channel."""
    lines = on_calendar(spark, _lines(fact, "date_key", "channel_key"), calendar,
                        columns=("is_weekend",))
    per_day = sums_by(lines, ["channel_key", "is_weekend", "date_key"])
    return (per_day.join(channel.select("channel_key", "channel_name"), "channel_key")
            .groupBy("channel_name", "is_weekend")
            .agg(revenue(F.sum("revenue")).alias("revenue"),
                 F.sum("sale_rows").cast("bigint").alias("sale_rows"),
                 F.countDistinct("date_key").alias("days")))


def segment_revenue(fact: DataFrame, customer: DataFrame) -> DataFrame:
    """Revenue, lines and distinct buyers by customer segment."""
    per_customer = sums_by(_lines(fact, "customer_key"), ["customer_key"])
    return (per_customer.join(customer.select("customer_key", "segment"), "customer_key")
            .groupBy("segment")
            .agg(revenue(F.sum("revenue")).alias("revenue"),
                 F.sum("sale_rows").cast("bigint").alias("sale_rows"),
                 F.countDistinct("customer_key").alias("customers")))


def brand_revenue(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Revenue and units by (category, brand); a null brand is its own group."""
    per_product = (with_amount(_lines(fact, "product_key")).groupBy("product_key")
                   .agg(F.sum("sales_amount").alias("revenue"), F.sum("quantity").alias("units")))
    return (per_product.join(product.select("product_key", "category", "brand"), "product_key")
            .groupBy("category", "brand")
            .agg(revenue(F.sum("revenue")).alias("revenue"),
                 F.sum("units").cast("bigint").alias("units")))


def top_products(fact: DataFrame, product: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` products with the largest revenue, ranked 1..k."""
    per_product = sums_by(_lines(fact, "product_key"), ["product_key"])
    ranked = (per_product.join(product.select("product_key", "sku", "product_name", "category"),
                               "product_key")
              .select("product_key", "sku", "product_name", "category",
                      revenue(F.col("revenue")).alias("revenue"))
              .orderBy(F.desc_nulls_last("revenue"), F.asc("product_key")).limit(k))
    order = Window.orderBy(F.desc_nulls_last("revenue"), F.asc("product_key"))
    return ranked.withColumn("rank", F.row_number().over(order).cast("int"))


def customer_purchase_summary(spark: SparkSession, fact: DataFrame,
                              calendar: Calendar) -> DataFrame:
    """First and last purchase day, active days, lines and spend per customer key."""
    lines = on_calendar(spark, _lines(fact, "date_key", "customer_key"), calendar)
    per_day = sums_by(lines, ["customer_key", "full_date"])
    return (per_day.groupBy("customer_key")
            .agg(F.min("full_date").alias("first_day"), F.max("full_date").alias("last_day"),
                 F.count(F.lit(1)).alias("active_days"),
                 F.sum("sale_rows").cast("bigint").alias("sale_rows"),
                 revenue(F.sum("revenue")).alias("spend"))
            .withColumn("days_since_last",
                        F.datediff(F.lit(calendar.end), F.col("last_day")).cast("int")))


def region_revenue(fact: DataFrame, region: DataFrame) -> DataFrame:
    """Revenue and lines per stored region row, from the sale's own region."""
    per_region = sums_by(_lines(fact, "region_key"), ["region_key"])
    return (per_region.join(region.select("region_key", "country", "state_province", "city",
                                          "region_group"), "region_key")
            .select("region_key", "country", "state_province", "city", "region_group",
                    revenue(F.col("revenue")).alias("revenue"),
                    F.col("sale_rows").cast("bigint").alias("sale_rows")))


def channel_daily_revenue(spark: SparkSession, fact: DataFrame, channel: DataFrame,
                          calendar: Calendar, days: int = 30) -> DataFrame:
    """Revenue and lines per day and channel over the calendar's trailing days."""
    lines = on_calendar(spark, _lines(fact, "date_key", "channel_key"),
                        calendar.trailing(days))
    per_key = sums_by(lines, ["full_date", "channel_key"])
    return (per_key.join(channel.select("channel_key", "channel_name"), "channel_key")
            .groupBy("full_date", "channel_name")
            .agg(revenue(F.sum("revenue")).alias("revenue"),
                 F.sum("sale_rows").cast("bigint").alias("sale_rows")))


def daily_revenue_running_total(spark: SparkSession, fact: DataFrame,
                                calendar: Calendar) -> DataFrame:
    """Every calendar day's revenue (0.00 without sales), running and 7-day sums.

    The window runs over the calendar, one row per day, after the fact has
    been reduced to daily sums, so its size is bounded by the calendar.
    """
    lines = on_calendar(spark, _lines(fact, "date_key"), calendar, columns=())
    per_day = with_amount(lines).groupBy("date_key").agg(F.sum("sales_amount").alias("rev"))
    days = calendar.frame(spark).select("date_key", "full_date")
    daily = (days.join(per_day, "date_key", "left")
             .select("full_date", revenue(F.coalesce("rev", F.lit(0))).alias("revenue")))
    order = Window.orderBy("full_date")
    return daily.select(
        "full_date", "revenue",
        revenue(F.sum("revenue").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .alias("running_revenue"),
        revenue(F.sum("revenue").over(order.rowsBetween(-6, 0))).alias("trailing_7d"),
    ).orderBy("full_date")


def product_mix_by_channel(fact: DataFrame, product: DataFrame, channel: DataFrame) -> DataFrame:
    """Each category's share of each channel's revenue."""
    per_key = sums_by(_lines(fact, "channel_key", "product_key"), ["channel_key", "product_key"])
    mix = (per_key.join(product.select("product_key", "category"), "product_key")
           .join(channel.select("channel_key", "channel_name"), "channel_key")
           .groupBy("channel_name", "category")
           .agg(revenue(F.sum("revenue")).alias("revenue")))
    total = F.sum("revenue").over(Window.partitionBy("channel_name")).cast("double")
    share = F.when(total == 0, F.lit(None)).otherwise(F.col("revenue").cast("double") / total)
    return mix.withColumn("share", share.cast("double"))


def discount_impact(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Gross, net and discounted-away revenue by category and discount level."""
    lines = (_lines(fact, "product_key")
             .where(F.col("quantity").isNotNull() & F.col("unit_price").isNotNull()
                    & F.col("discount").isNotNull()))
    per_key = (with_amount(lines).withColumn("gross", gross_amount())
               .groupBy("product_key", "discount")
               .agg(F.sum("gross").alias("gross"), F.sum("sales_amount").alias("revenue"),
                    F.count(F.lit(1)).alias("sale_rows")))
    out = (per_key.join(product.select("product_key", "category"), "product_key")
           .groupBy("category", "discount")
           .agg(revenue(F.sum("gross")).alias("gross"), revenue(F.sum("revenue")).alias("revenue"),
                F.sum("sale_rows").cast("bigint").alias("sale_rows")))
    return out.select("category", "discount", "gross", "revenue",
                      revenue(F.col("gross") - F.col("revenue")).alias("discount_given"),
                      "sale_rows")


def new_customer_revenue_monthly(spark: SparkSession, fact: DataFrame,
                                 calendar: Calendar) -> DataFrame:
    """Monthly buyers and revenue split into first-time and returning customers.

    Lines are reduced to one row per (customer, month) before the first
    month per customer is found, so even a customer holding a large share of
    all lines contributes one row per month to the later joins.
    """
    lines = on_calendar(spark, _lines(fact, "date_key", "customer_key"), calendar,
                        columns=("year", "month_number"))
    per_month = (with_amount(lines)
                 .groupBy("customer_key", "year", "month_number")
                 .agg(F.sum("sales_amount").alias("revenue"))
                 .withColumn("month_key", F.col("year") * 100 + F.col("month_number")))
    firsts = per_month.groupBy("customer_key").agg(F.min("month_key").alias("first_month"))
    flagged = per_month.join(firsts, "customer_key").withColumn(
        "is_new", F.col("month_key") == F.col("first_month"))
    return (flagged.groupBy("year", "month_number")
            .agg(F.count(F.when(F.col("is_new"), 1)).alias("new_customers"),
                 F.count(F.when(~F.col("is_new"), 1)).alias("returning_customers"),
                 revenue(F.sum(F.when(F.col("is_new"), F.col("revenue")))).alias("new_revenue"),
                 revenue(F.sum(F.when(~F.col("is_new"), F.col("revenue"))))
                 .alias("returning_revenue")))


def customer_concentration(fact: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Customer keys holding at least ``min_share`` of all lines, with their shares.

    The totals are scalar subqueries over the same scan, so nothing passes
    through the driver.
    """
    lines = with_amount(_lines(fact, "customer_key"))
    totals = lines.agg(F.count(F.lit(1)).alias("n"), F.sum("sales_amount").alias("rev"))
    n_total = totals.select("n").scalar()
    rev_total = totals.select("rev").scalar()
    per = lines.groupBy("customer_key").agg(F.count(F.lit(1)).alias("rows"),
                                            F.sum("sales_amount").alias("revenue"))
    return (per.where(F.col("rows") >= F.lit(min_share) * n_total)
            .select("customer_key", F.col("rows").cast("bigint").alias("rows"),
                    (F.col("rows") / n_total).cast("double").alias("row_share"),
                    revenue(F.col("revenue")).alias("revenue"),
                    (F.col("revenue").cast("double") / rev_total.cast("double"))
                    .alias("revenue_share")))


def revenue_total(fact: DataFrame) -> DataFrame:
    """All lines, lines with an amount, and the sum of amounts, with no joins."""
    lines = with_amount(_lines(fact))
    return lines.agg(F.count(F.lit(1)).alias("row_count"),
                     F.count("sales_amount").alias("priced_rows"),
                     revenue(F.sum("sales_amount")).alias("revenue"))


def late_arrivals(spark: SparkSession, fact: DataFrame, calendar: Calendar,
                  late_days: int = 3) -> DataFrame:
    """Lines, late lines (arriving ``late_days`` or more after the sale day) and
    the largest whole-day delay per sale month."""
    lines = on_calendar(spark, fact.select("date_key", "loaded_at"), calendar)
    midnight = F.make_timestamp_ntz(F.year("full_date"), F.month("full_date"),
                                    F.dayofmonth("full_date"), F.lit(0), F.lit(0), F.lit(0))
    delay = F.col("loaded_at") - midnight
    delay_us = F.unix_micros(F.lit(dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) + delay)
    return (lines.withColumn("delay", delay)
            .withColumn("month_key", (F.col("date_key") / 100).cast("int"))
            .groupBy("month_key")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(F.col("delay") >= F.expr(f"INTERVAL {int(late_days)} DAYS"), 1))
                 .alias("late_rows"),
                 F.max(F.floor(delay_us / F.lit(86_400_000_000))).cast("int")
                 .alias("max_delay_days")))


def price_drift(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Products sold at a price other than their current list price."""
    per_price = (fact.select("product_key", "unit_price").groupBy("product_key", "unit_price")
                 .agg(F.count(F.lit(1)).alias("n")))
    joined = per_price.join(product.select("product_key",
                                           F.col("unit_price").alias("current_price")),
                            "product_key")
    differs = ~F.col("unit_price").eqNullSafe(F.col("current_price"))
    out = (joined.groupBy("product_key", "current_price")
           .agg(F.sum("n").cast("bigint").alias("sales_rows"),
                F.sum(F.when(differs, F.col("n")).otherwise(0)).cast("bigint").alias("drift_rows"),
                F.min("unit_price").alias("min_sale_price"),
                F.max("unit_price").alias("max_sale_price")))
    return out.where(F.col("drift_rows") > 0)


def region_drift(fact: DataFrame, customer: DataFrame) -> DataFrame:
    """Customers with sales booked to a region other than their current one."""
    per_region = (fact.where(F.col("region_key").isNotNull())
                  .groupBy("customer_key", F.col("region_key").alias("sale_region"))
                  .agg(F.count(F.lit(1)).alias("n")))
    joined = per_region.join(customer.where(F.col("region_key").isNotNull())
                             .select("customer_key", "region_key"), "customer_key")
    differs = F.col("sale_region") != F.col("region_key")
    out = (joined.groupBy("customer_key")
           .agg(F.sum("n").cast("bigint").alias("compared_rows"),
                F.sum(F.when(differs, F.col("n")).otherwise(0)).cast("bigint")
                .alias("other_region_rows"),
                F.count(F.when(differs, 1)).alias("other_regions")))
    return out.where(F.col("other_region_rows") > 0)
