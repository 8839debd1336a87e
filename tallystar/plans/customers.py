"""Customers over time: retention, booked regions, versions, and merged records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.functions.dates import month_key_of
from tallystar.functions.keys import natural_key
from tallystar.operators.calendar import Calendar
from tallystar.operators.references import few_in_place
from tallystar.plans.reports import on_calendar
from tallystar.schema import CUSTOMER_ATTRIBUTES

#: Dimensions of up to this many rows are broadcast with all their texts (about 400 MB).
MAX_WIDE_ROWS = 2_000_000


def customer_retention(spark: SparkSession, fact: DataFrame, calendar: Calendar) -> DataFrame:
    """Of the customers won in each month, how many buy in each month from then on.

    Sales are reduced to one row per customer and month before anything else, so
    the window over a customer's months is bounded by the calendar.
    """
    sales = on_calendar(spark, fact.select("date_key", "customer_key"), calendar, columns=())
    active = sales.select("customer_key", month_key_of("date_key").alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("customer_key"))
    passed = ((F.col("month") / 100).cast("int") - (F.col("first_month_key") / 100).cast("int")) * 12 \
        + F.col("month") % 100 - F.col("first_month_key") % 100
    counted = (active.where("customer_key IS NOT NULL").withColumn("first_month_key", first)
               .groupBy("first_month_key", passed.cast("int").alias("months_since"))
               .agg(F.count(F.lit(1)).alias("customers")))
    # Every customer buys in its first month, which therefore has the largest count.
    won = F.max("customers").over(Window.partitionBy("first_month_key"))
    return counted.withColumn("share", F.col("customers") / won)


def customer_region_history(spark: SparkSession, fact: DataFrame, customer: DataFrame,
                            calendar: Calendar) -> DataFrame:
    """The periods in which a customer's successive sale days all had a sale in one region."""
    sales = on_calendar(spark, fact.select("date_key", "customer_key", "region_key")
                        .where("region_key IS NOT NULL"), calendar)
    daily = sales.groupBy("customer_key", "region_key", "full_date").agg(F.count(F.lit(1)).alias("n"))
    # Days and a region's own days are numbered alike until a sale day lacks the region.
    day = F.dense_rank().over(Window.partitionBy("customer_key").orderBy("full_date"))
    own = F.row_number().over(Window.partitionBy("customer_key", "region_key").orderBy("full_date"))
    periods = (daily.withColumn("_run", day - own).groupBy("customer_key", "region_key", "_run")
               .agg(F.min("full_date").alias("first_day"), F.max("full_date").alias("last_day"),
                    F.count(F.lit(1)).alias("sale_days"), F.sum("n").alias("sale_rows")))
    now = customer.select("customer_key", F.col("region_key").alias("_now"))
    return (periods.join(now, "customer_key", "left")
            .withColumn("is_current", F.col("region_key") == F.col("_now")).drop("_run", "_now"))


def customer_history(customer: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of each customer and the time it held.

    Stored rows come first, with no start; each change that alters an attribute
    starts a version. Of changes to one id at one time the greatest counts.
    """
    values = F.struct(*CUSTOMER_ATTRIBUTES)
    stored = customer.select(natural_key("customer_id").alias("_nk"), "customer_key", "customer_id",
                             values.alias("_v"), F.lit(None).cast("timestamp_ntz").alias("valid_from"))
    made = (changes.groupBy(natural_key("customer_id").alias("_nk"), F.col("updated_at").alias("valid_from"))
            .agg(F.max(F.struct(values.alias("v"), "customer_id")).alias("_c"))
            .select("_nk", "valid_from", F.col("_c.v").alias("_v"), F.col("_c.customer_id").alias("_spelled")))
    known = stored.select("_nk", "customer_key", "customer_id")
    later = (made.join(known, "_nk", "left")
             .select("_nk", "customer_key", F.coalesce("customer_id", "_spelled").alias("customer_id"),
                     "_v", "valid_from"))
    versions = Window.partitionBy("_nk", "customer_key").orderBy(F.col("valid_from").asc_nulls_first())
    return (stored.unionByName(later)
            .withColumns({"customer_id": F.first("customer_id").over(versions),
                          "_same": (F.row_number().over(versions) > 1)
                          & F.col("_v").eqNullSafe(F.lag("_v").over(versions))})
            .where(~F.col("_same"))
            .withColumn("valid_to", F.lead("valid_from").over(versions))
            .select("customer_key", "customer_id", "_v.*", "valid_from", "valid_to"))


def surviving_keys(customer: DataFrame) -> DataFrame:
    """``customer_key`` and ``survivor``, the smallest key of its customer id.

    A record without an id survives by itself.
    """
    keyed = customer.select("customer_key", natural_key("customer_id").alias("_nk"))
    smallest = keyed.groupBy("_nk").agg(F.min("customer_key").alias("survivor"))
    return (keyed.join(smallest, "_nk", "left")
            .select("customer_key", F.coalesce("survivor", "customer_key").alias("survivor")))


def merged_sales(fact: DataFrame, keys: DataFrame) -> DataFrame:
    """The sales, those of removed customer records booked to the surviving ones."""
    moved = keys.where("survivor <> customer_key")
    return (fact.join(moved, "customer_key", "left")
            .withColumn("customer_key", F.coalesce("survivor", "customer_key")).select(fact.columns))


def merged_customers(customer: DataFrame, fact: DataFrame, keys: DataFrame) -> DataFrame:
    """The surviving records, how many each stands for and how many sales it holds."""
    sold = fact.groupBy("customer_key").agg(F.count(F.lit(1)).alias("n"))
    totals = (keys.join(sold, "customer_key", "left").groupBy(F.col("survivor").alias("customer_key"))
              .agg(F.count(F.lit(1)).alias("merged_rows"), F.coalesce(F.sum("n"), F.lit(0)).alias("sale_rows")))
    return customer.join(totals, "customer_key").select(*customer.columns, "merged_rows", "sale_rows")


def flat_sales(spark: SparkSession, fact: DataFrame, product: DataFrame, customer: DataFrame,
               region: DataFrame, channel: DataFrame, calendar: Calendar) -> DataFrame:
    """Published sales with the columns of their day, product, customer, region and channel.

    Customers, often too many for a broadcast, come first, while the rows are still narrow.
    """
    days = calendar.frame(spark)
    if calendar.days <= 100_000:
        days = F.broadcast(days)
    place = ["country", "state_province", "city", "region_group"]
    return (fact.join(customer.select("customer_key", "customer_id", "segment"), "customer_key").join(days, "date_key")
            .join(few_in_place(product.drop("unit_price"), MAX_WIDE_ROWS), "product_key")
            .join(few_in_place(region.select("region_key", *place), MAX_WIDE_ROWS), "region_key")
            .join(few_in_place(channel, MAX_WIDE_ROWS), "channel_key")
            .select("fact_sales_key", "full_date", "year", "quarter_name", "month_number", "month_name",
                    "week_of_year", "day_of_week", "day_name", "is_weekend", "sku", "product_name",
                    "category", "subcategory", "brand", "customer_id", "segment", *place, "channel_name",
                    "quantity", "unit_price", "discount", "sales_amount"))
