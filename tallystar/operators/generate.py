"""Synthetic dimension and sales generation at any size, reproducible from a seed.

Sizes and vocabularies are parameters, so the same jobs produce a few
thousand rows or billions. Rows come from ``spark.range`` (spread over tasks)
and every random choice is a seeded hash draw, so the output is the same on
any partitioning.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.dates import date_key_of
from tallystar.functions.draws import draw_index, draw_unit
from tallystar.functions.money import sales_amount
from tallystar.operators.calendar import Calendar
from tallystar.operators.quality import derived_email
from tallystar.operators.ranking import dense_rank_rows
from tallystar.operators.sampling import number_rows, random_lookup, sample_exact
from tallystar.schema import AMOUNT, MONEY, RATE

# Discount levels of generated sales, as fractions.
DISCOUNT_LEVELS = ["0.00", "0.05", "0.10", "0.15", "0.20"]


def code(prefix: str | F.Column, number: F.Column) -> F.Column:
    """``prefix`` and ``number`` zero-padded to at least four digits (12345 stays 12345)."""
    pre = F.lit(prefix) if isinstance(prefix, str) else prefix
    return F.concat(pre, F.format_string("%04d", number))


def generate_products(items: DataFrame, brands: DataFrame, n: int = 80,
                      seed: int = 1) -> DataFrame:
    """Products from sampled (item, brand) pairs of the same category.

    Each pair is equally likely; the price is the base price moved by a
    seeded whole percentage in -10..10, rounded half up to cents; products are
    numbered 1..n by name in binary order and the SKU is the category's first
    two letters upper-cased, a hyphen and that number.
    """
    pairs = items.join(brands, "category").select(
        "category", "subcategory", "item_name", "base_price", "brand",
        F.concat("brand", F.lit(" "), "item_name").alias("product_name"))
    picked = sample_exact(pairs, n, seed, ["category", "item_name", "brand"], tag="pair")
    k = draw_index(seed, "price", 21, "category", "item_name", "brand") - 10
    priced = picked.withColumn(
        "unit_price",
        (F.col("base_price") * (F.lit(Decimal("100")) + k.cast("decimal(3,0)"))
         / F.lit(Decimal("100"))).cast(MONEY))
    numbered = dense_rank_rows(priced, ["product_name", "category", "item_name", "brand"],
                               "product_key", start=1)
    sku = code(F.concat(F.upper(F.substring("category", 1, 2)), F.lit("-")), F.col("product_key"))
    return numbered.select("product_key", sku.alias("sku"), "product_name", "category",
                           "subcategory", "brand", "unit_price")


def _vocabulary(parts: DataFrame, kind: str) -> DataFrame:
    values = parts.where(F.col("kind") == kind).select("value").distinct()
    return number_rows(values, ["value"], "_i")


def generate_customers(spark: SparkSession, name_parts: DataFrame, region: DataFrame,
                       n: int = 400, pool: int = 500, seed: int = 1) -> DataFrame:
    """Customers from first-name x last-name x segment combinations.

    Combinations are numbered 1.. in (first, last, segment) order by decoding
    the number in mixed radix, so no cross join is formed: ``spark.range``
    produces the numbers and three equi-joins attach the names. ``pool``
    combinations are sampled uniformly, the ``n`` lowest-numbered of them
    are kept, and keys run 1..n in customer_id order.
    """
    firsts, lasts, segs = (_vocabulary(name_parts, k) for k in ("first", "last", "segment"))
    nf, nl, ns = (v.agg(F.count(F.lit(1))).first()[0] for v in (firsts, lasts, segs))
    total = nf * nl * ns
    combos = spark.range(1, total + 1).select(F.col("id").alias("combo"))
    idx = F.col("combo") - 1
    combos = combos.select(
        "combo", (idx / (nl * ns)).cast("long").alias("_fi"),
        ((idx / ns).cast("long") % nl).alias("_li"), (idx % ns).alias("_si"))
    named = (combos
             .join(firsts.select(F.col("_i").alias("_fi"), F.col("value").alias("first_name")), "_fi")
             .join(lasts.select(F.col("_i").alias("_li"), F.col("value").alias("last_name")), "_li")
             .join(segs.select(F.col("_i").alias("_si"), F.col("value").alias("segment")), "_si"))
    pooled = sample_exact(named, pool, seed, ["combo"], tag="customer_pool")
    kept = pooled.orderBy("combo").limit(int(n))
    with_ids = kept.select(
        code("CUST-", F.col("combo")).alias("customer_id"), "combo", "first_name", "last_name",
        derived_email().alias("email"),
        F.format_string("555-%03d-%04d", draw_index(seed, "phone_a", 1000, "combo"),
                        draw_index(seed, "phone_b", 10000, "combo")).alias("phone"),
        "segment")
    regioned = random_lookup(with_ids, region.select("region_key"), ["region_key"], seed,
                             "customer_region", ["combo"])
    keyed = dense_rank_rows(regioned, ["customer_id"], "customer_key", start=1)
    return keyed.select("customer_key", "customer_id", "first_name", "last_name", "email",
                        "phone", "segment", "region_key")


def generate_sales(spark: SparkSession, product: DataFrame, customer: DataFrame,
                   region: DataFrame, channel: DataFrame, calendar: Calendar, n: int = 1_000_000,
                   seed: int = 1, recent_share: float = 0.70, recent_days: int = 181,
                   first_key: int = 1) -> DataFrame:
    """``n`` sale lines with valid keys and a skew towards recent dates.

    With probability ``recent_share`` the day is uniform over the calendar's
    last ``recent_days`` days, otherwise over all days. Product, customer and
    channel are uniform and independent; the region is the customer's when it
    exists, else uniform. Quantity is uniform on 1..5, the price is the
    product's and the discount uniform over :data:`DISCOUNT_LEVELS`.
    """
    days = calendar.days
    recent = min(recent_days, days)
    key = F.col("fact_sales_key")
    lines = spark.range(first_key, first_key + n).select(F.col("id").alias("fact_sales_key"))
    day_index = F.when(draw_unit(seed, "recent", key) < F.lit(float(recent_share)),
                       F.lit(days - recent) + draw_index(seed, "recent_day", recent, key)
                       ).otherwise(draw_index(seed, "any_day", days, key))
    levels = F.array(*[F.lit(Decimal(v)).cast(RATE) for v in DISCOUNT_LEVELS])
    lines = lines.select(
        "fact_sales_key",
        date_key_of(F.date_add(F.lit(calendar.start), day_index.cast("int"))).alias("date_key"),
        (draw_index(seed, "quantity", 5, key) + 1).cast("smallint").alias("quantity"),
        F.element_at(levels, (draw_index(seed, "discount", len(DISCOUNT_LEVELS), key) + 1)
                     .cast("int")).alias("discount"))
    lines = random_lookup(lines, product.select("product_key", "unit_price"), ["product_key"],
                          seed, "product", [key])
    lines = random_lookup(lines, customer.select("customer_key",
                                                 F.col("region_key").alias("_cust_region")),
                          ["customer_key"], seed, "customer", [key])
    lines = random_lookup(lines, channel.select("channel_key"), ["channel_key"], seed, "channel",
                          [key])
    valid = region.select(F.col("region_key").alias("_cust_region"), F.lit(True).alias("_ok"))
    lines = lines.join(valid, "_cust_region", "left")
    lines = random_lookup(lines, region.select(F.col("region_key").alias("_any_region")),
                          ["_any_region"], seed, "region", [key])
    return lines.select(
        "fact_sales_key", "date_key", "product_key", "customer_key",
        F.when(F.col("_ok"), F.col("_cust_region")).otherwise(F.col("_any_region"))
        .alias("region_key"),
        "channel_key", "quantity", "unit_price", "discount",
        sales_amount().cast(AMOUNT).alias("sales_amount"))


def sku_codes(product: DataFrame) -> DataFrame:
    """Product codes from the category and the product's rank by name.

    Products are numbered 1..N by name in binary order (ties by key); the code
    is the category's first two letters upper-cased, a hyphen and the number
    padded to at least four digits, so codes never collide past 9999.
    """
    ranked = dense_rank_rows(product.select("product_key", "product_name", "category"),
                             ["product_name", "product_key"], "_n", start=1)
    sku = code(F.concat(F.upper(F.substring("category", 1, 2)), F.lit("-")), F.col("_n"))
    return ranked.select("product_key", sku.alias("sku_code"))


PRODUCT_SKU_CODES_SQL = """
SELECT product_key, upper(substr(category, 1, 2)) || '-' ||
       printf('%04d', row_number() OVER (ORDER BY product_name, product_key)) AS sku_code
FROM dim_product
"""
