"""Table schemas and the declared rules of the warehouse.

Raw tables are read with these explicit schemas; nothing is inferred.
Published tables follow the same column names and tighten a few types
(quantity becomes a 16-bit integer, the fact gains its stored amount and
``month_key``).
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
RATE = T.DecimalType(5, 2)
AMOUNT = T.DecimalType(12, 2)
REVENUE = T.DecimalType(22, 2)

FACT_FEED = T.StructType([
    T.StructField("fact_sales_key", T.LongType()),
    T.StructField("date_key", T.IntegerType()),
    T.StructField("product_key", T.LongType()),
    T.StructField("customer_key", T.LongType()),
    T.StructField("region_key", T.LongType()),
    T.StructField("channel_key", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", MONEY),
    T.StructField("discount", RATE),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

# Columns of a feed row other than its arrival time.
FACT_BUSINESS_COLUMNS = [f.name for f in FACT_FEED.fields if f.name != "loaded_at"]
FACT_REFERENCE_COLUMNS = ["date_key", "product_key", "customer_key", "region_key", "channel_key"]

FACT_PUBLISHED = T.StructType([
    T.StructField("fact_sales_key", T.LongType()),
    T.StructField("date_key", T.IntegerType()),
    T.StructField("product_key", T.LongType()),
    T.StructField("customer_key", T.LongType()),
    T.StructField("region_key", T.LongType()),
    T.StructField("channel_key", T.LongType()),
    T.StructField("quantity", T.ShortType()),
    T.StructField("unit_price", MONEY),
    T.StructField("discount", RATE),
    T.StructField("sales_amount", AMOUNT),
    T.StructField("month_key", T.IntegerType()),
])

#: Rejected feed rows and the ledger of published sale keys, as stored.
FACT_QUARANTINE = T.StructType([*FACT_FEED.fields, T.StructField("reason", T.StringType()),
                                T.StructField("arrival_month", T.IntegerType())])
DAILY_SALES = T.StructType([
    T.StructField("date_key", T.IntegerType()),
    T.StructField("product_key", T.LongType()),
    T.StructField("sales_amount", REVENUE),
    T.StructField("sale_rows", T.LongType()),
    T.StructField("month_key", T.IntegerType()),
])

SALE_KEYS = T.StructType([
    T.StructField("fact_sales_key", T.LongType()),
    T.StructField("month_key", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("key_range", T.LongType()),
])

DIM_CUSTOMER = T.StructType([
    T.StructField("customer_key", T.LongType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("region_key", T.LongType()),
])
CUSTOMER_ATTRIBUTES = ["first_name", "last_name", "email", "phone", "segment", "region_key"]

CUSTOMER_UPDATES = T.StructType(
    [f for f in DIM_CUSTOMER.fields if f.name != "customer_key"]
    + [T.StructField("updated_at", T.TimestampNTZType())])

DIM_PRODUCT = T.StructType([
    T.StructField("product_key", T.LongType()),
    T.StructField("sku", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("subcategory", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("unit_price", MONEY),
])

DIM_REGION = T.StructType([
    T.StructField("region_key", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("state_province", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("region_group", T.StringType()),
])
REGION_NATURAL_KEY = ["country", "state_province", "city"]

REGION_UPDATES = T.StructType([f for f in DIM_REGION.fields if f.name != "region_key"])

DIM_CHANNEL = T.StructType([
    T.StructField("channel_key", T.LongType()),
    T.StructField("channel_name", T.StringType()),
])

CHANNEL_NAMES = T.StructType([T.StructField("channel_name", T.StringType())])

CATALOG_ITEMS = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("subcategory", T.StringType()),
    T.StructField("item_name", T.StringType()),
    T.StructField("base_price", MONEY),
])

CATALOG_BRANDS = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("brand", T.StringType()),
])

NAME_PARTS = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("value", T.StringType()),
])

DIM_DATE = T.StructType([
    T.StructField("date_key", T.IntegerType()),
    T.StructField("full_date", T.DateType()),
    T.StructField("day_of_month", T.ByteType()),
    T.StructField("day_of_week", T.ByteType()),
    T.StructField("day_name", T.StringType()),
    T.StructField("week_of_year", T.ByteType()),
    T.StructField("month_number", T.ByteType()),
    T.StructField("month_name", T.StringType()),
    T.StructField("quarter_number", T.ByteType()),
    T.StructField("quarter_name", T.StringType()),
    T.StructField("year", T.ShortType()),
    T.StructField("is_weekend", T.BooleanType()),
])

RAW_SCHEMAS = {
    "later_customer_updates": CUSTOMER_UPDATES,
    "fact_sales": FACT_FEED,
    "dim_customer": DIM_CUSTOMER,
    "dim_product": DIM_PRODUCT,
    "dim_region": DIM_REGION,
    "dim_channel": DIM_CHANNEL,
    "customer_updates": CUSTOMER_UPDATES,
    "region_updates": REGION_UPDATES,
    "channel_names": CHANNEL_NAMES,
    "catalog_items": CATALOG_ITEMS,
    "catalog_brands": CATALOG_BRANDS,
    "name_parts": NAME_PARTS,
}

# Required (NOT NULL) columns of each warehouse table.
REQUIRED_COLUMNS = {
    "fact_sales": ["fact_sales_key", "date_key", "product_key", "customer_key", "region_key",
                   "channel_key", "quantity", "unit_price", "discount"],
    "dim_customer": ["customer_key", "customer_id", "first_name", "last_name", "email", "segment"],
    "dim_product": ["product_key", "sku", "product_name", "category", "unit_price"],
    "dim_region": ["region_key", "country", "state_province", "city"],
    "dim_channel": ["channel_key", "channel_name"],
}

# Declared maximum text lengths, in characters.
MAX_LENGTHS = {
    "dim_customer": {"customer_id": 20, "first_name": 40, "last_name": 40, "email": 100,
                     "phone": 20, "segment": 30},
    "dim_product": {"sku": 30, "product_name": 120, "category": 40, "subcategory": 40,
                    "brand": 40},
    "dim_region": {"country": 60, "state_province": 60, "city": 60, "region_group": 50},
    "dim_channel": {"channel_name": 30},
}

# Declared integer ranges (the 16-bit quantity column).
INTEGER_RANGES = {"fact_sales": {"quantity": (-32768, 32767)}}

# Primary keys compare exactly; natural (text) keys compare normalised.
PRIMARY_KEYS = {
    "fact_sales": ["fact_sales_key"],
    "dim_customer": ["customer_key"],
    "dim_product": ["product_key"],
    "dim_region": ["region_key"],
    "dim_channel": ["channel_key"],
}
NATURAL_KEYS = {
    "dim_customer": ["customer_id"],
    "dim_product": ["sku"],
    "dim_region": REGION_NATURAL_KEY,
    "dim_channel": ["channel_name"],
}

# Foreign keys: (child table, column, parent table, parent column).
FOREIGN_KEYS = [
    ("fact_sales", "date_key", "dim_date", "date_key"),
    ("fact_sales", "product_key", "dim_product", "product_key"),
    ("fact_sales", "customer_key", "dim_customer", "customer_key"),
    ("fact_sales", "region_key", "dim_region", "region_key"),
    ("fact_sales", "channel_key", "dim_channel", "channel_key"),
    ("dim_customer", "region_key", "dim_region", "region_key"),
]

# Value rules of a sale line; the discount is a fraction.
MAX_DISCOUNT = "0.80"
MIN_FACT_ROWS = 600

WAREHOUSE_TABLES = ["dim_date", "dim_region", "dim_customer", "dim_product", "dim_channel",
                    "fact_sales"]
