"""From the raw sales feed to the published fact and its quarantine.

Rules. For each ``fact_sales_key`` the earliest-loaded row is the candidate;
if the key's rows differ in any column other than ``loaded_at`` every row of
the key is quarantined as ``conflict``. Otherwise the candidate is published
when it passes, in order: no null business column, a calendar day, known
product, customer, region and channel, quantity 1..32767, price >= 0,
discount 0..0.80, and an amount that fits decimal(12,2). Every other feed
row is quarantined with the first failing reason or ``duplicate``, so
published plus quarantined rows equal the feed.

Plan. Few keys repeat, so only keys are exchanged to find those that do; every other row
decides its own key where it lies. The rows of repeated keys meet in one hash aggregation:
the first row's columns are ``min_by`` over the arrival order and conflicts are found
from the minimum and maximum of row hashes, all with map-side partial
aggregation, so a key repeated millions of times costs one buffer per task
before the shuffle. Reference checks use :mod:`tallystar.operators.references`, which
joins only the distinct missing keys back, by broadcast when their count
proves them small. The decisions are therefore not kept: each output works them out
again while it reads the feed, and only the writes exchange whole rows.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.dates import month_key_of, ntz_micros
from tallystar.functions.money import amount_exact, revenue, sales_amount, try_sales_amount
from tallystar.operators.calendar import MAX_BROADCAST_DAYS, Calendar
from tallystar.operators.references import few_in_place, flag_missing_many
from tallystar.schema import FACT_BUSINESS_COLUMNS, FACT_FEED, FACT_PUBLISHED, MAX_DISCOUNT
from tallystar.session import materialize

REASONS = ["null", "date", "product", "customer", "region", "channel", "quantity", "price",
           "discount", "overflow"]

FEED_COLUMNS = [f.name for f in FACT_FEED.fields]
POSITION = ["_row_file", "_row_pos"]
QUARANTINE_COLUMNS = FEED_COLUMNS[:-1] + ["loaded_at", "reason"]

#: How the fact and its companions are stored: daily totals by month, the quarantine by month of arrival, the
#: ledger of published keys by ranges of so many keys.
FACT_LAYOUT = {"partition_by": ["month_key"], "sort_within": ["date_key", "customer_key", "fact_sales_key"]}
QUARANTINE_LAYOUT = {"partition_by": ["arrival_month"], "sort_within": ["fact_sales_key", "loaded_at"]}
DAILY_LAYOUT = {"partition_by": ["month_key"], "sort_within": ["date_key", "product_key"]}
LEDGER_LAYOUT = {"partition_by": ["key_range"], "sort_within": ["fact_sales_key"]}
KEYS_IN_RANGE = 10_000_000
#: Sale keys that one task counts at once, about 50 MB.
KEYS_IN_PART = 500_000


def _body_hashes() -> list[Column]:
    """Two independent hashes of a row's business columns, nulls made explicit."""
    parts = []
    for c in FACT_BUSINESS_COLUMNS:
        parts += [F.col(c).isNull(), F.col(c)]
    return [F.xxhash64(*parts), F.hash(*parts).cast("long")]


def first_rows(feed: DataFrame, position: list[str] = POSITION,
               by: tuple[str, ...] = ("fact_sales_key",)) -> DataFrame:
    """One row per key: its first-arriving row, its copy count and a conflict flag.

    The candidate is the row with the earliest ``loaded_at``. A key is in
    conflict when its rows differ outside ``loaded_at``, detected by two
    independent 64- and 32-bit row hashes (a miss needs both to collide), so
    rows of a key loaded at the same instant are either identical or a conflict.

    ``_first_id`` identifies the candidate row (a 64-bit hash of its stored
    position) so exactly one of several identical copies counts as checked.
    Every aggregate keeps a fixed-width buffer, so the plan is a hash
    aggregation with map-side partial aggregation: a key repeated millions
    of times costs one buffer per task.
    """
    ordered = (feed.withColumn("_order", ntz_micros("loaded_at"))
               .withColumn("_row_id", F.xxhash64(*[F.col(c) for c in position])))
    h1, h2 = _body_hashes()
    first_of = [F.min_by(c, "_order").alias(c) for c in FEED_COLUMNS if c not in by]
    return (ordered.groupBy(*by)
            .agg(*first_of, F.min_by("_row_id", "_order").alias("_first_id"),
                 F.count(F.lit(1)).alias("copies"),
                 ((F.min(h1) != F.max(h1)) | (F.min(h2) != F.max(h2))).alias("conflict")))


def first_arrivals(feed: DataFrame, position: list[str] = POSITION) -> DataFrame:
    """Like :func:`first_rows`, but only rows that share a key's earliest ``loaded_at`` can conflict.

    A continuous load decides a key by them and never by what arrives later.
    """
    instants = first_rows(feed, position, by=("fact_sales_key", "loaded_at"))
    order = ntz_micros("loaded_at")
    first_of = [F.min_by(c, order).alias(c) for c in instants.columns
                if c not in ("fact_sales_key", "copies")]
    return instants.groupBy("fact_sales_key").agg(*first_of, F.sum("copies").alias("copies"))


def repeated_keys(feed: DataFrame, keys_in_part: int = KEYS_IN_PART) -> DataFrame:
    """The keys that several rows of ``feed`` share.

    Most keys occur once, so counting them before the exchange would only fill memory and
    spill. They are exchanged as they are, into parts whose number grows with the feed, and each
    part counts its own few.
    """
    keys = feed.select("fact_sales_key").where("fact_sales_key IS NOT NULL")
    parts = -(-feed.count() // keys_in_part) or 1
    return (keys.repartition(parts, "fact_sales_key").groupBy("fact_sales_key")
            .agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("fact_sales_key"))


def candidates(feed: DataFrame, position: list[str] = POSITION,
               first: Callable[[DataFrame, list[str]], DataFrame] = first_rows) -> DataFrame:
    """The rows of ``first`` for every key, and every row without a key.

    Only rows of repeated keys are grouped, and the outcome is stored. A row whose key
    occurs once is that key's candidate as it is, and so is a row without one, to be rejected.
    """
    repeated = few_in_place(materialize(repeated_keys(feed)))
    several = materialize(first(feed.join(repeated, "fact_sales_key", "left_semi"), position))
    alone = (feed.join(repeated, "fact_sales_key", "left_anti")
             .withColumns({"_first_id": F.xxhash64(*[F.col(c) for c in position]),
                           "copies": F.lit(1).cast("long"), "conflict": F.lit(False)}))
    return alone.select(several.columns).unionAll(several)


def check_candidates(spark: SparkSession, candidates: DataFrame, product: DataFrame,
                     customer: DataFrame, region: DataFrame, channel: DataFrame,
                     calendar: Calendar) -> DataFrame:
    """Add ``reason``: null for a row that passes every rule, else the first failure."""
    cal = calendar.frame(spark).select("date_key", F.lit(True).alias("_day"))
    if calendar.days <= MAX_BROADCAST_DAYS:
        cal = F.broadcast(cal)
    checked = candidates.join(cal, "date_key", "left")
    checked = flag_missing_many(checked, [
        ("product_key", product, "product_key", "_no_product"),
        ("customer_key", customer, "customer_key", "_no_customer"),
        ("region_key", region, "region_key", "_no_region"),
        ("channel_key", channel, "channel_key", "_no_channel")])
    any_null = F.lit(False)
    for c in FACT_BUSINESS_COLUMNS:
        any_null = any_null | F.col(c).isNull()
    amount = amount_exact()
    rules: list[tuple[Column, str]] = [
        (any_null, "null"),
        (F.col("_day").isNull(), "date"),
        (F.col("_no_product"), "product"),
        (F.col("_no_customer"), "customer"),
        (F.col("_no_region"), "region"),
        (F.col("_no_channel"), "channel"),
        (~F.col("quantity").between(1, 32767), "quantity"),
        (F.col("unit_price") < 0, "price"),
        ((F.col("discount") < 0) | (F.col("discount") > F.lit(Decimal(MAX_DISCOUNT))), "discount"),
        (amount.isNotNull() & try_sales_amount().isNull(), "overflow"),
    ]
    reason = F.when(F.col("conflict"), F.lit("conflict"))
    for cond, name in rules:
        reason = reason.when(cond, F.lit(name))
    return checked.withColumn("reason", reason).drop(
        "_day", "_no_product", "_no_customer", "_no_region", "_no_channel")


def decide(spark: SparkSession, feed: DataFrame, product: DataFrame, customer: DataFrame,
           region: DataFrame, channel: DataFrame, calendar: Calendar) -> DataFrame:
    """The checked candidate of every key, and every row without a key.

    They are read from the feed again for each use; rows that are few and used often may
    be persisted. Call :func:`release` when done with them.
    """
    return check_candidates(spark, candidates(feed), product, customer, region, channel, calendar)


def release(decisions: DataFrame) -> None:
    """Drop decisions that were persisted once all outputs are written."""
    decisions.unpersist()


def published_rows(decisions: DataFrame) -> DataFrame:
    """Candidates that passed, in the published fact's layout."""
    ok = decisions.where(F.col("reason").isNull())
    return ok.select(
        "fact_sales_key", "date_key", "product_key", "customer_key", "region_key", "channel_key",
        F.col("quantity").cast("smallint").alias("quantity"), "unit_price", "discount",
        sales_amount().alias("sales_amount"), month_key_of("date_key").alias("month_key"),
    ).select(*[F.col(f.name).cast(f.dataType) for f in FACT_PUBLISHED.fields])


def daily_totals(fact: DataFrame) -> DataFrame:
    """Revenue and sale lines of each product and day.

    Reports by day or product take these few rows in place of the fact. They are kept by
    product, not category, as a product can move to another category.
    """
    return fact.groupBy("month_key", "date_key", "product_key").agg(
        revenue(F.sum("sales_amount")).alias("sales_amount"), F.count(F.lit(1)).alias("sale_rows"))


def key_range() -> Column:
    """The part of the ledger that a sale key belongs to."""
    return F.floor(F.col("fact_sales_key") / KEYS_IN_RANGE).cast("long")


def published_keys(decisions: DataFrame) -> DataFrame:
    """The ledger's rows: every published key with its month and its row's arrival."""
    return decisions.where(F.col("reason").isNull()).select(
        "fact_sales_key", month_key_of("date_key").alias("month_key"), "loaded_at",
        key_range().alias("key_range"))


def by_arrival(quarantined: DataFrame) -> DataFrame:
    """Quarantined rows with the month in which they arrived, as they are stored."""
    month = F.year("loaded_at") * 100 + F.month("loaded_at")
    return quarantined.withColumn("arrival_month", F.coalesce(month, F.lit(0)).cast("int"))


def quarantined_rows(feed: DataFrame, decisions: DataFrame, position: list[str] = POSITION,
                     later_conflict: bool = True) -> DataFrame:
    """Every feed row not published, with its reason.

    Without ``later_conflict``, only the first arrivals of a key in conflict are
    marked so, and later ones count as duplicates.

    A key's only row is its candidate, as is each row without a key, so the feed meets the
    decisions on repeated keys alone.
    """
    alone = decisions.where("copies = 1 AND reason IS NOT NULL")
    verdict = materialize(decisions.where("copies > 1").select(
        "fact_sales_key", "conflict", F.col("reason").alias("_reason"), "_first_id",
        F.col("loaded_at").alias("_first_at")))
    repeated = few_in_place(verdict.select("fact_sales_key"))
    row_id = F.xxhash64(*[F.col(c) for c in position])
    in_conflict = F.col("conflict")
    if not later_conflict:
        in_conflict = in_conflict & F.col("loaded_at").eqNullSafe(F.col("_first_at"))
    reason = (F.when(in_conflict, F.lit("conflict"))
              .when(~F.col("conflict") & (row_id == F.col("_first_id")), F.col("_reason"))
              .otherwise(F.lit("duplicate")))
    return (feed.join(repeated, "fact_sales_key", "left_semi").join(verdict, "fact_sales_key")
            .withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select(*QUARANTINE_COLUMNS).unionAll(alone.select(*QUARANTINE_COLUMNS)))


# -- reference SQL (DuckDB) ---------------------------------------------------------------
# The publish rules restated in SQL over the raw tables registered as views.

_CAL_KEYS_SQL = ("SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key "
                 "FROM range(DATE '2023-01-01', DATE '2026-07-01', INTERVAL 1 DAY) t(d)")
_BODY_SQL = ("(fact_sales_key, date_key, product_key, customer_key, region_key, channel_key, "
             "quantity, unit_price, discount)")
_AMOUNT_SQL = "ROUND(CAST(quantity AS DECIMAL(10,0)) * unit_price * (1 - discount), 2)"
_REASON_SQL = f"""CASE
  WHEN fact_sales_key IS NULL OR date_key IS NULL OR product_key IS NULL OR customer_key IS NULL
       OR region_key IS NULL OR channel_key IS NULL OR quantity IS NULL OR unit_price IS NULL
       OR discount IS NULL THEN 'null'
  WHEN date_key NOT IN ({_CAL_KEYS_SQL}) THEN 'date'
  WHEN product_key NOT IN (SELECT product_key FROM dim_product) THEN 'product'
  WHEN customer_key NOT IN (SELECT customer_key FROM dim_customer) THEN 'customer'
  WHEN region_key NOT IN (SELECT region_key FROM dim_region) THEN 'region'
  WHEN channel_key NOT IN (SELECT channel_key FROM dim_channel) THEN 'channel'
  WHEN quantity NOT BETWEEN 1 AND 32767 THEN 'quantity'
  WHEN unit_price < 0 THEN 'price'
  WHEN discount < 0 OR discount > 0.80 THEN 'discount'
  WHEN abs({_AMOUNT_SQL}) >= 10000000000 THEN 'overflow'
END"""

_NUMBERED_SQL = f"""
WITH k AS (SELECT fact_sales_key AS key, count(DISTINCT {_BODY_SQL}) AS versions
           FROM fact_sales GROUP BY 1),
numbered AS (
  SELECT f.*, k.versions,
         row_number() OVER (PARTITION BY f.fact_sales_key ORDER BY f.loaded_at) AS rn
  FROM fact_sales f JOIN k ON k.key = f.fact_sales_key)
"""

PUBLISH_FACT_SALES_SQL = _NUMBERED_SQL + f"""
SELECT fact_sales_key, date_key, product_key, customer_key, region_key, channel_key,
       CAST(quantity AS SMALLINT) AS quantity, unit_price, discount,
       CAST({_AMOUNT_SQL} AS DECIMAL(12,2)) AS sales_amount,
       CAST(date_key // 100 AS INTEGER) AS month_key
FROM numbered WHERE versions = 1 AND rn = 1 AND ({_REASON_SQL}) IS NULL
"""

QUARANTINE_FACT_SALES_SQL = _NUMBERED_SQL + f"""
SELECT * FROM (
  SELECT fact_sales_key, date_key, product_key, customer_key, region_key, channel_key, quantity,
         unit_price, discount, loaded_at,
         CASE WHEN versions > 1 THEN 'conflict' WHEN rn > 1 THEN 'duplicate'
              ELSE {_REASON_SQL} END AS reason
  FROM numbered)
WHERE reason IS NOT NULL
"""

SALES_AMOUNT_SQL = f"""
SELECT fact_sales_key, loaded_at, CAST({_AMOUNT_SQL} AS DECIMAL(12,2)) AS sales_amount
FROM fact_sales
"""

WRITE_PARTITIONED_FACT_SQL = f"""
SELECT month_key, CAST(count(*) AS BIGINT) AS row_count,
       CAST(sum(sales_amount) AS DECIMAL(22,2)) AS revenue
FROM ({PUBLISH_FACT_SALES_SQL}) GROUP BY month_key
"""

READ_FACT_MONTH_SQL = f"SELECT * FROM ({PUBLISH_FACT_SALES_SQL}) WHERE month_key = 202605"

# The continuous load decides a key by its earliest arrivals only.
_ARRIVAL_SQL = f"""
WITH earliest AS (
  SELECT * FROM fact_sales
  QUALIFY loaded_at = min(loaded_at) OVER (PARTITION BY fact_sales_key)),
k AS (SELECT fact_sales_key AS key FROM earliest
      GROUP BY 1 HAVING count(DISTINCT {_BODY_SQL}) = 1),
numbered AS (
  SELECT f.*, row_number() OVER (PARTITION BY f.fact_sales_key) AS rn
  FROM earliest f JOIN k ON k.key = f.fact_sales_key)
"""

STREAM_FACT_APPEND_SQL = _ARRIVAL_SQL + f"""
SELECT fact_sales_key, date_key, product_key, customer_key, region_key, channel_key,
       CAST(quantity AS SMALLINT) AS quantity, unit_price, discount,
       CAST({_AMOUNT_SQL} AS DECIMAL(12,2)) AS sales_amount,
       CAST(date_key // 100 AS INTEGER) AS month_key
FROM numbered WHERE rn = 1 AND ({_REASON_SQL}) IS NULL
"""

STREAM_DAILY_REVENUE_SQL = f"""
SELECT strptime(CAST(date_key AS VARCHAR), '%Y%m%d')::DATE AS full_date,
       CAST(sum(sales_amount) AS DECIMAL(22,2)) AS revenue, CAST(count(*) AS BIGINT) AS sale_rows
FROM ({STREAM_FACT_APPEND_SQL}) GROUP BY 1
"""


def quarantine_summary(quarantined: DataFrame) -> DataFrame:
    """Rejected feed rows per reason and sale month, with their first and last arrival.

    Rows whose day is not a real date keep their ``date_key`` month; null
    days form their own group.
    """
    return (quarantined.groupBy("reason", month_key_of("date_key").alias("month_key"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.min("loaded_at").alias("first_loaded_at"),
                 F.max("loaded_at").alias("last_loaded_at")))


QUARANTINE_SUMMARY_SQL = f"""
SELECT reason, CAST(date_key // 100 AS INTEGER) AS month_key, CAST(count(*) AS BIGINT) AS rows,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM ({QUARANTINE_FACT_SALES_SQL}) GROUP BY 1, 2
"""


def default_discount(feed: DataFrame) -> DataFrame:
    """Load sale lines from a feed that may omit the discount column.

    An omitted column means no discount (0.00); a discount column that is
    present but null is kept null, so such rows still fail validation.
    """
    if "discount" not in feed.columns:
        feed = feed.withColumn("discount", F.lit(Decimal("0.00")).cast("decimal(5,2)"))
    return feed.select("fact_sales_key", "loaded_at", "discount",
                       sales_amount().alias("sales_amount"))
