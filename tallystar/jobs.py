"""Named jobs: each reads the raw tables under ``root`` and returns a DataFrame.

Every function takes ``(spark, root)``, where ``root`` is the folder holding
one Parquet dataset per raw table (``fact_sales.parquet``, ``dim_customer.parquet``
and so on). Parameters that a deployment would set (the load day, seeds,
sizes, report dates) are keyword arguments; the load day is today by default. Jobs that
publish tables write under the session's shared working folder (see :mod:`tallystar.session`).
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions import money
from tallystar.functions.dates import month_key_of
from tallystar.operators import generate, graph, loading, quality, sampling
from tallystar.operators.calendar import Calendar
from tallystar.plans import analytics, customers, estimates, planning, publish, regions, reports, sales_load, suite, update, warehouse
from tallystar.plans.storage import Warehouse
from tallystar.schema import CUSTOMER_ATTRIBUTES, FACT_BUSINESS_COLUMNS, FACT_PUBLISHED, FACT_QUARANTINE
from tallystar.session import new_run_dir, work_dir
from tallystar.sources import export, fs
from tallystar.sources.tables import Tables, files_version, stream_path, table_path
from tallystar.streaming import customer_stream, fact_stream

CALENDAR_START = dt.date(2023, 1, 1)


def standard_calendar(load_day: dt.date | None = None) -> Calendar:
    """The calendar of a load: every day from its first day to the load day.

    Without a load day, the environment variable ``TALLYSTAR_LOAD_DAY`` (an ISO
    date, for reloads of the past) names it; otherwise it is today.
    """
    if load_day is None:
        fixed = os.environ.get("TALLYSTAR_LOAD_DAY")
        load_day = dt.date.fromisoformat(fixed) if fixed else dt.date.today()
    return Calendar(CALENDAR_START, load_day)


# -- the seven standard reports and their dated variants ---------------------

def table_counts(spark: SparkSession, root: str,
                 load_day: dt.date | None = None) -> DataFrame:
    """Row count of each warehouse table; the calendar counts its days."""
    t = Tables(spark, root)
    return reports.table_counts(spark, {n: t[n] for n in (
        "dim_region", "dim_customer", "dim_product", "dim_channel", "fact_sales")},
        standard_calendar(load_day))


def recent_sales_count(spark: SparkSession, root: str, days: int = 90,
                       load_day: dt.date | None = None) -> DataFrame:
    """Sale lines on calendar days of the last `days` days before the calendar's end."""
    t = Tables(spark, root)
    return reports.recent_sales_count(spark, t["fact_sales"], standard_calendar(load_day), days)


def category_revenue_recent(spark: SparkSession, root: str, days: int = 90,
                            load_day: dt.date | None = None) -> DataFrame:
    """Revenue by category over the calendar's trailing period, highest first."""
    t = Tables(spark, root)
    return reports.category_revenue(spark, t["fact_sales"], t["dim_product"],
                                    standard_calendar(load_day), days)


def category_revenue_all_time(spark: SparkSession, root: str) -> DataFrame:
    """All-time revenue by category, highest first; dates are not checked."""
    t = Tables(spark, root)
    return reports.category_revenue(spark, t["fact_sales"], t["dim_product"])


def category_revenue_as_of(spark: SparkSession, root: str,
                           as_of: dt.date | None = None, days: int = 90,
                           load_day: dt.date | None = None) -> DataFrame:
    """Revenue by category from `days` before `as_of` (today by default) to the calendar's end."""
    t = Tables(spark, root)
    return reports.category_revenue(spark, t["fact_sales"], t["dim_product"],
                                    standard_calendar(load_day), days, as_of=as_of or dt.date.today())


def top_customers(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The `k` largest all-time spenders with name and segment."""
    t = Tables(spark, root)
    return reports.top_customers(t["fact_sales"], t["dim_customer"], k, with_segment=True)


def top_customers_brief(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The `k` largest all-time spenders by id and name only."""
    t = Tables(spark, root)
    return reports.top_customers(t["fact_sales"], t["dim_customer"], k, with_segment=False)


def channel_mix(spark: SparkSession, root: str) -> DataFrame:
    """All-time revenue by region group (the sale's own region) and channel."""
    t = Tables(spark, root)
    return reports.channel_mix(t["fact_sales"], t["dim_region"], t["dim_channel"])


def daily_revenue_recent(spark: SparkSession, root: str, days: int = 7,
                         load_day: dt.date | None = None) -> DataFrame:
    """Revenue per day for the calendar's last day and the days before it."""
    t = Tables(spark, root)
    return reports.daily_revenue(spark, t["fact_sales"], standard_calendar(load_day), days)


def daily_revenue_as_of(spark: SparkSession, root: str,
                        as_of: dt.date | None = None, days: int = 30,
                        load_day: dt.date | None = None) -> DataFrame:
    """Revenue per day from `days` before `as_of` (today by default) to the calendar's end."""
    t = Tables(spark, root)
    return reports.daily_revenue(spark, t["fact_sales"], standard_calendar(load_day), days, as_of=as_of or dt.date.today())


# -- further analytics ------------------------------------------------------------------

def monthly_category_revenue(spark: SparkSession, root: str,
                             load_day: dt.date | None = None) -> DataFrame:
    """Revenue, units and lines by calendar month and category."""
    t = Tables(spark, root)
    return analytics.monthly_category_revenue(spark, t["fact_sales"], t["dim_product"],
                                              standard_calendar(load_day))


def revenue_by_quarter(spark: SparkSession, root: str,
                       load_day: dt.date | None = None) -> DataFrame:
    """Revenue by year and quarter with yearly subtotals and a grand total."""
    t = Tables(spark, root)
    return analytics.revenue_by_quarter(spark, t["fact_sales"], standard_calendar(load_day))


def weekend_revenue(spark: SparkSession, root: str,
                    load_day: dt.date | None = None) -> DataFrame:
    """Weekend against weekday revenue, lines and active days per channel."""
    t = Tables(spark, root)
    return analytics.weekend_revenue(spark, t["fact_sales"], t["dim_channel"],
                                     standard_calendar(load_day))


def segment_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, lines and distinct buyers per customer segment."""
    t = Tables(spark, root)
    return analytics.segment_revenue(t["fact_sales"], t["dim_customer"])


def brand_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and units by category and brand; a null brand is its own group."""
    t = Tables(spark, root)
    return analytics.brand_revenue(t["fact_sales"], t["dim_product"])


def top_products(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The `k` products with the largest revenue, ranked."""
    t = Tables(spark, root)
    return analytics.top_products(t["fact_sales"], t["dim_product"], k)


def customer_purchase_summary(spark: SparkSession, root: str,
                              load_day: dt.date | None = None) -> DataFrame:
    """First and last purchase day, active days, lines and spend per customer."""
    t = Tables(spark, root)
    return analytics.customer_purchase_summary(spark, t["fact_sales"], standard_calendar(load_day))


def region_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and lines per stored region row, from the sale's own region."""
    t = Tables(spark, root)
    return analytics.region_revenue(t["fact_sales"], t["dim_region"])


def channel_daily_revenue(spark: SparkSession, root: str, days: int = 30,
                          load_day: dt.date | None = None) -> DataFrame:
    """Revenue and lines per day and channel over the calendar's trailing days."""
    t = Tables(spark, root)
    return analytics.channel_daily_revenue(spark, t["fact_sales"], t["dim_channel"],
                                           standard_calendar(load_day), days)


def daily_revenue_running_total(spark: SparkSession, root: str,
                                load_day: dt.date | None = None) -> DataFrame:
    """Every calendar day's revenue with running and trailing seven-day sums."""
    t = Tables(spark, root)
    return analytics.daily_revenue_running_total(spark, t["fact_sales"], standard_calendar(load_day))


def product_mix_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Each category's share of each channel's revenue."""
    t = Tables(spark, root)
    return analytics.product_mix_by_channel(t["fact_sales"], t["dim_product"], t["dim_channel"])


def discount_impact(spark: SparkSession, root: str) -> DataFrame:
    """Gross, net and discounted-away revenue by category and discount level."""
    t = Tables(spark, root)
    return analytics.discount_impact(t["fact_sales"], t["dim_product"])


def new_customer_revenue_monthly(spark: SparkSession, root: str,
                                 load_day: dt.date | None = None) -> DataFrame:
    """Monthly buyers and revenue split into first-time and returning customers."""
    t = Tables(spark, root)
    return analytics.new_customer_revenue_monthly(spark, t["fact_sales"], standard_calendar(load_day))


def customer_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Customers holding at least 1% of all lines, with line and revenue shares."""
    t = Tables(spark, root)
    return analytics.customer_concentration(t["fact_sales"])


def revenue_total(spark: SparkSession, root: str) -> DataFrame:
    """All lines, priced lines and total amount, to reconcile the reports."""
    t = Tables(spark, root)
    return analytics.revenue_total(t["fact_sales"])


def late_arrivals(spark: SparkSession, root: str,
                  load_day: dt.date | None = None) -> DataFrame:
    """Lines, late lines and the largest delay per sale month."""
    t = Tables(spark, root)
    return analytics.late_arrivals(spark, t["fact_sales"], standard_calendar(load_day))


def price_drift(spark: SparkSession, root: str) -> DataFrame:
    """Products sold at a price other than their current list price."""
    t = Tables(spark, root)
    return analytics.price_drift(t["fact_sales"], t["dim_product"])


def region_drift(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose sales were booked to a region other than their current one."""
    t = Tables(spark, root)
    return analytics.region_drift(t["fact_sales"], t["dim_customer"])


# -- data quality --------------------------------------------------------------------------

def _warehouse_tables(t: Tables) -> dict[str, DataFrame]:
    return {n: t[n] for n in ("fact_sales", "dim_customer", "dim_product", "dim_region",
                              "dim_channel")}


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Null count of every required column of the warehouse tables."""
    return quality.check_not_null(_warehouse_tables(Tables(spark, root)))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Primary and natural key values held by more than one row."""
    return quality.check_unique(_warehouse_tables(Tables(spark, root)))


def check_references(spark: SparkSession, root: str,
                     load_day: dt.date | None = None) -> DataFrame:
    """Dangling references of the fact's keys and the customer's region."""
    return quality.check_references(spark, _warehouse_tables(Tables(spark, root)),
                                    standard_calendar(load_day))


def check_rules(spark: SparkSession, root: str) -> DataFrame:
    """Sale lines breaking the quantity, price and discount rules."""
    return quality.check_rules(Tables(spark, root)["fact_sales"])


def check_types(spark: SparkSession, root: str) -> DataFrame:
    """Values beyond declared text lengths or the 16-bit quantity range."""
    return quality.check_types(_warehouse_tables(Tables(spark, root)))


def check_min_rows(spark: SparkSession, root: str, minimum: int = 600) -> DataFrame:
    """The fact's row count and whether it is below the volume threshold."""
    return quality.check_min_rows(Tables(spark, root)["fact_sales"], minimum)


def validate_warehouse(spark: SparkSession, root: str,
                       load_day: dt.date | None = None) -> DataFrame:
    """Every non-zero finding of all checks, marked blocking or not."""
    return quality.validate_warehouse(spark, _warehouse_tables(Tables(spark, root)),
                                      standard_calendar(load_day))


def fact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Sale keys that arrived more than once and whether the copies agree."""
    return quality.fact_duplicates(Tables(spark, root)["fact_sales"], FACT_BUSINESS_COLUMNS)


def orphan_sales(spark: SparkSession, root: str,
                 load_day: dt.date | None = None) -> DataFrame:
    """Sale rows with a reference to an unknown day, product, customer, region or channel."""
    t = Tables(spark, root)
    return quality.orphan_sales(spark, t["fact_sales"], t["dim_product"], t["dim_customer"],
                                t["dim_region"], t["dim_channel"], standard_calendar(load_day))


def shared_emails(spark: SparkSession, root: str) -> DataFrame:
    """Emails (trimmed, lower-cased) held by more than one customer row."""
    return quality.shared_emails(Tables(spark, root)["dim_customer"])


def customer_emails(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's standard email and whether the stored one equals it."""
    return quality.customer_emails(Tables(spark, root)["dim_customer"])


def customer_change_report(spark: SparkSession, root: str) -> DataFrame:
    """The attributes each incoming customer change would alter."""
    t = Tables(spark, root)
    return loading.change_report(t["dim_customer"], t["customer_updates"], ["customer_id"],
                                 CUSTOMER_ATTRIBUTES, "customer_key", "customer_id")


def sales_amount(spark: SparkSession, root: str) -> DataFrame:
    """The stored amount of every raw sale line (an error if one overflows)."""
    fact = Tables(spark, root)["fact_sales"]
    return fact.select("fact_sales_key", "loaded_at", money.sales_amount().alias("sales_amount"))


# -- dimension loads (each writes a new table version) ---------------------------------------

def _place(spark: SparkSession, kind: str, root: str, *streamed: str) -> str:
    """The lasting folder of what is made from the raw tables under ``root``.

    A stream's state also belongs to the stored file, if a table it reads is a
    single one: a replaced file is a new stream. Folders only gain files.
    """
    single = [n for n in streamed if not fs.is_directory(spark, table_path(root, n))]
    name = " ".join([root.rstrip("/"), *([files_version(spark, root, single)] if single else [])])
    return work_dir(spark, kind, hashlib.sha1(name.encode("utf-8")).hexdigest()[:16])


def published_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """The warehouse that every load of the raw tables under ``root`` publishes to."""
    return Warehouse(spark, _place(spark, "warehouse", root))


def _raw(spark: SparkSession, root: str) -> warehouse.RawInputs:
    return warehouse.RawInputs.from_tables(Tables(spark, root))


def _warehouse(spark: SparkSession, root: str, into: str | None) -> Warehouse:
    return Warehouse(spark, into) if into else published_warehouse(spark, root)


def _publish_one(spark: SparkSession, root: str, table: str, df: DataFrame) -> DataFrame:
    wh = published_warehouse(spark, root)
    wh.publish({table: wh.write_table(table, df)})
    return wh.read(table)


def _load_dimension(spark: SparkSession, root: str, into: str | None, table: str, source: str,
                    load: Callable[..., DataFrame]) -> DataFrame:
    """Load ``source`` into the published dimension, or the raw one if none is, and publish it."""
    t, wh = Tables(spark, root), _warehouse(spark, root, into)
    loaded = load(warehouse.published_or(wh, table, t[table]), t[source], warehouse.issued_keys(wh, table))
    wh.publish(warehouse.with_issued_keys(wh, table, wh.write_table(table, loaded)))
    return wh.read(table)


def load_channels(spark: SparkSession, root: str, into: str | None = None) -> DataFrame:
    """Add missing channels from the source list to the published ones.

    ``into`` is the root of the warehouse to load into, here and in the next loads;
    by default it is the published one of the raw tables.
    """
    return _load_dimension(spark, root, into, "dim_channel", "channel_names", warehouse.load_channels)


def load_regions(spark: SparkSession, root: str, into: str | None = None) -> DataFrame:
    """Upsert the city list into the published region dimension."""
    return _load_dimension(spark, root, into, "dim_region", "region_updates", warehouse.load_regions)


def upsert_customers(spark: SparkSession, root: str, into: str | None = None) -> DataFrame:
    """Apply customer changes and new customers to the published dimension."""
    return _load_dimension(spark, root, into, "dim_customer", "customer_updates", warehouse.upsert_customers)


def insert_new_customers(spark: SparkSession, root: str, into: str | None = None) -> DataFrame:
    """Add only customers whose id the published dimension lacks."""
    return _load_dimension(spark, root, into, "dim_customer", "customer_updates",
                           warehouse.insert_new_customers)


def assign_customer_keys(spark: SparkSession, root: str, into: str | None = None) -> DataFrame:
    """Keys the next load gives to new customer ids."""
    t, wh = Tables(spark, root), _warehouse(spark, root, into)
    return warehouse.new_customer_keys(warehouse.published_or(wh, "dim_customer", t["dim_customer"]),
                                       t["customer_updates"], warehouse.issued_keys(wh, "dim_customer"))


def load_customer_batches(spark: SparkSession, root: str, into: str | None = None) -> DataFrame:
    """Load each day's customer changes that are not loaded yet, publishing after every day."""
    t, wh = Tables(spark, root), _warehouse(spark, root, into)
    warehouse.CustomerBatches(wh, t["dim_customer"], t["customer_updates"].unionByName(
        t["later_customer_updates"])).load()
    return wh.read("dim_customer")


# -- the fact load and the warehouse build --------------------------------------------------------

def _decisions(spark: SparkSession, t: Tables,
               load_day: dt.date | None = None) -> DataFrame:
    return publish.decide(spark, t.feed(), t["dim_product"], t["dim_customer"], t["dim_region"],
                          t["dim_channel"], standard_calendar(load_day))


def publish_fact_sales(spark: SparkSession, root: str,
                       load_day: dt.date | None = None) -> DataFrame:
    """Publish the deduplicated, validated fact (partitioned by month) and its quarantine."""
    t, wh = Tables(spark, root), published_warehouse(spark, root)
    inputs = warehouse.inputs_of(files_version(spark, root), standard_calendar(load_day))
    decided = _decisions(spark, t, load_day)
    tables = sales_load.write_sales(wh, t.feed(), decided)
    wh.publish(tables, extra=sales_load.loaded_until(t["fact_sales"]), inputs=inputs)
    return wh.read("fact_sales").select(*[f.name for f in FACT_PUBLISHED.fields])


def load_new_sales(spark: SparkSession, root: str, load_day: dt.date | None = None,
                   into: str | None = None) -> DataFrame:
    """Publish the sales that arrived since the last load; one row per month that changed.

    ``into`` is the root of the warehouse to bring up to date, by default the
    published one of the raw tables.
    """
    t, calendar = Tables(spark, root), standard_calendar(load_day)
    wh = _warehouse(spark, root, into)
    if "sales_loaded_until" not in (wh.current() or {}):
        warehouse.WarehouseBuild(spark, _raw(spark, root), wh.root, calendar).run()
    return sales_load.load_new_sales(
        sales_load.SalesLoad(wh, t["fact_sales"], t["dim_product"], t["dim_customer"],
                             t["dim_region"], t["dim_channel"], calendar),
        warehouse.inputs_of(files_version(spark, root), calendar))


def update_warehouse(spark: SparkSession, root: str, load_day: dt.date | None = None,
                     into: str | None = None) -> DataFrame:
    """Bring every published table up to date in one release; one row of changes per table."""
    raw, wh = _raw(spark, root), _warehouse(spark, root, into)
    warehouse.load_if_absent(spark, raw, wh.root, standard_calendar(load_day))
    return update.update_warehouse(wh, raw, Tables(spark, root)["later_customer_updates"],
                                   standard_calendar(load_day))


def quarantine_fact_sales(spark: SparkSession, root: str,
                          load_day: dt.date | None = None) -> DataFrame:
    """Every feed row the fact load does not publish, with the reason (written, then read back)."""
    t, wh = Tables(spark, root), published_warehouse(spark, root)
    decided = _decisions(spark, t, load_day)
    rejected = publish.by_arrival(publish.quarantined_rows(t.feed(), decided))
    q_path = wh.write_table("fact_quarantine", rejected, **publish.QUARANTINE_LAYOUT)
    return spark.read.schema(FACT_QUARANTINE).parquet(q_path).select(*publish.QUARANTINE_COLUMNS)


def quarantine_summary(spark: SparkSession, root: str,
                       load_day: dt.date | None = None) -> DataFrame:
    """Rows the fact load rejects, counted per reason and sale month."""
    t = Tables(spark, root)
    decided = _decisions(spark, t, load_day)
    return publish.quarantine_summary(publish.quarantined_rows(t.feed(), decided))


def write_partitioned_fact(spark: SparkSession, root: str,
                           load_day: dt.date | None = None) -> DataFrame:
    """Publish the fact by month as view ``fact_sales``; report each month folder's rows and revenue."""
    publish_fact_sales(spark, root, load_day).createOrReplaceTempView("fact_sales")
    return (spark.table("fact_sales").groupBy("month_key")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 money.revenue(F.sum("sales_amount")).alias("revenue")))


def published_fact(spark: SparkSession, root: str, load_day: dt.date | None = None) -> DataFrame:
    """The published fact, loaded again only if the raw files or the load day have changed."""
    wh = published_warehouse(spark, root)
    inputs = warehouse.inputs_of(files_version(spark, root), standard_calendar(load_day))
    if not wh.holds(["fact_sales"], inputs):
        return publish_fact_sales(spark, root, load_day)
    return wh.read("fact_sales").select(*[f.name for f in FACT_PUBLISHED.fields])


def read_fact_month(spark: SparkSession, root: str, month_key: int = 202605,
                    load_day: dt.date | None = None) -> DataFrame:
    """One month of the published fact; only that month's folder is read."""
    return published_fact(spark, root, load_day).where(F.col("month_key") == int(month_key))


def build_warehouse(spark: SparkSession, root: str, load_day: dt.date | None = None) -> DataFrame:
    """Rebuild every table from the raw feeds and publish them as one release."""
    return warehouse.build_warehouse(spark, _raw(spark, root), published_warehouse(spark, root).root,
                                     standard_calendar(load_day))


def load_if_absent(spark: SparkSession, root: str, load_day: dt.date | None = None) -> DataFrame:
    """Build the warehouse of ``root`` only if it is missing or incomplete."""
    return warehouse.load_if_absent(spark, _raw(spark, root), published_warehouse(spark, root).root,
                                    standard_calendar(load_day))


def resume_warehouse_load(spark: SparkSession, root: str, warehouse_root: str | None = None,
                          load_day: dt.date | None = None) -> DataFrame:
    """Finish a stopped build of the warehouse (or build it if none is complete)."""
    return warehouse.resume_warehouse_load(
        spark, _raw(spark, root), warehouse_root or published_warehouse(spark, root).root,
        standard_calendar(load_day))


# -- tables for analysis --------------------------------------------------------------------------

def flatten_sales(spark: SparkSession, root: str, load_day: dt.date | None = None) -> DataFrame:
    """Every published sale with its day, product, customer, region and channel, as one wide table."""
    t = Tables(spark, root)
    return _publish_one(spark, root, "sales_wide", customers.flat_sales(
        spark, published_fact(spark, root, load_day), t["dim_product"], t["dim_customer"],
        t["dim_region"], t["dim_channel"], standard_calendar(load_day)))


def customer_retention(spark: SparkSession, root: str, load_day: dt.date | None = None) -> DataFrame:
    """Share of the customers won in each month that buys again in each later month."""
    return customers.customer_retention(spark, Tables(spark, root)["fact_sales"],
                                        standard_calendar(load_day))


def customer_region_history(spark: SparkSession, root: str,
                            load_day: dt.date | None = None) -> DataFrame:
    """Per customer, the regions its sales were booked to, as periods."""
    t = Tables(spark, root)
    return customers.customer_region_history(spark, t["fact_sales"], t["dim_customer"],
                                             standard_calendar(load_day))


def customer_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each customer with the time it held, published as a table."""
    t = Tables(spark, root)
    return _publish_one(spark, root, "customer_history",
                        customers.customer_history(t["dim_customer"], t["customer_updates"]))


def merge_duplicate_customers(spark: SparkSession, root: str) -> DataFrame:
    """Merge records that share a customer id; publish them together with their sales."""
    t, wh = Tables(spark, root), published_warehouse(spark, root)
    keys = customers.surviving_keys(t["dim_customer"])
    merged = customers.merged_customers(t["dim_customer"], t["fact_sales"], keys)
    wh.publish({"merged_customers": wh.write_table("merged_customers", merged),
                "merged_sales": wh.write_table("merged_sales",
                                               customers.merged_sales(t["fact_sales"], keys))})
    return wh.read("merged_customers")


# -- planning ---------------------------------------------------------------------------------

def sales_cube(spark: SparkSession, root: str, load_day: dt.date | None = None) -> DataFrame:
    """Every subtotal by month, category, region group and channel, published as one small table."""
    t = Tables(spark, root)
    return _publish_one(spark, root, "sales_cube", planning.sales_cube(
        published_fact(spark, root, load_day), t["dim_product"], t["dim_region"], t["dim_channel"]))


def customer_value_scores(spark: SparkSession, root: str, load_day: dt.date | None = None) -> DataFrame:
    """How recently, how often and for how much each buyer buys, scored from 1 to 5."""
    return planning.customer_value_scores(published_fact(spark, root, load_day))


def bought_together(spark: SparkSession, root: str, load_day: dt.date | None = None) -> DataFrame:
    """Pairs of product kinds bought by one customer on one day, against chance."""
    return planning.bought_together(published_fact(spark, root, load_day), Tables(spark, root)["dim_product"])


def revenue_forecast(spark: SparkSession, root: str, as_of: dt.date | None = None, days: int = 30,
                     load_day: dt.date | None = None) -> DataFrame:
    """Each category's expected daily revenue after ``as_of`` (the calendar's last day by default)."""
    published_fact(spark, root, load_day)
    return planning.revenue_forecast(spark, sales_load.daily_sales(published_warehouse(spark, root)),
                                     Tables(spark, root)["dim_product"], as_of or standard_calendar(load_day).end, days)


# -- sampling and random lookups --------------------------------------------------------------

def sample_customers_exact(spark: SparkSession, root: str, n: int = 1000,
                           seed: int = 3) -> DataFrame:
    """Exactly `n` customers drawn without replacement from a seed."""
    customer = Tables(spark, root)["dim_customer"]
    return sampling.sample_exact(customer.select("customer_key", "customer_id"), n, seed,
                                 ["customer_key"])


def random_region_lookup(spark: SparkSession, root: str, seed: int = 7) -> DataFrame:
    """One uniformly drawn region for every customer lacking a valid region."""
    t = Tables(spark, root)
    return regions.random_region_lookup(t["dim_customer"], t["dim_region"], seed)


def resolve_sale_region(spark: SparkSession, root: str, seed: int = 11) -> DataFrame:
    """A region for every sale row without one: the customer's, else a drawn one."""
    t = Tables(spark, root)
    return regions.resolve_sale_region(t["fact_sales"], t["dim_customer"], t["dim_region"], seed)


def revenue_by_category_sampled(spark: SparkSession, root: str, rate: float = 0.01,
                                seed: int = 5) -> DataFrame:
    """Category revenue estimated from a seeded Bernoulli sample of lines."""
    t = Tables(spark, root)
    return estimates.revenue_by_category_sampled(t.feed(), t["dim_product"], rate, seed)


# -- approximate analytics --------------------------------------------------------------------

def approx_distinct_customers_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct buying customers per category."""
    t = Tables(spark, root)
    return estimates.approx_distinct_customers_by_category(t["fact_sales"], t["dim_product"])


def approx_distinct_buyers_daily(spark: SparkSession, root: str,
                                 load_day: dt.date | None = None) -> DataFrame:
    """Estimated distinct buying customers per calendar day."""
    t = Tables(spark, root)
    return estimates.approx_distinct_buyers_daily(spark, t["fact_sales"], standard_calendar(load_day))


def approx_sales_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile amount per category."""
    t = Tables(spark, root)
    return estimates.approx_sales_amount_quantiles(t["fact_sales"], t["dim_product"])


def approx_heavy_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers holding at least 1% of all lines, from a bounded-memory sketch."""
    return estimates.approx_heavy_customers(Tables(spark, root)["fact_sales"])


def customer_identity_groups(spark: SparkSession, root: str) -> DataFrame:
    """Customer rows linked through shared emails or phones, transitively."""
    return graph.customer_identity_groups(Tables(spark, root)["dim_customer"])


# -- generation --------------------------------------------------------------------------------

def generate_products(spark: SparkSession, root: str, n: int = 80, seed: int = 1) -> DataFrame:
    """A product dimension sampled from catalog item-brand pairs."""
    t = Tables(spark, root)
    return generate.generate_products(t["catalog_items"], t["catalog_brands"], n, seed)


def generate_customers(spark: SparkSession, root: str, n: int = 400, pool: int = 500,
                       seed: int = 1) -> DataFrame:
    """A customer dimension from name and segment vocabularies."""
    t = Tables(spark, root)
    return generate.generate_customers(spark, t["name_parts"], t["dim_region"], n, pool, seed)


def generate_sales(spark: SparkSession, root: str, n: int = 1_000_000, seed: int = 1,
                   into: str | None = None, log=print, load_day: dt.date | None = None) -> DataFrame:
    """Generate ``n`` sale lines over the given dimensions, append them to a fact and return them.

    ``into`` is the root of the warehouse whose fact grows; the new lines take
    keys after its largest. By default they start a fact of their own, so that
    made-up sales never mix with real ones unasked.
    """
    t, wh = Tables(spark, root), Warehouse(spark, into or new_run_dir(spark, "generated-sales"))
    rows = generate.generate_sales(spark, t["dim_product"], t["dim_customer"], t["dim_region"],
                                   t["dim_channel"], standard_calendar(load_day), n, seed)
    if wh.path("fact_sales"):
        last = wh.read("fact_sales").agg(F.coalesce(F.max("fact_sales_key"), F.lit(0))).first()[0]
        rows = rows.withColumn("fact_sales_key", F.col("fact_sales_key") + F.lit(last))
    written = sales_load.append_sales(wh, rows.withColumn("month_key", month_key_of("date_key")))
    volume = quality.check_min_rows(wh.read("fact_sales")).first()
    if volume["warning"]:
        log(f"warning: the fact holds {volume['row_count']} rows, fewer than 600")
    return written.drop("month_key")


# -- streams -------------------------------------------------------------------------------------

def _stream_fact(spark: SparkSession, root: str,
                 load_day: dt.date | None = None) -> fact_stream.FactStream:
    """Run (or resume) the continuous fact load of ``root`` in its shared state folder.

    A second call restarts the stream from its checkpoint: files already
    processed are skipped and the committed tables are read as they are.
    """
    t = Tables(spark, root)
    state = _place(spark, "fact-stream", root, "fact_sales")
    stream = fact_stream.FactStream(spark, state, t["dim_product"], t["dim_customer"],
                                    t["dim_region"], t["dim_channel"], standard_calendar(load_day))
    stream.run(stream_path(spark, root, "fact_sales"), state + "/_checkpoint")
    return stream


def stream_fact_append(spark: SparkSession, root: str,
                       load_day: dt.date | None = None) -> DataFrame:
    """Load the feed as a stream into the fact; returns the fact after the stream."""
    return _stream_fact(spark, root, load_day).fact()


def stream_daily_revenue(spark: SparkSession, root: str,
                         load_day: dt.date | None = None) -> DataFrame:
    """Daily revenue kept current by the fact stream; returns the final table."""
    return _stream_fact(spark, root, load_day).daily_revenue()


def stream_customer_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Apply customer changes as a stream; returns the dimension after the stream."""
    t = Tables(spark, root)
    state = _place(spark, "customer-stream", root, "customer_updates", "dim_customer")
    stream = customer_stream.CustomerStream(spark, state, t["dim_customer"])
    stream.run(stream_path(spark, root, "customer_updates"), state + "/_checkpoint")
    return stream.current()


def product_sku_codes(spark: SparkSession, root: str) -> DataFrame:
    """Product codes recomputed from category and name rank."""
    return generate.sku_codes(Tables(spark, root)["dim_product"])


# -- export ------------------------------------------------------------------------------------

def export_report(spark: SparkSession, root: str) -> DataFrame:
    """Export the channel mix report as delimited text and return its numbered lines."""
    path = new_run_dir(spark, "exports") + "/channel_mix"
    export.export_report(channel_mix(spark, root), path)
    return export.exported_lines(spark, path)


def report_suite(spark: SparkSession, root: str, load_day: dt.date | None = None) -> DataFrame:
    """Run and export the seven standard reports over one published warehouse version."""
    wh_root = published_warehouse(spark, root).root
    warehouse.load_if_changed(spark, _raw(spark, root), wh_root, standard_calendar(load_day))
    return suite.report_suite(spark, wh_root, new_run_dir(spark, "report-suite"))
