"""Loads that build on what is published: new sales, customer batches, whole updates."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallystar import jobs
from tallystar.plans import publish, reports, sales_load, warehouse
from tallystar.plans.storage import Draft, Warehouse, parts_of
from tallystar.schema import (
    CUSTOMER_ATTRIBUTES,
    CUSTOMER_UPDATES,
    DAILY_SALES,
    DIM_CHANNEL,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_REGION,
    FACT_FEED,
)
from tallystar.session import new_run_dir
from tallystar.sources import fs
from tallystar.sources.tables import Tables, with_row_position
from tests.helpers import assert_same, duck, rows_of_duck, rows_of_spark


def sale(key, day, loaded, quantity=1, customer=1):
    price = Decimal("10.00")
    return (key, day, 1, customer, 1, 1, quantity, price, Decimal("0.00"), dt.datetime(2026, *loaded))


#: Made-up sales as they arrived in three loads.
FIRST = [sale(1, 20260105, (1, 6)), sale(2, 20260210, (2, 11)), sale(3, 20260310, (3, 11)),
         sale(4, 20260702, (3, 12)), sale(None, 20260310, (3, 12)), sale(5, 20260311, (3, 12), customer=9)]
SECOND = [sale(6, 20260106, (4, 1)),                          # late, for an old month
          sale(2, 20260210, (4, 2), quantity=2),              # differs from the published copy
          sale(3, 20260310, (4, 2)), sale(7, 20260401, (4, 2)), sale(7, 20260401, (4, 3)),
          sale(None, 20260401, (4, 3))]
THIRD = [sale(8, 20260703, (7, 3)), sale(2, 20260210, (7, 3)), sale(7, 20260401, (7, 4), quantity=3)]


@pytest.fixture
def dims(spark):
    customer = (1, "CUST-1", "A", "B", "a@b", None, "Trade", 1)
    return (spark.createDataFrame([(1, "S-1", "P", "C", None, None, Decimal("10.00"))], DIM_PRODUCT),
            spark.createDataFrame([customer], DIM_CUSTOMER),
            spark.createDataFrame([(1, "L", "A", "Alpha", "West")], DIM_REGION),
            spark.createDataFrame([(1, "Web")], DIM_CHANNEL))


def feed(spark, rows):
    path = new_run_dir(spark, "test-feed")
    spark.createDataFrame(rows, FACT_FEED).write.parquet(path)
    return with_row_position(spark.read.schema(FACT_FEED).parquet(path))


def stored(wh):
    tables = {"fact_sales": None, "daily_sales": None, "fact_quarantine": publish.QUARANTINE_COLUMNS}
    return [sorted(map(str, wh.read(t).select(*(c or ["*"])).collect())) for t, c in tables.items()]


def in_full(spark, rows, dims, calendar):
    wh, all_rows = Warehouse(spark, new_run_dir(spark, "test-full")), feed(spark, rows)
    decided = publish.decide(spark, all_rows, *dims, calendar)
    wh.publish(sales_load.write_sales(wh, all_rows, decided) | {"dim_date": wh.write_table("dim_date", calendar.frame(spark))},
               extra=sales_load.loaded_until(all_rows))
    return wh


def test_new_sales_leave_the_fact_as_a_full_load_would(spark, dims):
    june, july = jobs.standard_calendar(dt.date(2026, 6, 30)), jobs.standard_calendar(dt.date(2026, 7, 15))
    wh = in_full(spark, FIRST, dims, june)
    before = parts_of(spark, wh.path("fact_sales"))

    load = sales_load.SalesLoad(wh, feed(spark, FIRST + SECOND), *dims, june)
    report = sorted(map(tuple, sales_load.load_new_sales(load).collect()))
    assert report == [(202601, 1, 0, 2, Decimal("20.00")), (202602, 0, 1, 0, Decimal("0.00")),
                      (202604, 1, 0, 1, Decimal("10.00"))]
    assert stored(wh) == stored(in_full(spark, FIRST + SECOND, dims, june))
    after = parts_of(spark, wh.path("fact_sales"))
    assert after["202603"] == before["202603"] and after["202601"] != before["202601"]
    assert "202602" not in after

    # The calendar grows, a dimension row arrives, and a withdrawn sale stays withdrawn.
    product, customer, region, channel = dims
    grown = (product, customer.union(customer.withColumn("customer_key", F.lit(9).cast("long"))), region, channel)
    everything = feed(spark, FIRST + SECOND + THIRD)
    load = sales_load.SalesLoad(wh, everything, *grown, july)
    report = sorted(map(tuple, sales_load.load_new_sales(load).collect()))
    assert [r[:4] for r in report] == [(202603, 1, 0, 2), (202604, 0, 1, 0), (202607, 2, 0, 2)]
    assert stored(wh) == stored(in_full(spark, FIRST + SECOND + THIRD, grown, july))
    assert wh.read("dim_date").count() == july.days

    # Nothing new: the same report, and no new release.
    release = wh.current()
    again = sales_load.load_new_sales(sales_load.SalesLoad(wh, everything, *grown, july))
    assert sorted(map(tuple, again.collect())) == report and wh.current() == release


def test_a_load_reads_the_feed_once(spark, dims):
    june = jobs.standard_calendar(dt.date(2026, 6, 30))
    wh, read = in_full(spark, FIRST, dims, june), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = feed(spark, FIRST + SECOND).select(*FACT_FEED.names).mapInArrow(counted, FACT_FEED)
    sales_load.load_new_sales(sales_load.SalesLoad(wh, rows, *dims, june))
    assert read.value == len(FIRST + SECOND)
    assert wh.current()["sales_loaded_until"] == "2026-04-03 00:00:00"
    assert stored(wh) == stored(in_full(spark, FIRST + SECOND, dims, june))


def test_daily_totals_follow_appended_sales(spark, dims):
    calendar = jobs.standard_calendar(dt.date(2026, 6, 30))
    wh = in_full(spark, FIRST, dims, calendar)
    more = wh.read("fact_sales").where("month_key = 202603").withColumn("fact_sales_key", F.lit(90).cast("long"))
    sales_load.append_sales(wh, more)
    fact, daily = wh.read("fact_sales"), sales_load.daily_sales(wh)
    assert daily.columns == DAILY_SALES.names
    for days in (7, 120, 400):
        assert (reports.recent_sales_count(spark, daily, calendar, days).collect()
                == reports.recent_sales_count(spark, fact, calendar, days).collect())
        assert (reports.category_revenue(spark, daily, dims[0], calendar, days).collect()
                == reports.category_revenue(spark, fact, dims[0], calendar, days).collect())
        assert (reports.daily_revenue(spark, daily, calendar, days).collect()
                == reports.daily_revenue(spark, fact, calendar, days).collect())


def change(customer, day, name, hour=1):
    return (customer, name, "B", "a@b", None, "Trade", None, dt.datetime(2026, 7, day, hour))


def test_customers_keep_their_keys_over_many_batches(spark):
    # Made-up customers.
    wh = Warehouse(spark, new_run_dir(spark, "test-batches"))
    given = spark.createDataFrame([(5, "C-5", "Old", "B", "a@b", None, "Trade", 1)], DIM_CUSTOMER)
    rows = [change("c-5 ", 1, "New"), change("C-9", 1, "Nine"), change("C-7", 1, "Seven"),
            change("C-7", 1, "Later", 2), change("C-1", 2, "One"), change("c-9", 2, "Ninth")]

    def load(changes):
        batches = warehouse.CustomerBatches(wh, given, spark.createDataFrame(changes, CUSTOMER_UPDATES))
        loaded = batches.load()
        return loaded, {r[0]: (r[1], r[2]) for r in wh.read("dim_customer").collect()}

    assert load(rows[:4]) == (True, {5: ("C-5", "New"), 6: ("C-7", "Later"), 7: ("C-9", "Nine")})
    both = {5: ("C-5", "New"), 6: ("C-7", "Later"), 7: ("C-9", "Ninth"), 8: ("C-1", "One")}
    assert load(rows) == (True, both)
    assert load([*rows, change("C-5", 1, "Too late")]) == (False, both)

    # Even a dimension that starts over gives every customer its key back, and no other customer.
    wh.publish({"dim_customer": wh.write_table("dim_customer", given)}, extra={"customer_batches": []})
    assert load([change("C-1", 3, "One"), change("C-0", 3, "Zero")]) == (
        True, {5: ("C-5", "Old"), 8: ("C-1", "One"), 9: ("C-0", "Zero")})


def test_dimension_loads_build_on_the_published_rows(spark, small_root):
    root = new_run_dir(spark, "test-loads")
    first = {r[0]: tuple(r) for r in jobs.upsert_customers(spark, small_root, into=root).collect()}
    second = {r[0]: tuple(r) for r in jobs.insert_new_customers(spark, small_root, into=root).collect()}
    assert first == second
    assert jobs.assign_customer_keys(spark, small_root, into=root).isEmpty()
    regions = rows_of_spark(jobs.load_regions(spark, small_root, into=root))
    assert_same(rows_of_spark(jobs.load_regions(spark, small_root, into=root)), regions)


@pytest.mark.parametrize("job, sql", [
    (jobs.load_customer_batches, warehouse.LOAD_CUSTOMER_BATCHES_SQL),
    (jobs.upsert_customers, warehouse.UPSERT_CUSTOMERS_SQL),
    (jobs.load_channels, warehouse.LOAD_CHANNELS_SQL)])
def test_first_loads_match_sql(spark, small_root, job, sql):
    got = job(spark, small_root, into=new_run_dir(spark, "test-loads"))
    assert_same(rows_of_spark(got), rows_of_duck(duck(small_root), sql))


def test_an_update_is_published_whole_or_not_at_all(spark, small_root, monkeypatch):
    root = new_run_dir(spark, "test-update")
    raw = warehouse.RawInputs.from_tables(Tables(spark, small_root))
    raw.feed = raw.feed.where("loaded_at < timestamp_ntz'2026-06-20'")
    warehouse.WarehouseBuild(spark, raw, root, jobs.standard_calendar()).run()
    wh = Warehouse(spark, root)
    before = wh.current()

    def fail(*_):
        raise RuntimeError("source unavailable")

    with monkeypatch.context() as patched:
        patched.setattr(sales_load.SalesLoad, "run", fail)
        with pytest.raises(RuntimeError):
            jobs.update_warehouse(spark, small_root, dt.date(2026, 7, 15), root)
    assert wh.current() == before

    day = dt.date(2026, 7, 15)
    report = {r[0]: tuple(r[1:]) for r in jobs.update_warehouse(spark, small_root, day, root).collect()}
    assert len(fs.list_names(spark, f"{root}/manifests")) == 2
    assert report["dim_date"] == (15, 0, 0, 1292) and report["fact_sales"][0] > 0
    assert report["fact_sales"][3] == wh.read("fact_sales").count()
    customers = wh.read("dim_customer").select("customer_key", "customer_id", *CUSTOMER_ATTRIBUTES)
    assert_same(rows_of_spark(customers), rows_of_duck(duck(small_root), warehouse.LOAD_CUSTOMER_BATCHES_SQL))
    again = {r[0]: tuple(r[1:]) for r in jobs.update_warehouse(spark, small_root, day, root).collect()}
    assert again == report and len(fs.list_names(spark, f"{root}/manifests")) == 2


def test_a_draft_is_read_only_by_its_own_loads(spark):
    wh = Warehouse(spark, new_run_dir(spark, "test-draft"))
    draft = Draft(wh)
    draft.publish({"t": draft.write_table("t", spark.range(3).toDF("id"))})
    assert draft.read("t").count() == 3 and wh.current() is None
    draft.release()
    assert wh.read("t").count() == 3
    assert os.path.basename(wh.path("t")).startswith("load=")
