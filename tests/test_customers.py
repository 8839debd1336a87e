import datetime as dt

from pyspark.sql import functions as F

from tallystar import jobs
from tallystar.operators.calendar import Calendar
from tallystar.plans import customers
from tallystar.sources.tables import Tables

YEAR = Calendar(dt.date(2025, 1, 1), dt.date(2025, 12, 31))


def day(month, number):
    return dt.date(2025, month, number)


def test_retention(spark):
    sales = spark.createDataFrame(
        [(1, 20250110), (1, 20250111), (1, 20250301), (2, 20250131), (3, 20250205), (1, 20260101),
         (4, 20250230)], "customer_key long, date_key int")
    rows = customers.customer_retention(spark, sales, YEAR).collect()
    assert sorted(map(tuple, rows)) == [(202501, 0, 2, 1.0), (202501, 2, 1, 0.5), (202502, 0, 1, 1.0)]


def test_region_periods_end_only_on_sale_days_elsewhere(spark):
    sales = spark.createDataFrame(
        [(1, 5, 20250101), (1, 5, 20250110), (1, 5, 20250110), (1, 6, 20250110), (1, 6, 20250111),
         (1, 5, 20250120), (2, 5, 20250101), (2, None, 20250102)],
        "customer_key long, region_key long, date_key int")
    known = spark.createDataFrame([(1, 5)], "customer_key long, region_key long")
    rows = customers.customer_region_history(spark, sales, known, YEAR).collect()
    assert sorted(map(tuple, rows)) == [
        (1, 5, day(1, 1), day(1, 10), 2, 3, True), (1, 5, day(1, 20), day(1, 20), 1, 1, True),
        (1, 6, day(1, 10), day(1, 11), 2, 2, False), (2, 5, day(1, 1), day(1, 1), 1, 1, None)]


def person(name, phone=None):
    return name, "Last", "mail", phone, "Trade", 1


ATTRIBUTES = ("first_name string, last_name string, email string, phone string, segment string, "
              "region_key long")


def test_history_keeps_each_version(spark):
    stored = spark.createDataFrame([(7, "A-1", *person("Ann")), (8, "a-1 ", *person("Bea"))],
                                   f"customer_key long, customer_id string, {ATTRIBUTES}")
    t1, t2, t3 = (dt.datetime(2025, 1, d) for d in (1, 2, 3))
    changes = spark.createDataFrame(
        [("a-1", *person("Ann"), t1), ("A-1", *person("Cat", "1"), t2), ("A-1", *person("Cat"), t2),
         ("N-1", *person("New"), t2), ("n-1", *person("New"), t3), ("n-1", *person("Newer"), t3)],
        f"customer_id string, {ATTRIBUTES}, updated_at timestamp_ntz")
    rows = customers.customer_history(stored, changes).collect()
    got = {(r.customer_key, r.customer_id, r.first_name, r.phone, r.valid_from, r.valid_to) for r in rows}
    assert len(rows) == len(got) and got == {
        (7, "A-1", "Ann", None, None, t2), (7, "A-1", "Cat", "1", t2, None),
        (8, "a-1 ", "Bea", None, None, t1), (8, "a-1 ", "Ann", None, t1, t2),
        (8, "a-1 ", "Cat", "1", t2, None),
        (None, "N-1", "New", None, t2, t3), (None, "N-1", "Newer", None, t3, None)}


def test_merged_customers_take_over_sales(spark):
    stored = spark.createDataFrame([(3, "x"), (1, "X "), (2, "y"), (4, None), (5, None)], "customer_key long, customer_id string")
    sales = spark.createDataFrame([(10, 3), (11, 3), (12, 1), (13, 99)], "fact_sales_key long, customer_key long")
    keys = customers.surviving_keys(stored)
    assert sorted(map(tuple, customers.merged_customers(stored, sales, keys).collect())) == [
        (1, "X ", 2, 3), (2, "y", 1, 0), (4, None, 1, 0), (5, None, 1, 0)]
    assert sorted(map(tuple, customers.merged_sales(sales, keys).collect())) == [
        (10, 1), (11, 1), (12, 1), (13, 99)]


def test_wide_sales_keep_every_published_sale(spark, small_root):
    wide = jobs.flatten_sales(spark, small_root)
    fact = jobs.published_fact(spark, small_root)
    same = ["fact_sales_key", "quantity", "unit_price", "discount", "sales_amount"]
    assert wide.select(same).exceptAll(fact.select(same)).count() == 0
    assert wide.count() == fact.count()
    assert wide.where(F.dayofweek("full_date") != F.col("day_of_week")).count() == 0
    merged = jobs.merge_duplicate_customers(spark, small_root).agg(F.sum("merged_rows")).first()[0]
    assert merged == Tables(spark, small_root)["dim_customer"].count()
