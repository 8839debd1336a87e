"""Seven hand-made sales that pin period boundaries, ties, null groups and rounding."""

import datetime as dt
from decimal import Decimal as D

import pytest

from tallystar.operators.calendar import Calendar
from tallystar.plans import reports
from tallystar.schema import DIM_CHANNEL, DIM_CUSTOMER, DIM_PRODUCT, DIM_REGION, FACT_FEED

CAL = Calendar(dt.date(2024, 1, 1), dt.date(2024, 6, 30))
T0 = dt.datetime(2024, 7, 1, 8, 0)


@pytest.fixture(scope="module")
def star(spark):
    # Made-up places, people, products and sales for the test.
    region = spark.createDataFrame([(1, "Land", "A", "Alpha", "West"),
                                    (2, "Land", "B", "Beta", "South"),
                                    (3, "Land", "C", "Gamma", None)], DIM_REGION)
    customer = spark.createDataFrame([
        (1, "CUST-0001", "Ann", "Lee", "ann.lee@example.com", None, "Trade", 1),
        (2, "CUST-0002", "Bo", "Kim", "bo.kim@example.com", None, "Trade", 2),
        (3, "CUST-0003", "Cy", "Ray", "cy.ray@example.com", None, "Micro Shop", None),
        (4, "CUST-0004", "Di", "Fox", "di.fox@example.com", None, "Household", 1)], DIM_CUSTOMER)
    product = spark.createDataFrame([
        (1, "FO-0001", "Brand Bread", "Food", None, None, D("2.50")),
        (2, "TE-0002", "Brand Phone", "Tech", None, None, D("100.00")),
        (3, "WE-0003", "Brand Shirt", "Wear", None, None, D("9.99"))], DIM_PRODUCT)
    channel = spark.createDataFrame([(1, "Online"), (2, "Store"), (3, "Reseller"),
                                     (4, "Marketplace")], DIM_CHANNEL)
    rows = [  # key, day, product, customer, region, channel, qty, price, discount
        (1, 20240630, 1, 1, 1, 1, 1, D("2.50"), D("0.15")),
        (2, 20240623, 2, 2, 2, 2, 2, D("100.00"), D("0.00")),
        (3, 20240622, 2, 1, 1, 1, 1, D("100.00"), D("0.20")),
        (4, 20240531, 1, 3, 3, 3, 4, D("2.50"), D("0.05")),
        (5, 20240530, 1, 2, 2, 2, 1, D("2.50"), D("0.15")),
        (6, 20240401, 2, 1, 2, 1, 1, D("120.00"), D("0.00")),
        (7, 20240331, 3, 3, 3, 4, 3, D("9.99"), D("0.05")),
    ]
    fact = spark.createDataFrame([r + (T0,) for r in rows], FACT_FEED)
    return {"dim_region": region, "dim_customer": customer, "dim_product": product,
            "dim_channel": channel, "fact_sales": fact}


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_table_counts(spark, star):
    got = dict(rows(reports.table_counts(spark, star, CAL)))
    assert got == {"dim_date": 182, "dim_region": 3, "dim_customer": 4, "dim_product": 3,
                   "dim_channel": 4, "fact_sales": 7}


def test_recent_count_and_category_revenue(spark, star):
    assert rows(reports.recent_sales_count(spark, star["fact_sales"], CAL, 90)) == [(6,)]
    recent = reports.category_revenue(spark, star["fact_sales"], star["dim_product"], CAL, 90)
    assert rows(recent) == [("Tech", D("400.00")), ("Food", D("13.76"))]
    as_of = reports.category_revenue(spark, star["fact_sales"], star["dim_product"], CAL, 90,
                                     as_of=dt.date(2024, 6, 30))
    assert rows(as_of) == rows(recent)
    all_time = reports.category_revenue(spark, star["fact_sales"], star["dim_product"])
    assert rows(all_time) == [("Tech", D("400.00")), ("Wear", D("28.47")), ("Food", D("13.76"))]


def test_top_customers_ties_break_by_id(spark, star):
    got = rows(reports.top_customers(star["fact_sales"], star["dim_customer"], 10))
    assert [(r[0], r[-1]) for r in got] == [("CUST-0001", D("202.13")), ("CUST-0002", D("202.13")),
                                            ("CUST-0003", D("37.97"))]
    brief = reports.top_customers(star["fact_sales"], star["dim_customer"], 10, with_segment=False)
    assert len(brief.columns) == 4


def test_channel_mix_keeps_null_group_first(spark, star):
    got = rows(reports.channel_mix(star["fact_sales"], star["dim_region"], star["dim_channel"]))
    assert got == [(None, "Marketplace", D("28.47")), (None, "Reseller", D("9.50")),
                   ("South", "Store", D("202.13")), ("South", "Online", D("120.00")),
                   ("West", "Online", D("82.13"))]


def test_daily_revenue_recent_and_clock_anchored(spark, star):
    got = rows(reports.daily_revenue(spark, star["fact_sales"], CAL, 7))
    assert got == [(dt.date(2024, 6, 23), D("200.00")), (dt.date(2024, 6, 30), D("2.13"))]
    got = rows(reports.daily_revenue(spark, star["fact_sales"], CAL, 30, as_of=dt.date(2024, 6, 30)))
    assert [r[0] for r in got] == [dt.date(2024, 5, 31), dt.date(2024, 6, 22),
                                   dt.date(2024, 6, 23), dt.date(2024, 6, 30)]


def test_anchor_is_the_calendar_not_the_last_sale(spark, star):
    fact = star["fact_sales"].where("fact_sales_key <> 1")
    got = rows(reports.daily_revenue(spark, fact, CAL, 7))
    assert got == [(dt.date(2024, 6, 23), D("200.00"))]


def test_empty_fact(spark, star):
    empty = star["fact_sales"].limit(0)
    assert rows(reports.recent_sales_count(spark, empty, CAL, 90)) == [(0,)]
    assert rows(reports.category_revenue(spark, empty, star["dim_product"], CAL, 90)) == []
