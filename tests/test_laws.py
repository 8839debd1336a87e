"""Laws that tie the reports together, on the odd copy of the tables."""

import os
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallystar import jobs
from tallystar.functions.money import sales_amount
from tallystar.sources.tables import Tables


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "odd")


def total(rows, col):
    return sum((r[col] for r in rows if r[col] is not None), Decimal("0"))


def test_categories_plus_unknown_products_equal_the_total(spark, root):
    t = Tables(spark, root)
    categories = total(jobs.category_revenue_all_time(spark, root).collect(), "revenue")
    unknown = (t["fact_sales"].join(t["dim_product"], "product_key", "left_anti")
               .agg(F.sum(sales_amount())).first()[0] or Decimal("0"))
    assert categories + unknown == jobs.revenue_total(spark, root).first()["revenue"]


def test_brands_add_to_their_category(spark, root):
    by_category = {r["category"]: r["revenue"] for r in jobs.category_revenue_all_time(spark, root).collect()}
    sums = defaultdict(lambda: Decimal("0"))
    for r in jobs.brand_revenue(spark, root).collect():
        sums[r["category"]] += r["revenue"] or Decimal("0")
    assert {k: v for k, v in sums.items()} == {k: v or Decimal("0") for k, v in by_category.items()}


def test_quarters_add_to_years_and_years_to_the_total(spark, root):
    rows = jobs.revenue_by_quarter(spark, root).collect()
    grand = [r["revenue"] for r in rows if r["year"] is None]
    years = {r["year"]: r["revenue"] for r in rows if r["year"] is not None and r["quarter_name"] is None}
    quarters = defaultdict(lambda: Decimal("0"))
    for r in rows:
        if r["quarter_name"] is not None:
            quarters[r["year"]] += r["revenue"]
    assert dict(quarters) == years
    assert grand == [sum(years.values(), Decimal("0"))]


def test_channel_shares_sum_to_one(spark, root):
    shares = defaultdict(float)
    for r in jobs.product_mix_by_channel(spark, root).collect():
        if r["share"] is not None:
            shares[r["channel_name"]] += r["share"]
    assert shares and all(abs(v - 1.0) < 1e-9 for v in shares.values())


def test_published_plus_quarantined_equal_the_feed(spark, root):
    feed = Tables(spark, root)["fact_sales"].count()
    published = jobs.publish_fact_sales(spark, root).count()
    quarantined = jobs.quarantine_fact_sales(spark, root).count()
    assert published + quarantined == feed
    assert jobs.quarantine_summary(spark, root).agg(F.sum("rows")).first()[0] == quarantined
