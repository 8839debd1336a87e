import datetime as dt
import os
from functools import partial

import pytest

from tallystar import jobs
from tallystar.plans import analytics, publish, reports
from tests.helpers import assert_same, duck, rows_of_duck, rows_of_spark

CASES = [
    ("table_counts", jobs.table_counts, reports.TABLE_COUNTS_SQL, False),
    ("recent_sales_count", jobs.recent_sales_count, reports.RECENT_SALES_COUNT_SQL, False),
    ("category_revenue_recent", jobs.category_revenue_recent, reports.CATEGORY_REVENUE_RECENT_SQL, True),
    ("category_revenue_as_of", partial(jobs.category_revenue_as_of, as_of=dt.date(2026, 5, 15)), reports.CATEGORY_REVENUE_AS_OF_SQL, True),
    ("category_revenue_all_time", jobs.category_revenue_all_time, reports.CATEGORY_REVENUE_ALL_TIME_SQL, True),
    ("top_customers", jobs.top_customers, reports.TOP_CUSTOMERS_SQL, True),
    ("top_customers_brief", jobs.top_customers_brief, reports.TOP_CUSTOMERS_BRIEF_SQL, True),
    ("channel_mix", jobs.channel_mix, reports.CHANNEL_MIX_SQL, True),
    ("daily_revenue_recent", jobs.daily_revenue_recent, reports.DAILY_REVENUE_RECENT_SQL, True),
    ("daily_revenue_as_of", partial(jobs.daily_revenue_as_of, as_of=dt.date(2026, 6, 15)), reports.DAILY_REVENUE_AS_OF_SQL, True),
    ("monthly_category_revenue", jobs.monthly_category_revenue, analytics.MONTHLY_CATEGORY_REVENUE_SQL, False),
    ("revenue_by_quarter", jobs.revenue_by_quarter, analytics.REVENUE_BY_QUARTER_SQL, False),
    ("weekend_revenue", jobs.weekend_revenue, analytics.WEEKEND_REVENUE_SQL, False),
    ("segment_revenue", jobs.segment_revenue, analytics.SEGMENT_REVENUE_SQL, False),
    ("brand_revenue", jobs.brand_revenue, analytics.BRAND_REVENUE_SQL, False),
    ("top_products", jobs.top_products, analytics.TOP_PRODUCTS_SQL, True),
    ("customer_purchase_summary", jobs.customer_purchase_summary, analytics.CUSTOMER_PURCHASE_SUMMARY_SQL, False),
    ("region_revenue", jobs.region_revenue, analytics.REGION_REVENUE_SQL, False),
    ("channel_daily_revenue", jobs.channel_daily_revenue, analytics.CHANNEL_DAILY_REVENUE_SQL, False),
    ("daily_revenue_running_total", jobs.daily_revenue_running_total, analytics.DAILY_REVENUE_RUNNING_TOTAL_SQL, True),
    ("product_mix_by_channel", jobs.product_mix_by_channel, analytics.PRODUCT_MIX_BY_CHANNEL_SQL, False),
    ("discount_impact", jobs.discount_impact, analytics.DISCOUNT_IMPACT_SQL, False),
    ("new_customer_revenue_monthly", jobs.new_customer_revenue_monthly, analytics.NEW_CUSTOMER_REVENUE_MONTHLY_SQL, False),
    ("customer_concentration", jobs.customer_concentration, analytics.CUSTOMER_CONCENTRATION_SQL, False),
    ("revenue_total", jobs.revenue_total, analytics.REVENUE_TOTAL_SQL, False),
    ("late_arrivals", jobs.late_arrivals, analytics.LATE_ARRIVALS_SQL, False),
    ("price_drift", jobs.price_drift, analytics.PRICE_DRIFT_SQL, False),
    ("region_drift", jobs.region_drift, analytics.REGION_DRIFT_SQL, False),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_report_matches_reference_sql(spark, data_dir, scale, name, job, sql, ordered):
    root = os.path.join(data_dir, scale)
    actual = rows_of_spark(job(spark, root))
    expected = rows_of_duck(duck(root), sql)
    assert_same(actual, expected, ordered=ordered)


def test_suite_exports_the_published_sales(spark, small_root):
    """Every exported report equals its SQL over the published fact instead of the raw sales."""
    made = {r["report_name"]: r for r in jobs.report_suite(spark, small_root).collect()}
    con = duck(small_root)
    con.execute(f"CREATE TABLE published AS {publish.PUBLISH_FACT_SALES_SQL}")
    con.execute("CREATE OR REPLACE VIEW fact_sales AS SELECT * FROM published")
    for name, sql in [("recent_sales_count", reports.RECENT_SALES_COUNT_SQL),
                      ("category_revenue_recent", reports.CATEGORY_REVENUE_RECENT_SQL),
                      ("category_revenue_all_time", reports.CATEGORY_REVENUE_ALL_TIME_SQL),
                      ("daily_revenue_recent", reports.DAILY_REVENUE_RECENT_SQL)]:
        lines = [r[0] for r in spark.read.text(made[name]["path"]).collect()]
        want = [" | ".join(map(str, row)) for row in con.execute(sql).fetchall()]
        assert sorted(lines[1:]) == sorted(want) and made[name]["row_count"] == len(want)
    assert set(made) >= {"table_counts", "top_customers", "channel_mix"}


def test_counts_read_no_columns(spark, small_root):
    plan = jobs.table_counts(spark, small_root)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ReadSchema: struct<>") == 5 == plan.count("ReadSchema")


def test_dated_reports_open_only_their_months(spark, small_root):
    fact = jobs.published_fact(spark, small_root)
    report = reports.daily_revenue(spark, fact, jobs.standard_calendar(), 40)
    report.collect()
    plan = report._jdf.queryExecution().executedPlan()
    text = plan.toString()
    assert "month_key" in text[text.index("PartitionFilters"):] and "unit_price" not in text
