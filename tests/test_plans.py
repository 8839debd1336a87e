"""Plan checks: filters reach the scan, aggregation is partial, no Python in report plans."""

from tallystar import jobs
from tallystar.plans import planning, publish
from tallystar.sources.tables import Tables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_period_filter_reaches_the_parquet_scan(spark, small_root):
    plan = plan_of(jobs.category_revenue_recent(spark, small_root))
    assert "PushedFilters: [IsNotNull(date_key), GreaterThanOrEqual(date_key,20260401)" in plan


def test_reports_stay_in_the_jvm_and_pre_aggregate(spark, small_root):
    for job in (jobs.category_revenue_all_time, jobs.top_customers, jobs.channel_mix,
                jobs.segment_revenue, jobs.daily_revenue_running_total, jobs.customer_concentration):
        plan = plan_of(job(spark, small_root))
        assert "Python" not in plan and "ArrowEval" not in plan
        assert "partial_sum" in plan or "partial_count" in plan


def test_scans_read_only_needed_columns(spark, small_root):
    plan = plan_of(jobs.category_revenue_all_time(spark, small_root))
    scan = [line for line in plan.split("\n") if "fact_sales.parquet" in line][0]
    assert "loaded_at" not in scan and "customer_key" not in scan


def test_sales_are_decided_where_they_lie(spark, small_root):
    t = Tables(spark, small_root)
    decided = publish.decide(spark, t.feed(), t["dim_product"], t["dim_customer"], t["dim_region"],
                             t["dim_channel"], jobs.standard_calendar())
    assert "Exchange hashpartitioning" not in plan_of(publish.published_rows(decided))


def test_the_cube_copies_no_customers_for_its_subsets(spark, small_root):
    t = Tables(spark, small_root)
    fact = t["fact_sales"].selectExpr("*", "int(date_key / 100) AS month_key", "unit_price AS sales_amount")
    plan = plan_of(planning.sales_cube(fact, t["dim_product"], t["dim_region"], t["dim_channel"]))
    copied = [line for line in plan.split("\n") if "Expand" in line]
    assert copied and not any("customer_key" in line for line in copied)
