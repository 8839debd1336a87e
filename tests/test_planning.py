import datetime as dt
import os

import pytest

from tallystar import jobs
from tallystar.plans import planning
from tallystar.plans.publish import PUBLISH_FACT_SALES_SQL
from tests.helpers import assert_same, duck, rows_of_duck, rows_of_spark


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", [
    (jobs.sales_cube, planning.SALES_CUBE_SQL),
    (jobs.customer_value_scores, planning.CUSTOMER_VALUE_SCORES_SQL),
    (jobs.bought_together, planning.BOUGHT_TOGETHER_SQL)], ids=["cube", "scores", "together"])
def test_planning_tables_match_sql(spark, data_dir, scale, job, sql):
    root = os.path.join(data_dir, scale)
    assert_same(rows_of_spark(job(spark, root)), rows_of_duck(duck(root), sql))


def test_forecast_beats_repeating_the_last_week(spark, mid_root):
    as_of = dt.date(2026, 5, 31)
    rows = jobs.revenue_forecast(spark, mid_root, as_of=as_of).collect()
    sales = duck(mid_root).execute(f"""
        SELECT strptime(CAST(date_key AS VARCHAR), '%Y%m%d')::DATE, category, sum(sales_amount)::DOUBLE
        FROM ({PUBLISH_FACT_SALES_SQL}) JOIN dim_product USING (product_key) GROUP BY 1, 2""").fetchall()
    actual = {(day, category): amount for day, category, amount in sales}
    assert len(rows) == 30 * len({c for day, c in actual if day <= as_of})
    error = naive = held = 0
    for r in rows:
        assert 0 <= r["low"] <= r["forecast"] <= r["high"]
        now = actual.get((r["full_date"], r["category"]), 0)
        week_ago = r["full_date"] - dt.timedelta(days=7 * (((r["full_date"] - as_of).days + 6) // 7))
        error += abs(r["forecast"] - now)
        naive += abs(actual.get((week_ago, r["category"]), 0) - now)
        held += r["low"] <= now <= r["high"]
    assert error < 0.9 * naive and 0.7 < held / len(rows) < 0.92


def test_forecast_ignores_later_sales_and_fills_empty_days(spark):
    # Made-up sales: one category sells daily, one only long ago, one only after the day.
    day = dt.date(2026, 5, 31)
    def key(d):
        return int((day + dt.timedelta(days=d)).strftime("%Y%m%d"))

    sales = [(1, key(-i), 10.0) for i in range(112)] + [(2, key(-400), 5.0), (1, key(1), 9e6), (3, key(2), 5.0)]
    fact = spark.createDataFrame(sales, "product_key long, date_key int, sales_amount double")
    product = spark.createDataFrame([(1, "daily"), (2, "old"), (3, "later")], "product_key long, category string")
    got = {tuple(r)[1:] for r in planning.revenue_forecast(spark, fact, product, day).collect()}
    assert got == {("daily", 10.0, 10.0, 10.0), ("old", 0.0, 0.0, 0.0)}
