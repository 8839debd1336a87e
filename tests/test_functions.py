import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallystar.functions.keys import natural_key
from tallystar.functions.money import sales_amount
from tallystar.operators.calendar import Calendar, build_calendar
from tallystar.operators.generate import code


def test_amount_rounds_each_row_half_up_in_decimal(spark):
    df = spark.createDataFrame(
        [(1, Decimal("3.50"), Decimal("0.05")), (1, Decimal("2.50"), Decimal("0.15")),
         (2, Decimal("100.00"), Decimal("0.00")), (-1, Decimal("2.50"), Decimal("0.15")),
         (None, Decimal("1.00"), Decimal("0.00")), (1, Decimal("1.00"), None)],
        "q int, p decimal(10,2), d decimal(5,2)")
    got = [r[0] for r in df.select(sales_amount("q", "p", "d")).collect()]
    assert got == [Decimal("3.33"), Decimal("2.13"), Decimal("200.00"), Decimal("-2.13"), None, None]


def test_amount_overflow_is_an_error(spark):
    df = spark.createDataFrame([(32767, Decimal("99999999.99"), Decimal("0.00"))],
                               "q int, p decimal(10,2), d decimal(5,2)")
    with pytest.raises(Exception):
        df.select(sales_amount("q", "p", "d")).collect()


@pytest.mark.parametrize("day,weekday,week", [
    (dt.date(2000, 12, 31), 1, 54), (dt.date(2023, 1, 1), 1, 1), (dt.date(2023, 1, 8), 1, 2),
    (dt.date(2023, 12, 31), 1, 53), (dt.date(2024, 12, 31), 3, 53)])
def test_calendar_weeks_start_on_sunday(spark, day, weekday, week):
    row = build_calendar(spark, day, day).first()
    assert (row["day_of_week"], row["week_of_year"]) == (weekday, week)


def test_calendar_rows_and_names(spark):
    cal = build_calendar(spark, dt.date(2023, 1, 1), dt.date(2026, 6, 30))
    assert cal.count() == 1277
    row = cal.where(F.col("date_key") == 20240302).first()
    assert row["day_name"] == "Saturday" and row["month_name"] == "March"
    assert row["quarter_name"] == "Q1" and row["is_weekend"] and row["year"] == 2024
    assert [f.name for f in cal.schema.fields][:2] == ["date_key", "full_date"]


def test_trailing_period_keeps_n_plus_one_days():
    cal = Calendar(dt.date(2024, 1, 1), dt.date(2024, 6, 30))
    period = cal.trailing(7)
    assert (period.start, period.end, period.days) == (dt.date(2024, 6, 23), dt.date(2024, 6, 30), 8)
    clock = cal.trailing(30, as_of=dt.date(2024, 6, 30))
    assert clock.start == dt.date(2024, 5, 31)
    assert cal.trailing(10, as_of=dt.date(2030, 1, 1)).days == 0


def test_natural_keys_ignore_case_and_trailing_spaces_only(spark):
    df = spark.createDataFrame([("Web",), ("web ",), (" web",), ("web\t",)], "s string")
    keys = [r[0] for r in df.select(natural_key("s")).collect()]
    assert keys[0] == keys[1]
    assert len(set(keys)) == 3


def test_codes_grow_past_four_digits(spark):
    df = spark.createDataFrame([(7,), (12345,)], "n long")
    got = [r[0] for r in df.select(code("CUST-", F.col("n"))).collect()]
    assert got == ["CUST-0007", "CUST-12345"]


def test_extend_calendar_adds_only_missing_days(spark):
    from tallystar.operators.calendar import calendar_bounds, extend_calendar
    existing = build_calendar(spark, dt.date(2024, 1, 1), dt.date(2024, 1, 10))
    added = extend_calendar(spark, existing, dt.date(2024, 1, 5), dt.date(2024, 1, 15))
    assert sorted(r["date_key"] for r in added.collect()) == list(range(20240111, 20240116))
    full = existing.unionByName(added)
    bounds = calendar_bounds(full)
    assert (bounds.start, bounds.end, bounds.days) == (dt.date(2024, 1, 1), dt.date(2024, 1, 15), 15)
    assert extend_calendar(spark, full, dt.date(2024, 1, 1), dt.date(2024, 1, 15)).count() == 0
