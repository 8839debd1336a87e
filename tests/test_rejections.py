"""One planted violation per rule, and the boundary rows that must pass."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tallystar.functions.dates import month_key_of
from tallystar.operators import quality
from tallystar.operators.calendar import Calendar
from tallystar.plans import publish
from tallystar.plans.storage import Warehouse
from tallystar.schema import DIM_CHANNEL, DIM_CUSTOMER, DIM_PRODUCT, DIM_REGION, FACT_FEED
from tallystar.session import new_run_dir

CAL = Calendar(dt.date(2024, 1, 1), dt.date(2024, 1, 31))
T0 = dt.datetime(2024, 1, 20, 9, 0)


@pytest.fixture(scope="module")
def tables(spark):
    # Made-up rows for the test; each bad row breaks exactly one rule.
    region = spark.createDataFrame([(1, "L", "A", "Alpha", "West")], DIM_REGION)
    customer = spark.createDataFrame([
        (1, "CUST-0001", "Ann", "Lee", "a@example.com", None, "Trade", 1),
        (2, "CUST-0002", "Bo", "Kim", "b@example.com", None, "Trade", None),
        (3, "CUST-0003", "Cy", "Ray", "c@example.com", None, "Trade", 99)], DIM_CUSTOMER)
    product = spark.createDataFrame([(1, "FO-0001", "Bread", "Food", None, None, D("2.50"))],
                                    DIM_PRODUCT)
    channel = spark.createDataFrame([(1, "Web"), (2, "web "), (3, "x" * 31)], DIM_CHANNEL)
    good = (20240110, 1, 1, 1, 1)
    fact_rows = [
        (1, *good, 1, D("0.00"), D("0.80")),      # boundary: passes every rule
        (2, *good, 0, D("1.00"), D("0.00")),      # quantity not positive
        (3, *good, 1, D("-0.01"), D("0.00")),     # negative price
        (4, *good, 1, D("1.00"), D("-0.01")),     # discount below range
        (5, *good, 1, D("1.00"), D("0.81")),      # discount above range
        (6, *good, 1, D("1.00"), None),           # missing discount
        (7, 20240110, 7, 1, 1, 1, 1, D("1.00"), D("0.00")),    # unknown product
        (8, 20240230, 1, 1, 1, 1, 1, D("1.00"), D("0.00")),    # not a real day
        (9, *good, 32768, D("1.00"), D("0.00")),  # beyond the 16-bit range
    ]
    fact = spark.createDataFrame([r + (T0,) for r in fact_rows], FACT_FEED)
    return {"fact_sales": fact, "dim_customer": customer, "dim_product": product,
            "dim_region": region, "dim_channel": channel}


def as_dict(df, *key_cols, value):
    return {tuple(r[c] for c in key_cols): r[value] for r in df.collect()}


def test_each_rule_counts_its_row(spark, tables):
    rules = as_dict(quality.check_rules(tables["fact_sales"]), "rule_name", value="violations")
    assert rules == {("quantity_positive",): 1, ("price_not_negative",): 1, ("discount_range",): 2}
    nulls = as_dict(quality.check_not_null(tables), "table_name", "column_name", value="null_count")
    assert nulls[("fact_sales", "discount")] == 1 and sum(nulls.values()) == 1
    refs = as_dict(quality.check_references(spark, tables, CAL), "table_name", "column_name",
                   value="violations")
    assert refs == {("fact_sales", "date_key"): 1, ("fact_sales", "product_key"): 1,
                    ("fact_sales", "customer_key"): 0, ("fact_sales", "region_key"): 0,
                    ("fact_sales", "channel_key"): 0, ("dim_customer", "region_key"): 1}
    types = as_dict(quality.check_types(tables), "table_name", "column_name", value="violations")
    assert types[("dim_channel", "channel_name")] == 1
    assert types[("fact_sales", "quantity")] == 1
    unique = quality.check_unique(tables).collect()
    assert [(r["table_name"], r["key_value"], r["occurrences"]) for r in unique] == [
        ("dim_channel", "web", 2)]


def test_volume_warning_boundary(spark):
    rows = spark.range(0, 600).selectExpr("id AS fact_sales_key")
    assert quality.check_min_rows(rows.limit(599)).first()["warning"] is True
    assert quality.check_min_rows(rows).first()["warning"] is False


def test_validation_blocks_and_publish_quarantines(spark, tables):
    findings = quality.validate_warehouse(spark, tables, CAL)
    with pytest.raises(quality.ValidationError):
        quality.enforce(findings, log=lambda *_: None)
    feed = tables["fact_sales"].selectExpr("*", "'f' AS _row_file", "fact_sales_key AS _row_pos")
    decided = publish.decide(spark, feed, tables["dim_product"], tables["dim_customer"],
                             tables["dim_region"], tables["dim_channel"], CAL)
    published = [r["fact_sales_key"] for r in publish.published_rows(decided).collect()]
    reasons = {r["fact_sales_key"]: r["reason"] for r in
               publish.quarantined_rows(feed, decided).collect()}
    publish.release(decided)
    assert published == [1]
    assert reasons == {2: "quantity", 3: "price", 4: "discount", 5: "discount", 6: "null",
                       7: "product", 8: "date", 9: "quantity"}


def test_rules_are_counted_while_rows_are_written(spark, tables):
    """The counts belong to the written rows, each once, however the write is laid out."""
    wh, counts = Warehouse(spark, new_run_dir(spark, "test-counts")), {}
    rows = tables["fact_sales"].withColumn("month_key", month_key_of("date_key"))
    wh.write_table("fact_sales", rows, **publish.FACT_LAYOUT, counts=counts, counted=quality.row_counts("fact_sales"))
    assert counts["row_count"] == 9
    only = {"fact_sales"}
    known = quality.validate_warehouse(spark, tables, CAL, only=only, counted={"fact_sales": counts})
    scanned = sorted(map(tuple, quality.validate_warehouse(spark, tables, CAL, only=only).collect()))
    assert sorted(map(tuple, known.collect())) == scanned
    assert [f[:4] for f in scanned if f[0] in ("min_rows", "not_null", "types")] == [
        ("min_rows", "fact_sales", "row_count", 9), ("not_null", "fact_sales", "discount", 1),
        ("types", "fact_sales", "quantity", 1)]


def test_rows_without_a_key_are_quarantined_each(spark, tables):
    feed = tables["fact_sales"].selectExpr("*", "'f' AS _row_file", "fact_sales_key AS _row_pos")
    keyless = feed.limit(1).withColumn("fact_sales_key", F.lit(None).cast("long"))
    feed = feed.unionByName(keyless).unionByName(keyless)
    decided = publish.decide(spark, feed, tables["dim_product"], tables["dim_customer"],
                             tables["dim_region"], tables["dim_channel"], CAL)
    rejected = publish.quarantined_rows(feed, decided)
    assert publish.published_rows(decided).count() + rejected.count() == feed.count()
    assert [r["reason"] for r in rejected.where("fact_sales_key IS NULL").collect()] == ["null"] * 2
    publish.release(decided)


def test_repeated_keys_are_counted_in_parts_that_follow_the_feed(spark):
    """Every part holds about as many keys, however many there are, and none is counted before the exchange."""
    feed = spark.range(9000).selectExpr("IF(id < 8000, id, IF(id < 8990, 5, NULL)) AS fact_sales_key")
    found = publish.repeated_keys(feed, keys_in_part=1000)
    assert [r[0] for r in found.collect()] == [5]
    assert found.rdd.getNumPartitions() == 9
    before = found._jdf.queryExecution().sparkPlan().toString().split("Exchange")[-1]
    assert "Aggregate" not in before
    assert publish.repeated_keys(feed.limit(0)).collect() == []


def test_omitted_discount_defaults_to_zero_but_null_stays_null(spark, tables):
    without = publish.default_discount(tables["fact_sales"].drop("discount"))
    assert {r["discount"] for r in without.collect()} == {D("0.00")}
    kept = publish.default_discount(tables["fact_sales"]).where("fact_sales_key = 6").first()
    assert kept["discount"] is None and kept["sales_amount"] is None
