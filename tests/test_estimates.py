import os
from collections import Counter

from pyspark.sql import functions as F

from tallystar import jobs
from tallystar.functions import money
from tallystar.operators import sampling, sketches
from tallystar.plans import estimates, regions
from tallystar.sources.tables import Tables


def test_heavy_hitters_bounds_against_exact_counts(spark):
    # One hot key with a third of the rows, a few medium keys near the 1% line, a long tail.
    hot = [1] * 40_000
    medium = [2] * 1_300 + [3] * 1_190 + [4] * 1_050 + [5] * 1_000
    tail = [100 + (i % 50_000) for i in range(75_000)]
    values = hot + medium + tail + [None] * 460
    df = spark.createDataFrame([(v,) for v in values], "customer_key long").repartition(7)
    n = len(values)
    exact = Counter(v for v in values if v is not None)
    got = {r["customer_key"]: r["est_rows"] for r in
           sketches.heavy_hitters(df, "customer_key", 0.01, 0.001).collect()}
    for key, c in exact.items():
        if c >= 0.01 * n:
            assert key in got
        if c < 0.009 * n:
            assert key not in got
    for key, est in got.items():
        assert abs(est - exact[key]) <= 0.001 * n


def test_heavy_hitters_of_any_type_and_of_no_rows(spark):
    df = spark.createDataFrame([("a",)] * 60 + [("b",)] * 30 + [(None,)] * 10, "name string")
    assert {tuple(r) for r in sketches.heavy_hitters(df, "name", 0.5, 0.01).collect()} == {("a", 60.0)}
    assert sketches.heavy_hitters(df.limit(0), "name", 0.5, 0.01).isEmpty()


def test_distinct_and_quantile_estimates_within_bounds(spark, mid_root):
    t = Tables(spark, mid_root)
    fact, product = t["fact_sales"], t["dim_product"]
    exact = {r[0]: r[1] for r in fact.join(product, "product_key").groupBy("category")
             .agg(F.countDistinct("customer_key")).collect()}
    est = {r[0]: r[1] for r in estimates.approx_distinct_customers_by_category(fact, product).collect()}
    assert set(est) == set(exact)
    for k in exact:
        assert abs(est[k] - exact[k]) <= 0.05 * exact[k]
    quant = estimates.approx_sales_amount_quantiles(fact, product).collect()
    amounts = (fact.join(product.select("product_key", "category"), "product_key")
               .select("category", money.sales_amount().alias("sales_amount"))
               .where(F.col("sales_amount").isNotNull()).toPandas())
    for row in quant:
        values = sorted(amounts[amounts.category == row["category"]]["sales_amount"])
        assert row["sale_rows"] == len(values)
        for p, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = sum(1 for v in values if v < row[col])
            hi = sum(1 for v in values if v <= row[col])
            target = p * len(values)
            assert lo - 0.01 * len(values) <= target <= hi + 0.01 * len(values)


def test_sampled_revenue_at_full_rate_is_exact(spark, mid_root):
    t = Tables(spark, mid_root)
    exact = {r[0]: float(r[1]) for r in jobs.category_revenue_all_time(spark, mid_root).collect()}
    full = {r[0]: r[1] for r in
            estimates.revenue_by_category_sampled(t.feed(), t["dim_product"], 1.0).collect()}
    assert full.keys() == exact.keys()
    for k in exact:
        assert abs(full[k] - exact[k]) <= 1e-6 * abs(exact[k])
    a = estimates.revenue_by_category_sampled(t.feed(), t["dim_product"], 0.01, seed=9).collect()
    b = estimates.revenue_by_category_sampled(t.feed().repartition(5), t["dim_product"], 0.01,
                                              seed=9).collect()
    assert sorted(a) == sorted(b)


def test_exact_sample_size_superset_and_partitioning(spark):
    df = spark.range(0, 3000).select(F.col("id").alias("k"), (F.col("id") % 7).alias("v"))
    s1 = {r["k"] for r in sampling.sample_exact(df, 100, 42, ["k"]).collect()}
    s2 = {r["k"] for r in sampling.sample_exact(df.repartition(9), 100, 42, ["k"]).collect()}
    s3 = {r["k"] for r in sampling.sample_exact(df, 250, 42, ["k"]).collect()}
    assert len(s1) == 100 and s1 == s2 and s1 <= s3
    assert len(sampling.sample_exact(df, 10_000, 42, ["k"]).collect()) == 3000


def test_random_lookup_is_uniform_and_reproducible(spark):
    dim = spark.createDataFrame([(k, f"city{k}") for k in (3, 10, 11, 40, 99)],
                                "region_key long, city string")
    rows = spark.range(0, 20_000).select(F.col("id").alias("rid"))
    a = sampling.random_lookup(rows, dim, ["region_key"], 5, "t", ["rid"])
    b = sampling.random_lookup(rows.repartition(3), dim, ["region_key"], 5, "t", ["rid"])
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    counts = Counter(r["region_key"] for r in a.collect())
    assert set(counts) == {3, 10, 11, 40, 99}
    assert all(abs(c - 4000) < 400 for c in counts.values())
    assert all(r["city"] == f"city{r['region_key']}" for r in a.limit(50).collect())


def test_region_fill_for_customers_and_sales(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    t = Tables(spark, root)
    known = {r[0] for r in t["dim_region"].select("region_key").collect()}
    lacking = {r[0] for r in t["dim_customer"].collect() if r["region_key"] not in known}
    got = regions.random_region_lookup(t["dim_customer"], t["dim_region"], seed=1).collect()
    assert {r["customer_key"] for r in got} == lacking
    assert all(r["region_key"] in known for r in got)
    resolved = regions.resolve_sale_region(t["fact_sales"], t["dim_customer"], t["dim_region"]).collect()
    assert len(resolved) == t["fact_sales"].where("region_key IS NULL").count()
    cust_region = {r["customer_key"]: r["region_key"] for r in t["dim_customer"].collect()}
    owners = {}
    for r in t["fact_sales"].where("region_key IS NULL").collect():
        owners.setdefault((r["fact_sales_key"], r["loaded_at"]), set()).add(r["customer_key"])
    for r in resolved:
        assert r["region_key"] in known
        customers = owners[(r["fact_sales_key"], r["loaded_at"])]
        own = {cust_region.get(c) for c in customers}
        if len(customers) == 1 and own <= known:
            assert {r["region_key"]} == own


def test_heavy_customers_and_daily_buyers_on_the_feed(spark, mid_root):
    fact = Tables(spark, mid_root)["fact_sales"]
    n = fact.count()
    exact = {r[0]: r[1] for r in fact.groupBy("customer_key").count().collect()}
    got = {r[0]: r[1] for r in estimates.approx_heavy_customers(fact).collect()}
    for key, c in exact.items():
        if c >= 0.01 * n:
            assert key in got and abs(got[key] - c) <= 0.001 * n
        if c < 0.009 * n:
            assert key not in got
    daily = {r[0]: r[1] for r in
             estimates.approx_distinct_buyers_daily(spark, fact, jobs.standard_calendar()).collect()}
    cal = jobs.standard_calendar().frame(spark).select("date_key", "full_date")
    truth = {r[0]: r[1] for r in fact.join(cal, "date_key").groupBy("full_date")
             .agg(F.countDistinct("customer_key")).collect()}
    assert daily.keys() == truth.keys()
    assert all(abs(daily[d] - truth[d]) <= 0.05 * truth[d] for d in truth)
