import re
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from tallystar import jobs
from tallystar.operators import generate
from tallystar.sources.tables import Tables


def test_products(spark, small_root):
    t = Tables(spark, small_root)
    items, brands = t["catalog_items"], t["catalog_brands"]
    rows = generate.generate_products(items, brands, 80, seed=3).collect()
    again = generate.generate_products(items.repartition(4), brands.repartition(3), 80, seed=3).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))
    assert len(rows) == 80 and len({r["product_name"] for r in rows}) == 80
    base = {(r["category"], r["item_name"]): r["base_price"] for r in items.collect()}
    brand_cat = {(r["category"], r["brand"]) for r in brands.collect()}
    ordered = sorted(rows, key=lambda r: r["product_name"].encode("utf-8"))
    assert [r["product_key"] for r in ordered] == list(range(1, 81))
    for r in rows:
        assert (r["category"], r["brand"]) in brand_cat
        item = r["product_name"][len(r["brand"]) + 1:]
        b = base[(r["category"], item)]
        assert b * Decimal("0.90") - Decimal("0.005") <= r["unit_price"] <= b * Decimal("1.10") + Decimal("0.005")
        assert r["sku"] == f"{r['category'][:2].upper()}-{r['product_key']:04d}"
    pairs = items.join(brands, "category").count()
    assert generate.generate_products(items, brands, 500, seed=3).count() == pairs


def test_customers(spark, small_root):
    t = Tables(spark, small_root)
    rows = generate.generate_customers(spark, t["name_parts"], t["dim_region"], 400, 500, 2).collect()
    assert len(rows) == 400
    regions = {r[0] for r in t["dim_region"].select("region_key").collect()}
    ids = [r["customer_id"] for r in rows]
    assert len(set(ids)) == 400
    assert [r["customer_key"] for r in sorted(rows, key=lambda r: r["customer_id"])] == list(range(1, 401))
    numbers = [int(i.split("-")[1]) for i in ids]
    assert max(numbers) <= 3600 and max(numbers) > 400
    for r in rows:
        assert r["region_key"] in regions
        assert re.fullmatch(r"555-\d{3}-\d{4}", r["phone"])
        expected = (r["first_name"] + "." + r["last_name"] + "@example.com").replace(" ", "").lower()
        assert r["email"] == expected


def test_sales_distribution(spark, mid_root):
    t = Tables(spark, mid_root)
    cal = jobs.standard_calendar()
    n = 200_000
    sales = generate.generate_sales(spark, t["dim_product"], t["dim_customer"], t["dim_region"],
                                    t["dim_channel"], cal, n, seed=4)
    stats = sales.agg(F.count(F.lit(1)).alias("n"),
                      F.countDistinct("fact_sales_key").alias("keys")).first()
    assert stats["n"] == n and stats["keys"] == n
    recent_first = 20260101  # 2026-01-01 is the first of the last 181 days to 2026-06-30
    share = sales.agg(F.avg((F.col("date_key") >= recent_first).cast("double"))).first()[0]
    assert abs(share - (0.70 + 0.30 * 181 / 1277)) < 0.005
    q = Counter(r[0] for r in sales.groupBy("quantity").count().select("quantity").collect())
    assert set(q) == {1, 2, 3, 4, 5}
    for col, levels in (("quantity", 5), ("discount", 5), ("channel_key", 5)):
        shares = [r["count"] / n for r in sales.groupBy(col).count().collect()]
        assert len(shares) == levels and all(abs(s - 1 / levels) < 0.005 for s in shares)
    for key, dim in (("product_key", "dim_product"), ("customer_key", "dim_customer"),
                     ("region_key", "dim_region"), ("channel_key", "dim_channel")):
        assert sales.join(t[dim], key, "left_anti").count() == 0
    priced = sales.join(t["dim_product"].select("product_key", F.col("unit_price").alias("p")),
                        "product_key").where(F.col("unit_price") != F.col("p")).count()
    assert priced == 0
    assert sales.where(~F.col("discount").isin(*[Decimal(v) for v in generate.DISCOUNT_LEVELS])).count() == 0
    again = generate.generate_sales(spark, t["dim_product"].repartition(3), t["dim_customer"].repartition(5),
                                    t["dim_region"], t["dim_channel"], cal, 2000, seed=4)
    first = generate.generate_sales(spark, t["dim_product"], t["dim_customer"], t["dim_region"],
                                    t["dim_channel"], cal, 2000, seed=4)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, first.collect()))


def test_sku_codes_rank_by_name(spark):
    df = spark.createDataFrame([(5, "b", "Tools"), (2, "a", "Toys"), (9, "a", "Home")],
                               "product_key long, product_name string, category string")
    got = {r[0]: r[1] for r in generate.sku_codes(df).collect()}
    assert got == {2: "TO-0001", 9: "HO-0002", 5: "TO-0003"}
