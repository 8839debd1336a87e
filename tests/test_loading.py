import pytest
from pyspark.sql import functions as F

from tallystar.operators import loading
from tallystar.operators.ranking import dense_rank_rows
from tallystar.plans import warehouse
from tallystar.schema import CHANNEL_NAMES, DIM_CHANNEL, DIM_REGION, REGION_UPDATES


def test_dense_rank_is_global_and_partition_independent(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("v"))
    for parts in (1, 3, 17):
        ranked = dense_rank_rows(df.repartition(parts), ["v"], "rank", start=10, partitions=parts)
        got = {r["v"]: r["rank"] for r in ranked.collect()}
        assert got == {v: v + 10 for v in range(5000)}


def test_insert_missing_channels(spark):
    # Made-up channel and city names for the test.
    target = spark.createDataFrame([(1, "Web"), (2, "Store")], DIM_CHANNEL)
    source = spark.createDataFrame([("web ",), ("STORE",), ("Kiosk",), ("Kiosk",), (" Kiosk",),
                                    ("App\t",), ("App",)], CHANNEL_NAMES)
    out = warehouse.load_channels(target, source)
    got = sorted(tuple(r) for r in out.collect())
    assert got == [(1, "Web"), (2, "Store"), (3, " Kiosk"), (4, "App"), (5, "App\t"), (6, "Kiosk")]
    again = warehouse.load_channels(out, source)
    assert sorted(tuple(r) for r in again.collect()) == got


def test_upsert_regions(spark):
    target = spark.createDataFrame([(1, "L", "A", "Alpha", "West"), (2, "L", "B", "Beta", "North"),
                                    (3, "L", "C", "Gamma", "East")], DIM_REGION)
    source = spark.createDataFrame([("l", "a", "ALPHA ", "South"), ("L", "B", "Beta", None),
                                    ("L", "D", "Delta", "West")], REGION_UPDATES)
    out = sorted(tuple(r) for r in warehouse.load_regions(target, source).collect())
    assert out == [(1, "L", "A", "Alpha", "South"), (2, "L", "B", "Beta", None),
                   (3, "L", "C", "Gamma", "East"), (4, "L", "D", "Delta", "West")]
    target2 = spark.createDataFrame(out, DIM_REGION)
    assert sorted(tuple(r) for r in warehouse.load_regions(target2, source).collect()) == out


def test_upsert_rejects_duplicate_source_keys(spark):
    target = spark.createDataFrame([(1, "L", "A", "Alpha", "West")], DIM_REGION)
    source = spark.createDataFrame([("L", "D", "Delta", "West"), ("l", "d", "delta ", "East")],
                                   REGION_UPDATES)
    with pytest.raises(loading.DuplicateSourceKeyError):
        warehouse.load_regions(target, source)


def test_insert_new_customers_never_changes_existing(spark, small_root):
    from tallystar.sources.tables import Tables
    t = Tables(spark, small_root)
    out = warehouse.insert_new_customers(t["dim_customer"], t["customer_updates"])
    before = {tuple(r) for r in t["dim_customer"].collect()}
    after = {tuple(r) for r in out.collect()}
    assert before <= after
    max_key = max(r[0] for r in before)
    new_keys = sorted(r[0] for r in after - before)
    assert new_keys == list(range(max_key + 1, max_key + 1 + len(new_keys)))
    again = warehouse.insert_new_customers(out, t["customer_updates"])
    assert again.count() == out.count()


def test_new_keys_do_not_depend_on_partitioning(spark, mid_root):
    from tallystar.sources.tables import Tables
    t = Tables(spark, mid_root)
    results = []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for parts in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            keys = warehouse.new_customer_keys(t["dim_customer"].repartition(int(parts)),
                                               t["customer_updates"].repartition(5))
            results.append(sorted(map(tuple, keys.collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1] and results[0]
