import os
import shutil
import tempfile
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallystar import jobs
from tallystar.plans import publish, warehouse
from tallystar.schema import FACT_FEED
from tallystar.sources.tables import Tables
from tallystar.streaming.customer_stream import CustomerStream
from tallystar.streaming.fact_stream import QUARANTINE, FactStream, holding_keys, merged_from
from tests.helpers import assert_same, duck, rows_of_duck, rows_of_spark


def split_by(path: str, column: str, parts: int, out_dir: str) -> list[str]:
    """Write a table as ``parts`` files in ``column`` order (the arrival order)."""
    table = pq.read_table(path).sort_by(column)
    n = table.num_rows
    files = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        f = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(chunk, f)
        os.utime(f, (1_700_000_000 + i, 1_700_000_000 + i))
        files.append(f)
    return files


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="tallystar-stream-test-")


def fact_stream(spark, root, state):
    t = Tables(spark, root)
    return FactStream(spark, state, t["dim_product"], t["dim_customer"], t["dim_region"],
                      t["dim_channel"], jobs.standard_calendar())


def test_fact_stream_survives_restart(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    staged = os.path.join(scratch, "staged")
    landing = os.path.join(scratch, "landing")
    os.makedirs(staged)
    os.makedirs(landing)
    files = split_by(os.path.join(root, "fact_sales.parquet"), "loaded_at", 4, staged)
    state = os.path.join(scratch, "state")
    for f in files[:2]:
        shutil.copy2(f, landing)
    fact_stream(spark, root, state).run(landing, state + "/_checkpoint")
    for f in files[2:]:
        shutil.copy2(f, landing)
    stream = fact_stream(spark, root, state)
    stream.run(landing, state + "/_checkpoint")
    con = duck(root)
    assert_same(rows_of_spark(stream.fact()), rows_of_duck(con, publish.STREAM_FACT_APPEND_SQL))
    daily = sorted(rows_of_spark(stream.daily_revenue()))
    regrouped = sorted(rows_of_spark(
        stream.fact().groupBy(F.to_date(F.col("date_key").cast("string"), "yyyyMMdd").alias("d"))
        .agg(F.sum("sales_amount").cast("decimal(22,2)"), F.count(F.lit(1)))))
    assert daily == regrouped
    feed_rows = Tables(spark, root)["fact_sales"].count()
    assert stream.fact().count() + stream.quarantine().count() == feed_rows
    assert stream.fact().groupBy("fact_sales_key").count().where("count > 1").count() == 0


def test_replayed_batch_is_not_counted_twice(spark, data_dir, scratch, monkeypatch):
    root = os.path.join(data_dir, "sf0.001")
    batch = spark.read.schema(FACT_FEED).parquet(os.path.join(root, "fact_sales.parquet"))
    state = os.path.join(scratch, "state")
    stream = fact_stream(spark, root, state)

    def crash(*_args, **_kwargs):
        raise RuntimeError("stopped before the commit")

    monkeypatch.setattr(stream.log, "commit", crash)
    with pytest.raises(RuntimeError):
        stream.process(batch, 0)
    monkeypatch.undo()
    stream.process(batch, 0)
    stream.process(batch, 0)
    con = duck(root)
    assert_same(rows_of_spark(stream.fact()), rows_of_duck(con, publish.STREAM_FACT_APPEND_SQL))
    stream.process(batch, 1)
    assert stream.fact().count() == rows_of_duck(con, f"SELECT count(*) FROM ({publish.STREAM_FACT_APPEND_SQL})")[0][0]
    assert stream.quarantine().where("batch = 1 AND reason <> 'duplicate'").count() == 0


def test_a_batch_is_read_once_for_each_of_its_outputs(spark, small_root, scratch, monkeypatch):
    stream = fact_stream(spark, small_root, os.path.join(scratch, "state"))
    plans, write = {}, stream.log.write

    def noted(table, batch_id, df, **options):
        plans[table] = df._jdf.queryExecution().executedPlan().toString()
        write(table, batch_id, df, **options)

    monkeypatch.setattr(stream.log, "write", noted)
    stream.process(spark.read.schema(FACT_FEED).parquet(os.path.join(small_root, "fact_sales.parquet")), 0)
    # Ranges would be found from a sample, for which all rows are worked out before they are written.
    assert "rangepartitioning" not in plans["fact"] and "REBALANCE" in plans["fact"]
    assert "sales_amount" not in plans["fact"].split("Exchange")[-1]
    # Late rows, repeated keys and all others: rows without a key are among the last.
    assert plans["quarantine"].count("FileScan parquet") == 3


def test_few_folders_hold_every_decided_key_once():
    for batch in range(70):
        held = [b for last in holding_keys(batch) for b in range(merged_from(last), last + 1)]
        assert sorted(held) == list(range(batch)) and len(holding_keys(batch)) <= 7


def test_batches_meet_the_keys_of_earlier_ones(spark, small_root, scratch):
    """Keys of several ranges over five batches, each repeated in a later one."""
    stream = fact_stream(spark, small_root, os.path.join(scratch, "state"))
    row = spark.read.schema(FACT_FEED).parquet(os.path.join(small_root, "fact_sales.parquet")).limit(1)

    def batch(*keys):
        return row.drop("fact_sales_key").crossJoin(spark.createDataFrame([(k,) for k in keys], "fact_sales_key long")
                                                    ).select(*FACT_FEED.names)

    far = publish.KEYS_IN_RANGE
    for i, keys in enumerate([(1, far), (2, 1), (3 * far, None), (far, 2, 4), (4, 3 * far, 5)]):
        stream.process(batch(*keys), i)
    again = stream.log.read("quarantine", QUARANTINE).where("reason = 'duplicate'").select("batch", "fact_sales_key")
    assert sorted(map(tuple, again.collect())) == [(1, 1), (3, 2), (3, far), (4, 4), (4, 3 * far)]


def test_customer_stream_applies_latest_change(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.01")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    split_by(os.path.join(root, "customer_updates.parquet"), "updated_at", 3, landing)
    t = Tables(spark, root)
    stream = CustomerStream(spark, os.path.join(scratch, "state"), t["dim_customer"])
    stream.run(landing, os.path.join(scratch, "state", "_checkpoint"))
    got = {r["customer_id"]: tuple(r) for r in stream.current().collect()}
    expected = {r[1]: r for r in rows_of_duck(duck(root), warehouse.STREAM_CUSTOMER_UPSERT_SQL)}
    assert got.keys() == expected.keys()
    old_max = t["dim_customer"].agg({"customer_key": "max"}).first()[0]
    keys = [v[0] for v in got.values()]
    assert len(set(keys)) == len(keys)
    for cid, row in got.items():
        assert row[1:] == expected[cid][1:]
        if expected[cid][0] <= old_max:
            assert row[0] == expected[cid][0]
        else:
            assert row[0] > old_max


def test_files_in_any_order_and_conflicts_at_one_instant(spark, small_root, scratch):
    t = Tables(spark, small_root)
    keys = [t[f"dim_{n}"].agg(F.max(f"{n}_key")).first()[0] for n in ("product", "customer", "region", "channel")]
    one = spark.createDataFrame([(0, 20260105, *keys, 1, Decimal("2.50"), Decimal("0.00"), None)], FACT_FEED)
    at = "timestamp_ntz'2026-04-0{} 00:00:00'"

    def sale(key, day, quantity):
        return (one.withColumn("fact_sales_key", F.lit(key).cast("long"))
                .withColumn("loaded_at", F.expr(at.format(day)))
                .withColumn("quantity", F.lit(quantity).cast("int")))

    landing, state = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    # Key 1 lands late copy first; key 2 has two versions at once and an agreeing one later.
    sale(1, 5, 4).union(sale(2, 3, 1)).coalesce(1).write.parquet(landing)
    sale(1, 2, 3).union(sale(2, 3, 2)).union(sale(2, 4, 1)).coalesce(1).write.mode("append").parquet(landing)
    stream = fact_stream(spark, small_root, state)
    stream.run(landing, state + "/_checkpoint")
    assert [(r.fact_sales_key, r.quantity) for r in stream.fact().collect()] == [(1, 3)]
    assert sorted((r.fact_sales_key, r.quantity, r.reason) for r in stream.quarantine().collect()) == [
        (1, 4, "duplicate"), (2, 1, "conflict"), (2, 1, "duplicate"), (2, 2, "conflict")]


def test_older_customer_change_never_undoes_a_newer_one(spark, small_root, scratch):
    t = Tables(spark, small_root)
    known = t["dim_customer"].where("customer_key = 2").first()["customer_id"]
    change = t["customer_updates"].limit(1)

    def changed(customer_id, day, phone):
        return (change.withColumn("customer_id", F.lit(customer_id)).withColumn("phone", F.lit(phone))
                .withColumn("updated_at", F.expr(f"timestamp_ntz'2026-05-0{day} 00:00:00'")))

    stream = CustomerStream(spark, os.path.join(scratch, "state"), t["dim_customer"])
    # Made-up numbers and ids.
    stream.process(changed(known, 5, "newest").union(changed("New-1", 2, "a")).union(changed("NEW-1 ", 3, "b")), 0)
    stream.process(changed(known.lower(), 4, "older").union(changed("new-1", 4, "c")), 1)
    rows = {r.customer_id: r.phone for r in stream.current().collect()}
    assert rows[known] == "newest"
    assert rows["New-1"] == "c" and "NEW-1 " not in rows and "new-1" not in rows
