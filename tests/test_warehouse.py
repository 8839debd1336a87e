import datetime as dt
import glob
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallystar import jobs
from tallystar.plans import publish, warehouse
from tallystar.plans.storage import Warehouse
from tallystar.schema import WAREHOUSE_TABLES
from tallystar.session import new_run_dir
from tallystar.sources import export, fs
from tallystar.sources.tables import Tables
from tests.helpers import assert_same, duck, rows_of_duck, rows_of_spark


def raw(spark, root):
    return warehouse.RawInputs.from_tables(Tables(spark, root))


def snapshot(spark, root):
    wh = Warehouse(spark, root)
    return {t: sorted(map(tuple, wh.read(t).collect()), key=repr)
            for t in WAREHOUSE_TABLES + ["fact_quarantine"]}


@pytest.fixture(scope="module")
def reference_build(spark, small_root):
    root = tempfile.mkdtemp(prefix="tallystar-wh-")
    counts = warehouse.build_warehouse(spark, raw(spark, small_root), root, jobs.standard_calendar())
    return root, rows_of_spark(counts)


def test_build_counts_match_reference_sql(reference_build, small_root):
    _, counts = reference_build
    assert_same(counts, rows_of_duck(duck(small_root), warehouse.BUILD_WAREHOUSE_COUNTS_SQL))


@pytest.mark.parametrize("step", warehouse.STEPS)
def test_resume_after_stop_equals_uninterrupted_build(spark, small_root, reference_build, step):
    root = tempfile.mkdtemp(prefix="tallystar-wh-")
    with pytest.raises(warehouse.BuildInterrupted):
        warehouse.WarehouseBuild(spark, raw(spark, small_root), root,
                                 jobs.standard_calendar()).run(stop_after=step)
    assert Warehouse(spark, root).current() is None
    warehouse.resume_warehouse_load(spark, raw(spark, small_root), root, jobs.standard_calendar())
    assert snapshot(spark, root) == snapshot(spark, reference_build[0])


def test_load_if_absent_writes_nothing_when_complete(spark, small_root, reference_build):
    root = reference_build[0]
    before = fs.list_names(spark, f"{root}/manifests")
    counts = warehouse.load_if_absent(spark, raw(spark, small_root), root, jobs.standard_calendar(),
                                      log=lambda *_: None)
    assert fs.list_names(spark, f"{root}/manifests") == before
    assert sorted(rows_of_spark(counts)) == sorted(reference_build[1])


def test_failed_build_leaves_previous_release(spark, small_root, reference_build, monkeypatch):
    root = reference_build[0]
    before = Warehouse(spark, root).current()
    original = warehouse.WarehouseBuild._compute

    def broken(self, step):
        if step == "dim_product":
            raise RuntimeError("source unavailable")
        return original(self, step)

    monkeypatch.setattr(warehouse.WarehouseBuild, "_compute", broken)
    with pytest.raises(RuntimeError):
        warehouse.WarehouseBuild(spark, raw(spark, small_root), root, jobs.standard_calendar()).run()
    assert Warehouse(spark, root).current() == before


def test_month_read_touches_only_its_folder(spark, small_root, reference_build):
    wh = Warehouse(spark, reference_build[0])
    fact = wh.read("fact_sales")
    month = fact.where(F.col("month_key") == 202605)
    query = month._jdf.queryExecution()
    month.collect()
    leaves = query.executedPlan().collectLeaves()
    nodes = [leaves.apply(i) for i in range(leaves.size())]
    scans = [n for n in nodes if "Scan" in n.nodeName()]
    assert scans
    files_read = scans[0].metrics().apply("numFiles").value()
    folder = wh.path("fact_sales").replace("file:", "") + "/month_key=202605"
    assert files_read == len([f for f in os.listdir(folder) if f.endswith(".parquet")])
    assert "PartitionFilters" in query.executedPlan().toString()
    assert month.count() == fact.where(F.col("date_key").between(20260501, 20260531)).count()


def test_release_views_serve_ad_hoc_sql(spark, small_root, reference_build):
    views = Warehouse(spark, reference_build[0]).register(prefix="wh_")
    assert set(views) >= {f"wh_{t}" for t in WAREHOUSE_TABLES}
    top = spark.sql("""
        SELECT p.category, SUM(f.sales_amount) AS revenue
        FROM wh_fact_sales f JOIN wh_dim_product p ON p.product_key = f.product_key
        JOIN wh_dim_date d ON d.date_key = f.date_key
        WHERE d.full_date >= date_sub(:anchor, :days)
        GROUP BY p.category ORDER BY revenue DESC""", args={"anchor": dt.date(2026, 6, 30), "days": 90})
    published = rows_of_spark(jobs.category_revenue_recent(spark, small_root))
    assert {r[0] for r in rows_of_spark(top)} <= {r[0] for r in published}


def test_published_tables_outlive_the_session(spark, small_root, tmp_path):
    spark.conf.set("spark.tallystar.work.dir", str(tmp_path))
    try:
        jobs.load_if_absent(spark, small_root)
        jobs.generate_sales(spark, small_root, n=700, into=jobs.published_warehouse(spark, small_root).root)
        # A session of its own has other temporary views and settings, but finds the same release.
        other = spark.newSession()
        other.conf.set("spark.tallystar.work.dir", str(tmp_path))
        wh = jobs.published_warehouse(other, small_root)
        before = fs.list_names(spark, f"{wh.root}/manifests")
        counts = {r.table_name: r.row_count for r in jobs.load_if_absent(other, small_root).collect()}
        assert fs.list_names(spark, f"{wh.root}/manifests") == before
        fact = wh.read("fact_sales")
        assert fact.count() == counts["fact_sales"] == fact.select("fact_sales_key").distinct().count()
        # The appended fact isn't what the raw files give, so the month is loaded anew.
        month = jobs.read_fact_month(other, small_root)
        assert_same(rows_of_spark(month), rows_of_duck(duck(small_root), publish.READ_FACT_MONTH_SQL))
    finally:
        spark.conf.unset("spark.tallystar.work.dir")


def test_load_day_bounds_the_published_sales(spark, small_root):
    early = jobs.publish_fact_sales(spark, small_root, load_day=dt.date(2026, 3, 31))
    assert early.agg(F.max("date_key")).first()[0] <= 20260331
    late = jobs.publish_fact_sales(spark, small_root, load_day=dt.date(2027, 1, 1))
    assert late.agg(F.max("date_key")).first()[0] > 20260630


def test_export_keeps_spaces_and_quotes(spark, tmp_path):
    report = spark.createDataFrame([(' a "b" ', None), ("#c", 2)], "name string, n int")
    path = export.export_report(report, str(tmp_path / "report"))
    assert [r.line for r in export.exported_lines(spark, path).orderBy("line_number").collect()] == [
        "name | n", ' a "b"  | NULL', "#c | 2"]


def test_a_partitioned_write_works_out_its_rows_once(spark):
    """A month with most of the rows is still split over several sorted files."""
    made = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            made.add(batch.num_rows)
            yield batch

    rows = (spark.range(0, 40_000, 1, 8).selectExpr("int(IF(id % 10 = 0, 1, 2)) AS month_key", "hash(id) AS day")
            .mapInArrow(counted, "month_key int, day int"))
    wh, size = Warehouse(spark, new_run_dir(spark, "test-layout")), "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "50k")
    try:
        path = wh.write_table("t", rows, partition_by=["month_key"], sort_within=["day"])
    finally:
        spark.conf.unset(size)
    assert made.value == 40_000
    files = glob.glob(path.removeprefix("file:") + "/month_key=2/*.parquet")
    days = [pq.read_table(f, partitioning=None)["day"].to_pylist() for f in files]
    assert len(files) > 1 and sum(map(len, days)) == 36_000 and all(d == sorted(d) for d in days)
