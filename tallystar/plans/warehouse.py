"""The full warehouse build, its start-up guard and its restart.

``build_warehouse`` loads every dimension, builds the calendar, validates and
quarantines the fact, writes the fact partitioned by month, and publishes all
tables in one release whose manifest is the completion marker. Each step's
output is a new table version recorded by a step marker under
``builds/<build id>/``; a build that stops part way is finished by
``resume_warehouse_load``, which keeps completed steps, ignores unfinished
writes (their folders have no step marker) and redoes the rest. All steps are
deterministic, so a resumed build equals an uninterrupted one.
"""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.operators import loading, quality
from tallystar.operators.calendar import Calendar, build_calendar
from tallystar.plans import publish, sales_load
from tallystar.plans.storage import Folders, Warehouse, new_version
from tallystar.schema import CUSTOMER_ATTRIBUTES, FACT_PUBLISHED, REGION_NATURAL_KEY, WAREHOUSE_TABLES
from tallystar.sources import fs
from tallystar.sources.tables import Tables, files_version


class BuildInterrupted(RuntimeError):
    """Raised by a build told to stop after a step (used to exercise restarts)."""


@dataclass
class RawInputs:
    """The raw tables a build reads."""

    feed: DataFrame
    dim_customer: DataFrame
    dim_product: DataFrame
    dim_region: DataFrame
    dim_channel: DataFrame
    customer_updates: DataFrame
    region_updates: DataFrame
    channel_names: DataFrame
    #: Changes with the stored files.
    version: str = ""

    @classmethod
    def from_tables(cls, tables: Tables) -> "RawInputs":
        return cls(feed=tables.feed(), dim_customer=tables["dim_customer"],
                   dim_product=tables["dim_product"], dim_region=tables["dim_region"],
                   dim_channel=tables["dim_channel"], customer_updates=tables["customer_updates"],
                   region_updates=tables["region_updates"], channel_names=tables["channel_names"],
                   version=files_version(tables.spark, tables.root))


def inputs_of(version: str, calendar: Calendar) -> str:
    """What a table was made from: the raw files and the last day of the calendar."""
    return f"{version} {calendar.end}"


# -- dimension loads ------------------------------------------------------------------

def load_channels(dim_channel: DataFrame, channel_names: DataFrame,
                  issued: DataFrame | None = None) -> DataFrame:
    """Insert-if-absent of channel names; names sharing a new key add one channel."""
    return loading.insert_missing(dim_channel, channel_names, ["channel_name"], "channel_key",
                                  on_duplicate="smallest", issued=issued)


def load_regions(dim_region: DataFrame, region_updates: DataFrame,
                 issued: DataFrame | None = None) -> DataFrame:
    """Upsert of cities: known cities take the new region group, even a null one."""
    return loading.upsert(dim_region, region_updates, REGION_NATURAL_KEY, ["region_group"],
                          "region_key", issued)


def upsert_customers(dim_customer: DataFrame, customer_updates: DataFrame,
                     issued: DataFrame | None = None) -> DataFrame:
    """Type 1 upsert of customer changes and new customers on customer_id."""
    source = customer_updates.drop("updated_at")
    return loading.upsert(dim_customer, source, ["customer_id"], CUSTOMER_ATTRIBUTES,
                          "customer_key", issued)


def insert_new_customers(dim_customer: DataFrame, customer_updates: DataFrame,
                         issued: DataFrame | None = None) -> DataFrame:
    """Insert-if-absent of customers on customer_id; existing rows never change."""
    return loading.insert_missing(dim_customer, customer_updates.drop("updated_at"),
                                  ["customer_id"], "customer_key", on_duplicate="error", issued=issued)


def new_customer_keys(dim_customer: DataFrame, customer_updates: DataFrame,
                      issued: DataFrame | None = None) -> DataFrame:
    """Keys the next load would give to new customer ids (one per new natural key)."""
    fresh = loading.new_natural_keys(dim_customer, customer_updates, ["customer_id"])
    ids = fresh.groupBy("_nk").agg(F.min("customer_id").alias("customer_id"))
    keyed = loading.assign_keys(ids.select("customer_id"), dim_customer, "customer_key",
                                ["customer_id"], issued)
    return keyed.select("customer_id", "customer_key")


# -- loads into the published dimensions ----------------------------------------------------

#: The natural key of each dimension whose surrogate keys loads assign.
NATURAL_KEYS = {"dim_channel": ["channel_name"], "dim_region": REGION_NATURAL_KEY,
                "dim_customer": ["customer_id"]}


def _key_column(table: str) -> str:
    return table.removeprefix("dim_") + "_key"


def issued_keys(wh: Warehouse, table: str) -> DataFrame | None:
    """Every surrogate key that a release of ``table`` ever had, if there was one."""
    return wh.read(f"{table}_issued") if wh.path(f"{table}_issued") else None


def with_issued_keys(wh: Warehouse, table: str, path: str) -> dict[str, Folders]:
    """A written version of a dimension, and the issued keys with its new ones added."""
    fresh = loading.newly_issued(wh.spark.read.parquet(path), NATURAL_KEYS[table], _key_column(table),
                                 issued_keys(wh, table))
    name = f"{table}_issued"
    return {table: path} if fresh.isEmpty() else {
        table: path, name: wh.extended(name, wh.write_table(name, fresh.coalesce(1)))}


def published_or(wh: Warehouse, table: str, given: DataFrame) -> DataFrame:
    """The published version of a dimension that a load builds on; without one, the given rows."""
    return wh.read(table) if wh.path(table) else given


class CustomerBatches:
    """Loads the customer changes of one day after another, each onto what the one before left.

    The release lists the days that are loaded, so none is applied again.
    """

    def __init__(self, wh: Warehouse, dim_customer: DataFrame, changes: DataFrame):
        self.wh, self.changes = wh, changes.withColumn("_day", F.to_date("updated_at").cast("string"))
        self.loaded: list[str] = (wh.current() or {}).get("customer_batches", [])
        if not wh.path("dim_customer"):
            wh.publish(with_issued_keys(wh, "dim_customer", wh.write_table("dim_customer", dim_customer)))

    def latest(self, day: str) -> DataFrame:
        """The last change of each customer on one day, ties broken by the attributes."""
        order = ["updated_at", *CUSTOMER_ATTRIBUTES, "customer_id"]
        rows = loading.with_natural_key(self.changes.where(F.col("_day") == day), ["customer_id"])
        return rows.groupBy("_nk").agg(F.max(F.struct(*order)).alias("_last")).select("_last.*")

    def load(self) -> bool:
        """Load all days that are not loaded yet; tells whether there were any."""
        days = sorted({r[0] for r in self.changes.select("_day").distinct().collect()} - set(self.loaded))
        for day in days:
            merged = upsert_customers(self.wh.read("dim_customer"), self.latest(day),
                                      issued_keys(self.wh, "dim_customer"))
            path = self.wh.write_table("dim_customer", merged)
            self.loaded = [*self.loaded, day]
            self.wh.publish(with_issued_keys(self.wh, "dim_customer", path), extra={"customer_batches": self.loaded})
        return bool(days)


# -- the build ---------------------------------------------------------------------------

STEPS = ["dim_date", "dim_channel", "dim_region", "dim_customer", "dim_product", "fact_sales",
         "daily_sales", "fact_quarantine", "sale_keys"]


class WarehouseBuild:
    """One build of the warehouse under ``root``, resumable by its id."""

    def __init__(self, spark: SparkSession, raw: RawInputs, root: str, calendar: Calendar,
                 build_id: str | None = None, log=print):
        self.spark = spark
        self.raw = raw
        self.wh = Warehouse(spark, root)
        self.calendar = calendar
        self.build_id = build_id or new_version()
        self.state = f"{self.wh.root}/builds/{self.build_id}"
        self.log = log
        self.inputs = inputs_of(raw.version, calendar)
        self._decisions: DataFrame | None = None

    def _marker(self, step: str) -> str:
        return f"{self.state}/{step}.json"

    def done_steps(self) -> dict[str, str]:
        out = {}
        for step in STEPS:
            text = fs.read_text(self.spark, self._marker(step))
            if text:
                out[step] = json.loads(text)["path"]
        return out

    def _decided(self) -> DataFrame:
        if self._decisions is None:
            r = self.raw
            self._decisions = publish.decide(self.spark, r.feed, r.dim_product, r.dim_customer,
                                             r.dim_region, r.dim_channel, self.calendar)
        return self._decisions

    def _compute(self, step: str) -> tuple[DataFrame, dict]:
        r = self.raw
        if step == "dim_date":
            return build_calendar(self.spark, self.calendar.start, self.calendar.end), {}
        if step == "dim_channel":
            return load_channels(r.dim_channel, r.channel_names, issued_keys(self.wh, step)), {}
        if step == "dim_region":
            return load_regions(r.dim_region, r.region_updates, issued_keys(self.wh, step)), {}
        if step == "dim_customer":
            return upsert_customers(r.dim_customer, r.customer_updates, issued_keys(self.wh, step)), {}
        if step == "dim_product":
            return r.dim_product, {}
        if step == "fact_sales":
            return publish.published_rows(self._decided()), {**publish.FACT_LAYOUT,
                                                             "counted": quality.row_counts(step)}
        if step == "daily_sales":
            fact = self.spark.read.schema(FACT_PUBLISHED).parquet(self.done_steps()["fact_sales"])
            return publish.daily_totals(fact), publish.DAILY_LAYOUT
        if step == "fact_quarantine":
            return (publish.by_arrival(publish.quarantined_rows(r.feed, self._decided())),
                    publish.QUARANTINE_LAYOUT)
        if step == "sale_keys":
            return publish.published_keys(self._decided()), publish.LEDGER_LAYOUT
        raise ValueError(step)

    def _run_step(self, step: str) -> str:
        df, options = self._compute(step)
        # Each attempt writes a fresh folder: an attempt that stopped half way
        # leaves a folder no marker points to, which readers never see.
        version = f"{self.build_id}-{uuid.uuid4().hex[:8]}"
        counts: dict[str, int] = {}
        path = self.wh.write_table(step, df, version=version, counts=counts, **options)
        fs.write_text(self.spark, self._marker(step), json.dumps({"path": path, "counts": counts}))
        return path

    def run(self, stop_after: str | None = None, parallel_steps: int = 4) -> dict:
        """Run the remaining steps and publish; returns the manifest.

        The dimension steps are independent small jobs, so they are submitted
        from a thread pool and Spark runs them side by side; the fact steps
        follow. With ``stop_after`` every step runs in order and the build
        stops right after that step has been recorded.
        """
        if not fs.exists(self.spark, self._marker("inputs")):
            fs.write_text(self.spark, self._marker("inputs"), json.dumps(self.inputs))
        done = self.done_steps()
        todo = [s for s in STEPS if s not in done]
        dims = [s for s in todo if s.startswith("dim_")]
        if stop_after is None and parallel_steps > 1 and len(dims) > 1:
            with ThreadPoolExecutor(max_workers=parallel_steps) as pool:
                futures = {step: pool.submit(self._run_step, step) for step in dims}
                for step, fut in futures.items():
                    done[step] = fut.result()
            todo = [s for s in todo if s not in dims]
        for step in todo:
            done[step] = self._run_step(step)
            if stop_after == step:
                raise BuildInterrupted(step)
        self.validate(done)
        for table in NATURAL_KEYS:
            done |= with_issued_keys(self.wh, table, done[table])
        self.wh.publish(done, extra={"complete": True, "build": self.build_id, "customer_batches": [],
                                     **sales_load.loaded_until(self.raw.feed)}, inputs=self.inputs)
        return self.wh.current()

    def validate(self, done: dict[str, str]) -> None:
        """Fail before publishing if the written fact breaks any rule.

        The fact is checked against the dimensions of this release. Findings
        in the dimensions themselves come from the source systems, whose rows
        the loads keep as given; ``validate_warehouse`` reports them. What can be
        told from single rows was counted while the fact was written.
        """
        counts = json.loads(fs.read_text(self.spark, self._marker("fact_sales"))).get("counts")
        tables = {t: self.spark.read.parquet(done[t]) for t in
                  ("fact_sales", "dim_customer", "dim_product", "dim_region", "dim_channel")}
        findings = quality.validate_warehouse(self.spark, tables, self.calendar,
                                              only={"fact_sales"}, counted={"fact_sales": counts})
        quality.enforce(findings, log=self.log)


def table_counts_of(wh: Warehouse) -> DataFrame:
    """Row counts of the six published tables, read back from storage."""
    frames = []
    for table in WAREHOUSE_TABLES:
        frames.append(wh.read(table).agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(table).alias("table_name"), "row_count"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def build_warehouse(spark: SparkSession, raw: RawInputs, root: str, calendar: Calendar,
                    stop_after: str | None = None) -> DataFrame:
    """Rebuild the whole warehouse under ``root`` and publish it as one release."""
    WarehouseBuild(spark, raw, root, calendar).run(stop_after=stop_after)
    return table_counts_of(Warehouse(spark, root))


def pending_build(spark: SparkSession, root: str, inputs: str) -> str | None:
    """The newest build under ``root``, if it was never published and its inputs are unchanged."""
    wh = Warehouse(spark, root)
    newest = max(fs.list_names(spark, f"{wh.root}/builds"), default="")
    if newest <= (wh.current() or {}).get("build", ""):
        return None
    started_with = fs.read_text(spark, f"{wh.root}/builds/{newest}/inputs.json")
    return newest if started_with == json.dumps(inputs) else None


def resume_warehouse_load(spark: SparkSession, raw: RawInputs, root: str,
                          calendar: Calendar) -> DataFrame:
    """Finish a stopped build, or build when no complete release exists."""
    wh = Warehouse(spark, root)
    build_id = pending_build(spark, root, inputs_of(raw.version, calendar))
    if build_id is not None or not wh.is_complete(WAREHOUSE_TABLES):
        WarehouseBuild(spark, raw, root, calendar, build_id=build_id).run()
    return table_counts_of(wh)


def load_if_absent(spark: SparkSession, raw: RawInputs, root: str, calendar: Calendar,
                   log=print) -> DataFrame:
    """Build only when the published warehouse is missing or incomplete.

    Tests each of the six tables and the completion marker; when all are
    present nothing is written and the existing tables are described.
    """
    wh = Warehouse(spark, root)
    if wh.is_complete(WAREHOUSE_TABLES):
        log(f"warehouse under {root} is complete; nothing to do")
    else:
        WarehouseBuild(spark, raw, root, calendar).run()
    return table_counts_of(wh)


def load_if_changed(spark: SparkSession, raw: RawInputs, root: str, calendar: Calendar) -> None:
    """Build unless the published tables were made from these files and this calendar."""
    wh = Warehouse(spark, root)
    if not (wh.is_complete(WAREHOUSE_TABLES)
            and wh.holds(WAREHOUSE_TABLES, inputs_of(raw.version, calendar))):
        WarehouseBuild(spark, raw, root, calendar).run()


# -- reference SQL (DuckDB) -------------------------------------------------------------
# The loads restated in SQL over tables registered as views under their names.

def _nk(cols: list[str]) -> str:
    return " AND ".join(f"lower(rtrim(t.{c}, ' ')) = lower(rtrim(s.{c}, ' '))" for c in cols)


LOAD_CHANNELS_SQL = """
WITH fresh AS (
  SELECT lower(rtrim(s.channel_name, ' ')) AS nk, min(s.channel_name) AS channel_name
  FROM channel_names s
  WHERE NOT EXISTS (SELECT 1 FROM dim_channel t
                    WHERE lower(rtrim(t.channel_name, ' ')) = lower(rtrim(s.channel_name, ' ')))
  GROUP BY 1)
SELECT channel_key, channel_name FROM dim_channel
UNION ALL
SELECT CAST((SELECT coalesce(max(channel_key), 0) FROM dim_channel)
            + row_number() OVER (ORDER BY channel_name) AS BIGINT), channel_name
FROM fresh
"""

LOAD_REGIONS_SQL = f"""
SELECT t.region_key, t.country, t.state_province, t.city,
       CASE WHEN s.city IS NOT NULL THEN s.region_group ELSE t.region_group END AS region_group
FROM dim_region t LEFT JOIN region_updates s ON {_nk(REGION_NATURAL_KEY)}
UNION ALL
SELECT CAST((SELECT coalesce(max(region_key), 0) FROM dim_region)
            + row_number() OVER (ORDER BY s.country, s.state_province, s.city) AS BIGINT),
       s.country, s.state_province, s.city, s.region_group
FROM region_updates s
WHERE NOT EXISTS (SELECT 1 FROM dim_region t WHERE {_nk(REGION_NATURAL_KEY)})
"""

UPSERT_CUSTOMERS_SQL = f"""
SELECT t.customer_key, t.customer_id,
       {', '.join(f"CASE WHEN s.customer_id IS NOT NULL THEN s.{a} ELSE t.{a} END AS {a}"
                  for a in CUSTOMER_ATTRIBUTES)}
FROM dim_customer t LEFT JOIN customer_updates s ON {_nk(['customer_id'])}
UNION ALL
SELECT CAST((SELECT coalesce(max(customer_key), 0) FROM dim_customer)
            + row_number() OVER (ORDER BY s.customer_id) AS BIGINT),
       s.customer_id, {', '.join('s.' + a for a in CUSTOMER_ATTRIBUTES)}
FROM customer_updates s
WHERE NOT EXISTS (SELECT 1 FROM dim_customer t WHERE {_nk(['customer_id'])})
"""

LOAD_CUSTOMER_BATCHES_SQL = f"""
WITH latest AS (
  SELECT *, lower(rtrim(customer_id, ' ')) AS nk, CAST(updated_at AS DATE) AS day
  FROM (SELECT * FROM customer_updates UNION ALL BY NAME SELECT * FROM later_customer_updates)
  QUALIFY row_number() OVER (PARTITION BY nk, day ORDER BY updated_at DESC,
    {', '.join(f'{a} DESC NULLS LAST' for a in [*CUSTOMER_ATTRIBUTES, 'customer_id'])}) = 1),
last AS (SELECT * FROM latest QUALIFY row_number() OVER (PARTITION BY nk ORDER BY day DESC) = 1),
fresh AS (
  SELECT nk, customer_id, row_number() OVER (ORDER BY day, customer_id) AS n
  FROM (SELECT * FROM latest QUALIFY row_number() OVER (PARTITION BY nk ORDER BY day) = 1)
  WHERE nk NOT IN (SELECT lower(rtrim(customer_id, ' ')) FROM dim_customer))
SELECT t.customer_key, t.customer_id,
       {', '.join(f"CASE WHEN s.nk IS NOT NULL THEN s.{a} ELSE t.{a} END AS {a}"
                  for a in CUSTOMER_ATTRIBUTES)}
FROM dim_customer t LEFT JOIN last s ON s.nk = lower(rtrim(t.customer_id, ' '))
UNION ALL
SELECT CAST((SELECT coalesce(max(customer_key), 0) FROM dim_customer) + n AS BIGINT),
       fresh.customer_id, {', '.join('last.' + a for a in CUSTOMER_ATTRIBUTES)}
FROM fresh JOIN last USING (nk)
"""

INSERT_NEW_CUSTOMERS_SQL = f"""
SELECT customer_key, customer_id, {', '.join(CUSTOMER_ATTRIBUTES)} FROM dim_customer
UNION ALL
SELECT CAST((SELECT coalesce(max(customer_key), 0) FROM dim_customer)
            + row_number() OVER (ORDER BY s.customer_id) AS BIGINT),
       s.customer_id, {', '.join('s.' + a for a in CUSTOMER_ATTRIBUTES)}
FROM customer_updates s
WHERE NOT EXISTS (SELECT 1 FROM dim_customer t WHERE {_nk(['customer_id'])})
"""

ASSIGN_CUSTOMER_KEYS_SQL = f"""
WITH fresh AS (
  SELECT lower(rtrim(s.customer_id, ' ')) AS nk, min(s.customer_id) AS customer_id
  FROM customer_updates s
  WHERE NOT EXISTS (SELECT 1 FROM dim_customer t WHERE {_nk(['customer_id'])})
  GROUP BY 1)
SELECT customer_id, CAST((SELECT coalesce(max(customer_key), 0) FROM dim_customer)
                         + row_number() OVER (ORDER BY customer_id) AS BIGINT) AS customer_key
FROM fresh
"""

CUSTOMER_CHANGE_REPORT_SQL = f"""
WITH j AS (
  SELECT s.*, t.customer_key, {', '.join(f't.{a} AS old_{a}' for a in CUSTOMER_ATTRIBUTES)}
  FROM customer_updates s LEFT JOIN dim_customer t ON {_nk(['customer_id'])})
SELECT customer_id, customer_key, 'new' AS attribute, CAST(NULL AS VARCHAR) AS old_value,
       CAST(NULL AS VARCHAR) AS new_value FROM j WHERE customer_key IS NULL
""" + "".join(f"""UNION ALL
SELECT customer_id, customer_key, '{a}', CAST(old_{a} AS VARCHAR), CAST({a} AS VARCHAR) FROM j
WHERE customer_key IS NOT NULL AND {a} IS DISTINCT FROM old_{a}
""" for a in CUSTOMER_ATTRIBUTES)

_CALENDAR_DAYS_SQL = ("SELECT count(*) FROM range(DATE '2023-01-01', DATE '2026-07-01', "
                      "INTERVAL 1 DAY) t(d)")


def _build_counts_sql() -> str:
    from tallystar.plans.publish import PUBLISH_FACT_SALES_SQL
    parts = [("dim_date", _CALENDAR_DAYS_SQL),
             ("dim_region", f"SELECT count(*) FROM ({LOAD_REGIONS_SQL})"),
             ("dim_customer", f"SELECT count(*) FROM ({UPSERT_CUSTOMERS_SQL})"),
             ("dim_product", "SELECT count(*) FROM dim_product"),
             ("dim_channel", f"SELECT count(*) FROM ({LOAD_CHANNELS_SQL})"),
             ("fact_sales", f"SELECT count(*) FROM ({PUBLISH_FACT_SALES_SQL})")]
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, CAST(({sql}) AS BIGINT) AS row_count"
        for name, sql in parts)


BUILD_WAREHOUSE_COUNTS_SQL = _build_counts_sql()

# The continuous upsert applies the latest change per key; a new id keeps its first spelling.
STREAM_CUSTOMER_UPSERT_SQL = UPSERT_CUSTOMERS_SQL.replace(
    "customer_updates s",
    "(SELECT * REPLACE (first_value(customer_id) OVER (PARTITION BY lower(rtrim(customer_id, ' ')) "
    "ORDER BY updated_at, customer_id) AS customer_id) FROM customer_updates QUALIFY row_number() OVER "
    "(PARTITION BY lower(rtrim(customer_id, ' ')) ORDER BY updated_at DESC) = 1) s")
