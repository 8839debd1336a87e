"""Bringing the published fact up to date with the sales that arrived since the last load.

The feed only grows, so a load takes the rows that arrived after the last one's.
They can change earlier decisions: a late copy of a published sale that differs from it
withdraws the sale, and a sale that was rejected for an unknown day or reference
may pass once the calendar or the dimensions hold it. All keys in question are decided
anew from all their rows, which the warehouse holds: published rows in the fact,
the others in the quarantine.

What a load reads and writes follows from what arrived, not from what is stored.
The ledger of published keys is stored by key ranges and tells in which months a key lies, so
a load opens only the ranges and months it needs. Only months in which sales are
added or withdrawn are written again, with their daily totals; the release names the old
folders of the others.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions import money
from tallystar.operators.calendar import Calendar, extend_calendar
from tallystar.plans import publish
from tallystar.plans.storage import Folders, Warehouse, parts_of, read_folders
from tallystar.schema import DAILY_SALES, DIM_DATE, FACT_FEED, FACT_PUBLISHED, FACT_QUARANTINE, SALE_KEYS
from tallystar.session import new_run_dir
from tallystar.sources.tables import with_row_position

#: Reasons that new days or dimension rows can settle.
OPEN_REASONS = ["date", "product", "customer", "region", "channel"]
REPORT = "month_key int, added_rows bigint, removed_rows bigint, row_count bigint, revenue decimal(22,2)"


def loaded_until(feed: DataFrame) -> dict[str, str]:
    """For a release: the latest arrival that it holds; a later load takes what came after it."""
    last = feed.agg(F.max("loaded_at")).first()[0]
    return {"sales_loaded_until": str(last or dt.datetime.min)}


def write_sales(wh: Warehouse, feed: DataFrame, decided: DataFrame) -> dict[str, str]:
    """Write the fact, its daily totals, its quarantine and its ledger of keys in full."""
    rejected = publish.by_arrival(publish.quarantined_rows(feed, decided))
    fact = wh.write_table("fact_sales", publish.published_rows(decided), **publish.FACT_LAYOUT)
    return {"fact_sales": fact, "daily_sales": write_daily_totals(wh, fact),
            "fact_quarantine": wh.write_table("fact_quarantine", rejected, **publish.QUARANTINE_LAYOUT),
            "sale_keys": wh.write_table("sale_keys", publish.published_keys(decided), **publish.LEDGER_LAYOUT)}


def write_daily_totals(wh: Warehouse, fact: Folders) -> str:
    """Write the daily totals of the sales in these folders; returns their path."""
    totals = publish.daily_totals(read_folders(wh.spark, fact, FACT_PUBLISHED))
    return wh.write_table("daily_sales", totals, **publish.DAILY_LAYOUT)


def daily_sales(wh: Warehouse) -> DataFrame:
    """The published daily totals; a release without them has only the fact to sum up."""
    return wh.read("daily_sales", DAILY_SALES) if wh.path("daily_sales") else wh.read("fact_sales", FACT_PUBLISHED)


def append_sales(wh: Warehouse, rows: DataFrame) -> DataFrame:
    """Publish further sales and their daily totals; stored rows stay where they are."""
    path = wh.write_table("fact_sales", rows, **publish.FACT_LAYOUT)
    tables: dict[str, Folders] = {"fact_sales": wh.extended("fact_sales", path)}
    if wh.path("daily_sales") or not wh.path("fact_sales"):
        # A day's total may then lie in several rows, which add up.
        tables["daily_sales"] = wh.extended("daily_sales", write_daily_totals(wh, path))
    wh.publish(tables)
    return wh.spark.read.schema(rows.schema).parquet(path)


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared working folder, so that it is worked out once."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _feed_columns() -> list[Column]:
    return [F.col(f.name).cast(f.dataType) for f in FACT_FEED.fields]


def _values(df: DataFrame, column: str) -> list:
    """The few distinct values of a column that tells a table's parts."""
    return [r[0] for r in df.select(column).distinct().collect()]


class SalesLoad:
    """One load of new sales into the release of ``wh``.

    :meth:`run` writes table versions and returns them without publishing, so that a
    caller can publish them together with others.
    """

    def __init__(self, wh: Warehouse, feed: DataFrame, product: DataFrame, customer: DataFrame,
                 region: DataFrame, channel: DataFrame, calendar: Calendar):
        self.spark: SparkSession = wh.spark
        self.wh, self.feed, self.calendar = wh, feed, calendar
        self.dims = (product, customer, region, channel)

    def _questioned(self, new: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """The keys to decide anew, with all their rows, and those of them that are published."""
        rejected = self.wh.read("fact_quarantine", FACT_QUARANTINE)
        open_keys = rejected.where(F.col("reason").isin(OPEN_REASONS)).select("fact_sales_key")
        keys = _stored(new.select("fact_sales_key").union(open_keys).where("fact_sales_key is not null")
                       .distinct(), "sale-keys-to-decide")
        ranges = _values(keys.select(publish.key_range().alias("r")), "r")
        known = _stored(self.wh.read_parts("sale_keys", ranges, SALE_KEYS)
                        .join(keys, "fact_sales_key", "left_semi"), "published-keys-to-decide")
        fact = self.wh.read_parts("fact_sales", _values(known, "month_key"), FACT_PUBLISHED)
        published = fact.join(known.select("fact_sales_key", "loaded_at"), "fact_sales_key")
        columns = _feed_columns()
        # Only published rows have a month.
        earlier = _stored(published.select(*columns, "month_key").unionAll(
            rejected.join(keys, "fact_sales_key", "left_semi").select(*columns, F.lit(None))), "sales-to-decide")
        rows = with_row_position(new).unionAll(with_row_position(earlier).drop("month_key"))
        return keys, rows, earlier.where("month_key IS NOT NULL").select("fact_sales_key", "month_key")

    def run(self) -> tuple[dict[str, Folders], dict[str, str]] | None:
        """The tables that change and notes for the release; None if nothing is new."""
        wh, release = self.wh, self.wh.current()
        since = dt.datetime.fromisoformat(release["sales_loaded_until"])
        # Stored, as the whole feed is read to find them.
        new = _stored(self.feed.where(F.col("loaded_at") > F.lit(since).cast("timestamp_ntz"))
                      .select(*_feed_columns()), "new-sales")
        keys, rows, before = self._questioned(new)
        decided = publish.decide(self.spark, rows, *self.dims, self.calendar).persist()
        after = publish.published_rows(decided)
        added = after.join(before, "fact_sales_key", "left_anti")
        gone = _stored(before.join(after, "fact_sales_key", "left_anti"), "withdrawn-sales")
        changes = (added.select("month_key", F.lit(1).alias("more"), F.lit(0).alias("less"))
                   .unionAll(gone.select("month_key", F.lit(0), F.lit(1))).groupBy("month_key")
                   .agg(F.sum("more").alias("more"), F.sum("less").alias("less")).collect())
        if not changes and new.isEmpty():
            publish.release(decided)
            return None

        months = [r["month_key"] for r in changes]
        kept = wh.read_parts("fact_sales", months, FACT_PUBLISHED).join(gone, "fact_sales_key", "left_anti")
        tables: dict[str, Folders] = {}
        if changes:
            tables["fact_sales"] = wh.replace_parts("fact_sales", kept.unionByName(added), months,
                                                    **publish.FACT_LAYOUT)
            tables["daily_sales"] = self._daily_totals(tables["fact_sales"], months)
            ledger = publish.published_keys(decided).join(before, "fact_sales_key", "left_anti")
            tables["sale_keys"] = wh.extended("sale_keys", wh.write_table("sale_keys", ledger, **publish.LEDGER_LAYOUT))
        tables["fact_quarantine"] = self._quarantine(keys, rows, decided)
        publish.release(decided)

        missing = extend_calendar(self.spark, wh.read("dim_date"), self.calendar.start, self.calendar.end) \
            if wh.path("dim_date") else self.calendar.frame(self.spark)
        if not missing.isEmpty():
            tables["dim_date"] = wh.extended("dim_date", wh.write_table("dim_date", missing.select(*DIM_DATE.names)))
        tables["sales_load_report"] = wh.write_table("sales_load_report", self._report(tables, changes))
        return tables, {} if new.isEmpty() else loaded_until(new)

    def _daily_totals(self, fact: Folders, months: list[int]) -> Folders:
        """The daily totals of the new fact: worked out for changed months, kept for the others."""
        stored = parts_of(self.spark, fact)
        if not self.wh.path("daily_sales"):
            months = [int(m) for m in stored]
        changed = {str(m): stored[str(m)] for m in months if str(m) in stored}
        totals = publish.daily_totals(read_folders(self.spark, changed, FACT_PUBLISHED))
        return self.wh.replace_parts("daily_sales", totals, months, **publish.DAILY_LAYOUT)

    def _quarantine(self, keys: DataFrame, rows: DataFrame, decided: DataFrame) -> Folders:
        """The quarantine with the rejected rows of these keys replaced, in the months they arrived in."""
        wh = self.wh
        rejected = _stored(publish.by_arrival(publish.quarantined_rows(rows, decided)), "rejected-sales")
        old = wh.read("fact_quarantine", FACT_QUARANTINE).join(keys, "fact_sales_key", "left_semi")
        months = _values(rejected.select("arrival_month").union(old.select("arrival_month")), "arrival_month")
        kept = wh.read_parts("fact_quarantine", months, FACT_QUARANTINE).join(keys, "fact_sales_key", "left_anti")
        return wh.replace_parts("fact_quarantine", kept.unionByName(rejected), months, **publish.QUARANTINE_LAYOUT)

    def _report(self, tables: dict[str, Folders], changes: list) -> DataFrame:
        """One row for each changed month, with what it holds now."""
        counted = self.spark.createDataFrame([tuple(r) for r in changes], "month_key int, added_rows long, removed_rows long")
        stored = {str(r["month_key"]): tables["fact_sales"].get(str(r["month_key"]), []) for r in changes}
        now = (read_folders(self.spark, stored, FACT_PUBLISHED).groupBy("month_key")
               .agg(F.count(F.lit(1)).alias("row_count"), F.sum("sales_amount").alias("revenue")))
        return (counted.join(now, "month_key", "left")
                .select("month_key", "added_rows", "removed_rows", F.coalesce("row_count", F.lit(0)).alias("row_count"),
                        money.revenue(F.coalesce("revenue", F.lit(0))).alias("revenue")).coalesce(1))


def load_new_sales(load: SalesLoad, inputs: str | None = None) -> DataFrame:
    """Publish the sales that arrived since the last load; returns what changed in each month.

    If nothing arrived since, nothing is written and the last load's report is returned.
    """
    done = load.run()
    if done is not None:
        tables, notes = done
        load.wh.publish(tables, extra=notes, inputs=inputs)
    return load.wh.read("sales_load_report")
