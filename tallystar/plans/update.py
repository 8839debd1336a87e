"""Bringing the whole published warehouse up to date with what arrived since the last load.

Every load builds on the published tables: customer changes of days that aren't loaded yet,
the channel and city lists, new products, missing calendar days and new sales. They share
one draft release, so readers see all changes at once, and the last release if
any step fails. Tables without changes stay as they are stored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.operators.calendar import Calendar
from tallystar.plans import warehouse
from tallystar.plans.sales_load import SalesLoad, load_new_sales
from tallystar.plans.storage import Draft, Warehouse
from tallystar.schema import WAREHOUSE_TABLES

PRIMARY_KEYS = {"dim_date": "date_key", "dim_region": "region_key", "dim_customer": "customer_key",
                "dim_product": "product_key", "dim_channel": "channel_key"}


def table_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """One row: how many keys are new, changed in some column and gone, and the rows afterwards."""
    old = before.select(F.col(key).alias("_old_key"), F.struct(*after.columns).alias("_old"))
    new = after.select(F.col(key).alias("_new_key"), F.struct(*after.columns).alias("_new"))
    both = old.join(new, F.col("_old_key") == F.col("_new_key"), "full")
    is_old, is_new = F.col("_old_key").isNotNull(), F.col("_new_key").isNotNull()
    return both.agg(F.count_if(is_new & ~is_old).alias("added_rows"),
                    F.count_if(is_new & is_old & ~F.col("_old").eqNullSafe(F.col("_new"))).alias("changed_rows"),
                    F.count_if(is_old & ~is_new).alias("removed_rows"), F.count_if(is_new).alias("row_count"))


def _publish_if_changed(draft: Draft, table: str, loaded: DataFrame) -> None:
    """Write a loaded dimension and publish it to the draft, unless it equals the present one."""
    path = draft.write_table(table, loaded)
    change = table_changes(draft.read(table), draft.spark.read.parquet(path), PRIMARY_KEYS[table]).first()
    if any(change[:3]):
        draft.publish(warehouse.with_issued_keys(draft, table, path) if table in warehouse.NATURAL_KEYS
                      else {table: path})


def _report(before: Warehouse, after: Warehouse, new_sales: bool) -> DataFrame:
    parts = []
    for table in WAREHOUSE_TABLES:
        now = after.read(table)
        if table in PRIMARY_KEYS and before.path(table) != after.path(table):
            change = table_changes(before.read(table), now, PRIMARY_KEYS[table])
        else:
            # A sale that stays published stays as it is, so the load's own counts tell all.
            change = now.agg(F.lit(0).alias("added_rows"), F.lit(0).alias("changed_rows"),
                             F.lit(0).alias("removed_rows"), F.count(F.lit(1)).alias("row_count"))
            if table == "fact_sales" and new_sales:
                moved = after.read("sales_load_report").agg(
                    F.coalesce(F.sum("added_rows"), F.lit(0)).alias("added_rows"),
                    F.coalesce(F.sum("removed_rows"), F.lit(0)).alias("removed_rows")).first()
                change = change.withColumns({c: F.lit(moved[c]) for c in ("added_rows", "removed_rows")})
        parts.append(change.select(F.lit(table).alias("table_name"), *[
            F.col(c).cast("bigint").alias(c) for c in ("added_rows", "changed_rows", "removed_rows", "row_count")]))
    return reduce(DataFrame.unionByName, parts)


def update_warehouse(wh: Warehouse, raw: warehouse.RawInputs, later_customer_updates: DataFrame,
                     calendar: Calendar) -> DataFrame:
    """Load everything new and publish it in one release; returns the changes of each table.

    If nothing is new, nothing is published and the last update's changes are returned.
    """
    draft = Draft(wh)
    warehouse.CustomerBatches(draft, raw.dim_customer,
                              raw.customer_updates.unionByName(later_customer_updates)).load()
    for table, load, source in [("dim_channel", warehouse.load_channels, raw.channel_names),
                                ("dim_region", warehouse.load_regions, raw.region_updates)]:
        _publish_if_changed(draft, table, load(draft.read(table), source, warehouse.issued_keys(draft, table)))
    products = draft.read("dim_product")
    _publish_if_changed(draft, "dim_product", raw.dim_product.unionByName(
        products.join(raw.dim_product, "product_key", "left_anti")))
    # Sales refer to keys of the source system, so they are checked against its tables.
    load = SalesLoad(draft, raw.feed, raw.dim_product, raw.dim_customer, raw.dim_region, raw.dim_channel, calendar)
    release = draft.body
    load_new_sales(load)
    if draft.body is None:
        return wh.read("update_report")
    report = _report(wh, draft, draft.body is not release)
    draft.publish({"update_report": draft.write_table("update_report", report.coalesce(1))})
    draft.release()
    return wh.read("update_report")
