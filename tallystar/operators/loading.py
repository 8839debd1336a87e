"""Dimension loads: insert-if-absent, type 1 upsert and surrogate keys.

Natural keys compare normalised (lower case, trailing spaces removed); the
stored spelling of an existing row never changes. New rows get dense keys
after the largest key in use, in binary order of their natural key spelling,
so reruns and any partitioning of the input give the same keys.

A table of *issued* keys (``natural_key``, ``key``) makes them last beyond the
dimension's current rows: a natural key that had a surrogate key before gets it back,
and no key that was ever issued goes to another one.

Every operator returns the whole resulting dimension as a new DataFrame; the
caller writes it as a new table version (overwriting a path that the plan
also reads would delete the input before it is read).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.functions.keys import natural_key
from tallystar.operators.ranking import dense_rank_rows, next_key_after


class DuplicateSourceKeyError(ValueError):
    """Two source rows share one natural key; nothing may be written."""


def with_natural_key(df: DataFrame, key_cols: list[str], out: str = "_nk") -> DataFrame:
    parts = [natural_key(c) for c in key_cols]
    return df.withColumn(out, parts[0] if len(parts) == 1 else F.struct(*parts))


def assert_unique_keys(source: DataFrame, key_cols: list[str], what: str) -> None:
    """Raise if two rows of ``source`` share a normalised key (a small aggregate)."""
    dupes = (with_natural_key(source, key_cols).groupBy("_nk").agg(F.count(F.lit(1)).alias("n"))
             .where(F.col("n") > 1).limit(5).collect())
    if dupes:
        key = dupes[0]["_nk"]
        shown = " | ".join(str(v) for v in key) if isinstance(key, tuple) else str(key)
        raise DuplicateSourceKeyError(
            f"{what}: {len(dupes)}+ natural keys of {', '.join(key_cols)} appear more than once, "
            f"e.g. {shown!r}")


def key_text(key_cols: list[str]) -> Column:
    """A natural key as one text, equal for keys that count as equal."""
    return F.to_json(F.struct(*[natural_key(c).alias(c) for c in key_cols]))


def assign_keys(new_rows: DataFrame, existing: DataFrame, key_col: str,
                order_cols: list[str], issued: DataFrame | None = None) -> DataFrame:
    """Give ``new_rows`` keys max(existing)+1, +2, ... in the order of ``order_cols``.

    With ``issued``, rows whose natural key (``order_cols``) it holds get that key,
    and new keys also come after the largest issued one.
    """
    if issued is None:
        return dense_rank_rows(new_rows, order_cols, key_col, start=next_key_after(existing, key_col))
    had = issued.groupBy("natural_key").agg(F.min("key").alias(key_col))
    rows = new_rows.withColumn("natural_key", key_text(order_cols))
    used = existing.select(F.col(key_col).alias("key")).unionAll(issued.select("key"))
    fresh = dense_rank_rows(rows.join(had, "natural_key", "left_anti"), order_cols, key_col,
                            start=next_key_after(used, "key"))
    return rows.join(had, "natural_key").unionByName(fresh).drop("natural_key")


def newly_issued(dimension: DataFrame, key_cols: list[str], key_col: str,
                 issued: DataFrame | None) -> DataFrame:
    """The keys of ``dimension`` that the table of issued keys lacks."""
    keys = dimension.select(key_text(key_cols).alias("natural_key"), F.col(key_col).alias("key"))
    return keys if issued is None else keys.join(issued, ["natural_key", "key"], "left_anti")


def new_natural_keys(target: DataFrame, source: DataFrame, key_cols: list[str]) -> DataFrame:
    """Source rows whose normalised key matches no target row (anti join)."""
    tkeys = with_natural_key(target.select(*key_cols), key_cols).select("_nk")
    return with_natural_key(source, key_cols).join(tkeys, "_nk", "left_anti")


def insert_missing(target: DataFrame, source: DataFrame, key_cols: list[str], key_col: str,
                   on_duplicate: str = "error", issued: DataFrame | None = None) -> DataFrame:
    """Add source rows with a new natural key; existing rows never change.

    ``on_duplicate`` decides what happens when several new source rows share
    one key: ``"error"`` raises :class:`DuplicateSourceKeyError` before
    anything is built, ``"smallest"`` keeps the smallest spelling in binary
    order (identical rows collapse). Returns the whole resulting table.
    """
    fresh = new_natural_keys(target, source, key_cols)
    if on_duplicate == "error":
        assert_unique_keys(fresh.drop("_nk"), key_cols, "new source rows")
    elif on_duplicate == "smallest":
        spelling = F.struct(*[F.col(c) for c in key_cols])
        first = fresh.groupBy("_nk").agg(F.min(spelling).alias("_s"))
        fresh = (fresh.join(first, "_nk")
                 .where(F.col("_s") == spelling).drop("_s").dropDuplicates(["_nk"]))
    else:
        raise ValueError(f"unknown on_duplicate: {on_duplicate}")
    cols = [c for c in target.columns if c != key_col]
    keyed = assign_keys(fresh.select(*cols), target, key_col, key_cols, issued)
    return target.unionByName(keyed.select(*target.columns))


def upsert(target: DataFrame, source: DataFrame, key_cols: list[str], update_cols: list[str],
           key_col: str, issued: DataFrame | None = None) -> DataFrame:
    """Type 1 merge of ``source`` into ``target`` on the normalised natural key.

    Matched target rows take the source values of ``update_cols``, nulls
    included, and keep their key and stored spelling; target rows without a
    match are unchanged; source rows with a new key are added with the next
    keys. Two source rows with one key raise before anything is built. A
    match is detected by a marker column, since ``coalesce`` could not set a
    value to null.
    """
    assert_unique_keys(source, key_cols, "source rows")
    src = with_natural_key(source, key_cols).select(
        "_nk", F.lit(True).alias("_hit"), *[F.col(c).alias(f"_src_{c}") for c in update_cols])
    matched = with_natural_key(target, key_cols).join(src, "_nk", "left")
    hit = F.col("_hit").isNotNull()
    updated = matched.select(*[
        (F.when(hit, F.col(f"_src_{c}")).otherwise(F.col(c)).alias(c) if c in update_cols
         else F.col(c)) for c in target.columns])
    fresh = new_natural_keys(target, source, key_cols)
    cols = [c for c in target.columns if c != key_col]
    keyed = assign_keys(fresh.select(*cols), target, key_col, key_cols, issued)
    return updated.unionByName(keyed.select(*target.columns))


def change_report(target: DataFrame, source: DataFrame, key_cols: list[str],
                  attributes: list[str], key_col: str, id_col: str) -> DataFrame:
    """Which attributes each source row would change in each matched target row.

    Values compare exactly with null equal to null. A source row with no
    match gives one row with attribute ``'new'``.
    """
    tgt = with_natural_key(target, key_cols).select(
        "_nk", key_col, *[F.col(a).alias(f"_old_{a}") for a in attributes])
    src = with_natural_key(source, key_cols)
    joined = src.join(tgt, "_nk", "left")
    changes = F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.col(f"_old_{a}").cast("string").alias("old_value"),
                 F.col(a).cast("string").alias("new_value"),
                 (~F.col(a).eqNullSafe(F.col(f"_old_{a}"))).alias("_changed"))
        for a in attributes])
    null_str = F.lit(None).cast("string")
    new_row = F.array(F.struct(F.lit("new").alias("attribute"), null_str.alias("old_value"),
                               null_str.alias("new_value"), F.lit(True).alias("_changed")))
    picked = F.when(F.col(key_col).isNull(), new_row).otherwise(
        F.filter(changes, lambda s: s["_changed"]))
    return (joined.select(id_col, key_col, F.inline(picked))
            .select(id_col, key_col, "attribute", "old_value", "new_value"))
