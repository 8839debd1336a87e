"""Versioned warehouse storage with all-or-nothing publishing.

Layout under a warehouse root::

    tables/<table>/load=<version>/...   the rows of one write, never changed
    manifests/<version>.json            the folders of each table in one published version

A write never replaces data in place: a table version is written to a new
folder, and a release becomes visible only when its manifest file appears,
which is a single rename. Readers take the newest manifest, so they see the
previous release or the new one, never a mix, and a failed load leaves the
old release readable. A manifest names one folder for a table, a list of them if rows
were appended, or the folders of each part of a partitioned table, so that a load
can replace some months and leave the others where they are. Old versions are kept; removing them is left to the
storage's retention policy. One writer per root is assumed.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import types as T

from tallystar.sources import fs


def new_version() -> str:
    """A version id that sorts by creation time."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{now}-{uuid.uuid4().hex[:8]}"


#: A table's folders: one, one for each time that rows were appended, or those of each part.
Folders = str | list["Folders"] | dict[str, list[str]]


def folders_in(entry: Folders) -> list[str]:
    if isinstance(entry, str):
        return [entry]
    return [f for e in (entry.values() if isinstance(entry, dict) else entry) for f in folders_in(e)]


def read_folders(spark: SparkSession, entry: Folders, schema: T.StructType | None = None) -> DataFrame:
    """A stored table; ``schema`` is needed only if it may hold no rows."""
    reader = spark.read.schema(schema) if schema else spark.read
    if isinstance(entry, str):
        return reader.parquet(entry)
    if isinstance(entry, list):
        return reduce(DataFrame.unionByName, [read_folders(spark, e, schema) for e in entry])
    folders = folders_in(entry)
    if not folders:
        return spark.createDataFrame([], schema)
    # tables/<table>/load=<version>/<column>=<value>: the load isn't a column of the table.
    rows = reader.option("basePath", folders[0].rsplit("/", 2)[0]).parquet(*folders)
    return rows.drop("load")


def parts_of(spark: SparkSession, entry: Folders) -> dict[str, list[str]]:
    """The folders of each part of a table that is partitioned by one column."""
    if isinstance(entry, dict):
        return entry
    parts: dict[str, list[str]] = {}
    for each in [{n.split("=", 1)[1]: [f"{entry}/{n}"] for n in fs.list_names(spark, entry) if "=" in n}
                 ] if isinstance(entry, str) else [parts_of(spark, e) for e in entry]:
        for part, folders in each.items():
            parts[part] = [*parts.get(part, []), *folders]
    return parts


class Warehouse:
    """Published tables under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- writing ------------------------------------------------------------------
    def table_dir(self, table: str, version: str) -> str:
        return f"{self.root}/tables/{table}/load={version}"

    def write_table(self, table: str, df: DataFrame, version: str | None = None,
                    partition_by: list[str] | None = None,
                    sort_within: list[str] | None = None,
                    counts: dict[str, int] | None = None, counted: list[Column] | None = None) -> str:
        """Write ``df`` as a new version of ``table``; returns its path.

        With ``partition_by`` the rows of one partition folder are brought together,
        so each task writes few folders, and sorted within files by ``sort_within`` for
        skipping on those columns. Adaptive execution splits a folder that holds a large
        share of the rows over several tasks. The aggregates ``counted`` are taken from
        the rows while they are written, and put into ``counts`` by their names.
        """
        path = self.table_dir(table, version or new_version())
        writer_df = df
        if partition_by:
            # Balanced by the sizes of what is exchanged. Ranges would need a sample of
            # the rows first, for which Spark works all of them out once or twice more.
            order = [*partition_by, *(sort_within or [])]
            writer_df = writer_df.hint("rebalance", *partition_by).sortWithinPartitions(*order)
        elif sort_within:
            writer_df = writer_df.sortWithinPartitions(*sort_within)
        seen = Observation()
        if counted:
            writer_df = writer_df.observe(seen, *counted)
        writer = writer_df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        if counted and counts is not None:
            counts.update(seen.get)
        return path

    def replace_parts(self, table: str, df: DataFrame, parts: list, **layout) -> dict[str, list[str]]:
        """Write ``df`` as the whole content of some parts of ``table``; returns the folders of all.

        The other parts keep their folders; a part without rows has none.
        """
        new = parts_of(self.spark, self.write_table(table, df, **layout))
        old = parts_of(self.spark, self.path(table) or {})
        return {p: f for p, f in old.items() if p not in set(map(str, parts))} | new

    def publish(self, tables: dict[str, Folders], version: str | None = None,
                extra: dict | None = None, inputs: str | None = None) -> str:
        """Make a release of ``tables`` (name to path) visible; returns its version.

        Tables not named keep the path of the current release. ``inputs`` says what
        the tables were made from, for :meth:`holds`.
        """
        body = self._next_release(tables, version, extra, inputs)
        fs.write_text(self.spark, f"{self.root}/manifests/{body['version']}.json",
                      json.dumps(body, sort_keys=True))
        return body["version"]

    def _next_release(self, tables: dict[str, Folders], version: str | None, extra: dict | None,
                      inputs: str | None) -> dict:
        current = self.current() or {"tables": {}}
        body = {**current, "version": version or new_version(), "tables": current["tables"] | tables,
                "inputs": current.get("inputs", {}) | dict.fromkeys(tables, inputs),
                "published_at": dt.datetime.now(dt.timezone.utc).isoformat()}
        return body | (extra or {})

    def extended(self, table: str, path: str) -> list[Folders]:
        """The folders of ``table`` with another one."""
        old = self.path(table) or []
        return [*(old if isinstance(old, list) else [old]), path]

    # -- reading ------------------------------------------------------------------
    def current(self) -> dict | None:
        """The newest published manifest, or None."""
        names = [n for n in fs.list_names(self.spark, f"{self.root}/manifests")
                 if n.endswith(".json") and not n.startswith("_")]
        if not names:
            return None
        return json.loads(fs.read_text(self.spark, f"{self.root}/manifests/{max(names)}"))

    def path(self, table: str) -> Folders | None:
        cur = self.current()
        return None if cur is None else cur["tables"].get(table)

    def read(self, table: str, schema: T.StructType | None = None) -> DataFrame:
        path = self.path(table)
        if path is None:
            raise FileNotFoundError(f"{table} is not published under {self.root}")
        return read_folders(self.spark, path, schema)

    def read_parts(self, table: str, parts: list, schema: T.StructType) -> DataFrame:
        """Only these parts of a partitioned table."""
        stored, wanted = parts_of(self.spark, self.path(table) or {}), set(map(str, parts))
        return read_folders(self.spark, {p: f for p, f in stored.items() if p in wanted}, schema)

    def is_complete(self, tables: list[str]) -> bool:
        """Whether the current release is marked complete and names every table
        with its data present."""
        cur = self.current()
        if cur is None or not cur.get("complete"):
            return False
        loads = {re.match(".*/load=[^/]+", f)[0] for t in tables if t in cur["tables"]
                 for f in folders_in(cur["tables"][t])}
        return all(t in cur["tables"] for t in tables) and all(
            fs.exists(self.spark, f"{f}/_SUCCESS") for f in loads)

    def holds(self, tables: list[str], inputs: str) -> bool:
        """Whether the current release has these tables, made from ``inputs``."""
        cur = self.current() or {"tables": {}}
        return all(t in cur["tables"] and cur["inputs"].get(t) == inputs for t in tables)

    def register(self, prefix: str = "") -> dict[str, str]:
        """Register every table of the current release as a temporary view.

        The views read the exact table versions of the release, so ad hoc
        ``spark.sql`` queries see one consistent version. Returns view name to
        path.
        """
        cur = self.current()
        if cur is None:
            raise FileNotFoundError(f"no published warehouse under {self.root}")
        views = {}
        for table, path in cur["tables"].items():
            name = f"{prefix}{table}"
            read_folders(self.spark, path).createOrReplaceTempView(name)
            views[name] = path
        return views


class Draft(Warehouse):
    """A release in the making: loads publish to it and build on each other, but readers of
    the warehouse see all of it at once, or nothing if a load fails."""

    def __init__(self, wh: Warehouse):
        super().__init__(wh.spark, wh.root)
        self.body: dict | None = None

    def publish(self, tables: dict[str, Folders], version: str | None = None,
                extra: dict | None = None, inputs: str | None = None) -> str:
        self.body = self._next_release(tables, version, extra, inputs)
        return self.body["version"]

    def current(self) -> dict | None:
        return self.body or super().current()

    def release(self) -> None:
        """Make everything that was published to the draft visible."""
        if self.body:
            Warehouse(self.spark, self.root).publish({}, extra=self.body | {"version": new_version()})
