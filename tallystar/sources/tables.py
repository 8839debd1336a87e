"""Typed access to the raw tables of a warehouse load.

Every raw table is one Parquet dataset ``{root}/{name}.parquet`` read with its
declared schema, so a feed with a changed layout fails at read time instead of
being silently re-typed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.schema import RAW_SCHEMAS
from tallystar.sources import fs

#: The raw tables that a build of the warehouse reads.
WAREHOUSE_INPUTS = ["fact_sales", "dim_customer", "dim_product", "dim_region", "dim_channel",
                    "customer_updates", "region_updates", "channel_names"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(root, name))


def with_row_position(df: DataFrame) -> DataFrame:
    """Add ``_row_file`` and ``_row_pos``: a stable identity of each stored row.

    Identical copies of a line are otherwise indistinguishable; the file path
    and row index within the file tell them apart whatever the split layout.
    """
    return (df.withColumn("_row_file", F.col("_metadata.file_path"))
              .withColumn("_row_pos", F.col("_metadata.row_index")))


def files_version(spark: SparkSession, root: str, names: list[str] | None = None) -> str:
    """A value that changes when any stored file of the raw tables does (by name, size or time)."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .load([table_path(root, n) for n in names or WAREHOUSE_INPUTS]))
    each = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return str(files.agg(F.sum(each)).first()[0])


class Tables:
    """The raw tables under one root, read on first use."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def feed(self) -> DataFrame:
        """The sales feed with the stored-row identity columns."""
        return with_row_position(read_table(self.spark, self.root, "fact_sales"))


def stream_path(spark: SparkSession, root: str, name: str) -> str:
    """A path a file stream source accepts for raw table ``name``.

    Stream sources list a folder or a glob. A table stored as one file is
    matched by a glob whose last character is a one-letter class, which
    names that file alone.
    """
    path = table_path(root, name)
    return path if fs.is_directory(spark, path) else f"{path[:-1]}[{path[-1]}]"
