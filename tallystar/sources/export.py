"""Delimited text export of reports.

A header, then one line per row: values as they are, joined by `` | ``, and
``NULL`` for nulls. Reports are small by construction (one row per group of a
bounded dimension), so a sorted report is written as a single file whose
lines keep the report's order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.operators.ranking import dense_rank_rows

SEPARATOR = " | "
NULL_TEXT = "NULL"


def export_report(report: DataFrame, path: str) -> str:
    """Write ``report`` (already in report order) as one text file."""
    values = [F.coalesce(F.col(c).cast("string"), F.lit(NULL_TEXT)) for c in report.columns]
    lines = report.select(F.monotonically_increasing_id().alias("_row"),
                          F.concat_ws(SEPARATOR, *values).alias("value"))
    header = report.sparkSession.range(1).select(F.lit(-1).cast("long").alias("_row"),
                                                 F.lit(SEPARATOR.join(report.columns)).alias("value"))
    (header.union(lines).repartition(1).sortWithinPartitions("_row").select("value")
     .write.mode("errorifexists").text(path))
    return path


def exported_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of an exported report with their 1-based line numbers."""
    text = spark.read.text(path).withColumn("_id", F.monotonically_increasing_id())
    numbered = dense_rank_rows(text, ["_id"], "line_number", start=1)
    return numbered.select(F.col("line_number").cast("int").alias("line_number"),
                           F.col("value").alias("line"))
