"""Dense, gap-free numbering in a total order, spread over the cluster.

A global ``row_number()`` window without a partition runs in a single task,
and ``monotonically_increasing_id`` alone is neither dense nor independent
of the partitioning. Instead rows are range-partitioned on the sort key and
sorted within each range; the position inside a range is then
``monotonically_increasing_id() - (partition_id << 33)``. The ranged result
is checkpointed, so every later use sees the same ranges, and each range's
offset is the running total of the counts of the ranges before it — one row
per range, a small broadcast table. The number of a row is its rank in the
order, whatever the input partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystar.session import materialize


def dense_rank_rows(df: DataFrame, order: list[str | Column], out_col: str, start: int | Column = 1,
                    partitions: int | None = None) -> DataFrame:
    """Add ``out_col`` = ``start`` + the row's 0-based rank in ``order``.

    ``order`` must be a total order over the rows (ties would be numbered in
    an arbitrary order). ``start`` may be a literal or a scalar-subquery column.
    """
    spark = df.sparkSession
    n_parts = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = (df.repartitionByRange(n_parts, *order_cols).sortWithinPartitions(*order_cols)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("long"), 33)))
    ranged = materialize(ranged)
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    offsets = F.broadcast(offsets.fillna(0, subset=["_offset"]))
    start_col = start if isinstance(start, Column) else F.lit(int(start))
    return (ranged.join(offsets, "_part")
            .withColumn(out_col, (start_col + F.col("_offset") + F.col("_pos")).cast("long"))
            .drop("_part", "_pos", "_offset"))


def next_key_after(existing: DataFrame, key_col: str) -> Column:
    """max(existing key) + 1 (1 for an empty table), as a scalar subquery."""
    return existing.agg(F.coalesce(F.max(key_col), F.lit(0)).cast("long") + 1).scalar()
