"""Seeded sampling and random dimension lookups, independent of partitioning.

Every draw is a hash of (seed, tag, row identity) (see
:mod:`tallystar.functions.draws`), so results depend only on the seed and the
rows, never on how the data is split.

* Exact-size samples keep the ``n`` rows with the smallest hash: each row is
  equally likely, and a larger ``n`` gives a superset for the same seed.
* A random lookup numbers the dimension 0..N-1 (dense, since keys may have
  gaps), draws an ordinal per row and equi-joins on it, so all attributes of
  the drawn dimension row stay together.
* A Bernoulli sample keeps each row independently when its unit draw falls
  below the rate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.functions.draws import draw_index, hash_bits
from tallystar.operators.ranking import dense_rank_rows

# Up to this many rows an exact sample is a top-n (each task keeps n rows);
# beyond it the hash order is ranked across the cluster instead.
TOP_N_LIMIT = 1_000_000


def sample_exact(df: DataFrame, n: int, seed: int, id_cols: list[str],
                 tag: str = "sample") -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement, reproducibly from ``seed``."""
    h = hash_bits(seed, tag, *id_cols)
    keyed = df.withColumn("_h", h)
    order = [F.col("_h")] + [F.col(c) for c in id_cols]
    if n <= TOP_N_LIMIT:
        return keyed.orderBy(*order).limit(int(n)).drop("_h")
    ranked = dense_rank_rows(keyed, order, "_rank", start=1)
    return ranked.where(F.col("_rank") <= int(n)).drop("_h", "_rank")


def number_rows(dim: DataFrame, order_cols: list[str], out_col: str = "_ordinal") -> DataFrame:
    """Number dimension rows 0..N-1 in the order of ``order_cols``."""
    return dense_rank_rows(dim, order_cols, out_col, start=0)


def random_lookup(df: DataFrame, dim: DataFrame, dim_order: list[str], seed: int, tag: str,
                  id_cols: list[str | Column], prefix: str = "") -> DataFrame:
    """Attach one uniformly drawn ``dim`` row (with replacement) to every row of ``df``.

    The dimension's columns are added with ``prefix``. Draws are independent
    per row and per ``tag``.
    """
    numbered = number_rows(dim, dim_order)
    size = numbered.agg(F.count(F.lit(1))).scalar()
    renamed = numbered.select(F.col("_ordinal").alias("_draw"),
                              *[F.col(c).alias(prefix + c) for c in dim.columns])
    drawn = df.withColumn("_draw", draw_index(seed, tag, size, *id_cols))
    return drawn.join(renamed, "_draw").drop("_draw")
