"""Values that hold a large share of a column's rows, from a frequent-items sketch.

Spark's ``approx_top_k`` counts in one pass and in bounded memory, whatever the data's
size or skew. With ``m`` places in its map, an estimate is off by at most 3.5 / m of
the rows, and the map has at least 4 / 3 places for each value that may be tracked.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, column: str, share: float, slack: float) -> DataFrame:
    """Values holding at least ``share`` of the rows; none below ``share - slack``.

    The sketch is large enough for an error below half the slack, so every value at or
    above ``share`` clears the reporting threshold ``share - slack / 2`` and no value
    below ``share - slack`` can reach it. Null rows count towards the total only.
    """
    tracked = math.ceil(0.75 * 3.5 / (slack / 2.0)) + 1
    top = F.expr(f"approx_top_k(`{column}`, {tracked}, {tracked}) FILTER (WHERE `{column}` IS NOT NULL)")
    found = df.agg(F.count(F.lit(1)).alias("total"), top.alias("top")).select("total", F.inline("top"))
    return found.where(F.col("count") >= F.col("total") * F.lit(share - slack / 2.0)).select(
        F.col("item").alias(column), F.col("count").cast("double").alias("est_rows"))
