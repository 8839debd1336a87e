"""Connected components of a graph whose edges are rows.

The edges are turned into stars, step by step: each node hands its larger
neighbours to the smallest node it knows (a large star), then its smaller ones
(a small star). Every step needs one minimum per node and one join, no pairs of
neighbours are formed, and the number of rounds grows with the logarithm of the
graph's size, not with its diameter. At the end every node has one edge, to the
smallest node of its component.

A node with very many edges is reduced by partial aggregation, and its rows in
the join are split by adaptive execution. Each round is written to the shared
folder, so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its component's smallest node, for edges ``(a, b)``.

    Only nodes that have an edge to another node appear. Nulls, loops and
    repeated edges are ignored.
    """
    stars = materialize(_tidy(edges.select("a", "b")))
    state = _state(stars)
    while True:
        stars = materialize(_small_star(_large_star(stars)))
        before, state = state, _state(stars)
        if state == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _tidy(edges: DataFrame) -> DataFrame:
    """Distinct edges that lead from a larger node ``a`` to a smaller one ``b``."""
    return (edges.where("a != b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node among it and its neighbours."""
    ways = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = ways.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return _tidy(ways.join(least, "a").where("b > a").select("b", "least").toDF("a", "b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").where("b != least").select("b", "least").toDF("a", "b")
    return _tidy(moved.unionAll(least.toDF("a", "b")))


def _state(edges: DataFrame) -> tuple[int, int | None]:
    row = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).head()
    return row[0], row[1]


def connected_groups(records: DataFrame, key_col: str, link_cols: list[str]) -> DataFrame:
    """``key_col``, ``group_id`` (smallest key in its component) and ``group_size``.

    ``link_cols`` are columns of ``records`` whose equal non-null values link
    two records.
    """
    edges = None
    for col in link_cols:
        held = records.where(F.col(col).isNotNull()).select(F.col(key_col).alias("a"), col)
        links = (held.join(held.groupBy(col).agg(F.min("a").alias("b")), col)
                 .where("a != b").select("a", "b"))
        edges = links if edges is None else edges.unionAll(links)
    found = connected_components(edges)
    groups = (records.select(F.col(key_col).alias("node")).join(found, "node", "left")
              .select(F.col("node").alias(key_col),
                      F.coalesce("component", "node").alias("group_id")))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_id").select(key_col, "group_id", "group_size")


def customer_identity_groups(customer: DataFrame) -> DataFrame:
    """Customers linked by a shared email (trimmed, lower-cased) or a shared phone."""
    from tallystar.functions.keys import trimmed_lower
    records = customer.select("customer_key", trimmed_lower("email").alias("email_key"),
                              F.col("phone").alias("phone_key"))
    return connected_groups(records, "customer_key", ["email_key", "phone_key"])
