"""Reference lookups that keep the large side in place.

To mark child rows whose key has no parent, the child's distinct keys are
compared with the parents first, for all checked columns in one pass: each
row contributes one tagged (column, key) pair per column, partial
aggregation reduces them to distinct pairs, and one anti join against the
tagged parent keys leaves the missing pairs. That set is materialised and
counted, and only then joined back: by broadcast when the count proves it
small, otherwise by a shuffle join. Orphans are normally rare, so the child
is scanned once for all checks and never shuffled by them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.session import materialize

# Missing-key sets up to this many rows are broadcast (about 160 MB of tagged 64-bit keys).
MAX_BROADCAST_KEYS = 10_000_000


def missing_keys(child: DataFrame, specs: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Distinct (``_kind``, ``_k``) pairs: values of column ``specs[_kind][0]`` with no parent.

    ``specs`` lists (child column, parent DataFrame, parent column); keys are
    compared as 64-bit integers and nulls are never missing.
    """
    pairs = F.array(*[F.struct(F.lit(i).alias("_kind"), F.col(c).cast("long").alias("_k"))
                      for i, (c, _, _) in enumerate(specs)])
    keys = (child.select(F.inline(pairs)).where(F.col("_k").isNotNull()).distinct())
    parents = reduce(lambda a, b: a.unionByName(b), [
        p.select(F.lit(i).alias("_kind"), F.col(pc).cast("long").alias("_k"))
        for i, (_, p, pc) in enumerate(specs)])
    return keys.join(parents.where(F.col("_k").isNotNull()), ["_kind", "_k"], "left_anti")


def few_in_place(keys: DataFrame, max_rows: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """Stored ``keys``, marked for broadcast if they are few: rows joined to them then stay in place."""
    return F.broadcast(keys) if keys.count() <= max_rows else keys


def flag_missing_many(child: DataFrame, specs: list[tuple[str, DataFrame, str, str]],
                      max_rows: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """Add one boolean flag per spec (child column, parent, parent column, flag name):
    true where the column is non-null and has no parent row."""
    missing = materialize(missing_keys(child, [(c, p, pc) for c, p, pc, _ in specs]))
    small = missing.count() <= max_rows
    out = child
    for i, (col, _, _, flag) in enumerate(specs):
        marked = missing.where(F.col("_kind") == i).select(F.col("_k").alias("_mk"),
                                                           F.lit(True).alias(flag))
        if small:
            marked = F.broadcast(marked)
        out = (out.join(marked, F.col(col).cast("long") == F.col("_mk"), "left")
               .drop("_mk").withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))
    return out
