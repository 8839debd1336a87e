"""Reproducible per-row random draws.

A draw is a hash of (seed, tag, row identity), so it depends only on its
inputs: the same seed gives the same values on any partitioning, and each
draw of a row uses its own tag so the draws are independent. ``xxhash64`` is
a JVM built-in, so draws stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_bits(seed: int, tag: str, *cols: str | Column) -> Column:
    """A 64-bit hash of the seed, a tag and the identity columns."""
    parts = [F.lit(int(seed)).cast("long"), F.lit(tag)]
    parts += [F.col(c) if isinstance(c, str) else c for c in cols]
    return F.xxhash64(*parts)


def draw_unit(seed: int, tag: str, *cols: str | Column) -> Column:
    """A uniform double in [0, 1) from the top 53 bits of the hash."""
    bits = F.shiftrightunsigned(hash_bits(seed, tag, *cols), 11)
    return bits.cast("double") / F.lit(float(1 << 53))


def draw_index(seed: int, tag: str, n: int | Column, *cols: str | Column) -> Column:
    """A uniform integer in 0..n-1 (bigint); ``n`` may be a column or scalar subquery."""
    bits = F.shiftrightunsigned(hash_bits(seed, tag, *cols), 1)
    n_col = n if isinstance(n, Column) else F.lit(int(n))
    return F.pmod(bits, n_col.cast("long"))
