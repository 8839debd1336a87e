"""Natural-key normalisation.

Text natural keys match case-insensitively and ignore trailing spaces
(U+0020 only): ``'Web'`` and ``'web '`` are one key, while leading spaces,
tabs and other characters still count. Spark's ``rtrim`` removes exactly the
trailing U+0020 characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def natural_key(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.rtrim(col))


def trimmed_lower(c: str | Column) -> Column:
    """Lower case with leading and trailing white space removed (emails)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))
