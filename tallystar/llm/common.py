"""Helpers that several operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.session import new_run_dir

#: Bytes of text that a task works on at once, apart from longer single texts.
SLICE_BYTES = 2 << 20


def read(spark: SparkSession, root: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a Parquet table in the shared working folder.

    Rows that are costly to make are then made once, and a lost executor costs
    only the tasks that read the table.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, list[str]]]:
    """Consecutive texts (null: empty) of about ``limit`` bytes, with the first one's position."""
    sizes = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(False))
    start = 0
    while start < len(texts):
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + limit, "right")))
        yield start, [t or "" for t in texts.slice(start, end - start).to_pylist()]
        start = end


def per_text(returns: str, apply: Callable[[list[str]], pa.Array]) -> Callable[[str], Column]:
    """An Arrow function of one text column that calls ``apply`` on bounded lists of texts."""

    def batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([apply(part) for _, part in slices(texts)] or [apply([])])

    batch.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(batch, returns).asNondeterministic()


def id_remainder(key: str, of: int) -> Column:
    """``crc32`` of a key written as text, modulo ``of``; null keys count as empty text."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % of


def share(*columns: str | Column) -> Column:
    """A number from 0 to 1 that depends on the given values only."""
    return F.pmod(F.xxhash64(F.lit("sample"), *columns), F.lit(1 << 24)) / float(1 << 24)


def balanced_sample(rows: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of every value of ``label``, chosen by ``key``.

    The result is meant for the driver: at most twice the intended number of
    rows, whatever the input's size. Labels must be few.
    """
    sizes = rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()
    if not sizes:
        return rows.limit(0)
    odds = F.create_map(*[F.lit(x) for r in sizes for x in (r[0], per_label / r[1])])
    return rows.where(share(key) < odds[F.col(label)]).limit(2 * per_label * len(sizes))


def excerpt(text: str, key: str, chars: int) -> Column:
    """``chars`` characters from a place in the text that depends on ``key``."""
    room = F.greatest(F.length(text) - chars, F.lit(0)) + 1
    return F.substring(text, (share(key, F.lit("place")) * room).cast("int") + 1, F.lit(chars))
