"""A uniform shuffle of documents into shards of exact sizes.

How many rows each partition sends to each bucket is drawn first, as a matrix
with fixed row and column sums (a multivariate hypergeometric law). Every
partition then permutes its rows' destinations, the rows are exchanged, and each
bucket is permuted again. All orders of the rows are equally likely, and shard
sizes differ by at most one row.

No one holds the matrix: its rows are split in halves again and again, each half
with a random seed of its own, and a task follows only the halves that lead to
its own row. A shard is a row of equal buckets, so no task sorts a whole shard.

* Null and empty texts are rows like others, as are repeated rows.
* Columns named ``shard`` or ``slot`` are replaced, others are kept.
* No documents make an empty result.
* Partitions must hold the same rows whenever they are read, as those of stored
  tables do; a task that finds another number of rows than counted fails.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.llm.common import read

#: About as many rows are permuted by one task after the exchange.
BUCKET_ROWS = 5_000


def large_draw(rng: np.random.Generator, good: int, bad: int, take: int) -> int:
    """How many of ``good`` rows are among ``take`` drawn from ``good + bad``, whatever their number.

    Inverts the hypergeometric law over all counts whose probability a double can tell from 0
    beside the likeliest one's.
    """
    total = good + bad
    mean = take * good / total
    reach = 12 * np.sqrt(mean * (bad / total) * (1 - take / total)) + 60
    k = np.arange(max(0, take - bad, int(mean - reach)), min(good, take, int(mean + reach)) + 1)
    ratios = (good - k[:-1]) / k[1:] * ((take - k[:-1]) / (bad - take + k[1:]))
    logs = np.concatenate([[0.0], np.cumsum(np.log(ratios))])
    below = np.cumsum(np.exp(logs - logs.max()))
    return int(k[np.searchsorted(below, rng.random() * below[-1], "right")])


def split_draw(rng: np.random.Generator, sizes: np.ndarray, take: int) -> np.ndarray:
    """How many rows of each bucket are among ``take`` rows drawn without replacement."""
    total = int(sizes.sum())
    if total < 10**9:
        return rng.multivariate_hypergeometric(sizes, take, method="marginals")
    if len(sizes) == 1:
        return np.array([take])
    # Beyond the generator's range, the rows from the first half of the buckets are drawn first.
    half = len(sizes) // 2
    first = int(sizes[:half].sum())
    n = large_draw(rng, first, total - first, take)
    return np.concatenate([split_draw(rng, sizes[:half], n), split_draw(rng, sizes[half:], take - n)])


def matrix_row(counts: np.ndarray, buckets: np.ndarray, part: int, seed: int) -> np.ndarray:
    """Rows that partition ``part`` sends to each bucket.

    ``counts`` are the partitions' rows and ``buckets`` the buckets'; both have the
    same sum. Any two calls with the same seed see the same matrix.
    """
    before = np.concatenate([[0], np.cumsum(counts)])
    low, high = 0, len(counts)
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        left = split_draw(rng, buckets, int(before[middle] - before[low]))
        low, high, buckets = (low, middle, left) if part < middle else (middle, high, buckets - left)
    return buckets


def bucket_sizes(rows: int, shards: int, per_shard: int) -> np.ndarray:
    """Sizes of ``per_shard`` buckets for each shard, all as even as can be."""
    shard = rows // shards + (np.arange(shards) < rows % shards)
    return (shard[:, None] // per_shard + (np.arange(per_shard) < shard[:, None] % per_shard)).ravel()


def shuffle_into_shards(docs: DataFrame, shards: int, seed: int = 0,
                        bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot``, the row's place in its shard."""
    found = {r[0]: r[1] for r in docs.groupBy(F.spark_partition_id()).count().collect()}
    counts = np.zeros(max(found, default=0) + 1, np.int64)
    counts[list(found)] = list(found.values())
    rows = int(counts.sum())
    per_shard = max(1, -(-rows // (shards * bucket_rows)))

    def destinations(places: Iterator[pa.Array]) -> Iterator[pa.Array]:
        part, seen = TaskContext.get().partitionId(), 0
        expected = int(counts[part]) if part < len(counts) else 0
        sent = matrix_row(counts, bucket_sizes(rows, shards, per_shard), part, seed) if expected else []
        to = np.repeat(np.arange(len(sent), dtype=np.int32), sent)
        np.random.default_rng([seed, part]).shuffle(to)
        for place in places:
            yield pa.array(to[seen:seen + len(place)], pa.int32())
            seen += len(place)
            if seen > expected:
                break
        if seen != expected:
            raise ValueError(f"partition {part} held {expected} rows when counted and {seen} now; "
                             "write the documents as a table first")

    destinations.__annotations__ = {"places": Iterator[pa.Array], "return": Iterator[pa.Array]}
    deal = F.arrow_udf(destinations, "int").asNondeterministic()
    size = F.lit(rows).cast("long")
    in_shard = F.floor(size / shards) + (F.col("shard") < rows % shards).cast("int")
    bucket = F.col("_bucket") % per_shard
    order = Window.partitionBy("_bucket").orderBy(F.xxhash64(F.lit(seed), "_row"), "_row")
    return (docs.withColumn("_row", F.monotonically_increasing_id())
            .withColumn("_bucket", deal("_row"))
            .withColumn("shard", F.floor(F.col("_bucket") / per_shard).cast("int"))
            .withColumn("slot", (bucket * F.floor(in_shard / per_shard)
                                 + F.least(bucket, in_shard % per_shard)
                                 + F.row_number().over(order) - 1).cast("long"))
            .drop("_row", "_bucket"))


def sharded_documents(spark: SparkSession, root: str, shards: int = 16) -> DataFrame:
    """Shuffle all documents into shards of equal row counts and report each one's place."""
    return shuffle_into_shards(read(spark, root), shards).select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
