"""Exactly-once micro-batch publishing on plain Parquet.

Structured Streaming records source progress in its checkpoint and replays
an unfinished micro-batch after a restart (at-least-once delivery to
``foreachBatch``). To turn that into exactly-once results every attempt at
batch ``N`` writes its outputs to new folders ``<table>/batch=N/attempt=<id>``
and, last, an empty commit marker ``commits/N.<id>``. One listing tells readers
which attempts count, so output of an attempt that stopped before
committing is never seen, nothing is overwritten or deleted, and a batch that
finds its own marker does nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tallystar.sources import fs


class BatchLog:
    """Committed micro-batches and their per-batch table folders under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._attempts: dict[int, str] = {}

    def attempts(self) -> dict[int, str]:
        """The committed attempt of each batch, in batch order."""
        names = fs.list_names(self.spark, f"{self.root}/commits")
        return {int(n.split(".")[0]): n.split(".")[1] for n in names if n[0].isdigit()}

    def committed(self) -> list[int]:
        return list(self.attempts())

    def is_committed(self, batch_id: int) -> bool:
        return batch_id in self.attempts()

    def begin(self, batch_id: int) -> str:
        """Start a new attempt at ``batch_id``; its outputs go to fresh folders."""
        attempt = uuid.uuid4().hex
        self._attempts[batch_id] = attempt
        return attempt

    def commit(self, batch_id: int) -> None:
        fs.write_text(self.spark, f"{self.root}/commits/{batch_id:020d}.{self._attempts[batch_id]}", "")

    def folder(self, table: str, batch_id: int, attempt: str | None = None) -> str:
        return f"{self.root}/{table}/batch={batch_id}/attempt={attempt or self._attempts[batch_id]}"

    def write(self, table: str, batch_id: int, df: DataFrame,
              partition_by: list[str] | None = None) -> None:
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.folder(table, batch_id))

    def read(self, table: str, schema: T.StructType, batches: list[int] | None = None) -> DataFrame:
        """Rows of ``table`` from all committed batches, or only these."""
        full = T.StructType(list(schema.fields) + [T.StructField("batch", T.LongType()),
                                                   T.StructField("attempt", T.StringType())])
        paths = [self.folder(table, b, attempt) for b, attempt in self.attempts().items()
                 if batches is None or b in batches]
        if not paths:
            return self.spark.createDataFrame([], full).drop("attempt")
        return (self.spark.read.schema(full).option("basePath", f"{self.root}/{table}")
                .parquet(*paths).drop("attempt"))

    def latest(self, table: str, schema: T.StructType, before: int | None = None) -> DataFrame | None:
        """``table`` as the last committed batch (before one) left it; None without any."""
        done = [b for b in self.committed() if before is None or b < before]
        return self.read(table, schema, [max(done)]).drop("batch") if done else None
