"""Continuous type 1 upsert of customer changes into the customer dimension.

Changes are read as a file stream; a micro-batch takes all files that wait. It
keeps the latest change per normalised customer id (by ``updated_at``, ties
broken by the row itself), drops it if a later one was applied before, merges it into the previous published version with
:func:`tallystar.operators.loading.upsert` and writes the whole merged
dimension as that batch's version, committed by a marker
(:mod:`tallystar.streaming.batches`). New ids get keys after the largest key
of the previous version, so keys stay unique and never change, and keep the
spelling of their first change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallystar.operators import loading
from tallystar.schema import CUSTOMER_ATTRIBUTES, CUSTOMER_UPDATES, DIM_CUSTOMER
from tallystar.streaming.batches import BatchLog


#: The dimension and when the change that each row shows was made (null: none yet).
STATE = T.StructType([*DIM_CUSTOMER.fields, T.StructField("changed_at", T.TimestampNTZType())])


def latest_per_key(changes: DataFrame) -> DataFrame:
    """The latest change of each normalised customer id, with the id as first spelled."""
    cols = [c for c in changes.columns if c != "updated_at"]
    keyed = loading.with_natural_key(changes, ["customer_id"])
    return (keyed.groupBy("_nk")
            .agg(F.max(F.struct("updated_at", *cols)).alias("_l"),
                 F.min(F.struct("updated_at", "customer_id")).alias("_f"))
            .select("_nk", F.col("_f.customer_id").alias("customer_id"),
                    *[F.col(f"_l.{c}").alias(c) for c in ["updated_at", *cols] if c != "customer_id"]))


class CustomerStream:
    def __init__(self, spark: SparkSession, root: str, initial: DataFrame):
        self.spark = spark
        self.log = BatchLog(spark, root)
        self.initial = initial

    def _state(self, before: int | None = None) -> DataFrame:
        state = self.log.latest("dim_customer", STATE, before)
        if state is None:
            state = self.initial.withColumn("changed_at", F.lit(None).cast("timestamp_ntz"))
        return state

    def current(self) -> DataFrame:
        """The dimension after the last batch."""
        return self._state().drop("changed_at")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.log.is_committed(batch_id):
            return
        self.log.begin(batch_id)
        state = self._state(before=batch_id)
        applied = (loading.with_natural_key(state, ["customer_id"]).groupBy("_nk")
                   .agg(F.max("changed_at").alias("_applied")))
        changes = (latest_per_key(batch).join(applied, "_nk", "left")
                   .where(F.col("_applied").isNull() | (F.col("updated_at") >= F.col("_applied")))
                   .withColumnRenamed("updated_at", "changed_at").drop("_nk", "_applied"))
        merged = loading.upsert(state, changes, ["customer_id"], [*CUSTOMER_ATTRIBUTES, "changed_at"],
                                "customer_key")
        self.log.write("dim_customer", batch_id, merged)
        self.log.commit(batch_id)

    def run(self, source: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
        """Process every file that waits under ``source``, then stop.

        A file limit makes smaller batches; files must then land in the order of their rows.
        """
        reader = self.spark.readStream.schema(CUSTOMER_UPDATES)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        query = (reader.parquet(source).writeStream.foreachBatch(self.process)
                 .option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))
