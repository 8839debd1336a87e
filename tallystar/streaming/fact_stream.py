"""Continuous fact load and the daily revenue it keeps current.

The feed is read as a file stream with its declared schema. A micro-batch takes
all files that wait, so the order in which they landed doesn't matter. Rows of
keys decided in an earlier batch are quarantined as ``duplicate``. Among the
others, the rows with a key's earliest ``loaded_at`` decide it: if they differ, all
are quarantined as ``conflict``; otherwise one is checked with the publish rules
and either appended to the fact (partitioned by ``month_key``) or quarantined
with its reason, and the key is recorded as decided. Decided keys are stored by key
ranges, and a batch reads only the ranges that its own keys lie in. The daily revenue table
is a snapshot per batch: the previous snapshot plus the batch's published
sums per day, so late rows update their day whatever their delay. All batch
outputs follow :mod:`tallystar.streaming.batches`, so a restart at any point
ends with the same tables and no row twice. Source files are treated as
immutable once landed, as a file stream source requires.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallystar.functions.dates import date_of_key, month_key_of
from tallystar.functions.money import revenue
from tallystar.operators.calendar import Calendar
from tallystar.operators.references import few_in_place
from tallystar.plans import publish
from tallystar.schema import FACT_FEED, FACT_PUBLISHED, REVENUE
from tallystar.session import materialize
from tallystar.streaming.batches import BatchLog

SEEN = T.StructType([T.StructField("fact_sales_key", T.LongType()), T.StructField("key_range", T.LongType())])
QUARANTINE = T.StructType([f for f in FACT_FEED.fields] + [T.StructField("reason", T.StringType())])
DAILY = T.StructType([T.StructField("full_date", T.DateType()),
                      T.StructField("revenue", REVENUE),
                      T.StructField("sale_rows", T.LongType())])


def merged_from(batch_id: int) -> int:
    """The first of the batches whose decided keys are stored with those of ``batch_id``.

    These are 1, 2, 4 or more batches: as many as the largest power of two that divides the
    number of batches so far. So each key is written again only when its group
    doubles, and few folders hold all keys.
    """
    return (batch_id + 1) & batch_id


def holding_keys(before: int) -> list[int]:
    """The batches whose folders together hold every key decided before a batch, each once."""
    return [before - 1, *holding_keys(merged_from(before - 1))] if before > 0 else []


class FactStream:
    """State and outputs of one continuous fact load under ``root``."""

    def __init__(self, spark: SparkSession, root: str, product: DataFrame, customer: DataFrame,
                 region: DataFrame, channel: DataFrame, calendar: Calendar):
        self.spark = spark
        self.log = BatchLog(spark, root)
        self.dims = (product, customer, region, channel)
        self.calendar = calendar

    # -- one micro-batch ------------------------------------------------------------
    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.log.is_committed(batch_id):
            return
        self.log.begin(batch_id)
        # Not kept: a batch reads the same source files each time, in the same parts.
        rows = (batch.withColumn("_row_file", F.lit(f"{batch_id:020d}"))
                .withColumn("_row_pos", F.monotonically_increasing_id()))
        earlier = holding_keys(batch_id)
        seen = few_in_place(self._decided_before(rows, earlier))
        late = rows.join(seen, "fact_sales_key", "left_semi")
        fresh = rows.join(seen, "fact_sales_key", "left_anti")
        first = publish.candidates(fresh, first=publish.first_arrivals)
        decided = publish.check_candidates(self.spark, first, *self.dims, self.calendar)
        # Balanced by the sizes exchanged, as ranges need a sample, which works out all rows twice. The
        # amounts follow from the exchanged columns, so they are added afterwards.
        passed = decided.where("reason IS NULL").withColumn("month_key", month_key_of("date_key"))
        published = publish.published_rows(passed.hint("rebalance", "month_key"))
        quarantined = publish.quarantined_rows(fresh, decided, later_conflict=False).unionByName(
            late.select(*publish.QUARANTINE_COLUMNS[:-1]).withColumn("reason", F.lit("duplicate")))
        self.log.write("fact", batch_id,
                       published.sortWithinPartitions("month_key", "date_key", "customer_key",
                                                      "fact_sales_key"),
                       partition_by=["month_key"])
        self.log.write("quarantine", batch_id, quarantined)
        keys = (first.where("fact_sales_key IS NOT NULL")
                .select("fact_sales_key", publish.key_range().alias("key_range")))
        merged = self.log.read("seen", SEEN, [b for b in earlier if b >= merged_from(batch_id)])
        # One file for each range, which holds a bounded number of keys.
        self.log.write("seen", batch_id, keys.unionByName(merged.select(*SEEN.names)).repartition("key_range"),
                       partition_by=["key_range"])
        self.log.write("daily", batch_id, self._daily_snapshot(batch_id))
        self.log.commit(batch_id)

    def _decided_before(self, rows: DataFrame, earlier: list[int]) -> DataFrame:
        """The keys of these rows that earlier batches decided."""
        seen = self.log.read("seen", SEEN, earlier)
        if not earlier:
            return seen.select("fact_sales_key")
        ranges = [r[0] for r in rows.select(publish.key_range()).distinct().collect()]
        return materialize(seen.where(F.col("key_range").isin(ranges)).select("fact_sales_key")
                           .join(rows.select("fact_sales_key"), "fact_sales_key", "left_semi"))

    def _daily_snapshot(self, batch_id: int) -> DataFrame:
        added = (self.spark.read.schema(FACT_PUBLISHED).parquet(self.log.folder("fact", batch_id))
                 .groupBy(date_of_key("date_key").alias("full_date"))
                 .agg(F.sum("sales_amount").alias("revenue"), F.count(F.lit(1)).alias("sale_rows")))
        prior = self.log.latest("daily", DAILY, before=batch_id)
        if prior is None:
            prior = self.spark.createDataFrame([], DAILY)
        merged = prior.unionByName(added).groupBy("full_date").agg(
            revenue(F.sum("revenue")).alias("revenue"),
            F.sum("sale_rows").cast("bigint").alias("sale_rows"))
        return merged.coalesce(1)

    # -- running ----------------------------------------------------------------------
    def run(self, source: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
        """Process every file that waits under ``source``, then stop.

        A file limit makes smaller batches; files must then land in the order of their rows.
        """
        reader = self.spark.readStream.schema(FACT_FEED)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        query = (reader.parquet(source).writeStream.foreachBatch(self.process)
                 .option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))

    # -- results ------------------------------------------------------------------------
    def fact(self) -> DataFrame:
        cols = [f.name for f in FACT_PUBLISHED.fields]
        schema = T.StructType([f for f in FACT_PUBLISHED.fields])
        return self.log.read("fact", schema).select(*cols)

    def quarantine(self) -> DataFrame:
        return self.log.read("quarantine", QUARANTINE).drop("batch")

    def daily_revenue(self) -> DataFrame:
        daily = self.log.latest("daily", DAILY)
        return self.spark.createDataFrame([], DAILY) if daily is None else daily
