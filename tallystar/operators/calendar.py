"""The calendar dimension and trailing periods.

The calendar holds one row per day from ``start`` to ``end`` (both included).
Its size is known from its bounds before any data is read, so joining it by
broadcast is safe at any fact size: a century is 36,525 rows.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.dates import date_key_of, key_of, week_of_year

# A calendar larger than this is not broadcast (about 270 years of days).
MAX_BROADCAST_DAYS = 100_000


@dataclass(frozen=True)
class Calendar:
    """Calendar bounds; the last day is the anchor of the trailing reports."""

    start: dt.date
    end: dt.date

    def __post_init__(self):
        if self.start is None or self.end is None:
            raise ValueError("calendar bounds must be given")
        if self.end < self.start:
            raise ValueError(f"calendar ends before it starts: {self.start} > {self.end}")

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1

    @property
    def start_key(self) -> int:
        return key_of(self.start)

    @property
    def end_key(self) -> int:
        return key_of(self.end)

    def trailing(self, days_back: int, as_of: dt.date | None = None) -> "Calendar":
        """The period from ``anchor - days_back`` to the calendar's end.

        ``anchor`` is the calendar's last day unless ``as_of`` is given (the
        clock-anchored reports); either way there is no bound beyond the end
        of the calendar, and the period holds ``days_back + 1`` days when
        anchored on the end.
        """
        anchor = self.end if as_of is None else as_of
        first = max(self.start, anchor - dt.timedelta(days=days_back))
        if first > self.end:
            first = self.end + dt.timedelta(days=1)
        return _Period(first, self.end)

    def frame(self, spark: SparkSession) -> DataFrame:
        return build_calendar(spark, self.start, self.end)


class _Period(Calendar):
    """A possibly empty sub-range of a calendar."""

    def __post_init__(self):
        pass

    @property
    def days(self) -> int:
        return max(0, (self.end - self.start).days + 1)


def build_calendar(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One 12-column row per day from ``start`` to ``end``, both included.

    Days come from ``spark.range``, so generation is spread over tasks for
    any span. Weeks start on Sunday with week 1 holding 1 January, day and
    month names are full English names, and the weekend is Saturday and Sunday.
    """
    if start is None or end is None:
        raise ValueError("calendar bounds must be given")
    n = max(0, (end - start).days + 1)
    d = F.col("full_date")
    return (spark.range(0, n, 1, numPartitions=max(1, min(64, n // 4096 + 1)))
            .select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("full_date"))
            .select(
                date_key_of(d).alias("date_key"),
                d,
                F.dayofmonth(d).cast("tinyint").alias("day_of_month"),
                F.dayofweek(d).cast("tinyint").alias("day_of_week"),
                F.date_format(d, "EEEE").alias("day_name"),
                week_of_year(d).cast("tinyint").alias("week_of_year"),
                F.month(d).cast("tinyint").alias("month_number"),
                F.date_format(d, "MMMM").alias("month_name"),
                F.quarter(d).cast("tinyint").alias("quarter_number"),
                F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quarter_name"),
                F.year(d).cast("smallint").alias("year"),
                F.dayofweek(d).isin(1, 7).alias("is_weekend"),
            ))


def extend_calendar(spark: SparkSession, existing: DataFrame, start: dt.date,
                    end: dt.date) -> DataFrame:
    """The days of ``start..end`` missing from ``existing`` (to append)."""
    fresh = build_calendar(spark, start, end)
    return fresh.join(existing.select("date_key"), "date_key", "left_anti")


def calendar_bounds(dim_date: DataFrame) -> Calendar:
    """Bounds of a stored calendar table (one tiny aggregate)."""
    row = dim_date.agg(F.min("full_date").alias("lo"), F.max("full_date").alias("hi")).first()
    if row is None or row["lo"] is None:
        raise ValueError("the calendar is empty")
    return Calendar(row["lo"], row["hi"])
