"""Calendar expressions over ``yyyymmdd`` integer keys and dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key_of(d: str | Column) -> Column:
    """The ``yyyymmdd`` integer key of a date."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_of_key(k: str | Column) -> Column:
    """The date of a valid ``yyyymmdd`` key (use only on keys known to be days)."""
    k = _col(k)
    return F.make_date((k / 10000).cast("int"), ((k / 100).cast("int") % 100), k % 100)


def month_key_of(k: str | Column) -> Column:
    """``yyyymm`` of a ``yyyymmdd`` key (integer division by 100)."""
    return (_col(k) / 100).cast("int")


def week_of_year(d: str | Column) -> Column:
    """Week number with week 1 holding 1 January and weeks starting on Sunday (1..54).

    This is not the ISO week: 2023-01-01 is week 1 and 2000-12-31 is week 54.
    """
    d = _col(d)
    first_weekday = F.dayofweek(F.trunc(d, "year"))
    return (F.floor((F.dayofyear(d) + first_weekday - 2) / 7) + 1).cast("int")


def key_of(day: dt.date) -> int:
    """The ``yyyymmdd`` key of a Python date."""
    return day.year * 10000 + day.month * 100 + day.day


def ntz_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a timestamp without time zone.

    Computed as an exact interval from the epoch, so the result does not
    depend on the session time zone.
    """
    epoch_ntz = F.make_timestamp_ntz(F.lit(1970), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    epoch_utc = F.lit(dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc))
    return F.unix_micros(epoch_utc + (_col(ts) - epoch_ntz))
