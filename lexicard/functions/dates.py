"""Snapshot dates: built from, and pushed down as, three integer columns."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def snapshot_date() -> Column:
    """The DATE of a snapshot row, from its year, month and day columns."""
    return F.make_date("partition_year", "partition_month", "partition_day")


def on_date(day: _dt.date) -> Column:
    """Predicate selecting one snapshot date.

    Written on the raw partition columns (not on ``snapshot_date()``) so that
    the comparison is pushed into the scan.
    """
    return ((F.col("partition_year") == day.year)
            & (F.col("partition_month") == day.month)
            & (F.col("partition_day") == day.day))


def date_parts(day: Column) -> list[Column]:
    """Year, month and day of a DATE column, named as the partition columns."""
    return [F.year(day).alias("partition_year"),
            F.month(day).alias("partition_month"),
            F.dayofmonth(day).alias("partition_day")]


def day_path(day: _dt.date) -> str:
    """The bare ``YYYY/MM/DD`` folder of a date, zero-padded."""
    return f"{day.year:04d}/{day.month:02d}/{day.day:02d}"


def partition_path(day: _dt.date) -> str:
    """The Hive-style folder of a date, read back as the three partition columns."""
    return f"partition_year={day.year}/partition_month={day.month}/partition_day={day.day}"


def _date_key() -> Column:
    return (F.col("partition_year") * 10000 + F.col("partition_month") * 100
            + F.col("partition_day"))


def _from_key(k: int) -> _dt.date:
    return _dt.date(k // 10000, (k // 100) % 100, k % 100)


def snapshot_dates(df: DataFrame) -> list[_dt.date]:
    """Distinct snapshot dates of a table, ascending.

    One partial aggregate over the three partition columns: each task sends
    the set of dates it saw, so the driver receives one row whose size is
    the number of stored days, whatever the table's size.
    """
    row = df.agg(F.array_sort(F.collect_set(_date_key())).alias("d")).first()
    return [_from_key(k) for k in (row["d"] or [])]


def latest_dates(df: DataFrame, n: int = 1) -> list[_dt.date]:
    """The ``n`` latest snapshot dates, oldest first."""
    if n == 1:
        k = df.agg(F.max(_date_key())).first()[0]
        dates = [] if k is None else [_from_key(k)]
    else:
        dates = snapshot_dates(df)[-n:]
    if len(dates) < n:
        raise ValueError(f"need {n} snapshot dates, found {len(dates)}")
    return dates


def latest_date(df: DataFrame) -> _dt.date:
    return latest_dates(df, 1)[0]


def as_date(value) -> _dt.date | None:
    """Accept a date, a datetime or ISO text for a date parameter."""
    if value is None or isinstance(value, _dt.date) and not isinstance(value, _dt.datetime):
        return value
    if isinstance(value, _dt.datetime):
        return value.date()
    return _dt.date.fromisoformat(str(value))
