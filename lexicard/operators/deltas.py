"""What changed in dated full copies of a table, for many dates in one pass.

Each row of a date counts +1 on that date and -1 on the date after it. Rows that stay
cancel out in the aggregate, and what is left are the rows that came (positive) and
those that went (negative).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def date_before(day: Column, dates: list[dt.date]) -> Column:
    """The date before ``day`` in ``dates``; NULL for the first."""
    return _neighbour(day, dates[1:], dates)


def date_after(day: Column, dates: list[dt.date]) -> Column:
    """The date after ``day`` in ``dates``; NULL for the last."""
    return _neighbour(day, dates, dates[1:])


def _neighbour(day: Column, dates: list[dt.date], others: list[dt.date]) -> Column:
    pairs = [F.lit(x) for pair in zip(dates, others) for x in pair]
    return F.try_element_at(F.create_map(*pairs), day) if pairs else F.lit(None).cast("date")


def changed_rows(copies: DataFrame, columns: list[str], dates: list[dt.date], after: dt.date | None = None) -> DataFrame:
    """Rows whose number differs between one of ``dates`` and the date before it, with the ``change``.

    ``copies`` has a column ``day``. The first date is compared with ``after``, whose
    rows ``copies`` then has too, or else with nothing.
    """
    known = [after, *dates] if after else dates
    counted = F.array(F.struct(F.col("day").alias("at"), F.lit(1).alias("n")),
                      F.struct(date_after(F.col("day"), known).alias("at"), F.lit(-1).alias("n")))
    return (copies.select(*columns, F.inline(counted)).where(F.col("at").isin(dates))
            .groupBy(F.col("at").alias("day"), *columns).agg(F.sum("n").alias("change"))
            .where(F.col("change") != 0))
