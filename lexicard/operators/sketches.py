"""Heavy hitters in bounded memory, from Spark's frequent-items sketch."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, column: str, support: float, max_error: float) -> DataFrame:
    """Items of ``column`` with estimated frequency at least ``support`` (a fraction).

    ``max_error`` (a fraction of all non-NULL items, below ``support``) sets the
    size of the sketch, whose estimates are off by at most 3.5 over the number of
    items it tracks. Returns ``item`` and ``estimate``: an upper bound on the true
    count, at most ``max_error * N`` above it. Items listed are those whose
    estimate reaches ``support * N``; there are at most 1 / (support - max_error).
    """
    top, tracked = math.ceil(1 / (support - max_error)), math.ceil(3.5 / max_error)
    items = df.select(F.col(column).alias("item")).where("item IS NOT NULL")
    found = items.agg(F.count("*").alias("n"), F.expr(f"approx_top_k(item, {top}, {tracked})").alias("top"))
    return (found.select("n", F.inline("top").alias("item", "estimate"))
            .where(F.col("estimate") >= F.lit(support) * F.col("n")).select("item", "estimate"))
