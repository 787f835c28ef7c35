"""Joins of large tables to the few rows that have a partner in them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the filter in ``may_match``; its 8 MB go to every executor.
FILTER_BITS = 1 << 26


def may_match(rows: DataFrame, few: DataFrame, key: str, mark: str) -> DataFrame:
    """Add the boolean column ``mark``: whether a row may have a partner among few others.

    The partners' keys are put into a bit filter of fixed size, so the rows stay where
    they are. Rows that have a partner are always marked; a fuller filter marks more of
    the others. A NULL key has no partner.
    """
    cell = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS)) + 1
    bits = (few.where(F.col(key).isNotNull()).select(cell.alias("_cell")).groupBy(F.bitmap_bucket_number("_cell").alias("_bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_cell")).alias("_bits")))
    at = F.bitmap_bit_position(cell)
    byte = F.conv(F.hex(F.substring("_bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    may = F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False)) & F.col(key).isNotNull()
    return (rows.withColumn("_bucket", F.bitmap_bucket_number(cell)).join(F.broadcast(bits), "_bucket", "left")
            .withColumn(mark, may).drop("_bucket", "_bits"))


def join_few(rows: DataFrame, few: DataFrame, key: str) -> DataFrame:
    """Left join of large rows to a table that most of them have no partner in.

    Only rows that may have a partner are moved for the join; the others stay where
    they are and get NULLs.
    """
    marked = may_match(rows, few, key, "_may")
    alone = marked.where("NOT _may").drop("_may")
    return marked.where("_may").drop("_may").join(few, key, "left").unionByName(alone, allowMissingColumns=True)
