"""Snapshots stored in buckets by card id, so that joining them needs no shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lexicard.schemas import PARTITION_COLUMNS


def store_in_buckets(df: DataFrame, table: str, key: str, path: str, buckets: int = 64) -> DataFrame:
    """Store dated rows as a new table whose files are dealt out and sorted by ``key``; returns its rows.

    Tables with the same number of buckets join on their keys where they lie. A bucket
    of one date should fit a task: raise ``buckets`` with the size of a snapshot.
    """
    # Dealt out first, so that each bucket of a date is one file.
    (df.repartition(buckets, key).write.partitionBy(*PARTITION_COLUMNS).bucketBy(buckets, key).sortBy(key)
     .option("path", path).saveAsTable(table))
    return df.sparkSession.table(table)
