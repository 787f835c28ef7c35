"""Readers for the catalogue's stored tables.

Every table is a Parquet dataset named ``<name>.parquet`` inside one data
folder. Readers stay lazy: callers select columns and filter on partition
columns so that Spark prunes columns and pushes predicates into the scan.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicard.functions.dates import on_date


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazy scan of one stored table."""
    return spark.read.parquet(table_path(data_dir, name))


def table_stream(spark: SparkSession, data_dir: str, name: str,
                 max_files: int | None = None) -> DataFrame:
    """A stream of one stored table's rows, whether it is a single file or a folder of part files."""
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(where).isDirectory():
        return reader.parquet(path)
    # Spark streams folders only, so a single file is picked out of its folder.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def card_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_snapshots")


def translation_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "translation_snapshots")


def api_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_pages")


def serving_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "serving_rows")


def search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_terms")


def snapshot_pair(spark: SparkSession, data_dir: str, day: _dt.date):
    """Card and translation rows of one snapshot date.

    The date predicate is on the three integer partition columns, so it
    reaches the Parquet scan (row-group skipping, or directory pruning for a
    partitioned layout) instead of running after it.
    """
    cards = card_snapshots(spark, data_dir).where(on_date(day))
    translations = translation_snapshots(spark, data_dir).where(on_date(day))
    return cards, translations


def run_dates(pages: DataFrame) -> list:
    """Distinct run dates of a fetch log, ascending (one row per day)."""
    return [r[0] for r in pages.select("run_date").distinct().orderBy("run_date").collect()]


def latest_run_date(pages: DataFrame) -> _dt.date:
    row = pages.agg(F.max("run_date")).first()
    if row is None or row[0] is None:
        raise ValueError("the fetch log holds no run date")
    return row[0]
