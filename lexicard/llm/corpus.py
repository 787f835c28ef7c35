"""Shared plumbing of the corpus operators: reading tables and storing steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexicard.operators.few import join_few
from lexicard.sinks.workspace import job_dir
from lexicard.sources.tables import read_table

__all__ = ["WHITE_SPACE", "documents", "join_few", "stored"]

#: Characters that separate words: space and the ASCII controls from tab to carriage return.
WHITE_SPACE = r"[\x20\x09-\x0D]"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a step below the shared checkpoint folder and read it back.

    A step that several later ones read is computed once, and an executor
    lost afterwards takes nothing of it along.
    """
    path = job_dir(df.sparkSession, f"llm-{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
