"""Reader for snapshots kept in the old raw layout.

The old system stored each day's records under a bare ``YYYY/MM/DD``
folder as JSON objects joined by a comma and a newline, with no enclosing
brackets. Spark's line-oriented JSON reader parses each line's object and
ignores the comma after it, so the files read as JSON lines. The
whole-file (``multiLine``) reader must not be used: it would return only
the first record of each file.

The folder name is not ``key=value``, so the date columns are not
discovered from it; the reader adds them from the requested date.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexicard.functions.dates import day_path


def read_legacy_day(spark: SparkSession, root: str, schema: T.StructType,
                    day: _dt.date) -> DataFrame:
    """Rows of one day from the bare ``YYYY/MM/DD`` layout, with the date columns."""
    path = f"{root.rstrip('/')}/{day_path(day)}"
    df = (spark.read.schema(schema).option("mode", "FAILFAST")
          .option("multiLine", "false").json(path))
    return df.select(*schema.fieldNames(),
                     F.lit(day.year).cast("int").alias("partition_year"),
                     F.lit(day.month).cast("int").alias("partition_month"),
                     F.lit(day.day).cast("int").alias("partition_day"))
