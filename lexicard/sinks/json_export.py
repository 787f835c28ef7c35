"""The served catalogue as one JSON document: ``{"data": [ ... ]}``.

Every row becomes a JSON object in parallel. The document is written as the
ordered part files of one text output: the first part opens the envelope,
the last closes it, and every object except the first is preceded by a
comma, so the parts concatenated in name order are exactly the document.
Range partitioning on a sort key keeps the opening line first and the
closing line last. A last step joins the parts into one file, which appears
under its name only when it is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexicard.sinks.files import join_files, part_files
from lexicard.sinks.workspace import job_dir

OPEN = '{"data":['
CLOSE = "]}"


def json_lines(df: DataFrame) -> DataFrame:
    """One JSON object text per row, in column ``line``; NULL members kept as null."""
    return df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
                     .alias("line"))


def write_envelope(lines: DataFrame, path: str, partitions: int | None = None) -> str:
    """Write the ``line`` objects wrapped in the data envelope under ``path``."""
    spark = lines.sparkSession
    keyed = lines.select(F.xxhash64("line").cast("double").alias("_k"), "line")
    first_row = keyed.agg(F.min(F.struct("_k", "line")).alias("m")).first()["m"]
    if first_row is None:
        is_first = F.lit(False)
    else:
        is_first = (F.col("_k") == F.lit(first_row["_k"])) & (F.col("line") == F.lit(first_row["line"]))
    body = keyed.select("_k", "line", F.when(is_first, F.col("line"))
                        .otherwise(F.concat(F.lit(","), F.col("line"))).alias("value"))
    ends = spark.createDataFrame([(float("-inf"), "", OPEN), (float("inf"), "", CLOSE)],
                                 "_k double, line string, value string")
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (ends.unionByName(body).repartitionByRange(n, "_k").sortWithinPartitions("_k", "line")
     .select("value").write.mode("overwrite").text(path))
    return path


def write_document(lines: DataFrame, path: str) -> str:
    """Write the ``line`` objects as one JSON file at ``path``, which must not exist yet."""
    spark = lines.sparkSession
    parts = write_envelope(lines, job_dir(spark, "json-parts"))
    join_files(spark, part_files(spark, parts), path)
    return path
