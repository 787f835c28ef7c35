"""The served catalogue stored for fast prefix search.

A filter ``startswith(lower(name), term)`` cannot be pushed into a Parquet
scan, so every search reads every file. The index stores the catalogue with
its search keys as columns (``name_key`` = lower-cased name, and the
identifier text), range-partitioned and sorted by the key: each file and
row group then covers a narrow key range, and a prefix becomes the key
range ``[prefix, next prefix)``, which Parquet statistics prune.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicard.schemas import CATALOGUE_COLUMNS


def write_search_index(served: DataFrame, path: str, partitions: int | None = None) -> str:
    """Write two sorted copies of the catalogue: by name key and by identifier."""
    spark = served.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = served.select(*CATALOGUE_COLUMNS, F.lower("name").alias("name_key"))
    (rows.repartitionByRange(n, "name_key").sortWithinPartitions("name_key")
     .write.mode("overwrite").parquet(f"{path.rstrip('/')}/by_name"))
    (rows.repartitionByRange(n, "multiverseid").sortWithinPartitions("multiverseid")
     .write.mode("overwrite").parquet(f"{path.rstrip('/')}/by_id"))
    return path


def prefix_range(prefix: str) -> tuple[str, str | None]:
    """Bounds ``[low, high)`` of the strings starting with ``prefix`` in code point order."""
    for i in range(len(prefix) - 1, -1, -1):
        if ord(prefix[i]) < 0x10FFFF:
            nxt = ord(prefix[i]) + 1
            if 0xD800 <= nxt <= 0xDFFF:
                nxt = 0xE000
            return prefix, prefix[:i] + chr(nxt)
    return prefix, None


def _in_range(col: str, prefix: str):
    low, high = prefix_range(prefix)
    cond = F.col(col) >= F.lit(low)
    if high is not None:
        cond = cond & (F.col(col) < F.lit(high))
    return cond & F.startswith(F.col(col), F.lit(prefix))


def search_name_indexed(spark: SparkSession, path: str, term: str) -> DataFrame:
    """Rows whose lower-cased name starts with the lower-cased ``term``, read from the index."""
    if not term:
        return spark.read.parquet(f"{path.rstrip('/')}/by_name").limit(0).select(*CATALOGUE_COLUMNS)
    key = spark.range(1).select(F.lower(F.lit(term))).first()[0]
    idx = spark.read.parquet(f"{path.rstrip('/')}/by_name")
    return idx.where(_in_range("name_key", key)).select(*CATALOGUE_COLUMNS)


def search_id_indexed(spark: SparkSession, path: str, prefix: str) -> DataFrame:
    """Rows whose identifier starts with ``prefix``, read from the index."""
    idx = spark.read.parquet(f"{path.rstrip('/')}/by_id")
    return idx.where(_in_range("multiverseid", prefix)).select(*CATALOGUE_COLUMNS)
