"""Exact duplicates: which documents hold the same text, white space aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicard.llm.corpus import WHITE_SPACE, documents


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 salts: int = 32) -> DataFrame:
    """Decide for every document which one of its group of equal texts stays.

    Texts are equal when they match after all ASCII white space is deleted. The
    longest original text stays, then the smallest id. Copies are combined in
    three steps, and each step groups by the content itself, not by its digest
    alone: inside every task, then per digest and salt, then over the salts. A
    group that holds a third of the corpus so reaches the last step as at most
    ``salts`` rows.

    A NULL text counts as empty, and all empty texts form one group. Rows that
    repeat an id share its decision. A NULL id sorts before all others. Other
    columns are ignored. Should two different contents ever share a SHA-256
    digest, the job fails instead of merging them.

    Returns doc_id, keep_id, group_size, kept, text_sha256.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    content = F.regexp_replace(text, WHITE_SPACE + "+", "")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.char_length(text).alias("n_points"),
                       content.alias("content")).withColumn("text_sha256", F.sha2("content", 256))
    salted = (rows.groupBy("text_sha256", "content",
                           F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt"))
              .agg(F.min(F.struct((-F.col("n_points")).alias("rank"), "doc_id")).alias("best"),
                   F.count("*").alias("size")))
    winners = (salted.groupBy("text_sha256", "content")
               .agg(F.min("best").alias("best"), F.sum("size").alias("size")))
    groups = (winners.groupBy("text_sha256")
              .agg(F.count("*").alias("contents"), F.min("best.doc_id").alias("keep_id"),
                   F.sum("size").alias("group_size"))
              .withColumn("group_size", F.when(F.col("contents") == 1, F.col("group_size"))
                          .otherwise(F.raise_error(F.lit("two contents share a SHA-256 digest"))
                                     .cast("long"))))
    return (rows.select("doc_id", "text_sha256").join(groups, "text_sha256")
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates over all documents."""
    return exact_copies(documents(spark, data_dir))


DOCUMENT_COPIES_SQL = r"""
WITH keyed AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_points,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', '', 'g')) AS text_sha256
    FROM documents),
ranked AS (
    SELECT *, first_value(doc_id) OVER (PARTITION BY text_sha256
                                        ORDER BY n_points DESC, doc_id NULLS FIRST) AS keep_id,
           count(*) OVER (PARTITION BY text_sha256) AS group_size
    FROM keyed)
SELECT doc_id, keep_id, group_size, doc_id IS NOT DISTINCT FROM keep_id AS kept, text_sha256
FROM ranked
"""
