"""Repeated passages of lines, found as content-defined chunks and as pairs of lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicard.llm.corpus import documents, join_few, stored


def chunk_starts(lines: Column, average: int = 4) -> Column:
    """Where the chunks of a text begin, as an array of line numbers.

    A chunk ends after a line where a hash over the hashes of that line and the
    one before is divisible by ``average``. So boundaries depend on the lines
    around them alone, and a passage that moved is cut in the same places.
    """
    # Each line's place with the two lines before it, so that no line needs to look back.
    known = F.arrays_zip(F.sequence(F.lit(0), F.size(lines) - 1).alias("place"),
                         F.slice(F.concat(F.array(F.lit("")), lines), F.lit(1), F.size(lines)).alias("last"),
                         F.slice(F.concat(F.array(F.lit(""), F.lit("")), lines), F.lit(1), F.size(lines)).alias("older"))
    cut = lambda c: F.pmod(F.xxhash64(F.xxhash64(c["older"]), F.xxhash64(c["last"])), F.lit(average)) == 0
    return F.transform(F.filter(known, lambda c: (c["place"] == 0) | (c["place"] > 1) & cut(c)), lambda c: c["place"])


def _passages(rows: DataFrame, average: int) -> DataFrame:
    """Every pair of neighbouring lines and every longer chunk, by the digest of its full content."""
    rows = rows.where(F.size("lines") > 1).withColumn("starts", chunk_starts(F.col("lines"), average))
    n = F.size("lines")
    pairs = F.transform(F.sequence(F.lit(0), n - 2), lambda i: F.struct(i.alias("place"), F.lit(2).alias("size")))
    chunks = F.transform(
        F.arrays_zip(F.col("starts").alias("a"), F.concat(F.slice("starts", F.lit(2), n), F.array(n)).alias("b")),
        lambda c: F.struct(c["a"].alias("place"), (c["b"] - c["a"]).alias("size")))
    text = lambda s: F.array_join(F.slice(F.col("lines"), s["place"] + 1, s["size"]), "\n")
    found = F.transform(F.concat(pairs, F.filter(chunks, lambda c: c["size"] > 2)), lambda s: F.struct(
        s["place"].alias("place"), s["size"].alias("size"),
        F.when(text(s).rlike(r"[^\x20\x09-\x0D]"), F.unhex(F.sha2(text(s), 256))).alias("digest")))
    return rows.select("doc_id", F.inline(found)).where("digest IS NOT NULL")


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        average: int = 4) -> DataFrame:
    """Remove runs of two or more lines that occurred before anywhere in the corpus.

    The first occurrence, by document id and place, stays. Every pair of
    neighbouring lines is looked up by the SHA-256 digest of its full content,
    and the pairs that occurred before make up the repeated runs, however short
    and wherever they begin. Content-defined chunks are looked up as well: they
    take longer stretches of blank lines inside a passage along. Single lines,
    and runs of white space alone, always stay; so does an occurrence that
    overlaps the first one. Of every line that is removed, an equal one stays.

    A NULL text counts as empty and comes back empty. Rows that repeat an id are
    one document's copies: each loses what is repeated before that id. Rows with
    a NULL id stay as they are. Other columns are ignored. Returns doc_id, text,
    n_lines, n_removed (lines).
    """
    rows = docs.select(F.col(id_col).alias("doc_id"),
                       F.split(F.coalesce(F.col(text_col), F.lit("")), "\n", -1).alias("lines"))
    passages = stored(_passages(rows.where("doc_id IS NOT NULL"), average), "line-passages")
    repeated = (passages.groupBy("digest").agg(F.min(F.struct("doc_id", "place")).alias("first"),
                                               F.count("*").alias("times"))
                .where("times > 1").select("digest", "first"))
    again = (F.col("doc_id") != F.col("first.doc_id")) | (F.col("place") >= F.col("first.place") + F.col("size"))
    removed = (passages.join(repeated, "digest").where(again).groupBy("doc_id")
               .agg(F.collect_set(F.struct("place", "size")).alias("spans"))
               .select("doc_id", F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(
                   s["place"], s["place"] + s["size"] - 1)))).alias("gone")))
    removed = stored(removed, "repeated-lines")
    places = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("gone"))
    kept = F.when(F.col("gone").isNull(), F.col("lines")).otherwise(
        F.transform(places, lambda i: F.get(F.col("lines"), i)))
    return (join_few(rows, removed, "doc_id")
            .select("doc_id", F.array_join(kept, "\n").alias("text"), F.size("lines").cast("long").alias("n_lines"),
                    F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).cast("long").alias("n_removed")))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages of lines that an earlier one already has."""
    return drop_repeated_lines(documents(spark, data_dir))
