"""Names closest to misspelled searches, without comparing each search with each name.

Two texts at most n edits apart (a code point inserted, deleted or replaced) have a
common text that is reached from both by deleting up to n code points. So searches and
names are expanded into these variants, joined on the variant's hash, and only the pairs
that meet are measured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexicard.sinks.workspace import ensure_checkpoint_dir


def deletion_variants(text: Column, deletions: int) -> Column:
    """Hashes of the text with none up to ``deletions`` (one or two) of its code points deleted."""
    size = F.length(text)

    def without(t: Column, i: Column) -> Column:
        return F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, size))

    def from_place(t: Column, first: Column, left: Column) -> Column:
        places = F.when(first <= left, F.sequence(first, left)).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.struct(i.alias("place"), without(t, i).alias("text")))

    once = from_place(text, F.lit(1), size)
    hashes = F.concat(F.array(F.xxhash64(text)), F.transform(once, lambda v: F.xxhash64(v["text"])))
    if deletions > 1:
        # The second deletion comes at or after the first one's place: each pair of places once.
        twice = F.flatten(F.transform(once, lambda v: F.transform(
            from_place(v["text"], v["place"], size - 1), lambda w: F.xxhash64(w["text"]))))
        hashes = F.concat(hashes, twice)
    return F.array_distinct(hashes)


def closest_names(searches: DataFrame, names: DataFrame) -> DataFrame:
    """The names with the smallest distance to each search, if that is one or two edits.

    ``searches`` has a column ``term``, ``names`` a column ``suggestion``, both distinct.
    Names one edit away are looked up first; only searches without such a name are
    expanded for two edits. All names at the smallest distance are returned. A name has
    up to hundreds of variants, far more than Spark expects from the names' size, so they
    are sorted and merged, never copied to every task.
    """
    ensure_checkpoint_dir(searches.sparkSession)
    found, left = None, searches.select("term")
    for edits in (1, 2):
        variants = F.explode(deletion_variants(F.col("term"), edits)).alias("variant")
        known = names.select("suggestion", F.explode(deletion_variants(F.col("suggestion"), edits)).alias("variant")).hint("merge")
        near = (left.select("term", variants).join(known, "variant")
                .withColumn("distance", F.levenshtein("term", "suggestion", edits))
                .where(F.col("distance") == edits).select("term", "suggestion", "distance").distinct())
        if found is None:
            found = near.checkpoint()
            left = left.join(found, "term", "left_anti")
        else:
            found = found.unionByName(near)
    return found
