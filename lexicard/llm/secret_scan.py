"""Credentials in texts, told apart from examples by how many owners and repositories share them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexicard.llm.corpus import documents, stored

#: kind, pattern, capture group that holds the value, fewest characters of the value.
#: The order of kinds breaks ties between spans that start together. An assignment
#: with a short value still uses up its text, so that length is checked afterwards.
BASE_KINDS = (
    ("assign", r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)
#: Long tokens that mix both cases and digits; common in harmless text, so only
#: those that few owners share count as secrets.
MIXED = ("mixed", r"(?<![A-Za-z0-9+/_-])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])"
                  r"(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{20,}", 0, 20)


def _matches(text: Column, order: int, kind: tuple) -> Column:
    """Every match of one kind in order: length of the text before it, own length, value."""
    _, pattern, group, shortest = kind
    gaps = F.split(text, pattern, -1)
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    found = F.transform(
        F.arrays_zip(whole.alias("whole"), values.alias("value"), gaps.alias("gap")),
        lambda m: F.struct(F.lit(order).alias("kind"), F.char_length(m["gap"]).alias("gap"),
                           F.char_length(m["whole"]).alias("length"),
                           F.when(F.char_length(m["value"]) >= shortest,
                                  F.sha2(m["value"], 256)).alias("value")))
    # Splitting gives one gap more than there are matches.
    found = F.slice(found, 1, F.size(whole))
    # Most texts hold nothing, and one test spares them the passes that find positions.
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(
        "array<struct<kind:int,gap:int,length:int,value:string>>"))


def _joined(spans: Column, kinds: list[str]) -> Column:
    names = F.array(*[F.lit(k) for k in kinds])
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 owner_col: str = "source", repository_col: str = "doc_id",
                 example_owners: int = 3, example_repositories: int = 100) -> DataFrame:
    """Find credentials and judge each value by who holds it.

    The value of every candidate is hashed, and the distinct repositories and
    owners of each hash are counted over the whole corpus. A value that
    ``example_owners`` or more owners share is a copied example, and so is one in
    ``example_repositories`` or more repositories, even of a single owner; any
    other looks like somebody's live credential. Assignments, access keys and hexadecimal
    strings are always reported; long mixed tokens only where they look live.

    A NULL text counts as empty; a text without candidates gets zero counts and
    empty span lists. A NULL owner counts as one owner of its own. Rows that
    repeat an id are scanned one by one. Other columns are ignored.

    Spans are ``kind:start:end`` in code points, end exclusive, by start.
    Returns doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_live,
    n_examples, live_spans, repositories (of each value in ``spans``, in that order).
    """
    kinds = [*BASE_KINDS, MIXED]
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"),
        F.coalesce(F.col(owner_col).cast("string"), F.lit("")).alias("owner"),
        F.col(repository_col).cast("string").alias("repository"),
        F.concat(*[_matches(text, i, k) for i, k in enumerate(kinds)]).alias("found"))
    # One row per candidate, and one for a text without any; texts are read once.
    found = stored(found.select("row", "doc_id", "owner", "repository",
                                F.posexplode_outer("found").alias("n", "m"))
                   .select("row", "doc_id", "owner", "repository", "n", "m.*"), "secret-candidates")
    before = Window.partitionBy("row", "kind").orderBy("n").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    owners = (found.where("value IS NOT NULL").groupBy("value", "owner", "repository").agg(F.lit(1))
              .groupBy("value", "owner").agg(F.count("*").alias("repositories"))
              .groupBy("value").agg(F.count("*").alias("owners"),
                                    F.sum("repositories").alias("repositories")))
    placed = (found.withColumn("end", F.sum(F.col("gap") + F.col("length")).over(before))
              .withColumn("start", F.col("end") - F.col("length"))
              .drop("repository").join(owners, "value", "left"))
    span = F.struct("start", "kind", "end", "repositories")
    ok, base = F.col("value").isNotNull(), F.col("kind") < len(BASE_KINDS)
    live = ok & (F.col("owners") < example_owners) & (F.col("repositories") < example_repositories)
    names = [k[0] for k in kinds]
    return (placed.groupBy("row", "doc_id").agg(
                *[F.count(F.when(ok & (F.col("kind") == i), 1)).alias(f"n_{k[0]}")
                  for i, k in enumerate(BASE_KINDS)],
                F.collect_list(F.when(ok & base, span)).alias("base"),
                F.collect_list(F.when(ok & base | live, span)).alias("all"),
                F.collect_list(F.when(live, span)).alias("live"),
                F.count(F.when(ok & base & ~live, 1)).alias("n_examples"))
            .select("doc_id", "n_assign", "n_access", "n_hex",
                    F.sha2(_joined(F.col("base"), names), 256).alias("base_sha256"),
                    _joined(F.col("all"), names).alias("spans"),
                    F.size("live").cast("long").alias("n_live"), "n_examples",
                    _joined(F.col("live"), names).alias("live_spans"),
                    F.array_join(F.transform(F.array_sort("all"), lambda s: s["repositories"].cast("string")), ",")
                    .alias("repositories")))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in all documents; a document stands for a repository, its source for the owner."""
    return scan_secrets(documents(spark, data_dir))
