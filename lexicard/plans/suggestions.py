"""What the search box can offer: completions while typing, and corrections when nothing is found."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexicard.functions.search import ROUTE_NAME, route
from lexicard.operators.spelling import closest_names
from lexicard.sources.tables import search_terms, serving_rows


def _names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct served names in lower case, without ''."""
    return (serving_rows(spark, data_dir).select(F.lower("name").alias("name"))
            .where(F.col("name") != "").distinct())


def _leading_parts(text: Column) -> Column:
    """Every leading part of a non-empty text, from one code point to the whole."""
    return F.transform(F.sequence(F.lit(1), F.length(text)), lambda n: F.substring(text, F.lit(1), n))


def search_autocomplete(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every name prefix that can be typed, the ``k`` names starting with it that were searched most.

    A name counts as searched once per session that typed it in full, in any case;
    ties go to the name that is first in byte order. Prefixes that read as numbers are
    left out, since the box searches ids for them. Every task keeps only its first ``k``
    names of a prefix before the shuffle, so a single letter doesn't load one task.
    """
    typed = (search_terms(spark, data_dir).select(F.lower("term").alias("name"), "session_id")
             .groupBy("name").agg(F.count_distinct("session_id").alias("searches")))
    names = _names(spark, data_dir).join(typed, "name", "left").na.fill(0, ["searches"])
    prefixes = (names.select(F.explode(_leading_parts(F.col("name"))).alias("prefix"), "name", "searches")
                .where(route("prefix") == ROUTE_NAME))
    order = Window.partitionBy("prefix").orderBy(F.desc("searches"), "name")
    return (prefixes.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("prefix", "rank", "name", "searches"))


def search_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """"Did you mean": the served names closest in spelling to name searches that found nothing.

    Case doesn't matter; accents and spaces do. A name is offered at one or two edits, if
    none is closer; a search without such a name gives no row. ``events`` counts how
    often the search was typed.
    """
    names = _names(spark, data_dir).withColumnRenamed("name", "suggestion")
    typed = (search_terms(spark, data_dir).where(route("term") == ROUTE_NAME)
             .groupBy(F.lower("term").alias("term")).agg(F.count_distinct("term_id").alias("events")))
    longest = names.agg(F.max(F.length("suggestion"))).first()[0] or 0
    found = names.select(F.explode(_leading_parts(F.col("suggestion"))).alias("term")).distinct().hint("merge")
    in_vain = typed.where(F.length("term") <= longest + 2).join(found, "term", "left_anti")
    return closest_names(in_vain, names).join(in_vain, "term").select("term", "suggestion", "distance", "events")


# A DuckDB statement stating what the completions are, over the tables registered as views
# under their own names (used to check the job). The number test is the search box's.
_NUMBER = (r"'^[\t\n\v\f\r ]*([+-]?(Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)"
           r"|0[xX][0-9a-fA-F]+|0[oO][0-7]+|0[bB][01]+)?[\t\n\v\f\r ]*$'")

SEARCH_AUTOCOMPLETE_SQL = f"""
WITH names AS (SELECT DISTINCT lower(name) AS name FROM serving_rows WHERE name <> ''),
typed AS (SELECT lower(term) AS name, count(DISTINCT session_id) AS searches FROM search_terms GROUP BY 1),
counted AS (SELECT n.name, coalesce(searches, 0) AS searches FROM names n LEFT JOIN typed USING (name)),
prefixes AS (SELECT left(name, n) AS prefix, name, searches
             FROM (SELECT *, unnest(range(1, length(name) + 1)) AS n FROM counted)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY prefix ORDER BY searches DESC, name) AS rank
           FROM prefixes WHERE NOT regexp_matches(prefix, {_NUMBER}))
SELECT prefix, CAST(rank AS INTEGER) AS rank, name, CAST(searches AS BIGINT) AS searches FROM ranked WHERE rank <= 10
"""
