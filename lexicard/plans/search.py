"""Serving and search jobs over the serving table and the keystroke log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from lexicard.functions.search import (ROUTE_ID, ROUTE_NAME, ROUTE_NONE, id_matches,
                                       id_prefix, name_matches, route, search_prefix)
from lexicard.operators.search import catalogue_prefix_counts, match_rows
from lexicard.operators.sessions import sessionize
from lexicard.operators.sketches import heavy_hitters
from lexicard.sinks.search_index import write_search_index
from lexicard.sinks.workspace import job_dir
from lexicard.sources.tables import search_terms, serving_rows

CATALOGUE_COLUMNS = ["name", "multiverseid", "imageUrl"]


def distinct_catalogue(rows: DataFrame, collation: str | None = None) -> DataFrame:
    """Distinct (name, multiverseid, imageUrl) rows.

    By default values compare byte for byte. With a ``collation`` such as
    'UNICODE_CI_AI' rows alike under it are merged, and the surviving row is
    one of the class's rows, all three values taken from the same row.
    Either way it is a hash aggregate with a map-side partial step, so rows
    repeated many times collapse before the shuffle.
    """
    rows = rows.select(*CATALOGUE_COLUMNS)
    if collation is None:
        return rows.distinct()
    keys = [F.collate(F.col(c), collation).alias(f"_k_{c}") for c in CATALOGUE_COLUMNS]
    return (rows.select(*keys, F.struct(*CATALOGUE_COLUMNS).alias("_row"))
            .groupBy(*[f"_k_{c}" for c in CATALOGUE_COLUMNS])
            .agg(F.min("_row").alias("_row"))
            .select("_row.*"))


def serve_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue endpoint: distinct rows of the serving table, byte-exact."""
    return distinct_catalogue(serving_rows(spark, data_dir))


def distinct_catalogue_casefold(spark: SparkSession, data_dir: str,
                                collation: str = "UNICODE_CI_AI") -> DataFrame:
    """The served catalogue as a case- and accent-insensitive database serves it."""
    return distinct_catalogue(serving_rows(spark, data_dir), collation)


def serving_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows stored more than once in the serving table, with their number of copies."""
    return (serving_rows(spark, data_dir).groupBy(*CATALOGUE_COLUMNS)
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def search_name(spark: SparkSession, data_dir: str, term: str = "amb") -> DataFrame:
    """Case-insensitive, literal name prefix search over the served catalogue."""
    served = serve_catalogue(spark, data_dir)
    return served.where(name_matches("name", term))


def search_id(spark: SparkSession, data_dir: str, term: str = "13") -> DataFrame:
    """Identifier prefix search for a numeric term, read the way the browser reads numbers."""
    served = serve_catalogue(spark, data_dir)
    return served.where(id_matches("multiverseid", id_prefix(F.lit(term))))


def search_events(terms: DataFrame) -> DataFrame:
    """One row per logged event (re-deliveries collapse) with its route and prefix."""
    ev = terms.dropDuplicates(["term_id"])
    return ev.withColumn("route", route("term")).withColumn("prefix", search_prefix("term"))


def search_term_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route and prefix of every logged search term."""
    return search_events(search_terms(spark, data_dir).select("term_id", "term")).select(
        "term_id", "term", "route", "prefix")


def match_counts(events: DataFrame, served: DataFrame) -> DataFrame:
    """Per event, the number of served rows its term matches (0 for route 'none').

    Catalogue rows are counted once per (route, prefix) they can be found
    by, and events look their prefix up in those counts with one join, so
    each input is read once and a prefix typed a million times is counted
    once.
    """
    joined = events.join(catalogue_prefix_counts(served), ["route", "prefix"], "left")
    return joined.withColumn("matches", F.coalesce(F.col("matches"), F.lit(0)).cast("long"))


def search_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every logged search event, how many served rows the search box shows."""
    events = search_events(search_terms(spark, data_dir).select("term_id", "term"))
    return match_counts(events, serve_catalogue(spark, data_dir)).select(
        "term_id", "route", "matches")


def search_routed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged term answered: one row per (event, matching served row)."""
    events = search_events(search_terms(spark, data_dir).select("term_id", "term"))
    return match_rows(events, serve_catalogue(spark, data_dir))


def search_zero_result_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routed prefixes that match no served row, with how many events typed them."""
    events = search_events(search_terms(spark, data_dir).select("term_id", "term"))
    per_prefix = (events.where(F.col("route").isin(ROUTE_NAME, ROUTE_ID))
                  .groupBy("route", "prefix").agg(F.count(F.lit(1)).alias("events")))
    found = catalogue_prefix_counts(serve_catalogue(spark, data_dir))
    return per_prefix.join(found, ["route", "prefix"], "left_anti").select(
        "route", "prefix", "events")


def search_top_prefixes(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most searched (route, prefix) pairs, ranked without ties.

    Events are counted per pair with a partial aggregate; the top ``k`` are
    taken with a distributed take-ordered, so only ``k`` rows are ranked.
    """
    events = search_events(search_terms(spark, data_dir).select("term_id", "term"))
    counted = (events.where(F.col("route") != ROUTE_NONE)
               .groupBy("route", "prefix").agg(F.count(F.lit(1)).alias("events")))
    order = [F.desc("events"), F.asc("route"), F.asc("prefix")]
    top = counted.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "route", "prefix", "events")


def late_search_events(spark: SparkSession, data_dir: str, seconds: float = 3600.0) -> DataFrame:
    """Events that arrived more than ``seconds`` after they were typed."""
    delay = (F.unix_micros("received_at") - F.unix_micros("typed_at")) / F.lit(1_000_000.0)
    # Copies of an event are equal, so only the late ones have to meet.
    return (search_terms(spark, data_dir)
            .select("term_id", "session_id", "typed_at", "received_at", delay.alias("delay_seconds"))
            .where(F.col("delay_seconds") > seconds).dropDuplicates(["term_id"]))


def utc_date(ts) -> F.Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days)


def search_delivery_delay_quantiles(spark: SparkSession, data_dir: str,
                                    accuracy: int = 10000) -> DataFrame:
    """Approximate delivery-delay percentiles per typing day.

    ``percentile_approx`` keeps a mergeable sketch per day, so a day holding
    most events costs bounded memory; the reported values are real delays
    whose rank is within ``1 / accuracy`` of the requested one.
    """
    ev = search_terms(spark, data_dir).select(
        "term_id", "typed_at", "received_at").dropDuplicates(["term_id"])
    delay = (F.unix_micros("received_at") - F.unix_micros("typed_at")) / F.lit(1_000_000.0)
    q = F.percentile_approx(delay, [0.5, 0.95, 0.99], accuracy)
    agg = (ev.groupBy(utc_date("typed_at").alias("typed_date"))
           .agg(F.count(F.lit(1)).alias("events"), q.alias("q")))
    return agg.select("typed_date", "events", F.col("q")[0].alias("p50"),
                      F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"))


def approx_top_search_terms(spark: SparkSession, data_dir: str, support: float = 0.0015,
                            max_error: float = 0.0005) -> DataFrame:
    """Terms typed most often, found with a sketch of bounded size.

    Events are distinct term_ids with a non-empty term. Each estimate is at
    least the term's true count and at most ``max_error`` of all events above
    it; terms whose estimate reaches ``support`` of all events are listed, so
    every term at ``support + max_error`` or more is listed and none below
    ``support - max_error``.
    """
    ev = (search_terms(spark, data_dir).select("term_id", "term").dropDuplicates(["term_id"])
          .where(F.col("term").isNotNull() & (F.col("term") != "")))
    hits = heavy_hitters(ev, "term", support, max_error)
    return hits.select(F.col("item").alias("term"),
                       F.col("estimate").cast("double").alias("approx_events"))


# DuckDB statements stating what the jobs above return, over the tables
# registered as views under their own names (used to check the jobs).
# Routing: the browser's number test and its reading of a leading integer.
SEARCH_ROUTES_SQL = r"""
WITH ev AS (SELECT term_id, any_value(term) AS term FROM search_terms GROUP BY term_id),
p AS (
  SELECT term_id, term,
         CASE WHEN term IS NULL OR term = '' THEN 'none'
              WHEN regexp_matches(term, '^[\t\n\v\f\r ]*([+-]?(Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)|0[xX][0-9a-fA-F]+|0[oO][0-7]+|0[bB][01]+)?[\t\n\v\f\r ]*$')
              THEN 'id' ELSE 'name' END AS route,
         regexp_replace(term, '^[\t\n\v\f\r ]+', '') AS body
  FROM ev),
q AS (
  SELECT *, regexp_extract(body, '^([+-]?)', 1) AS sign,
         regexp_extract(regexp_replace(body, '^[+-]', ''), '^0[xX]([0-9a-fA-F]+)', 1) AS hex,
         regexp_extract(regexp_replace(body, '^[+-]', ''), '^([0-9]+)', 1) AS dec
  FROM p),
m AS (
  SELECT *, CASE WHEN hex <> '' THEN CAST(CAST('0x' || hex AS UBIGINT) AS VARCHAR)
                 WHEN dec <> '' THEN coalesce(nullif(ltrim(dec, '0'), ''), '0')
                 ELSE 'NaN' END AS mag
  FROM q),
routes AS (
  SELECT term_id, term, route,
         CASE WHEN route = 'name' THEN lower(term)
              WHEN route = 'id' THEN CASE WHEN sign = '-' AND mag NOT IN ('NaN', '0')
                                          THEN '-' || mag ELSE mag END END AS prefix
  FROM m),
served AS (SELECT DISTINCT name, multiverseid, imageUrl FROM serving_rows)
"""

SERVE_CATALOGUE_SQL = "SELECT DISTINCT name, multiverseid, imageUrl FROM serving_rows"

SERVING_DUPLICATE_ROWS_SQL = """
SELECT name, multiverseid, imageUrl, CAST(count(*) AS BIGINT) AS copies
FROM serving_rows GROUP BY ALL HAVING count(*) > 1
"""

SEARCH_NAME_SQL = """
SELECT DISTINCT name, multiverseid, imageUrl FROM serving_rows
WHERE starts_with(lower(name), 'amb')
"""

SEARCH_ID_SQL = """
SELECT DISTINCT name, multiverseid, imageUrl FROM serving_rows
WHERE starts_with(multiverseid, '13')
"""

SEARCH_TERM_ROUTES_SQL = SEARCH_ROUTES_SQL + "SELECT term_id, term, route, prefix FROM routes"

SEARCH_MATCH_COUNTS_SQL = SEARCH_ROUTES_SQL + """
SELECT r.term_id, r.route, CAST(count(s.imageUrl) AS BIGINT) AS matches
FROM routes r LEFT JOIN served s
  ON (r.route = 'name' AND starts_with(lower(s.name), r.prefix))
  OR (r.route = 'id' AND starts_with(s.multiverseid, r.prefix))
GROUP BY r.term_id, r.route
"""

SEARCH_ROUTED_SQL = SEARCH_ROUTES_SQL + """
SELECT r.term_id, s.name, s.multiverseid, s.imageUrl
FROM routes r JOIN served s
  ON (r.route = 'name' AND starts_with(lower(s.name), r.prefix))
  OR (r.route = 'id' AND starts_with(s.multiverseid, r.prefix))
"""

SEARCH_ZERO_RESULT_TERMS_SQL = SEARCH_ROUTES_SQL + """
SELECT r.route, r.prefix, CAST(count(*) AS BIGINT) AS events
FROM routes r
WHERE r.route <> 'none' AND NOT EXISTS (
  SELECT 1 FROM served s
  WHERE (r.route = 'name' AND starts_with(lower(s.name), r.prefix))
     OR (r.route = 'id' AND starts_with(s.multiverseid, r.prefix)))
GROUP BY r.route, r.prefix
"""

SEARCH_TOP_PREFIXES_SQL = SEARCH_ROUTES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY events DESC, route, prefix) AS INTEGER) AS rank,
       route, prefix, events
FROM (SELECT route, prefix, CAST(count(*) AS BIGINT) AS events FROM routes
      WHERE route <> 'none' GROUP BY route, prefix)
ORDER BY events DESC, route, prefix LIMIT 20
"""

LATE_SEARCH_EVENTS_SQL = """
SELECT term_id, any_value(session_id) AS session_id, any_value(typed_at) AS typed_at,
       any_value(received_at) AS received_at,
       (epoch_us(any_value(received_at)) - epoch_us(any_value(typed_at))) / 1e6 AS delay_seconds
FROM search_terms GROUP BY term_id
HAVING epoch_us(any_value(received_at)) - epoch_us(any_value(typed_at)) > 3600000000
"""


def search_sessions(terms: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """One row per search session: its key, start, end, events and final term."""
    ev = terms.select("term_id", "session_id", "typed_at", "term").dropDuplicates(["term_id"])
    s = sessionize(ev, "session_id", "typed_at", "term_id", gap_seconds=gap_seconds)
    last = F.struct("typed_at", "term_id")
    return s.groupBy("session_id", "session_start").agg(
        F.max("typed_at").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.max_by("term", last).alias("final_term"))


def search_session_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every search session's final term, its route and how many served rows it finds."""
    sessions = search_sessions(search_terms(spark, data_dir))
    final = (sessions.withColumn("route", route("final_term"))
             .withColumn("prefix", search_prefix("final_term")))
    counted = match_counts(final, serve_catalogue(spark, data_dir))
    return counted.select("session_id", "session_start", "final_term", "route", "matches")

SEARCH_SESSION_OUTCOMES_SQL = SEARCH_ROUTES_SQL + """
, ordered AS (
  SELECT r.*, e.session_id, e.typed_at,
         lag(e.typed_at) OVER (PARTITION BY e.session_id ORDER BY e.typed_at, r.term_id) AS prev
  FROM routes r JOIN (SELECT term_id, any_value(session_id) AS session_id,
                             any_value(typed_at) AS typed_at
                      FROM search_terms GROUP BY term_id) e USING (term_id)),
flagged AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR typed_at - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY session_id ORDER BY typed_at, term_id) AS n
  FROM ordered),
sess AS (
  SELECT session_id, min(typed_at) AS session_start,
         arg_max(term_id, (typed_at, term_id)) AS last_id
  FROM flagged GROUP BY session_id, n),
fin AS (SELECT s.session_id, s.session_start, r.term AS final_term, r.route, r.prefix
        FROM sess s JOIN routes r ON r.term_id = s.last_id)
SELECT f.session_id, f.session_start, f.final_term, f.route,
       CAST(count(s.imageUrl) AS BIGINT) AS matches
FROM fin f LEFT JOIN served s
  ON (f.route = 'name' AND starts_with(lower(s.name), f.prefix))
  OR (f.route = 'id' AND starts_with(s.multiverseid, f.prefix))
GROUP BY f.session_id, f.session_start, f.final_term, f.route
"""


def catalogue_search_index(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Store the served catalogue sorted by its search keys; returns the stored rows.

    Later name and identifier searches read only the files and row groups
    whose key range can hold the prefix (``search_name_indexed``).
    """
    path = path or job_dir(spark, "catalogue_search_index")
    write_search_index(serve_catalogue(spark, data_dir), path)
    return spark.read.parquet(f"{path}/by_name").select(*CATALOGUE_COLUMNS, "name_key")

CATALOGUE_SEARCH_INDEX_SQL = """
SELECT DISTINCT name, multiverseid, imageUrl, lower(name) AS name_key FROM serving_rows
"""
