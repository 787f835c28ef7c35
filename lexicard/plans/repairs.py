"""Finding and mending gaps in the translations: lost card ids and images that people look for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicard.functions.dates import latest_date, on_date, snapshot_date
from lexicard.functions.search import ROUTE_NONE
from lexicard.operators.catalogue import has_image, in_language
from lexicard.operators.few import join_few
from lexicard.operators.search import catalogue_prefixes
from lexicard.plans.search import SEARCH_ROUTES_SQL, search_events
from lexicard.schemas import PARTITION_COLUMNS, TRANSLATION_COLUMNS, TRANSLATION_FIELDS
from lexicard.sinks.snapshots import write_snapshots
from lexicard.sinks.workspace import job_dir
from lexicard.sources.tables import card_snapshots, search_terms, snapshot_pair, translation_snapshots

CONTENT = [f.name for f in TRANSLATION_FIELDS]


def _links(known: str) -> Column:
    """The date and card id that a row points to, as one key."""
    return F.struct("day", F.col(known).alias("cardid"))


def orphan_rows(cards: DataFrame, translations: DataFrame) -> DataFrame:
    """The translation rows whose card is missing on their date, with ``day``, ``link`` and ``content``.

    Dates and card ids are compared first, once each; only rows that may have lost their card are moved.
    """
    known = cards.where("id IS NOT NULL").select(_links("id").alias("link")).distinct()
    rows = translations.withColumn("link", _links("cardid")).withColumn("content", F.struct(*CONTENT))
    lost = (rows.where("cardid IS NOT NULL").select("link").distinct().join(known, "link", "left_anti")
            .withColumn("lost", F.lit(True)))
    return join_few(rows, lost, "link").where("cardid IS NULL OR lost").drop("lost")


def repairs_of(orphans: DataFrame, cards: DataFrame, translations: DataFrame) -> DataFrame:
    """For each ``day`` and ``content`` of orphans, the card id in ``repair`` that they should have, if there is one.

    Equal translations of any date tell the card, if that card exists on the orphan's
    date and all of them agree.
    """
    known = cards.where("id IS NOT NULL").select("day", F.col("id").alias("known")).distinct()
    # Each different orphan meets each card that an equal translation names, once.
    contents = orphans.select("content").distinct().withColumn("wanted", F.lit(True))
    named = translations.where("cardid IS NOT NULL").select(F.struct(*CONTENT).alias("content"), F.col("cardid").alias("known"))
    twins = join_few(named, contents, "content").where("wanted").select("content", "known").distinct()
    return (orphans.select("day", "content").distinct().join(twins, "content").join(known, ["day", "known"])
            .groupBy("day", "content").agg(F.min("known").alias("repair"), F.max("known").alias("other"))
            .where("repair = other").drop("other"))


def repair_orphan_translations(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Store copies of the translation snapshots in which orphans have their card id back; returns those rows.

    ``<root>/translations`` holds the snapshots, ``<root>/unrepaired`` the orphans for
    which no card, or more than one, was found. Rows that have their card are copied
    from where they are read, without a shuffle.
    """
    root = root or job_dir(spark, "repaired_translations")
    cards = card_snapshots(spark, data_dir).withColumn("day", snapshot_date())
    translations = translation_snapshots(spark, data_dir).withColumn("day", snapshot_date())
    orphan_rows(cards, translations).write.parquet(f"{root}/found")
    found = spark.read.parquet(f"{root}/found")
    (found.join(repairs_of(found, cards, translations), ["day", "content"], "left").drop("link", "content")
     .write.parquet(f"{root}/orphans"))
    orphans = spark.read.parquet(f"{root}/orphans")
    lost = found.where("cardid IS NOT NULL").select("link").distinct().withColumn("lost", F.lit(True))
    kept = join_few(translations.where("cardid IS NOT NULL").withColumn("link", _links("cardid")), lost, "link").where("lost IS NULL")
    mended = orphans.withColumn("cardid", F.coalesce("repair", "cardid"))
    columns = [*TRANSLATION_COLUMNS, *PARTITION_COLUMNS]
    write_snapshots(kept.select(*columns).unionByName(mended.select(*columns)), f"{root}/translations")
    orphans.where("repair IS NULL").select("day", *TRANSLATION_COLUMNS).write.parquet(f"{root}/unrepaired")
    return orphans.where("repair IS NOT NULL").select(F.col("day").alias("snapshot_date"), *CONTENT,
                                                      F.col("repair").alias("cardid"))


def wanted_images(spark: SparkSession, data_dir: str, language: str) -> DataFrame:
    """Cards of the latest date that searches in vain would have matched, with the number of searching sessions.

    A search is in vain if no card with an image in ``language`` matches it.
    """
    cards, translations = snapshot_pair(spark, data_dir, latest_date(card_snapshots(spark, data_dir)))
    shown = translations.where(in_language(language) & has_image()).select(F.col("cardid").alias("id")).distinct()
    searches = (search_events(search_terms(spark, data_dir).select("term_id", "session_id", "term"))
                .where(F.col("route") != ROUTE_NONE).select("route", "prefix", "session_id").distinct())
    found = catalogue_prefixes(cards.join(shown, "id", "left_semi")).distinct()
    in_vain = searches.join(found, ["route", "prefix"], "left_anti")
    wanted = (catalogue_prefixes(cards.where("id IS NOT NULL"), columns=["id"]).distinct()
              .join(in_vain, ["route", "prefix"]).groupBy("id").agg(F.count_distinct("session_id").alias("sessions")))
    names = cards.groupBy("id").agg(F.min("name").alias("name"))
    return wanted.join(names, "id").select("id", "name", "sessions")


def wanted_german_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards that people search for in vain because they have no German image."""
    return wanted_images(spark, data_dir, "German")


# DuckDB statements stating what the jobs above return, over the tables registered as
# views under their own names (used to check the jobs).
WANTED_GERMAN_IMAGES_SQL = SEARCH_ROUTES_SQL + """
, day AS (SELECT max(make_date(partition_year, partition_month, partition_day)) AS day FROM card_snapshots),
cards AS (SELECT id, name, multiverseid FROM card_snapshots, day
          WHERE make_date(partition_year, partition_month, partition_day) = day),
shown AS (SELECT DISTINCT cardid FROM translation_snapshots, day
          WHERE make_date(partition_year, partition_month, partition_day) = day
            AND language = 'German' AND imageUrl <> ''),
searches AS (SELECT DISTINCT r.route, r.prefix, e.session_id FROM routes r JOIN search_terms e USING (term_id)
             WHERE r.route <> 'none'),
prefixes AS (SELECT DISTINCT route, prefix FROM searches),
hits AS (SELECT p.route, p.prefix, c.id, c.id IN (SELECT cardid FROM shown WHERE cardid IS NOT NULL) AS shown
         FROM prefixes p JOIN cards c ON (p.route = 'name' AND starts_with(lower(c.name), p.prefix))
                                      OR (p.route = 'id' AND starts_with(c.multiverseid, p.prefix))),
vain AS (SELECT route, prefix FROM hits GROUP BY ALL HAVING NOT coalesce(bool_or(shown), false)),
wanted AS (SELECT h.id, count(DISTINCT s.session_id) AS sessions
           FROM vain JOIN hits h USING (route, prefix) JOIN searches s USING (route, prefix)
           WHERE h.id IS NOT NULL GROUP BY h.id)
SELECT id, (SELECT min(name) FROM cards c WHERE c.id = w.id) AS name, CAST(sessions AS BIGINT) AS sessions FROM wanted w
"""

_SAME = " AND ".join(f'o."{c}" IS NOT DISTINCT FROM w."{c}"' for c in CONTENT)
REPAIR_ORPHAN_TRANSLATIONS_SQL = f"""
WITH ids AS (SELECT DISTINCT id, make_date(partition_year, partition_month, partition_day) AS day
             FROM card_snapshots WHERE id IS NOT NULL),
t AS (SELECT *, make_date(partition_year, partition_month, partition_day) AS day FROM translation_snapshots),
orphans AS (SELECT *, row_number() OVER () AS n FROM t
            WHERE cardid IS NULL OR NOT EXISTS (SELECT 1 FROM ids WHERE ids.id = t.cardid AND ids.day = t.day)),
fixes AS (SELECT o.n, min(w.cardid) AS cardid
          FROM orphans o JOIN (SELECT DISTINCT {", ".join(f'"{c}"' for c in CONTENT)}, cardid FROM t) w ON {_SAME}
          JOIN ids ON ids.id = w.cardid AND ids.day = o.day
          GROUP BY o.n HAVING count(DISTINCT w.cardid) = 1)
SELECT o.day AS snapshot_date, {", ".join(f'o."{c}"' for c in CONTENT)}, f.cardid
FROM orphans o JOIN fixes f USING (n)
"""
