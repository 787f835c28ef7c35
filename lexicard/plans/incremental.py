"""The catalogue kept current by what changed between snapshot dates.

Cards and translations that are the same as on the date before are not joined again:
changed cards meet the new translations, and changed translations meet the old cards.
The result is a log of changes, which is added to the stored catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicard.functions.dates import as_date, snapshot_date, snapshot_dates
from lexicard.operators.catalogue import has_image, in_language
from lexicard.operators.deltas import changed_rows, date_after
from lexicard.schemas import CATALOGUE_COLUMNS
from lexicard.sinks.versions import Versions
from lexicard.sinks.workspace import job_dir
from lexicard.sources.tables import card_snapshots, translation_snapshots


def bring_forward(cards: DataFrame, translations: DataFrame, root: str, language: str = "German") -> None:
    """Apply the snapshot dates of ``cards`` that the catalogue below ``root`` lacks, in one pass.

    The snapshots of the last date applied are read again to compare with. Dates
    already applied are left alone; one before the last raises an error. The new
    catalogue becomes current when it is complete.
    """
    spark, store = cards.sparkSession, Versions(cards.sparkSession, root)
    records = store.all()
    known = [as_date(d) for r in records for d in r["dates"]]
    found = snapshot_dates(cards)
    dates = [d for d in found if d not in known]
    if not dates:
        return
    last = known[-1] if known else None
    if last and dates[0] < last:
        raise ValueError(f"{dates[0]} lies before {last}, the last date applied")
    if last and last not in found:
        raise ValueError(f"the snapshot of {last}, the last date applied, is needed to compare with")
    used = [last, *dates] if last else dates
    here = F.col("day").isin(used)
    c = cards.select(F.col("id").alias("card"), "name", "multiverseid", snapshot_date().alias("day")).where(
        here & F.col("card").isNotNull())
    t = translations.where(in_language(language) & has_image()).select(
        F.col("cardid").alias("card"), "imageUrl", snapshot_date().alias("day")).where(here & F.col("card").isNotNull())

    record = {"dates": [d.isoformat() for d in dates]} | {k: store.new_folder() for k in (
        "cards", "translations", "changes", "catalogue")}
    # Written first, so that Spark knows how few they are and leaves the snapshots in place for the joins.
    changed_rows(c, ["card", "name", "multiverseid"], dates, last).write.parquet(record["cards"])
    changed_rows(t, ["card", "imageUrl"], dates, last).write.parquet(record["translations"])
    by_card = t.join(spark.read.parquet(record["cards"]), ["day", "card"])
    by_translation = (c.withColumn("day", date_after(F.col("day"), used))
                      .join(spark.read.parquet(record["translations"]), ["day", "card"]))
    columns = ["day", *CATALOGUE_COLUMNS, "change"]
    (by_card.select(*columns).unionByName(by_translation.select(*columns))
     .groupBy("day", *CATALOGUE_COLUMNS).agg(F.sum("change").alias("change")).where("change <> 0")
     .withColumnRenamed("day", "snapshot_date").write.parquet(record["changes"]))
    rows = spark.read.parquet(record["changes"]).select(*CATALOGUE_COLUMNS, F.col("change").alias("copies"))
    if records:
        rows = rows.unionByName(spark.read.parquet(records[-1]["catalogue"]))
    (rows.groupBy(*CATALOGUE_COLUMNS).agg(F.sum("copies").alias("copies")).where("copies <> 0")
     .write.parquet(record["catalogue"]))
    store.commit(record)


def current_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """The stored catalogue of the last date applied, repeated rows repeated."""
    counted = spark.read.parquet(Versions(spark, root).last()["catalogue"])
    return counted.select(*CATALOGUE_COLUMNS, F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))).alias("_")) \
        .drop("_")


def catalogue_changes(spark: SparkSession, root: str) -> DataFrame:
    """The log of all changes: on which date which row became more or less frequent, and by how much."""
    return spark.read.parquet(*[r["changes"] for r in Versions(spark, root).all()]).select(
        "snapshot_date", *CATALOGUE_COLUMNS, "change")


def incremental_catalogue(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Bring the stored catalogue forward over all snapshot dates and return what changed on each."""
    root = root or job_dir(spark, "incremental_catalogue")
    bring_forward(card_snapshots(spark, data_dir), translation_snapshots(spark, data_dir), root)
    return catalogue_changes(spark, root)


# DuckDB statement stating what ``incremental_catalogue`` returns, over the tables
# registered as views under their own names (used to check the job).
INCREMENTAL_CATALOGUE_SQL = """
WITH c AS (SELECT *, make_date(partition_year, partition_month, partition_day) AS day FROM card_snapshots),
t AS (SELECT *, make_date(partition_year, partition_month, partition_day) AS day FROM translation_snapshots),
days AS (SELECT day, lead(day) OVER (ORDER BY day) AS next FROM (SELECT DISTINCT day FROM c)),
rows AS (SELECT day, c.name, c.multiverseid, t.imageUrl, next
         FROM c JOIN t USING (day) JOIN days USING (day)
         WHERE c.id = t.cardid AND t.language = 'German' AND t.imageUrl <> ''),
signed AS (SELECT day, name, multiverseid, imageUrl, 1 AS n FROM rows
           UNION ALL SELECT next, name, multiverseid, imageUrl, -1 FROM rows WHERE next IS NOT NULL)
SELECT day AS snapshot_date, name, multiverseid, imageUrl, CAST(sum(n) AS BIGINT) AS change
FROM signed GROUP BY ALL HAVING sum(n) <> 0
"""
