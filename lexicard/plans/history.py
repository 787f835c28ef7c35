"""The history of card versions, kept from daily full copies.

The stored history only grows by what changes: a card version is stored with the date
it began on, and its end as one short row. Dates are added in order; each addition
reads the new dates' cards and the keys of the versions that are still valid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexicard.functions.dates import as_date, snapshot_date, snapshot_dates
from lexicard.operators.deltas import changed_rows, date_before
from lexicard.schemas import CARD_COLUMNS
from lexicard.sinks.versions import Versions
from lexicard.sinks.workspace import job_dir
from lexicard.sources.tables import card_snapshots


def content_key() -> F.Column:
    """A digest of the 25 card columns that tells NULL, '' and an empty array apart."""
    # Adding 0 makes the two zeros of a float equal.
    columns = [(F.col(c) + F.lit(0).cast("float")).alias(c) if c == "cmc" else F.col(c) for c in CARD_COLUMNS]
    return F.unhex(F.sha2(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}), 256))


def _stored(spark: SparkSession, root: str) -> tuple[list, DataFrame | None, DataFrame | None]:
    """The dates that the history covers, the versions' beginnings and their ends."""
    records = Versions(spark, root).all()
    dates = [as_date(d) for r in records for d in r["dates"]]
    if not records:
        return [], None, None
    return (dates, spark.read.parquet(*[r["begun"] for r in records]),
            spark.read.parquet(*[r["ended"] for r in records]))


def add_dates(cards: DataFrame, root: str) -> None:
    """Bring the history below ``root`` forward by the snapshot dates of ``cards`` that it lacks.

    Dates that it has are left alone, so adding one twice changes nothing. A date that
    lies before the last one added can't be fitted in any more and raises an error.
    """
    spark = cards.sparkSession
    known, begun, ended = _stored(spark, root)
    dates = [d for d in snapshot_dates(cards) if d not in known]
    if not dates:
        return
    last = known[-1] if known else None
    if last and dates[0] < last:
        raise ValueError(f"{dates[0]} lies before {last}, the last date of the history; rebuild it in a new folder")
    rows = (cards.select(*CARD_COLUMNS, snapshot_date().alias("day")).where(F.col("day").isin(dates))
            .withColumn("content", content_key()))
    held = rows.select("day", "content").distinct()
    if last:
        valid = begun.select("content", F.lit(1).alias("n")).unionAll(ended.select("content", F.lit(-1))) \
            .groupBy("content").agg(F.sum("n").alias("n")).where("n > 0")
        held = held.unionByName(valid.select(F.lit(last).alias("day"), "content"))

    store = Versions(spark, root)
    record = {"dates": [d.isoformat() for d in dates], "changes": store.new_folder(), "begun": store.new_folder(),
              "ended": store.new_folder()}
    changed_rows(held, ["content"], dates, last).write.parquet(record["changes"])
    changes = spark.read.parquet(record["changes"])
    (rows.join(changes.where("change > 0"), ["day", "content"], "left_semi").dropDuplicates(["day", "content"])
     .withColumnRenamed("day", "valid_from").write.parquet(record["begun"]))
    before = date_before(F.col("day"), [last, *dates] if last else dates)
    changes.where("change < 0").select("content", before.alias("valid_to")).write.parquet(record["ended"])
    store.commit(record)


def card_history(spark: SparkSession, root: str) -> DataFrame:
    """All card versions of the stored history, with the first and last date of each."""
    dates, begun, ended = _stored(spark, root)
    # A content begins and ends in turn, so its first end belongs to its first beginning.
    nth = lambda day: F.row_number().over(Window.partitionBy("content").orderBy(day))
    versions = begun.withColumn("n", nth("valid_from")).join(ended.withColumn("n", nth("valid_to")), ["content", "n"], "left")
    return versions.select(*CARD_COLUMNS, "valid_from", F.coalesce("valid_to", F.lit(dates[-1])).alias("valid_to"))


def cards_on(spark: SparkSession, root: str, day) -> DataFrame:
    """The distinct cards of one snapshot date, read back from the history."""
    return card_history(spark, root).where(F.lit(as_date(day)).between(F.col("valid_from"), F.col("valid_to"))) \
        .select(*CARD_COLUMNS)


def card_version_history(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """One history of card versions from all stored snapshots, from which any date's cards can be read back."""
    root = root or job_dir(spark, "card_history")
    add_dates(card_snapshots(spark, data_dir), root)
    return card_history(spark, root)


# DuckDB statement stating what ``card_version_history`` returns, over the tables
# registered as views under their own names (used to check the job).
_COLUMNS = ", ".join(f'"{c}"' for c in CARD_COLUMNS)
CARD_VERSION_HISTORY_SQL = f"""
WITH dated AS (SELECT DISTINCT {_COLUMNS}, make_date(partition_year, partition_month, partition_day) AS day
               FROM card_snapshots),
days AS (SELECT day, row_number() OVER (ORDER BY day) AS n FROM (SELECT DISTINCT day FROM dated)),
runs AS (SELECT dated.*, n - row_number() OVER (PARTITION BY {_COLUMNS} ORDER BY day) AS run
         FROM dated JOIN days USING (day))
SELECT {_COLUMNS}, min(day) AS valid_from, max(day) AS valid_to FROM runs GROUP BY {_COLUMNS}, run
"""
