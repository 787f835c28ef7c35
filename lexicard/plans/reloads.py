"""A run's card snapshot, loaded again whenever late or corrected pages arrive.

A new version stores only the pages that changed. It becomes readable with one commit
at its end, and every earlier version can still be read back whole.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexicard.operators.pages import check_fetches
from lexicard.schemas import CARD_COLUMNS
from lexicard.sinks.versions import Versions
from lexicard.sinks.workspace import job_dir
from lexicard.sources.tables import read_table


def load_runs(fetches: DataFrame, plan: DataFrame, root: str) -> None:
    """Load each run for every hour that brought a valid fetch of a planned page, once it has all of them.

    Only fetches after a run's last load are read, so a rerun adds no version. All
    versions of one call become current together.
    """
    spark, store = fetches.sparkSession, Versions(fetches.sparkSession, root)
    planned = plan.select("run_date", "page").distinct()
    done = loaded_pages(spark, root)
    if done is not None:
        known = done.groupBy("run_date").agg(F.max("version").alias("known"), F.max("loaded_at").alias("until"))
        fetches = fetches.join(known, "run_date", "left").where("until IS NULL OR fetched_at >= until").drop("until")
    else:
        fetches = fetches.withColumn("known", F.lit(0))
    hour_end = F.timestamp_micros((F.floor(F.unix_micros("fetched_at") / 3_600_000_000) + 1) * 3_600_000_000)
    best = (check_fetches(fetches).where("valid").join(planned, ["run_date", "page"], "left_semi")
            .groupBy("run_date", "page", hour_end.alias("loaded_at"), F.coalesce("known", F.lit(0)).alias("known"))
            .agg(F.max_by(F.struct("fetch_id", F.col("_cards").alias("cards")), F.struct("fetched_at", "fetch_id")).alias("best"))
            .select("run_date", "page", "loaded_at", "known", "best.*"))
    candidates = store.new_folder()
    best.write.parquet(candidates)
    best = spark.read.parquet(candidates)

    # A run without a version begins in the hour that completes it, with the latest fetch of every page.
    pages = planned.groupBy("run_date").agg(F.count("*").alias("pages"))
    first = best.groupBy("run_date", "page").agg(F.min("loaded_at").alias("first"))
    begun = (first.groupBy("run_date").agg(F.max("first").alias("begins"), F.count("*").alias("have")).join(pages, "run_date")
             .select("run_date", "begins", (F.col("have") == F.col("pages")).alias("complete")))
    loads = (best.join(begun, "run_date").where("known > 0 OR complete")
             .withColumn("at", F.when(F.col("known") > 0, F.col("loaded_at")).otherwise(F.greatest("loaded_at", "begins"))))
    latest = Window.partitionBy("run_date", "page", "at").orderBy(F.desc("loaded_at"))
    version = F.dense_rank().over(Window.partitionBy("run_date").orderBy("at")) + F.col("known")
    changed = (loads.withColumn("nth", F.row_number().over(latest)).where("nth = 1")
               .select("run_date", version.cast("int").alias("version"), F.col("at").alias("loaded_at"), "page", "fetch_id",
                       F.size("cards").cast("long").alias("size"), "cards"))
    folder = store.new_folder()
    changed.write.parquet(folder)
    if not spark.read.parquet(folder).isEmpty():
        store.commit({"pages": folder})


def loaded_pages(spark: SparkSession, root: str) -> DataFrame | None:
    """The pages that each version changed, with their cards; None before the first load."""
    records = Versions(spark, root).all()
    return spark.read.parquet(*[r["pages"] for r in records]) if records else None


def run_cards(spark: SparkSession, root: str, run_date: dt.date, version: int | None = None) -> DataFrame:
    """The card rows of one version of a run, by default the current one."""
    pages = loaded_pages(spark, root).where(F.col("run_date") == F.lit(run_date))
    if version:
        pages = pages.where(F.col("version") <= version)
    newest = pages.groupBy("page").agg(F.max("version").alias("version"))
    # Pages hold a bounded number of cards, so a page's array fits a task.
    return (pages.join(newest, ["page", "version"]).select(F.explode("cards").alias("card"))
            .select(*[F.col("card")[c].alias(c) for c in CARD_COLUMNS]))


def load_report(pages: DataFrame) -> DataFrame:
    """Per version of each run: when it was loaded, its number of cards and of changed pages."""
    more = F.col("size") - F.lag("size", 1, 0).over(Window.partitionBy("run_date", "page").orderBy("version"))
    by_version = (pages.select("run_date", "version", "loaded_at", more.alias("more"))
                  .groupBy("run_date", "version", "loaded_at")
                  .agg(F.sum("more").alias("more"), F.count("*").alias("changed_pages")))
    so_far = Window.partitionBy("run_date").orderBy("version")
    return by_version.select("run_date", "version", "loaded_at", F.sum("more").over(so_far).alias("cards"), "changed_pages")


def reload_run_snapshots(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load every later run as its pages arrive, and report all versions."""
    root = root or job_dir(spark, "run_snapshots")
    load_runs(read_table(spark, data_dir, "run_fetches"), read_table(spark, data_dir, "run_plan"), root)
    pages = loaded_pages(spark, root)
    if pages is None:
        return spark.createDataFrame([], "run_date date, version int, loaded_at timestamp, cards long, changed_pages long")
    return load_report(pages)
