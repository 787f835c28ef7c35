"""Publishing each run's catalogue as soon as its pages are complete.

The serving table always holds the latest run that is complete and fits the table's
widths, however the fetches arrive. So an older run that completes late never replaces
a newer one. A run that no longer fits after a page changed gives way to the run before
it, or to the rows that were served at the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexicard.functions.dates import as_date
from lexicard.sinks.serving import too_long
from lexicard.sinks.versions import Versions
from lexicard.streaming.log import BATCH, latest_rows, latest_version_rows, read_log, write_version
from lexicard.streaming.pages import (CATALOGUE_STATE, PAGE_STATE, PageStream, refresh_run_catalogues, store_elements,
                                      update_pages)

RUN_STATE = T.StructType([T.StructField("too_long", T.LongType()), T.StructField("run_date", T.DateType())])


def _runs_path(root: str) -> str:
    return f"{root.rstrip('/')}/runs"


def complete_runs(spark: SparkSession, runs: DataFrame, plan: DataFrame, batch_id: int, paths: PageStream) -> DataFrame:
    """Those of ``runs`` whose planned pages all have a valid fetch."""
    have = (read_log(spark, paths.pages, PAGE_STATE, before=batch_id + 1).where("valid")
            .select("run_date", "page", F.lit(1).alias("have")).distinct())
    return (plan.select("run_date", "page").distinct().join(runs, "run_date", "left_semi")
            .join(have, ["run_date", "page"], "left").groupBy("run_date")
            .agg((F.count("*") == F.count("have")).alias("complete")).where("complete").select("run_date"))


def publish_page_stream(spark: SparkSession, fetches: DataFrame, plan: DataFrame, target, fallback: DataFrame, root: str,
                        language: str = "German", trigger: dict | None = None, wait: bool = True):
    """Keep ``target`` at the latest complete run while page fetches stream in.

    ``plan`` lists the pages of every run (run_date, page); other pages are ignored.
    ``fallback`` holds the rows to serve while no run qualifies. Widths are checked
    before the table changes, and its rows are replaced all at once. A restart with the
    same ``root`` goes on after the last completed batch; a batch that is repeated
    publishes the same rows again.
    """
    paths, published = PageStream(root), Versions(spark, f"{root.rstrip('/')}/published")

    def handle(batch: DataFrame, batch_id: int) -> None:
        planned = batch.join(plan.select("run_date", "page").distinct(), ["run_date", "page"], "left_semi")
        update_pages(spark, planned, batch_id, paths)
        changed = store_elements(spark, batch_id, paths)
        refresh_run_catalogues(spark, complete_runs(spark, changed, plan, batch_id, paths), batch_id, paths, language)
        rows = read_log(spark, paths.catalogue, CATALOGUE_STATE, before=batch_id + 1)
        sized = rows.where(F.col(BATCH) == batch_id).groupBy("run_date").agg(F.count_if(too_long(rows)).alias("too_long"))
        write_version(sized, _runs_path(root), batch_id, ["run_date"])

        runs = read_log(spark, _runs_path(root), RUN_STATE, before=batch_id + 1)
        newest = latest_rows(runs, ["run_date"]).where("too_long = 0").agg(F.max("run_date")).first()[0]
        last = published.last()
        current = as_date(last["run_date"]) if last else None
        again = newest and not runs.where((F.col(BATCH) == batch_id) & (F.col("run_date") == F.lit(newest))).isEmpty()
        if newest == current and not again:
            return
        target.publish(latest_version_rows(rows.where(F.col("run_date") == F.lit(newest)), ["run_date"]).where("NOT _marker")
                       if newest else fallback)
        published.commit({"run_date": newest and newest.isoformat(), "batch": batch_id})

    query = (fetches.writeStream.foreachBatch(handle).option("checkpointLocation", paths.checkpoint)
             .trigger(**(trigger or {"availableNow": True})).start())
    if wait:
        query.awaitTermination()
    return query


def refused_runs(spark: SparkSession, root: str) -> DataFrame:
    """Complete runs that are not published because rows are too long, with the number of such rows."""
    return latest_rows(read_log(spark, _runs_path(root), RUN_STATE), ["run_date"]).where("too_long > 0").select(
        "run_date", "too_long")
