"""Streaming jobs over the search box's keystroke events.

Events can be delivered twice (the copy repeats the whole row) and can
arrive many hours after they were typed. Every job first folds a
micro-batch into a table of distinct events, partitioned by typing date:
an event is new when its ``term_id`` is not already stored for its typing
date (a copy has the same typing time, so only those dates' partitions are
read). Each job then updates its own result table from the new events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexicard.functions.search import route, search_prefix
from lexicard.plans.search import match_counts, utc_date
from lexicard.sources.tables import table_stream
from lexicard.streaming.log import (BATCH, DELETED, latest_rows, read_log, write_version)

EVENTS = T.StructType([
    T.StructField("term_id", T.LongType()),
    T.StructField("session_id", T.LongType()),
    T.StructField("typed_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("term", T.StringType()),
    T.StructField("route", T.StringType()),
    T.StructField("matches", T.LongType()),
    T.StructField("typed_date", T.DateType()),
])

HOURS = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("events", T.LongType()),
    T.StructField("sessions", T.LongType()),
    T.StructField("empty_terms", T.LongType()),
    T.StructField("window_date", T.DateType()),
])

SESSIONS = T.StructType([
    T.StructField("session_id", T.LongType()),
    T.StructField("session_start", T.TimestampType()),
    T.StructField("session_end", T.TimestampType()),
    T.StructField("events", T.LongType()),
    T.StructField("final_at", T.TimestampType()),
    T.StructField("final_id", T.LongType()),
    T.StructField("final_term", T.StringType()),
    T.StructField(DELETED, T.BooleanType()),
    T.StructField("bucket", T.IntegerType()),
])

SESSION_BUCKETS = 64


class SearchStream:
    """Folders of one streaming search job: checkpoint, events and results."""

    def __init__(self, root: str):
        root = root.rstrip("/")
        self.checkpoint = f"{root}/checkpoint"
        self.events = f"{root}/events"
        self.hours = f"{root}/hours"
        self.sessions = f"{root}/sessions"


def new_events(spark: SparkSession, batch: DataFrame, batch_id: int, paths: SearchStream) -> DataFrame:
    """Events of the batch not stored by an earlier batch (copies dropped)."""
    ev = (batch.select("term_id", "session_id", "typed_at", "received_at", "term")
          .dropDuplicates(["term_id"]).withColumn("typed_date", utc_date("typed_at")))
    # The typing dates of one micro-batch are few (events arrive at most a
    # few days late); naming them prunes the stored events to those folders.
    days = ev.agg(F.collect_set("typed_date").alias("d")).first()["d"] or []
    seen = (read_log(spark, paths.events, EVENTS, before=batch_id)
            .where(F.col("typed_date").isin(days)).select("typed_date", "term_id"))
    return ev.join(seen, ["typed_date", "term_id"], "left_anti")


def store_events(new: DataFrame, batch_id: int, paths: SearchStream, served: DataFrame | None) -> None:
    """Store the new events as this batch's version, with route and matches when served rows are given."""
    ev = new.withColumn("route", route("term")).withColumn("prefix", search_prefix("term"))
    if served is not None:
        ev = match_counts(ev, served)
    else:
        ev = ev.withColumn("matches", F.lit(None).cast("long"))
    write_version(ev.select(*EVENTS.fieldNames()), paths.events, batch_id, ["typed_date"])


def _run(stream: DataFrame, paths: SearchStream, handle, trigger, wait):
    trigger = trigger or {"availableNow": True}
    q = (stream.writeStream.foreachBatch(handle)
         .option("checkpointLocation", paths.checkpoint).trigger(**trigger).start())
    if wait:
        q.awaitTermination()
    return q


def match_event_stream(spark: SparkSession, terms: DataFrame, served: DataFrame, root: str,
                       trigger: dict | None = None, wait: bool = True):
    """Answer each streamed search event with its route and number of matching served rows."""
    paths = SearchStream(root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        store_events(new_events(spark, batch, batch_id, paths), batch_id, paths, served)

    return _run(terms, paths, handle, trigger, wait)


def streamed_matches(spark: SparkSession, root: str) -> DataFrame:
    return read_log(spark, SearchStream(root).events, EVENTS).select("term_id", "route", "matches")


def _hour(ts) -> F.Column:
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)) * 3_600_000_000)


def count_hour_stream(spark: SparkSession, terms: DataFrame, root: str,
                      trigger: dict | None = None, wait: bool = True):
    """Hourly activity by typing hour; late events update the hour they were typed in.

    Each batch stores its new events, then recounts only the hours those
    events fall in, from the stored events of those hours' dates.
    """
    paths = SearchStream(root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = new_events(spark, batch, batch_id, paths)
        store_events(new, batch_id, paths, None)
        stored = read_log(spark, paths.events, EVENTS, before=batch_id + 1)
        touched = stored.where(F.col(BATCH) == batch_id).select(
            "typed_date", _hour("typed_at").alias("window_start")).distinct()
        hours = (stored.join(touched.select("typed_date").distinct(), "typed_date", "left_semi")
                 .withColumn("window_start", _hour("typed_at"))
                 .join(touched.select("window_start"), "window_start", "left_semi"))
        empty = F.col("term").isNull() | (F.col("term") == "")
        counts = hours.groupBy("window_start").agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("session_id").alias("sessions"),
            F.sum(empty.cast("long")).alias("empty_terms"))
        write_version(counts.withColumn("window_date", utc_date("window_start")),
                      paths.hours, batch_id, ["window_date"])

    return _run(terms, paths, handle, trigger, wait)


def streamed_hours(spark: SparkSession, root: str) -> DataFrame:
    log = read_log(spark, SearchStream(root).hours, HOURS)
    return latest_rows(log, ["window_start"]).select("window_start", "events", "sessions",
                                                     "empty_terms")


def merge_sessions(current: DataFrame, new: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge stored sessions with new events under the gap rule.

    Each new event is a session of its own; sessions (stored or new) of one
    key whose times come within ``gap`` of each other are merged, keeping
    the earliest start, the latest end, the summed event count and the final
    term of the latest event. Returns the merged sessions.
    """
    gap_us = gap_seconds * 1_000_000
    units = new.select("session_id", F.col("typed_at").alias("session_start"),
                       F.col("typed_at").alias("session_end"), F.lit(1).cast("long").alias("events"),
                       F.col("typed_at").alias("final_at"), F.col("term_id").alias("final_id"),
                       F.col("term").alias("final_term"))
    spans = current.select(*units.columns).unionByName(units)
    w = Window.partitionBy("session_id").orderBy(F.unix_micros("session_start"), "session_end")
    reach = F.max(F.unix_micros("session_end")).over(w.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn(
        "_new", reach.isNull() | (F.unix_micros("session_start") - reach > F.lit(gap_us)))
    spans = spans.withColumn("_group", F.sum(F.col("_new").cast("long")).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    last = F.struct("final_at", "final_id")
    return spans.groupBy("session_id", "_group").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("events").alias("events"), F.max_by("final_at", last).alias("final_at"),
        F.max_by("final_id", last).alias("final_id"),
        F.max_by("final_term", last).alias("final_term")).drop("_group")


def session_stream(spark: SparkSession, terms: DataFrame, root: str, gap_seconds: int = 1800,
                   trigger: dict | None = None, wait: bool = True):
    """Search sessions per browser session, re-opened and merged by late events.

    Only stored sessions that a new event can reach (within ``gap`` of the
    batch's events of that key) are read and merged; sessions a merge
    swallows get a tombstone.
    """
    paths = SearchStream(root)
    gap_us = gap_seconds * 1_000_000

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = new_events(spark, batch, batch_id, paths)
        store_events(new, batch_id, paths, None)
        new = read_log(spark, paths.events, EVENTS, before=batch_id + 1).where(
            F.col(BATCH) == batch_id)
        reach = new.groupBy("session_id").agg(
            (F.min(F.unix_micros("typed_at")) - gap_us).alias("_lo"),
            (F.max(F.unix_micros("typed_at")) + gap_us).alias("_hi")).withColumn(
            "bucket", F.pmod(F.xxhash64("session_id"), F.lit(SESSION_BUCKETS)).cast("int"))
        stored = read_log(spark, paths.sessions, SESSIONS, before=batch_id)
        stored = stored.join(reach.select("bucket", "session_id").distinct(),
                             ["bucket", "session_id"], "left_semi")
        current = latest_rows(stored, ["session_id", "session_start"])
        current = (current.join(reach, ["session_id", "bucket"])
                   .where((F.unix_micros("session_end") >= F.col("_lo"))
                          & (F.unix_micros("session_start") <= F.col("_hi"))))
        merged = merge_sessions(current, new, gap_seconds)
        keep = merged.select("session_id", "session_start")
        gone = (current.join(keep, ["session_id", "session_start"], "left_anti")
                .select(*[c for c in SESSIONS.fieldNames() if c not in (DELETED, "bucket")])
                .withColumn(DELETED, F.lit(True)))
        rows = merged.withColumn(DELETED, F.lit(False)).unionByName(gone).withColumn(
            "bucket", F.pmod(F.xxhash64("session_id"), F.lit(SESSION_BUCKETS)).cast("int"))
        write_version(rows.select(*SESSIONS.fieldNames()), paths.sessions, batch_id, ["bucket"])

    return _run(terms, paths, handle, trigger, wait)


def streamed_sessions(spark: SparkSession, root: str) -> DataFrame:
    log = read_log(spark, SearchStream(root).sessions, SESSIONS)
    return latest_rows(log, ["session_id", "session_start"]).select(
        "session_id", "session_start", "session_end", "events", "final_term")


def term_stream(spark: SparkSession, data_dir: str, name: str = "search_terms",
                max_files: int | None = None) -> DataFrame:
    """A stream of the keystroke rows stored as ``<name>.parquet`` in ``data_dir``."""
    return table_stream(spark, data_dir, name, max_files)
