"""Gap-based sessionization that stays balanced when one key is very busy.

Events of a key (a browser session id) form search sessions: a new session
starts whenever an event comes more than ``gap`` after the previous one.
The textbook plan, a window partitioned by key and ordered by time, sends
every event of a key to one task; an automated client holding a third of
all events would make that one task a third of the job.

Here events are partitioned by (key, time chunk) instead. Within a chunk,
ordinary windows find each event's predecessor and the running session
start. What crosses a chunk boundary (the last event time and the last
session start of earlier chunks) is carried by windows over a per-(key,
chunk) summary, which has one row per key and chunk however busy the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessionize(events: DataFrame, key: str, ts: str, tie: str, *,
               gap_seconds: int = 1800, chunk_seconds: int = 3600) -> DataFrame:
    """Add ``session_start`` (the first ``ts`` of the event's session) to every event.

    ``tie`` orders events with equal ``ts``. Two events exactly ``gap`` apart
    belong to the same session.

    Pass 1, a window over (key, chunk), marks events more than ``gap`` after
    their predecessor in the same chunk. A summary per (key, chunk) holds the
    chunk's first and last time and its last marked start; a window over the
    summary (one row per chunk) decides whether each chunk's first event
    starts a session and carries the latest start into later chunks. Pass 2
    joins the summary back and takes the running latest start.
    """
    gap_us = gap_seconds * 1_000_000
    chunk_us = chunk_seconds * 1_000_000
    in_chunk = Window.partitionBy(key, "_chunk").orderBy("_us", tie)
    ev = (events.withColumn("_us", F.unix_micros(ts))
          .withColumn("_chunk", F.floor(F.col("_us") / F.lit(chunk_us))))
    ev = ev.withColumn("_inner_start",
                       (F.col("_us") - F.lag("_us").over(in_chunk)) > F.lit(gap_us))
    by_key = Window.partitionBy(key).orderBy("_chunk")
    summary = ev.groupBy(key, "_chunk").agg(
        F.min("_us").alias("_first"), F.max("_us").alias("_last"),
        F.max(F.when(F.col("_inner_start"), F.col("_us"))).alias("_last_inner"))
    prev_last = F.lag("_last").over(by_key)
    summary = summary.withColumn(
        "_first_starts", prev_last.isNull() | ((F.col("_first") - prev_last) > F.lit(gap_us)))
    summary = summary.withColumn(
        "_chunk_last_start",
        F.coalesce(F.col("_last_inner"), F.when(F.col("_first_starts"), F.col("_first"))))
    summary = summary.withColumn("_carried", F.last("_chunk_last_start", ignorenulls=True).over(
        by_key.rowsBetween(Window.unboundedPreceding, -1)))
    ev = ev.join(summary.select(key, "_chunk", "_first_starts", "_carried"), [key, "_chunk"])
    first_in_chunk = F.lag("_us").over(in_chunk).isNull()
    starts = F.coalesce(F.col("_inner_start"), F.lit(False)) | (first_in_chunk & F.col("_first_starts"))
    running = F.max(F.when(starts, F.col("_us"))).over(
        in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ev = ev.withColumn("session_start", F.timestamp_micros(F.coalesce(running, F.col("_carried"))))
    return ev.drop("_us", "_chunk", "_inner_start", "_first_starts", "_carried")
