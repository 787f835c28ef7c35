"""Streaming jobs: several micro-batches, any arrival order, stop and restart."""

import os
from collections import Counter

from pyspark.sql import functions as F
from lexicard.operators.pages import card_elements, chosen_fetches, summarize_fetches
from lexicard.plans import search as search_jobs
from lexicard.streaming import search as ss
from tests.helpers import duck_rows, sf_dir, spark_rows


def bag(rows):
    return Counter(rows)


def write_chunks(df, folder, key, chunks, reverse=False):
    """Split rows into ``chunks`` files ordered by ``key`` (one file per micro-batch)."""
    pdf = df.toPandas().sort_values(key, ascending=not reverse).reset_index(drop=True)
    size = max(1, -(-len(pdf) // chunks))
    paths = []
    for i in range(0, len(pdf), size):
        p = os.path.join(folder, f"part-{i // size:04d}.parquet")
        pdf.iloc[i:i + size].to_parquet(p, index=False, coerce_timestamps="us",
                                        allow_truncated_timestamps=True)
        paths.append(p)
    return paths


def stream_of(spark, folder, schema):
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(folder))


def batch_cards(spark, fetches):
    el = card_elements(chosen_fetches(summarize_fetches(fetches)))
    return el.select("run_date", "page", F.col("position").cast("int"),
                     F.col("card.id").alias("id"), F.col("card.name").alias("name"),
                     F.col("card.multiverseid").alias("multiverseid"))


def _terms_with_copies(spark, data):
    terms = spark.read.parquet(f"{data}/search_terms.parquet")
    # Re-deliver a slice of events once more so copies land in other batches.
    return terms.unionByName(terms.where(F.col("term_id") % 7 == 0))


def test_match_stream_equals_batch_counts(spark, scratch):
    data = sf_dir("sf0.01")
    terms = _terms_with_copies(spark, data)
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    files = write_chunks(terms, src, "received_at", 5)
    root = os.path.join(scratch, "state")
    served = search_jobs.serve_catalogue(spark, data)
    for f in files[3:]:
        os.rename(f, f + ".hold")
    ss.match_event_stream(spark, stream_of(spark, src, terms.schema), served, root)
    for f in files[3:]:
        os.rename(f + ".hold", f)
    ss.match_event_stream(spark, stream_of(spark, src, terms.schema), served, root)
    got = bag(spark_rows(ss.streamed_matches(spark, root)))
    want = bag(spark_rows(search_jobs.search_match_counts(spark, data)))
    assert got == want


HOURLY_SQL = """
WITH ev AS (SELECT term_id, any_value(session_id) AS session_id, any_value(typed_at) AS typed_at,
                   any_value(term) AS term FROM search_terms GROUP BY term_id)
SELECT date_trunc('hour', typed_at) AS window_start, count(*) AS events,
       count(DISTINCT session_id) AS sessions,
       count(*) FILTER (WHERE term IS NULL OR term = '') AS empty_terms
FROM ev GROUP BY 1
"""


def test_hour_stream_counts_late_events_where_typed(spark, scratch):
    data = sf_dir("odd")
    terms = _terms_with_copies(spark, data)
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    write_chunks(terms, src, "received_at", 6)
    root = os.path.join(scratch, "state")
    ss.count_hour_stream(spark, stream_of(spark, src, terms.schema), root)
    got = bag(spark_rows(ss.streamed_hours(spark, root)))
    assert got == bag(duck_rows(HOURLY_SQL, data))


def test_session_stream_equals_batch_sessions(spark, scratch):
    data = sf_dir("sf0.01")
    terms = _terms_with_copies(spark, data)
    want = bag(spark_rows(search_jobs.search_sessions(terms)))
    # Arrival by receipt time (late events land in later batches), then a
    # second pass in reverse typing order.
    for key, reverse in (("received_at", False), ("typed_at", True)):
        src = os.path.join(scratch, f"in-{key}")
        os.makedirs(src)
        write_chunks(terms, src, key, 5, reverse)
        root = os.path.join(scratch, f"state-{key}")
        ss.session_stream(spark, stream_of(spark, src, terms.schema), root)
        got = bag(spark_rows(ss.streamed_sessions(spark, root)))
        assert got == want, key


def test_streams_read_every_part_file(spark, scratch):
    from lexicard.sources.tables import read_table, table_stream

    for name in ("api_pages", "search_terms"):
        whole = read_table(spark, sf_dir("sf0.001"), name)
        whole.repartition(3).write.parquet(f"{scratch}/{name}.parquet")
        for folder in (scratch, sf_dir("sf0.001")):
            query = (table_stream(spark, folder, name).writeStream.format("memory").queryName(f"all_{name}")
                     .trigger(availableNow=True).start())
            query.awaitTermination()
            assert spark.table(f"all_{name}").count() == whole.count() > 0
