"""The paged API source, fetching pages from local files."""

import http.client
import json
import os

from pyspark.sql import functions as F

from lexicard.operators.pages import card_elements, chosen_fetches, summarize_fetches
from lexicard.sources.paged_api import fetch_once, read_pages


def test_pages_fetched_in_parallel_and_missing_page_logged(spark, scratch):
    # Page files made up for the test; page 3 is missing.
    for page, ids in ((1, ["a", "b"]), (2, ["c"]), (4, [])):
        with open(os.path.join(scratch, f"page-{page}.json"), "w") as f:
            json.dump({"cards": [{"id": i, "name": i.upper()} for i in ids]}, f)
    url = "file://" + scratch + "/page-{page}.json"
    log = read_pages(spark, url, 1, 4, run_date="2025-06-09", pages_per_partition=2,
                     retries=1, backoff=0)
    rows = log.collect()
    # Stored once: a page changed after the fetch does not change the log.
    with open(os.path.join(scratch, "page-2.json"), "w") as f:
        json.dump({"cards": [{"id": "changed"}]}, f)
    assert sorted(map(tuple, log.collect())) == sorted(map(tuple, rows))
    assert read_pages(spark, url, 1, 4, run_date="2025-06-09", pages_per_partition=2,
                      retries=0, store=False).rdd.getNumPartitions() == 2
    assert sorted((r["page"], r["http_status"]) for r in rows) == [
        (1, 200), (2, 200), (3, 0), (3, 0), (4, 200)]
    summary = summarize_fetches(log)
    assert sorted(r["page"] for r in summary.where(F.col("chosen").isNull()).collect()) == [3]
    ids = sorted(r["card"]["id"] for r in card_elements(chosen_fetches(summary)).collect())
    assert ids == ["a", "b", "c"]
    again = read_pages(spark, url, 1, 4, run_date="2025-06-09", retries=1, backoff=0)
    assert sorted(r["fetch_id"] for r in again.collect()) == sorted(r["fetch_id"] for r in rows)
    assert "changed" in [r["body"] for r in again.collect() if r["page"] == 2][0]


def test_download_cut_short_is_logged_with_what_arrived(monkeypatch):
    class CutShort:
        status = 200
        __enter__ = lambda self: self
        __exit__ = lambda self, *error: None

        def read(self):
            raise http.client.IncompleteRead(b'{"cards": [', 100)

    monkeypatch.setattr("urllib.request.urlopen", lambda url, timeout: CutShort())
    assert fetch_once("http://api.example/1", 1) == (0, '{"cards": [')
