"""The daily flow on three invented API pages: split, join, CSV, JSON and JDBC."""

import datetime as dt
import glob
import json
import os

import pytest

from lexicard.operators.catalogue import blank_nulls, localize
from lexicard.operators.pages import (PageFetchError, card_elements, card_rows, chosen_fetches,
                                      require_valid_pages, summarize_fetches, translation_rows)
from lexicard.plans.search import distinct_catalogue

# Page bodies made up for the test.
PAGE_1 = json.dumps({"cards": [
    {"id": "a1", "name": "Amber Drake", "multiverseid": "130", "imageUrl": "img/en/a1", "cmc": 3,
     "colors": ["Red"], "power": "*", "undeclared": 1,
     "legalities": [{"format": "Open", "legality": "Legal"}],
     "foreignNames": [
         {"name": "Bernsteindrache", "language": "German", "imageUrl": "img/de/a1",
          "multiverseid": 9001},
         {"name": "Dragon d'ambre", "language": "French", "imageUrl": "img/fr/a1",
          "multiverseid": 9002}]},
    {"id": "a2", "name": "amber gate", "multiverseid": "1305", "foreignNames": [
        {"language": "German", "imageUrl": "img/de/a2"},
        {"language": "German", "imageUrl": "img/de/a2"}]},
    {"id": "a3", "name": "Bare Field", "multiverseid": "26"},
    {"id": "a4", "name": "Cold Well", "multiverseid": "27", "foreignNames": []}]})
PAGE_2 = json.dumps({"cards": [
    {"id": "a5", "name": "Dusk, the \"Quiet\"", "foreignNames": [
        {"language": "German", "imageUrl": "img/de/a5"}]},
    {"id": "a6", "name": "Empty Frame", "multiverseid": "28", "foreignNames": [
        {"language": "German", "imageUrl": ""},
        {"language": "German"},
        {"language": "german", "imageUrl": "img/de/a6"}]},
    {"id": "a7", "name": "1996 Relic", "multiverseid": 260, "foreignNames": [
        {"language": "German", "imageUrl": "img/de/a7"}]}]})
PAGE_3 = json.dumps({"cards": []})

RUN = dt.date(2025, 6, 9)
SERVED = {("Amber Drake", "130", "img/de/a1"), ("amber gate", "1305", "img/de/a2"),
          ('Dusk, the "Quiet"', "", "img/de/a5"), ("1996 Relic", "260", "img/de/a7")}


def fetch_log(spark, rows):
    return spark.createDataFrame(
        rows, "fetch_id long, run_date date, page int, page_size int, fetched_at timestamp, "
              "http_status int, body string")


def at(h):
    return dt.datetime(2025, 6, 9, h, 0, 0)


@pytest.fixture()
def fetches(spark):
    return fetch_log(spark, [
        (1, RUN, 1, 150, at(10), 200, PAGE_1),
        (2, RUN, 2, 150, at(10), 500, '{"error": "upstream"}'),
        (3, RUN, 2, 150, at(11), 200, PAGE_2),
        (4, RUN, 3, 150, at(10), 200, PAGE_3),
        (5, RUN, 1, 150, at(12), 200, PAGE_1[:40]),  # cut short: never chosen
    ])


def split(fetches):
    el = card_elements(chosen_fetches(summarize_fetches(fetches)))
    return card_rows(el), translation_rows(el)


def test_split_counts_and_text(spark, fetches):
    cards, trans = split(fetches)
    assert cards.count() == 7
    assert trans.count() == 9
    a1 = cards.where("id = 'a1'").first()
    assert a1["cmc"] == 3.0 and a1["power"] == "*" and a1["colors"] == ["Red"]
    assert (a1["partition_year"], a1["partition_month"], a1["partition_day"]) == (2025, 6, 9)
    assert cards.where("id = 'a7'").first()["multiverseid"] == "260"
    ger = trans.where("name = 'Bernsteindrache'").first()
    assert ger["multiverseid"] == "9001" and ger["cardid"] == "a1"


def test_catalogue_with_and_without_image(spark, fetches):
    cards, trans = split(fetches)
    cat = localize(cards, trans)
    assert cat.count() == 5
    assert localize(cards, trans, require_image=False).count() == 7
    served = distinct_catalogue(blank_nulls(cat, ["name", "multiverseid", "imageUrl"]))
    assert {tuple(r) for r in served.collect()} == SERVED


def test_page_without_valid_fetch_fails_and_names_it(spark):
    log = fetch_log(spark, [(1, RUN, 1, 150, at(10), 200, PAGE_1),
                            (2, RUN, 2, 150, at(10), 200, '{"cards": [{"id": "x"'),
                            (3, RUN, 2, 150, at(11), 502, '{"error": "x"}')])
    with pytest.raises(PageFetchError, match="page 2"):
        require_valid_pages(summarize_fetches(log))


def test_all_pages_without_valid_fetch_are_listed(spark):
    log = fetch_log(spark, [(i, RUN, i, 150, at(10), 500, "{}") for i in range(30)])
    with pytest.raises(PageFetchError, match="30 in all") as error:
        require_valid_pages(summarize_fetches(log))
    path = str(error.value).rsplit("listed in ", 1)[1].rstrip(")")
    assert spark.read.parquet(path).count() == 30


@pytest.mark.parametrize("body, valid", [
    ('{"cards": []}', True), (' {"cards": [{"id": "a"}]}\n', True), ('{"cards": [1]}', True),
    ('{"cards": []} trailing', False), ("{'cards': []}", False), ('{"cards": []}, {"cards": []}', False),
    ('{"cards": []}]', False), ('{"cards": []}] and more', False), ('{"cards": [], "x": NaN}', False),
    ('{"cards": [], "last": [2]}', True), ('[{"cards": []}]', False), ("", False), (None, False)])
def test_only_json_objects_are_pages(spark, body, valid):
    log = fetch_log(spark, [(1, RUN, 1, 150, at(10), 200, body)])
    assert (summarize_fetches(log).first()["chosen"] is not None) == valid
