"""Search routing and prefix rules on four served rows built by the test."""

import pytest
from pyspark.sql import functions as F
from lexicard.plans.search import distinct_catalogue, match_counts, search_events

# Served rows made up for the test.
SERVED = [
    ("Amber Drake", "130", "img/de/a1"),
    ("amber gate", "1305", "img/de/a2"),
    ('Dusk, the "Quiet"', "", "img/de/a5"),
    ("1996 Relic", "260", "img/de/a7"),
]

# term, route, prefix, matching ids
CASES = [
    ("", "none", None, []),
    ("AMB", "name", "amb", ["130", "1305"]),
    ("amber ", "name", "amber ", ["130", "1305"]),
    (" amber", "name", " amber", []),
    ("Bern", "name", "bern", []),
    ("%", "name", "%", []),
    ("1996 r", "name", "1996 r", ["260"]),
    ("1d", "name", "1d", []),
    ("inf", "name", "inf", []),
    ("NaN", "name", "nan", []),
    ("13", "id", "13", ["130", "1305"]),
    ("1305", "id", "1305", ["1305"]),
    ("0013", "id", "13", ["130", "1305"]),
    (" 13 ", "id", "13", ["130", "1305"]),
    ("+13", "id", "13", ["130", "1305"]),
    ("13.9", "id", "13", ["130", "1305"]),
    ("1e3", "id", "1", ["130", "1305"]),
    ("0x1A", "id", "26", ["260"]),
    ("0b11", "id", "0", []),
    ("-13", "id", "-13", []),
    ("-0", "id", "0", []),
    ("1996", "id", "1996", []),
    (" ", "id", "NaN", []),
    (".5", "id", "NaN", []),
    ("Infinity", "id", "NaN", []),
    ("１３", "name", "１３", []),
]


@pytest.fixture(scope="module")
def served(spark):
    return spark.createDataFrame(SERVED, "name string, multiverseid string, imageUrl string")


def test_matches_per_term(spark, served):
    rows = [(i, c[0]) for i, c in enumerate(CASES)]
    events = search_events(spark.createDataFrame(rows, "term_id long, term string"))
    got = {r["term_id"]: r["matches"] for r in match_counts(events, served).collect()}
    for i, (term, _, _, ids) in enumerate(CASES):
        assert got[i] == len(ids), term


def test_name_search_laws(spark, served):
    def names(term):
        return sorted(r["name"] for r in served.where(
            F.startswith(F.lower("name"), F.lower(F.lit(term)))).collect())
    assert names("AMB") == names("amb")
    assert set(names("amber d")) <= set(names("amber"))


def test_distinct_keeps_case_and_spaces(spark):
    rows = [("Amber Drake", "1", "u"), ("amber drake", "1", "u"), ("Amber Drake", "1", "u"),
            ("", "", "u"), (" ", "", "u")]
    df = spark.createDataFrame(rows, "name string, multiverseid string, imageUrl string")
    assert distinct_catalogue(df).count() == 4


def test_casefold_merges_case_and_accents(spark):
    rows = [("Émberhold Gate", "1", "u"), ("emberhold gate", "1", "u"),
            ("EMBERHOLD GATE", "1", "u"), ("Other", "1", "u")]
    df = spark.createDataFrame(rows, "name string, multiverseid string, imageUrl string")
    out = distinct_catalogue(df, "UNICODE_CI_AI").collect()
    assert len(out) == 2
    assert {tuple(r) for r in out} <= set(rows)
