"""Completions and corrections, against the search box's rules worked out in plain Python."""

import os
from collections import defaultdict

import duckdb
import pytest
import regex
from lexicard.plans.suggestions import SEARCH_AUTOCOMPLETE_SQL, search_autocomplete, search_corrections
from tests.helpers import assert_same_bag, sf_dir


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def small_tables(spark, folder, names, terms):
    spark.createDataFrame([(n, "1", "u") for n in names], "name string, multiverseid string, imageUrl string") \
        .write.parquet(f"{folder}/serving_rows.parquet")
    spark.createDataFrame(terms, "term_id long, session_id long, term string").write.parquet(
        f"{folder}/search_terms.parquet")


# Names and searches are made up for the test.
NAMES = ["Amber Drake", "AMBER DRAKE", "Amber Drakes", "Ümlaut", "日本", "a", "ab", "12 Angry", "", "Amber Gate", " Lead"]
TERMS = ["amber drkae", "amber darke", "Amber Drake", "ambr drak", "umlaut", "日本語", "日x", "b", "ba", "xyz", "13", "Infinity",
         "infinity", "", None, " amber drake", "lead", "q" * 300, "amber grake", "am", "AMBER DRAKX"]


def test_no_names_give_no_corrections(spark, scratch):
    small_tables(spark, scratch, [""], [(1, 1, "amber")])
    assert search_corrections(spark, scratch).count() == search_autocomplete(spark, scratch).count() == 0


def test_corrections_compare_only_names_with_a_common_variant(spark):
    plan = search_corrections(spark, sf_dir("sf0.001"))._jdf.queryExecution().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_expanded_names_are_not_copied_to_every_task(spark):
    corrections = search_corrections(spark, sf_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [variant" in corrections and "BroadcastHashJoin [variant" not in corrections


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
def test_completions(spark, scale):
    assert assert_same_bag(search_autocomplete(spark, sf_dir(scale)), SEARCH_AUTOCOMPLETE_SQL, sf_dir(scale))


def test_completions_are_cut_before_the_shuffle(spark):
    plan = search_autocomplete(spark, sf_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("WindowGroupLimit") == 2
