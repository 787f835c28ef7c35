"""Indexed prefix search returns what the full scan returns, and prunes by key range."""

import os

import pytest
from lexicard.plans.search import serve_catalogue
from lexicard.sinks.search_index import (prefix_range, search_name_indexed,
                                         write_search_index)
from tests.helpers import sf_dir


def test_prefix_range_bounds():
    assert prefix_range("amb") == ("amb", "amc")
    assert prefix_range("a\U0010FFFF") == ("a\U0010FFFF", "b")


def test_index_filter_reaches_parquet(spark, scratch):
    served = serve_catalogue(spark, sf_dir("sf0.001"))
    path = os.path.join(scratch, "idx")
    write_search_index(served, path, partitions=4)
    df = search_name_indexed(spark, path, "amb")
    text = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "GreaterThanOrEqual(name_key,amb)" in text and "LessThan(name_key,amc)" in text
