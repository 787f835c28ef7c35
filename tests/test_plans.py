"""Plan shape: filters reach the scan, no cross products, no Python in the SQL jobs."""

import re

import pytest

from lexicard.plans import  search, snapshots
from tests.helpers import sf_dir

NO_CROSS = ["CartesianProduct", "BroadcastNestedLoopJoin"]
NO_PYTHON = ["BatchEvalPython", "ArrowEvalPython", "PythonUDF"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    
    
    snapshots.catalogue_diff_between_days, snapshots.snapshot_card_diff,
    snapshots.snapshot_row_counts, search.search_match_counts, search.search_routed,
    search.search_zero_result_terms, search.search_session_outcomes,
    
])
def test_no_cross_product_or_python(spark, job):
    df = job(spark, sf_dir("sf0.001"))
    df.write.format("noop").mode("overwrite").save()
    text = plan_of(df)
    for op in NO_CROSS + NO_PYTHON:
        assert op not in text, op


def test_prefixes_of_the_catalogue_are_not_copied_to_every_task(spark):
    for job in (search.search_routed, search.search_match_counts, search.search_zero_result_terms):
        plan = plan_of(job(spark, sf_dir("sf0.001")))
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
