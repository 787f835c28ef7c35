"""The command-line runner stores a job's result."""

import os

import pytest

from lexicard.__main__ import find_job


def test_unknown_job_is_refused():
    with pytest.raises(SystemExit):
        find_job("no_such_job")
    with pytest.raises(SystemExit):
        find_job("resolve_date")
