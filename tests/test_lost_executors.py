"""Tests that jobs produce correct results when all executor-local data is lost before every write."""

from __future__ import annotations

import pytest

from ratinglake.jobs import JOBS
from tests.comparing import assert_same_rows, collect_sorted_rows


def test_iterative_job_recovers_from_executor_loss(spark, awkward_dir, request):
    baseline_rows = collect_sorted_rows(
        JOBS["bias_adjusted_ratings"](spark, awkward_dir)
    )
    request.getfixturevalue("losing_executors")
    assert_same_rows(JOBS["bias_adjusted_ratings"](spark, awkward_dir), baseline_rows)
