"""Tests that each job's output matches its plain SQL reference query."""

import pytest

from careloop.jobs import JOBS
from careloop.plain_sql import load_plain_sql
from tests.tables import assert_matches_plain_sql

JOBS_WITH_SQL = [job for job in JOBS if load_plain_sql(job)]
# Streaming jobs are tested on the edge-case dataset in test_streaming.py, where it arrives in several micro-batches.
BATCH_JOBS_WITH_SQL = [
    job for job in JOBS_WITH_SQL if not job.__name__.startswith("stream_")
]


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_sql_on_sample_data(spark, data_dir, side_by_side, job):
    source = str(data_dir / "sf0.01")
    side_by_side(lambda job: assert_matches_plain_sql(job(spark, source), job, source))


@pytest.mark.usefixtures("small_slices")
@pytest.mark.parametrize("job", BATCH_JOBS_WITH_SQL)
def test_job_matches_sql_on_edge_cases_with_hot_keys(
    spark, odd_source, side_by_side, job
):
    def check_result_and_plan(job):
        result_df = job(spark, odd_source)
        assert_matches_plain_sql(result_df, job, odd_source)
        plan = result_df._jdf.queryExecution().executedPlan().toString()
        assert not [
            operator
            for operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
            if operator in plan
        ]

    side_by_side(check_result_and_plan)
