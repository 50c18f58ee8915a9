"""Tests that sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from careloop.plain_sql import add_shared_definitions
from careloop.plans.reports.estimates import (
    approx_delay_quantiles,
    approx_heavy_keys,
    approx_patients_called,
)
from tests.tables import run_sql


@pytest.fixture(params=["odd", "sf0.1"])
def tracker(request, odd_source, data_dir):
    return odd_source if request.param == "odd" else str(data_dir / request.param)


def run_exact_query(tracker, query):
    return run_sql(tracker, add_shared_definitions(query)).fetchall()


def test_approx_patients_called_within_error_bounds(spark, tracker):
    periods = run_exact_query(
        tracker,
        """
        WITH scoped AS (
            SELECT unnest(['unit', 'all']) AS scope, unnest([org_unit_id, NULL]) AS unit, patient_id,
                   date_trunc('month', executiondate)::DATE AS month
            FROM call WHERE is_live AND executiondate IS NOT NULL AND patient_id IS NOT NULL
        )
        SELECT p.*, count(*), count(DISTINCT patient_id)
        FROM (SELECT DISTINCT scope, unit, month FROM scoped) p JOIN scoped c
          ON c.scope = p.scope AND c.unit IS NOT DISTINCT FROM p.unit
         AND c.month BETWEEN p.month - INTERVAL 2 MONTH AND p.month
        GROUP BY ALL""",
    )
    estimates = {
        row[:4]: row.approx_patients
        for row in approx_patients_called(spark, tracker).collect()
    }
    assert set(estimates) == {period[:4] for period in periods}
    assert all(
        abs(estimates[period[:4]] - period[4]) <= max(2, 0.05 * period[4])
        for period in periods
    )


def test_approx_delay_quantiles_within_error_bounds(spark, tracker):
    groups = run_exact_query(
        tracker,
        """
        SELECT if(is_call, 'call_entry_delay', 'visit_delay'), org_unit_id, list(hours ORDER BY hours)
        FROM (SELECT *, if(is_call, epoch_us(created) - epoch_us(executiondate),
                                    epoch_us(executiondate) - epoch_us(duedate)) / 3600e6 AS hours FROM event)
        WHERE is_live AND (is_call OR is_visit AND is_attended) AND hours IS NOT NULL GROUP BY ALL""",
    )
    estimates = {
        row[:2]: row for row in approx_delay_quantiles(spark, tracker).collect()
    }
    assert len(estimates) == len(groups)
    for measure, org_unit_id, hours in groups:
        row, rank_tolerance = estimates[measure, org_unit_id], 0.005 * len(hours) + 1
        assert row.n == len(hours)
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert value in hours
            assert (
                bisect_left(hours, value) + 1 - rank_tolerance
                <= quantile * row.n
                <= bisect_right(hours, value) + rank_tolerance
            )


def test_approx_heavy_keys_within_error_bounds(spark, tracker):
    exact_counts = run_exact_query(
        tracker,
        """
        SELECT 'enrollment', programinstanceid, count(*) FROM event_changes GROUP BY ALL
        UNION ALL
        SELECT 'org_unit', organisationunitid, count(organisationunitid) FROM event_changes GROUP BY ALL""",
    )
    total = sum(
        row_count
        for dimension, _, row_count in exact_counts
        if dimension == "enrollment"
    )
    estimates = {row[:2]: row for row in approx_heavy_keys(spark, tracker).collect()}
    assert {count[:2] for count in exact_counts if count[2] >= 0.01 * total} <= set(
        estimates
    )
    assert {count[:2] for count in exact_counts if count[2] >= 0.005 * total} >= set(
        estimates
    )
    for dimension, key, row_count in exact_counts:
        if row := estimates.get((dimension, key)):
            assert (row.approx_rows, row.n_total) == (
                pytest.approx(row_count, abs=0.001 * total),
                total,
            )
