"""Tests for model dataset construction, accuracy on held-out data, and determinism."""

from datetime import datetime, timedelta
from random import Random

import numpy as np
import pytest

from careloop import Store
from careloop.models.call_effect import estimate_call_effect
from careloop.models.predictions import predict_missed_visit, predict_return_after_call
from careloop.models.segments import attendance_segments
from careloop.models.workload import forecast_call_workload
from careloop.plain_sql import add_shared_definitions
from tests.odd_tracker import generate_edge_case_tables
from tests.tables import (
    SEX,
    at,
    attribute,
    to_multiset,
    booking,
    call,
    change,
    enrollment,
    collect_as_dict,
    run_sql,
    visit,
)

EXAMPLE_QUERIES = {
    predict_missed_visit: """
        WITH final AS (SELECT * FROM change WHERE is_visit QUALIFY seq = max(seq) OVER (PARTITION BY event_id))
        SELECT seq, event_id, duedate::DATE,
               NOT EXISTS (SELECT 1 FROM final v WHERE v.enrollment_id = b.enrollment_id AND v.is_live AND v.is_attended
                           AND abs(v.executiondate::DATE - b.duedate::DATE) <= 3)
        FROM change b
        WHERE is_visit AND op = 'I' AND status = 'SCHEDULE' AND duedate >= '2024-09-01' AND duedate < '2025-01-01'""",
    predict_return_after_call: """
        SELECT event_id, executiondate,
               EXISTS (SELECT 1 FROM visit v WHERE v.enrollment_id = c.enrollment_id AND v.is_live AND v.is_attended
                       AND v.executiondate > c.executiondate AND v.executiondate <= c.executiondate + INTERVAL 360 HOUR)
        FROM call c WHERE is_live AND executiondate >= '2024-08-01' AND executiondate < '2024-11-25'""",
    attendance_segments: """
        SELECT patient_id, count(*) FILTER (is_visit AND day - duedate::DATE > 3) / count(*) FILTER (is_visit),
               avg(is_call::INTEGER),
               (max(day) FILTER (is_visit) - min(day) FILTER (is_visit)) / (count(*) FILTER (is_visit) - 1),
               DATE '2024-12-10' - max(day) FILTER (is_visit)
        FROM (SELECT *, executiondate::DATE AS day FROM event)
        WHERE is_live AND day < '2024-12-10' AND patient_id IS NOT NULL AND (is_call OR is_visit AND is_attended)
        GROUP BY patient_id HAVING count(*) FILTER (is_visit) >= 2""",
    forecast_call_workload: """
        SELECT unit, week, (SELECT count(*) FROM call WHERE is_live AND org_unit_id = unit
                            AND date_trunc('week', executiondate) = week)
        FROM (SELECT DISTINCT org_unit_id AS unit, DATE '2024-09-30' + 7 * unnest(range(8))::INTEGER AS week
              FROM call WHERE is_live AND org_unit_id IS NOT NULL AND executiondate < '2024-09-30')""",
}


def run_and_verify_job(spark, job, tracker, output=None):
    """Run the job, check all columns but the last (the model output) against SQL, and return the rows."""
    rows = job(spark, tracker, output).collect()
    assert to_multiset(row[:-1] for row in rows) == to_multiset(
        run_sql(tracker, add_shared_definitions(EXAMPLE_QUERIES[job])).fetchall()
    )
    return rows


@pytest.fixture
def large(data_dir):
    return str(data_dir / "sf0.1")


@pytest.mark.parametrize("job", EXAMPLE_QUERIES)
def test_edge_case_results_are_unchanged_by_hot_key_splitting(
    spark, odd_source, job, request
):
    baseline_rows = run_and_verify_job(spark, job, odd_source)
    request.getfixturevalue("small_slices")
    assert sorted(job(spark, odd_source).collect()) == sorted(baseline_rows)
    assert baseline_rows and all(
        np.isfinite(row[-1]) and row[-1] >= 0 for row in baseline_rows
    )


@pytest.mark.parametrize("job", [*EXAMPLE_QUERIES, estimate_call_effect])
def test_tracker_without_events_returns_no_rows(spark, source, job):
    assert job(spark, source()).collect() == []


@pytest.mark.parametrize("job", [predict_missed_visit, predict_return_after_call])
def test_predictions_meet_auc_and_calibration_thresholds_on_held_out_data(
    spark, large, output, job
):
    rows = run_and_verify_job(spark, job, large, output)
    labels = np.array([row[-2] for row in rows])
    scores = np.array([row[-1] for row in rows])
    auc = (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2
    assert auc >= 0.65
    assert scores.mean() == pytest.approx(labels.mean(), abs=0.05)
    assert Store(spark, output).facts["held_out"]["auc"] == pytest.approx(
        auc, abs=0.001
    )


def test_saved_model_scores_bookings_without_future_data_leakage(
    spark, odd_source, source, output
):
    risks = collect_as_dict(
        predict_missed_visit(spark, odd_source, output), "seq", "risk"
    )
    cutoff_seq = sorted(risks)[len(risks) // 2]
    truncated_source = source(
        event_changes=[
            row
            for row in generate_edge_case_tables()["event_changes"]
            if row["seq"] <= cutoff_seq
        ]
    )
    rescored_risks = collect_as_dict(
        predict_missed_visit(spark, truncated_source, model=output), "seq", "risk"
    )
    assert rescored_risks == {
        seq: risk for seq, risk in risks.items() if seq <= cutoff_seq
    }


def test_saved_model_scores_calls_without_future_data_leakage(
    spark, odd_source, source, output
):
    scored_df = predict_return_after_call(spark, odd_source, output).where(
        "call_at <= '2024-09-30'"
    )
    past_events = [
        row
        for row in generate_edge_case_tables()["tracker_events"]
        if (row["executiondate"] or datetime.max) <= at("09-30")
    ]
    rescored_df = predict_return_after_call(
        spark, source(tracker_events=past_events), model=output
    )
    assert (
        collect_as_dict(rescored_df, "call_id", "chance")
        == collect_as_dict(scored_df, "call_id", "chance")
        != {}
    )


def test_segments_are_compact_and_assign_patients_to_nearest_centroid(
    spark, large, output
):
    results = np.array(run_and_verify_job(spark, attendance_segments, large, output))
    features = (results[:, 1:5] - results[:, 1:5].mean(0)) / results[:, 1:5].std(0)
    segments = results[:, 5].astype(int)
    centroids = np.array([features[segments == n].mean(0) for n in range(4)])
    assert ((features - centroids[segments]) ** 2).sum() <= 0.6 * (features**2).sum()
    assert (
        ((features[:, None] - centroids) ** 2).sum(2).argmin(1) == segments
    ).mean() >= 0.95
    assert [
        segment["size"] for segment in Store(spark, output).facts["segments"]
    ] == np.bincount(segments).tolist()


def test_forecast_is_no_worse_than_recent_mean_baseline(spark, large, output):
    actual, forecast = np.array(
        [
            row[2:]
            for row in run_and_verify_job(spark, forecast_call_workload, large, output)
        ]
    ).T
    metrics = Store(spark, output).facts
    assert metrics["rmse"] == pytest.approx(np.sqrt(((forecast - actual) ** 2).mean()))
    assert metrics["rmse"] <= metrics["baseline_rmse"]
    assert forecast.sum() == pytest.approx(actual.sum(), rel=0.3)


def test_forecast_has_no_future_data_leakage(spark, odd_source, source):
    past_events = [
        row
        for row in generate_edge_case_tables()["tracker_events"]
        if (row["executiondate"] or datetime.max) < at("04-15")
    ]
    full_data_forecast, past_data_forecast = (
        forecast_call_workload(spark, tracker, first_week=at("04-15"))
        .drop("actual_calls")
        .collect()
        for tracker in (odd_source, source(tracker_events=past_events))
    )
    assert sorted(full_data_forecast) == sorted(past_data_forecast)
    assert any(row.forecast for row in full_data_forecast)


@pytest.mark.parametrize("boost", [1, 2])
def test_known_call_effect_is_recovered_despite_confounding(spark, source, boost):
    # Sex is a confounder in this synthetic data: men return more slowly and are more likely to be called,
    # so an unadjusted comparison makes calls look harmful.
    daily_return_prob = {"FEMALE": 0.06, "MALE": 0.02}
    daily_call_prob = {"FEMALE": 0.01, "MALE": 0.08}
    rng = Random(boost)
    patients = range(6000)
    changes = []
    true_effects = []
    sexes = [rng.choice(["FEMALE", "MALE"]) for _ in patients]
    for patient, sex in enumerate(sexes):
        return_prob, called, events = (
            daily_return_prob[sex],
            False,
            [booking(3 * patient, "03-01")],
        )
        for day in range(1, 90):
            event_date = (at("03-01") + timedelta(days=day)).isoformat()
            if rng.random() < return_prob * (boost if called else 1):
                events.append(visit(3 * patient + 2, event_date))
                break
            if not called and rng.random() < daily_call_prob[sex]:
                called = True
                events.append(call(3 * patient + 1, event_date))
                true_effects.append(
                    (1 - return_prob) ** 15 - (1 - boost * return_prob) ** 15
                )
        changes += [
            change(row["event_id"], row | {"enrollment_id": patient}) for row in events
        ]
    tracker = source(
        event_changes=changes,
        enrollments=[enrollment(n, n) for n in patients],
        attribute_values=[attribute(n, SEX, sex) for n, sex in enumerate(sexes)],
    )
    overall = estimate_call_effect(spark, tracker).where("dimension = 'all'").first()
    assert 0 < overall.std_error < 0.02
    assert overall.effect == pytest.approx(np.mean(true_effects), abs=0.04)


def test_call_effect_counts_first_call_regardless_of_delay(spark, source):
    events = []
    for n, call_date in enumerate(["03-02", "04-15", "04-30", "11-01", None], 1):
        events += [
            booking(10 * n, "03-01", enrollment=n),
            call(10 * n + 1, call_date, enrollment=n),
            visit(10 * n + 2, "11-05", enrollment=n),
        ]
    result_df = estimate_call_effect(
        spark, source(event_changes=[change(row["seq"], row) for row in events])
    )
    assert result_df.where("dimension = 'all'").first().n_called == 4
