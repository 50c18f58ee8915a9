"""Tests that enrichment streams limit the data they scan and still handle edge-case rows correctly."""

import pytest
from pyspark.sql.functions import udf

from careloop.operators import attribution
from careloop.operators.slicing import SlicePlan
from careloop.streaming import change_log, enrichment
from careloop.streaming.enrichment import stream_after_backfill, stream_visit_enrichment
from careloop.streaming.lookback_rules import stream_lookback_rules
from careloop.streaming.runner import FeedConsumer
from tests.tables import (
    LAB,
    STATUS,
    attribute,
    booking,
    call,
    change,
    event,
    collect_as_dict,
    visit,
)


def count_input_rows(df):
    """Count the rows in a DataFrame's input files, before any filters are applied."""
    return df.sparkSession.read.parquet(*df.inputFiles()).count()


def record_calls(monkeypatch, target, name, summarize_args):
    """Spy on a function and return a list that collects the result of ``summarize_args`` for each call."""
    original, recorded = getattr(target, name), []

    def spy(*args, **kwargs):
        recorded.append(summarize_args(*args, **kwargs))
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, spy)
    return recorded


def test_call_attribution_scans_only_relevant_versions(spark, source, monkeypatch):
    rebookings = [change(n, booking(3, f"03-{n:02d}"), op="U") for n in range(3, 13)]
    feed = [
        change(1, visit(1, "02-01")),
        change(2, call(2, "02-20")),
        *rebookings,
        change(13, visit(3, "03-15"), op="U"),
    ]
    scanned_row_counts = record_calls(
        monkeypatch,
        attribution,
        "standing_asof_join",
        lambda _, right_df, keys: count_input_rows(right_df),
    )
    result = stream_visit_enrichment(spark, source(event_changes=feed))
    assert collect_as_dict(result, "visit_id", "call_id") == {1: None, 3: 2}
    # The first join scans both visits and the call; the second scans the call and the one unresolved visit.
    assert scanned_row_counts == [3, 2]


def test_undated_versions_supersede_dated_versions_and_undated_visits_are_written(
    spark, source
):
    feed = [
        change(1, visit(1, "02-01")),
        change(2, call(2, "02-10")),
        change(3, call(3, "02-11")),
        change(4, visit(4, "02-15")),
        change(5, call(2, None), op="U"),
        change(6, booking(4, "04-01", status="OVERDUE"), op="U"),
        *[change(7, visit(5, "02-20"))] * 2,
        change(8, visit(6, None, status=None, payload=None, enrollment=None)),
        change(9, visit(7, "02-25")),
        change(10, call(7, None), op="U"),
    ]
    result = stream_visit_enrichment(spark, source(event_changes=feed))
    assert collect_as_dict(result, "visit_id", "seq", "status", "call_id") == {
        1: (1, "COMPLETED", None),
        4: (6, "SCHEDULE", None),
        5: (7, "COMPLETED", 3),
        6: (8, None, None),
    }


def test_enrichment_returns_no_rows_for_empty_feed(spark, source):
    assert stream_visit_enrichment(spark, source()).isEmpty()


@pytest.mark.usefixtures("small_slices")
def test_lookback_rules_do_not_repeat_expensive_reads(spark, source, monkeypatch):
    feed = [
        change(20, call(20, "12-11", "REMOVE_FROM_OVERDUE", "DIED"), "12-11"),
        change(21, visit(21, "12-15"), "12-15"),
    ]
    snapshot_events = [visit(n, f"11-{n:02d}") for n in range(1, 6)]
    source_path = source(
        tracker_events=snapshot_events,
        event_changes=feed,
        attribute_values=[attribute(1, STATUS, "ACTIVE")],
    )
    feed_row_count = spark.sparkContext.accumulator(0)
    original_run = FeedConsumer.run
    count_rows_udf = udf(
        lambda: feed_row_count.add(1) or True, "boolean"
    ).asNondeterministic()

    def run_with_row_count(consumer, df, process_batch):
        original_run(
            consumer,
            df,
            lambda batch_df: process_batch(batch_df.where(count_rows_udf())),
        )

    def plan_merges_table_parts(df, keys, position):
        return "_newer_" in df._jdf.queryExecution().optimizedPlan().toString()

    monkeypatch.setattr(FeedConsumer, "run", run_with_row_count)
    scanned_row_counts = record_calls(
        monkeypatch,
        enrichment,
        "credit_calls_as_known",
        lambda visits_df, _: count_input_rows(visits_df),
    )
    merge_flags = record_calls(
        monkeypatch, SlicePlan, "measure", plan_merges_table_parts
    )
    result = stream_lookback_rules(spark, source_path)
    assert collect_as_dict(result, "event_id", "call_id", "patient_status")[21] == (
        20,
        "DIED",
    )
    assert (feed_row_count.value, scanned_row_counts, any(merge_flags)) == (
        len(feed),
        [1],
        False,
    )


@pytest.mark.usefixtures("small_slices")
def test_hot_key_detection_scans_only_large_fully_read_timelines(
    spark, source, monkeypatch
):
    # Enrollments 1 and 2 both reach the version threshold, but the feed has no visit for enrollment 2.
    visit_counts = {1: 5, 2: 6, 3: 1}
    snapshot_events = [
        visit(10 * key + n, f"10-{n + 1:02d}", enrollment=key)
        for key in visit_counts
        for n in range(visit_counts[key])
    ]
    snapshot_events += [call(40 + key, "11-01", enrollment=key) for key in (1, 3)]
    feed = [
        change(50 + key, visit(50 + key, "12-15", enrollment=key), "12-15")
        for key in (1, 3)
    ]

    def collect_timeline_enrollment_ids(df, keys, position):
        if any("/timelines/" in file for file in df.inputFiles()):
            return {row.enrollment_id for row in df.collect()}

    monkeypatch.setattr(change_log, "_BUSY_VERSIONS", 5)
    scanned_enrollment_ids = record_calls(
        monkeypatch, SlicePlan, "measure", collect_timeline_enrollment_ids
    )
    call_ids = collect_as_dict(
        stream_lookback_rules(
            spark, source(tracker_events=snapshot_events, event_changes=feed)
        ),
        "event_id",
        "call_id",
    )
    assert (call_ids[51], call_ids[53]) == (41, 43)
    assert list(filter(None, scanned_enrollment_ids)) == [{1}]


def test_lookback_rules_preserve_edge_case_rows_in_batch_without_visits(spark, source):
    feed = [
        *[change(20, call(2, None, "REMOVE_FROM_OVERDUE", "MOVED"), "12-11")] * 2,
        change(21, event(3, LAB, "OVERDUE", enrollment=None, payload=None), "12-12"),
        change(22, event(4, None, None), "12-13"),
        change(23, visit(5, "12-14"), None),
    ]
    statuses = [attribute(1, STATUS, "ACTIVE")]
    source_path = source(
        tracker_events=[booking(1, "12-01")],
        event_changes=feed,
        attribute_values=statuses,
    )
    assert collect_as_dict(
        stream_lookback_rules(spark, source_path),
        "event_id",
        "status",
        "n_cells",
        "patient_status",
    ) == {
        1: ("SCHEDULE", 0, "TRANSFER"),
        2: ("COMPLETED", 2, "TRANSFER"),
        3: ("OVERDUE", 0, None),
        4: (None, 0, "TRANSFER"),
    }


def test_backfill_call_attribution_scans_only_eligible_events(
    spark, source, monkeypatch
):
    eligible_events = [visit(1, "02-01"), call(2, "02-10"), visit(3, "02-20")]
    ineligible_events = [
        booking(4, "03-01"),
        call(5, None),
        event(6, LAB, "COMPLETED", "02-15"),
    ]
    scanned_row_counts = record_calls(
        monkeypatch,
        enrichment,
        "credit_calls",
        lambda events_df, *_: count_input_rows(events_df),
    )
    result = stream_after_backfill(
        spark, source(tracker_events=eligible_events + ineligible_events)
    )
    assert collect_as_dict(result, "visit_id", "call_id") == {1: None, 3: 2, 4: None}
    assert scanned_row_counts == [len(eligible_events)]


def test_backfill_preserves_edge_case_snapshot_rows(spark, source):
    unenrolled_events = [
        visit(1, "02-01", enrollment=None),
        call(2, "02-10", enrollment=None, payload=None),
    ]
    other_events = [
        visit(3, "02-20", enrollment=None),
        *[visit(4, "03-01")] * 2,
        visit(5, None, status=None),
    ]
    result = stream_after_backfill(
        spark, source(tracker_events=unenrolled_events + other_events)
    )
    attributions = sorted(
        (row.visit_id, row.judged_by, row.call_id) for row in result.collect()
    )
    assert attributions == [
        (1, "backfill", None),
        (3, "backfill", 2),
        *[(4, "backfill", None)] * 2,
        (5, "backfill", None),
    ]
