"""Tests for loading, validating and updating the events table."""

import json
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from careloop import Store
from careloop.config import PROGRAM
from careloop.plans.events.edits import delete_patient_events, merge_payloads
from careloop.plans.events.quality import load_tracker_tables, validate_events
from careloop.plans.events.views import flatten_visits
from careloop.plans.patients.attributes import upsert_attribute
from careloop.sources.schemas import SchemaError
from careloop.sources.tracker import Tracker
from tests.tables import (
    SEX,
    SYSTOLIC,
    at,
    attribute,
    to_multiset,
    booking,
    call,
    collect_as_dict,
    payload,
    read_published_payloads,
    read_published_rows,
    visit,
)


def test_load_raises_schema_error_naming_missing_and_mistyped_columns(
    spark, source, output
):
    tracker = source()
    enrollments = pq.read_table(f"{tracker}/enrollments.parquet")
    invalid_table = enrollments.drop(["status", "created"]).append_column(
        "created", enrollments["created"].cast("string")
    )
    pq.write_table(invalid_table, f"{tracker}/enrollments.parquet")
    message = "table enrollments: column status is missing; column created is string, not timestamp_ntz"
    with pytest.raises(SchemaError, match=message):
        load_tracker_tables(spark, tracker, output)


def test_load_rejects_duplicate_keys(spark, source, output):
    tracker = source(
        attribute_values=[attribute(1, SEX, "MALE"), attribute(1, SEX, None)]
    )
    with pytest.raises(SchemaError, match="attribute_values.*patient_id, attribute_id"):
        load_tracker_tables(spark, tracker, output)
    assert Store(spark, output).release == 0


def test_load_preserves_unknown_cell_fields(spark, source, output):
    cell = {"value": "150", "device": {"build": 7}}
    load_tracker_tables(
        spark,
        source(tracker_events=[visit(1, "03-01", values={SYSTOLIC: cell})]),
        output,
    )
    ((event_id, element, cell_json),) = read_published_rows(
        spark, output, "event_cells"
    )
    assert (event_id, element, json.loads(cell_json)) == (1, SYSTOLIC, cell)
    assert Tracker(spark, output).visits.count() == 1


def test_merge_replaces_whole_cells(spark, source, output):
    stored = {
        "a": {"value": "1", "storedBy": "nurse"},
        "b": {"value": "2", "device": {"build": 7}},
    }
    patches = [
        {"a": {"value": "3", "created": "2024-01-01"}, "c": {"value": 4}},
        {"a": {"value": None, "extra": [1]}},
    ]
    requests = [
        {
            "request_id": n,
            "kind": "MERGE",
            "event_id": 1,
            "payload": payload(patches[n]),
        }
        for n in (1, 0)
    ]
    merge_payloads(
        spark,
        source(
            tracker_events=[visit(1, "03-01", values=stored)], event_requests=requests
        ),
        output,
    )
    assert read_published_payloads(spark, output) == {
        1: stored | patches[0] | patches[1]
    }


def test_deletions_are_reported_per_requested_uid(spark, source, output):
    events = [
        visit(1, "03-01"),
        call(2, "03-02", deleted=True),
        visit(3, "03-01", enrollment=3),
    ]
    uids = ["patient1", "patient1", "patient2", "patient3 "]
    requests = [
        {"request_id": n, "kind": "DELETE", "patient_uid": uid}
        for n, uid in enumerate(uids)
    ]
    delete_patient_events(
        spark, source(tracker_events=events, event_requests=requests), output
    )
    assert set(read_published_payloads(spark, output)) == {3}
    expected_report = [
        ("patient1", True, 2),
        ("patient2", True, 0),
        ("patient3 ", False, 0),
    ]
    assert read_published_rows(spark, output, "deletions") == to_multiset(
        expected_report
    )
    assert Store(spark, output).facts == {"removed": 2, "unmatched_uids": 1}


def test_flatten_overwrites_only_affected_month_partitions(spark, source, output):
    flatten_visits(
        spark,
        source(
            tracker_events=[visit(1, "03-01"), visit(2, "04-01"), booking(3, "05-01")]
        ),
        output,
    )
    result_df = flatten_visits(
        spark, source(tracker_events=[visit(4, "04-30"), booking(3, "05-01")]), output
    )
    assert collect_as_dict(result_df, "visit_id", "visit_month") == {
        1: date(2024, 3, 1),
        3: None,
        4: date(2024, 4, 1),
    }
    assert len(list(Path(output, "visits").glob("visit_month=*"))) == 3


def test_flatten_does_not_duplicate_visits_that_change_partition(spark, source, output):
    initial_events = [
        visit(1, "2025-03-01"),
        visit(2, "04-01"),
        visit(3, "04-02"),
        booking(4, "03-01"),
    ]
    flatten_visits(spark, source(tracker_events=initial_events), output)
    result_df = flatten_visits(
        spark, source(tracker_events=[visit(n, "03-01") for n in (1, 2, 4)]), output
    )
    assert collect_as_dict(result_df, "visit_id", "visit_month") == dict.fromkeys(
        [1, 2, 4], date(2024, 3, 1)
    ) | {3: date(2024, 4, 1)}


def test_validation_reports_rules_with_zero_violations(spark, source, output):
    validate_events(
        spark, source(tracker_events=[visit(1, "03-01"), visit(2, None)]), output
    )
    violation_counts = Store(spark, output).facts
    assert violation_counts.pop("attended_undated") == 1
    assert list(violation_counts.values()) == [0] * 7


def test_upsert_quarantines_writes_with_unresolved_patient_or_attribute(
    spark, source, output
):
    targets = [
        (1, PROGRAM.sex_attribute),
        (99, PROGRAM.sex_attribute),
        (None, PROGRAM.sex_attribute),
        (1, "unknown"),
    ]
    writes = [
        {"write_id": n, "enrollment_id": enrollment_id, "attribute_uid": uid}
        | {"written_at": at("12-11"), "value": "MALE"}
        for n, (enrollment_id, uid) in enumerate(targets)
    ]
    upsert_attribute(spark, source(attribute_writes=writes * 2), output)
    assert set(
        collect_as_dict(
            Store(spark, output).read("unresolved_writes"), "write_id", "value"
        )
    ) == {1, 2, 3}
    assert read_published_rows(spark, output, "attribute_values") == to_multiset(
        [(1, SEX, "MALE", at("01-01"), at("12-11"), "trigger")]
    )
