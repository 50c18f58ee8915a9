"""Tests that no writes are lost when jobs share an output or run in sequence. All records are synthetic."""

from pathlib import Path

import pytest

from careloop import Store, jobs
from careloop.config import (
    CALLED,
    OVERDUE_PENDING_CALL,
    PROGRAM,
    REMOVE_FROM_OVERDUE,
    UPCOMING_VISIT,
)
from tests.tables import (
    LIST,
    REASON,
    RESULT,
    SEX,
    STAMP,
    STATUS,
    at,
    attribute,
    booking,
    call,
    change,
    enrollment,
    collect_as_dict,
    read_published_payloads,
    read_published_rows,
    visit,
)
from tests.test_documents import make_document
from tests.test_streaming import deliver_to


def make_removal_document(doc_id, reason):
    values = [
        {"dataElement": RESULT, "value": REMOVE_FROM_OVERDUE},
        {"dataElement": REASON, "value": reason},
    ]
    return make_document(
        doc_id, eventDate="2024-12-11", status="COMPLETED", dataValues=values
    )


@pytest.mark.parametrize("within_a_batch", [False, True])
def test_stale_stream_change_does_not_overwrite_concurrent_sweep(
    spark, source, output, tmp_path, monkeypatch, within_a_batch
):
    tracker = source(tracker_events=[booking(1, "03-01")])
    original_publish = Store.publish
    sweep_results = []

    def publish_with_concurrent_sweep(store, **metadata):
        should_sweep = (
            list(metadata.values()) == [{"batch": int(within_a_batch)}]
            and not sweep_results
        )
        if should_sweep and within_a_batch:
            sweep_results.append(jobs.sweep_overdue(spark, [output, tracker], output))
        original_publish(store, **metadata)
        if should_sweep and not within_a_batch:
            sweep_results.append(jobs.sweep_overdue(spark, [output, tracker], output))

    monkeypatch.setattr(Store, "publish", publish_with_concurrent_sweep)
    deliver_to(tmp_path, [change(5, call(2, "03-05"), "03-05")])
    options = deliver_to(
        tmp_path,
        [
            change(4, booking(1, "03-01"), "02-01"),
            change(6, call(3, "03-06", enrollment=2), "03-06"),
        ],
    )
    working_list = collect_as_dict(
        jobs.stream_working_list(spark, tracker, output, stream=options),
        "patient_id",
        "value",
        "lastupdated",
    )
    assert working_list == {
        1: (OVERDUE_PENDING_CALL, at("12-10")),
        2: (CALLED, at("03-06")),
    }
    assert Store(spark, output).release == 3


def test_late_arriving_visit_reverts_sweep_and_restart_applies_new_sweep(
    spark, source, output, tmp_path
):
    def run_stream(changes, *sweep_dates):
        options = deliver_to(tmp_path, changes)
        result_df = jobs.stream_working_list_with_sweeps(
            spark, tracker, output, sweeps=list(map(at, sweep_dates)), stream=options
        )
        return collect_as_dict(result_df, "patient_id", "value", "n_sweeps")

    events = [booking(1, "12-01"), booking(2, "12-25", enrollment=2)]
    tracker = source(
        tracker_events=events,
        attribute_values=[attribute(n, LIST, UPCOMING_VISIT) for n in (1, 2)],
    )
    assert run_stream([], "12-20") == {
        1: (OVERDUE_PENDING_CALL, 1),
        2: (UPCOMING_VISIT, 0),
    }
    late_changes = [change(10, visit(1, "12-19"), "12-19", "U")]
    assert run_stream(late_changes, "12-30") == {
        1: (UPCOMING_VISIT, 0),
        2: (OVERDUE_PENDING_CALL, 1),
    }
    assert collect_as_dict(
        Store(spark, output).read("sweep_log"), "enrollment_id", "swept_at"
    ) == {2: at("12-30")}


def test_call_is_deferred_until_enrollment_exists_and_update_preserves_stamp(
    spark, source, output, tmp_path
):
    events = [
        booking(1, "12-01", values={STAMP: "2024-12-03"}),
        booking(2, "12-01", enrollment=2),
    ]
    tables = {
        "tracker_events": events,
        "attribute_values": [attribute(50, STATUS, "ACTIVE")],
    }
    changes = [
        change(10, booking(1, "12-01", values={"note": "edited"}), "12-11", "U"),
        change(11, call(3, "12-12"), "12-12"),
        change(
            12, call(4, "12-12", REMOVE_FROM_OVERDUE, "DIED", enrollment=50), "12-12"
        ),
        change(
            13,
            booking(2, "12-01", enrollment=2, values={STAMP: "last week"}),
            "12-12",
            "U",
        ),
    ]
    jobs.stream_all_followup_rules(
        spark, source(**tables), output, stream=deliver_to(tmp_path, changes)
    )
    store = Store(spark, output)
    assert read_published_payloads(spark, output)[1] == {
        "note": {"value": "edited"},
        STAMP: {"value": "2024-12-03"},
    }
    assert read_published_rows(spark, output, "unreadable_stamps") == {
        (2, 13, "last week"): 1
    }
    for pending_table in ("removals_without_patient", "changes_without_patient"):
        assert collect_as_dict(store.read(pending_table), "seq", "enrollment_id") == {
            12: 50
        }

    tracker = source(**tables, enrollments=[enrollment(n, n) for n in (1, 2, 50)])
    result_df = jobs.stream_all_followup_rules(
        spark, tracker, output, stream=deliver_to(tmp_path, [])
    )
    assert collect_as_dict(result_df, "patient_id", "patient_status", "working_list")[
        50
    ] == ("DIED", CALLED)
    assert not read_published_rows(
        spark, output, "removals_without_patient"
    ) + read_published_rows(spark, output, "changes_without_patient")


def test_posted_documents_trigger_all_rules_in_arrival_order(spark, source, output):
    booking_document = make_document(
        9, programStage=PROGRAM.visit_stage, status="SCHEDULE", dueDate="2024-12-01"
    ) | {"received_at": at("12-10")}
    documents = [
        booking_document,
        make_removal_document(2, "MOVED"),
        make_document(3, eventDate="2024-12-05"),
        make_document(4, "{"),
    ]
    tracker = source(
        event_documents=documents,
        attribute_values=[attribute(1, STATUS, "ACTIVE"), attribute(1, SEX, "MALE")],
    )
    result = collect_as_dict(
        jobs.apply_posted_events(spark, tracker, output),
        "doc_id",
        "patient_status",
        "list_value",
        "visit_doc_id",
    )
    assert result == {
        9: ("TRANSFER", CALLED, None),
        2: ("TRANSFER", CALLED, 9),
        3: ("TRANSFER", CALLED, None),
    }
    (stamped_payload,) = (
        cells
        for cells in read_published_payloads(spark, output).values()
        if STAMP in cells
    )
    assert {uid: cell["value"] for uid, cell in stamped_payload.items()} == {
        RESULT: REMOVE_FROM_OVERDUE,
        REASON: "MOVED",
        STAMP: "2024-12-11T00:00:00",
    }
    assert collect_as_dict(
        Store(spark, output).read("quarantined_documents"), "doc_id", "body", "error"
    ) == {4: ("{", "invalid_json")}
    assert (
        collect_as_dict(
            Store(spark, output).read("attribute_values"), "attribute_id", "value"
        )[SEX]
        == "MALE"
    )


@pytest.mark.parametrize("job", [jobs.stamp_posted_calls, jobs.apply_posted_events])
def test_later_change_feed_call_overrides_imported_call(spark, source, output, job):
    tracker = source(
        tracker_events=[booking(1, "12-01")],
        attribute_values=[attribute(1, STATUS, "ACTIVE")],
        event_documents=[make_removal_document(n, "MOVED") for n in (7, 8)],
        event_changes=[
            change(2, call(2, "12-30", REMOVE_FROM_OVERDUE, "DIED"), "12-30")
        ],
    )
    job(spark, tracker, output)
    jobs.merge_event_changes(spark, [output, tracker], output)
    assert sorted(
        collect_as_dict(Store(spark, output).read("tracker_events"), "seq", "event_id")
    ) == [1, 2, 3, 4]
    assert (
        jobs.apply_patient_status(spark, [output, tracker], output).first().value
        == "DIED"
    )


def test_incremental_append_writes_only_new_rows(spark, source, output):
    stored = [attribute(n, SEX, "MALE") for n in range(1, 9)]
    jobs.append_attribute(spark, source(attribute_values=stored), output)
    writes = [
        {
            "write_id": n,
            "enrollment_id": n,
            "attribute_uid": PROGRAM.sex_attribute,
            "value": "FEMALE",
        }
        for n in (8, 9)
    ]
    jobs.append_attribute(spark, [output, source(attribute_writes=writes)], output)
    assert [
        spark.read.parquet(str(part)).count()
        for part in sorted(Path(output, "attribute_values").iterdir())
    ] == [8, 1]
    assert Store(spark, output).read("attribute_values").count() == 9
