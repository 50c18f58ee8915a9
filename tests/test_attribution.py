"""Test call-to-visit attribution and the jobs' output. Each case uses a separate enrollment."""

from careloop import Program, Store
from careloop.plans.attribution.lookups import asof_overdue_visit
from careloop.plans.attribution.stamping import (
    attribution_outcomes,
    stamp_first_call_details,
    stamp_overdue_visits,
)
from careloop.plans.patients.status import apply_patient_status
from tests.tables import (
    DIASTOLIC,
    REASON,
    RESULT,
    STAMP,
    STATUS,
    SYSTOLIC,
    at,
    attribute,
    to_multiset,
    booking,
    call,
    collect_as_dict,
    read_published_payloads,
    read_published_rows,
    visit,
)

REMOVE = "REMOVE_FROM_OVERDUE"


def extract_cell_values(cells):
    return {element: cell["value"] for element, cell in cells.items()}


def test_first_arriving_call_details_are_copied_only_to_overdue_visit(
    spark, source, output
):
    blood_pressure = {SYSTOLIC: 150, DIASTOLIC: 95}
    events = [
        *(visit(10 * n, "03-10", values=blood_pressure, enrollment=n) for n in (1, 2)),
        *(booking(10 * n + 1, "04-10", enrollment=n) for n in (1, 2)),
        call(12, "04-11", REMOVE, "MOVED", values={"note": "not copied"}),
        call(22, "04-11", "AGREE_TO_VISIT", enrollment=2),
        call(23, "04-11", "REMIND_TO_CALL", enrollment=2),
    ]
    program = Program(stamp_element="otherStamp1")
    result = stamp_first_call_details(
        spark, source(tracker_events=events), output, program=program
    )

    assert collect_as_dict(result, "visit_id", "call_id", "status") == {
        11: (12, "SCHEDULE"),
        21: (22, "SCHEDULE"),
    }
    published = {
        event_id: extract_cell_values(cells)
        for event_id, cells in read_published_payloads(spark, output).items()
    }
    assert published[11] == {
        "otherStamp1": "2024-04-11T00:00:00",
        RESULT: REMOVE,
        REASON: "MOVED",
    }
    assert published[21] == {
        "otherStamp1": "2024-04-11T00:00:00",
        RESULT: "AGREE_TO_VISIT",
    }
    assert published[10] == published[20] == blood_pressure


def test_call_matches_latest_active_booking_due_before_call_date(spark, source):
    events = [
        booking(1, "04-10 08:00"),
        call(2, "04-10 17:00"),
        booking(3, "03-01", enrollment=2),
        booking(4, "04-01", enrollment=2),
        booking(5, "04-01", enrollment=2),
        booking(6, "04-05", enrollment=2, deleted=True),
        booking(7, "04-08", enrollment=2, status="OVERDUE"),
        call(8, "04-11", enrollment=2),
        call(9, None, enrollment=2),
    ]
    matches = collect_as_dict(
        asof_overdue_visit(spark, source(tracker_events=events)),
        "call_id",
        "visit_id",
        "days_overdue",
    )
    assert matches == {2: (None, None), 8: (5, 10), 9: (None, None)}


def test_stamp_is_overwritten_by_call_from_earlier_day_or_later_month(
    spark, source, output
):
    # Each case is (existing stamp, call times in arrival order, expected stamp).
    cases = [
        ({}, ["04-20", "04-11"], "2024-04-11T00:00:00"),
        ({}, ["04-11", "05-02", "05-09"], "2024-05-02T00:00:00"),
        ({}, ["05-02", "04-11", "05-09"], "2024-05-09T00:00:00"),
        ({}, ["12-30", "2025-01-02"], "2025-01-02T00:00:00"),
        ({}, ["04-11 15:00", "04-11 09:00"], "2024-04-11T15:00:00"),
        ({STAMP: "2024-04-05"}, ["04-11"], "2024-04-05"),
        ({STAMP: "2024-04-05"}, ["05-11"], "2024-05-11T00:00:00"),
        ({STAMP: None}, ["04-11", "05-11"], None),
        ({STAMP: "junk"}, ["04-11", "05-11"], "junk"),
    ]
    events = []
    for n, (existing_values, call_times, _) in enumerate(cases):
        events.append(booking(10 * n, "04-01", values=existing_values, enrollment=n))
        events += [
            call(10 * n + k, call_time, enrollment=n)
            for k, call_time in enumerate(call_times, 1)
        ]
    source_dir = source(tracker_events=events)
    stamp_overdue_visits(spark, source_dir, output)

    published = read_published_payloads(spark, output)
    assert [extract_cell_values(published[10 * n]) for n in range(len(cases))] == [
        {STAMP: stamp} for _, _, stamp in cases
    ]
    assert read_published_rows(spark, output, "unreadable_stamps") == to_multiset(
        [(80, "junk")]
    )

    outcomes = collect_as_dict(
        attribution_outcomes(spark, source_dir, output), "event_id", "outcome"
    )
    assert [outcomes[call_id] for call_id in (12, 13, 72, 82)] == [
        "stamped",
        "ignored",
        "ignored",
        "failed",
    ]
    assert Store(spark, output).facts["call"] == {
        "stamped": 11,
        "ignored": 5,
        "no_overdue_visit": 0,
        "failed": 2,
    }


def test_latest_removal_with_mapped_reason_updates_status_without_inserting_rows(
    spark, source
):
    events = [
        call(n, "04-11", REMOVE, reason)
        for n, reason in enumerate(["DIED", "MOVED", "OTHER"], 1)
    ]
    events.append(call(4, "04-11", REMOVE, "DIED", enrollment=2))
    source_dir = source(
        tracker_events=events, attribute_values=[attribute(1, STATUS, "ACTIVE")]
    )
    result = apply_patient_status(spark, source_dir)
    assert result.collect() == [(1, "ACTIVE", "TRANSFER", 2, at("02-02"), "nurse")]
