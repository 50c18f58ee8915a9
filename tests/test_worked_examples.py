"""Small cases worked out by hand, each at a boundary or tie of its job's rule. All records are made up."""

import json
from datetime import date
from typing import NamedTuple

import pytest

from careloop import jobs
from careloop.config import (
    CALLED,
    OVERDUE_PENDING_CALL,
    PROGRAM,
    REMOVE_FROM_OVERDUE,
    UPCOMING_VISIT,
)
from tests.tables import (
    ATTRIBUTE_UIDS,
    BORN,
    CARD,
    DIASTOLIC,
    LAB,
    LIST,
    PHONE,
    RESULT,
    SEX,
    STAMP,
    STATUS,
    SYSTOLIC,
    at,
    attribute,
    to_multiset,
    booking,
    call,
    change,
    enrollment,
    event,
    payload,
    visit,
    write_tables,
)


class Example(NamedTuple):
    """A job's tables, and what some columns of its result must be in the rows that meet a condition."""

    columns: list[str]
    expected: list[tuple]
    where: str
    tables: dict


def example(columns, *expected, where="true", **tables):
    return Example(columns.split(), list(expected), where, tables)


def removal_call(event_id, time, reason, **more):
    return call(event_id, time, REMOVE_FROM_OVERDUE, reason, **more)


def bp_visit(event_id, time, systolic, diastolic, **more):
    return visit(
        event_id, time, values={SYSTOLIC: systolic, DIASTOLIC: diastolic}, **more
    )


def update_change(seq, row, changed_at="06-01", old_status=None):
    return change(seq, row, changed_at, "U", old_status)


def insert_changes(*rows):
    return [change(row["seq"], row) for row in rows]


def request(request_id, kind, **arguments):
    return {"request_id": request_id, "kind": kind} | arguments


def write(write_id, attribute_id, value):
    target = {"enrollment_id": 1, "attribute_uid": ATTRIBUTE_UIDS[attribute_id]}
    return {"write_id": write_id, "written_at": at("07-01"), "value": value} | target


def reply(response_id, body, http_status=200):
    return {
        "response_id": response_id,
        "received_at": at("07-01"),
        "http_status": http_status,
        "body": json.dumps(body),
    }


# Two tied visits end a gap that began on the first of March. The calls lie before, on and between its ends.
GAP_EVENTS = [
    visit(1, "03-01 10:00", status="SKIPPED"),
    visit(2, "04-20"),
    visit(3, "04-20"),
    call(4, "03-01 09:59:59.999999"),
    call(5, "03-01 10:00"),
    call(7, "04-02"),
    call(6, "04-02", "REMIND_TO_CALL", deleted=True),
    call(8, "04-20"),
]
# As of the snapshot, only the first and the last of these enrollments are due.
DUE_EVENTS = [
    booking(1, "12-10 01:59:59.999999"),
    booking(2, "12-10 02:00", enrollment=2),
    booking(3, "03-01", enrollment=3),
    booking(4, "2025-03-01", enrollment=3, deleted=True),
    event(5, LAB, "OVERDUE", due="03-01", enrollment=4),
]
# A booking, two calls, a repeated row, and an update that finds the visit overdue already.
WORKING_LIST_CHANGES = [
    change(1, booking(1, "03-01"), "02-01"),
    *[change(2, call(2, "03-05"), "03-05")] * 2,
    change(3, call(3, "03-06"), "03-06"),
    update_change(4, booking(1, "03-01", status="OVERDUE"), "03-07", "OVERDUE"),
]
# The first patient returns after exactly 360 hours, and the second a microsecond later.
RETURN_EVENTS = [
    call(1, "03-01 10:00"),
    visit(2, "03-01 10:00"),
    visit(3, "03-16 10:00"),
    call(4, "03-01 10:00", enrollment=2),
    visit(5, "03-16 10:00:00.000001", enrollment=2),
]

EXAMPLES = {
    jobs.calls_between_visits: example(
        "visit_id call_id",
        (2, 5),
        (2, 6),
        (2, 7),
        (3, 5),
        (3, 6),
        (3, 7),
        tracker_events=GAP_EVENTS,
    ),
    jobs.first_call_per_month: example(
        "call_id n_calls is_latest",
        (5, 1, False),
        (6, 2, True),
        where="visit_id = 3",
        tracker_events=GAP_EVENTS,
    ),
    jobs.enriched_visit_cells: example(
        "element origin value",
        (SYSTOLIC, "visit", "150"),
        (RESULT, "call", "AGREE_TO_VISIT"),
        (STAMP, "stamp", "2024-03-05T09:05:00.25"),
        tracker_events=[
            visit(1, "03-01"),
            call(2, "03-05 09:05:00.25", values={STAMP: "typed"}),
            visit(3, "04-01", values={SYSTOLIC: "150", RESULT: "own"}),
        ],
    ),
    jobs.compare_stamp_rules: example(
        "n_calls first_arrival_id monthly_rule_id time_order_id",
        (3, 3, 5, 4),
        tracker_events=[
            booking(1, "03-01"),
            call(2, "03-01 23:00"),
            call(3, "03-20"),
            call(4, "04-10"),
            call(5, "03-25"),
        ],
    ),
    jobs.latest_open_due_date: example(
        "enrollment_id n_open is_due",
        (1, 1, True),
        (2, 1, False),
        (3, 2, False),
        (4, 1, True),
        tracker_events=DUE_EVENTS,
    ),
    jobs.unlisted_overdue_enrollments: example(
        "enrollment_id days_overdue",
        (1, 0),
        tracker_events=DUE_EVENTS,
        attribute_values=[attribute(1, LIST, None), attribute(4, LIST, "")],
    ),
    jobs.run_summary: example(
        "outcome n_enrollments n_patients",
        ("inserted", 0, 0),
        ("conflict", 1, 1),
        ("skipped", 0, 0),
        ("updated", 2, 1),
        ("not_listed", 0, 0),
        tracker_events=DUE_EVENTS,
        enrollments=[enrollment(1, 1), enrollment(2, 2), enrollment(4, 1, "COMPLETED")],
        attribute_values=[attribute(1, LIST, None)],
    ),
    jobs.overdue_by_org_hierarchy: example(
        "org_unit_id depth n_own_due n_active n_due",
        (1, 2, 1, 1, 1),
        (2, 1, 0, 2, 1),
        (3, 1, 0, 2, 1),
        tracker_events=DUE_EVENTS,
        enrollments=[
            enrollment(1, 1),
            enrollment(2, 2, org_unit_id=3),
            enrollment(4, 4, org_unit_id=99),
        ],
        org_units=[
            {"org_unit_id": n, "parent_id": parent}
            for n, parent in [(1, 2), (2, 3), (3, 2)]
        ],
    ),
    jobs.working_list_history: example(
        "spell_no value valid_to n_changes",
        (1, UPCOMING_VISIT, at("03-05"), 1),
        (2, CALLED, None, 2),
        event_changes=WORKING_LIST_CHANGES,
    ),
    jobs.working_list_drift: example(
        "patient_id issue expected_value",
        (1, "wrong_value", CALLED),
        (2, "no_source", None),
        event_changes=[
            *WORKING_LIST_CHANGES,
            change(9, call(9, "12-01", enrollment=2), "12-10"),
        ],
        attribute_values=[attribute(1, LIST, None), attribute(2, LIST, CALLED)],
    ),
    jobs.working_list_daily_counts: example(
        "list_day value n_patients n_entered n_left",
        (date(2024, 2, 1), UPCOMING_VISIT, 1, 1, 0),
        (date(2024, 3, 5), UPCOMING_VISIT, 0, 0, 1),
        (date(2024, 3, 5), CALLED, 1, 1, 0),
        where="n_entered + n_left > 0",
        event_changes=WORKING_LIST_CHANGES,
    ),
    jobs.overdue_patients_monthly: example(
        "month_start n_booked n_due n_called",
        (date(2024, 3, 1), 1, 1, 1),
        (date(2024, 4, 1), 1, 1, 0),
        event_changes=[
            *WORKING_LIST_CHANGES,
            update_change(5, visit(1, "04-01"), "04-01"),
        ],
    ),
    jobs.replay_with_nightly_sweeps: example(
        "value n_flips n_called_undone",
        (CALLED, 2, 1),
        event_changes=[
            *WORKING_LIST_CHANGES[:4],
            update_change(5, visit(1, "03-06"), "03-06 23:59"),
        ],
    ),
    jobs.update_attribute: example(
        "attribute_id value lastupdated",
        (STATUS, "DIED", at("02-02")),
        (SEX, None, at("07-01")),
        attribute_values=[attribute(1, STATUS, None), attribute(1, SEX, "MALE")],
        attribute_writes=[
            write(1, STATUS, "DIED"),
            write(3, SEX, None),
            write(2, SEX, "FEMALE"),
            write(4, PHONE, "1"),
        ],
    ),
    jobs.removal_calls: example(
        "call_id patient_id implied_status",
        (1, 1, "TRANSFER"),
        (2, None, None),
        tracker_events=[
            removal_call(1, None, "MOVED", deleted=True),
            removal_call(2, "03-01", "died", enrollment=99),
            call(3, "03-01", REMOVE_FROM_OVERDUE.lower(), REMOVE_FROM_OVERDUE),
        ],
    ),
    jobs.visits_after_removal: example(
        "call_id implied_status n_visits",
        (2, "TRANSFER", 1),
        tracker_events=[
            removal_call(1, "03-01", "DIED"),
            removal_call(2, "03-01", "MOVED"),
            visit(3, "03-01"),
            visit(4, "03-02"),
        ],
    ),
    jobs.patient_register: example(
        "patient_id sex n_enrollments n_active first_enrolled",
        (1, " male", 2, 1, at("05-01")),
        (2, None, 0, 0, None),
        where="patient_id <= 2",
        attribute_values=[attribute(1, SEX, " male")],
        enrollments=[
            enrollment(1, 1, created=None),
            enrollment(2, 1, "active", "05-01"),
        ],
    ),
    jobs.latest_events_per_patient: example(
        "visit_id systolic call_id result booking_id",
        (2, None, 3, "REMIND_TO_CALL", None),
        tracker_events=[
            bp_visit(1, "03-01", "150", "90"),
            visit(2, "03-01", enrollment=2),
            call(3, "03-01", "REMIND_TO_CALL"),
            call(4, "03-02", deleted=None),
            booking(5, None),
        ],
        enrollments=[enrollment(1, 1), enrollment(2, 1)],
    ),
    jobs.duplicate_patient_clusters: example(
        "patient_id cluster_id",
        (1, 1),
        (2, 1),
        (3, 1),
        where="cluster_size > 1",
        attribute_values=[
            attribute(1, CARD, "ab-1"),
            attribute(3, CARD, "AB 1"),
            *(
                attribute(n, PHONE, phone)
                for n, phone in [
                    (2, "555-0100"),
                    (3, "5550100"),
                    (4, "555010"),
                    (5, "555010"),
                ]
            ),
            *(attribute(n, BORN, "1960-01-01") for n in range(2, 6)),
        ],
    ),
    jobs.normalize_overdue: example(
        "event_id status_visits_only status_all_stages",
        (1, "SCHEDULE", "SCHEDULE"),
        (2, "OVERDUE", "SCHEDULE"),
        (3, "overdue", "overdue"),
        tracker_events=[
            booking(1, None, status="OVERDUE"),
            event(2, LAB, "OVERDUE"),
            booking(3, None, status="overdue"),
        ],
    ),
    jobs.update_event_payloads: example(
        "event_id request_id n_cells",
        (1, 2, 0),
        tracker_events=[call(1, "03-01")],
        event_requests=[
            request(n, "REPLACE", event_id=1, payload=text)
            for n, text in enumerate([None, payload({"a": 1}), "{}", "[]"])
        ],
    ),
    jobs.find_events: example(
        "event_id by_patient by_id",
        (1, True, False),
        (2, False, True),
        tracker_events=DUE_EVENTS,
        event_requests=[
            request(1, "FIND", patient_uid="patient1", event_id=2),
            request(2, "find", event_id=3),
        ],
    ),
    jobs.resolve_keys: example(
        "stage_uid org_unit_uid patient_id patient_uid",
        (PROGRAM.visit_stage, None, 77, None),
        tracker_events=[visit(1, "03-01", org_unit_id=99)],
        enrollments=[enrollment(1, 77)],
    ),
    jobs.decode_data_values: example(
        "element value cell_created provided_elsewhere",
        ("a", "140", None, None),
        ("b", None, at("02-29"), True),
        tracker_events=[
            visit(
                1,
                None,
                values={
                    "a": {
                        "value": 140,
                        "created": "2024-02-30",
                        "providedElsewhere": "true",
                    }
                },
            ),
            visit(
                2,
                None,
                values={
                    "b": {
                        "device": {"value": 1},
                        "created": "2024-02-29",
                        "providedElsewhere": True,
                    }
                },
            ),
            visit(3, None),
        ],
    ),
    jobs.event_versions: example(
        "version_no from_seq to_seq",
        (1, 1, 3),
        (2, 3, None),
        event_changes=[
            update_change(1, visit(1, None)),
            update_change(2, visit(1, None, values={"a": 1})),
            update_change(3, visit(1, None, deleted=None)),
        ],
    ),
    jobs.data_value_audit: example(
        "seq element kind old_value new_value",
        (2, "b", "changed", None, ""),
        (2, "c", "removed", None, None),
        (2, "d", "added", None, None),
        event_changes=[
            update_change(1, visit(1, None, values={"a": 140, "b": None, "c": None})),
            update_change(2, visit(1, None, values={"a": "140", "b": "", "d": None})),
        ],
    ),
    jobs.skipped_visit_audit: example(
        "seq booked_due due_lost days_overdue",
        (2, at("06-02"), True, -1),
        (3, None, False, None),
        event_changes=[
            change(1, booking(1, "06-02")),
            update_change(
                2, booking(1, None, status="SKIPPED"), "06-01 23:59", "SCHEDULE"
            ),
            update_change(3, booking(2, None, status="SKIPPED"), old_status="OVERDUE"),
            update_change(4, booking(2, None, status="SKIPPED"), old_status="SKIPPED"),
        ],
    ),
    jobs.duplicate_events: example(
        "event_id kept_id group_size",
        (1, 2, 2),
        tracker_events=[
            visit(1, "03-01", values={"a": 140, "b": None}, seq=9),
            visit(2, "03-01", values={"b": None, "a": "140"}),
            visit(3, "03-01", values={"a": 140}),
        ],
    ),
    jobs.reconcile_snapshot_with_feed: example(
        "event_id issue differing",
        (1, "differs", "deleted,status"),
        (2, "missing_in_feed", None),
        (4, "missing_in_snapshot", None),
        tracker_events=[
            visit(1, None),
            visit(2, None, lastupdated=at("01-01")),
            visit(3, None, lastupdated=at("2023-12-31")),
        ],
        event_changes=[
            *insert_changes(booking(1, None, deleted=None), visit(4, None)),
            change(5, visit(2, None), "12-10"),
        ],
    ),
    jobs.reconcile_api_references: example(
        "event_uid n_acknowledged n_listed found_in",
        ("event1", 0, 1, "snapshot"),
        ("event2", 0, 1, "feed"),
        ("event3", 1, 0, "nowhere"),
        tracker_events=[visit(1, None)],
        event_changes=insert_changes(visit(1, None), visit(2, None)),
        api_responses=[
            *[
                reply(
                    1,
                    {
                        "events": [{"event": f"event{n}"} for n in (1, 1, 2)],
                        "event": "event4",
                    },
                )
            ]
            * 2,
            reply(2, {"response": {"importSummaries": [{"reference": "event3"}]}}, 201),
            reply(3, {"events": [{"event": "event5"}]}, 202),
        ],
    ),
    jobs.call_results_rollup: example(
        "grain org_unit_id n_calls n_patients n_other",
        ("unit", 1, 2, 1, 1),
        ("unit", None, 1, 1, 0),
        ("total", None, 3, 1, 1),
        where="call_month IS NULL",
        tracker_events=[
            call(1, "03-01"),
            call(2, "04-01", org_unit_id=None),
            call(3, "03-01", None, enrollment=99),
            call(4, None),
        ],
    ),
    jobs.return_to_care_after_call: example(
        "n_calls n_returned mean_days",
        (2, 1, 15),
        tracker_events=[
            *RETURN_EVENTS,
            call(6, "03-02", enrollment=2),
            call(7, "11-25"),
        ],
    ),
    jobs.time_to_return_curve: example(
        "duration_days n_at_risk n_returned n_censored still_away",
        (1, 4, 0, 1, 1),
        (15, 3, 2, 1, 1 / 3),
        tracker_events=[
            *RETURN_EVENTS,
            call(6, "11-25"),
            call(7, "12-09"),
            visit(8, "12-10"),
        ],
    ),
    jobs.cohort_retention: example(
        "months_since n_cohort n_attending",
        (0, 2, 2),
        (1, 2, 0),
        (2, 2, 1),
        tracker_events=[
            visit(1, "09-30 23:59"),
            visit(2, "11-30 23:59"),
            visit(3, "09-01", enrollment=2),
            visit(4, "12-01", enrollment=2),
        ],
    ),
    jobs.pressure_control_by_call: example(
        "was_called n_patients n_controlled mean_systolic",
        (True, 1, 1, 139),
        (False, 1, 0, 140),
        tracker_events=[
            call(1, "03-01"),
            bp_visit(2, "03-31", "180", "89"),
            bp_visit(3, "03-31", "139", "89"),
            bp_visit(4, "03-31", "140", "89", enrollment=2),
            call(5, "03-31", enrollment=2),
        ],
    ),
    jobs.care_outcomes_monthly: example(
        "outcome n_patients share",
        *(
            (outcome, 1, 1 / 6)
            for outcome in (
                "lost",
                "missed",
                "uncontrolled",
                "no_reading",
                "controlled",
                "removed",
            )
        ),
        where="report_month = '2024-11-01'",
        tracker_events=[
            visit(1, "2023-11-30 23:59"),
            visit(2, "08-31", enrollment=2),
            bp_visit(3, "09-01", "139", "90", enrollment=3),
            bp_visit(4, "11-01", "180", "9", enrollment=4),
            bp_visit(5, "11-30", "139", "89", enrollment=5),
            removal_call(6, "11-30", "DIED", enrollment=5),
            visit(7, "2020-01-01", enrollment=6),
            removal_call(8, "2020-01-02", "MOVED", enrollment=6),
            visit(9, "12-01", enrollment=6),
        ],
    ),
    jobs.stream_visit_enrichment: example(
        "visit_id status call_id n_cells",
        (1, "COMPLETED", None, 0),
        (5, "COMPLETED", 3, 2),
        (8, "SCHEDULE", None, 0),
        event_changes=[
            *insert_changes(
                visit(1, "03-01"),
                call(2, "03-01"),
                call(3, "04-02"),
                call(4, "04-02"),
                visit(5, "04-20"),
            ),
            change(6, call(6, "04-01")),
            update_change(7, call(3, "05-01")),
            change(8, booking(8, "05-01", status="OVERDUE")),
        ],
    ),
    jobs.stream_first_call_stamps: example(
        "visit_id call_id n_writes",
        (2, 7, 3),
        (1, 9, 1),
        event_changes=[
            *insert_changes(
                booking(1, "03-01"), booking(2, "03-01"), call(3, "03-01 23:59")
            ),
            *insert_changes(
                call(4, "03-10"),
                call(5, "03-09 10:00"),
                call(6, "03-09 09:00"),
                call(7, "04-30"),
            ),
            update_change(8, visit(2, "05-01")),
            change(9, call(9, "04-01")),
        ],
    ),
    jobs.stream_event_mirror: example(
        "event_id last_seq status duedate",
        (1, 9, "COMPLETED", None),
        (2, None, "SCHEDULE", at("03-01")),
        tracker_events=[booking(1, "03-01"), booking(2, "03-01")],
        event_changes=[
            update_change(9, visit(1, "03-02"), "03-02"),
            update_change(8, booking(1, "04-01"), "03-03"),
        ],
    ),
    jobs.stream_call_returns: example(
        "call_id returned_at",
        (1, at("03-16 10:00")),
        event_changes=[
            *insert_changes(*RETURN_EVENTS),
            update_change(6, booking(3, "04-01")),
        ],
    ),
    jobs.stream_lookback_rules: example(
        "event_id status call_id patient_status",
        (2, "COMPLETED", None, "DIED"),
        (3, "OVERDUE", None, "DIED"),
        (4, "COMPLETED", 2, "DIED"),
        (5, "SCHEDULE", None, "DIED"),
        where="event_id > 1",
        tracker_events=[
            visit(1, "11-01"),
            call(2, "11-01"),
            booking(3, "12-01", status="OVERDUE"),
        ],
        attribute_values=[attribute(1, STATUS, "ACTIVE")],
        event_changes=[
            update_change(9, visit(3, "12-09"), "12-09 23:59"),
            change(10, visit(4, "12-10"), "12-10"),
            change(11, booking(5, "12-01", status="OVERDUE"), "12-11"),
            update_change(12, removal_call(2, "10-01", "DIED"), "12-12"),
        ],
    ),
    jobs.stream_working_list_with_sweeps: example(
        "patient_id value set_by lastupdated n_sweeps",
        (1, CALLED, "change", at("2025-01-24"), 3),
        (2, OVERDUE_PENDING_CALL, "sweep", at("2025-01-24"), 2),
        (3, None, "stored", at("02-02"), 0),
        tracker_events=[
            booking(1, "12-01"),
            booking(2, "12-01", enrollment=2),
            booking(3, "2025-01-24 02:00", enrollment=3),
        ],
        attribute_values=[attribute(1, LIST, None), attribute(3, LIST, None)],
        event_changes=[
            change(10, call(4, None, enrollment=2), "12-20"),
            change(11, call(5, None), "2025-01-24"),
        ],
    ),
}


@pytest.mark.parametrize("job", EXAMPLES)
def test_an_example_worked_out_by_hand(spark, tmp_path, side_by_side, job):
    def check(job):
        columns, expected, where, tables = EXAMPLES[job]
        result = job(spark, write_tables(tmp_path / job.__name__, **tables))
        assert to_multiset(
            result.where(where).select(columns).collect()
        ) == to_multiset(expected)

    side_by_side(check)
