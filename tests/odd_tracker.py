"""Generate a random tracker dataset with a high proportion of edge cases.

All data is synthetic, including the phone numbers, card numbers and malformed JSON.
"""

import json
from datetime import datetime, timedelta
from random import Random

from careloop.config import (
    CALL_RESULTS,
    LIST_STATES,
    PROGRAM,
    SNAPSHOT_AT,
    STATUS_BY_REASON,
)
from tests.tables import (
    ATTRIBUTE_UIDS,
    BORN,
    CALL,
    CARD,
    DIASTOLIC,
    LAB,
    LIST,
    NAME,
    PHONE,
    REASON,
    RESULT,
    SEX,
    STAMP,
    STATUS,
    SYSTOLIC,
    VISIT,
    at,
    attribute,
    enrollment,
    payload,
)

_PATIENTS = range(1, 31)
_ENROLLMENTS = range(1, 41)
_UNITS = [1, 2, 3, 4, 5, 6, 7, 99, None]

# Covers month ends, default date boundaries, and a DST transition that skips 02:30 in New York.
_DAYS = "2023-12-31 02-29 03-01 03-10 03-11 03-25 04-09 04-30 05-01 09-30 11-24 11-25 12-09 12-10 12-31 2025-02-01"
_TIMES = ["00:00", "00:00", "00:00", "01:59:59.999999", "02:00", "02:30", "14:05:00.25"]
_VALUES = {
    RESULT: [
        *CALL_RESULTS,
        "REMOVE_FROM_OVERDUE",
        "REMOVE_FROM_OVERDUE",
        "agree_to_visit",
        "",
        None,
    ],
    REASON: [*STATUS_BY_REASON, "MOVED ", "OTHER", None],
    SYSTOLIC: ["139", "140", 140, 95, " 120", "135/90", "1400", None],
    DIASTOLIC: ["89", "90", 70, "80", "9"],
    STAMP: [
        "2024-03-11",
        "2024-04-30T23:59:59.5",
        "2024-12-09",
        "2024-02-30",
        "soon",
        None,
    ],
    "note": ['said "REMOVE_FROM_OVERDUE",\n{"value": 1.50} \\ é😀', True],
}
_ATTRIBUTES = {
    STATUS: ["ACTIVE", "ACTIVE", "ACTIVE", "DIED", "TRANSFER", None],
    LIST: [*LIST_STATES, "called", "", None],
    NAME: ["Test Person"],
    SEX: ["FEMALE", "MALE", "female", None],
    BORN: ["1950-01-31", "1990-06-01", "unknown", None],
    PHONE: ["555 0100", "555-0100", "5550101", "0000000000", "12", None],
    CARD: [
        "-",
        None,
        *(f"{prefix}{n}" for prefix in ("ab-", "AB ") for n in range(15)),
    ],
}


def generate_edge_case_tables(seed=7):
    """Return generated rows keyed by table name, for use with ``write_tables``."""
    rng = Random(seed)
    events, changes = _random_events_and_changes(rng)
    # Includes a four-level hierarchy, a cycle with a branch, a self-referencing unit and an orphaned unit.
    parents = {1: None, 2: 1, 3: 2, 4: 3, 5: 6, 6: 8, 8: 5, 7: 5, 9: 9, 10: 99}
    statuses = ["ACTIVE"] * 4 + ["COMPLETED", None]
    return {
        "tracker_events": events,
        "event_changes": _shuffle_with_duplicates(rng, changes),
        "org_units": [
            {"org_unit_id": n, "org_unit_uid": f"unit{n}", "parent_id": parent_id}
            for n, parent_id in parents.items()
        ],
        "patients": [
            {"patient_id": n, "patient_uid": f"patient{n}"} for n in _PATIENTS[:-1]
        ],
        "enrollments": [enrollment(1, 1)]
        + [
            enrollment(
                n,
                *map(
                    rng.choice,
                    (
                        [*_PATIENTS, None, None],
                        statuses,
                        ["01-01", "01-02", None],
                        _UNITS,
                    ),
                ),
            )
            for n in _ENROLLMENTS[1:-1]
        ],
        "attribute_values": [
            attribute(patient_id, attribute_id, rng.choice(values))
            | {"created": rng.choice([at("02-01"), None])}
            for patient_id in _PATIENTS
            for attribute_id, values in _ATTRIBUTES.items()
            if rng.random() < 0.7
        ],
        "event_documents": _shuffle_with_duplicates(
            rng, [_random_document(rng, n) for n in range(1, 120)]
        ),
        "api_responses": _shuffle_with_duplicates(
            rng, [_random_reply(rng, n) for n in range(1, 50)]
        ),
        "event_requests": _shuffle_with_duplicates(
            rng, [_random_request(rng, n) for n in range(1, 80)]
        ),
        "attribute_writes": _shuffle_with_duplicates(
            rng, [_random_attribute_write(rng, n) for n in range(1, 120)]
        ),
    }


def _random_time(rng):
    return (
        None
        if rng.random() < 0.07
        else at(f"{rng.choice(_DAYS.split())} {rng.choice(_TIMES)}")
    )


def _random_enrollment_id(rng):
    """Return a random enrollment ID, skewed so that about a third of rows belong to enrollment 1."""
    return 1 if rng.random() < 1 / 3 else rng.choice(_ENROLLMENTS)


def _random_payload(rng, stage_id):
    stage_elements = (RESULT, REASON) if stage_id == CALL else (SYSTOLIC, DIASTOLIC)
    metadata_variants = [
        {},
        {
            "created": "2024-03-10T02:30:00.120",
            "lastUpdated": "yesterday",
            "providedElsewhere": False,
        },
        {
            "storedBy": "nurse",
            "device": {"value": "tablet"},
            "providedElsewhere": "true",
        },
    ]
    return payload(
        {
            uid: rng.choice(metadata_variants) | {"value": rng.choice(values)}
            for uid, values in _VALUES.items()
            if rng.random() < (0.8 if uid in stage_elements else 0.1)
        }
    )


def _random_editable_fields(rng, stage_id):
    statuses = (
        ["SCHEDULE"] * 6
        + ["COMPLETED"] * 5
        + ["OVERDUE"] * 3
        + ["ACTIVE", "SKIPPED", "overdue", None]
    )
    return {
        "status": rng.choice(statuses),
        "duedate": _random_time(rng),
        "executiondate": _random_time(rng),
        "deleted": rng.choice([False] * 10 + [True, None]),
        "org_unit_id": rng.choice(_UNITS),
        "payload": _random_payload(rng, stage_id),
    }


def _random_events_and_changes(rng):
    current_events, snapshot, changes = {}, {}, []
    for step in range(900):
        # Half of the changes occur after the snapshot, and timestamps can be out of order relative to the log sequence.
        day_offset = step * 0.8 if step < 450 else 360 + (step - 450) * 0.125
        changed_at = datetime(2023, 12, 16) + timedelta(
            days=int(day_offset), hours=rng.choice([-30, 0, 0, 9])
        )
        if current_events and rng.random() < 0.5:
            old_row = current_events[
                rng.choice([1, *[rng.choice(list(current_events))] * 5])
            ]
            row = old_row | dict(
                rng.sample(
                    sorted(_random_editable_fields(rng, old_row["stage_id"]).items()),
                    rng.randint(0, 5),
                )
            )
            cdc_fields = {"op": "U", "old_status": old_row["status"]}
        else:
            stage_id = rng.choice([VISIT] * 8 + [CALL] * 7 + [LAB, 99])
            event_id = len(current_events) + 1
            row = {
                "enrollment_id": _random_enrollment_id(rng),
                "stage_id": stage_id,
            } | _random_editable_fields(rng, stage_id)
            is_duplicate = current_events and rng.random() < 0.1
            row = (current_events[event_id - 1] if is_duplicate else row) | {
                "event_id": event_id,
                "seq": 10 * step,
            }
            row |= {
                "event_uid": f"event{event_id}",
                "created": rng.choice([changed_at] * 9 + [None]),
            }
            cdc_fields = {"op": "I"}
        row = current_events[row["event_id"]] = row | {
            "lastupdated": rng.choice([changed_at] * 9 + [None])
        }
        if changed_at < SNAPSHOT_AT and rng.random() < 0.97:
            snapshot[row["event_id"]] = row
        if rng.random() < 0.95:
            changes.append(
                row | cdc_fields | {"seq": 10 * step, "changed_at": changed_at}
            )
    return list(snapshot.values()), changes


def _shuffle_with_duplicates(rng, rows):
    """Return the rows in random order, with a random sample of them duplicated."""
    shuffled_rows = rows + rng.sample(rows, len(rows) // 8)
    rng.shuffle(shuffled_rows)
    return shuffled_rows


def _random_body(rng, content):
    text = json.dumps(
        content, indent=rng.choice([None, 1]), sort_keys=rng.random() < 0.5
    )
    invalid_bodies = [
        None,
        " ",
        text[:-3],
        text + " x",
        "<html>",
        "[]",
        "null",
        "{'status': 'OK'}",
    ]
    return text if rng.random() < 0.8 else rng.choice(invalid_bodies)


def _random_document(rng, doc_id):
    def random_date_string():
        timestamp = _random_time(rng)
        return rng.choice(
            [timestamp and timestamp.isoformat()] * 12 + ["2024-02-30", "2024"]
        )

    data_values = [
        {"dataElement": uid, "value": rng.choice(_VALUES.get(uid, ["lost"]))}
        for uid in rng.choices(
            [RESULT, RESULT, REASON, SYSTOLIC, "note", None], k=rng.randint(0, 4)
        )
    ]
    content = {
        "programStage": rng.choice(
            [PROGRAM.call_stage] * 9 + [PROGRAM.visit_stage] * 2 + ["unknown"]
        ),
        "trackedEntityInstance": f"patient{rng.choice([1, *[rng.choice(_PATIENTS)] * 2])}",
        "orgUnit": rng.choice(["unit1"] * 9 + ["unit1 ", None]),
        "status": rng.choice(["COMPLETED", None]),
        "eventDate": random_date_string(),
        "dueDate": random_date_string(),
        "dataValues": rng.choice(
            [data_values] * 8
            + [None, "none", "", {"dataElement": RESULT}, [5, [], *data_values]]
        ),
        "notes": [{"value": "extra"}],
    }
    return {
        "doc_id": doc_id,
        "received_at": at("12-20"),
        "body": _random_body(rng, content),
    }


def _random_reply(rng, response_id):
    uids = [
        rng.choice([None, "event1", f"event{rng.randint(1, 600)}"])
        for _ in range(rng.randint(0, 8))
    ]
    body_variants = [
        {"response": {"importSummaries": [{"reference": uid} for uid in uids]}},
        {"events": [{"event": uid} for uid in uids], "response": "ok"},
        {
            "response": [{"importSummaries": 1}],
            "events": [7, *({"event": uid} for uid in uids)],
        },
        {
            "events": {"event": "event3"},
            "response": {"importSummaries": [{"reference": uid} for uid in uids]},
        },
        {"event": "event2"},
    ]
    return {
        "response_id": response_id,
        "received_at": _random_time(rng) or at("01-01"),
        "http_status": rng.choice([200, 200, 201, 409, None]),
        "body": _random_body(rng, rng.choice(body_variants)),
    }


def _random_request(rng, request_id):
    return {
        "request_id": request_id,
        "requested_at": at("12-20"),
        "kind": rng.choice(
            ["MERGE"] * 5 + ["REPLACE"] * 3 + ["FIND", "FIND", "DELETE", "merge", None]
        ),
        "patient_uid": rng.choice(
            [None, " patient1", *[f"patient{rng.choice(_PATIENTS)}"] * 2]
        ),
        "event_id": rng.choice([None, 9999, *range(1, 9)]),
        "payload": rng.choice(
            [
                None,
                "{}",
                "[]",
                '{"cut',
                *[_random_payload(rng, rng.choice([CALL, VISIT]))] * 8,
            ]
        ),
    }


def _random_attribute_write(rng, write_id):
    return {
        "write_id": write_id,
        "written_at": _random_time(rng) or at("01-01"),
        "enrollment_id": rng.choice([None, *[_random_enrollment_id(rng)] * 12]),
        "attribute_uid": ATTRIBUTE_UIDS.get(
            rng.choice([STATUS, LIST, LIST, PHONE, None]), "unknown"
        ),
        "value": rng.choice(["CALLED", "DIED", "", None]),
    }
