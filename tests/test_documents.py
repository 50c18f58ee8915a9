"""Tests for importing and exporting web API documents. The malformed bodies are synthetic."""

import json
from pathlib import Path

from careloop import Store
from careloop.config import PROGRAM
from careloop.plain_sql import add_shared_definitions
from careloop.plans.exchange.documents import (
    export_events,
    import_events,
    stamp_posted_calls,
)
from careloop.plans.exchange.replies import quarantine_invalid_json
from careloop.sources.tracker import Tracker
from tests.tables import (
    RESULT,
    STAMP,
    SYSTOLIC,
    VISIT,
    at,
    booking,
    collect_as_dict,
    read_published_payloads,
    run_sql,
    visit,
)


def make_document(doc_id, body=None, **fields):
    content = {
        "programStage": PROGRAM.call_stage,
        "trackedEntityInstance": "patient1",
        "orgUnit": "unit1",
    } | fields
    return {
        "doc_id": doc_id,
        "received_at": at("12-20"),
        "body": json.dumps(content) if body is None else body,
    }


def read_lines(*folders):
    files = [file for folder in folders for file in Path(folder).glob("part-*")]
    return [line for file in files for line in file.read_text().splitlines()]


def test_exported_documents_match_source_events(spark, odd_source, output):
    exported = export_events(spark, odd_source, output).collect()
    assert sorted(read_lines(f"{output}/documents")) == sorted(
        row.document for row in exported
    )

    parsed = []
    for row in exported:
        document = json.loads(row.document)
        uids = [
            document.get(name)
            for name in (
                "event",
                "programStage",
                "trackedEntityInstance",
                "orgUnit",
                "status",
            )
        ]
        values = [
            (entry["dataElement"], entry.get("value"))
            for entry in document["dataValues"]
        ]
        parsed.append(
            (
                row.event_id,
                *uids,
                at(document.get("eventDate")),
                at(document.get("dueDate")),
                values,
            )
        )
    assert parsed == [row[:-1] for row in exported]

    reference_query = """
        SELECT event_id, event_uid, stage_uid, patient_uid, o.uid, status, executiondate, duedate,
               coalesce((SELECT list((element, value) ORDER BY element) FROM event_cell c WHERE c.seq = e.seq), [])
        FROM event e LEFT JOIN patient USING (patient_id) LEFT JOIN org_units o ON organisationunitid = org_unit_id
        WHERE is_live"""
    assert sorted(parsed) == sorted(
        run_sql(odd_source, add_shared_definitions(reference_query)).fetchall()
    )


def test_export_overwrites_previous_output_and_round_trips(spark, source, output):
    export_events(
        spark, source(tracker_events=[visit(n, "03-01") for n in range(5)]), output
    )
    values = {
        "note": 'two\nlines, "quoted" \\ é😀\u2028',
        SYSTOLIC: "150",
        RESULT: None,
    }
    export_events(
        spark,
        source(
            tracker_events=[
                visit(9, "03-10 02:30:00.000001", due="03-09", values=values)
            ]
        ),
        output,
    )
    (line,) = read_lines(f"{output}/documents")

    (row,) = import_events(
        spark, source(event_documents=[make_document(1, line)]), output
    ).collect()
    assert (row.stage_id, row.status) == (VISIT, "COMPLETED")
    assert (row.executiondate, row.duedate) == (
        at("03-10 02:30:00.000001"),
        at("03-09"),
    )
    (imported,) = read_published_payloads(spark, output, "imported_events").values()
    assert {element: cell["value"] for element, cell in imported.items()} == values


def test_import_preserves_number_formatting_and_quarantines_raw_bodies(
    spark, source, output
):
    entries = [5, {"dataElement": SYSTOLIC, "value": "NUMBER"}]
    valid_body = make_document(1, dataValues=entries)["body"].replace(
        '"NUMBER"', "120.50"
    )
    documents = [
        make_document(1, valid_body),
        make_document(2, valid_body + "}"),
        make_document(3, eventDate=20240101),
        make_document(4, orgUnit=["unit1"]),
    ]
    result_df = import_events(spark, source(event_documents=documents), output)

    assert collect_as_dict(result_df, "doc_id", "error", "systolic") == {
        1: (None, "120.50"),
        2: ("invalid_json", None),
        3: ("bad_date", None),
        4: ("unknown_org_unit", None),
    }
    quarantined = collect_as_dict(
        Store(spark, output).read("rejected_documents"), "doc_id", "body"
    )
    assert quarantined == {
        document["doc_id"]: document["body"] for document in documents[1:]
    }


def test_import_uses_last_value_for_duplicate_json_keys(spark, source):
    entry = f'{{"dataElement": "{SYSTOLIC}", "value": 110, "value": 120}}'
    body = (
        f'{{"dataValues": [{entry}], "status": "ACTIVE", "status": "COMPLETED", '
        + make_document(1)["body"][1:]
    )
    result_df = import_events(spark, source(event_documents=[make_document(1, body)]))
    assert collect_as_dict(result_df, "doc_id", "error", "status", "systolic") == {
        1: (None, "COMPLETED", "120")
    }


def test_posted_call_is_stamped_on_overdue_visit_document(spark, source, output):
    def make_call_fields(call_result):
        return {
            "eventDate": "2024-04-11",
            "dataValues": [{"dataElement": RESULT, "value": call_result}],
        }

    documents = [
        make_document(2, **make_call_fields("REMIND_TO_CALL")),
        make_document(1, **make_call_fields("AGREE_TO_VISIT")),
    ]
    documents += [
        make_document(3),
        make_document(4, "<html>"),
        make_document(5, programStage=PROGRAM.visit_stage),
    ]
    tracker = source(
        tracker_events=[visit(1, "03-10"), booking(2, "04-10")],
        event_documents=documents,
    )
    stamp_posted_calls(spark, tracker, output)

    store = Store(spark, output)
    (visit_document,) = map(
        json.loads, read_lines(*store.folders("stamped_visit_documents"))
    )
    assert (visit_document["event"], visit_document["status"]) == ("event2", "SCHEDULE")
    values = {
        entry["dataElement"]: entry["value"] for entry in visit_document["dataValues"]
    }
    assert values == {STAMP: "2024-04-11T00:00:00", RESULT: "AGREE_TO_VISIT"}
    assert Tracker(spark, [output, tracker]).calls.count() == 2
    assert collect_as_dict(store.read("rejected_calls"), "doc_id", "error") == {
        3: "undated_call",
        4: "invalid_json",
    }


def test_responses_are_split_into_valid_and_quarantined(spark, source, output):
    responses = [
        {"response_id": n, "received_at": at("12-20"), "body": body}
        for n, body in enumerate(["{}", "{", None])
    ]
    quarantine_invalid_json(spark, source(api_responses=responses * 2), output)
    store = Store(spark, output)
    assert collect_as_dict(store.read("valid_replies"), "response_id", "body") == {
        0: "{}"
    }
    assert collect_as_dict(
        store.read("quarantined_replies"), "response_id", "raw_body"
    ) == {1: "{", 2: None}
