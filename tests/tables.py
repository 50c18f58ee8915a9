"""Helpers for building small tracker tables and comparing results. All people and records are synthetic."""

import json
from collections import Counter
from datetime import datetime
from operator import itemgetter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from careloop import Store
from careloop.config import PROGRAM
from careloop.plain_sql import load_plain_sql
from careloop.sources.schemas import TABLE_SCHEMAS

VISIT, CALL, LAB = 1, 2, 3
STATUS, LIST, NAME, SEX, BORN, PHONE, CARD = range(11, 18)
STAMP = PROGRAM.stamp_element
RESULT = PROGRAM.result_element
REASON = PROGRAM.reason_element
SYSTOLIC = PROGRAM.systolic_element
DIASTOLIC = PROGRAM.diastolic_element

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}
_STAGE_UIDS = {VISIT: PROGRAM.visit_stage, CALL: PROGRAM.call_stage, LAB: "labStage001"}
ATTRIBUTE_UIDS = {
    STATUS: PROGRAM.status_attribute,
    LIST: PROGRAM.working_list_attribute,
    NAME: PROGRAM.full_name_attribute,
    SEX: PROGRAM.sex_attribute,
    BORN: PROGRAM.birth_date_attribute,
    PHONE: PROGRAM.phone_attribute,
    CARD: PROGRAM.card_attribute,
}


def at(text):
    """Parse an ISO date or timestamp, defaulting to 2024 for ``MM-dd`` and ``MM-dd HH:mm``. Pass None through."""
    return text and datetime.fromisoformat(
        text if text[:4].isdigit() else f"2024-{text}"
    )


def payload(values):
    """Serialize values keyed by data element UID to a JSON payload. A dict value is used as the entire cell."""
    return json.dumps(
        {
            uid: value if isinstance(value, dict) else {"value": value}
            for uid, value in values.items()
        }
    )


def event(
    event_id,
    stage_id,
    status,
    event_time=None,
    due=None,
    values=None,
    enrollment=1,
    **overrides,
):
    """Build an event row whose arrival order (``seq``) defaults to its ID."""
    row = {
        "event_id": event_id,
        "event_uid": f"event{event_id}",
        "enrollment_id": enrollment,
        "stage_id": stage_id,
        "org_unit_id": 1,
        "status": status,
        "duedate": at(due),
        "executiondate": at(event_time),
        "deleted": False,
        "created": at("06-01 08:00"),
        "lastupdated": at("06-02 09:30"),
        "payload": payload(values or {}),
        "seq": event_id,
    }
    return row | overrides


def visit(event_id, event_time, **overrides):
    return event(
        event_id, VISIT, overrides.pop("status", "COMPLETED"), event_time, **overrides
    )


def booking(event_id, due, **overrides):
    return event(
        event_id, VISIT, overrides.pop("status", "SCHEDULE"), due=due, **overrides
    )


def call(event_id, event_time, result="AGREE_TO_VISIT", reason=None, **overrides):
    values = (
        {RESULT: result}
        | ({REASON: reason} if reason else {})
        | overrides.pop("values", {})
    )
    return event(event_id, CALL, "COMPLETED", event_time, values=values, **overrides)


def change(seq, row, changed_at="06-01", op="I", old_status=None):
    """Build a CDC record with ``row`` as the event's state after the change."""
    return row | {
        "seq": seq,
        "op": op,
        "old_status": old_status,
        "changed_at": at(changed_at),
    }


def enrollment(
    enrollment_id, patient_id, status="ACTIVE", created="01-01", org_unit_id=1
):
    ids = {
        "enrollment_id": enrollment_id,
        "patient_id": patient_id,
        "org_unit_id": org_unit_id,
    }
    return ids | {"status": status, "created": at(created)}


def attribute(patient_id, attribute_id, value):
    audit_fields = {
        "created": at("02-01"),
        "lastupdated": at("02-02"),
        "storedby": "nurse",
    }
    return {
        "patient_id": patient_id,
        "attribute_id": attribute_id,
        "value": value,
    } | audit_fields


def write_table(path, table, rows):
    """Write rows keyed by short column name to a single Parquet file. Missing columns are null."""
    schema = TABLE_SCHEMAS[table]
    columns = {
        source_name: pa.array(
            [row.get(short_name) for row in rows],
            _ARROW_TYPES[schema.columns[source_name]],
        )
        for source_name, short_name in schema.short_names.items()
    }
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def write_tables(directory, **tables):
    """Write all tracker tables, defaulting to nine patients that each have an enrollment with the same ID."""
    defaults = {
        "program_stages": [
            {"stage_id": key, "stage_uid": uid} for key, uid in _STAGE_UIDS.items()
        ],
        "attribute_types": [
            {"attribute_id": key, "attribute_uid": uid}
            for key, uid in ATTRIBUTE_UIDS.items()
        ],
        "org_units": [{"org_unit_id": 1, "org_unit_uid": "unit1"}],
        "patients": [
            {"patient_id": n, "patient_uid": f"patient{n}"} for n in range(1, 10)
        ],
        "enrollments": [enrollment(n, n) for n in range(1, 10)],
    }
    for table in TABLE_SCHEMAS:
        write_table(
            Path(directory) / f"{table}.parquet",
            table,
            (defaults | tables).get(table, []),
        )
    return str(directory)


def run_sql(source, query):
    """Run a DuckDB query against the tracker's Parquet files."""
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        if (path := Path(source) / f"{table}.parquet").exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
    return connection.execute(query)


def to_multiset(rows):
    """Convert rows to a multiset for order-independent comparison, rounding floats to nine decimal places."""
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


def assert_matches_plain_sql(result, job, source):
    expected = run_sql(source, load_plain_sql(job))
    assert result.columns == [column[0] for column in expected.description]
    assert to_multiset(result.collect()) == to_multiset(expected.fetchall())


def collect_as_dict(df, key, *columns):
    """Collect a DataFrame into a dict mapping its unique key to a column value, or a tuple for multiple columns."""
    rows = df.collect()
    values_by_key = {row[key]: itemgetter(*columns)(row) for row in rows}
    assert len(values_by_key) == len(rows), f"{key} is not unique"
    return values_by_key


def read_published_rows(spark, location, table):
    """Return the rows of a published table as a multiset."""
    return to_multiset(Store(spark, location).read(table).collect())


def read_published_payloads(spark, location, table="tracker_events"):
    """Return the parsed payload of each published event, keyed by event ID."""
    raw_payloads = collect_as_dict(
        Store(spark, location).read(table), "event_id", "payload"
    )
    return {event_id: json.loads(text) for event_id, text in raw_payloads.items()}
