"""Schema definitions for all tracker tables.

Files keep the tracker's original column names, so one job's output can be the next job's input.
The library uses short column names internally.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

_SHORT_NAMES = {
    "programstageinstanceid": "event_id",
    "programinstanceid": "enrollment_id",
    "programstageid": "stage_id",
    "trackedentityinstanceid": "patient_id",
    "trackedentityattributeid": "attribute_id",
    "organisationunitid": "org_unit_id",
    "parentid": "parent_id",
    "eventdatavalues": "payload",
}


class SchemaError(ValueError):
    """Raised when a table does not match its declared columns, types or unique key."""


@dataclass(frozen=True)
class TableSchema:
    """A table's stored column names and types, its primary key in short names, and its ``uid`` column alias."""

    columns: dict[str, str]
    key: tuple[str, ...]
    uid_name: str = "uid"

    @property
    def ddl(self) -> str:
        """The stored schema as a DDL string for a DataFrame reader."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    @property
    def short_names(self) -> dict[str, str]:
        """The mapping from each stored column name to its internal short name."""
        aliases = _SHORT_NAMES | {"uid": self.uid_name}
        return {name: aliases.get(name, name) for name in self.columns}

    def from_stored(self, df: DataFrame) -> DataFrame:
        """Rename stored columns to their short names."""
        return _rename_columns(df, self.short_names)

    def to_stored(self, df: DataFrame) -> DataFrame:
        """Rename columns from their short names back to their stored names."""
        return _rename_columns(
            df, {short: stored for stored, short in self.short_names.items()}
        )

    def check(self, table: str, actual_schema: StructType) -> None:
        """Validate a schema, raising a :class:`SchemaError` that lists all missing columns and type mismatches."""
        actual_types = {
            field.name.lower(): field.dataType.simpleString() for field in actual_schema
        }
        errors = [
            (
                f"column {col} is {actual_types[col]}, not {dtype}"
                if col in actual_types
                else f"column {col} is missing"
            )
            for col, dtype in self.columns.items()
            if actual_types.get(col) != dtype
        ]
        if errors:
            raise SchemaError(f"table {table}: {'; '.join(errors)}")


def _rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    return df.toDF(*(mapping.get(name, name) for name in df.columns))


_EVENT_COLUMN_TYPES = {
    "programstageinstanceid": "bigint",
    "uid": "string",
    "programinstanceid": "bigint",
    "programstageid": "bigint",
    "organisationunitid": "bigint",
    "status": "string",
    "duedate": "timestamp_ntz",
    "executiondate": "timestamp_ntz",
    "deleted": "boolean",
    "created": "timestamp_ntz",
    "lastupdated": "timestamp_ntz",
    "storedby": "string",
    "eventdatavalues": "string",
}

# The event schema in the relational database, which has no log position (seq).
STORED_EVENT_SCHEMA = TableSchema(
    _EVENT_COLUMN_TYPES, key=("event_id",), uid_name="event_uid"
)

TABLE_SCHEMAS = {
    "tracker_events": TableSchema(
        _EVENT_COLUMN_TYPES | {"seq": "bigint"}, key=("event_id",), uid_name="event_uid"
    ),
    "event_changes": TableSchema(
        {
            "seq": "bigint",
            "op": "string",
            "old_status": "string",
            "changed_at": "timestamp_ntz",
        }
        | _EVENT_COLUMN_TYPES,
        key=("seq",),
        uid_name="event_uid",
    ),
    "enrollments": TableSchema(
        {
            "programinstanceid": "bigint",
            "trackedentityinstanceid": "bigint",
            "organisationunitid": "bigint",
            "status": "string",
            "created": "timestamp_ntz",
        },
        key=("enrollment_id",),
    ),
    "patients": TableSchema(
        {
            "trackedentityinstanceid": "bigint",
            "uid": "string",
            "organisationunitid": "bigint",
            "created": "timestamp_ntz",
        },
        key=("patient_id",),
        uid_name="patient_uid",
    ),
    "attribute_values": TableSchema(
        {
            "trackedentityinstanceid": "bigint",
            "trackedentityattributeid": "bigint",
            "value": "string",
            "created": "timestamp_ntz",
            "lastupdated": "timestamp_ntz",
            "storedby": "string",
        },
        key=("patient_id", "attribute_id"),
    ),
    "program_stages": TableSchema(
        {"programstageid": "bigint", "uid": "string", "code": "string"},
        key=("stage_id",),
        uid_name="stage_uid",
    ),
    "attribute_types": TableSchema(
        {"trackedentityattributeid": "bigint", "uid": "string", "code": "string"},
        key=("attribute_id",),
        uid_name="attribute_uid",
    ),
    "org_units": TableSchema(
        {
            "organisationunitid": "bigint",
            "uid": "string",
            "shortname": "string",
            "parentid": "bigint",
        },
        key=("org_unit_id",),
        uid_name="org_unit_uid",
    ),
    "event_documents": TableSchema(
        {"doc_id": "bigint", "received_at": "timestamp_ntz", "body": "string"},
        key=("doc_id",),
    ),
    "api_responses": TableSchema(
        {
            "response_id": "bigint",
            "received_at": "timestamp_ntz",
            "http_status": "int",
            "body": "string",
        },
        key=("response_id",),
    ),
    "event_requests": TableSchema(
        {
            "request_id": "bigint",
            "requested_at": "timestamp_ntz",
            "kind": "string",
            "patient_uid": "string",
            "programstageinstanceid": "bigint",
            "eventdatavalues": "string",
        },
        key=("request_id",),
    ),
    "attribute_writes": TableSchema(
        {
            "write_id": "bigint",
            "written_at": "timestamp_ntz",
            "programinstanceid": "bigint",
            "attribute_uid": "string",
            "value": "string",
        },
        key=("write_id",),
    ),
}
TABLE_SCHEMAS["imported_events"] = TABLE_SCHEMAS["tracker_events"]

# Short names of the columns shared by events and change records, and of the attribute value columns.
EVENT_COLUMNS = list(STORED_EVENT_SCHEMA.short_names.values())
ATTRIBUTE_COLUMNS = list(TABLE_SCHEMAS["attribute_values"].short_names.values())
