"""Conversion between event rows and the JSON documents of the tracker's web API."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    expr,
    get_json_object,
    greatest,
    length,
    lit,
    lpad,
    replace,
    struct,
    to_json,
    when,
)

from careloop.functions import ColumnOrName
from careloop.functions.dates import (
    parse_iso_timestamp,
    format_iso_timestamp,
    to_micros,
)
from careloop.functions.json_text import parse_entries, parse_object
from careloop.functions.payload import payload_from_list
from careloop.operators.keyed import latest_per_key, salted_join
from careloop.operators.ordered import MIN_POSITION, OrderedRows, count_before
from careloop.operators.worklist import active
from careloop.sources.scratch import materialize

EVENT_DOCUMENT_SCHEMA = """
    program string, programStage string, trackedEntityInstance string, orgUnit string,
    status string, eventDate string, dueDate string, dataValues array<string>"""
DATA_VALUE_SCHEMA = "dataElement string, value string"

IMPORT_USER = "import"
# Offset for imported event ids, far above the ids that the tracker issues.
_IMPORT_ID_RANGE = 2**62
# JSON allows these unescaped, but some readers treat them as line terminators.
_UNICODE_LINE_BREAKS = "\u0085\u2028\u2029"


def validate_documents(
    documents: DataFrame,
    stages: DataFrame,
    patients: DataFrame,
    enrollments: DataFrame,
    org_units: DataFrame,
) -> DataFrame:
    """Deduplicate and parse the documents, then resolve their uids.

    Adds ``error`` (the first rejection reason, or null) and the columns required by
    :func:`build_accepted_events`. Each document is assigned to its patient's latest active enrollment.
    """
    parsed = documents.dropDuplicates(["doc_id"]).withColumn(
        "sent", parse_object("body", EVENT_DOCUMENT_SCHEMA)
    )
    flattened = parsed.withColumns(
        {
            "stage_uid": col("sent.programStage"),
            "patient_uid": col("sent.trackedEntityInstance"),
            "org_unit_uid": col("sent.orgUnit"),
            "status": col("sent.status"),
            "executiondate": parse_iso_timestamp("sent.eventDate"),
            "duedate": parse_iso_timestamp("sent.dueDate"),
            "data_values": parse_entries("sent.dataValues", DATA_VALUE_SCHEMA),
        }
    )
    latest_active = latest_per_key(
        active(enrollments), ["patient_id"], ["created", "enrollment_id"]
    )
    patient_lookup = patients.join(latest_active, "patient_id", "left").select(
        "patient_uid", "patient_id", "enrollment_id"
    )
    error_expr = """
        CASE WHEN sent IS NULL THEN 'invalid_json'
             WHEN stage_id IS NULL THEN 'unknown_stage'
             WHEN patient_id IS NULL THEN 'unknown_patient'
             WHEN org_unit_id IS NULL THEN 'unknown_org_unit'
             WHEN enrollment_id IS NULL THEN 'no_active_enrollment'
             WHEN sent.eventDate IS NOT NULL AND executiondate IS NULL
               OR sent.dueDate IS NOT NULL AND duedate IS NULL THEN 'bad_date' END"""
    patient_uids = documents.select(
        "doc_id",
        get_json_object("body", "$.trackedEntityInstance").alias("patient_uid"),
    )
    return (
        salted_join(
            flattened,
            patient_lookup,
            ["patient_uid"],
            "left",
            by="doc_id",
            like=patient_uids,
        )
        .join(stages.select("stage_uid", "stage_id"), "stage_uid", "left")
        .join(org_units.select("org_unit_uid", "org_unit_id"), "org_unit_uid", "left")
        .withColumn("error", expr(error_expr))
        .drop("sent")
    )


def import_uid(doc_id: ColumnOrName) -> Column:
    """Derive a deterministic event uid by encoding the document id in base 36."""
    digits = conv(doc_id, 10, 36)
    return concat(lit("D"), lpad(digits, greatest(length(digits), lit(10)), "0"))


def document_key(event_id: str) -> Column:
    """Recover the source document id from an imported event's id."""
    return col(event_id).bitwiseXOR(_IMPORT_ID_RANGE)


def build_accepted_events(validated_documents: DataFrame) -> DataFrame:
    """Convert accepted documents to event rows. ``seq`` is assigned when they are added to the events table."""
    return validated_documents.where("error IS NULL").select(
        col("doc_id").bitwiseXOR(_IMPORT_ID_RANGE).alias("event_id"),
        import_uid("doc_id").alias("event_uid"),
        "enrollment_id",
        "stage_id",
        "org_unit_id",
        "status",
        "duedate",
        "executiondate",
        lit(False).alias("deleted"),
        col("received_at").alias("created"),
        col("received_at").alias("lastupdated"),
        lit(IMPORT_USER).alias("storedby"),
        payload_from_list("data_values", "received_at").alias("payload"),
        lit(None).cast("long").alias("seq"),
    )


def sequence_new_events(imported: DataFrame, events: DataFrame) -> DataFrame:
    """Return imported events not yet in ``events``, continuing its ``seq`` by receipt time, then document id."""
    existing_ids = events.where(is_imported()).select("event_id")
    received = coalesce(to_micros("created"), lit(MIN_POSITION)).alias("received")
    new_keys = imported.join(existing_ids, "event_id", "left_anti").select(
        "event_id", document_key("event_id").alias("doc_id"), received
    )
    tie_ranks = (
        OrderedRows.of(new_keys, ["received"], "doc_id")
        .scan(tied=count_before())
        .rows.withColumn("queue", lit(0))
    )
    ranks = (
        OrderedRows.of(materialize(tie_ranks), ["queue"], "received")
        .scan(earlier=count_before())
        .rows
    )
    max_seq = events.agg(F.max("seq")).first()[0] or 0
    seq_numbers = ranks.selectExpr(
        "event_id", f"{max_seq}L + 1 + zeroifnull(earlier) + zeroifnull(tied) AS seq"
    )
    return imported.drop("seq").join(seq_numbers, "event_id")


def is_imported() -> Column:
    """Return whether the event was imported from a document."""
    return (col("event_id") >= _IMPORT_ID_RANGE) | (col("event_id") < -_IMPORT_ID_RANGE)


def count_imported(events: DataFrame) -> int:
    """Count imported events. Change feed events are offset by this count in the arrival order."""
    return events.where(is_imported()).count()


def event_sort_key() -> Column:
    """Build a sort key that orders the tracker's own events by id, followed by imported events in arrival order."""
    return when(is_imported(), _IMPORT_ID_RANGE + col("seq")).otherwise(col("event_id"))


def rejected_documents(validated_documents: DataFrame) -> DataFrame:
    """Return the rejected documents with their raw body and rejection reason."""
    return validated_documents.where("error IS NOT NULL").select(
        "doc_id", "received_at", "body", "error"
    )


def document() -> Column:
    """Serialize an event as one line of JSON. Requires the uid columns and ``data_values``, the payload as a list."""
    fields = struct(
        col("event_uid").alias("event"),
        col("stage_uid").alias("programStage"),
        col("patient_uid").alias("trackedEntityInstance"),
        col("org_unit_uid").alias("orgUnit"),
        "status",
        format_iso_timestamp("executiondate").alias("eventDate"),
        format_iso_timestamp("duedate").alias("dueDate"),
        col("data_values").alias("dataValues"),
    )
    line = to_json(fields)
    for separator in _UNICODE_LINE_BREAKS:
        line = replace(line, lit(separator), lit(f"\\u{ord(separator):04x}"))
    return line
