"""Jobs that rewrite the events table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    explode_outer,
    isnotnull,
    sort_array,
    zeroifnull,
)

from careloop.config import PROGRAM, SNAPSHOT_AT, Program
from careloop.functions.json_text import json_type
from careloop.functions.payload import (
    cell_count,
    cell_field,
    parse_cells,
    data_value,
    merge_payload_list,
    split_payload,
)
from careloop.functions.rules import call_result, changed_since
from careloop.operators.documents import count_imported
from careloop.operators.events import (
    join_by_enrollment,
    join_by_patient,
    patch_payloads,
    replace_payloads,
    reset_overdue,
)
from careloop.operators.feed import latest_changes
from careloop.operators.keyed import count_by_value, latest_per_key
from careloop.sources.schemas import EVENT_COLUMNS
from careloop.sources.scratch import materialize
from careloop.sources.store import Store
from careloop.sources.tracker import Source, Tracker


def normalize_overdue(
    spark: SparkSession, source: Source, *, program: Program = PROGRAM
) -> DataFrame:
    """Return each event's status with OVERDUE reset to SCHEDULE, both for visits only and for all stages."""
    tracker = Tracker(spark, source, program)
    return tracker.events.select(
        "event_id",
        col("status").alias("old_status"),
        reset_overdue(tracker.is_visit).alias("status_visits_only"),
        reset_overdue().alias("status_all_stages"),
        "duedate",
        "lastupdated",
    )


def update_event_payloads(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    program: Program = PROGRAM,
) -> DataFrame:
    """Apply REPLACE requests, overwriting each event's entire payload with its latest valid request.

    Publishes ``tracker_events``, and returns every event with the request applied to it, if any.
    """
    tracker = Tracker(spark, source, program)
    store = Store(spark, output)
    latest_requests = materialize(
        latest_per_key(
            _get_payload_requests(tracker, "REPLACE"), ["event_id"], ["request_id"]
        )
    )
    updated_events = replace_payloads(
        tracker.events.join(latest_requests, "event_id", "left_semi"), latest_requests
    )
    events = tracker.revise(
        store,
        "tracker_events",
        replace_payloads(tracker.events, latest_requests),
        updated_events,
    )
    store.publish()

    payload_cols = {
        "n_cells": cell_count("payload"),
        "result": call_result(program),
        "systolic": data_value("payload", program.systolic_element),
    }
    report = events.withColumns(payload_cols).join(latest_requests, "event_id", "left")
    return report.select(
        "event_id", "request_id", *payload_cols, "status", "lastupdated"
    )


def merge_payloads(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Apply MERGE requests, upserting whole cells by element with last-write-wins semantics.

    Requests are deduplicated per element first, so events with many requests stay cheap to merge.
    Publishes ``tracker_events``, and returns the cells of the patched events with their origin.
    """
    tracker = Tracker(spark, source)
    store = Store(spark, output)
    request_cells = _get_payload_requests(tracker, "MERGE").select(
        "event_id",
        "request_id",
        explode_outer(split_payload("patch")).alias("element", "patch"),
    )
    latest_cells = materialize(
        latest_per_key(request_cells, ["event_id", "element"], ["request_id"])
    )
    element_patches = sort_array(collect_list("patch"))
    patches = latest_cells.groupBy("event_id").agg(
        merge_payload_list(element_patches).alias("patch")
    )
    events = store.replace("tracker_events", patch_payloads(tracker.events, patches))
    store.publish()

    return (
        events.join(latest_cells, "event_id", "left_semi")
        .select("event_id", explode(parse_cells("payload")).alias("element", "cell"))
        .join(latest_cells, ["event_id", "element"], "left")
        .select(
            "event_id",
            "element",
            "request_id",
            cell_field("cell", "value").alias("value"),
            cell_field("cell", "created").alias("cell_created"),
            cell_field("cell", "storedBy").alias("stored_by"),
        )
    )


def delete_patient_events(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Apply DELETE requests, removing all events of the requested patients.

    Publishes ``tracker_events`` and ``deletions``, which records whether each requested uid matched
    a patient and how many events were deleted. Returns the remaining events.
    """
    tracker = Tracker(spark, source)
    store = Store(spark, output)
    uids = tracker.requests("DELETE").select("patient_uid").distinct()
    target_patients = materialize(
        uids.join(
            tracker.patients.select("patient_uid", "patient_id"), "patient_uid", "left"
        )
    )
    target_enrollments = materialize(
        join_by_patient(
            tracker.enrollments.select("patient_id", "enrollment_id"),
            target_patients,
            "inner",
        )
    )
    remaining_events = join_by_enrollment(
        tracker.events, target_enrollments, "left_anti"
    )
    events = store.replace(
        "tracker_events", remaining_events.select(tracker.events.columns)
    )
    deleted_counts = (
        tracker.events.groupBy("enrollment_id")
        .count()
        .join(target_enrollments, "enrollment_id")
    )
    deletions = store.replace(
        "deletions",
        target_patients.unionByName(deleted_counts, allowMissingColumns=True)
        .groupBy("patient_uid", isnotnull("patient_id").alias("matched"))
        .agg(zeroifnull(F.sum("count")).alias("n_removed")),
    )
    totals = deletions.selectExpr(
        "zeroifnull(sum(n_removed)) AS removed",
        "count_if(NOT matched) AS unmatched_uids",
    )
    store.publish(**totals.first().asDict())
    return events.select(
        "event_id",
        "enrollment_id",
        "status",
        "deleted",
        "lastupdated",
        cell_count("payload").alias("n_cells"),
    )


def merge_event_changes(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    snapshot_at: datetime = SNAPSHOT_AT,
) -> DataFrame:
    """Upsert each event's latest change since ``snapshot_at`` into the snapshot.

    Existing events keep their arrival order (``seq``). Publishes ``tracker_events``, and returns every
    event with its outcome.
    """
    tracker = Tracker(spark, source)
    store = Store(spark, output)
    upserts = materialize(
        latest_changes(tracker.changes.where(changed_since(snapshot_at)))
        .join(tracker.events.select("event_id", "seq"), "event_id", "left")
        .selectExpr(
            *EVENT_COLUMNS,
            f"coalesce(seq, first_seq + {count_imported(tracker.events)}) AS seq",
            "IF(seq IS NULL, 'inserted', 'updated') AS outcome",
        )
    )
    unchanged_events = tracker.events.join(upserts, "event_id", "left_anti")
    events = store.replace(
        "tracker_events", unchanged_events.unionByName(upserts.drop("outcome"))
    )
    store.publish(**count_by_value(upserts, "outcome", ["inserted", "updated"]))

    return (
        events.withColumn("n_cells", cell_count("payload"))
        .join(upserts.select("event_id", "outcome"), "event_id", "left")
        .fillna({"outcome": "kept"})
        .select(
            "event_id",
            "outcome",
            "enrollment_id",
            "status",
            "duedate",
            "executiondate",
            "deleted",
            "lastupdated",
            "n_cells",
        )
    )


def _get_payload_requests(tracker: Tracker, request_type: str) -> DataFrame:
    valid_requests = tracker.requests(request_type).where(
        isnotnull("event_id") & (json_type("payload") == "object")
    )
    return valid_requests.selectExpr("event_id", "request_id", "payload AS patch")
