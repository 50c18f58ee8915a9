"""Filtered, enriched and flattened event views for analysts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, explode, lit

from careloop.config import OPEN_STATUSES, PROGRAM, Program
from careloop.functions.dates import day_of, month_of, parse_iso_timestamp
from careloop.functions.payload import (
    cell_field,
    cell_flag,
    parse_cells,
    parse_bp_reading,
)
from careloop.functions.rules import (
    has_first_call_date,
    is_attended,
    is_not_deleted,
    is_open,
    first_call_date_value,
)
from careloop.operators import events as event_rows
from careloop.operators.events import (
    join_by_enrollment,
    join_by_patient,
    with_identifiers,
)
from careloop.sources.files import overwrite_folder
from careloop.sources.scratch import resolve_output_location
from careloop.sources.tracker import Source, Tracker

_FIND_RESULT_FIELDS = ("event_uid", "patient_uid", "status", "duedate", "executiondate")


def select_events(
    spark: SparkSession,
    source: Source,
    *,
    stage_uid: str = PROGRAM.visit_stage,
    statuses: Sequence[str] = OPEN_STATUSES,
    with_deleted: bool = False,
) -> DataFrame:
    """Filter events by stage and status. Defaults to open, non-deleted visits."""
    tracker = Tracker(spark, source)
    stages = tracker.code_list("program_stages")
    return event_rows.select_events(
        tracker.events, stages, stage_uid, statuses, not with_deleted
    ).select(
        "event_id", "enrollment_id", "org_unit_id", "status", "duedate", "executiondate"
    )


def find_events(
    spark: SparkSession, source: Source, *, fields: Sequence[str] = _FIND_RESULT_FIELDS
) -> DataFrame:
    """Return the given fields for events that match any FIND request by patient uid or event id."""
    tracker = Tracker(spark, source)
    requests = tracker.requests("FIND")
    requested_ids = requests.selectExpr("event_id", "true AS by_id").distinct()
    requested_patients = requests.selectExpr(
        "patient_uid", "true AS by_patient"
    ).distinct()
    patients = tracker.patients.join(requested_patients, "patient_uid", "left")
    enrollment_patients = join_by_patient(tracker.enrollments, patients, "inner")
    enrollment_patients = enrollment_patients.select(
        "enrollment_id", "patient_uid", "by_patient"
    )
    return (
        join_by_enrollment(tracker.events, enrollment_patients, "left")
        .join(requested_ids, "event_id", "left")
        .where("by_patient OR by_id")
        .fillna({"by_patient": False, "by_id": False})
        .select("event_id", "by_patient", "by_id", *fields)
    )


def resolve_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich every event with its patient, enrollment, stage and org unit identifiers."""
    return join_event_identifiers(Tracker(spark, source)).select(
        "event_id",
        "enrollment_id",
        "stage_uid",
        "org_unit_uid",
        "patient_id",
        "patient_uid",
        "enrollment_status",
        "enrollment_created",
    )


def decode_data_values(spark: SparkSession, source: Source) -> DataFrame:
    """Explode event payloads into a long-format table with one row per data value."""
    events = Tracker(spark, source).events
    return events.select(
        "event_id", explode(parse_cells("payload")).alias("element", "cell")
    ).select(
        "event_id",
        "element",
        cell_field("cell", "value").alias("value"),
        parse_iso_timestamp(cell_field("cell", "created")).alias("cell_created"),
        parse_iso_timestamp(cell_field("cell", "lastUpdated")).alias("cell_updated"),
        cell_flag("cell", "providedElsewhere").alias("provided_elsewhere"),
    )


def flatten_visits(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    program: Program = PROGRAM,
) -> DataFrame:
    """Write non-deleted visits as a flat, typed table with blood pressure, first-call date and date keys.

    The table is plain Parquet in ``output/visits``, partitioned by ``visit_month``. A rerun overwrites
    the partitions it writes and preserves the others, except for visits that the snapshot now shows
    as deleted, skipped or in another month. Returns the table.
    """
    tracker = Tracker(spark, source, program)
    visits = tracker.visits.where(
        is_not_deleted() & (is_open() | is_attended())
    ).select(
        col("event_id").alias("visit_id"),
        "enrollment_id",
        "org_unit_id",
        "status",
        day_of("duedate").alias("due_day"),
        day_of("executiondate").alias("visit_day"),
        month_of("executiondate").alias("visit_month"),
        parse_bp_reading("payload", program.systolic_element).alias("systolic"),
        parse_bp_reading("payload", program.diastolic_element).alias("diastolic"),
        has_first_call_date(program).alias("has_stamp"),
        day_of(parse_iso_timestamp(first_call_date_value(program))).alias("stamp_day"),
    )
    location = resolve_output_location(spark, output)
    stale_partitions, rows_to_write = [], visits
    if (location / "visits").exists():
        existing = spark.read.schema(visits.schema).parquet((location / "visits").path)
        snapshot_ids = tracker.visits.selectExpr("event_id AS visit_id")
        stale_months = _collect_month_partitions(
            existing.join(snapshot_ids, "visit_id", "left_semi")
        ) - _collect_month_partitions(visits)
        stale_partitions = [f"visit_month={month}" for month in stale_months]
        rows_to_write = visits.unionByName(
            existing.where(_month_partition_value().isin(*stale_months)).join(
                snapshot_ids, "visit_id", "left_anti"
            )
        )
    # Rebalance to avoid small files while still splitting months that are too large for one task.
    writer = (
        rows_to_write.hint("rebalance", "visit_month")
        .write.format("parquet")
        .partitionBy("visit_month")
    )
    output_path = overwrite_folder(
        writer, location, "visits", by_partition=True, outdated=stale_partitions
    )
    return spark.read.schema(visits.schema).parquet(output_path).select(visits.columns)


def join_event_identifiers(
    tracker: Tracker, events: DataFrame | None = None
) -> DataFrame:
    """Join patient, enrollment, stage and org unit identifiers onto ``events`` (the snapshot by default)."""
    return with_identifiers(
        tracker.events if events is None else events,
        tracker.enrollments,
        tracker.patients,
        tracker.code_list("program_stages"),
        tracker.code_list("org_units"),
    )


def _month_partition_value() -> Column:
    """Return ``visit_month`` as Spark formats it in a partition directory name."""
    return coalesce(
        col("visit_month").cast("string"), lit("__HIVE_DEFAULT_PARTITION__")
    )


def _collect_month_partitions(visits: DataFrame) -> set[str]:
    return {
        row[0] for row in visits.select(_month_partition_value()).distinct().collect()
    }
