"""Jobs that process patient deaths and transfers reported in reminder calls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from careloop.config import PROGRAM, Program
from careloop.functions.rules import is_attended, has_event_time, is_not_deleted
from careloop.operators.events import join_by_enrollment, join_by_patient, with_patient
from careloop.operators.keyed import latest_per_key
from careloop.operators.status import removals, reported_statuses, set_statuses
from careloop.sources.store import Store
from careloop.sources.tracker import Source, Tracker


def apply_patient_status(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    program: Program = PROGRAM
) -> DataFrame:
    """Mark patients as dead or transferred based on the outcomes of removal calls.

    The most recently received such call takes precedence, even over a reported death. Only existing status
    rows are updated. Publishes ``attribute_values`` and ``reported_statuses``, and returns every status row.
    """
    tracker = Tracker(spark, source, program)
    store = Store(spark, output)
    status_updates = store.replace(
        "reported_statuses",
        reported_statuses(tracker.calls, tracker.enrollments, program),
    )
    statuses = set_statuses(tracker.status_rows, status_updates)
    values = tracker.with_attribute_rows(program.status_attribute, statuses)
    tracker.revise(
        store, "attribute_values", values, statuses.where("NOT value <=> old_value")
    )
    store.publish()
    return statuses.select(
        "patient_id", "old_value", "value", "call_id", "lastupdated", "storedby"
    )


def removal_calls(
    spark: SparkSession, source: Source, *, program: Program = PROGRAM
) -> DataFrame:
    """Return calls that removed a patient from the overdue list, with the reason and implied status."""
    tracker = Tracker(spark, source, program)
    return with_patient(
        removals(tracker.calls, program),
        tracker.enrollments,
        "left",
        like=tracker.calls,
    ).selectExpr(
        "event_id AS call_id",
        "patient_id",
        "executiondate AS call_at",
        "reason",
        "implied_status",
    )


def visits_after_removal(
    spark: SparkSession, source: Source, *, program: Program = PROGRAM
) -> DataFrame:
    """Find patients who attended a visit after the latest call that reported them dead or transferred."""
    tracker = Tracker(spark, source, program)
    status_reports = (
        removals(tracker.calls.where(is_not_deleted() & has_event_time()), program)
        .where("implied_status IS NOT NULL")
        .selectExpr(
            "enrollment_id",
            "event_id AS call_id",
            "implied_status",
            "executiondate AS removed_at",
        )
    )
    order_by = ["removed_at", "call_id"]
    latest_per_enrollment = with_patient(
        latest_per_key(status_reports, ["enrollment_id"], order_by), tracker.enrollments
    )
    latest_per_patient = latest_per_key(
        latest_per_enrollment.drop("enrollment_id"), ["patient_id"], order_by
    )
    enrollment_removals = join_by_patient(
        tracker.enrollments.select("patient_id", "enrollment_id"),
        latest_per_patient,
        "inner",
    )
    return (
        join_by_enrollment(
            tracker.visits.where(is_not_deleted() & is_attended()),
            enrollment_removals,
            "inner",
        )
        .where("executiondate > removed_at")
        .groupBy("patient_id", "call_id", "implied_status", "removed_at")
        .agg(
            count("*").alias("n_visits"), F.min("executiondate").alias("first_visit_at")
        )
    )
