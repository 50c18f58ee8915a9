"""Operators for each patient's working-list state: upcoming visit, overdue pending a call, or called."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from careloop.config import CALLED, LIST_STATES, OVERDUE_PENDING_CALL, UPCOMING_VISIT
from careloop.functions.dates import moment
from careloop.functions.rules import is_due, is_insert, is_open, turned_overdue
from careloop.operators import attributes
from careloop.operators.events import join_by_patient, with_patient

SEED_OUTCOMES = ("inserted", "skipped", "conflict")


def list_value(is_visit: Column, is_call: Column) -> Column:
    """Return the working-list state that a change sets, or null if it sets none.

    Inserting a call sets CALLED, booking a visit sets UPCOMING_VISIT even if it is past due, and any
    event becoming overdue sets OVERDUE_PENDING_CALL.
    """
    return (
        when(is_insert() & is_call, CALLED)
        .when(is_insert() & is_visit & expr("status = 'SCHEDULE'"), UPCOMING_VISIT)
        .when(turned_overdue(), OVERDUE_PENDING_CALL)
    )


def select_list_changes(
    changes: DataFrame,
    is_visit: Column,
    is_call: Column,
    states: Sequence[str] = LIST_STATES,
) -> DataFrame:
    """Select the changes that set one of the given states, as ``seq, event_id, enrollment_id, changed_at, value``."""
    state = list_value(is_visit, is_call)
    state_changes = changes.select(
        "seq", "event_id", "enrollment_id", "changed_at", state.alias("value")
    )
    return state_changes.where(col("value").isin(*states))


def aggregate_list_changes(
    state_changes: DataFrame, enrollments: DataFrame, attribute_id: int
) -> DataFrame:
    """Aggregate the output of :func:`select_list_changes` into one attribute write per patient."""
    writes = state_changes.selectExpr(
        "*", f"{attribute_id}L AS attribute_id", "changed_at AS written_at"
    )
    return attributes.aggregate_writes(writes, enrollments)


def aggregate_open_appointments(events: DataFrame) -> DataFrame:
    """Aggregate open events per enrollment into ``n_open`` and ``max_duedate``, which masks earlier missed ones."""
    by_enrollment = events.where(is_open()).groupBy("enrollment_id")
    return by_enrollment.agg(
        expr("count(*) AS n_open"), expr("max(duedate) AS max_duedate")
    )


def filter_due_appointments(appointments: DataFrame, as_of: datetime) -> DataFrame:
    """Keep enrollments whose latest open appointment is due."""
    return appointments.where(is_due("max_duedate", as_of))


def get_due_enrollments(
    events: DataFrame, enrollments: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the due enrollments that have a patient, with ``n_open`` and ``max_duedate``."""
    due_appointments = filter_due_appointments(
        aggregate_open_appointments(events), as_of
    )
    return due_appointments.join(
        enrollments.where("patient_id IS NOT NULL"), "enrollment_id"
    )


def active(enrollments: DataFrame) -> DataFrame:
    """Keep active enrollments, i.e. those neither completed nor cancelled."""
    return enrollments.where("status = 'ACTIVE'")


def filter_by_active_enrollment(df: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Keep rows whose enrollment is active."""
    return df.join(active(enrollments), "enrollment_id", "left_semi")


def filter_by_attribute(
    df: DataFrame, enrollments: DataFrame, attribute_values: DataFrame
) -> DataFrame:
    """Keep rows whose patient appears in ``attribute_values``, even with a null value, and add ``patient_id``."""
    return with_patient(df, join_by_patient(enrollments, attribute_values, "left_semi"))


def filter_missing_attribute_value(
    candidates: DataFrame, attribute_values: DataFrame
) -> DataFrame:
    """Keep enrollments whose patient's attribute value is missing or null."""
    return join_by_patient(
        candidates,
        attribute_values.where("value IS NOT NULL").select("patient_id"),
        "left_anti",
    )


def classify_seed_candidates(candidates: DataFrame, worklist: DataFrame) -> DataFrame:
    """Add the ``outcome`` of the initial load for each candidate's patient.

    An existing row with a null value is a ``conflict``: it is not updated, but still blocks the insert.
    """
    existing = worklist.selectExpr(
        "patient_id", "IF(value IS NULL, 'conflict', 'skipped') AS outcome"
    )
    return candidates.join(existing, "patient_id", "left").fillna(
        {"outcome": "inserted"}
    )


def build_seed_rows(
    worklist: DataFrame, due_enrollments: DataFrame, attribute_id: int, as_of: datetime
) -> DataFrame:
    """Build working-list rows for the patients in ``due_enrollments`` who do not have one yet."""
    return attributes.get_rows_to_insert(
        worklist, _build_overdue_writes(due_enrollments, attribute_id), as_of
    )


def reset_to_overdue(
    worklist: DataFrame, due_enrollments: DataFrame, attribute_id: int, as_of: datetime
) -> DataFrame:
    """Reset working-list patients in ``due_enrollments`` to overdue, even if they were called or have died."""
    writes = _build_overdue_writes(due_enrollments, attribute_id).withColumn(
        "written_at", moment(as_of)
    )
    return attributes.update(worklist, writes, touch=lit(True)).withColumnRenamed(
        "updated", "swept"
    )


def _build_overdue_writes(due_enrollments: DataFrame, attribute_id: int) -> DataFrame:
    patients = due_enrollments.select("patient_id").distinct()
    return patients.selectExpr(
        "patient_id",
        f"{attribute_id}L AS attribute_id",
        f"'{OVERDUE_PENDING_CALL}' AS value",
    )
