"""Filtering, enriching and updating event rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, when

from careloop.functions.payload import merge_payloads
from careloop.functions.rules import is_not_deleted
from careloop.operators.keyed import salted_join


def select_events(
    events: DataFrame,
    stages: DataFrame,
    stage_uid: str,
    statuses: Sequence[str] | None = None,
    exclude_deleted: bool = False,
) -> DataFrame:
    """Return a stage's events, optionally filtered by status and deletion flag. An unknown uid matches nothing."""
    if statuses is not None:
        events = events.where(col("status").isin(*statuses))
    if exclude_deleted:
        events = events.where(is_not_deleted())
    return events.join(
        stages.where(col("stage_uid") == stage_uid), "stage_id", "left_semi"
    )


def with_patient(
    df: DataFrame,
    enrollments: DataFrame,
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Add ``patient_id`` by joining to enrollments.

    Rows without a patient are dropped; ``how="left"`` keeps them and ``"left_anti"`` returns only them.
    Unless ``df`` is already aggregated per enrollment, pass its source table as ``like`` so that
    hot enrollments are salted by ``seq``.
    """
    patient_lookup = enrollments.where("patient_id IS NOT NULL").select(
        "enrollment_id", "patient_id"
    )
    if like is None:
        return df.join(patient_lookup, "enrollment_id", how)
    return join_by_enrollment(df, patient_lookup, how, like)


def join_by_enrollment(
    df: DataFrame, lookup: DataFrame, how: str, like: DataFrame | None = None
) -> DataFrame:
    """Join events or changes to a table with one row per enrollment, salting catch-all enrollments."""
    return salted_join(df, lookup, ["enrollment_id"], how, by="seq", like=like)


def join_by_patient(enrollments: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
    """Join enrollments to a table with few rows per patient, salting catch-all and null patient ids."""
    return salted_join(enrollments, lookup, ["patient_id"], how, by="enrollment_id")


def with_identifiers(
    events: DataFrame,
    enrollments: DataFrame,
    patients: DataFrame,
    stages: DataFrame,
    org_units: DataFrame,
) -> DataFrame:
    """Add the stage, org unit and patient uids and the enrollment details, with nulls where unmatched."""
    enrollment_details = join_by_patient(
        enrollments, patients.select("patient_id", "patient_uid"), "left"
    ).selectExpr(
        "enrollment_id",
        "patient_id",
        "patient_uid",
        "status AS enrollment_status",
        "created AS enrollment_created",
    )
    return (
        join_by_enrollment(events, enrollment_details, "left")
        .join(stages.select("stage_id", "stage_uid"), "stage_id", "left")
        .join(org_units.select("org_unit_id", "org_unit_uid"), "org_unit_id", "left")
    )


def reset_overdue(scope: Column | None = None) -> Column:
    """Return the status with OVERDUE reset to SCHEDULE, for all events or only those matching ``scope``."""
    is_overdue = expr("status = 'OVERDUE'")
    return when(
        is_overdue if scope is None else is_overdue & scope, "SCHEDULE"
    ).otherwise(col("status"))


def replace_payloads(events: DataFrame, patches: DataFrame) -> DataFrame:
    """Overwrite event payloads from ``(event_id, patch)`` rows. Unknown ids are ignored."""
    return _update_payloads(events, patches, col("patch"))


def patch_payloads(
    events: DataFrame, patches: DataFrame, scope: Column | None = None
) -> DataFrame:
    """Merge each ``(event_id, patch)`` into its event's payload. Unknown ids are ignored.

    Only events matching ``scope`` can be patched. The others bypass the join and its shuffle.
    """
    if scope is None:
        return _update_payloads(events, patches, merge_payloads("payload", "patch"))
    return patch_payloads(events.where(scope), patches).unionByName(
        events.where(~scope.eqNullSafe(True))
    )


def _update_payloads(
    events: DataFrame, patches: DataFrame, new_payload: Column
) -> DataFrame:
    joined = events.join(patches.select("event_id", "patch"), "event_id", "left")
    return joined.withColumn("payload", coalesce(new_payload, "payload")).select(
        events.columns
    )
