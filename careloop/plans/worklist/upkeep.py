"""Jobs that seed the working list and keep it up to date."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr, inline, lit, struct

from careloop.config import FEED_END, PROGRAM, SNAPSHOT_AT, Program
from careloop.functions.rules import changed_since
from careloop.operators import attributes
from careloop.operators.events import with_patient
from careloop.operators.feed import apply_changes
from careloop.operators.keyed import count_by_value
from careloop.operators.worklist import (
    SEED_OUTCOMES,
    active,
    get_due_enrollments,
    filter_due_appointments,
    aggregate_list_changes,
    select_list_changes,
    aggregate_open_appointments,
    classify_seed_candidates,
    build_seed_rows,
    reset_to_overdue,
    filter_by_attribute,
)
from careloop.sources.store import Store
from careloop.sources.tracker import Source, Tracker

_LIST_ROW_COLUMNS = ["value", "created", "lastupdated", "storedby"]


class SeedConflictError(RuntimeError):
    """Raised when seeding in strict mode finds a due patient whose working-list row has no value."""


def seed_working_list(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    as_of: datetime = SNAPSHOT_AT,
    strict: bool = False,
    program: Program = PROGRAM,
) -> DataFrame:
    """Seed the working list with patients whose active enrollment is due.

    Existing rows are never modified. An existing row without a value is a conflict, which in ``strict``
    mode fails the run before anything is written. Publishes ``attribute_values`` and ``seed_outcomes``,
    and returns one row per due patient.
    """
    tracker = Tracker(spark, source, program)
    store = Store(spark, output)
    due_enrollments = get_due_enrollments(
        tracker.events, active(tracker.enrollments), as_of
    )
    outcomes = classify_seed_candidates(
        due_enrollments.select("patient_id").distinct(), tracker.working_list
    )
    if strict and (conflict := outcomes.where("outcome = 'conflict'").first()):
        raise SeedConflictError(
            f"patient {conflict.patient_id} has a working-list row without a value"
        )

    patient_uids = tracker.patients.select("patient_id", "patient_uid")
    outcomes = store.replace(
        "seed_outcomes", outcomes.join(patient_uids, "patient_id", "left")
    )
    seed_rows = build_seed_rows(
        tracker.working_list, outcomes, tracker.working_list_id, as_of
    )
    attribute_values = tracker.revise(
        store,
        "attribute_values",
        tracker.attribute_values.unionByName(seed_rows),
        seed_rows,
    )
    store.publish(**count_by_value(outcomes, "outcome", SEED_OUTCOMES))

    working_list = attribute_values.where(
        tracker.is_attribute(program.working_list_attribute)
    )
    return outcomes.join(working_list, "patient_id").select(
        "patient_id", "patient_uid", "outcome", *_LIST_ROW_COLUMNS
    )


def sweep_overdue(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    as_of: datetime = SNAPSHOT_AT,
    program: Program = PROGRAM,
) -> DataFrame:
    """Reset listed patients to overdue, pending a call, if their latest open appointment is due.

    Applies to enrollments of any status, including patients who were already called or have died.
    Publishes ``attribute_values`` and ``swept_enrollments``, an audit log of what triggered each update.
    Returns one row per listed patient. To sweep a list maintained by a running stream, pass the
    stream's output as both the first source and the output.
    """
    tracker = Tracker(spark, source, program)
    store = Store(spark, output)
    due_appointments = filter_due_appointments(
        aggregate_open_appointments(tracker.events), as_of
    )

    def sweep_and_publish() -> DataFrame:
        tracker.reload()
        swept_enrollments = store.replace(
            "swept_enrollments",
            filter_by_attribute(
                due_appointments, tracker.enrollments, tracker.working_list
            ),
        )
        swept_list = reset_to_overdue(
            tracker.working_list, swept_enrollments, tracker.working_list_id, as_of
        )
        attribute_values = tracker.with_attribute_rows(
            program.working_list_attribute, swept_list
        )
        tracker.revise(
            store, "attribute_values", attribute_values, swept_list.where("swept")
        )
        store.publish(swept_enrollments=swept_enrollments.count())
        return swept_list

    return store.on_newest(sweep_and_publish).select(
        "patient_id", "old_value", "swept", *_LIST_ROW_COLUMNS
    )


def replay_working_list(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    program: Program = PROGRAM,
) -> DataFrame:
    """Aggregate the full change feed to one working-list state per patient and upsert it into the stored list.

    Publishes ``attribute_values``, ``replay_outcomes`` and ``changes_without_patient``. Returns one
    row per listed patient.
    """
    tracker = Tracker(spark, source, program)
    store = Store(spark, output)
    list_changes = select_list_changes(
        tracker.changes, tracker.is_visit, tracker.is_call
    )
    updates = aggregate_list_changes(
        list_changes, tracker.enrollments, tracker.working_list_id
    )
    working_list = store.replace(
        "replay_outcomes", attributes.upsert(tracker.working_list, updates)
    )
    store.replace(
        "attribute_values",
        tracker.with_attribute_rows(program.working_list_attribute, working_list),
    )
    orphaned_changes = with_patient(
        list_changes, tracker.enrollments, "left_anti", like=tracker.changes
    )
    store.replace("changes_without_patient", orphaned_changes.distinct())
    store.publish(**count_by_value(working_list, "outcome", attributes.UPSERT_OUTCOMES))
    return working_list.select("patient_id", *_LIST_ROW_COLUMNS, "outcome")


def refresh_working_list(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    snapshot_at: datetime = SNAPSHOT_AT,
    as_of: datetime = FEED_END,
    program: Program = PROGRAM,
) -> DataFrame:
    """Refresh the working list end to end: seed at the snapshot, apply later changes, then sweep at ``as_of``.

    The three stages are published as one release, so an interrupted run is safe to retry. Publishes
    ``attribute_values`` and ``refresh_outcomes``, and returns each listed patient with the stage
    that last wrote their row.
    """
    tracker = Tracker(spark, source, program)
    store = Store(spark, output)
    attribute_id = tracker.working_list_id
    changes = tracker.changes.where(changed_since(snapshot_at))

    due_at_snapshot = get_due_enrollments(
        tracker.events, active(tracker.enrollments), snapshot_at
    )
    seed_rows = build_seed_rows(
        tracker.working_list, due_at_snapshot, attribute_id, snapshot_at
    )
    seeded_list = tracker.working_list.unionByName(
        seed_rows.withColumn("seeded", lit(True)), allowMissingColumns=True
    )

    list_changes = select_list_changes(changes, tracker.is_visit, tracker.is_call)
    replayed_list = attributes.upsert(
        seeded_list,
        aggregate_list_changes(list_changes, tracker.enrollments, attribute_id),
    )

    current_events = apply_changes(
        tracker.events, changes, ["enrollment_id", "status", "duedate"]
    )
    swept_list = reset_to_overdue(
        replayed_list,
        get_due_enrollments(current_events, tracker.enrollments, as_of),
        attribute_id,
        as_of,
    )

    working_list = store.replace("refresh_outcomes", swept_list.drop("old_value"))
    store.replace(
        "attribute_values",
        tracker.with_attribute_rows(program.working_list_attribute, working_list),
    )
    write_counts = working_list.selectExpr(
        "count_if(seeded) AS seed",
        "count_if(outcome <> 'kept') AS change",
        "count_if(swept) AS sweep",
    )
    store.publish(**write_counts.first().asDict())
    set_by_expr = """
        CASE WHEN swept THEN 'sweep'
             WHEN outcome <> 'kept' THEN 'change'
             WHEN seeded THEN 'seed'
             ELSE 'stored' END"""
    return working_list.selectExpr(
        "patient_id", "value", "lastupdated", f"{set_by_expr} AS set_by"
    )


def run_summary(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = SNAPSHOT_AT,
    program: Program = PROGRAM,
) -> DataFrame:
    """Dry-run the seed and sweep jobs against the stored list and return counts per outcome, including zeros."""
    tracker = Tracker(spark, source, program)
    patient_due_counts = (
        get_due_enrollments(tracker.events, tracker.enrollments, as_of)
        .groupBy("patient_id")
        .agg(
            expr("count(*) AS n_due"),
            expr("count_if(status = 'ACTIVE') AS n_active_due"),
        )
    )
    # Per-patient enrollment count for each job and outcome. Seed outcome 'inserted' means the patient is not listed.
    count_exprs = {
        ("seed", outcome): f"IF(outcome = '{outcome}', n_active_due, 0)"
        for outcome in SEED_OUTCOMES
    } | {
        ("sweep", "updated"): "IF(outcome <> 'inserted', n_due, 0)",
        ("sweep", "not_listed"): "IF(outcome = 'inserted', n_due, 0)",
    }
    summary_structs = [
        struct(
            lit(job).alias("job"),
            lit(outcome).alias("outcome"),
            expr(f"coalesce(sum({count_expr}), 0) AS n_enrollments"),
            expr(f"count_if({count_expr} > 0) AS n_patients"),
        )
        for (job, outcome), count_expr in count_exprs.items()
    ]
    totals = classify_seed_candidates(patient_due_counts, tracker.working_list).agg(
        array(*summary_structs).alias("lines")
    )
    return totals.select(inline("lines"))
