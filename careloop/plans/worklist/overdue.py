"""Point-in-time overdue reports: enrollment status, call lists and org unit hierarchy rollups."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, when

from careloop.config import PROGRAM, SNAPSHOT_AT, STATUS_BY_REASON, Program
from careloop.functions.dates import day_of, days_between, moment
from careloop.functions.rules import (
    call_result,
    is_due,
    is_not_deleted,
    occurred_before,
)
from careloop.operators.events import join_by_patient, with_patient
from careloop.operators.graphs import ancestors
from careloop.operators.keyed import latest_per_key, salted_join
from careloop.operators.ordered import OrderedRows, count_before
from careloop.operators.worklist import (
    active,
    get_due_enrollments,
    filter_due_appointments,
    filter_by_active_enrollment,
    aggregate_open_appointments,
    filter_missing_attribute_value,
)
from careloop.session import get_task_count
from careloop.sources.scratch import materialize
from careloop.sources.store import Store
from careloop.sources.tracker import Source, Tracker


def latest_open_due_date(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = SNAPSHOT_AT,
    program: Program = PROGRAM,
) -> DataFrame:
    """Return each enrollment's latest open appointment, with flags for due status and working-list membership."""
    tracker = Tracker(spark, source, program)
    enrollment_flags = join_by_patient(
        tracker.enrollments, tracker.working_list, "left"
    ).selectExpr(
        "enrollment_id",
        "status = 'ACTIVE' AS is_active",
        "attribute_id IS NOT NULL AS is_listed",
        "value IS NOT NULL AS has_value",
    )
    appointments = aggregate_open_appointments(tracker.events).withColumn(
        "is_due", is_due("max_duedate", as_of)
    )
    return appointments.join(enrollment_flags, "enrollment_id", "left").fillna(False)


def unlisted_overdue_enrollments(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = SNAPSHOT_AT,
    program: Program = PROGRAM,
) -> DataFrame:
    """Find active, due enrollments whose patient has no working-list value and so would not be called."""
    tracker = Tracker(spark, source, program)
    due_enrollments = filter_by_active_enrollment(
        filter_due_appointments(aggregate_open_appointments(tracker.events), as_of),
        tracker.enrollments,
    )
    return filter_missing_attribute_value(
        with_patient(due_enrollments, tracker.enrollments), tracker.working_list
    ).select(
        "enrollment_id",
        "patient_id",
        "max_duedate",
        days_between("max_duedate", moment(as_of)).alias("days_overdue"),
    )


def overdue_call_list(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    as_of: datetime = SNAPSHOT_AT,
    program: Program = PROGRAM,
) -> DataFrame:
    """Build each facility's ranked list of overdue patients, with phone number and latest call attempt.

    Excludes deleted events and patients who died or were transferred. Patients not called since
    becoming due rank first, then by days overdue, descending. Publishes and returns ``call_lists``,
    partitioned by org unit.
    """
    tracker = Tracker(spark, source, program)
    store = Store(spark, output)
    due_enrollments = get_due_enrollments(
        tracker.events.where(is_not_deleted()), active(tracker.enrollments), as_of
    )
    removed_patients = tracker.status_rows.where(
        col("value").isin(*STATUS_BY_REASON.values())
    )
    phones = tracker.attribute_rows(program.phone_attribute).selectExpr(
        "patient_id", "value AS phone"
    )
    calls = tracker.calls.where(is_not_deleted() & occurred_before(as_of))
    order_cols = ["executiondate", "event_id"]
    latest_call_ids = latest_per_key(
        calls.select("enrollment_id", *order_cols), ["enrollment_id"], order_cols
    )
    required_call_ids = materialize(
        latest_call_ids.join(due_enrollments, "enrollment_id", "left_semi").select(
            "event_id"
        )
    )
    latest_calls = calls.join(required_call_ids, "event_id", "left_semi").select(
        "enrollment_id", "executiondate", call_result(program).alias("result")
    )

    called_since_due = day_of("executiondate") >= day_of("max_duedate")
    entries = (
        latest_per_key(
            due_enrollments, ["patient_id"], ["max_duedate", "enrollment_id"]
        )
        .join(removed_patients, "patient_id", "left_anti")
        .join(phones, "patient_id", "left")
        .join(latest_calls, "enrollment_id", "left")
        .select(
            "patient_id",
            "enrollment_id",
            "org_unit_id",
            days_between("max_duedate", moment(as_of)).alias("days_overdue"),
            "phone",
            when(called_since_due, col("executiondate")).alias("last_call_at"),
            when(called_since_due, col("result")).alias("last_result"),
        )
    )
    ranked_entries = materialize(_with_list_rank(materialize(entries)))
    order_cols = ["org_unit_id", "list_rank"]
    call_lists = ranked_entries.repartitionByRange(
        get_task_count(spark), *order_cols
    ).sortWithinPartitions(*order_cols)
    store.replace("call_lists", call_lists, partition_by=["org_unit_id"])
    store.publish(as_of=as_of.isoformat())
    return ranked_entries


def overdue_by_org_hierarchy(
    spark: SparkSession, source: Source, *, as_of: datetime = SNAPSHOT_AT
) -> DataFrame:
    """Roll up active and due enrollment counts through an org unit hierarchy of arbitrary depth."""
    tracker = Tracker(spark, source)
    org_units = tracker.table("org_units")
    ancestor_pairs = ancestors(
        org_units.selectExpr("org_unit_id AS node", "parent_id AS parent")
    )
    direct_counts = (
        active(tracker.enrollments)
        .join(
            filter_due_appointments(aggregate_open_appointments(tracker.events), as_of),
            "enrollment_id",
            "left",
        )
        .groupBy(col("org_unit_id").alias("node"))
        .agg(expr("count(*) AS n_active"), expr("count(max_duedate) AS n_due"))
    )
    subtree_totals = (
        ancestor_pairs.union(org_units.select("org_unit_id", "org_unit_id"))
        .join(direct_counts, "node", "left")
        .groupBy(col("ancestor").alias("org_unit_id"))
        .agg(
            expr("sum(n_due) FILTER (WHERE node = ancestor) AS n_own_due"),
            expr("sum(n_active) AS n_active"),
            expr("sum(n_due) AS n_due"),
        )
    )
    depths = ancestor_pairs.groupBy(col("node").alias("org_unit_id")).agg(
        expr("int(count(*)) AS depth")
    )
    rolled_up = subtree_totals.join(depths, "org_unit_id", "left").fillna(0)
    return rolled_up.select("org_unit_id", "depth", "n_own_due", "n_active", "n_due")


def _with_list_rank(entries: DataFrame) -> DataFrame:
    """Rank the entries within each org unit without sorting a large unit in a single task.

    A tier groups entries that tie on every sort key except patient ID. The rank is the row count of all
    preceding tiers plus the rank within the tier. Each unit has at most two tiers per calendar day.
    """
    tiered_entries = entries.selectExpr(
        "*",
        "struct(org_unit_id, last_call_at IS NOT NULL AS called, days_overdue) AS tier",
    )
    priority_window = Window.partitionBy("tier.org_unit_id").orderBy(
        "tier.called", desc("tier.days_overdue")
    )
    rank_offset = F.sum("count").over(priority_window) - col("count")
    tier_offsets = (
        tiered_entries.groupBy("tier")
        .count()
        .select("tier", rank_offset.alias("in_tiers_ahead"))
    )
    ranked_in_tier = (
        OrderedRows.of(tiered_entries, ["tier"], "patient_id")
        .scan(ahead_in_tier=count_before())
        .rows
    )
    return salted_join(
        ranked_in_tier,
        tier_offsets,
        ["tier"],
        "inner",
        by="patient_id",
        like=tiered_entries,
    ).selectExpr(*entries.columns, "in_tiers_ahead + ahead_in_tier + 1 AS list_rank")
