"""Incrementally update the patient status and working-list attributes from the change feed."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, expr, lit

from careloop.config import (
    CALLED,
    JOB_USER,
    LIST_STATES,
    OVERDUE_PENDING_CALL,
    PROGRAM,
    UPCOMING_VISIT,
    Program,
)
from careloop.functions.rules import is_insert
from careloop.operators.attributes import KEY_COLUMNS, merge_aggregated_writes
from careloop.operators.events import with_patient
from careloop.operators.status import last_reports, set_statuses, status_reports
from careloop.operators.worklist import aggregate_list_changes, select_list_changes
from careloop.sources.schemas import ATTRIBUTE_COLUMNS
from careloop.sources.scratch import materialize, resolve_output_location
from careloop.sources.store import Store
from careloop.sources.tracker import Source, Tracker
from careloop.streaming.runner import CATCH_UP, FeedConsumer, StreamOptions

STATUS_MODES = ("inserts", "inserts_and_updates")


def stream_patient_status(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    modes: Sequence[str] = STATUS_MODES,
    stream: StreamOptions = CATCH_UP,
    program: Program = PROGRAM,
) -> DataFrame:
    """Mark patients as dead or transferred as removal calls arrive.

    Mode ``inserts`` processes only new calls; ``inserts_and_updates`` also processes updated calls. Each mode
    maintains its own ``attribute_values`` in ``output/<mode>``. Calls with an unknown enrollment or patient
    are buffered in ``removals_without_patient`` until matched. Returns one row per mode and status row.
    """
    if not modes or not set(modes) <= set(STATUS_MODES):
        raise ValueError(f"modes must be among {STATUS_MODES}, not {modes}")
    if stream.interval and len(modes) > 1:
        raise ValueError("a stream that keeps running takes a single mode")
    tracker = Tracker(spark, source, program)
    location = resolve_output_location(spark, output)

    def run_mode(mode: str) -> DataFrame:
        store = Store(spark, (location / mode).path)
        call_filter = (
            tracker.is_call & is_insert() if mode == "inserts" else tracker.is_call
        )
        consumer = FeedConsumer(f"status_from_{mode}", tracker, store, stream)
        consumer.run(
            consumer.read().where(call_filter),
            lambda batch: process_status_batch(tracker, store, batch),
        )
        statuses = read_stored_attribute(tracker, store, program.status_attribute)
        return statuses.join(store.read("status_reports"), "patient_id", "left").select(
            lit(mode).alias("mode"), "patient_id", "value", "seq", "lastupdated"
        )

    return reduce(DataFrame.union, map(run_mode, modes))


def stream_working_list(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    states: Sequence[str] = LIST_STATES,
    stream: StreamOptions = CATCH_UP,
    program: Program = PROGRAM,
) -> DataFrame:
    """Update each patient's working-list state as calls are entered, visits are booked and events become overdue.

    The rules write the same attribute, so those selected by ``states`` run as one stream. Maintains
    ``attribute_values`` and buffers unmatched changes in ``changes_without_patient`` until their patient
    is known. ``sweep_overdue`` may write to the same output concurrently. Returns the working list.
    """
    tracker = Tracker(spark, source, program)
    store = Store(spark, output)
    consumer = FeedConsumer("-".join(sorted(states)).lower(), tracker, store, stream)
    list_changes = select_list_changes(
        consumer.read(), tracker.is_visit, tracker.is_call, states
    )
    consumer.run(
        list_changes, lambda batch: process_working_list_batch(tracker, store, batch)
    )
    return read_stored_attribute(tracker, store, program.working_list_attribute).drop(
        "attribute_id"
    )


def stream_overdue_pending_call(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    stream: StreamOptions = CATCH_UP,
    program: Program = PROGRAM,
) -> DataFrame:
    """Run only the working-list rule that flags a patient for a call when one of their events becomes overdue."""
    return stream_working_list(
        spark,
        source,
        output,
        states=[OVERDUE_PENDING_CALL],
        stream=stream,
        program=program,
    )


def stream_upcoming_visit(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    stream: StreamOptions = CATCH_UP,
    program: Program = PROGRAM,
) -> DataFrame:
    """Run only the working-list rule that sets a patient's state to ``UPCOMING_VISIT`` when a visit is booked."""
    return stream_working_list(
        spark, source, output, states=[UPCOMING_VISIT], stream=stream, program=program
    )


def stream_called(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    stream: StreamOptions = CATCH_UP,
    program: Program = PROGRAM,
) -> DataFrame:
    """Run only the working-list rule that marks a patient as called when a call is entered."""
    return stream_working_list(
        spark, source, output, states=[CALLED], stream=stream, program=program
    )


def init_attributes(tracker: Tracker, store: Store) -> None:
    """Initialize ``attribute_values`` from the tracker if the table does not exist in the store."""
    if "attribute_values" not in store:
        store.replace("attribute_values", tracker.attribute_values)


def read_stored_attribute(tracker: Tracker, store: Store, uid: str) -> DataFrame:
    """Read the current values of one attribute from the store."""
    return store.read("attribute_values").where(tracker.is_attribute(uid))


def merge_pending_changes(
    tracker: Tracker, store: Store, pending_table: str, changes: DataFrame
) -> DataFrame:
    """Return the union of new and pending changes, and buffer those with no matching patient in ``pending_table``."""
    if pending_table in store:
        changes = changes.unionByName(store.read(pending_table))
    store.replace(
        pending_table,
        with_patient(
            changes, tracker.enrollments, "left_anti", like=changes
        ).distinct(),
    )
    return changes


def process_status_batch(tracker: Tracker, store: Store, calls: DataFrame) -> None:
    """Process a micro-batch of call changes. ``status_reports`` tracks which change set each patient's status."""
    init_attributes(tracker, store)
    reports = merge_pending_changes(
        tracker,
        store,
        "removals_without_patient",
        materialize(status_reports(calls, tracker.program)),
    )
    latest_reports = last_reports(reports, tracker.enrollments)
    newer_reports = store.upsert(
        "status_reports",
        store.newer("status_reports", latest_reports, "patient_id", "seq"),
        ["patient_id"],
    )
    statuses = set_statuses(
        read_stored_attribute(tracker, store, tracker.program.status_attribute),
        newer_reports,
    )
    store.upsert(
        "attribute_values",
        statuses.where("seq IS NOT NULL").select(ATTRIBUTE_COLUMNS),
        KEY_COLUMNS,
    )


def process_working_list_batch(
    tracker: Tracker, store: Store, list_changes: DataFrame
) -> None:
    """Process a micro-batch of working-list changes. ``list_writes`` tracks each patient's first and last change.

    Only a change with a new highest ``seq`` updates the value, so a duplicate or stale change never
    reverts an overdue sweep. A stale change can still be the earliest, in which case it sets ``created``.
    """
    init_attributes(tracker, store)
    list_changes = merge_pending_changes(
        tracker, store, "changes_without_patient", list_changes
    )
    batch_writes = materialize(
        aggregate_list_changes(
            list_changes, tracker.enrollments, tracker.working_list_id
        )
    )
    current_values = read_stored_attribute(
        tracker, store, tracker.program.working_list_attribute
    ).join(batch_writes, KEY_COLUMNS, "left_semi")
    writes = batch_writes.join(
        current_values.selectExpr(*KEY_COLUMNS, "true AS was_listed"),
        KEY_COLUMNS,
        "left",
    ).fillna({"was_listed": False})
    writes = writes.withColumn("seq_before", lit(None).cast("long"))
    if "list_writes" in store:
        stored_writes = store.read_from("list_writes", batch_writes, "patient_id").join(
            batch_writes, KEY_COLUMNS, "left_semi"
        )
        combined_writes = writes.unionByName(
            stored_writes.withColumn("seq_before", col("last.seq"))
        )
        writes = merge_aggregated_writes(
            combined_writes,
            bool_and("was_listed").alias("was_listed"),
            F.max("seq_before").alias("seq_before"),
        )
    writes = store.upsert("list_writes", writes, KEY_COLUMNS).withColumn(
        "is_news", expr("NOT last.seq <=> seq_before")
    )
    upserts = (
        writes.join(current_values, KEY_COLUMNS, "left")
        .where("is_news OR NOT was_listed")
        .selectExpr(
            *KEY_COLUMNS,
            "IF(is_news, last.value, value) AS value",
            "IF(was_listed, created, first.created) AS created",
            "IF(is_news, last.written_at, lastupdated) AS lastupdated",
            f"IF(is_news, '{JOB_USER}', storedby) AS storedby",
        )
    )
    store.upsert("attribute_values", upserts, KEY_COLUMNS)
