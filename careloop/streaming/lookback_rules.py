"""Apply the lookback rules in a single stream: reset overdue visits, enrich attended visits and set patient status."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careloop.config import PROGRAM, SNAPSHOT_AT, Program
from careloop.functions.payload import cell_count
from careloop.functions.rules import call_result, changed_since
from careloop.operators.events import join_by_enrollment, join_by_patient
from careloop.operators.feed import latest_changes
from careloop.sources.scratch import materialize
from careloop.sources.store import Store
from careloop.sources.tracker import Source, Tracker
from careloop.streaming.attributes import (
    init_attributes,
    process_status_batch,
    read_stored_attribute,
)
from careloop.streaming.enrichment import ENRICHMENT_LOG, init_enrichment, enrich_batch
from careloop.streaming.events import init_mirror, get_mirror_upserts
from careloop.streaming.runner import CATCH_UP, FeedConsumer, StreamOptions


def stream_lookback_rules(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    snapshot_at: datetime = SNAPSHOT_AT,
    stream: StreamOptions = CATCH_UP,
    program: Program = PROGRAM,
) -> DataFrame:
    """Reset overdue visits, enrich attended visits with calls and set patient status, starting from the snapshot.

    There is no backfill: each visit is evaluated against the calls known at write time. Both inserted and
    updated calls set a status, and are buffered in ``removals_without_patient`` until matched to a patient.
    Each micro-batch publishes ``tracker_events`` and ``attribute_values`` atomically. Returns one
    row per event, with its attributed call and its patient's status.
    """
    tracker = Tracker(spark, source, program)
    store = Store(spark, output)
    if ENRICHMENT_LOG not in store:
        init_mirror(tracker, store)
        init_attributes(tracker, store)
        init_enrichment(tracker, store)
        store.publish(started_at=snapshot_at.isoformat())

    def process_batch(batch: DataFrame) -> None:
        changes = materialize(batch)
        init_mirror(tracker, store)
        first_seq_by_visit = (
            changes.where(tracker.is_visit)
            .groupBy("event_id")
            .agg(F.min("seq").alias("first_seq"))
        )
        visits = (
            enrich_batch(tracker, store, changes)
            .withColumnRenamed("seq", "last_seq")
            .join(first_seq_by_visit, "event_id", "left")
        )
        latest_events = visits.unionByName(
            latest_changes(changes.where(~tracker.is_visit.eqNullSafe(True))),
            allowMissingColumns=True,
        )
        # A late-arriving call causes a visit's latest change to be reprocessed.
        upserts = get_mirror_upserts(
            store, latest_events, judged_again=tracker.is_visit
        )
        store.upsert("tracker_events", upserts, ["event_id"])
        process_status_batch(tracker, store, changes.where(tracker.is_call))

    consumer = FeedConsumer("lookback_rules", tracker, store, stream)
    consumer.run(consumer.read().where(changed_since(snapshot_at)), process_batch)

    statuses = read_stored_attribute(
        tracker, store, program.status_attribute
    ).selectExpr("patient_id", "value AS patient_status")
    status_by_enrollment = join_by_patient(
        tracker.enrollments, statuses, "inner"
    ).select("enrollment_id", "patient_status")
    derived_columns = {"result": call_result(program), "n_cells": cell_count("payload")}
    events = store.read("tracker_events").withColumns(derived_columns)
    events = join_by_enrollment(
        events, status_by_enrollment, "left", like=store.read_unmerged("tracker_events")
    )
    return events.select(
        "event_id",
        "status",
        "call_id",
        "first_call_at",
        *derived_columns,
        "patient_status",
    )
