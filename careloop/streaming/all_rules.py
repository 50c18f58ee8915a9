"""Apply all follow-up rules in a single change feed stream."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, isnotnull, when

from careloop.config import PROGRAM, SNAPSHOT_AT, Program
from careloop.functions.dates import parse_iso_timestamp
from careloop.functions.payload import merge_payloads
from careloop.functions.rules import (
    changed_since,
    has_first_call_date,
    is_insert,
    first_call_date_value,
)
from careloop.operators.events import with_patient
from careloop.operators.feed import latest_changes
from careloop.operators.stamping import build_stamp_patches
from careloop.operators.worklist import select_list_changes
from careloop.sources.scratch import materialize
from careloop.sources.store import Store
from careloop.sources.tracker import Source, Tracker
from careloop.streaming.attributes import (
    init_attributes,
    process_status_batch,
    read_stored_attribute,
    process_working_list_batch,
)
from careloop.streaming.events import init_mirror, get_mirror_upserts
from careloop.streaming.runner import CATCH_UP, FeedConsumer, StreamOptions
from careloop.streaming.stamps import (
    init_stamps,
    process_stamp_batch,
    build_stamp_entries,
)


def stream_all_followup_rules(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    snapshot_at: datetime = SNAPSHOT_AT,
    stream: StreamOptions = CATCH_UP,
    program: Program = PROGRAM,
) -> DataFrame:
    """Stamp bookings and update patient status and the working list in one stream, starting from the snapshot.

    Each micro-batch publishes ``tracker_events`` and ``attribute_values`` atomically, so readers
    never see a call without its effects. Returns one row per patient with both attributes, the event
    count, the number of visits currently stamped by this stream, and the latest of those stamps.
    """
    tracker = Tracker(spark, source, program)
    store = Store(spark, output)
    if "typed_stamps" not in store:
        init_mirror(tracker, store)
        init_attributes(tracker, store)
        init_stamps(tracker, store)
        store.publish(started_at=snapshot_at.isoformat())

    def process_batch(batch: DataFrame) -> None:
        changes = materialize(batch)
        init_mirror(tracker, store)
        upserts = get_mirror_upserts(store, latest_changes(changes)).selectExpr(
            "*", "string(NULL) AS own_payload", "false AS is_stamped"
        )
        upserted_visit_ids = (
            store.upsert("tracker_events", upserts, ["event_id"])
            .where(tracker.is_visit)
            .select("event_id")
        )
        _reapply_stamps(
            store,
            upserted_visit_ids.union(
                process_stamp_batch(store, build_stamp_entries(tracker, changes))
            ),
            program,
        )
        process_status_batch(
            tracker, store, changes.where(tracker.is_call & is_insert())
        )
        process_working_list_batch(
            tracker,
            store,
            select_list_changes(changes, tracker.is_visit, tracker.is_call),
        )

    consumer = FeedConsumer("all_rules", tracker, store, stream)
    consumer.run(consumer.read().where(changed_since(snapshot_at)), process_batch)
    return _build_patient_summary(tracker, store)


def _reapply_stamps(store: Store, visit_ids: DataFrame, program: Program) -> None:
    """Patch each visit's payload with its current stamp: one from a call, or a manual one omitted by a later edit.

    Patched rows keep the user's payload in ``own_payload``, because a late-arriving change can retract the stamp.
    """
    visit_ids = materialize(
        visit_ids.distinct().selectExpr("event_id", "event_id AS visit_id")
    )

    def read_visit_rows(table: str, join_key: str) -> DataFrame:
        return store.read_from(table, visit_ids, join_key).join(
            visit_ids, join_key, "left_semi"
        )

    events = read_visit_rows("tracker_events", "event_id")
    call_patches = build_stamp_patches(
        read_visit_rows("stamped_visits", "visit_id").where("is_held"), program
    )
    manual_stamps = (
        read_visit_rows("typed_stamps", "visit_id")
        .groupBy(expr("visit_id AS event_id"))
        .agg(expr("max_by(cell, seq) AS cell"))
    )
    restamped = (
        events.join(call_patches, "event_id", "left")
        .join(manual_stamps, "event_id", "left")
        .withColumns(
            {
                "payload": coalesce("own_payload", "payload"),
                "is_stamped": isnotnull("patch"),
            }
        )
        .withColumn(
            "patch", coalesce("patch", when(~has_first_call_date(program), col("cell")))
        )
        .where("patch IS NOT NULL OR own_payload IS NOT NULL")
        .withColumn("own_payload", when(isnotnull("patch"), col("payload")))
        .withColumn("payload", coalesce(merge_payloads("payload", "patch"), "payload"))
    )
    store.upsert("tracker_events", restamped.select(events.columns), ["event_id"])


def _build_patient_summary(tracker: Tracker, store: Store) -> DataFrame:
    program = tracker.program
    stamped_at = when(
        col("is_stamped"), parse_iso_timestamp(first_call_date_value(program))
    )
    enrollment_stats = (
        store.read("tracker_events")
        .groupBy("enrollment_id")
        .agg(
            count("*").alias("n_events"),
            count_if("is_stamped").alias("n_stamped"),
            F.max(stamped_at).alias("last"),
        )
    )
    patient_stats = (
        with_patient(enrollment_stats, tracker.enrollments)
        .groupBy("patient_id")
        .agg(
            *(
                F.sum(col_name).alias(col_name)
                for col_name in ("n_events", "n_stamped")
            ),
            F.max("last").alias("last_stamp"),
        )
    )
    statuses = read_stored_attribute(tracker, store, program.status_attribute)
    working_list = read_stored_attribute(tracker, store, program.working_list_attribute)
    return (
        statuses.selectExpr("patient_id", "value AS patient_status")
        .join(
            working_list.selectExpr("patient_id", "value AS working_list"),
            "patient_id",
            "full",
        )
        .join(patient_stats, "patient_id", "full")
        .fillna({"n_events": 0, "n_stamped": 0})
    )
