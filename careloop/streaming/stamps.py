"""Streaming job that stamps overdue bookings with their first-call date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, when

from careloop.config import PROGRAM, Program
from careloop.functions.payload import keep_elements
from careloop.functions.rules import (
    has_first_call_date,
    is_booking,
    has_event_time,
    is_insert,
)
from careloop.operators.keyed import salted_join
from careloop.operators.ordered import MIN_POSITION
from careloop.operators.stamping import (
    select_call_fields,
    parse_stamp,
    classify_calls,
    resolve_first_call,
    match_open_bookings,
)
from careloop.sources.scratch import materialize
from careloop.sources.store import Store
from careloop.sources.tracker import Source, Tracker
from careloop.streaming.change_log import (
    init_bookings,
    get_affected_bookings,
    read_changes_since,
    append_to_log,
    get_affected_enrollments,
)
from careloop.streaming.runner import CATCH_UP, FeedConsumer, StreamOptions

_STAMP_LOG = "stamp_log"
_VERSIONED_COLUMNS = [
    "is_call",
    "booked_for",
    "executiondate",
    "created",
    "lastupdated",
]


def stream_first_call_stamps(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    stream: StreamOptions = CATCH_UP,
    program: Program = PROGRAM,
) -> DataFrame:
    """For each inserted call, stamp the booking that is overdue given the visit state at that time.

    Maintains ``stamped_visits``, records unparseable manual stamps that block calls in
    ``unreadable_stamps``, and returns one row per visit that a call has ever stamped.
    """
    tracker = Tracker(spark, source, program)
    store = Store(spark, output)
    consumer = FeedConsumer("first_call_stamps", tracker, store, stream)
    consumer.run(
        build_stamp_entries(tracker, consumer.read()),
        lambda batch: process_stamp_batch(store, batch),
    )
    return store.read("stamped_visits").select(
        "visit_id", "call_id", "first_call_at", "n_writes"
    )


def build_stamp_entries(tracker: Tracker, changes: DataFrame) -> DataFrame:
    """Build stamp log entries from visit changes and call inserts, keeping only the stamp from each payload."""
    derived_columns = {
        "is_call": tracker.is_call,
        "booked_for": when(tracker.is_visit & is_booking(), col("duedate")),
        "held": when(tracker.is_visit, parse_stamp(tracker.program)),
        "cell": when(
            tracker.is_visit & has_first_call_date(tracker.program),
            keep_elements("payload", tracker.program.stamp_element),
        ),
    }
    relevant_changes = changes.where(
        tracker.is_visit | (tracker.is_call & is_insert() & has_event_time())
    )
    return relevant_changes.withColumns(derived_columns).select(
        "seq", "event_id", "enrollment_id", "held", "cell", *_VERSIONED_COLUMNS
    )


def init_stamps(tracker: Tracker, store: Store) -> None:
    """Initialize the store with the snapshot's bookings and existing visit stamps."""
    snapshot_entries = build_stamp_entries(
        tracker, tracker.visits.withColumns({"seq": lit(MIN_POSITION), "op": lit("I")})
    )
    init_bookings(store, snapshot_entries.where("booked_for IS NOT NULL"))
    _add_manual_stamps(store, snapshot_entries)


def process_stamp_batch(store: Store, batch: DataFrame) -> DataFrame:
    """Process a micro-batch from :func:`build_stamp_entries` and return the ``visit_id`` of each recomputed visit.

    Reads the open bookings of the batch's enrollments, and the calls and manual stamps of those
    visits. ``is_held`` in ``stamped_visits`` becomes false when a user manually overwrites the call's stamp.
    """
    new_entries = append_to_log(store, _STAMP_LOG, batch)
    new_manual_stamps = _add_manual_stamps(store, new_entries)
    store.append(
        "unreadable_stamps",
        new_manual_stamps.where("held.unreadable").select(
            "visit_id", "seq", "held.value"
        ),
    )
    affected_enrollments = get_affected_enrollments(new_entries)
    recent_changes = read_changes_since(store, _STAMP_LOG, affected_enrollments)
    calls = select_call_fields(recent_changes.where("is_call"))
    targets = match_open_bookings(
        calls,
        get_affected_bookings(
            store, affected_enrollments, recent_changes.where("NOT is_call")
        ),
    )

    affected_visits, entries = _store_call_targets(
        store, targets, calls, new_manual_stamps
    )
    manual_stamps = entries.where("held IS NOT NULL")
    classified_calls = classify_calls(
        entries.where("held IS NULL").drop("held"), manual_stamps
    )
    latest_manual_stamps = manual_stamps.groupBy("visit_id").agg(
        F.max("seq").alias("typed_seq")
    )
    stamps = (
        affected_visits.join(resolve_first_call(classified_calls), "visit_id", "left")
        .join(latest_manual_stamps, "visit_id", "left")
        .withColumn("is_held", expr("typed_seq IS NULL OR typed_seq < seq"))
        .drop("typed_seq")
    )
    store.upsert("stamped_visits", stamps, ["visit_id"], withdraw=isnull("call_id"))
    return affected_visits


def _store_call_targets(
    store: Store, targets: DataFrame, calls: DataFrame, new_manual_stamps: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Upsert call targets. Return the visits that gain or lose an entry, and all their calls and manual stamps."""
    key_columns = ["visit_id", "seq"]
    targets = targets.where("visit_id IS NOT NULL")
    if "call_targets" not in store and len(store.folders("typed_stamps")) == 1:
        entries = store.upsert("call_targets", targets, key_columns).unionByName(
            new_manual_stamps, allowMissingColumns=True
        )
        return entries.select("visit_id").distinct(), entries

    affected_visits = new_manual_stamps.select("visit_id")
    if "call_targets" in store:
        existing_targets = (
            store.read_from("call_targets", calls, "seq")
            .join(calls, "seq", "left_semi")
            .select(key_columns)
        )
        targets, affected_visits = targets.join(
            existing_targets, key_columns, "full"
        ), affected_visits.union(existing_targets.select("visit_id"))
    targets = store.upsert(
        "call_targets", targets, key_columns, withdraw=isnull("call_id")
    )
    affected_visits = materialize(
        affected_visits.union(targets.select("visit_id")).distinct()
    )
    histories = [
        store.read_from(table, affected_visits, "visit_id")
        for table in ("call_targets", "typed_stamps")
    ]
    entries = DataFrame.unionByName(*histories, allowMissingColumns=True)
    return affected_visits, materialize(
        salted_join(entries, affected_visits, ["visit_id"], "left_semi", by="seq")
    )


def _add_manual_stamps(store: Store, entries: DataFrame) -> DataFrame:
    """Append manual stamps to a separate table, since they outlive the visit version that introduced them."""
    manual_stamps = entries.where("held IS NOT NULL").selectExpr(
        "event_id AS visit_id", "seq", "held", "cell"
    )
    return store.append("typed_stamps", manual_stamps, order=["visit_id"])
