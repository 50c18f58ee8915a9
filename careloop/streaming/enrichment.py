"""Enrich visits from the change feed with the calls known at write time."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from careloop.config import PROGRAM, SNAPSHOT_AT, Program
from careloop.functions.payload import cell_count, merge_payloads
from careloop.functions.rules import (
    call_result,
    changed_since,
    is_attended,
    has_event_time,
)
from careloop.operators.attribution import (
    attach_call_details,
    credit_calls,
    credit_calls_as_known,
)
from careloop.operators.events import reset_overdue
from careloop.operators.ordered import MIN_POSITION
from careloop.sources.schemas import EVENT_COLUMNS
from careloop.sources.scratch import materialize
from careloop.sources.store import Store
from careloop.sources.tracker import Source, Tracker
from careloop.streaming.change_log import (
    append_to_log,
    append_to_timelines,
    is_updated_visit,
    update_and_read_timelines,
)
from careloop.streaming.runner import CATCH_UP, FeedConsumer, StreamOptions

ENRICHMENT_LOG = "enrichment_log"


def stream_visit_enrichment(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    stream: StreamOptions = CATCH_UP,
    program: Program = PROGRAM,
) -> DataFrame:
    """Reset each written visit's overdue status and enrich it with the preceding call known at write time.

    A call entered later has no effect until the visit is written again. Results are written to
    ``enriched_visits``, never back to the feed. Returns one row per visit.
    """
    tracker = Tracker(spark, source, program)
    store = Store(spark, output)
    consumer = FeedConsumer("visit_enrichment", tracker, store, stream)
    consumer.run(
        consumer.read().where(tracker.is_visit | tracker.is_call),
        lambda batch: _upsert_enriched_visits(tracker, store, batch),
    )
    return store.read("enriched_visits").select(
        col("event_id").alias("visit_id"),
        "seq",
        "status",
        "call_id",
        "first_call_at",
        call_result(program).alias("result"),
        cell_count("payload").alias("n_cells"),
    )


def stream_after_backfill(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    snapshot_at: datetime = SNAPSHOT_AT,
    stream: StreamOptions = CATCH_UP,
    program: Program = PROGRAM,
) -> DataFrame:
    """Backfill enriched visits from the snapshot, then stream the feed, so new visits can match historical calls.

    The backfill is published as a separate release and is skipped on restart. Maintains ``enriched_visits``
    and returns one row per visit, indicating whether the backfill or the stream processed it.
    """
    tracker = Tracker(spark, source, program)
    store = Store(spark, output)
    if ENRICHMENT_LOG not in store:
        # Attribution takes several passes, so read from the log, which holds only the required rows.
        logged_events = init_enrichment(tracker, store)
        attributions = materialize(
            credit_calls(logged_events, tracker.is_visit, tracker.is_call)
        )
        call_details = attach_call_details(
            attributions.drop("enrollment_id"), tracker.calls, program
        )
        visits = tracker.visits.withColumn("seq", lit(None).cast("long"))
        store.replace(
            "enriched_visits",
            _build_enriched_visits(
                visits.join(call_details, expr("event_id = visit_id"), "left")
            ),
        )
        store.publish(backfilled_until=snapshot_at.isoformat())

    consumer = FeedConsumer("after_backfill", tracker, store, stream)
    consumer.run(
        consumer.read().where(changed_since(snapshot_at)),
        lambda batch: _upsert_enriched_visits(tracker, store, batch),
    )
    return store.read("enriched_visits").selectExpr(
        "event_id AS visit_id",
        "IF(seq IS NULL, 'backfill', 'stream') AS judged_by",
        "status",
        "call_id",
        "first_call_at",
    )


def init_enrichment(tracker: Tracker, store: Store) -> DataFrame:
    """Seed the log and timelines with snapshot visits and calls that have an event time, and return the logged rows.

    Snapshot visits are only used for lookback, so their payloads are omitted.
    """
    snapshot_overrides = {
        "seq": lit(MIN_POSITION),
        "payload": when(tracker.is_call, col("payload")),
    }
    entries = _build_log_entries(
        tracker, tracker.events.where(has_event_time()).withColumns(snapshot_overrides)
    )
    logged_events = store.replace(
        ENRICHMENT_LOG, entries, order=["is_call", "event_id"]
    )
    append_to_timelines(store, logged_events)
    return logged_events


def enrich_batch(tracker: Tracker, store: Store, changes: DataFrame) -> DataFrame:
    """Process a micro-batch of changes and return the enriched latest version of each affected visit.

    Reads the narrow timelines of the batch's enrollments first, then only the required payloads.
    """
    has_history = ENRICHMENT_LOG in store
    new_versions = append_to_log(
        store,
        ENRICHMENT_LOG,
        _build_log_entries(tracker, changes),
        cluster_by=["is_call", "event_id"],
    )
    versions = update_and_read_timelines(store, ENRICHMENT_LOG, new_versions)
    updated_visits = versions.where(is_updated_visit())
    recent_versions = new_versions
    if has_history:
        # Materialize the updated visits: they are read several times and are small relative to their lookback history.
        updated_visits = materialize(updated_visits)
        recent_versions = store.read(ENRICHMENT_LOG).where(
            col("seq") >= updated_visits.agg(F.min("seq")).first()[0]
        )
    attributions = materialize(
        credit_calls_as_known(
            updated_visits.where(is_attended() & has_event_time()),
            versions.where(has_event_time()),
        )
    )
    calls = store.read_from(
        ENRICHMENT_LOG, attributions.selectExpr("call_id AS event_id"), "event_id"
    ).where("is_call")
    call_details = attach_call_details(attributions, calls, tracker.program)
    return _build_enriched_visits(
        recent_versions.where("NOT is_call")
        .join(updated_visits, "seq", "left_semi")
        .join(call_details, "seq", "left")
    )


def _upsert_enriched_visits(tracker: Tracker, store: Store, changes: DataFrame) -> None:
    store.upsert("enriched_visits", enrich_batch(tracker, store, changes), ["event_id"])


def _build_log_entries(tracker: Tracker, events: DataFrame) -> DataFrame:
    visits_and_calls = events.where(tracker.is_visit | tracker.is_call)
    return visits_and_calls.select(
        "seq", *EVENT_COLUMNS, tracker.is_call.alias("is_call")
    )


def _build_enriched_visits(visits_with_calls: DataFrame) -> DataFrame:
    payload = coalesce(merge_payloads("payload", "call_payload", "stamp"), "payload")
    enriched_visits = visits_with_calls.withColumns(
        {"status": reset_overdue(), "payload": payload}
    )
    return enriched_visits.select(*EVENT_COLUMNS, "seq", "call_id", "first_call_at")
