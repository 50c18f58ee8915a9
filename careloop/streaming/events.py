"""Streaming jobs that mirror the tracker's events table and import event documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from careloop.functions.payload import cell_count
from careloop.operators.documents import count_imported
from careloop.operators.feed import latest_changes
from careloop.plans.exchange.documents import import_documents, read_imported_documents
from careloop.sources.schemas import EVENT_COLUMNS
from careloop.sources.scratch import materialize
from careloop.sources.store import Store
from careloop.sources.tracker import Source, Tracker
from careloop.streaming.runner import CATCH_UP, FeedConsumer, StreamOptions


def stream_event_mirror(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    stream: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Maintain a mirror of the events table by applying the change feed to the snapshot.

    Each row of ``tracker_events`` records the ``last_seq`` that wrote it, so a late or duplicate change
    never overwrites a newer one. Returns one row per event.
    """
    tracker = Tracker(spark, source)
    store = Store(spark, output)

    def process_batch(changes: DataFrame) -> None:
        init_mirror(tracker, store)
        store.upsert(
            "tracker_events",
            get_mirror_upserts(store, latest_changes(changes)),
            ["event_id"],
        )

    consumer = FeedConsumer("event_mirror", tracker, store, stream)
    consumer.run(consumer.read(), process_batch)
    return store.read("tracker_events").select(
        "event_id",
        "last_seq",
        "enrollment_id",
        "status",
        "duedate",
        "executiondate",
        "deleted",
        "lastupdated",
        cell_count("payload").alias("n_cells"),
    )


def stream_import_events(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    stream: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Import posted documents exactly once as they arrive, and quarantine those that cannot be imported.

    Appends to the same three tables as the batch import. Returns one row per document.
    """
    tracker = Tracker(spark, source)
    store = Store(spark, output)
    consumer = FeedConsumer("import", tracker, store, stream)
    consumer.run(
        consumer.read("event_documents"),
        lambda batch: import_documents(tracker, store, batch),
    )
    return read_imported_documents(store).selectExpr(
        "doc_id",
        "error IS NULL AS accepted",
        "enrollment_id",
        "stage_id",
        "status",
        "executiondate",
        "duedate",
        "n_cells",
    )


def init_mirror(tracker: Tracker, store: Store) -> None:
    """Initialize the mirror from the store's events, falling back to the snapshot. No-op if already initialized."""
    events = (
        store.read("tracker_events") if "tracker_events" in store else tracker.events
    )
    if "last_seq" not in events.columns:
        store.replace(
            "tracker_events",
            events.withColumn("last_seq", lit(None).cast("long")),
            order=["event_id"],
        )
        store.facts["imported_events"] = count_imported(events)


def get_mirror_upserts(
    store: Store, latest_events: DataFrame, judged_again: Column | bool = False
) -> DataFrame:
    """Return the rows to upsert into the mirror, given events with ``first_seq`` and ``last_seq``.

    Existing events keep their arrival order. A change already applied to the mirror is reapplied
    only where ``judged_again`` is true.
    """
    latest_events = materialize(latest_events)
    stored_events = store.read_from(
        "tracker_events", latest_events, "event_id"
    ).selectExpr("event_id", "seq", "last_seq AS known_seq")
    arrival_seq_expr = (
        f"coalesce(seq, first_seq + {store.facts['imported_events']}) AS seq"
    )
    extra_columns = [
        col_name
        for col_name in latest_events.columns
        if col_name not in (*EVENT_COLUMNS, "first_seq")
    ]
    return (
        latest_events.join(stored_events, "event_id", "left")
        .where(
            expr("known_seq IS NULL OR known_seq < last_seq")
            | expr("known_seq = last_seq") & judged_again
        )
        .selectExpr(*EVENT_COLUMNS, arrival_seq_expr, *extra_columns)
    )
