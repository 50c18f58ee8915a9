"""Event history and audit jobs built on the change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, map_from_entries, struct

from careloop.config import OPEN_STATUSES, PROGRAM, Program
from careloop.functions.dates import days_between
from careloop.functions.payload import payload_to_list
from careloop.operators.feed import event_histories
from careloop.operators.ordered import count_before, max_before, min_after
from careloop.sources.store import Store
from careloop.sources.tracker import Source, Tracker

_VERSIONED_COLUMNS = ["status", "duedate", "executiondate", "deleted"]


def event_versions(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 event history table from the change feed.

    A change to the status, due date, execution date or deleted flag creates a new version;
    payload-only changes do not. Publishes and returns ``event_versions``.
    """
    tracker = Tracker(spark, source)
    store = Store(spark, output)
    versions = (
        event_histories(tracker.changes, ["changed_at", *_VERSIONED_COLUMNS])
        .derive(state=struct(*_VERSIONED_COLUMNS))
        .scan(previous=max_before("struct(seq, state)"))
        .where("NOT previous.state <=> state")
        .scan(n_earlier=count_before(), next=min_after("struct(seq, changed_at)"))
        .rows.selectExpr(
            "event_id",
            "int(n_earlier + 1) AS version_no",
            "seq AS from_seq",
            "next.seq AS to_seq",
            "changed_at AS valid_from",
            "next.changed_at AS valid_to",
            *_VERSIONED_COLUMNS,
        )
    )
    versions = store.replace("event_versions", versions)
    store.publish()
    return versions


def data_value_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per data value added, changed or removed by each change record.

    If an event's first change record is an update, its previous state is unknown and that record yields no rows.
    """
    changes = Tracker(spark, source).changes.withColumn(
        "listed", payload_to_list("payload")
    )
    payload_changes = (
        event_histories(changes, ["op", "changed_at", "listed"])
        .scan(previous=max_before("struct(seq, listed)"))
        .rows.where("IF(previous IS NULL, op = 'I', previous.listed <> listed)")
        .withColumn("old", expr("map_from_entries(coalesce(previous.listed, array()))"))
        .withColumn("new", map_from_entries("listed"))
    )
    change_type_expr = """
        CASE WHEN NOT map_contains_key(old, element) THEN 'added'
             WHEN NOT map_contains_key(new, element) THEN 'removed'
             WHEN NOT old[element] <=> new[element] THEN 'changed' END AS kind"""
    return (
        payload_changes.selectExpr(
            "*", "explode(array_union(map_keys(old), map_keys(new))) AS element"
        )
        .selectExpr(
            "seq",
            "element",
            "event_id",
            "changed_at",
            change_type_expr,
            "old[element] AS old_value",
            "new[element] AS new_value",
        )
        .where("kind IS NOT NULL")
    )


def skipped_visit_audit(
    spark: SparkSession, source: Source, *, program: Program = PROGRAM
) -> DataFrame:
    """Return skipped bookings, flagging those whose due date was cleared or overwritten by the skip.

    Losing the due date excludes an overdue patient from the statistics.
    """
    tracker = Tracker(spark, source, program)
    is_skip_update = expr(
        f"op = 'U' AND status = 'SKIPPED' AND old_status IN {OPEN_STATUSES}"
    )
    changes = tracker.changes.where(tracker.is_visit).withColumn(
        "skips", is_skip_update
    )
    return (
        event_histories(
            changes, ["skips", "duedate", "org_unit_id", "storedby", "changed_at"]
        )
        .scan(previous=max_before("struct(seq, duedate)"))
        .rows.where("skips")
        .selectExpr(
            "seq",
            "event_id AS visit_id",
            "org_unit_id",
            "storedby",
            "changed_at AS skipped_at",
            "previous.duedate AS booked_due",
            "previous.duedate IS NOT NULL AND NOT previous.duedate <=> duedate AS due_lost",
        )
        .withColumn("days_overdue", days_between("booked_due", "skipped_at"))
    )
