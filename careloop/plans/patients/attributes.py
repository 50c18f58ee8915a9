"""Jobs that apply pending attribute writes.

Each write references a patient through an enrollment and an attribute by uid. It is applied only
if both references resolve.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from careloop.config import FEED_END, PROGRAM, Program
from careloop.operators.attributes import (
    KEY_COLUMNS,
    UPSERT_OUTCOMES,
    aggregate_writes,
    get_rows_to_insert,
    update,
    upsert,
)
from careloop.operators.events import with_patient
from careloop.operators.keyed import count_by_value
from careloop.sources.schemas import ATTRIBUTE_COLUMNS
from careloop.sources.scratch import materialize
from careloop.sources.store import Store
from careloop.sources.tracker import Source, Tracker


def upsert_attribute(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert attribute values with last-write-wins semantics.

    Publishes ``attribute_values`` and ``unresolved_writes``, and returns every value with its outcome.
    """
    tracker = Tracker(spark, source)
    store = Store(spark, output)
    values = materialize(
        upsert(tracker.attribute_values, _aggregate_attribute_writes(tracker))
    )
    tracker.revise(
        store,
        "attribute_values",
        values.select(ATTRIBUTE_COLUMNS),
        values.where("outcome <> 'kept'"),
    )
    writes = _read_attribute_writes(tracker)
    resolved = with_patient(writes, tracker.enrollments, "left", like=writes).drop(
        "seq"
    )
    unresolved = resolved.where("patient_id IS NULL OR attribute_id IS NULL")
    unresolved = store.replace("unresolved_writes", unresolved.distinct())
    store.publish(
        unresolved_writes=unresolved.count(),
        **count_by_value(values, "outcome", UPSERT_OUTCOMES)
    )
    return values


def update_attribute(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    program: Program = PROGRAM
) -> DataFrame:
    """Update existing attribute values only. Patient status updates leave the audit columns unchanged.

    Publishes ``attribute_values``, and returns every value with an ``updated`` flag.
    """
    tracker = Tracker(spark, source, program)
    store = Store(spark, output)
    writes = materialize(
        _aggregate_attribute_writes(tracker).select(
            *KEY_COLUMNS, "last.value", "last.written_at"
        )
    )
    values = update(
        tracker.attribute_values,
        writes,
        touch=~tracker.is_attribute(program.status_attribute),
    )
    tracker.revise(
        store,
        "attribute_values",
        values.select(ATTRIBUTE_COLUMNS),
        values.where("updated"),
    )
    store.publish()
    return values.select(
        *KEY_COLUMNS, "updated", "value", "created", "lastupdated", "storedby"
    )


def append_attribute(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    as_of: datetime = FEED_END
) -> DataFrame:
    """Insert attribute values that do not exist yet, with first-write-wins semantics.

    Publishes ``attribute_values``, and returns the inserted rows.
    """
    tracker = Tracker(spark, source)
    store = Store(spark, output)
    writes = _aggregate_attribute_writes(tracker).select(*KEY_COLUMNS, "first.value")
    inserts = materialize(get_rows_to_insert(tracker.attribute_values, writes, as_of))
    tracker.revise(
        store,
        "attribute_values",
        tracker.attribute_values.unionByName(inserts),
        inserts,
    )
    store.publish(appended=inserts.count())
    return inserts


def _read_attribute_writes(tracker: Tracker) -> DataFrame:
    types = tracker.code_list("attribute_types").select("attribute_uid", "attribute_id")
    return (
        tracker.table("attribute_writes")
        .withColumn("seq", col("write_id"))
        .join(types, "attribute_uid", "left")
    )


def _aggregate_attribute_writes(tracker: Tracker) -> DataFrame:
    return aggregate_writes(
        _read_attribute_writes(tracker).where("attribute_id IS NOT NULL"),
        tracker.enrollments,
    )
