"""Streaming job that maintains a single working list from both the change rules and periodic sweeps."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    explode,
    expr,
    isnull,
    lit,
    max_by,
    when,
)

from careloop.config import (
    DUE_HORIZON,
    JOB_USER,
    OVERDUE_PENDING_CALL,
    PROGRAM,
    SNAPSHOT_AT,
    SWEEP_TIMES,
    Program,
)
from careloop.functions.dates import moment
from careloop.functions.rules import changed_since, is_open
from careloop.operators.attributes import KEY_COLUMNS
from careloop.operators.events import join_by_patient
from careloop.operators.keyed import salted_join
from careloop.operators.ordered import MIN_POSITION
from careloop.operators.worklist import select_list_changes, list_value
from careloop.sources.scratch import materialize
from careloop.sources.store import Store
from careloop.sources.tracker import Source, Tracker
from careloop.streaming.attributes import (
    init_attributes,
    read_stored_attribute,
    merge_pending_changes,
)
from careloop.streaming.change_log import append_to_log
from careloop.streaming.runner import CATCH_UP, FeedConsumer, StreamOptions

_LOG = "list_log"
_STATES = "list_states"
_CAUSES = "sweep_log"
_CAUSE_KEY = ["enrollment_id", "swept_at"]


def stream_working_list_with_sweeps(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    snapshot_at: datetime = SNAPSHOT_AT,
    sweeps: Sequence[datetime] = SWEEP_TIMES,
    stream: StreamOptions = CATCH_UP,
    program: Program = PROGRAM,
) -> DataFrame:
    """Apply the change rules to the working list from the snapshot onward, and run sweeps at the given times.

    A sweep triggers once the feed reaches its scheduled time, or at the end of a catch-up run. It is ordered
    after exactly the changes written before it: if one of those arrives late, the affected patient
    is recomputed. Sweep times may be added on restart. Maintains ``attribute_values``, ``sweep_log`` (the
    enrollments that caused each sweep's updates) and ``changes_without_patient``. Returns the working
    list with each row's last writer and sweep count.
    """
    tracker = Tracker(spark, source, program)
    store = Store(spark, output)
    if _LOG not in store:
        init_attributes(tracker, store)
        snapshot_columns = {
            "seq": lit(MIN_POSITION),
            "changed_at": moment(datetime.min),
            "value": lit(None).cast("string"),
        }
        store.append(
            _LOG,
            _build_log_entries(
                tracker.events.where(is_open()).withColumns(snapshot_columns)
            ),
            order=["enrollment_id"],
        )
        store.publish(started_at=snapshot_at.isoformat(), swept_at=[])

    def process_batch(changes: DataFrame, as_of: datetime | None = None) -> None:
        as_of = as_of or changes.agg(F.max("changed_at")).first()[0] or datetime.min
        _process_list_batch(
            tracker, store, changes, [time for time in sweeps if time <= as_of]
        )

    consumer = FeedConsumer("list_with_sweeps", tracker, store, stream)
    changes = consumer.read().where(changed_since(snapshot_at))
    consumer.run(changes, process_batch)
    if not stream.interval and not set(sweeps) <= _get_completed_sweeps(store):
        consumer.publish(
            lambda: process_batch(
                spark.createDataFrame([], changes.schema), datetime.max
            )
        )

    states = store.read(_STATES).select("patient_id", "set_by", "n_sweeps")
    working_list = read_stored_attribute(
        tracker, store, program.working_list_attribute
    ).join(states, "patient_id", "left")
    return working_list.fillna({"set_by": "stored", "n_sweeps": 0}).select(
        "patient_id", "value", "set_by", "lastupdated", "n_sweeps"
    )


def _process_list_batch(
    tracker: Tracker, store: Store, changes: DataFrame, due_sweeps: list[datetime]
) -> None:
    """Recompute the patients affected by the changes, or all patients if a new sweep is due."""
    entries = _build_log_entries(
        changes.withColumn("value", list_value(tracker.is_visit, tracker.is_call))
    )
    new_entries = append_to_log(store, _LOG, entries, cluster_by=["enrollment_id"])
    list_changes = select_list_changes(changes, tracker.is_visit, tracker.is_call)
    pending_changes = merge_pending_changes(
        tracker, store, "changes_without_patient", list_changes
    )
    sweeps = sorted(_get_completed_sweeps(store).union(due_sweeps))
    enrollments = tracker.enrollments.where("patient_id IS NOT NULL")
    log = store.read(_LOG)
    if len(sweeps) == len(store.facts["swept_at"]):
        affected_enrollments = (
            new_entries.select("enrollment_id")
            .union(pending_changes.select("enrollment_id"))
            .distinct()
        )
        patients = (
            enrollments.join(affected_enrollments, "enrollment_id", "left_semi")
            .select("patient_id")
            .distinct()
        )
        enrollments = materialize(
            join_by_patient(enrollments, materialize(patients), "left_semi")
        )
        log = store.read_from(_LOG, enrollments, "enrollment_id")
    store.facts["swept_at"] = [time.isoformat() for time in sweeps]

    previous_states = (
        store.read(_STATES).join(enrollments, "patient_id", "left_semi")
        if _STATES in store
        else None
    )
    writes = materialize(
        _aggregate_patient_writes(log, enrollments).join(
            _get_baseline_rows(tracker, store, enrollments, previous_states),
            "patient_id",
            "full",
        )
    )
    due_enrollments = _get_due_at_sweeps(log, sweeps).join(
        enrollments.select("enrollment_id", "patient_id"), "enrollment_id"
    )
    causes = salted_join(
        due_enrollments,
        writes,
        ["patient_id"],
        "inner",
        by="enrollment_id",
        like=enrollments,
    )
    causes = causes.where("stored IS NOT NULL OR listed_at < swept_at").select(
        *_CAUSE_KEY, "patient_id", "max_duedate"
    )
    if _CAUSES in store:
        existing_causes = store.read_from(_CAUSES, enrollments, "enrollment_id").join(
            enrollments, "enrollment_id", "left_semi"
        )
        causes = causes.join(existing_causes.select(_CAUSE_KEY), _CAUSE_KEY, "full")
    causes = store.upsert(_CAUSES, causes, _CAUSE_KEY, withdraw=isnull("patient_id"))

    states = store.upsert(_STATES, _resolve_list_states(writes, causes), ["patient_id"])
    _write_changed_list_rows(tracker, store, states, previous_states)


def _get_completed_sweeps(store: Store) -> set[datetime]:
    return set(map(datetime.fromisoformat, store.facts["swept_at"]))


def _build_log_entries(events: DataFrame) -> DataFrame:
    open_due = when(is_open(), col("duedate")).alias("open_due")
    return events.select(
        "enrollment_id", "event_id", "seq", "changed_at", "value", open_due
    )


def _aggregate_patient_writes(log: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Return each patient's ``first`` and ``last`` matching change, and the earliest change timestamp."""
    per_enrollment = (
        log.where("value IS NOT NULL")
        .groupBy("enrollment_id")
        .agg(
            expr("min(seq) AS seq"),
            expr("max(struct(seq, value, changed_at)) AS last"),
            expr("min(changed_at) AS listed_at"),
        )
    )
    return (
        per_enrollment.join(enrollments, "enrollment_id")
        .groupBy("patient_id")
        .agg(
            expr("min(struct(seq, created)) AS first"),
            expr("max(last) AS last"),
            expr("min(listed_at) AS listed_at"),
        )
    )


def _get_baseline_rows(
    tracker: Tracker,
    store: Store,
    enrollments: DataFrame,
    previous_states: DataFrame | None,
) -> DataFrame:
    """Return the patients' working-list rows as ``stored`` before this stream first processed them."""
    working_list = read_stored_attribute(
        tracker, store, tracker.program.working_list_attribute
    )
    rows = working_list.join(enrollments, "patient_id", "left_semi").selectExpr(
        "patient_id", "struct(value, lastupdated, storedby) AS stored"
    )
    return (
        rows
        if previous_states is None
        else rows.join(previous_states, "patient_id", "left_anti").union(
            previous_states.select(rows.columns)
        )
    )


def _get_due_at_sweeps(log: DataFrame, sweeps: list[datetime]) -> DataFrame:
    """Return the enrollments due at each sweep, based on the changes written before it."""
    return (
        log.withColumn(
            "swept_at",
            explode(array(*map(moment, sweeps)).cast("array<timestamp_ntz>")),
        )
        .where("changed_at < swept_at")
        .groupBy(*_CAUSE_KEY, "event_id")
        .agg(max_by("open_due", "seq").alias("open_due"))
        .groupBy(*_CAUSE_KEY)
        .agg(F.max("open_due").alias("max_duedate"))
        .where(col("max_duedate") < col("swept_at") + lit(DUE_HORIZON))
    )


def _resolve_list_states(writes: DataFrame, causes: DataFrame) -> DataFrame:
    """Resolve each patient's row from the change with the highest ``seq``, unless a later sweep overrides it."""
    sweep_stats = causes.groupBy("patient_id").agg(
        count_distinct("swept_at").alias("n_sweeps"),
        F.max("swept_at").alias("swept_at"),
    )
    set_by_expr = """
        CASE WHEN swept_at > last.changed_at OR swept_at IS NOT NULL AND last IS NULL THEN 'sweep'
             WHEN last IS NOT NULL THEN 'change'
             ELSE 'stored' END AS set_by"""
    row_expr = f"""
        CASE set_by WHEN 'stored' THEN stored
                    WHEN 'sweep' THEN struct('{OVERDUE_PENDING_CALL}' AS value, swept_at AS lastupdated,
                                             '{JOB_USER}' AS storedby)
                    ELSE struct(last.value, last.changed_at AS lastupdated, '{JOB_USER}' AS storedby) END AS row"""
    states = writes.join(sweep_stats, "patient_id", "left").selectExpr("*", set_by_expr)
    return states.selectExpr(
        "patient_id",
        "stored",
        "first.created AS enrolled_at",
        "set_by",
        "n_sweeps",
        row_expr,
    )


def _write_changed_list_rows(
    tracker: Tracker, store: Store, states: DataFrame, previous_states: DataFrame | None
) -> None:
    """Upsert only the rows whose result changed, to avoid overwriting intervening writes from other jobs."""
    previous_rows = states.selectExpr("patient_id", "stored AS row")
    if previous_states is not None:
        previous_rows = previous_rows.join(
            previous_states, "patient_id", "left_anti"
        ).union(previous_states.select("patient_id", "row"))
    working_list = read_stored_attribute(
        tracker, store, tracker.program.working_list_attribute
    ).select("patient_id", "created")
    changed_rows = (
        states.join(previous_rows, ["patient_id", "row"], "left_anti")
        .join(working_list, "patient_id", "left")
        .selectExpr(
            "patient_id",
            f"{tracker.working_list_id}L AS attribute_id",
            "row.value",
            "IF(stored IS NULL, enrolled_at, created) AS created",
            "row.lastupdated",
            "row.storedby",
        )
    )
    store.upsert("attribute_values", changed_rows, KEY_COLUMNS)
