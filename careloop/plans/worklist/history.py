"""Working-list history, reconstructed from the change feed because the stored list holds only current state.

Most reports first aggregate the feed to one row per key and day or month. This bounds each window
partition by the number of periods, even for a skewed key such as a catch-all enrollment.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    when,
)

from careloop.config import (
    CALLED,
    DUE_HORIZON,
    FEED_END,
    FEED_START,
    LIST_STATES,
    OVERDUE_PENDING_CALL,
    PROGRAM,
    SNAPSHOT_AT,
    Program,
)
from careloop.functions.dates import day_of, days_between, moment, month_of
from careloop.functions.rules import changed_since, is_insert, is_open, turned_overdue
from careloop.operators.events import with_patient
from careloop.operators.keyed import latest_per_key
from careloop.operators.ordered import (
    OrderedRows,
    count_after,
    count_before,
    max_before,
    min_after,
)
from careloop.operators.worklist import select_list_changes
from careloop.sources.scratch import materialize
from careloop.sources.store import Store
from careloop.sources.tracker import Source, Tracker


def became_overdue(spark: SparkSession, source: Source) -> DataFrame:
    """Return the changes in which an event of any program stage became overdue."""
    tracker = Tracker(spark, source)
    overdue_changes = tracker.changes.where(turned_overdue())
    deduplicated = overdue_changes.select(
        "seq", "event_id", "enrollment_id", "old_status", "duedate", "changed_at"
    ).distinct()
    return with_patient(
        deduplicated, tracker.enrollments, "left", like=overdue_changes
    ).select(
        "seq",
        "event_id",
        "patient_id",
        "old_status",
        "duedate",
        "changed_at",
        days_between("duedate", "changed_at").alias("days_past_due"),
    )


def working_list_history(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    program: Program = PROGRAM,
) -> DataFrame:
    """Build each patient's SCD Type 2 history, with one row (spell) per run of changes setting the same state.

    Publishes and returns ``working_list_spells``.
    """
    tracker = Tracker(spark, source, program)
    store = Store(spark, output)
    list_changes = with_patient(
        _get_list_changes(tracker), tracker.enrollments, like=tracker.changes
    )
    deduplicated = materialize(
        list_changes.select("patient_id", "seq", "value", "changed_at").distinct()
    )
    state_history = (
        OrderedRows.of(deduplicated, ["patient_id"], "seq")
        .scan(previous=max_before("struct(seq, value)"), n_later=count_after())
        .where("NOT previous.value <=> value")
        .scan(
            n_earlier=count_before(),
            next=min_after("struct(seq, value, changed_at, n_later)"),
        )
        .rows.selectExpr(
            "patient_id",
            "n_earlier + 1 AS spell_no",
            "value",
            "changed_at AS valid_from",
            "next.changed_at AS valid_to",
            "next.value AS next_value",
            "n_later - coalesce(next.n_later, -1) AS n_changes",
        )
    )
    state_history = store.replace("working_list_spells", state_history)
    store.publish()
    return state_history


def working_list_drift(
    spark: SparkSession,
    source: Source,
    *,
    snapshot_at: datetime = SNAPSHOT_AT,
    program: Program = PROGRAM,
) -> DataFrame:
    """Reconcile the stored working list against the change feed up to the snapshot and return the mismatches."""
    tracker = Tracker(spark, source, program)
    latest_changes = _get_latest_per_patient(
        tracker, _get_list_changes(tracker).where(~changed_since(snapshot_at))
    )
    issue_expr = """
        CASE WHEN attribute_id IS NULL THEN 'missing_row'
             WHEN expected_value IS NULL THEN 'no_source'
             WHEN NOT value <=> expected_value THEN 'wrong_value' END AS issue"""
    return (
        tracker.working_list.join(
            latest_changes.selectExpr("patient_id", "value AS expected_value"),
            "patient_id",
            "full",
        )
        .selectExpr("patient_id", issue_expr, "value AS stored_value", "expected_value")
        .where("issue IS NOT NULL")
    )


def working_list_daily_counts(
    spark: SparkSession,
    source: Source,
    *,
    start: datetime = FEED_START,
    end: datetime = FEED_END,
    program: Program = PROGRAM,
) -> DataFrame:
    """Count the patients in, entering and leaving each state per day, from ``start`` to ``end`` (exclusive)."""
    tracker = Tracker(spark, source, program)
    patient_window = Window.partitionBy("patient_id").orderBy("day")
    # The highest seq takes precedence, even over a change written on a later day.
    transitions = (
        _get_daily_writes(tracker)
        .withColumn("state", max_by("value", "seq").over(patient_window))
        .withColumn("left_state", lag("state").over(patient_window))
        .where("NOT state <=> left_state")
        .selectExpr(
            "day AS list_day",
            "stack(2, state, 1, 0, left_state, 0, 1) AS (value, entered, left)",
        )
        .where("value IS NOT NULL")
    )
    first_day = day_of(moment(start))
    date_spine = (
        spark.range((end.date() - start.date()).days, numPartitions=1)
        .select(
            date_add(first_day, col("id").cast("int")), explode(lit(list(LIST_STATES)))
        )
        .selectExpr("*", "0", "0")
    )
    state_window = Window.partitionBy("value").orderBy("list_day")
    return (
        transitions.union(date_spine)
        .groupBy("list_day", "value")
        .agg(F.sum("entered").alias("n_entered"), F.sum("left").alias("n_left"))
        .withColumn("n_patients", F.sum(expr("n_entered - n_left")).over(state_window))
        .where((col("list_day") >= first_day) & (col("list_day") < day_of(moment(end))))
        .select("list_day", "value", "n_patients", "n_entered", "n_left")
    )


def overdue_patients_monthly(
    spark: SparkSession,
    source: Source,
    *,
    start: datetime = FEED_START,
    end: datetime = FEED_END,
    program: Program = PROGRAM,
) -> DataFrame:
    """Count booked and overdue patients per facility at each month start, and overdue patients called that month.

    Covers the month starts strictly between ``start`` and ``end``.
    """
    tracker = Tracker(spark, source, program)
    first_month = add_months(month_of(moment(start)), 1)
    last_month = month_of(moment(end - timedelta.resolution))
    effective_month = greatest(add_months(month_of("changed_at"), 1), first_month)
    event_window = Window.partitionBy("event_id").orderBy("shows_from")
    booked_enrollments = (
        _get_open_due_dates(tracker.changes, effective_month.alias("shows_from"))
        .where(col("shows_from") <= last_month)
        .withColumns(
            {
                "open_due": max_by("open_due", "seq").over(event_window),
                "shows_until": coalesce(
                    add_months(lead("shows_from").over(event_window), -1), last_month
                ),
            }
        )
        .where("open_due IS NOT NULL")
        .selectExpr(
            "*",
            "explode(sequence(shows_from, shows_until, INTERVAL 1 MONTH)) AS month_start",
        )
        .groupBy("enrollment_id", "month_start")
        .agg(F.max("open_due").alias("max_duedate"))
    )
    call_months = tracker.changes.where(tracker.is_call & is_insert()).select(
        "enrollment_id",
        month_of("executiondate").alias("month_start"),
        lit(True).alias("has_call"),
    )
    is_due = _first_due_midnight("max_duedate") <= col("month_start")
    return (
        booked_enrollments.join(
            call_months.distinct(), ["enrollment_id", "month_start"], "left"
        )
        .join(tracker.enrollments.where("patient_id IS NOT NULL"), "enrollment_id")
        .groupBy("month_start", "org_unit_id", "patient_id")
        .agg(
            bool_or(is_due).alias("due"),
            bool_or(is_due & col("has_call")).alias("called"),
        )
        .groupBy("month_start", "org_unit_id")
        .agg(
            count("*").alias("n_booked"),
            count_if("due").alias("n_due"),
            count_if("called").alias("n_called"),
        )
    )


def replay_with_nightly_sweeps(
    spark: SparkSession,
    source: Source,
    *,
    start: datetime = FEED_START,
    end: datetime = FEED_END,
    program: Program = PROGRAM,
) -> DataFrame:
    """Rebuild the working list with nightly overdue sweeps and count how often they reset each patient's state.

    Sweeps run at every midnight after ``start`` up to and including ``end``. They are evaluated
    without iteration: a written value is reset to overdue once if the patient is due at any
    midnight before the next write, and is otherwise unchanged.
    """
    tracker = Tracker(spark, source, program)
    first_sweep = date_add(day_of(moment(start)), 1)
    last_sweep = day_of(moment(end))
    daily_writes = _get_daily_writes(tracker).selectExpr(
        "patient_id", "day + 1 AS midnight", "value"
    )
    due_transitions = with_patient(
        _get_due_transitions(tracker.changes), tracker.enrollments
    ).drop("enrollment_id")
    patient_window = Window.partitionBy("patient_id").orderBy("midnight")
    next_change_date = lead("midnight", default=date.max).over(patient_window)
    overlaps_sweep = (col("midnight") <= last_sweep) & (next_change_date > first_sweep)
    return (
        daily_writes.unionByName(due_transitions, allowMissingColumns=True)
        .groupBy("patient_id", "midnight")
        .agg(F.max("value").alias("value"), F.sum("step").alias("step"))
        .select(
            "patient_id",
            F.max(expr("IF(value IS NULL, NULL, struct(midnight, value))"))
            .over(patient_window)
            .alias("write"),
            ((F.sum("step").over(patient_window) > 0) & overlaps_sweep).alias("swept"),
        )
        .where("write IS NOT NULL")
        .groupBy("patient_id", "write")
        .agg(
            expr(
                f"bool_or(swept) AND write.value <> '{OVERDUE_PENDING_CALL}' AS flipped"
            )
        )
        .groupBy("patient_id")
        .agg(
            expr(
                f"max_by(IF(flipped, '{OVERDUE_PENDING_CALL}', write.value), write.midnight) AS value"
            ),
            expr("count_if(flipped) AS n_flips"),
            expr(f"count_if(flipped AND write.value = '{CALLED}') AS n_called_undone"),
        )
    )


def _get_list_changes(tracker: Tracker) -> DataFrame:
    return select_list_changes(tracker.changes, tracker.is_visit, tracker.is_call)


def _get_latest_per_patient(
    tracker: Tracker, list_changes: DataFrame, *group_cols: str
) -> DataFrame:
    """Return the highest-``seq`` change per patient and ``group_cols``, deduplicating by enrollment before the join."""
    changes = list_changes.select("enrollment_id", *group_cols, "seq", "value")
    patient_changes = with_patient(
        latest_per_key(changes, ["enrollment_id", *group_cols], ["seq"]),
        tracker.enrollments,
    )
    return latest_per_key(
        patient_changes.drop("enrollment_id"), ["patient_id", *group_cols], ["seq"]
    )


def _get_daily_writes(tracker: Tracker) -> DataFrame:
    return _get_latest_per_patient(
        tracker,
        _get_list_changes(tracker).withColumn("day", day_of("changed_at")),
        "day",
    )


def _get_open_due_dates(changes: DataFrame, period: Column) -> DataFrame:
    """Return the latest ``seq`` per event and period, with the due date as ``open_due`` if the event is still open."""
    return changes.groupBy("event_id", "enrollment_id", period).agg(
        F.max("seq").alias("seq"),
        max_by(when(is_open(), col("duedate")), "seq").alias("open_due"),
    )


def _first_due_midnight(due_date_col: str) -> Column:
    return date_add(day_of(col(due_date_col) - lit(DUE_HORIZON)), 1)


def _get_due_transitions(changes: DataFrame) -> DataFrame:
    """Return the midnights at which an enrollment becomes due (``step`` = 1) or stops being due (``step`` = -1).

    An enrollment is due while it has at least one due appointment and no upcoming ones. Both are tracked
    as running counts, which each event state increments when it begins and decrements when it ends.
    """
    open_intervals = (
        _get_open_due_dates(changes, date_add(day_of("changed_at"), 1).alias("begins"))
        .withColumn(
            "ends",
            lead("begins").over(Window.partitionBy("event_id").orderBy("begins")),
        )
        .where("open_due IS NOT NULL")
        .withColumn(
            "falls_due",
            least(greatest("begins", _first_due_midnight("open_due")), "ends"),
        )
    )
    enrollment_window = Window.partitionBy("enrollment_id").orderBy("midnight")
    is_due = (F.sum("past").over(enrollment_window) > 0) & (
        F.sum("ahead").over(enrollment_window) == 0
    )
    return (
        open_intervals.selectExpr(
            "enrollment_id",
            "stack(3, begins, 1, 0, falls_due, -1, 1, ends, 0, -1) AS (midnight, ahead, past)",
        )
        .where("midnight IS NOT NULL")
        .groupBy("enrollment_id", "midnight")
        .agg(F.sum("ahead").alias("ahead"), F.sum("past").alias("past"))
        .withColumn("due", is_due.cast("int"))
        .select(
            "enrollment_id",
            "midnight",
            (col("due") - lag("due", default=0).over(enrollment_window)).alias("step"),
        )
        .where("step <> 0")
    )
