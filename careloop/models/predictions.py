"""Models that predict missed visits and returns after a call.

Both models use point-in-time features, built only from the history strictly before each example.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from careloop.config import (
    CALL_RESULTS,
    GRACE_DAYS,
    PROGRAM,
    RETURN_WINDOW,
    SNAPSHOT_AT,
    Program,
)
from careloop.functions.dates import (
    to_epoch_days,
    day_of,
    days_between,
    moment,
    to_micros,
)
from careloop.functions.rules import (
    call_result,
    is_attended,
    has_event_time,
    is_insert,
    is_late,
    is_not_deleted,
    is_removal,
    recode_removal_reason,
    removal_reason,
    returned_within_window,
    occurred_before,
    turned_overdue,
)
from careloop.models.logistic import score_held_out
from careloop.operators.keyed import latest_per_key
from careloop.operators.ordered import (
    OrderedRows,
    asof_join,
    count_before,
    max_before,
    min_after,
)
from careloop.sources.scratch import materialize
from careloop.sources.store import Store
from careloop.sources.tracker import Source, Tracker

# No single patient has this many visits; an enrollment that does is shared by walk-in patients.
_HIGH_VISIT_COUNT_THRESHOLD = 60

# History features are smoothed rates. Raw counts grow as the feed accumulates and would cause score drift.
_MISSED_VISIT_FEATURES = [
    f"n_attended > {_HIGH_VISIT_COUNT_THRESHOLD}",
    "(n_late + 0.5) / (n_attended + 2)",
    "(n_overdue + 0.3) / (n_booked + 2)",
    "n_calls / (n_calls + n_attended + 2)",
    "was_late",
    "lead_days < 0",
    "ln(1 + least(abs(lead_days), 365))",
    "weekday(due_day) >= 5",
]
_RETURN_FEATURES = [
    f"n_attended > {_HIGH_VISIT_COUNT_THRESHOLD}",
    *(f"result = '{result}'" for result in CALL_RESULTS),
    "implied_status = 'DIED'",
    "implied_status = 'TRANSFER'",
    "last_visit_at IS NULL",
    "ln(1 + datediff(call_at, last_visit_at))",
    "datediff(call_at, last_visit_at) > 120",
    "last_call_at > last_visit_at",
    "(n_late + 0.5) / (n_attended + 2)",
    "n_calls / (n_calls + n_attended + 2)",
]


def predict_missed_visit(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    train_before: datetime = datetime(2024, 9, 1),
    due_before: datetime = datetime(2025, 1, 1),
    model: str | None = None,
    program: Program = PROGRAM,
) -> DataFrame:
    """Predict, at booking time, how likely a patient is to miss the visit, so that reminders can be sent early.

    A booking is missed if the enrollment has no attendance within three days of its due date. Trains on
    bookings due before ``train_before``, unless ``model`` points to an earlier run's output. Publishes
    ``scores`` with the model, and returns the held-out bookings with their ``risk``.
    """
    tracker = Tracker(spark, source, program)
    store = Store(spark, output)
    newly_attended = (
        tracker.is_visit
        & is_attended()
        & expr("op = 'I' OR old_status NOT IN ('ACTIVE', 'COMPLETED')")
    )
    event_flags = {
        "booked": tracker.is_visit & is_insert() & expr("status = 'SCHEDULE'"),
        "attended": newly_attended,
        "late": newly_attended & is_late(),
        "overdue": turned_overdue(),
        "calls": tracker.is_call & is_insert(),
    }
    changes = (
        tracker.changes.withColumns(event_flags)
        .where(" OR ".join(event_flags))
        .select(
            "enrollment_id", "seq", "event_id", "duedate", "changed_at", *event_flags
        )
    )
    bookings = (
        OrderedRows.of(changes.distinct(), ["enrollment_id"], "seq", like=changes)
        .scan(
            last=max_before("IF(attended, struct(seq, late), NULL)"),
            **{f"n_{name}": count_before(name) for name in event_flags},
        )
        .rows.where(col("booked") & (col("duedate") < moment(due_before)))
        .select(
            "enrollment_id",
            "seq",
            col("event_id").alias("visit_id"),
            day_of("duedate").alias("due_day"),
            (col("duedate") < moment(train_before)).alias("is_training"),
            days_between("changed_at", "duedate").alias("lead_days"),
            col("last.late").alias("was_late"),
            *(f"n_{name}" for name in event_flags),
        )
    )

    columns = ["event_id", "seq", "enrollment_id", "status", "deleted", "executiondate"]
    visits = tracker.changes.where(tracker.is_visit).select(columns)
    attendances = (
        latest_per_key(visits, ["event_id"], ["seq"])
        .where(is_not_deleted() & is_attended())
        .select("enrollment_id", day_of("executiondate").alias("came_on"))
        .withColumn("position", to_epoch_days("came_on"))
    )
    # Find the latest attendance as of the end of the grace period, then check whether it falls within that period.
    bookings_with_cutoff = bookings.withColumn(
        "position", to_epoch_days("due_day") + GRACE_DAYS + 1
    )
    examples = asof_join(
        materialize(bookings_with_cutoff), materialize(attendances), ["enrollment_id"]
    ).withColumn("missed", expr(f"came_on IS NULL OR came_on < due_day - {GRACE_DAYS}"))
    scores = score_held_out(
        store, examples.drop("came_on"), _MISSED_VISIT_FEATURES, "missed", "risk", model
    )
    return scores.select("seq", "visit_id", "due_day", "missed", "risk")


def predict_return_after_call(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    train_before: datetime = datetime(2024, 8, 1),
    as_of: datetime = SNAPSHOT_AT,
    model: str | None = None,
    program: Program = PROGRAM,
) -> DataFrame:
    """Predict which called patients return within 15 days, so that the rest can be prioritized for another call.

    Trains on calls before ``train_before``, unless ``model`` points to an earlier run's output.
    Publishes ``scores`` with the model, and returns the held-out calls whose 15-day window had ended
    by ``as_of``, with the predicted probability in ``chance``.
    """
    tracker = Tracker(spark, source, program)
    store = Store(spark, output)
    is_attended_visit = tracker.is_visit & is_attended()
    is_eligible_call = tracker.is_call & occurred_before(as_of - RETURN_WINDOW)
    events = tracker.events.where(
        is_not_deleted() & has_event_time() & (is_attended_visit | is_eligible_call)
    ).select(
        "enrollment_id",
        "event_id",
        "executiondate",
        to_micros("executiondate").alias("position"),
        tracker.is_call.alias("is_call"),
        (is_attended_visit & is_late()).alias("late"),
        when(tracker.is_call, call_result(program)).alias("result"),
        when(is_removal(program), recode_removal_reason(removal_reason(program))).alias(
            "implied_status"
        ),
    )
    visit_time_sql = "IF(is_call, NULL, executiondate)"
    examples = (
        OrderedRows.of(events, ["enrollment_id"], "position")
        .scan(
            n_calls=count_before("is_call"),
            n_attended=count_before("NOT is_call"),
            n_late=count_before("late"),
            last_call_at=max_before("IF(is_call, executiondate, NULL)"),
            last_visit_at=max_before(visit_time_sql),
            returned_at=min_after(visit_time_sql),
        )
        .rows.where("is_call")
        .withColumn("is_training", occurred_before(train_before))
        .withColumnsRenamed({"event_id": "call_id", "executiondate": "call_at"})
        .withColumn("returned", returned_within_window())
        .drop("position", "is_call", "late", "returned_at")
    )
    scores = score_held_out(
        store, examples, _RETURN_FEATURES, "returned", "chance", model
    )
    return scores.select("call_id", "call_at", "returned", "chance")
