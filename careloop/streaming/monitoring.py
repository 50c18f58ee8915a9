"""Streaming metrics for program managers: call counts, due enrollments and patient returns."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, floor, lit, when

from careloop.config import PROGRAM, RETURN_WINDOW, Program
from careloop.functions.dates import to_epoch_days, day_of, days_between
from careloop.functions.rules import (
    call_result,
    is_attended,
    has_event_time,
    is_due,
    is_insert,
    is_open,
    result_counts,
)
from careloop.operators.attribution import with_next_attendance
from careloop.operators.events import join_by_enrollment
from careloop.operators.keyed import latest_per_key, salted_join
from careloop.operators.worklist import (
    filter_due_appointments,
    aggregate_open_appointments,
)
from careloop.sources.scratch import materialize
from careloop.sources.store import Store
from careloop.sources.tracker import Source, Tracker
from careloop.streaming.change_log import append_to_log
from careloop.streaming.runner import CATCH_UP, FeedConsumer, StreamOptions


def stream_daily_call_counts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    stream: StreamOptions = CATCH_UP,
    program: Program = PROGRAM,
) -> DataFrame:
    """Count inserted calls per org unit and day, updating past days when calls are entered late.

    Each micro-batch adds its new calls to the stored counts for the affected days. Maintains
    and returns ``daily_call_counts``.
    """
    tracker = Tracker(spark, source, program)
    store = Store(spark, output)
    key_columns = ["org_unit_id", "call_day"]

    def process_batch(calls: DataFrame) -> None:
        new_calls = append_to_log(store, "counted_calls", calls)
        counts = new_calls.groupBy(*key_columns).agg(
            *result_counts("result"), count_if("is_late").alias("n_late")
        )
        if "daily_call_counts" in store:
            sum_exprs = [
                F.sum(col_name).alias(col_name)
                for col_name in counts.columns
                if col_name not in key_columns
            ]
            combined_counts = counts.withColumn("touched", lit(True)).unionByName(
                store.read("daily_call_counts"), allowMissingColumns=True
            )
            counts = (
                combined_counts.groupBy(*key_columns)
                .agg(*sum_exprs, F.max("touched").alias("touched"))
                .where("touched")
                .drop("touched")
            )
        store.upsert("daily_call_counts", counts, key_columns)

    consumer = FeedConsumer("daily_call_counts", tracker, store, stream)
    calls = (
        consumer.read()
        .where(tracker.is_call & is_insert())
        .select(
            "seq",
            "org_unit_id",
            day_of("executiondate").alias("call_day"),
            call_result(program).alias("result"),
            (days_between("executiondate", "changed_at") > 0).alias("is_late"),
        )
    )
    consumer.run(calls, process_batch)
    return store.read("daily_call_counts")


def stream_due_enrollments(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    stream: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Add enrollments as they become due, and remove them when the patient attends or rebooks.

    The as-of time is the high-water mark of ``changed_at``. Maintains and returns ``due_enrollments``.
    """
    tracker = Tracker(spark, source)
    store = Store(spark, output)

    def process_batch(changes: DataFrame) -> None:
        previous_as_of = datetime.fromisoformat(
            store.facts.get("clock", datetime.min.isoformat())
        )
        as_of = max(
            previous_as_of,
            changes.agg(F.max("changed_at")).first()[0] or previous_as_of,
        )
        store.facts["clock"] = as_of.isoformat()

        latest_events = store.newer(
            "event_states",
            latest_per_key(changes, ["event_id"], ["seq"]),
            "event_id",
            "seq",
        )
        latest_events = store.upsert("event_states", latest_events, ["event_id"])
        store.upsert(
            "open_events",
            latest_events,
            ["enrollment_id", "event_id"],
            withdraw=~is_open().eqNullSafe(True),
        )
        affected_enrollments = latest_events.select("enrollment_id").distinct()
        open_events = store.read_from(
            "open_events", affected_enrollments, "enrollment_id"
        )
        open_appointments = aggregate_open_appointments(
            join_by_enrollment(open_events, affected_enrollments, "left_semi")
        )
        updated_enrollments = store.upsert(
            "open_appointments",
            affected_enrollments.join(open_appointments, "enrollment_id", "left"),
            ["enrollment_id"],
        )

        newly_due = filter_due_appointments(
            store.read("open_appointments"), as_of
        ).where(~is_due("max_duedate", previous_as_of))
        not_due = ~is_due("max_duedate", as_of).eqNullSafe(True)
        store.upsert(
            "due_enrollments",
            updated_enrollments.unionByName(newly_due).distinct(),
            ["enrollment_id"],
            withdraw=not_due,
        )

    consumer = FeedConsumer("due_enrollments", tracker, store, stream)
    changes = consumer.read().select(
        "event_id", "enrollment_id", "seq", "status", "duedate", "changed_at"
    )
    consumer.run(changes, process_batch)
    return store.read("due_enrollments").select(
        "enrollment_id", "max_duedate", "n_open"
    )


def stream_call_returns(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    stream: StreamOptions = CATCH_UP,
    program: Program = PROGRAM,
) -> DataFrame:
    """Match each inserted call to the patient's first attended visit within 15 days, regardless of arrival order.

    Event time is bucketed into 15-day periods, so a return visit falls in its call's period or the next.
    Each micro-batch therefore rematches only the periods around its own rows instead of an enrollment's
    full history. Maintains and returns ``call_returns``.
    """
    tracker = Tracker(spark, source, program)
    store = Store(spark, output)
    period_key = ["enrollment_id", "period"]

    def process_batch(entries: DataFrame) -> None:
        new_entries = append_to_log(store, "return_log", entries, cluster_by=["period"])
        call_periods = new_entries.selectExpr(
            "enrollment_id",
            "explode(IF(is_call, array(period), array(period - 1, period))) AS period",
        )
        lookup_keys = call_periods.distinct().selectExpr(
            "enrollment_id",
            "stack(3, period, true, period, false, period + 1, false) AS (period, is_call)",
        )
        lookup_keys = materialize(lookup_keys)
        logged_entries = store.read_from("return_log", lookup_keys, "period")
        candidates = materialize(
            salted_join(
                logged_entries,
                lookup_keys,
                [*period_key, "is_call"],
                "left_semi",
                by="seq",
            )
        )
        calls = candidates.where("is_call").selectExpr(
            "seq",
            "event_id AS call_id",
            "enrollment_id",
            "executiondate AS call_at",
            "result",
        )
        matched_calls = (
            with_next_attendance(calls, candidates.where("NOT is_call"))
            .where("returned")
            .drop("returned")
        )
        store.upsert("call_returns", matched_calls, ["seq"])

    consumer = FeedConsumer("call_returns", tracker, store, stream)
    entries = (
        consumer.read()
        .where(
            has_event_time()
            & ((tracker.is_call & is_insert()) | (tracker.is_visit & is_attended()))
        )
        .select(
            "seq",
            "event_id",
            "enrollment_id",
            "executiondate",
            tracker.is_call.alias("is_call"),
            when(tracker.is_call, call_result(program)).alias("result"),
            floor(to_epoch_days("executiondate") / RETURN_WINDOW.days).alias("period"),
        )
    )
    consumer.run(entries, process_batch)
    return store.read("call_returns")
