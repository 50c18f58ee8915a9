"""Reports on the intermediate steps of call attribution, for tracing why a call was attributed to a visit."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    json_object_keys,
    lit,
    when,
)

from careloop.config import PROGRAM, Program
from careloop.functions.dates import days_between, month_of
from careloop.functions.payload import cell_field, parse_cells, merge_payloads
from careloop.functions.rules import call_result, is_attended, has_event_time
from careloop.operators.attribution import (
    attach_call_details,
    credit_calls,
    build_visit_timeline,
)
from careloop.operators.keyed import salted_join, tiled_join
from careloop.operators.stamping import match_overdue_visits
from careloop.sources.scratch import materialize
from careloop.sources.tracker import Source, Tracker

_GAP_KEY = ["enrollment_id", "previous_at"]


def asof_overdue_visit(
    spark: SparkSession, source: Source, *, program: Program = PROGRAM
) -> DataFrame:
    """For each call, find the booking that was most recently overdue on the day of the call."""
    tracker = Tracker(spark, source, program)
    calls = tracker.calls.selectExpr(
        "event_id AS call_id", "enrollment_id", "executiondate AS call_at"
    )
    return match_overdue_visits(calls, tracker.visits).select(
        *calls.columns,
        "visit_id",
        "duedate",
        days_between("duedate", "call_at").alias("days_overdue")
    )


def previous_visit_date(
    spark: SparkSession, source: Source, *, program: Program = PROGRAM
) -> DataFrame:
    """For each attended visit, find the enrollment's latest strictly earlier visit time and the gap in days."""
    tracker = Tracker(spark, source, program)
    dated_visits = build_visit_timeline(
        tracker.events, tracker.is_visit, is_call=lit(False)
    ).rows.where("is_attended")
    undated_visits = tracker.visits.where(is_attended() & ~has_event_time()).select(
        "event_id", "enrollment_id"
    )
    return dated_visits.unionByName(undated_visits, allowMissingColumns=True).select(
        col("event_id").alias("visit_id"),
        "enrollment_id",
        col("executiondate").alias("visit_at"),
        "previous_at",
        days_between("previous_at", "executiondate").alias("gap_days"),
    )


def calls_between_visits(
    spark: SparkSession, source: Source, *, program: Program = PROGRAM
) -> DataFrame:
    """List the calls made between each attended visit and the previous visit."""
    tracker = Tracker(spark, source, program)
    gap_events = _assign_visit_gaps(tracker)
    gap_counts = gap_events.groupBy(*_GAP_KEY).agg(
        count_if("is_attended").alias("n_left"), count_if("is_call").alias("n_right")
    )
    return tiled_join(
        *_get_gap_visits_and_calls(tracker, gap_events),
        _GAP_KEY,
        ("visit_id", "call_id"),
        gap_counts
    ).select(
        "visit_id",
        "call_id",
        "previous_at",
        "call_at",
        "visit_at",
        "result",
        "call_created",
        "call_updated",
    )


def first_call_per_month(
    spark: SparkSession, source: Source, *, program: Program = PROGRAM
) -> DataFrame:
    """Select the first call of every calendar month between each attended visit and the previous visit.

    ``is_latest`` flags the call that enrichment attributes to the visit.
    """
    tracker = Tracker(spark, source, program)
    visits, calls = _get_gap_visits_and_calls(tracker, _assign_visit_gaps(tracker))
    monthly_calls = (
        calls.groupBy(*_GAP_KEY, month_of("call_at").alias("call_month")).agg(
            expr("min(struct(call_at, call_id, result)) AS first"),
            expr("count(*) AS n_calls"),
        )
        # Window partitions stay small: each gap now has one row per month, regardless of call volume.
        .withColumn(
            "is_latest",
            col("call_month")
            == F.max("call_month").over(Window.partitionBy(*_GAP_KEY)),
        )
    )
    return salted_join(visits, monthly_calls, _GAP_KEY, "inner", by="visit_id").select(
        "visit_id",
        "call_month",
        "first.call_id",
        "first.call_at",
        "first.result",
        "n_calls",
        "is_latest",
    )


def enriched_visit_cells(
    spark: SparkSession, source: Source, *, program: Program = PROGRAM
) -> DataFrame:
    """Explode each enriched visit's payload into one row per cell, with the cell's origin."""
    tracker = Tracker(spark, source, program)
    attributions = materialize(
        credit_calls(tracker.events, tracker.is_visit, tracker.is_call).select(
            "visit_id", "call_id"
        )
    )
    visits = tracker.visits.where(is_attended()).selectExpr(
        "event_id AS visit_id", "payload"
    )
    enriched = (
        attach_call_details(attributions, tracker.calls, program)
        .join(visits, "visit_id")
        .select(
            "visit_id",
            json_object_keys("call_payload").alias("copied"),
            merge_payloads("payload", "call_payload", "stamp").alias("payload"),
        )
    )
    origin = (
        when(col("element") == program.stamp_element, "stamp")
        .when(expr("array_contains(copied, element)"), "call")
        .otherwise("visit")
    )
    return enriched.select(
        "visit_id", "copied", explode(parse_cells("payload")).alias("element", "cell")
    ).select(
        "visit_id",
        "element",
        origin.alias("origin"),
        cell_field("cell", "value").alias("value"),
        cell_field("cell", "created").alias("cell_created"),
        cell_field("cell", "lastUpdated").alias("cell_updated"),
        cell_field("cell", "storedBy").alias("stored_by"),
        cell_field("cell", "providedElsewhere").alias("provided_elsewhere"),
    )


def _assign_visit_gaps(tracker: Tracker) -> DataFrame:
    timeline = build_visit_timeline(
        tracker.events, tracker.is_visit, tracker.is_call
    ).rows
    return materialize(timeline.where("previous_at IS NOT NULL").drop("position"))


def _get_gap_visits_and_calls(
    tracker: Tracker, gap_events: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return attended visits and calls, keyed by visit gap so they can be paired with an equi-join."""
    visits = gap_events.where("is_attended").selectExpr(
        *_GAP_KEY, "event_id AS visit_id", "executiondate AS visit_at"
    )
    calls = gap_events.where("is_call").selectExpr(
        *_GAP_KEY, "event_id AS call_id", "executiondate AS call_at"
    )
    call_details = tracker.calls.select(
        col("event_id").alias("call_id"),
        call_result(tracker.program).alias("result"),
        col("created").alias("call_created"),
        col("lastupdated").alias("call_updated"),
    )
    return visits, calls.join(call_details, "call_id")
