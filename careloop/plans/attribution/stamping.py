"""Jobs that record reminder calls on their matching overdue visits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, max_by

from careloop.config import PROGRAM, Program
from careloop.functions.payload import cell_count
from careloop.functions.rules import (
    call_result,
    is_attended,
    is_booking,
    removal_reason,
)
from careloop.operators.attribution import (
    attach_call_details,
    credit_calls,
    attribution_sort_key,
)
from careloop.operators.events import patch_payloads
from careloop.operators.keyed import count_by_value
from careloop.operators.stamping import (
    CALL_OUTCOMES,
    select_call_fields,
    build_detail_patches,
    get_first_calls_by_seq,
    classify_calls,
    resolve_first_call,
    build_stamp_patches,
    extract_existing_stamps,
    match_overdue_visits,
)
from careloop.sources.scratch import materialize
from careloop.sources.store import Store
from careloop.sources.tracker import Source, Tracker

VISIT_OUTCOMES = ("enriched", "no_previous_call")


def stamp_overdue_visits(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    program: Program = PROGRAM
) -> DataFrame:
    """Write the first-call date to each overdue booking, resetting it with each new month of calls.

    Calls are applied in arrival order. A call overwrites the stamp if it is dated earlier or in a later month.
    Publishes ``tracker_events``, ``stamped_visits`` and ``unreadable_stamps`` (bookings whose malformed
    stamp blocks all calls until it is corrected). Returns one row per stamped visit.
    """
    tracker = Tracker(spark, source, program)
    store = Store(spark, output)
    is_booked_visit = tracker.is_visit & is_booking()
    stamps = materialize(extract_existing_stamps(tracker.visits, program))
    classified_calls = classify_calls(
        _match_calls_to_visits(tracker).where("visit_id IS NOT NULL"), stamps
    )
    stamped_visits = store.replace(
        "stamped_visits", resolve_first_call(classified_calls)
    )
    events = _write_stamps(tracker, store, build_stamp_patches(stamped_visits, program))
    malformed = store.replace(
        "unreadable_stamps",
        stamps.where("held.unreadable").select("visit_id", "held.value"),
    )
    store.publish(stamped=stamped_visits.count(), unreadable_stamps=malformed.count())

    cell_counts = events.where(is_booked_visit).select(
        col("event_id").alias("visit_id"), cell_count("payload").alias("n_cells")
    )
    return stamped_visits.drop("seq", "n_writes").join(cell_counts, "visit_id")


def stamp_first_call_details(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    program: Program = PROGRAM
) -> DataFrame:
    """Copy the date, result and reason of the first call, by arrival order, to each overdue booking.

    Existing stamps are never overwritten. Publishes ``tracker_events`` and
    ``first_calls``, and returns one row per stamped visit.
    """
    tracker = Tracker(spark, source, program)
    store = Store(spark, output)
    is_booked_visit = tracker.is_visit & is_booking()
    first_calls = store.replace(
        "first_calls",
        get_first_calls_by_seq(tracker.calls, tracker.visits, program).drop("seq"),
    )
    patches = build_detail_patches(
        attach_call_details(first_calls, tracker.calls, program), program
    )
    events = _write_stamps(tracker, store, patches)
    store.publish(stamped=first_calls.count())

    return first_calls.join(
        events.where(is_booked_visit).withColumnRenamed("event_id", "visit_id"),
        "visit_id",
    ).select(
        "visit_id",
        "enrollment_id",
        "status",
        "call_id",
        "first_call_at",
        call_result(program).alias("result"),
        removal_reason(program).alias("reason"),
        cell_count("payload").alias("n_cells"),
    )


def attribution_outcomes(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    program: Program = PROGRAM
) -> DataFrame:
    """Audit the stamping outcome of every call and the enrichment outcome of every attended visit.

    Publishes and returns ``attribution_outcomes``, recording the counts per kind and outcome as metadata.
    """
    tracker = Tracker(spark, source, program)
    store = Store(spark, output)
    call_matches = _match_calls_to_visits(tracker)
    call_outcomes = (
        classify_calls(
            call_matches.where("visit_id IS NOT NULL"),
            materialize(extract_existing_stamps(tracker.visits, program)),
        )
        .unionByName(
            call_matches.where("visit_id IS NULL").withColumn(
                "outcome", lit("no_overdue_visit")
            )
        )
        .selectExpr(
            "call_id AS event_id", "'call' AS kind", "visit_id AS target_id", "outcome"
        )
    )
    attributions = credit_calls(tracker.events, tracker.is_visit, tracker.is_call)
    visit_outcomes = (
        tracker.visits.where(is_attended())
        .join(
            attributions.selectExpr("visit_id AS event_id", "call_id"),
            "event_id",
            "left",
        )
        .selectExpr(
            "event_id",
            "'visit' AS kind",
            "IF(call_id IS NULL, 'no_previous_call', 'enriched') AS outcome",
        )
    )
    audit = store.replace(
        "attribution_outcomes",
        call_outcomes.unionByName(visit_outcomes, allowMissingColumns=True),
    )
    counts = count_by_value(audit, "outcome", CALL_OUTCOMES + VISIT_OUTCOMES)
    store.publish(
        call={outcome: counts[outcome] for outcome in CALL_OUTCOMES},
        visit={outcome: counts[outcome] for outcome in VISIT_OUTCOMES},
    )
    return audit


def compare_stamp_rules(
    spark: SparkSession, source: Source, *, program: Program = PROGRAM
) -> DataFrame:
    """Compare the calls selected by three attribution rules: first arrival, monthly replacement and event-time order.

    Returns one row per overdue booking that has calls and no stamp yet. The rules differ when calls
    span several months or arrive late.
    """
    tracker = Tracker(spark, source, program)
    stamps = extract_existing_stamps(tracker.visits, program)
    return (
        classify_calls(
            _match_calls_to_visits(tracker).where("visit_id IS NOT NULL"),
            stamps.limit(0),
        )
        .groupBy("visit_id")
        .agg(
            expr("count(*) AS n_calls"),
            expr("min_by(call_id, seq) AS first_arrival_id"),
            expr(
                "max_by(call_id, seq) FILTER (WHERE outcome = 'stamped') AS monthly_rule_id"
            ),
            max_by("call_id", attribution_sort_key("call_at", "call_id")).alias(
                "time_order_id"
            ),
        )
        .join(stamps, "visit_id", "left_anti")
        .selectExpr(
            "*",
            "first_arrival_id = monthly_rule_id AND monthly_rule_id = time_order_id AS all_agree",
        )
    )


def _match_calls_to_visits(tracker: Tracker) -> DataFrame:
    return materialize(
        match_overdue_visits(select_call_fields(tracker.calls), tracker.visits)
    )


def _write_stamps(tracker: Tracker, store: Store, patches: DataFrame) -> DataFrame:
    is_booked_visit = tracker.is_visit & is_booking()
    updated_events = patch_payloads(
        tracker.events.where(is_booked_visit).join(patches, "event_id", "left_semi"),
        patches,
    )
    return tracker.revise(
        store,
        "tracker_events",
        patch_payloads(tracker.events, patches, is_booked_visit),
        updated_events,
    )
