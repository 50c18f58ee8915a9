"""Reports on reminder call volume and outcomes. Deleted and undated events are excluded."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    expr,
    product,
    when,
)

from careloop.config import PROGRAM, RETURN_WINDOW, SNAPSHOT_AT, Program
from careloop.functions.dates import days_between, moment, month_of
from careloop.functions.rules import (
    call_result,
    is_attended,
    has_event_time,
    is_not_deleted,
    result_counts,
    result_group,
    occurred_before,
)
from careloop.operators.attribution import with_next_attendance
from careloop.operators.events import with_patient
from careloop.operators.keyed import earliest_per_key
from careloop.sources.tracker import Source, Tracker


def call_results_rollup(
    spark: SparkSession, source: Source, *, program: Program = PROGRAM
) -> DataFrame:
    """Count calls, distinct patients and results by facility and month, with subtotals and a grand total."""
    tracker = Tracker(spark, source, program)
    enrollment_counts = (
        tracker.calls.where(is_not_deleted() & has_event_time())
        .withColumn("result", call_result(program))
        .groupBy(
            "enrollment_id",
            "org_unit_id",
            month_of("executiondate").alias("call_month"),
        )
        .agg(*result_counts("result"))
    )
    return (
        with_patient(enrollment_counts, tracker.enrollments, "left")
        .cube("org_unit_id", "call_month")
        .agg(
            expr(
                "array('unit_month', 'unit', 'month', 'total')[grouping_id()] AS grain"
            ),
            count_distinct("patient_id").alias("n_patients"),
            *(
                F.sum(col_name).alias(col_name)
                for col_name in ("n_calls", "n_agree", "n_remind", "n_remove")
            ),
        )
        .where("n_calls > 0")
        .select(
            "grain",
            "org_unit_id",
            "call_month",
            "n_calls",
            "n_patients",
            "n_agree",
            "n_remind",
            "n_remove",
        )
        .selectExpr("*", "n_calls - n_agree - n_remind - n_remove AS n_other")
    )


def return_to_care_after_call(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = SNAPSHOT_AT,
    program: Program = PROGRAM
) -> DataFrame:
    """Compute the 15-day return rate after each enrollment's first call of the month, by month and call result.

    Calls whose 15-day return window is still open at ``as_of`` are excluded.
    """
    tracker = Tracker(spark, source, program)
    calls_with_attendance = with_next_attendance(
        _get_calls_before(tracker, as_of - RETURN_WINDOW),
        tracker.visits.where(is_not_deleted() & is_attended()),
    ).withColumn("call_month", month_of("call_at"))
    return (
        earliest_per_key(
            calls_with_attendance,
            ["enrollment_id", "call_month"],
            ["call_at", "event_id"],
        )
        .groupBy("call_month", "result_group")
        .agg(
            expr("count(*) AS n_calls"),
            expr("count_if(returned) AS n_returned"),
            expr("count_if(returned) / count(*) AS return_rate"),
            avg(when(col("returned"), days_between("call_at", "returned_at"))).alias(
                "mean_days"
            ),
        )
    )


def time_to_return_curve(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = SNAPSHOT_AT,
    program: Program = PROGRAM
) -> DataFrame:
    """Estimate a Kaplan-Meier curve of the time from a call to the next attended visit, by call result.

    Patients who have not returned by ``as_of`` are right-censored at that time.
    """
    tracker = Tracker(spark, source, program)
    attended_visits = tracker.visits.where(
        is_not_deleted() & is_attended() & occurred_before(as_of)
    )
    duration = days_between("call_at", coalesce("returned_at", moment(as_of)))
    result_window = Window.partitionBy("result_group")
    return (
        with_next_attendance(_get_calls_before(tracker, as_of), attended_visits)
        .groupBy("result_group", duration.alias("duration_days"))
        .agg(count("*").alias("n_cases"), count("returned_at").alias("n_returned"))
        .select(
            "result_group",
            "duration_days",
            F.sum("n_cases")
            .over(result_window.orderBy(desc("duration_days")))
            .alias("n_at_risk"),
            "n_returned",
            expr("n_cases - n_returned AS n_censored"),
        )
        .withColumn(
            "still_away",
            product(expr("1 - n_returned / n_at_risk")).over(
                result_window.orderBy("duration_days")
            ),
        )
    )


def _get_calls_before(tracker: Tracker, cutoff: datetime) -> DataFrame:
    return tracker.calls.where(is_not_deleted() & occurred_before(cutoff)).select(
        "event_id",
        "enrollment_id",
        col("executiondate").alias("call_at"),
        result_group(call_result(tracker.program)).alias("result_group"),
    )
