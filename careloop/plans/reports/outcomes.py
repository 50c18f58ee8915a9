"""Reports on patient retention and blood pressure control."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    inline,
    lead,
    lit,
    months_between,
    sequence,
    struct,
)

from careloop.config import PROGRAM, PROGRAM_START, SNAPSHOT_AT, Program
from careloop.functions.dates import day_of, moment, month_of, quarter_of
from careloop.functions.payload import parse_bp_reading
from careloop.functions.rules import (
    is_attended,
    has_event_time,
    is_not_deleted,
    occurred_before,
)
from careloop.operators.events import join_by_patient, with_patient
from careloop.operators.keyed import latest_per_key, salted_join
from careloop.operators.status import removals
from careloop.sources.scratch import materialize
from careloop.sources.tracker import Source, Tracker

_BP_CONTROLLED_CONDITION = "systolic < 140 AND diastolic < 90"
_RECENT_CALL_WINDOW = timedelta(days=30)
# Minimum months since the last visit to classify a patient as missing visits or lost to follow-up.
_MISSED_MONTHS = 3
_LOST_MONTHS = 12


def cohort_retention(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = SNAPSHOT_AT,
    program: Program = PROGRAM,
) -> DataFrame:
    """Group patients into cohorts by first visit month and compute the share attending in each complete month."""
    tracker = Tracker(spark, source, program)
    cutoff = datetime(as_of.year, as_of.month, 1)
    visits = tracker.visits.where(
        is_not_deleted() & is_attended() & occurred_before(cutoff)
    )
    # The set size is bounded by the number of months, regardless of how many visits a patient has.
    enrollment_months = visits.groupBy("enrollment_id").agg(
        collect_set(month_of("executiondate")).alias("months")
    )
    attendance_counts = (
        with_patient(enrollment_months, tracker.enrollments)
        .selectExpr("patient_id", "explode(months) AS month")
        .groupBy("patient_id")
        .agg(collect_set("month").alias("months"))
        .selectExpr("array_min(months) AS cohort_month", "explode(months) AS month")
        .groupBy(
            "cohort_month",
            expr("int(months_between(month, cohort_month)) AS months_since"),
        )
        .count()
    )
    months_observed = months_between(day_of(moment(cutoff)), "cohort_month").cast("int")
    return (
        attendance_counts.groupBy("cohort_month")
        .agg(
            expr(
                "map_from_entries(collect_list(struct(months_since, count))) AS attending"
            )
        )
        .withColumn("months_since", explode(sequence(lit(0), months_observed - 1)))
        .selectExpr(
            "cohort_month",
            "months_since",
            "attending[0] AS n_cohort",
            "zeroifnull(attending[months_since]) AS n_attending",
        )
        .selectExpr("*", "n_attending / n_cohort AS share")
    )


def pressure_control_by_call(
    spark: SparkSession, source: Source, *, program: Program = PROGRAM
) -> DataFrame:
    """Compare quarterly blood pressure control between patients with and without a recent reminder call.

    Uses each patient's latest reading of the quarter. A patient counts as called if a call preceded
    that reading by at most 30 days.
    """
    tracker = Tracker(spark, source, program)
    bp_struct = struct(
        parse_bp_reading("payload", program.systolic_element).alias("systolic"),
        parse_bp_reading("payload", program.diastolic_element).alias("diastolic"),
    )
    readings = tracker.visits.where(
        is_not_deleted() & is_attended() & has_event_time()
    ).select(
        "enrollment_id",
        "event_id",
        col("executiondate").alias("read_at"),
        quarter_of("executiondate").alias("quarter_start"),
        # Inline a single-element array so the filter below is not pushed down, which would re-parse the payload.
        inline(array(bp_struct)),
    )
    key_cols = ["patient_id", "quarter_start"]
    order_cols = ["read_at", "event_id"]
    enrollment_readings = latest_per_key(
        readings.dropna(), ["enrollment_id", "quarter_start"], order_cols
    )
    patient_readings = with_patient(enrollment_readings, tracker.enrollments).drop(
        "enrollment_id"
    )
    latest_readings = materialize(
        latest_per_key(patient_readings, key_cols, order_cols)
    )

    # Join fan-out is bounded: a call matches at most two quarters, each with one reading per patient.
    call_window_end = col("executiondate") + lit(_RECENT_CALL_WINDOW)
    calls = tracker.calls.where(is_not_deleted() & has_event_time()).withColumn(
        "quarter_start",
        explode(
            array_distinct(
                array(quarter_of("executiondate"), quarter_of(call_window_end))
            )
        ),
    )
    reading_times = join_by_patient(
        tracker.enrollments, latest_readings.select(*key_cols, "read_at"), "inner"
    )
    called_patients = (
        salted_join(
            calls, reading_times, ["enrollment_id", "quarter_start"], "inner", by="seq"
        )
        .where(expr("executiondate < read_at") & (col("read_at") <= call_window_end))
        .selectExpr(*key_cols, "true AS was_called")
        .distinct()
    )
    return (
        latest_readings.join(called_patients, key_cols, "left")
        .fillna({"was_called": False})
        .groupBy("quarter_start", "was_called")
        .agg(
            expr("count(*) AS n_patients"),
            expr(f"count_if({_BP_CONTROLLED_CONDITION}) AS n_controlled"),
            expr("avg(systolic) AS mean_systolic"),
        )
    )


def care_outcomes_monthly(
    spark: SparkSession,
    source: Source,
    *,
    start: datetime = PROGRAM_START,
    as_of: datetime = SNAPSHOT_AT,
    program: Program = PROGRAM,
) -> DataFrame:
    """Count patients by facility, month and care outcome, such as controlled, lost or removed.

    Covers the month of ``start`` through the last complete month before ``as_of``. Each patient is counted
    once per month from their first attended visit, at the facility of their latest visit as of that month.
    """
    tracker = Tracker(spark, source, program)
    cutoff = datetime(as_of.year, as_of.month, 1)
    month = greatest(month_of("executiondate"), month_of(moment(start))).alias("month")
    bp_cols = {
        "systolic": parse_bp_reading("payload", program.systolic_element),
        "diastolic": parse_bp_reading("payload", program.diastolic_element),
    }
    controlled_expr = f"IF(systolic IS NULL OR diastolic IS NULL, NULL, {_BP_CONTROLLED_CONDITION}) AS controlled"
    visits = tracker.visits.where(
        is_not_deleted() & is_attended() & occurred_before(cutoff)
    ).withColumns(bp_cols)
    visits = visits.select(
        "enrollment_id",
        month,
        expr(
            f"struct(executiondate AS at, event_id, org_unit_id, {controlled_expr}) AS visit"
        ),
    )
    removal_calls = removals(
        tracker.calls.where(is_not_deleted() & occurred_before(cutoff)), program
    ).where("implied_status IS NOT NULL")
    removal_calls = removal_calls.select(
        "enrollment_id", month, col("executiondate").alias("removed_at")
    )

    # Aggregate to one row per patient and month with activity to bound the window size, then forward-fill the gaps.
    latest_aggs = [F.max(name).alias(name) for name in ("visit", "removed_at")]
    monthly_activity = (
        visits.unionByName(removal_calls, allowMissingColumns=True)
        .groupBy("enrollment_id", "month")
        .agg(*latest_aggs)
    )
    patient_window = Window.partitionBy("patient_id").orderBy("month")
    valid_until = add_months(
        coalesce(lead("month").over(patient_window), day_of(moment(cutoff))), -1
    )
    outcome_expr = f"""
        CASE WHEN removed_at > visit.at THEN 'removed'
             WHEN months_ago >= {_LOST_MONTHS} THEN 'lost'
             WHEN months_ago >= {_MISSED_MONTHS} THEN 'missed'
             WHEN visit.controlled IS NULL THEN 'no_reading'
             WHEN visit.controlled THEN 'controlled'
             ELSE 'uncontrolled' END AS outcome"""
    return (
        with_patient(monthly_activity, tracker.enrollments)
        .groupBy("patient_id", "month")
        .agg(*latest_aggs)
        .select(
            "month",
            valid_until.alias("until"),
            *(
                F.max(name).over(patient_window).alias(name)
                for name in ("visit", "removed_at")
            ),
        )
        .where("visit IS NOT NULL AND month <= until")
        .selectExpr(
            "*", "explode(sequence(month, until, INTERVAL 1 MONTH)) AS report_month"
        )
        .withColumn("months_ago", months_between("report_month", month_of("visit.at")))
        .groupBy("report_month", "visit.org_unit_id", expr(outcome_expr))
        .agg(count("*").alias("n_patients"))
        .withColumn(
            "share",
            expr(
                "n_patients / sum(n_patients) OVER (PARTITION BY report_month, org_unit_id)"
            ),
        )
    )
