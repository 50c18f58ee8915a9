"""Approximate reports based on sketches: fixed-size, mergeable summaries built by each task.

All sketches for a group are merged in a single task. Scans are therefore coalesced so that the
number of sketches scales with the cluster size rather than the number of input files.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    when,
)

from careloop.config import PROGRAM, Program
from careloop.functions.dates import hours_between, month_of
from careloop.functions.rules import is_attended, has_event_time, is_not_deleted
from careloop.operators.events import with_patient
from careloop.session import get_task_count
from careloop.sources.tracker import Source, Tracker

_HLL_BITS = 14
_QUANTILE_ACCURACY = 2_000
_HEAVY_HITTER_SHARE = 0.01
_MAX_TRACKED_KEYS = 4_000


def approx_patients_called(
    spark: SparkSession, source: Source, *, months: int = 3, program: Program = PROGRAM
) -> DataFrame:
    """Estimate the number of distinct patients called over a rolling window of months, per facility and overall.

    Calls are scanned once to build one HyperLogLog sketch per facility and month. The standard error
    is about 0.8%.
    """
    tracker = Tracker(spark, source, program)
    enrollment_counts = (
        tracker.calls.where(is_not_deleted() & has_event_time())
        .groupBy(
            "enrollment_id", "org_unit_id", month_of("executiondate").alias("end_month")
        )
        .count()
    )
    monthly_sketches = (
        with_patient(enrollment_counts, tracker.enrollments)
        .groupBy("org_unit_id", "end_month")
        .agg(
            F.sum("count").alias("n_calls"),
            hll_sketch_agg("patient_id", _HLL_BITS).alias("patients"),
        )
        .withColumn("scope", explode(lit(["unit", "all"])))
        .withColumn("org_unit_id", expr("IF(scope = 'unit', org_unit_id, NULL)"))
        .groupBy("scope", "org_unit_id", "end_month")
        .agg(
            F.sum("n_calls").alias("n_calls"),
            hll_union_agg("patients").alias("patients"),
        )
    )
    month_index = expr("12 * year(end_month) + month(end_month)")
    rolling_window = (
        Window.partitionBy("scope", "org_unit_id")
        .orderBy(month_index)
        .rangeBetween(1 - months, 0)
    )
    return monthly_sketches.select(
        "scope",
        "org_unit_id",
        "end_month",
        F.sum("n_calls").over(rolling_window).alias("n_calls"),
        hll_sketch_estimate(hll_union_agg("patients").over(rolling_window)).alias(
            "approx_patients"
        ),
    )


def approx_delay_quantiles(
    spark: SparkSession, source: Source, *, program: Program = PROGRAM
) -> DataFrame:
    """Estimate quantiles of visit delay and call entry delay per facility, in hours.

    Each quantile is an observed value with a relative rank error of at most 0.05%.
    """
    tracker = Tracker(spark, source, program)
    delay_hours = when(
        tracker.is_call, hours_between("executiondate", "created")
    ).otherwise(hours_between("duedate", "executiondate"))
    measure = when(tracker.is_call, "call_entry_delay").otherwise("visit_delay")
    return (
        tracker.events.where(
            is_not_deleted() & (tracker.is_call | (tracker.is_visit & is_attended()))
        )
        .select(measure.alias("measure"), "org_unit_id", delay_hours.alias("hours"))
        .coalesce(get_task_count(spark))
        .groupBy("measure", "org_unit_id")
        .agg(
            count("hours").alias("n"),
            percentile_approx("hours", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY).alias(
                "at"
            ),
        )
        .where("n > 0")
        .selectExpr(
            "measure",
            "org_unit_id",
            "n",
            "at[0] AS p50",
            "at[1] AS p90",
            "at[2] AS p99",
        )
    )


def approx_heavy_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find heavy hitters: catch-all enrollments and busy facilities with at least 1% of all change feed rows.

    A single pass builds one frequent-items sketch per dimension, with a count error below 0.1% of
    all rows. The threshold is lowered by twice that error to avoid false negatives.
    """
    min_share = 0.8 * _HEAVY_HITTER_SHARE
    top_k_args = f"{round(2 / min_share)}, {_MAX_TRACKED_KEYS}"
    return (
        Tracker(spark, source)
        .changes.coalesce(get_task_count(spark))
        .selectExpr(
            "count(*) AS n_total",
            f"approx_top_k(enrollment_id, {top_k_args}) AS enrollments",
            f"approx_top_k(org_unit_id, {top_k_args}) FILTER (WHERE org_unit_id IS NOT NULL) AS org_units",
        )
        .selectExpr(
            "stack(2, 'enrollment', enrollments, 'org_unit', org_units) AS (dimension, keys)",
            "n_total",
        )
        .selectExpr("dimension", "inline(keys) AS (key_id, approx_rows)", "n_total")
        .where(f"approx_rows >= {min_share} * n_total")
    )
