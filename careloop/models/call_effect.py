"""Estimation of the effect of a reminder call on a patient's probability of returning.

A naive comparison of called and uncalled patients has two biases: patients who return quickly are never
called (immortal time bias), and facilities choose whom to call (selection bias). Each absence is therefore
split into person-days. On each day, recently called patients are compared with not-yet-called patients
who have been absent equally long and have similar covariates. Unobserved confounders, i.e. reasons for
calling a patient that are not in the data, still bias the estimate.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    desc,
    expr,
    lag,
    max_by,
    product,
    row_number,
    when,
)

from careloop.config import FEED_END, GRACE_DAYS, PROGRAM, RETURN_WINDOW, Program
from careloop.functions.dates import to_epoch_days, moment, parse_iso_timestamp
from careloop.functions.rules import is_attended, is_not_deleted, is_open
from careloop.models.logistic import LogisticModel
from careloop.operators.events import join_by_patient
from careloop.operators.keyed import salted_join
from careloop.plans.patients.register import pivot_attributes
from careloop.sources.scratch import materialize
from careloop.sources.tracker import Source, Tracker

_EFFECT_DAYS = RETURN_WINDOW.days

_SUBGROUP_COLUMNS = ["sex", "age", "history"]
_COVARIATES = [
    "sex = 'FEMALE'",
    "age = 'under 45'",
    "age = '65 and over'",
    "history = 'missed once'",
    "history = 'missed more often'",
]
_FEATURES = [
    "called",
    *_COVARIATES,
    *(f"called AND {covariate}" for covariate in _COVARIATES),
    *(f"day > {day}" for day in (1, 2, 3, 7, 14, 21, 28, 42, 60, 90, 180)),
    "unit_call_rate",
]


def estimate_call_effect(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = FEED_END,
    program: Program = PROGRAM,
) -> DataFrame:
    """Estimate how much the first call of an absence raises the probability of returning within 15 days.

    Each absence is followed until the patient is called (however late), returns, or the data ends.
    Returns one row for all called patients and one per sex, age band and history of missed visits.
    ``chance_if_called`` and ``chance_if_not`` are predicted for the same patients from the day of their
    call; ``effect`` is the difference. ``std_error`` is approximate and reflects only sampling error.
    """
    absences = _with_unit_call_rate(
        materialize(_build_absences(Tracker(spark, source, program), as_of))
    )
    covariate_cols = [*_SUBGROUP_COLUMNS, "unit_call_rate"]
    last_day_sql = f"least(returned_on, observed_until, called_on + {_EFFECT_DAYS})"
    # The number of distinct trajectories is bounded, so all downstream DataFrames are small.
    trajectories = materialize(
        absences.withColumn("last_day", expr(last_day_sql))
        .withColumn("came_back", expr("returned_on <=> last_day"))
        .groupBy(*covariate_cols, "called_on", "last_day", "came_back")
        .count()
    )
    person_days = materialize(
        trajectories.selectExpr("*", "explode(sequence(1, last_day)) AS day")
        .selectExpr(
            "*",
            "(day > called_on) IS TRUE AS called",
            "came_back AND day = last_day AS returns",
        )
        .groupBy(*covariate_cols, "day", "called", "returns")
        .agg(F.sum("count").alias("count"))
    )
    daily_hazard = LogisticModel.fit(
        person_days, _FEATURES, "returns", "count"
    ).probability

    return_probabilities = (
        trajectories.where("called_on IS NOT NULL")
        .groupBy(*covariate_cols, "called_on")
        .agg(F.sum("count").alias("count"))
        .selectExpr(
            "*", f"explode(sequence(called_on + 1, called_on + {_EFFECT_DAYS})) AS day"
        )
        .selectExpr("*", "explode(array(true, false)) AS called")
        .groupBy(*covariate_cols, "called_on", "count", "called")
        .agg((1 - product(1 - daily_hazard)).alias("chance"))
    )
    keys = ["dimension", "subgroup", "called"]
    arm_stats = (
        _explode_subgroups(return_probabilities)
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("n_called"),
            expr("sum(count * chance) / sum(count) AS chance"),
        )
        .join(
            _explode_subgroups(person_days.where("returns"))
            .groupBy(*keys)
            .agg(F.sum("count").alias("n_returns")),
            keys,
            "left",
        )
        # A cumulative hazard estimated from n returns has a relative variance of 1 / n.
        .withColumn(
            "variance",
            expr("pow((1 - chance) * ln(1 - chance), 2) / coalesce(n_returns, 1)"),
        )
    )
    return arm_stats.groupBy("dimension", "subgroup", "n_called").agg(
        expr("round(max(chance) FILTER (WHERE called), 4) AS chance_if_called"),
        expr("round(max(chance) FILTER (WHERE NOT called), 4) AS chance_if_not"),
        expr("round(sum(IF(called, chance, -chance)), 4) AS effect"),
        expr("round(sqrt(sum(variance)), 4) AS std_error"),
    )


def _build_absences(tracker: Tracker, as_of: datetime) -> DataFrame:
    """Return one row per absence, with the days from the missed due date to the first call and to the return."""
    cutoff_day = to_epoch_days(moment(as_of))
    event_day = when(
        is_not_deleted() & (tracker.is_call | is_attended()),
        to_epoch_days("executiondate"),
    )
    events = (
        tracker.changes.where(tracker.is_visit | tracker.is_call)
        .groupBy("event_id", "enrollment_id", tracker.is_call.alias("is_call"))
        .agg(
            max_by(event_day, "seq").alias("happened"),
            max_by(
                to_epoch_days("duedate"), when(tracker.is_visit & is_open(), col("seq"))
            ).alias("due"),
            max_by(is_not_deleted(), "seq").alias("live"),
        )
    )
    # Aggregate to one row per enrollment and day, so the date range bounds the window partitions below.
    daily_events = (
        events.where("live")
        .selectExpr(
            "enrollment_id",
            "stack(2, 'due', due, IF(is_call, 'call', 'visit'), happened) AS (kind, day)",
        )
        .where(col("day") < cutoff_day)
        .groupBy("enrollment_id", "day")
        .agg(
            *(
                bool_or(col("kind") == kind).alias(kind)
                for kind in ("due", "call", "visit")
            )
        )
    )
    asc_window = Window.partitionBy("enrollment_id").orderBy("day")
    desc_window = Window.partitionBy("enrollment_id").orderBy(desc("day"))

    def get_event_day(kind: str) -> Column:
        return when(col(kind), col("day"))

    missed_visits = daily_events.withColumns(
        {
            "last_visit": F.max(get_event_day("visit")).over(asc_window),
            "returned_on": F.min(get_event_day("visit")).over(desc_window) - col("day"),
            "called_on": F.min(get_event_day("call")).over(desc_window) - col("day"),
        }
    ).where(f"due AND (last_visit IS NULL OR last_visit < day - {GRACE_DAYS})")
    is_absence_start = lag("day").over(asc_window).isNull() | (
        lag("day").over(asc_window) < col("last_visit")
    )
    absences = missed_visits.withColumn("opens", is_absence_start).where("opens")
    absences = absences.withColumn("number", row_number().over(asc_window))

    program = tracker.program
    demographics = pivot_attributes(
        tracker, sex=program.sex_attribute, born=program.birth_date_attribute
    )
    age_years = (col("day") - to_epoch_days(parse_iso_timestamp("born"))) / 365.25
    age_band = (
        when(age_years.isNull(), "unknown")
        .when(age_years < 45, "under 45")
        .when(age_years < 65, "45 to 64")
    )
    enrollments = join_by_patient(
        tracker.enrollments.where("patient_id IS NOT NULL"), demographics, "left"
    )
    return (
        absences.join(enrollments, "enrollment_id")
        .select(
            "enrollment_id",
            expr("struct(org_unit_id) AS unit"),
            expr(
                "IF(upper(sex) IN ('FEMALE', 'MALE'), upper(sex), 'other or unknown') AS sex"
            ),
            age_band.otherwise("65 and over").alias("age"),
            expr(
                "elt(least(number, 3), 'never missed', 'missed once', 'missed more often') AS history"
            ),
            "returned_on",
            expr("IF(returned_on <= called_on, NULL, called_on) AS called_on"),
            (cutoff_day - col("day") - 1).alias("observed_until"),
        )
        .where("observed_until > 0")
    )


def _with_unit_call_rate(absences: DataFrame) -> DataFrame:
    """Add ``unit_call_rate``: the bucketed log of the facility's calls per uncalled person-day."""
    days_at_risk_sql = "sum(least(called_on, returned_on, observed_until))"
    rate_sql = f"(count(called_on) + 1) / ({days_at_risk_sql} + 20)"
    call_rates = absences.groupBy("unit").agg(
        expr(f"round(2 * ln({rate_sql})) AS unit_call_rate")
    )
    return salted_join(absences, call_rates, ["unit"], "inner", by="enrollment_id")


def _explode_subgroups(df: DataFrame) -> DataFrame:
    pairs = ", ".join(f"'{name}', {name}" for name in _SUBGROUP_COLUMNS)
    return df.selectExpr(
        "*",
        f"stack({len(_SUBGROUP_COLUMNS) + 1}, 'all', 'all', {pairs}) AS (dimension, subgroup)",
    )
