"""Reminder call volume forecasts per facility."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    floor,
    isnotnull,
    lit,
    zeroifnull,
)

from careloop.config import PROGRAM, Program
from careloop.functions.dates import day_of, days_between, moment
from careloop.functions.rules import has_event_time, is_not_deleted
from careloop.sources.scratch import materialize
from careloop.sources.store import Store
from careloop.sources.tracker import Source, Tracker

_HALF_LIVES = (4, 8, 16, 32, 64)


def forecast_call_workload(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    first_week: datetime = datetime(2024, 9, 30),
    weeks: int = 8,
    program: Program = PROGRAM,
) -> DataFrame:
    """Forecast each facility's weekly reminder calls from ``first_week`` on, for staffing.

    A single facility's recent calls are too sparse to forecast from, so the recent program-wide volume
    is allocated by each facility's exponentially weighted historical share. The half-life is selected
    by backtesting on the weeks just before ``first_week``. Publishes and returns ``call_forecast``;
    the published facts compare its RMSE with a baseline that repeats each facility's recent mean.
    """
    tracker = Tracker(spark, source, program)
    store = Store(spark, output)
    weekly_calls = materialize(
        tracker.calls.where(
            is_not_deleted() & has_event_time() & isnotnull("org_unit_id")
        )
        .withColumn(
            "week",
            floor(days_between(moment(first_week), "executiondate") / 7).cast("int"),
        )
        .groupBy("org_unit_id", "week")
        .agg(count("*").alias("calls"))
    )
    backtest = _build_weekly_forecasts(weekly_calls, -weeks, weeks)
    errors = _compute_rmse(
        backtest, [f"fading_{half_life}" for half_life in _HALF_LIVES], "actual"
    )
    _, best_half_life = min(zip(errors, _HALF_LIVES, strict=True))

    forecast = store.replace(
        "call_forecast",
        _build_weekly_forecasts(weekly_calls, 0, weeks)
        .withColumn("week", explode(lit(list(range(weeks)))))
        .join(weekly_calls, ["org_unit_id", "week"], "left")
        .select(
            "org_unit_id",
            date_add(day_of(moment(first_week)), 7 * col("week")).alias("week_start"),
            zeroifnull("calls").alias("actual_calls"),
            col(f"fading_{best_half_life}").alias("forecast"),
            "baseline",
        ),
    )
    rmse, baseline_rmse = _compute_rmse(
        forecast, ["forecast", "baseline"], "actual_calls"
    )
    store.publish(
        half_life_weeks=best_half_life, rmse=rmse, baseline_rmse=baseline_rmse
    )
    return forecast.drop("baseline")


def _compute_rmse(
    df: DataFrame, forecast_cols: list[str], actual_col: str
) -> tuple[float, ...]:
    """Return the root mean squared error of each forecast column."""
    rmse_exprs = (
        f"round(sqrt(zeroifnull(avg(pow({name} - {actual_col}, 2)))), 8)"
        for name in forecast_cols
    )
    return df.selectExpr(*rmse_exprs).first()


def _build_weekly_forecasts(
    weekly_calls: DataFrame, origin: int, weeks: int
) -> DataFrame:
    """Return each half-life's forecast, the baseline and the actual mean per org unit with calls before ``origin``."""

    def sum_calls_expr(start: int, end: int) -> str:
        return f"zeroifnull(sum(calls) FILTER (WHERE week >= {start} AND week < {end}))"

    # Integer weights keep the sums exact, and therefore deterministic across runs.
    weights = {
        f"fading_{half_life}": f"sum(IF(week < {origin}, calls * ceil(65536 * pow(0.5, ({origin} - week) / {half_life})), 0))"
        for half_life in _HALF_LIVES
    }
    per_org_unit = (
        weekly_calls.groupBy("org_unit_id")
        .agg(
            F.min("week").alias("first_week"),
            expr(sum_calls_expr(origin - weeks, origin)).alias("recent"),
            expr(sum_calls_expr(origin, origin + weeks)).alias("ahead"),
            *(expr(weight).alias(name) for name, weight in weights.items()),
        )
        .where(f"first_week < {origin}")
    )
    totals = per_org_unit.agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in ("recent", *weights))
    ).first()
    return per_org_unit.selectExpr(
        "org_unit_id",
        f"recent / {weeks} AS baseline",
        f"ahead / {weeks} AS actual",
        *(
            f"{name} / {totals[name] or 1} * {totals.recent / weeks}D AS {name}"
            for name in weights
        ),
    )
