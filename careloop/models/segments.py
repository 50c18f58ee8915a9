"""Patient segmentation by attendance pattern."""

from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    stddev_pop,
    when,
    zeroifnull,
)

from careloop.config import PROGRAM, SNAPSHOT_AT, Program
from careloop.functions.dates import days_between, moment
from careloop.functions.rules import (
    is_attended,
    is_late,
    is_not_deleted,
    occurred_before,
)
from careloop.operators.events import with_patient
from careloop.sources.scratch import materialize
from careloop.sources.store import Store
from careloop.sources.tracker import Source, Tracker

FEATURE_COLUMNS = ["late_share", "call_share", "mean_gap", "days_away"]

_NUM_INITIALIZATIONS = 3
_PARTITION_ROWS = 100_000
_DECIMALS = 6


def attendance_segments(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    segments: int = 4,
    as_of: datetime = SNAPSHOT_AT,
    program: Program = PROGRAM,
) -> DataFrame:
    """Cluster patients with two or more visits by their attendance and reminder call history.

    Runs k-means on four standardized features and numbers the segments from most to least
    punctual. Publishes and returns ``attendance_segments``, with each segment's size and
    feature means as facts.
    """
    tracker = Tracker(spark, source, program)
    store = Store(spark, output)
    features = materialize(_build_patient_features(tracker, as_of))
    stats = features.agg(
        count("*").alias("n"),
        *(
            F.round(zeroifnull(stddev_pop(name)), _DECIMALS).alias(name)
            for name in FEATURE_COLUMNS
        ),
    ).first()
    # Centering does not affect distances, so scaling by the standard deviation is sufficient.
    scaled_exprs = [f"{name} / {stats[name] or 1}D" for name in FEATURE_COLUMNS]
    points = features.selectExpr("patient_id", *scaled_exprs).toDF(
        "patient_id", *FEATURE_COLUMNS
    )
    centers = (
        _fit_cluster_centers(points, stats.n, segments)
        if stats.n
        else [[0.0] * len(FEATURE_COLUMNS)]
    )

    distances = (
        " + ".join(
            f"pow({value} - {coordinate}D, 2)"
            for value, coordinate in zip(scaled_exprs, center, strict=True)
        )
        for center in centers
    )
    candidates = ", ".join(
        f"struct({distance} AS distance, {i} AS segment)"
        for i, distance in enumerate(distances)
    )
    predictions = features.selectExpr(
        "*", f"array_min(array({candidates})).segment AS segment"
    )
    assignments = store.replace("attendance_segments", predictions)
    means = [avg(name).alias(name) for name in FEATURE_COLUMNS]
    summary = assignments.groupBy("segment").agg(count("*").alias("size"), *means)
    store.publish(segments=[row.asDict() for row in sorted(summary.collect())])
    return assignments


def _build_patient_features(tracker: Tracker, as_of: datetime) -> DataFrame:
    attended = tracker.is_visit & is_attended()
    visit_time = when(attended, col("executiondate"))
    per_enrollment = (
        tracker.events.where(
            is_not_deleted() & occurred_before(as_of) & (attended | tracker.is_call)
        )
        .groupBy("enrollment_id")
        .agg(
            count_if(attended).alias("visits"),
            count_if(attended & is_late()).alias("late"),
            count_if(tracker.is_call).alias("calls"),
            F.min(visit_time).alias("first"),
            F.max(visit_time).alias("last"),
        )
    )
    return (
        with_patient(per_enrollment, tracker.enrollments)
        .groupBy("patient_id")
        .agg(
            *(F.sum(name).alias(name) for name in ("visits", "late", "calls")),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
        .where("visits >= 2")
        .select(
            "patient_id",
            expr("late / visits AS late_share"),
            expr("calls / (calls + visits) AS call_share"),
            (days_between("first", "last") / expr("visits - 1")).alias("mean_gap"),
            days_between("last", moment(as_of)).alias("days_away"),
        )
    )


def _fit_cluster_centers(points: DataFrame, n_points: int, k: int) -> list[list[float]]:
    """Return the centers of the best seeded fit. Reproducibility requires fixed partitioning and row order."""
    partitioned = points.repartition(
        n_points // _PARTITION_ROWS + 1, "patient_id"
    ).sortWithinPartitions("patient_id")
    vectors = (
        VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features")
        .transform(partitioned)
        .select("features")
        .persist()
    )
    try:
        models = [
            KMeans(k=k, seed=seed, tol=0.01, solver="row").fit(vectors)
            for seed in range(_NUM_INITIALIZATIONS)
        ]
    finally:
        vectors.unpersist()
    best_model = min(
        models,
        key=lambda model: round(model.summary.trainingCost / n_points, _DECIMALS),
    )
    return sorted(
        center.round(_DECIMALS).tolist() for center in best_model.clusterCenters()
    )
