"""Logistic regression that is fitted with MLlib and applied as a plain column expression."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor

from careloop.sources.scratch import materialize
from careloop.sources.store import Store

_L2_PENALTY = 1e-4
_TOLERANCE = 1e-6
# Floating-point sums vary slightly with task completion order. Rounding makes reruns deterministic.
_DECIMALS = 6
_SCORE_BINS = 100_000


@dataclass(frozen=True)
class LogisticModel:
    """A fitted intercept and per-feature weights. Features are SQL expressions; nulls are treated as 0."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        features: list[str],
        label: str,
        sample_weight: str = "1",
    ) -> LogisticModel:
        """Fit with light L2 regularization, counting each row as ``sample_weight`` examples.

        ``examples`` should be cheap to read, e.g. already materialized.
        """
        names = [f"x{i}" for i in range(len(features))]
        training = examples.selectExpr(
            f"double({label}) AS label",
            f"double({sample_weight}) AS count",
            *(
                f"zeroifnull(double({feature})) AS {name}"
                for feature, name in zip(features, names, strict=True)
            ),
        )
        # One all-zero example per class keeps the fit defined when a class is missing or the input is empty.
        prior = examples.sparkSession.range(2, numPartitions=1).selectExpr(
            "double(id)", "1D", *("0D" for _ in names)
        )
        vectors = (
            VectorAssembler(inputCols=names, outputCol="features")
            .transform(training.union(prior))
            .drop(*names)
        )
        estimator = LogisticRegression(
            weightCol="count", regParam=_L2_PENALTY, tol=_TOLERANCE
        )
        fitted_model = estimator.fit(vectors)
        weights = [
            round(float(weight), _DECIMALS) for weight in fitted_model.coefficients
        ]
        return cls(
            round(fitted_model.intercept, _DECIMALS),
            dict(zip(features, weights, strict=True)),
        )

    @classmethod
    def load(cls, store: Store) -> LogisticModel:
        """Load the model most recently published to the store."""
        return cls(**store.facts["model"])

    def save(self, store: Store) -> None:
        """Stage the model for the store's next release."""
        store.facts["model"] = asdict(self)

    @property
    def probability(self) -> Column:
        """The predicted probability of the positive class."""
        terms = (
            f"{weight}D * zeroifnull(double({feature}))"
            for feature, weight in self.weights.items()
        )
        return expr(f"1 / (1 + exp(-({self.intercept}D + {' + '.join(terms)})))")


def evaluate_predictions(
    predictions: DataFrame, label: str, score_col: str
) -> dict[str, float | None]:
    """Return the example count, positive label rate, mean score and ROC AUC."""
    bins = predictions.groupBy(floor(col(score_col) * _SCORE_BINS).alias("bin")).agg(
        expr(f"double(count_if({label})) AS positives"),
        expr(f"double(count_if(NOT {label})) AS negatives"),
        F.sum(score_col).alias("total_score"),
    )
    # The unpartitioned window runs over a fixed number of bins, not over the examples.
    negatives_below = (
        F.sum("negatives").over(Window.orderBy("bin")) - col("negatives") / 2
    )
    metrics = bins.withColumn("outranked", negatives_below).selectExpr(
        "bigint(zeroifnull(sum(positives + negatives))) AS examples",
        "sum(positives) / sum(positives + negatives) AS share",
        "sum(total_score) / sum(positives + negatives) AS mean_score",
        "try_divide(sum(positives * outranked), sum(positives) * sum(negatives)) AS auc",
    )
    return metrics.first().asDict()


def score_held_out(
    store: Store,
    examples: DataFrame,
    features: list[str],
    label: str,
    score_col: str,
    model_path: str | None,
) -> DataFrame:
    """Score the held-out examples with a model trained on the ``is_training`` rows or loaded from ``model_path``.

    Publishes ``scores`` together with the model and its held-out metrics.
    """
    examples = materialize(examples)
    if model_path is None:
        fitted_model = LogisticModel.fit(examples.where("is_training"), features, label)
    else:
        fitted_model = LogisticModel.load(Store(store.spark, model_path))
    scores = store.replace(
        "scores",
        examples.where("NOT is_training").withColumn(
            score_col, fitted_model.probability
        ),
    )
    fitted_model.save(store)
    store.publish(held_out=evaluate_predictions(scores, label, score_col))
    return scores
