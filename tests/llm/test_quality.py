"""Test the quality classifier's held-out accuracy and solver optimality."""

from zlib import crc32

import numpy as np

from careloop.llm.quality import (
    dual_coordinate_descent,
    fit_quality_model,
    keep_good_documents,
    log_count_ratios,
)
from careloop.llm.queries import train_quality_model, quality_scores, read_table
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    make_text,
    with_clashing_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"
TEXTS = [
    (n, make_text(n, 40) if n % 2 else make_text(n, 40).upper().replace(" ", "!! "))
    for n in range(100, 160)
]


def test_held_out_accuracy(spark, data_dir):
    source = str(data_dir / "sf0.01")
    labels = dict(
        read_table(spark, source, "labels").select("doc_id", "quality").collect()
    )
    rows = quality_scores(spark, source).collect()
    assert len(rows) == read_table(spark, source, "documents").count()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    for label, min_recall in ((0, 0.9), (1, 0.99)):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if row.held_out and labels.get(row.doc_id) == label
                ]
            )
            >= min_recall
        )


def test_held_out_labels_do_not_leak_into_training(spark):
    documents = spark.createDataFrame(TEXTS, DOCUMENT_SCHEMA)
    true_labels = [(n, n % 2) for n, _ in TEXTS]
    flipped_labels = [
        (n, label ^ (crc32(str(n).encode()) % 3 == 1)) for n, label in true_labels
    ]
    model, flipped_model = (
        train_quality_model(documents, spark.createDataFrame(labels, LABEL_SCHEMA))
        for labels in (true_labels, flipped_labels)
    )
    assert (model.weights == flipped_model.weights).all()


def test_solver_minimizes_hinge_objective():
    rng = np.random.default_rng(0)
    rows = [np.unique(rng.integers(12, size=5)) for _ in range(80)]
    labels = np.array([1 if row.mean() + rng.normal() > 5.5 else -1 for row in rows])
    ratios = log_count_ratios(rows, labels, 1.0)[:12]
    features = np.array([np.isin(range(12), row) * ratios for row in rows])
    features = np.column_stack(
        [features / np.linalg.norm(features, axis=1, keepdims=True), np.ones(80)]
    )

    def objective(weights):
        return weights @ weights / 2 + (1 - labels * (features @ weights)).clip(0).sum()

    solution = np.append(*dual_coordinate_descent(rows, labels, ratios, 1.0, 500))
    assert ratios[0] < 0 < ratios[11]
    assert objective(solution) <= 1.01 * min(
        objective(solution + rng.normal(size=13) / 20) for _ in range(2000)
    )


def test_handles_edge_case_rows_and_labels(spark):
    documents = with_clashing_columns(
        spark.createDataFrame(TEXTS + EDGE_CASE_ROWS, DOCUMENT_SCHEMA),
        "quality",
        "features",
        "score",
    )
    labels = [(n, n % 2) for n, _ in TEXTS] + [
        (1, 1),
        (4, 1),
        (4, 1),
        (5, 0),
        (5, 1),
        (None, 0),
        (2, None),
        (3, 7),
    ]
    model = fit_quality_model(
        documents,
        spark.createDataFrame(labels, LABEL_SCHEMA),
        max_examples=50,
        max_indicators=4000,
    )
    scores = dict(documents.select("text", model.score()).collect())
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[None] == scores[""]
    assert all((scores[text] >= 0.5) == n % 2 for n, text in TEXTS)
    assert keep_good_documents(documents, model).collect() == [
        row for row in documents.collect() if scores[row.text] >= 0.5
    ]


def test_handles_single_class_and_empty_training_data(spark):
    documents = spark.createDataFrame(TEXTS, DOCUMENT_SCHEMA)
    positive_labels = spark.createDataFrame([(101, 1)], LABEL_SCHEMA)
    assert keep_good_documents(
        documents, fit_quality_model(documents, positive_labels)
    ).count() == len(TEXTS)
    untrained_model = fit_quality_model(documents.limit(0), positive_labels.limit(0))
    assert {row[0] for row in documents.select(untrained_model.score()).collect()} == {
        0.5
    }
