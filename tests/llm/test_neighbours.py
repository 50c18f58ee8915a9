"""Tests for nearest-neighbour search against a brute-force reference."""

from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from careloop.llm.hilbert import hilbert_keys
from careloop.llm.neighbours import nearest_neighbours
from careloop.llm.queries import embedding_neighbours, read_table
from tests.llm.corpus import with_clashing_columns

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force(vectors, query_id, k):
    scores = {
        vec_id: np.cumsum(np.multiply(vectors[query_id], vector))[-1]
        for vec_id, vector in vectors.items()
        if vec_id != query_id
    }
    return sorted(scores.items(), key=lambda item: (-item[1], item[0]))[:k]


def collect_neighbours(result):
    neighbours = defaultdict(list)
    for row in sorted(result.collect()):
        neighbours[row.query_id].append((row.vec_id, row.score))
        assert row.rank == len(neighbours[row.query_id])
    return neighbours


def recall(neighbours, vectors, k):
    return np.mean(
        [
            len(set(rows) & set(brute_force(vectors, query_id, k))) / k
            for query_id, rows in neighbours.items()
        ]
    )


@pytest.mark.parametrize(("axes", "bits"), [(2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)), np.uint8)
    keys = [bytes(key) for key in hilbert_keys(cells.T, bits)]
    path = cells[sorted(range(len(keys)), key=keys.__getitem__)].astype(int)
    assert len(set(keys)) == len(keys)
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_recall_on_sample_embeddings(spark, data_dir):
    source = str(data_dir / "sf0.1")
    vectors = {
        row.vec_id: np.array(row.embedding)
        for row in read_table(spark, source, "embeddings").collect()
    }
    neighbours = collect_neighbours(embedding_neighbours(spark, source))
    assert {query_id: len(rows) for query_id, rows in neighbours.items()} == {
        n: 20 for n in vectors if n % 20 == 0
    }
    assert recall(neighbours, vectors, 20) >= 0.9


def test_recall_on_unnormalized_and_duplicate_vectors_with_small_samples_and_pages(
    spark,
):
    rng = np.random.default_rng(1)
    points = (
        rng.normal(size=(8, 12))[rng.integers(8, size=900)]
        + rng.normal(size=(900, 12)) / 3
    ) * rng.uniform(0.5, 2, (900, 1))
    points[::3] = 2 * points[1]
    vectors = dict(enumerate(points))
    df = spark.createDataFrame(
        [(n, point.tolist()) for n, point in vectors.items()], VECTOR_SCHEMA
    )
    neighbours = collect_neighbours(
        nearest_neighbours(
            df, df.where("vec_id % 5 = 0"), 5, curves=6, sample_rows=60, page_rows=10
        )
    )
    assert len(neighbours) == 180
    assert recall(neighbours, vectors, 5) >= 0.9
    assert neighbours[0] == brute_force(vectors, 0, 5)


def test_handles_edge_case_rows_ties_and_fewer_than_k_candidates(spark):
    valid_vectors = {
        0: [1.0, 0.0],
        1: [2.0, 1.0],
        2: [2.0, -1.0],
        3: [-1.0, 5.0],
        -7: [1.0, 0.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [
        *valid_vectors.items(),
        (1, [2.0, 1.0]),
        (2, [1.0, 9.0]),
        (4, [3.0]),
        (None, [9.0, 9.0]),
        *enumerate(invalid_vectors, 10),
    ]
    df = with_clashing_columns(
        spark.createDataFrame(rows, VECTOR_SCHEMA),
        "vector",
        "score",
        "rank",
        "question",
    )
    valid_vectors[4] = [3.0, 0.0]
    assert collect_neighbours(nearest_neighbours(df, df)) == {
        query_id: brute_force(valid_vectors, query_id, 20) for query_id in valid_vectors
    }


def test_empty_input_returns_no_neighbours(spark):
    df = spark.createDataFrame([], VECTOR_SCHEMA)
    assert nearest_neighbours(df, df).collect() == []
