"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest

from careloop.llm import execution
from careloop.llm.arrays import mix64, counts_to_offsets
from careloop.llm.jaccard import (
    drop_near_duplicates,
    join,
    near_duplicate_classes,
    segments,
)
from careloop.llm.queries import read_table
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    make_text,
    with_clashing_columns,
    make_words,
)


def find_similar_pairs(sets, similarity):
    threshold = Fraction(str(similarity))
    pairs = combinations(range(len(sets)), 2)
    return {
        (i, j)
        for i, j in pairs
        if (n := len(sets[i] & sets[j]))
        and n >= threshold * (len(sets[i]) + len(sets[j]) - n)
    }


def brute_force(rows, similarity=0.75, width=5):
    tokenized_texts = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {
            tuple(words[n : n + width])
            for n in range(max(len(words) - width, 0) + 1)
            if words
        }
        for words in tokenized_texts
    ]
    clusters = [{n} for n in range(len(rows))]
    for i, j in find_similar_pairs(shingle_sets, similarity):
        for member in (merged := clusters[i] | clusters[j]):
            clusters[member] = merged
    min_doc_ids = [
        min((rows[n][0] for n in members if rows[n][0] is not None), default=None)
        for members in clusters
    ]
    return Counter(
        zip(
            (row[0] for row in rows),
            map(len, shingle_sets),
            min_doc_ids,
            map(len, clusters),
            strict=True,
        )
    )


def make_mutated_sets(seed, count):
    """Generate sets by repeatedly mutating base sets of 1 to 80 integers, so many pairs lie near any threshold."""
    rng = Random(seed)
    sets = [
        set(rng.sample(range(300), size))
        for size in (1, 2, 4, 7, 8, 11, 14, 25, 50, 80)
    ]
    while len(sets) < count:
        base = sorted(rng.choice(sets))
        n_removed, n_added = (rng.randint(0, len(base) // 5 + 1) for _ in range(2))
        sets.append(
            set(
                rng.sample(base, len(base) - n_removed)
                + rng.sample(range(900), n_added)
            )
            or {0}
        )
    return sets


@pytest.mark.parametrize("similarity", [0.3, 0.5, 0.75, 0.9, 1.0])
@pytest.mark.parametrize("seed", range(4))
def test_index_prunes_most_pairs_without_false_negatives(monkeypatch, seed, similarity):
    monkeypatch.setattr(segments, "_LIST_BITS", 3)
    sets = make_mutated_sets(seed, 250)
    counts = Counter(item for items in sets for item in items)
    shared_items = [[item for item in items if counts[item] > 1] for items in sets]
    flat_items = [item for items in shared_items for item in items]
    frequencies = np.array(
        [(counts[item] - 1).bit_length() for item in flat_items], np.uint8
    )
    arrays = (
        np.array(list(map(len, sets))),
        mix64(np.array(flat_items, np.uint64) + 1),
        frequencies,
        counts_to_offsets(list(map(len, shared_items))),
    )
    index = segments.Segments(
        segments.SharedShingleSets(*arrays), segments.JaccardThreshold(similarity)
    )
    ids = np.arange(len(sets))
    matches = segments.find_matching_clusters(
        index.listings(ids, index.crowded_bands()[0]), index.probes(ids)
    )
    candidates = {tuple(pair) for pairs in matches for pair in pairs.T.tolist()}
    assert find_similar_pairs(sets, similarity) <= candidates
    assert len(candidates) < 250 * 249 / 2 * (0.05 if similarity >= 0.75 else 0.5)


def test_clusters_match_brute_force_on_sample_and_edge_cases(spark, data_dir):
    sample = (
        read_table(spark, str(data_dir / "sf0.001"), "documents")
        .selectExpr("doc_id + 1000", "text")
        .collect()
    )
    base = make_words(0, 104)
    chain = make_words(1, 400)
    borderline = [
        (20, base),
        (21, base[:79]),
        (22, base[26:]),
        (23, ["One", "ID"]),
        (24, ["É"]),
        (25, ["é"]),
    ]
    sliding_windows = [(100 - n, chain[10 * n : 10 * n + 100]) for n in range(30)]
    rows = [
        *sample,
        *EDGE_CASE_ROWS,
        *((n, " ".join(words)) for n, words in borderline + sliding_windows),
    ]
    documents = with_clashing_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), "digest", "size", "component_id"
    )
    result = Counter(map(tuple, near_duplicate_classes(documents).collect()))
    assert result == brute_force(rows)
    assert {
        (21, 75, 20, 2),
        (22, 74, 22, 1),
        (23, 1, 5, 2),
        (25, 1, 25, 1),
        (100, 96, 71, 30),
        (2, 0, 2, 1),
    } <= set(result)


def test_large_clusters_split_across_tasks_match_brute_force(
    spark, small_slices, monkeypatch
):
    monkeypatch.setattr(join, "_TASK_SHINGLES", 300)
    monkeypatch.setattr(join, "BLOCK_BYTES", 5000)
    monkeypatch.setattr(execution, "_MAX_TASKS", 1)
    rng, base = Random(0), range(1000, 1040)
    near_duplicates = [
        {rng.randrange(2000, 2060) if rng.random() < n / 600 else item for item in base}
        for n in range(200)
    ]
    rows = list(
        enumerate(
            " ".join(map(str, items))
            for items in make_mutated_sets(9, 200) + near_duplicates + [{"copy"}] * 200
        )
    )
    result = near_duplicate_classes(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), shingle_words=1
    )
    assert Counter(map(tuple, result.collect())) == brute_force(rows, width=1)


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    text = make_text(0, 60)
    rows = [*EDGE_CASE_ROWS, (None, text), (31, text), (30, f"{text} more"), (32, None)]
    documents = with_clashing_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), "identity", "row", "copy"
    )
    expected = set(rows) - {(None, text), (31, text)}
    assert Counter(map(tuple, drop_near_duplicates(documents).collect())) == Counter(
        (*row, *["extra"] * 3) for row in expected
    )
