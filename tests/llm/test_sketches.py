"""Test scaled sketches against exact shingle sets."""

from functools import reduce

import pytest
from pyspark.sql.functions import size
from xxhash import xxh64_intdigest

from careloop.llm.sketches import (
    downsample_sketch,
    estimate_containment,
    merge,
    merge_sketches_by_key,
    estimate_jaccard,
    scaled_sketch,
    sketch_to_hex,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    make_text,
    with_clashing_columns,
    make_words,
)


def build_sketch_pair(spark, first_text, second_text, scale):
    pair_df = spark.createDataFrame(
        [(first_text, second_text)], "first string, second string"
    )
    return pair_df.select(
        *(scaled_sketch(name, scale).alias(name) for name in pair_df.columns)
    )


def test_estimates_are_exact_at_scale_one(spark):
    pair_df = build_sketch_pair(
        spark, "a b c d e f g a b c d e", " B c\td e\nf g z ", 1
    )
    metrics = (
        size("first"),
        estimate_jaccard("first", "second"),
        estimate_containment("second", "first"),
        size(merge("first", "second")),
    )
    assert pair_df.select(*metrics).first() == (7, 2 / 8, 2 / 3, 8)


def test_containment_detects_overlap_between_short_and_long_text(spark):
    pair_df = build_sketch_pair(
        spark,
        f"{make_text(1, 400)} {make_text(2, 400)}",
        f"{make_text(3, 40_000)} {make_text(1, 400)}",
        8,
    )
    containment, jaccard = pair_df.select(
        estimate_containment("first", "second"), estimate_jaccard("first", "second")
    ).first()
    assert containment == pytest.approx(0.5, abs=0.12) and jaccard < 0.02


def test_keeps_every_hash_below_threshold(spark):
    word_hashes = [
        xxh64_intdigest(word.encode(), 42).to_bytes(8, "little")
        for word in make_words(3, 40_000)
    ]
    shingle_hashes = (
        reduce(
            lambda seed, word_hash: xxh64_intdigest(word_hash, seed),
            word_hashes[n : n + 5],
            42,
        )
        >> 1
        for n in range(39_996)
    )
    assert build_sketch_pair(spark, make_text(3, 40_000), None, 8).first() == (
        sorted(value for value in shingle_hashes if value < 2**60),
        [],
    )


def test_at_least_one_falls_back_to_minimum_hash_for_short_texts(spark):
    documents = spark.createDataFrame(
        [*EDGE_CASE_ROWS, *((n, make_text(n, 1 + n % 12)) for n in range(100))],
        DOCUMENT_SCHEMA,
    )
    rows = documents.select(
        scaled_sketch("text", 1).alias("all"),
        scaled_sketch("text").alias("plain"),
        scaled_sketch("text", at_least_one=True).alias("telling"),
        downsample_sketch(scaled_sketch("text", at_least_one=True), 8).alias(
            "restored"
        ),
    ).collect()
    assert sum(bool(row.all and not row.plain) for row in rows) > 30
    for row in rows:
        assert row.telling == (row.plain or row.all[:1]) and row.restored == row.plain


def test_handles_edge_case_rows(spark):
    documents = with_clashing_columns(
        spark.createDataFrame(EDGE_CASE_ROWS, DOCUMENT_SCHEMA), "x", "sketch"
    )
    result = documents.select(
        "text",
        scaled_sketch("text", 1).alias("all"),
        scaled_sketch("text").alias("sketch"),
    ).select(
        "*",
        downsample_sketch("all", 8).alias("coarse"),
        estimate_jaccard("sketch", "sketch").alias("alike"),
        sketch_to_hex("sketch").alias("hex"),
    )
    for row in result.collect():
        word_count = len((row.text or "").encode().split())
        assert len(row.all) == max(word_count - 4, min(word_count, 1))
        assert (
            row.sketch
            == row.coarse
            == sorted(value for value in row.all if value < 2**60)
        )
        assert (row.alike, row.hex) == (
            1,
            "".join(f"{value:016x}" for value in row.sketch),
        )
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()


def test_merges_sketches_by_key_and_handles_empty_input(spark):
    sketches = spark.createDataFrame(
        [("a", [1, 2]), ("a", [2, 3]), (None, [1]), ("b", None)],
        "source string, sketch array<long>",
    )
    assert sorted(merge_sketches_by_key(sketches, "source").collect(), key=str) == [
        ("a", 1),
        ("a", 2),
        ("a", 3),
        (None, 1),
    ]
    assert (
        spark.createDataFrame([], DOCUMENT_SCHEMA)
        .select(scaled_sketch("text"))
        .collect()
        == []
    )
