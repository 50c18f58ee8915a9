"""Test line and passage deduplication against a pure-Python reference implementation."""

from collections import Counter
from random import Random

import pytest

from careloop.llm.repeats import deduplicate_text_units
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    make_text,
    with_clashing_columns,
    make_words,
)


def remove_repeats_and_verify(spark, texts, **options):
    """Return the deduplicated texts, asserting that the reported spans match the removed text."""
    rows = sorted(
        deduplicate_text_units(
            spark.createDataFrame(list(enumerate(texts))[::-1], DOCUMENT_SCHEMA),
            **options,
        ).collect()
    )
    for row, text in zip(rows, texts, strict=True):
        removed_positions = {pos for span in row.removed for pos in range(*span)}
        assert row.text == "".join(
            char for pos, char in enumerate(text) if pos not in removed_positions
        )
    return [row.text for row in rows]


@pytest.mark.parametrize(
    ("unit", "gap", "inner"), [("line", "\n", " \t"), ("paragraph", "\n\n", "\n")]
)
def test_keeps_only_first_occurrence_of_each_unit(spark, unit, gap, inner):
    rng = Random(0)
    pool = [make_text(n, 2 + n % 7) for n in range(60)]
    formatters = [str, str.upper, lambda line: line.replace(" ", inner)]
    texts = [
        [rng.choice(formatters)(rng.choice(pool)) for _ in range(rng.randint(1, 6))]
        for _ in range(120)
    ]
    seen, expected = set(), []
    for units in texts:
        expected.append([])
        for text in units:
            key = tuple(text.lower().split())
            if key not in seen:
                expected[-1].append(text)
            seen.add(key)
    assert remove_repeats_and_verify(
        spark, list(map(gap.join, texts)), unit=unit, passage_words=None
    ) == list(map(gap.join, expected))


@pytest.mark.parametrize(
    ("line", "copies"), [("All rights reserved.", 66), ("Advertisement", 2)]
)
def test_keeps_short_duplicate_line_only_in_first_document(spark, line, copies):
    bodies = [make_text(n, 60) for n in range(copies)]
    texts = [f"{body}\n{line}" for body in bodies]
    assert remove_repeats_and_verify(spark, texts) == texts[:1] + bodies[1:]


@pytest.mark.parametrize("margin", [0, 8])
def test_removes_duplicate_passages_within_lines_and_preserves_clean_texts(
    spark, margin
):
    passages = [make_words(n, 50 + n) for n in range(30)] + [
        make_words(99, 49 - margin)
    ]
    texts = [
        " ".join([*make_words(1000 + n, 20), *passage, *make_words(2000 + n, 9)])
        for n, passage in enumerate(passages * 2)
    ]
    results = remove_repeats_and_verify(spark, texts, margin_words=margin)
    assert results[:31] + results[-1:] == texts[:31] + texts[-1:]
    for passage, text, result in zip(
        passages, texts[31:-1], results[31:-1], strict=False
    ):
        removed_words = set(text.split()) - set(result.split())
        assert (
            set(passage[margin : len(passage) - margin])
            <= removed_words
            <= set(passage)
        )


def test_custom_rank_column_keeps_one_copy_on_ties(spark):
    line = make_text(0, 9)
    documents = spark.createDataFrame(
        [(1, line, 5), (2, line, 3), (3, line, 3), (4, line, None)],
        f"{DOCUMENT_SCHEMA}, trust int",
    )
    assert [
        row.trust
        for row in deduplicate_text_units(documents, rank_by="trust").collect()
        if row.text
    ] == [3]


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [*EDGE_CASE_ROWS, (9, "A text without any id at all")]
    documents = with_clashing_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA),
        "rank",
        "row",
        "removed",
        "cut",
        "a.b",
    )
    result = deduplicate_text_units(documents)
    assert result.columns == ["doc_id", "text", "rank", "row", "cut", "a.b", "removed"]
    assert Counter(row[:3] for row in result.collect()) == Counter(
        (doc_id, "" if doc_id is None else text, "extra") for doc_id, text in rows
    )
    assert deduplicate_text_units(documents.limit(0)).collect() == []
