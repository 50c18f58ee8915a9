"""Test token counting on flat files generated from known document lengths."""

from pathlib import Path

import numpy as np
import pytest

from careloop.llm.token_files import count_document_tokens, list_token_files
from tests.llm.corpus import with_clashing_columns

SEPARATOR = 0x0101
# File name -> (lengths of terminated documents, number of trailing unterminated tokens).
FILES = {
    "a b.bin": ([3, 0, 0, 40, 7, 1], 0),
    "b.bin": ([0, 6], 25),
    "c.bin": ([], 9),
    "d.bin": ([], 0),
    "e.bin": ([0], 0),
}


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 1), ("<u2", 4), (">u4", 7), ("<u4", 1000)]
)
def test_token_counts_are_independent_of_block_boundaries(
    spark, tmp_path, dtype, block_tokens
):
    expected = []
    for name, (lengths, trailing_length) in FILES.items():
        tokens = []
        for ordinal, length in enumerate(
            [*lengths, trailing_length] if trailing_length else lengths
        ):
            expected.append(
                (name, ordinal, len(tokens), length, ordinal < len(lengths))
            )
            # When adjacent, these token IDs form the separator's byte sequence across a token boundary.
            tokens += [
                *np.resize([0x0100, 0x0001], length),
                *[SEPARATOR] * (ordinal < len(lengths)),
            ]
        (tmp_path / name).write_bytes(np.array(tokens, dtype).tobytes() + b"\x01")
    listing_df = list_token_files(spark, str(tmp_path))
    invalid_df = spark.createDataFrame(
        [(None, 8), ("missing.bin", None)], listing_df.schema.toNullable()
    )
    files_df = with_clashing_columns(
        listing_df.union(listing_df).union(invalid_df), "block", "start"
    )
    rows = count_document_tokens(
        files_df, SEPARATOR, dtype=dtype, block_tokens=block_tokens
    ).collect()
    assert sorted((Path(row.path).name, *row[1:]) for row in rows) == expected


def test_empty_file_list_returns_no_rows(spark):
    assert (
        count_document_tokens(
            spark.createDataFrame([], "path string, length long"), SEPARATOR
        ).collect()
        == []
    )
