"""Tests for sequence packing: solver optimality, plan piece counts and document round trips."""

from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from careloop.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from careloop.llm.packing_plan import non_negative_least_squares, plan_layouts
from careloop.llm.queries import TOKENIZER_FILE, build_packing_layout, read_table
from careloop.llm.tokenizing import packed_token_ids, resolve_tokenizer_path
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_ROWS, with_clashing_columns
from tests.llm.test_bpe import TRICKY_ROWS


@pytest.mark.parametrize("seed", range(5))
def test_nnls_solution_satisfies_kkt_conditions(seed):
    rng = np.random.default_rng(seed)
    matrix = rng.integers(3, size=(12, 30)).astype(float)
    target = rng.integers(50, size=12).astype(float)
    solution = non_negative_least_squares(matrix, target)
    neg_gradient = (target - matrix @ solution) @ matrix
    assert (
        (solution >= 0).all()
        and (neg_gradient < 1e-6).all()
        and np.allclose(neg_gradient * solution, 0, atol=1e-6)
    )


@settings(deadline=None, max_examples=60)
@given(
    st.dictionaries(st.integers(1, 50), st.integers(0, 9) | st.integers(0, 10**12)),
    st.sampled_from([7, 50]),
)
def test_plan_places_each_piece_exactly_once(histogram, bins):
    placed_counts = Counter()
    for layout, count in plan_layouts(histogram, 50, bins=bins):
        assert (
            count > 0
            and 0 < sum(length * n_pieces for length, n_pieces in layout) <= 50
        )
        for length, n_pieces in layout:
            placed_counts[length] += n_pieces * count
    assert placed_counts == +Counter(histogram)


def test_least_squares_uses_fewer_sequences_than_best_fit():
    # Best-fit packing pairs the length-4 pieces and needs 700 sequences.
    assert plan_layouts({4: 600, 3: 1200}, 10) == [(((4, 1), (3, 2)), 600)]


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_token_ids_match_tokenizers_library(spark, name):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    documents = spark.createDataFrame(EDGE_CASE_ROWS + TRICKY_ROWS, DOCUMENT_SCHEMA)
    for text, ids in documents.select(
        "text", packed_token_ids("text", resolve_tokenizer_path(name))
    ).collect():
        assert (
            np.frombuffer(ids, "<u4").tolist()
            == tokenizer.encode(text or "", add_special_tokens=False).ids
        )


def test_packs_sample_and_edge_case_documents(spark, data_dir):
    sample = read_table(spark, str(data_dir / "sf0.001"), "documents").select(
        "doc_id", "text"
    )
    documents = sample.union(spark.createDataFrame(EDGE_CASE_ROWS, DOCUMENT_SCHEMA))
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(TOKENIZER_FILE)))
    expected = Counter()
    for doc_id, text in documents.collect():
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), 2048):
            expected[
                doc_id,
                start,
                len(ids[start : start + 2048]),
                crc32(ids[start : start + 2048]),
                len(ids),
            ] += 1
    pieces = build_packing_layout(
        with_clashing_columns(documents, "ids", "length")
    ).collect()
    sequence_lengths = defaultdict(int)
    assert Counter(piece[:5] for piece in pieces) == expected
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= 2048
    )
    assert sum(sequence_lengths.values()) >= 0.97 * 2048 * len(sequence_lengths)


def test_documents_round_trip_with_skewed_lengths(spark):
    ids = {
        n: np.arange(n, n + (5 if n % 2 else n % 40), dtype="<u4").tobytes()
        for n in range(600)
    }
    pieces = split_into_pieces(
        spark.createDataFrame([*ids.items(), (-1, None)], "doc_id long, ids binary"), 16
    )
    packed_pieces = pack_pieces(
        with_clashing_columns(pieces, "rank", "salt", "row", "offset"), 16
    )
    pieces_by_doc = defaultdict(dict)
    for sequence in assemble_sequences(packed_pieces, 16, pad_id=7).collect():
        padding = 0 if sequence.n_tokens.bit_count() == 1 else 16 - sequence.n_tokens
        assert sequence.ids[4 * sequence.n_tokens :] == b"\x07\0\0\0" * padding
        for offset, length, doc_id, start in sequence.pieces:
            pieces_by_doc[doc_id][start] = sequence.ids[
                4 * offset : 4 * (offset + length)
            ]
    assert {
        n: b"".join(piece for _, piece in sorted(pieces_by_doc[n].items())) for n in ids
    } == ids


def test_accepts_empty_input_and_rejects_invalid_lengths(spark):
    assert (
        build_packing_layout(spark.createDataFrame([], DOCUMENT_SCHEMA)).collect() == []
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            spark.createDataFrame([(0,), (None,), (17,), (16,)], "length long"), 16
        )
