"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

from base64 import b64decode
from hashlib import sha256
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from careloop.llm import tokenizing
from careloop.llm.arrays import flatten_bytes, to_list_array
from careloop.llm.bpe import SPLIT_PATTERN, BytePairCodec
from careloop.llm.merging import BpeMerger
from careloop.llm.perfect_hash import PerfectHash
from careloop.llm.queries import RANK_FILE, read_table, token_round_trips
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_ROWS, with_clashing_columns

_TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　  ",
    "'s",
    "'LL",
    "the",
    "é",
    "漢",
    "あ",
    "🙂",
    "12",
    "٣",
    "!",
    "“",
    "<|endoftext|>",
]
TRICKY_ROWS = [
    (n, "".join(Random(n).choices([*_TEXT_FRAGMENTS, ".", ","], k=n % 30)))
    for n in range(100, 1600)
] + [(7, "ab" * 30_000), (8, " " * 9_000)]


def build_reference_encoding(pattern=SPLIT_PATTERN):
    lines = tokenizing.resolve_tokenizer_path(RANK_FILE).read_bytes().splitlines()
    ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@settings(deadline=None, max_examples=50)
@given(
    st.lists(st.integers(0, 2**64 - 1), min_size=1, unique=True),
    st.lists(st.integers(0, 300)),
)
def test_perfect_hash_finds_only_indexed_keys(keys, probe_keys):
    indices = PerfectHash(np.array(keys, np.uint64)).find(
        np.array(keys + probe_keys, np.uint64)
    )
    assert indices.tolist() == [
        keys.index(key) if key in keys else -1 for key in keys + probe_keys
    ]


@pytest.mark.parametrize("seed", range(3))
def test_merge_matches_tiktoken_across_lengths_with_ties_and_random_ranks(seed):
    rng = Random(seed)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(40)
    )
    ranks = {
        token: rank
        for rank, token in enumerate([*(bytes([byte]) for byte in range(256)), *tokens])
    }
    reference = tiktoken.Encoding(
        "test", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )
    pieces = ["".join(rng.choices("aab", k=length)) for length in range(6, 200)]
    merged = to_list_array(*BpeMerger(ranks).merge(*flatten_bytes(pa.array(pieces))))
    assert merged.to_pylist() == list(map(reference.encode_ordinary, pieces))


@pytest.mark.parametrize("pattern", [SPLIT_PATTERN, r"(\S+\s?)|\s"])
def test_edge_case_texts_match_tiktoken_and_round_trip(spark, pattern):
    codec = BytePairCodec.from_file(
        tokenizing.resolve_tokenizer_path(RANK_FILE), pattern
    )
    reference = build_reference_encoding(pattern)
    documents = with_clashing_columns(
        spark.createDataFrame(EDGE_CASE_ROWS + TRICKY_ROWS, DOCUMENT_SCHEMA), "ids"
    )
    rows = (
        documents.withColumn("ids", codec.encode("text"))
        .select("text", "ids", codec.decode("ids"))
        .collect()
    )
    assert len(rows) == len(EDGE_CASE_ROWS + TRICKY_ROWS)
    for text, ids, decoded in rows:
        assert (ids, decoded) == (
            reference.encode_ordinary(text or ""),
            (text or "").encode(),
        )


def test_codec_handles_unknown_ids_and_empty_input(spark):
    codec = BytePairCodec({bytes([byte]): 2 * byte for byte in range(256)})
    token_ids = spark.createDataFrame(
        [([194, 196],), (None,), ([],), ([194, None],), ([195],), ([-1],), ([999],)],
        "ids array<int>",
    )
    assert [
        row[0] for row in token_ids.coalesce(1).select(codec.decode("ids")).collect()
    ] == [b"ab", b"", b"", None, None, None, None]
    assert (
        spark.createDataFrame([], DOCUMENT_SCHEMA)
        .select(codec.encode("text"))
        .collect()
        == []
    )


def test_full_word_cache_does_not_affect_encoding(monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMORY_BYTES", 100)
    encoder = tokenizing.CachedWordEncoder(
        lambda words: pa.array(
            [list(word.encode()) for word in words], pa.list_(pa.int32())
        )
    )
    for _, text in TRICKY_ROWS[:200]:
        assert encoder.encode(pa.array([text])).to_pylist() == [list(text.encode())]


def test_sample_document_digests_match_reference(spark, data_dir):
    source = str(data_dir / "sf0.001")
    encoding = build_reference_encoding()
    expected = []
    for row in read_table(spark, source, "documents").collect():
        ids = encoding.encode_ordinary(row.text)
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), row.text)
        )
        expected.append((row.doc_id, len(ids), *digests))
    assert sorted(token_round_trips(spark, source).collect()) == sorted(expected)
