"""Column expressions for byte-level BPE encoding and decoding with a rank file."""

from base64 import b64decode
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from careloop.functions import ColumnOrName
from careloop.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    hash_spans,
    to_list_array,
    slice_by_weight,
)
from careloop.llm.execution import KERNEL_BATCH_BYTES, Kernel, map_texts
from careloop.llm.merging import BpeMerger
from careloop.llm.perfect_hash import PerfectHash
from careloop.llm.tokenizing import TOKENIZER_BATCH_BYTES, CachedWordEncoder

# Standard byte-level pre-tokenization pattern: contractions, letters, numbers, other symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class BytePairCodec:
    """A ``tiktoken``-compatible BPE encoder and decoder, built from a mapping of token bytes to ranks.

    Pre-tokens (matches of the split pattern) are encoded in two stages. A vectorized minimal perfect
    hash lookup resolves those already in the vocabulary, and the rest go through heap-based BPE merging.
    Special tokens are not supported. Rows are processed independently, without a shuffle.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._pattern = pattern
        self._tokens = pa.array(list(ranks), pa.binary())
        self._ranks = np.fromiter(ranks.values(), np.int32)
        self._whole = PerfectHash(_hash_strings(self._tokens))
        self._merger = BpeMerger(ranks)

    @classmethod
    def from_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> "BytePairCodec":
        """Load a ``.tiktoken`` file with one base64 token and its rank per line. Only the driver needs the file."""
        entries = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls({b64decode(token): int(rank) for token, rank in entries}, pattern)

    def encode(self, text: ColumnOrName) -> Column:
        """Encode the full text as an array of token IDs. Null or empty text produces an empty array."""
        return map_texts(
            self._start_encoding, "array<int>", text, limit=TOKENIZER_BATCH_BYTES
        )

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode token IDs to bytes. Returns empty bytes for a null array, and null if any ID is null or unknown."""
        return arrow_udf(lambda id_lists: self._decode(id_lists), "binary")(ids)

    def _start_encoding(self) -> Kernel:
        # Per-word caching needs matches that never span two words, which only the default pattern guarantees.
        if self._pattern == SPLIT_PATTERN:
            return CachedWordEncoder(self._encode).encode
        return lambda texts: self._encode(texts.to_pylist())

    def _encode(self, texts: list[str]) -> pa.Array:
        splitter = regex.compile(self._pattern)
        matches_per_text = (
            (
                [match[0] for match in splitter.finditer(text)]
                if splitter.groups
                else splitter.findall(text)
            )
            for text in texts
        )
        matches = pa.array(list(matches_per_text), pa.list_(pa.binary()))
        pre_tokens = matches.values

        vocab_indices = self._whole.find(_hash_strings(pre_tokens)).clip(0)
        is_miss = np.asarray(pc.not_equal(self._tokens.take(vocab_indices), pre_tokens))
        lookup_ids = to_list_array(
            self._ranks[vocab_indices], np.arange(len(vocab_indices) + 1)
        )
        merged_ids = to_list_array(
            *self._merger.merge(*flatten_bytes(pre_tokens.filter(is_miss)))
        )

        take_indices = np.where(
            is_miss,
            len(vocab_indices) + is_miss.cumsum() - 1,
            np.arange(len(vocab_indices)),
        )
        ids, id_offsets = flatten_lists(
            pa.concat_arrays([lookup_ids, merged_ids]).take(take_indices)
        )
        return to_list_array(ids, id_offsets[matches.offsets.to_numpy()])

    def _decode(self, id_lists: pa.Array) -> pa.Array:
        # All out-of-vocabulary IDs map to a sentinel entry after the highest rank.
        unknown_id = int(self._ranks.max()) + 1
        index_by_id = np.full(unknown_id + 1, -1)
        index_by_id[self._ranks] = np.arange(len(self._ranks))
        decoded = [pa.array([], pa.binary())]
        for batch_slice in slice_by_weight(
            id_lists.value_lengths().fill_null(0).to_numpy(), KERNEL_BATCH_BYTES
        ):
            ids, id_offsets = flatten_lists(id_lists[batch_slice])
            vocab_indices = index_by_id[
                np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id).astype(
                    np.intp
                )
            ]
            data, byte_offsets = flatten_bytes(self._tokens.take(vocab_indices.clip(0)))
            has_invalid_id = (
                np.diff(np.searchsorted(np.flatnonzero(vocab_indices < 0), id_offsets))
                > 0
            )
            take_indices = pa.array(np.arange(len(has_invalid_id)), mask=has_invalid_id)
            decoded.append(
                to_binary_array(data, byte_offsets[id_offsets]).take(take_indices)
            )
        return pa.concat_arrays(decoded)


def _hash_strings(strings: pa.Array) -> np.ndarray:
    data, offsets = flatten_bytes(strings)
    return hash_spans(data, offsets[:-1], offsets[1:])
