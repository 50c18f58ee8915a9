"""Corpus tokenization with a per-word cache, including support for ``tokenizers`` JSON files."""

import json
import os
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from careloop.functions import ColumnOrName
from careloop.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    is_space,
    to_list_array,
    counts_to_offsets,
)
from careloop.llm.execution import Kernel, map_texts

# Use larger batches than usual, because each distinct word is looked up only once per batch.
TOKENIZER_BATCH_BYTES = 4 * 2**20

_MEMORY_BYTES = 32 * 2**20
_WORD_BATCH_SIZE = 4_096
_RUN_CHARS = 1_000
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


class CachedWordEncoder:
    """Encodes texts word by word, keeping each distinct word's token ids in a bounded per-task cache.

    Under the standard byte-level split pattern, the last whitespace character before a word starts a new
    match, and is a match of its own unless it is a space. A period or comma after a letter also starts one.
    Splitting at these positions therefore leaves the tokens unchanged. Text is not split before a word
    whose first byte is in ``uncut``.
    """

    def __init__(
        self, encode_words: Callable[[list[str]], pa.Array], uncut: bytes = b""
    ):
        self._encode_words = encode_words
        self._begins_word = ~is_space(np.arange(256))
        self._begins_word[list(_UNICODE_SPACE_LEAD_BYTES + uncut)] = False
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return a list of token ids for each text."""
        data, offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        whitespace = np.flatnonzero(is_space(data[:-1]))
        whitespace = whitespace[
            self._begins_word[data[whitespace + 1]] & ~is_boundary[whitespace + 1]
        ]
        is_boundary[whitespace] = is_boundary[
            whitespace[data[whitespace] != ord(" ")] + 1
        ] = True
        punctuation = (
            np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
        )
        is_boundary[
            punctuation[
                (data[punctuation - 1] >= ord("a"))
                & (data[punctuation - 1] <= ord("z"))
            ]
        ] = True
        boundaries = np.flatnonzero(is_boundary)

        words = to_binary_array(data, boundaries).dictionary_encode()
        ids, id_offsets = flatten_lists(
            self._look_up(words.dictionary).take(words.indices)
        )
        return to_list_array(ids, id_offsets[np.searchsorted(boundaries, offsets)])

    def _look_up(self, words: pa.Array) -> pa.Array:
        # Frequent words tend to be seen first, so evict the newer half when the cache is full.
        while self._words.nbytes + self._ids.nbytes > _MEMORY_BYTES:
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        input_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        cache_misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(cache_misses)
        )
        batches = (
            cache_misses[i : i + _WORD_BATCH_SIZE]
            for i in range(0, len(cache_misses), _WORD_BATCH_SIZE)
        )
        encoded = [
            self._encode_words(batch.cast(pa.string()).to_pylist()) for batch in batches
        ]
        self._words, self._ids = pa.concat_arrays(
            [self._words, cache_misses]
        ), pa.concat_arrays([self._ids, *encoded])
        return self._ids.take(cache_indices)


def packed_token_ids(
    text: ColumnOrName, tokenizer_json: str | Path, end_id: int | None = None
) -> Column:
    """Tokenize text and pack the ids as little-endian 32-bit integers, appending ``end_id`` if given.

    The ids match the output of the ``tokenizers`` library with no special tokens added and no padding or
    truncation. The tokenizer file is read on the driver; executors do not need it.
    """
    config_json = Path(tokenizer_json).read_text(encoding="utf-8")
    use_cache = _splits_at_words(json.loads(config_json))

    def create_kernel() -> Kernel:
        # Spark gives a task one core, so the library must not start threads of its own.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(config_json)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        encoder = _build_cached_encoder(tokenizer) if use_cache else None

        def encode(texts: pa.Array) -> pa.Array:
            ids, offsets = flatten_lists(
                encoder.encode(texts)
                if use_cache
                else _encode_uncached(tokenizer, texts)
            )
            if end_id is not None:
                ids = np.insert(ids, offsets[1:], end_id)
                offsets = offsets + np.arange(len(offsets))
            return to_binary_array(ids.astype("<u4"), offsets)

        return encode

    return map_texts(create_kernel, "binary", text, limit=TOKENIZER_BATCH_BYTES)


def _splits_at_words(config: dict) -> bool:
    """Return whether a tokenizer applies the standard byte-level split to unmodified text and keeps every byte."""
    split = config.get("pre_tokenizer") or {}
    is_standard = (
        split.get("type") == "ByteLevel"
        and split.get("use_regex", True)
        and not split.get("add_prefix_space")
    )
    crosses_boundary = any(
        token["lstrip"]
        or token["rstrip"]
        or any(char.isspace() or char in ".," for char in token["content"])
        for token in config.get("added_tokens", [])
    )
    model = config["model"]
    has_affixes = model.get("continuing_subword_prefix") or model.get(
        "end_of_word_suffix"
    )
    preserves_bytes = not has_affixes and all(
        char in model["vocab"] for char in ByteLevel.alphabet()
    )
    return (
        is_standard
        and preserves_bytes
        and not crosses_boundary
        and not config.get("normalizer")
    )


def _build_cached_encoder(tokenizer: Tokenizer) -> CachedWordEncoder:
    added_tokens = {
        token_id: token.content
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    vocabulary = tokenizer.get_vocab()
    added_prefixes = {content[0] for content in added_tokens.values()}
    # A byte-level vocabulary represents each byte as one character.
    token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
    token_bytes[list(added_tokens)] = [
        len(content.encode()) for content in added_tokens.values()
    ]

    def encode_words(words: list[str]) -> pa.Array:
        """Encode words in concatenated chunks, then split the ids per word by byte length.

        The library is fastest on continuous text and without offset tracking.
        """
        chunks = [""]
        for word in words:
            if (
                word[0] == " "
                and word[1:2].isalnum()
                and word[1] not in added_prefixes
                and len(chunks[-1]) < _RUN_CHARS
            ):
                chunks[-1] += word
            else:
                chunks.append(word)
        encodings = (
            tokenizer.encode_batch_fast([chunk], add_special_tokens=False)[0]
            for chunk in chunks
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        return to_list_array(
            ids,
            np.searchsorted(
                counts_to_offsets(token_bytes[ids]), flatten_bytes(pa.array(words))[1]
            ),
        )

    return CachedWordEncoder(
        encode_words, uncut=bytes(prefix.encode()[0] for prefix in added_prefixes)
    )


def _encode_uncached(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    ids = [
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in texts.to_pylist()
    ]
    return to_list_array(
        np.fromiter(chain.from_iterable(ids), np.int32),
        counts_to_offsets(list(map(len, ids))),
    )
