"""Build the shingle set of every distinct text, with the corpus-wide frequency of each shingle.

The index uses the frequencies as cost estimates when allocating probes. They also identify shingles
unique to one text. Those cannot contribute to an overlap, so only their count is stored, and a set
with too many of them is pruned before probing.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from careloop.llm.arrays import (
    to_binary_array,
    find_tokens,
    flatten_bytes,
    flatten_lists,
    hash_spans,
    hash_windows,
    is_space,
    to_list_array,
    counts_to_offsets,
    is_run_start,
    counts_to_group_ids,
    concat_ranges,
)
from careloop.llm.execution import group_by_partition_id, iter_batch_slices
from careloop.llm.jaccard.segments import Segments, SharedShingleSets, JaccardThreshold

BLOCK_BYTES = 8 * 2**20

_SETS_SCHEMA = """digest binary, set_id long, size long, n_shared long, shingles array<long>, frequencies binary,
    anchors array<long>, crowded_bands array<long>"""


def build_shingle_sets(
    texts: DataFrame, num_blocks: int, shingle_words: int, threshold: JaccardThreshold
) -> DataFrame:
    """Build one set per digest from rows of ``digest`` and ``text``. ``n_shared`` is 0 for sets that cannot match.

    Texts are hash-partitioned into blocks. Each block shuffles its distinct shingles and their counts to
    ``num_blocks`` buckets and receives the global frequencies in the same order. This needs a four-byte key
    per shingle, one row per bucket and no ids. Pre-aggregation also limits skew: even a shingle that
    occurs in every text is sent only once per block.
    """

    def count_block_shingles(block: pa.Table) -> pa.Table:
        return _count_shingles(num_blocks, shingle_words, block)

    def build_block_sets(block: pa.Table, totals: pa.Table) -> pa.Table:
        return _build_set_rows(shingle_words, threshold, block, totals)

    deduplicated = texts.mapInArrow(_deduplicate_batches, "digest binary, text string")
    with_block_id = deduplicated.selectExpr(
        "digest", "text", f"int(pmod(xxhash64(digest), {num_blocks})) AS block"
    )
    by_block = group_by_partition_id(with_block_id, "block", num_blocks)
    partial_counts = by_block.applyInArrow(
        count_block_shingles, "bucket int, asker int, keys binary, counts binary"
    )
    by_bucket = group_by_partition_id(partial_counts, "bucket", num_blocks)
    totals = by_bucket.applyInArrow(
        _sum_bucket_counts, "asker int, part int, frequencies binary"
    )
    return by_block.cogroup(
        group_by_partition_id(totals, "asker", num_blocks)
    ).applyInArrow(build_block_sets, _SETS_SCHEMA)


def read_sets(batch: pa.RecordBatch) -> SharedShingleSets:
    """Convert a batch of :func:`build_shingle_sets` rows to NumPy arrays."""
    shingles, offsets = flatten_lists(batch["shingles"])
    return SharedShingleSets(
        batch["size"].to_numpy(),
        shingles.view(np.uint64),
        flatten_bytes(batch["frequencies"])[0],
        offsets,
    )


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.take(_unique_digest_indices(batch["digest"]))


def _unique_digest_indices(digests: pa.Array) -> np.ndarray:
    """Return one row index per distinct digest, sorted by digest so that a block's row order is deterministic."""
    return np.unique(flatten_bytes(digests)[0].view("S16"), return_index=True)[1]


def _shingle_block(
    block: pa.Table, shingle_words: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return a block's unique digests, each text's distinct shingle hashes in one flat array, and the set sizes."""
    block = block.take(_unique_digest_indices(block["digest"].combine_chunks()))
    texts = block["text"].combine_chunks()
    shingles, sizes = zip(
        *(_shingles(texts[rows], shingle_words) for rows in iter_batch_slices(texts)),
        strict=True,
    )
    return block["digest"], np.concatenate(shingles), np.concatenate(sizes)


def _shingles(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    starts, ends, word_offsets = find_tokens(~is_space(data), offsets)
    word_counts = np.diff(word_offsets)
    widths = np.minimum(word_counts, shingle_words)
    counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
    shingles = hash_windows(
        hash_spans(data, starts, ends),
        concat_ranges(word_offsets[:-1], counts),
        np.repeat(widths, counts),
    )
    for start, end in pairwise(counts_to_offsets(counts).tolist()):
        shingles[start:end].sort()
    row_ids = counts_to_group_ids(counts)
    is_first = is_run_start(shingles, row_ids)
    return shingles[is_first], np.bincount(row_ids[is_first], minlength=len(texts))


def _count_shingles(num_buckets: int, shingle_words: int, block: pa.Table) -> pa.Table:
    """Count shingles, bucketed by the high 32 hash bits and keyed by the low 32. Collisions can only overcount."""
    shingles, counts = np.unique(
        _shingle_block(block, shingle_words)[1], return_counts=True
    )
    bucket_ids, starts = np.unique(
        (shingles >> 32) * np.uint64(num_buckets) >> 32, return_index=True
    )
    offsets = np.append(starts, len(shingles))
    return pa.table(
        {
            "bucket": bucket_ids.astype(np.int32),
            "asker": pa.repeat(block["block"][0], len(bucket_ids)),
            "keys": to_binary_array(shingles.astype(np.uint32), offsets),
            "counts": to_binary_array(counts.astype(np.uint32), offsets),
        }
    )


def _sum_bucket_counts(bucket: pa.Table) -> pa.Table:
    keys, offsets = flatten_bytes(bucket["keys"].combine_chunks())
    shingle_ids = np.unique(keys.view(np.uint32), return_inverse=True)[1]
    totals = np.bincount(
        shingle_ids, flatten_bytes(bucket["counts"].combine_chunks())[0].view(np.uint32)
    )
    frequencies = to_binary_array(
        np.ceil(np.log2(totals)).astype(np.uint8)[shingle_ids], offsets // 4
    )
    return pa.table(
        {"asker": bucket["asker"], "part": bucket["bucket"], "frequencies": frequencies}
    )


def _build_set_rows(
    shingle_words: int, threshold: JaccardThreshold, block: pa.Table, totals: pa.Table
) -> pa.Table:
    digests, shingles, sizes = _shingle_block(block, shingle_words)
    frequencies_by_hash = flatten_bytes(
        totals.sort_by("part")["frequencies"].combine_chunks()
    )[0]
    frequencies = frequencies_by_hash[np.unique(shingles, return_inverse=True)[1]]
    row_ids = counts_to_group_ids(sizes)

    n_shared = np.bincount(row_ids[frequencies > 0], minlength=len(sizes))
    n_shared[n_shared < threshold.least_shared(sizes)] = 0
    is_eligible = n_shared > 0
    keep_mask = (frequencies > 0) & is_eligible[row_ids]
    sets = SharedShingleSets(
        sizes[is_eligible],
        shingles[keep_mask],
        frequencies[keep_mask],
        counts_to_offsets(n_shared[is_eligible]),
    )
    segments = Segments(sets, threshold)
    eligible_offsets = counts_to_offsets(is_eligible)

    def to_list_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
        return to_list_array(values, offsets[eligible_offsets])

    # Sets of frequent shingles get low ids, so the minimum id among near duplicates identifies the most typical set.
    frequency_scores = (
        64 * np.bincount(row_ids, frequencies, len(sizes)) // np.maximum(sizes, 1)
    ).astype(np.int64)
    return pa.table(
        {
            "digest": digests,
            "set_id": (-frequency_scores << 50)
            + (block["block"][0].as_py() << 24)
            + np.arange(len(sizes)),
            "size": sizes,
            "n_shared": n_shared,
            "shingles": to_list_column(sets.shingles.view(np.int64), sets.offsets),
            "frequencies": to_binary_array(
                sets.frequencies, counts_to_offsets(n_shared)
            ),
            "anchors": to_list_column(*segments.anchors()),
            "crowded_bands": to_list_column(*segments.crowded_bands()),
        }
    )
