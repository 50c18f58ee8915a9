"""FracMinHash document sketches, which keep every shingle hash below a fixed fraction of the hash range.

Unlike fixed-size sketches, these grow with the text and all sample the same shingles. They can therefore
be merged by union and can detect a short text contained in a much longer one. See Irber et al.,
"Lightweight compositional analysis of metagenomes with FracMinHash" (2022).

This module uses only built-in Spark expressions; no Python runs on the executors.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    array_remove,
    array_union,
    coalesce,
    explode,
    flatten,
    get,
    greatest,
    lit,
    lower,
    lpad,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    transform,
    try_divide,
    when,
    xxhash64,
)

from careloop.functions import ColumnOrName

SHINGLE_WORDS = 5
SCALE = 8


def scaled_sketch(
    text: ColumnOrName,
    scale: int = SCALE,
    shingle_words: int = SHINGLE_WORDS,
    *,
    at_least_one: bool = False
) -> Column:
    """Return the text's sorted, distinct shingle hashes that fall in the lowest ``1 / scale`` of the hash range.

    The text is lowercased and split on whitespace. A text with fewer than ``shingle_words`` words forms a
    single shingle. Null or blank text yields an empty sketch, and very short text may too.

    Empty sketches are indistinguishable. With ``at_least_one``, a text whose hashes all exceed the threshold
    keeps its minimum hash, so short texts stay distinct. :func:`downsample_sketch` at the same scale drops it.
    """
    words = array_remove(split(lower(coalesce(text, lit(""))), r"\s+"), "")

    def hash_shingles(hashes: Column) -> Column:
        starts = sequence(lit(0), greatest(size(hashes) - shingle_words, lit(0)))
        shingles = transform(
            starts,
            lambda i: _hash_shingle(
                *(get(hashes, i + j) for j in range(shingle_words))
            ),
        )
        return when(size(hashes) > 0, shingles).otherwise(array())

    def sample_hashes(shingles: Column) -> Column:
        sampled = downsample_sketch(shingles, scale)
        min_hash = array_min(shingles)
        return (
            when(min_hash > _threshold(scale), array(min_hash)).otherwise(sampled)
            if at_least_one
            else sampled
        )

    # The one-element array binds the hashes to a variable, so they are computed once and not per shingle.
    shingles = transform(
        array(transform(words, lambda word: xxhash64(word))), hash_shingles
    )
    return sort_array(array_distinct(flatten(transform(shingles, sample_hashes))))


def downsample_sketch(sketch: ColumnOrName, scale: int) -> Column:
    """Downsample a sketch to a larger ``scale``. Sketches are only comparable at the same scale."""
    return F.filter(sketch, lambda value: value <= _threshold(scale))


def merge(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the sorted union of two sketches."""
    return sort_array(array_union(left, right))


def estimate_jaccard(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Estimate the Jaccard similarity of two texts. Returns 1 for identical sketches, including empty ones."""
    return coalesce(
        try_divide(_intersection_size(left, right), size(array_union(left, right))),
        lit(1.0),
    )


def estimate_containment(query: ColumnOrName, reference: ColumnOrName) -> Column:
    """Estimate the fraction of ``query`` shingles found in ``reference``. Returns null if ``query`` is empty."""
    return try_divide(_intersection_size(query, reference), size(query))


def sketch_to_hex(sketch: ColumnOrName) -> Column:
    """Serialize a sketch to a string with 16 hexadecimal digits per hash."""
    return lower(
        array_join(transform(sketch, lambda value: lpad(F.hex(value), 16, "0")), "")
    )


def merge_sketches_by_key(
    df: DataFrame, key: str, sketch_col: str = "sketch"
) -> DataFrame:
    """Merge sketches per key (e.g. per source), returning one row per distinct key and ``sketch_hash``.

    A merged sketch is unbounded in size, so it stays distributed as rows. Null keys form their own group.
    """
    return df.select(key, explode(sketch_col).alias("sketch_hash")).distinct()


def _threshold(scale: int) -> int:
    return (2**63 - 1) // scale


def _hash_shingle(*word_hashes: Column) -> Column:
    return shiftrightunsigned(xxhash64(*word_hashes), 1)


def _intersection_size(left: ColumnOrName, right: ColumnOrName) -> Column:
    return size(array_intersect(left, right))
