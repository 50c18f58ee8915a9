"""Shared Spark helpers for corpus operators: text kernels, bounded sampling and materialization."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from careloop.functions import ColumnOrName
from careloop.llm.arrays import slice_by_weight
from careloop.session import get_task_count
from careloop.sources.scratch import materialize

Kernel = Callable[..., pa.Array]

# A kernel's intermediate arrays are roughly a dozen times the size of its input text.
KERNEL_BATCH_BYTES = 2**20

_MAX_TASKS = 2**16
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty(text: ColumnOrName) -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def iter_batch_slices(
    texts: pa.Array, limit: int = KERNEL_BATCH_BYTES
) -> Iterator[slice]:
    """Yield row slices sized for one kernel call, without splitting any text."""
    return slice_by_weight(pc.binary_length(texts).to_numpy(), limit)


def map_texts(
    start: Callable[[], Kernel],
    return_type: str,
    text: ColumnOrName,
    *extra_cols: ColumnOrName,
    limit: int = KERNEL_BATCH_BYTES
) -> Column:
    """Apply a kernel to batches of text and any extra columns. Each task calls ``start`` to create its kernel."""

    @arrow_udf(return_type)
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = start()
        for batch in batches:
            for batch_slice in iter_batch_slices(batch.field(0), limit):
                yield kernel(*batch[batch_slice].flatten())

    return apply_kernel(struct(text_or_empty(text), *extra_cols))


def bounded_sample(df: DataFrame, size: int, *by: str) -> DataFrame:
    """Sample up to ``size`` rows by hashing the ``by`` columns. Deterministic across partitionings and retries."""
    row_hash = shiftrightunsigned(xxhash64(*by), 1)
    fraction = (1.2 * size + 100) / max(df.count(), 1)
    return (
        df.where(row_hash <= fraction * 2**63)
        .orderBy(row_hash, *df.columns)
        .limit(size)
    )


def group_by_partition_id(df: DataFrame, number: str, num_groups: int) -> GroupedData:
    """Group rows by an ID below ``num_groups``, spreading groups evenly over a task count the scheduler can handle."""
    num_tasks = max(get_task_count(df.sparkSession), min(num_groups, _MAX_TASKS))
    return df.repartitionById(num_tasks, number).groupBy(number)


def settle(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared scratch storage and have Spark delete its shuffle files immediately.

    This limits a multi-step job's disk usage to that of its largest step rather than the sum of all steps.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
