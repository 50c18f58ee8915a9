"""Range partitioning that co-locates each row with its neighbors in a global sort order, in one shuffle."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    col,
    explode_outer,
    from_json,
    get,
    lit,
    pmod,
    when,
)

from careloop.llm.execution import bounded_sample
from careloop.session import get_task_count

_MAX_RANGES = 32_768
_SAMPLES_PER_RANGE = 32


def range_partition_with_overlap(df: DataFrame, key: str) -> DataFrame:
    """Range-partition rows by a string key, copying each partition's boundary rows to the adjacent partitions.

    Adds the columns ``range`` and ``side``. ``side`` is 0 for a partition's own rows, and -1 or 1 for
    copies from the previous or next partition. The order wraps around, so the first row follows the
    last. The key must be non-null and should end in a row ID, because equal keys share a partition.
    Split points and min/max bounds use only the key, so expensive columns are computed only once.
    """
    keys_df = df.select(key)
    target_ranges = min(get_task_count(df.sparkSession), _MAX_RANGES)
    sample = sorted(
        {
            row[key]
            for row in bounded_sample(
                keys_df, target_ranges * _SAMPLES_PER_RANGE, key
            ).collect()
        }
    )
    step = max(-(-len(sample) // target_ranges), 1)
    split_points = sample[step::step]
    num_ranges = len(split_points) + 1
    range_index = _find_range_index(split_points, col(key))

    bounds = sorted(keys_df.groupBy(range_index).agg(F.min(key), F.max(key)).collect())
    is_first, is_last = (
        get(_string_array_literal([row[i] for row in bounds]), "range") == col(key)
        for i in (1, 2)
    )
    sides = array_compact(array(lit(0), when(is_first, 1), when(is_last, -1)))
    return (
        df.withColumn("range", range_index)
        .withColumn("side", explode_outer(sides))
        .withColumn("range", pmod(col("range") - col("side"), lit(num_ranges)))
        .repartitionById(num_ranges, "range")
    )


def _find_range_index(split_points: list[str], key: Column) -> Column:
    """Count the split points less than or equal to the key, using binary search."""
    steps = lit([2**bit for bit in range(len(split_points).bit_length(), -1, -1)])
    splits = _string_array_literal(split_points)
    return aggregate(
        steps,
        lit(0),
        lambda acc, step: when(
            get(splits, acc + step - 1) <= key, acc + step
        ).otherwise(acc),
    )


def _string_array_literal(values: list[str]) -> Column:
    return from_json(lit(json.dumps(values)), "array<string>")
