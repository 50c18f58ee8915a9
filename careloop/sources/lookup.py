"""Pushdown filters that use Parquet statistics to skip rows a batch does not need."""

from heapq import nlargest
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull, lit

# Rows per Parquet page in sorted tables. A page is the minimum a single-key lookup reads per file.
PAGE_ROWS = 128

_MAX_KEYS = 8192
_MAX_RANGES = 256


class _KeyRange(NamedTuple):
    """An inclusive key range from ``first`` to ``last``, with an additional predicate on its rows."""

    first: int
    last: int
    condition: str = "true"


def build_key_range_filter(
    df: DataFrame, key: str, onward: str | None = None
) -> Column:
    """Build a filter matching at least the keys in ``df``, each starting at its minimum ``onward`` value.

    Both columns must be integers. The lowest few thousand keys are covered by ranges that exclude the widest
    gaps between them, and the rest by one open-ended range. Ids and log positions increase over time, so in a
    large batch the bounded ranges cover the few old keys and the open-ended range covers the recent majority.
    """
    lower_bounds = (
        df.where(isnotnull(key)).groupBy(key).agg(F.min(onward or key).alias("floor"))
    )
    lowest_key_rows = lower_bounds.orderBy(key).limit(_MAX_KEYS + 1).collect()
    if not lowest_key_rows:
        return lit(False)
    keys, lower_bounds = zip(*lowest_key_rows[:_MAX_KEYS], strict=True)
    split_candidates = [
        i for i in range(1, len(keys)) if onward or keys[i] > keys[i - 1] + 1
    ]
    split_indices = sorted(
        nlargest(_MAX_RANGES - 1, split_candidates, key=lambda i: keys[i] - keys[i - 1])
    )
    ranges = [
        _KeyRange(
            keys[start],
            keys[end - 1],
            f"{onward} >= {min(lower_bounds[start:end])}L" if onward else "true",
        )
        for start, end in pairwise([0, *split_indices, len(keys)])
    ]
    ranges += [
        _KeyRange(first_key, 2**63 - 1) for first_key, _ in lowest_key_rows[_MAX_KEYS:]
    ]
    return expr(
        f"{key} >= {ranges[0].first}L AND {key} <= {ranges[-1].last}L AND {_build_bisection_sql(key, ranges)}"
    )


def _build_bisection_sql(key: str, ranges: list[_KeyRange]) -> str:
    """Build a binary-search SQL predicate that excludes gaps between sorted ranges in few comparisons per row."""
    if len(ranges) == 1:
        return ranges[0].condition
    lower = ranges[: len(ranges) // 2]
    upper = ranges[len(ranges) // 2 :]
    return (
        f"({key} <= {lower[-1].last}L AND {_build_bisection_sql(key, lower)}"
        f" OR {key} >= {upper[0].first}L AND {_build_bisection_sql(key, upper)})"
    )
