"""Skew handling: detect hot keys and range-partition them into contiguous slices.

Order-dependent operations, such as window functions, send all rows of a key to one task, and random
salting would break the ordering. Hot keys are therefore split into ranges of the ordering column.
Split points are sampled. They only affect where a row is processed, never the result.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import accumulate, chain

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    expr,
    from_json,
    get,
    lit,
    map_from_entries,
    row_number,
    when,
    xxhash64,
)

SLICE_ROWS_SETTING = "spark.careloop.sliceRows"
SLICE, SALT = "_slice", "_salt"

_MIN_SLICE_ROWS = 65_536
_MAX_SLICE_ROWS = 1_048_576
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 32
# Bounds the sample size, the number of split points and all per-slice state, regardless of input size.
_MAX_SPLIT_POINTS = 65_536


@dataclass(frozen=True)
class SlicePlan:
    """Range-partitioning plan for the hot keys of a table.

    ``cuts`` maps each hot key's hash to its split points in ascending order. ``ties`` is the number
    of slices needed to hold the rows of the most frequent single position.
    """

    keys: tuple[str, ...]
    total_rows: int
    slice_rows: int
    cuts: dict[int, list[int]] = field(default_factory=dict)
    ties: int = 1

    @classmethod
    def measure(
        cls, df: DataFrame, keys: Sequence[str], position_col: str
    ) -> SlicePlan:
        """Compute split points from a row count and a sample, reading only the key and position columns."""
        total_rows = df.count()
        slice_rows = _get_rows_per_slice(df.sparkSession, total_rows)
        if total_rows <= 2 * slice_rows:
            return cls(tuple(keys), total_rows, slice_rows)

        step = min(_SAMPLES_PER_SLICE, slice_rows)
        sample = df.select(xxhash64(*keys).alias("key"), position_col).sample(
            step / slice_rows, seed=0
        )
        ranked = sample.withColumn(
            "rank", row_number().over(Window.partitionBy("key").orderBy(position_col))
        )
        split_point_counts = Counter(
            map(tuple, ranked.where(f"rank % {step} = 0").drop("rank").collect())
        )
        split_points: dict[int, list[int]] = {}
        for key, point in sorted(split_point_counts):
            split_points.setdefault(key, []).append(point)
        return cls(
            tuple(keys),
            total_rows,
            slice_rows,
            split_points,
            max(split_point_counts.values(), default=1),
        )

    @property
    def is_hot(self) -> Column:
        """True for rows whose key has split points."""
        hashes = ", ".join(f"{key}L" for key in self.cuts)
        return expr(
            f"xxhash64({', '.join(self.keys)}) IN ({hashes})" if hashes else "false"
        )

    @property
    def cut_count(self) -> Column:
        """The number of split points for a row's key."""
        return self._per_key(map(len, self.cuts.values()))

    def with_slice(
        self, df: DataFrame, position_col: str, output_col: str = SLICE
    ) -> DataFrame:
        """Add a slice index that increases with position: odd on a split point, even between split points."""
        df = df.withColumn(output_col, lit(0))
        if not self.cuts:
            return df
        counts = [len(points) for points in self.cuts.values()]
        split_points = from_json(
            lit(json.dumps(list(chain(*self.cuts.values())))), "array<bigint>"
        )
        df = df.withColumns(
            {
                "_offset": self._per_key(accumulate(counts, initial=-1)),
                "_cuts": self.cut_count,
            }
        )

        def get_split_point(index: Column) -> Column:
            return when(
                index.between(1, col("_cuts")),
                get(split_points, col("_offset") + index),
            )

        # Binary search for the last split point at or before the position, unrolled to stay in generated code.
        split_index = col(output_col)
        for bit in reversed(range(max(counts).bit_length())):
            candidate = split_index + 2**bit
            df = df.withColumn(
                output_col,
                when(
                    get_split_point(candidate) <= col(position_col), candidate
                ).otherwise(split_index),
            )
        is_split_point = get_split_point(split_index).eqNullSafe(col(position_col))
        return df.withColumn(
            output_col, 2 * split_index - is_split_point.cast("int")
        ).drop("_offset", "_cuts")

    def assign(self, df: DataFrame, position_col: str) -> DataFrame:
        """Add the slice and salt columns.

        A heavily skewed position always becomes a split point. Rows on a split point are tied, so
        their relative order does not matter and they can be salted.
        """
        salt_expr = f"IF({SLICE} % 2 = 1, pmod(xxhash64({', '.join(df.columns)}), {self.ties}), 0)"
        return self.with_slice(df, position_col).withColumn(
            SALT, expr(salt_expr if self.ties > 1 else "0")
        )

    def _per_key(self, values) -> Column:
        """Look up the value for a row's key, or 0 if it is not hot. ``values`` must follow the order of ``cuts``."""
        entries = json.dumps(
            [
                {"key": key, "number": value}
                for key, value in zip(self.cuts, values, strict=False)
            ]
        )
        by_key = map_from_entries(
            from_json(lit(entries), "array<struct<key:bigint,number:int>>")
        )
        return when(self.is_hot, by_key[xxhash64(*self.keys)]).otherwise(0)


def _get_rows_per_slice(spark: SparkSession, total_rows: int) -> int:
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    default_rows = min(
        max(total_rows // (_SLICES_PER_PARTITION * num_partitions), _MIN_SLICE_ROWS),
        _MAX_SLICE_ROWS,
    )
    return max(
        int(spark.conf.get(SLICE_ROWS_SETTING, str(default_rows))),
        total_rows // _MAX_SPLIT_POINTS + 1,
    )
