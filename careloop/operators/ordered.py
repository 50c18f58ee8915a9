"""Per-key running aggregates and as-of joins that split hot keys across tasks."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    greatest,
    least,
    lit,
    struct,
    zeroifnull,
)

from careloop.functions import ColumnOrName, as_column
from careloop.operators.slicing import SALT, SLICE, SlicePlan
from careloop.sources.scratch import materialize

# Sentinel positions before and after all real ones, with room to add or subtract one without overflow.
MIN_POSITION = -(2**63) + 2
MAX_POSITION = 2**63 - 2


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over a key's rows strictly before the current row, or strictly after if ``ahead``.

    ``combine`` merges two partial results of ``aggregate``, either of which may be null.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    ahead: bool = False

    def over(
        self, value: Column, partition_cols: Sequence[str], order_by: str
    ) -> Column:
        """Apply the aggregate as a window function. The frame excludes rows that tie on ``order_by``."""
        window = Window.partitionBy(*partition_cols).orderBy(
            desc(order_by) if self.ahead else order_by
        )
        return self.aggregate(value).over(
            window.rangeBetween(Window.unboundedPreceding, -1)
        )


def max_before(value: ColumnOrName) -> RunningAggregate:
    """Take the maximum over preceding rows. For a struct that begins with the position, this is the previous row."""
    return RunningAggregate(as_column(value), F.max, greatest)


def min_after(value: ColumnOrName) -> RunningAggregate:
    """Take the minimum over following rows. For a struct that begins with the position, this is the next row."""
    return RunningAggregate(as_column(value), F.min, least, ahead=True)


def count_before(condition: ColumnOrName = "true") -> RunningAggregate:
    """Count the preceding rows that meet the condition."""
    return RunningAggregate(
        as_column(condition).cast("long"),
        F.sum,
        lambda a, b: zeroifnull(a) + zeroifnull(b),
    )


def count_after(condition: ColumnOrName = "true") -> RunningAggregate:
    """Count the following rows that meet the condition."""
    return replace(count_before(condition), ahead=True)


@dataclass(frozen=True)
class OrderedRows:
    """Rows ordered within each key by a non-null ``bigint`` position.

    A scan runs a window function over each slice of a key. For hot keys, the result is combined with the
    aggregate of the preceding (or following) slices, of which there are few. Chained scans share one shuffle.
    """

    _rows: DataFrame
    _position: str
    _slicing: SlicePlan

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        position: str,
        like: DataFrame | None = None,
    ) -> OrderedRows:
        """Order ``df`` by ``position`` within each key. The rows must be distinct.

        Hot key detection reads ``df`` two more times. If it is expensive to compute, materialize it
        first, or pass a cheaper DataFrame with a superset of its keys and positions as ``like``.
        """
        slice_plan = SlicePlan.measure(df if like is None else like, keys, position)
        return cls(slice_plan.assign(df, position), position, slice_plan)

    @property
    def rows(self) -> DataFrame:
        """The underlying DataFrame, including the columns added by scans so far."""
        return self._rows.drop(SLICE, SALT)

    def where(self, condition: ColumnOrName) -> OrderedRows:
        """Filter the rows. Subsequent scans aggregate only the remaining rows."""
        return replace(self, _rows=self._rows.where(condition))

    def derive(self, **columns: ColumnOrName) -> OrderedRows:
        """Add columns for later scans to use."""
        derived = {name: as_column(column) for name, column in columns.items()}
        return replace(self, _rows=self._rows.withColumns(derived))

    def scan(self, **aggs: RunningAggregate) -> OrderedRows:
        """Add one column per running aggregate."""
        partition_cols = [*self._slicing.keys, SLICE, SALT]
        df = self._rows.withColumns(
            {
                name: agg.over(agg.value, partition_cols, self._position)
                for name, agg in aggs.items()
            }
        )
        if self._slicing.cuts:
            df = self._join_other_slices(df, aggs)
        else:
            df = df.withColumn(
                "_other", struct(*(lit(None).alias(name) for name in aggs))
            )
        combined = {
            name: agg.combine(col(name), col(f"_other.{name}"))
            for name, agg in aggs.items()
        }
        return replace(self, _rows=df.withColumns(combined).drop("_other"))

    def _join_other_slices(
        self, df: DataFrame, aggs: dict[str, RunningAggregate]
    ) -> DataFrame:
        """Add ``_other``, which holds each aggregate over the key's preceding (or following) slices."""
        keys = self._slicing.keys
        per_slice = (
            self._rows.where(self._slicing.is_hot)
            .groupBy(*keys, SLICE)
            .agg(*(agg.aggregate(agg.value).alias(name) for name, agg in aggs.items()))
        )
        cumulative = per_slice.withColumns(
            {name: agg.over(col(name), keys, SLICE) for name, agg in aggs.items()}
        ).selectExpr("struct(*) AS _other")
        same_slice = " AND ".join(
            f"{name} <=> _other.{name}" for name in (*keys, SLICE)
        )
        # There are at most three rows per cut and the number of cuts is bounded, so broadcasting is safe for
        # fixed-width types. For variable-width types, let Spark decide from the materialized size.
        variable_width = any(
            dtype in cumulative.schema.simpleString()
            for dtype in ("string", "binary", "array<", "map<", "variant")
        )
        return df.join(
            materialize(cumulative) if variable_width else broadcast(cumulative),
            expr(same_slice),
            "left",
        )


def asof_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], ahead: bool = False
) -> DataFrame:
    """Join each left row to the nearest strictly earlier right row with the same key, with nulls if unmatched.

    Both inputs must have distinct rows with the keys and a ``bigint`` column ``position``, which is dropped
    from the result. Ties on position resolve to the greatest right row by its remaining columns. With ``ahead``,
    the nearest strictly later row is matched and ties resolve to the smallest. A null position matches nothing.
    """
    value_cols = [name for name in right.columns if name not in (*keys, "position")]
    candidates = right.where("position IS NOT NULL").selectExpr(
        *keys, "position", f"struct(position, {', '.join(value_cols)}) AS _mark"
    )
    probes = left.withColumn(
        "position",
        expr(f"coalesce(position, {MAX_POSITION if ahead else MIN_POSITION}L)"),
    )
    timeline = OrderedRows.of(
        probes.unionByName(candidates, allowMissingColumns=True), keys, "position"
    )
    matched = timeline.scan(
        _match=min_after("_mark") if ahead else max_before("_mark")
    ).rows
    left_cols = [name for name in left.columns if name != "position"]
    return matched.where("_mark IS NULL").selectExpr(
        *left_cols, *(f"_match.{name}" for name in value_cols)
    )
