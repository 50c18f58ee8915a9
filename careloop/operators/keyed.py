"""Skew-resistant per-key aggregations and joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from careloop.functions import ColumnOrName
from careloop.operators.slicing import SALT, SlicePlan
from careloop.session import get_task_count
from careloop.sources.scratch import materialize

_TILE_ROWS = 256


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the last row per key when sorted by ``order_by``, with nulls sorting first.

    Implemented as an aggregate, so rows are partially aggregated before the shuffle.
    """
    return _deduplicate_by_key(max_by, df, keys, order_by)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key when sorted by ``order_by``."""
    return _deduplicate_by_key(min_by, df, keys, order_by)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    by: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Join to a lookup table with few rows per key, salting each hot key across as many tasks as it needs.

    ``how`` must be ``inner`` or one of the ``left`` joins, and the join key types must match on both sides.
    The salt is derived from ``by``, an id or an expression over ids that varies within a key. Only lookup
    rows with hot keys are replicated. If ``df`` is expensive to compute, pass a cheaper DataFrame as
    ``like`` for hot key detection.
    """
    if _is_broadcastable(lookup):
        return df.join(lookup, list(keys), how)
    salt_hash = xxhash64(expr(by))
    slice_plan = SlicePlan.measure(
        (df if like is None else like).withColumn("_spread", salt_hash), keys, "_spread"
    )
    if not slice_plan.cuts:
        return df.join(lookup, list(keys), how)
    salted = df.withColumn(SALT, pmod(salt_hash, slice_plan.cut_count + 1).cast("int"))
    replicated = lookup.withColumn(
        SALT, explode(sequence(lit(0), slice_plan.cut_count))
    )
    return salted.join(replicated, [*keys, SALT], how).drop(SALT)


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    id_cols: tuple[str, str],
    key_counts: DataFrame,
) -> DataFrame:
    """Perform a many-to-many inner join where a key's output rows may far outnumber its input rows.

    Each side of a large key is hashed by its column in ``id_cols`` into buckets of a few hundred rows. Each pair
    of buckets is a tile that can run in any task. ``key_counts`` has the keys, ``n_left`` and ``n_right``.
    """
    bucket_counts = [
        f"greatest(int(ceil(n_{side} / {_TILE_ROWS})), 1) AS _{side}_groups"
        for side in ("left", "right")
    ]
    large_keys = materialize(
        key_counts.selectExpr(*keys, *bucket_counts).where(
            "_left_groups > 1 OR _right_groups > 1"
        )
    )
    if large_keys.isEmpty():
        return left.join(right, list(keys))
    tile_keys = [*keys, "_left", "_right"]

    def assign_tiles(
        df: DataFrame, by: str, this_side: str, other_side: str
    ) -> DataFrame:
        return (
            salted_join(df, large_keys, keys, "left", by=by).selectExpr(
                *df.columns,
                f"int(pmod(xxhash64({by}), coalesce({this_side}_groups, 1))) AS {this_side}",
                f"explode(sequence(0, coalesce({other_side}_groups, 1) - 1)) AS {other_side}",
            )
            # AQE sees only the tiles' small input size and would otherwise coalesce them into one partition.
            .repartition(get_task_count(df.sparkSession), *tile_keys)
        )

    return (
        assign_tiles(left, id_cols[0], "_left", "_right")
        .join(assign_tiles(right, id_cols[1], "_right", "_left"), tile_keys)
        .drop("_left", "_right")
    )


def count_by_value(df: DataFrame, column: str, values: Sequence[str]) -> dict[str, int]:
    """Count the rows for each of the given values, including zero counts."""
    return (
        df.agg(*(count_if(col(column) == value).alias(value) for value in values))
        .first()
        .asDict()
    )


def _is_broadcastable(df: DataFrame) -> bool:
    """Return whether ``df`` fits Spark's auto-broadcast threshold. A broadcast join avoids shuffle skew."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimate_size_bytes(df) <= threshold


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _deduplicate_by_key(
    agg_func, df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    value_cols = ", ".join(name for name in df.columns if name not in keys)
    deduplicated = df.groupBy(*keys).agg(
        agg_func(expr(f"struct({value_cols})"), struct(*order_by)).alias("_picked")
    )
    return deduplicated.selectExpr(
        *(name if name in keys else f"_picked.{name}" for name in df.columns)
    )
