"""Point-in-time as-of join against a table's change log.

A row *version* has a ``position`` (e.g. a due date) and is active from its ``seq`` until its
``until_seq``. A *probe* looks up the version with the nearest preceding position among those active
at its own ``seq``. This is a two-dimensional search: a window function cannot express it, and a range
join would compare every probe with every version of a key. Instead, Spark shuffles the rows into
groups of bounded size, and each group is searched in ``O(n log n)``:

1. Keys are sliced by position. Most probes find a match within their own slice.
2. The rest can only match the last active version of a slice. Each slice emits the ``seq`` intervals
   in which each version was its last active one. These are sliced by ``seq`` and searched again.
"""

from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from careloop.operators import standing_search
from careloop.operators.ordered import MAX_POSITION
from careloop.operators.slicing import SALT, SLICE, SlicePlan
from careloop.sources.scratch import materialize

# Pickle the search module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(standing_search)

_BUNDLES_PER_SLICE = 4
_MATCH_COLUMNS = ["id", "position", "seq", "match_id", "match_position", "match_seq"]


def standing_asof_join(
    probes: DataFrame, versions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Match each probe to the version with the nearest strictly smaller position among those active at its ``seq``.

    Both inputs have the join keys, ``id``, ``position`` and ``seq``, all non-null integers, and should
    be cheap to read. Versions also have ``until_seq``, which is null while they are still active. Ties
    go to the highest id. Returns only matched probes, with ``match_id``, ``match_position`` and
    ``match_seq``.
    """
    common_cols = [*keys, "id", "position", "seq", "seq AS from_seq"]
    combined = probes.selectExpr(
        *common_cols, "seq AS until_seq", "false AS is_mark"
    ).unionByName(
        versions.selectExpr(
            *common_cols,
            f"coalesce(until_seq, {MAX_POSITION}L) AS until_seq",
            "true AS is_mark",
        )
    )
    position_plan = SlicePlan.measure(combined, keys, "position")
    sliced = position_plan.assign(combined, "position").withColumn(
        "is_partial", position_plan.is_hot
    )
    results = _search_in_bundles(sliced, position_plan)
    if position_plan.cuts:
        results = materialize(results)
        cross_slice_matches = _search_by_seq(
            results.where("match_id IS NULL").select(combined.columns), keys
        )
        results = results.where("match_id IS NOT NULL").unionByName(cross_slice_matches)
    return results.select(*keys, *_MATCH_COLUMNS)


def _search_by_seq(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Slice by ``seq`` and search, replicating each interval to every slice it overlaps.

    At most one interval per position slice crosses any split point.
    """
    seq_plan = SlicePlan.measure(df, keys, "from_seq")
    with_bounds = seq_plan.with_slice(
        seq_plan.with_slice(df, "from_seq", "first_slice"), "until_seq", "last_slice"
    )
    replicated = with_bounds.selectExpr(
        *df.columns,
        f"explode(sequence(first_slice, last_slice)) AS {SLICE}",
        f"0 AS {SALT}",
        "false AS is_partial",
    )
    return _search_in_bundles(replicated, seq_plan)


def _search_in_bundles(df: DataFrame, plan: SlicePlan) -> DataFrame:
    """Search many small groups per UDF call by hashing them into buckets smaller than a slice."""
    group_cols = [*plan.keys, SLICE, SALT]
    num_buckets = _BUNDLES_PER_SLICE * plan.total_rows // plan.slice_rows + 1
    bucketed = df.withColumn("bundle", pmod(xxhash64(*group_cols), lit(num_buckets)))
    match_schema = "match_id bigint, match_position bigint, match_seq bigint"
    return bucketed.groupBy("bundle").applyInArrow(
        lambda table: standing_search.search_groups(table, group_cols),
        f"{bucketed.schema.toNullable().toDDL()}, {match_schema}",
    )
