"""Tests that skew-aware operators match brute-force results and spread hot keys across tasks."""

from itertools import pairwise
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from careloop.operators.graphs import ancestors, connected_components
from careloop.operators.keyed import earliest_per_key, latest_per_key, salted_join
from careloop.operators.ordered import (
    OrderedRows,
    asof_join,
    count_after,
    count_before,
    max_before,
    min_after,
)
from careloop.operators.slicing import SALT, SLICE, SlicePlan
from careloop.operators.standing import standing_asof_join
from careloop.operators.standing_search import search_groups
from careloop.plans.attribution.lookups import calls_between_visits
from tests.tables import to_multiset, call, collect_as_dict, visit


def make_long_df(spark, rows, columns):
    table = pa.table(
        {
            name: pa.array([row[n] for row in rows], pa.int64())
            for n, name in enumerate(columns.split())
        }
    )
    return spark.createDataFrame(table)


def make_skewed_rows(seed, count):
    """Generate ``(key, position, id)`` rows: about half with key 0, a third at position 7, and some null keys."""
    rng = Random(seed)
    keys = [0, 0, 0, 0, 1, 2, 3, None]
    ids = rng.sample(range(10 * count), count)
    return [
        (rng.choice(keys), rng.choice([7, *rng.sample(range(-50, 50), 2)]), row_id)
        for row_id in ids
    ]


@pytest.mark.parametrize("position", ["id", "0L", "IF(id % 2 = 0, 5, id * id)"])
def test_slice_plan_splits_hot_key_into_bounded_groups(spark, position):
    df = spark.range(3_000_000).selectExpr(
        "id", "IF(id % 3 = 0, -1, id % 1000) AS key", f"{position} AS position"
    )
    slice_plan = SlicePlan.measure(df, ["key"], "position")
    group_counts_df = (
        slice_plan.assign(df, "position").groupBy("key", SLICE, SALT).count()
    )
    assert len(slice_plan.cuts) == 1
    assert (
        group_counts_df.agg(F.max("count")).first()[0]
        < 2 * slice_plan.slice_rows
        < 200_000
    )


@pytest.mark.usefixtures("small_slices")
def test_running_aggregates_span_slices_and_exclude_ties(spark):
    rows = make_skewed_rows(1, 400)
    scanned = OrderedRows.of(
        make_long_df(spark, rows, "key position id"), ["key"], "position"
    ).scan(
        highest=max_before("id"),
        lowest=min_after("id"),
        even=count_before("id % 2 = 0"),
        later=count_after(),
    )
    expected = {}
    for key, position, row_id in rows:
        preceding_ids = [
            other_id for k, p, other_id in rows if k == key and p < position
        ]
        following_ids = [
            other_id for k, p, other_id in rows if k == key and p > position
        ]
        even_count = sum(other_id % 2 == 0 for other_id in preceding_ids)
        expected[row_id] = (
            max(preceding_ids, default=None),
            min(following_ids, default=None),
            even_count,
            len(following_ids),
        )
    assert (
        collect_as_dict(scanned.rows, "id", "highest", "lowest", "even", "later")
        == expected
    )


@pytest.mark.usefixtures("small_slices")
def test_chained_scans_shuffle_all_rows_only_once(spark, capsys):
    ordered = OrderedRows.of(
        make_long_df(spark, make_skewed_rows(1, 400), "key position id"),
        ["key"],
        "position",
    )
    ordered.scan(a=max_before("id")).scan(b=max_before("a")).rows.explain()
    main_branch = capsys.readouterr().out.split("BroadcastExchange")[0]
    assert main_branch.count("Exchange") == 1
    assert main_branch.count("Sort [") == 1


@pytest.mark.usefixtures("small_slices")
@pytest.mark.parametrize("ahead", [False, True])
def test_asof_join_finds_nearest_match(spark, ahead):
    left_rows = [*make_skewed_rows(2, 200), (0, None, -1)]
    right_rows = [*make_skewed_rows(3, 200), (0, None, -2)]
    joined_df = asof_join(
        make_long_df(spark, left_rows, "key position id"),
        make_long_df(spark, right_rows, "key position mark"),
        ["key"],
        ahead,
    )
    expected = {-1: None}
    for key, position, row_id in left_rows[:-1]:
        candidates = [
            (p, right_id)
            for k, p, right_id in right_rows[:-1]
            if k == key and (p > position if ahead else p < position)
        ]
        expected[row_id] = (min if ahead else max)(candidates, default=(None, None))[1]
    assert collect_as_dict(joined_df, "id", "mark") == expected


@pytest.mark.usefixtures("small_slices")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    skewed_df = make_long_df(spark, make_skewed_rows(4, 300), "key position id")
    lookup_df = make_long_df(
        spark, [(0, 10), (1, 11), (None, 12), (9, 13)], "key label"
    )
    assert to_multiset(
        salted_join(skewed_df, lookup_df, ["key"], how, by="id").collect()
    ) == to_multiset(skewed_df.join(lookup_df, "key", how).collect())


def test_latest_and_earliest_per_key_sort_nulls_first(spark):
    df = make_long_df(
        spark, [(1, None, 9), (1, 5, 1), (1, 5, 2), (None, 3, None)], "key position id"
    )
    assert collect_as_dict(
        latest_per_key(df, ["key"], ["position", "id"]), "key", "id"
    ) == {1: 2, None: None}
    assert collect_as_dict(
        earliest_per_key(df, ["key"], ["position", "id"]), "key", "id"
    ) == {1: 9, None: None}


def brute_force_active_matches(probes, versions):
    """Match each probe to the nearest preceding version with the same key that is active at the probe's ``seq``.

    Probes are ``(key, position, id, seq)`` and versions are ``(key, position, id, seq, until_seq)``.
    """
    matches = {}
    for key, position, probe_id, seq in probes:
        candidates = [
            (p, match_id)
            for k, p, match_id, start, end in versions
            if k == key and p < position and start <= seq < end
        ]
        if candidates:
            matches[probe_id] = max(candidates)[1]
    return matches


_SMALL_INTS = st.integers(0, 8)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.booleans(), st.integers(0, 2), _SMALL_INTS, _SMALL_INTS, _SMALL_INTS
        ),
        min_size=1,
        max_size=40,
    )
)
def test_search_groups_matches_brute_force(row_specs):
    rows = [
        {
            "key": key,
            "position": position,
            "id": n,
            "seq": seq,
            "until_seq": seq + 1 + span,
        }
        | {"from_seq": seq, "is_mark": is_version, "is_partial": False}
        for n, (is_version, key, position, seq, span) in enumerate(row_specs)
    ]
    probes = [tuple(row.values())[:4] for row in rows if not row["is_mark"]]
    versions = [tuple(row.values())[:5] for row in rows if row["is_mark"]]
    matches = search_groups(pa.Table.from_pylist(rows), ["key"]).to_pylist()
    assert {
        row["id"]: row["match_id"] for row in matches
    } == brute_force_active_matches(probes, versions)


@pytest.mark.usefixtures("small_slices")
@pytest.mark.parametrize("longest_life", [10, 2000])
def test_standing_asof_join_matches_across_slices(spark, longest_life):
    rng = Random(longest_life)
    probes = [
        (key or 0, position, n, rng.randrange(1000))
        for key, position, n in make_skewed_rows(5, 400)
    ]
    version_starts = [
        (key or 0, position, n, rng.randrange(1000))
        for key, position, n in make_skewed_rows(6, 400)
    ]
    versions = [(*row, row[3] + rng.randint(1, longest_life)) for row in version_starts]
    joined_df = standing_asof_join(
        make_long_df(spark, probes, "key position id seq"),
        make_long_df(spark, versions, "key position id seq until_seq"),
        ["key"],
    )
    assert collect_as_dict(joined_df, "id", "match_id") == brute_force_active_matches(
        probes, versions
    )


@pytest.mark.usefixtures("small_slices")
def test_connected_components_handles_chain_and_star_graphs(spark):
    chain_nodes = Random(8).sample(range(24), 24)
    star_edges = [(199, node) for node in range(100, 160)]
    edges_df = make_long_df(
        spark, [*pairwise(chain_nodes), *star_edges, (500, 500)], "node other"
    )
    expected = dict.fromkeys(range(1, 24), 0) | dict.fromkeys(
        [*range(101, 160), 199], 100
    )
    assert (
        collect_as_dict(connected_components(edges_df), "node", "component") == expected
    )


def test_ancestors_stops_at_roots_unknown_parents_and_cycles(spark):
    chain_edges = [(node, node - 1) for node in range(20)]
    ancestors_df = ancestors(
        make_long_df(
            spark,
            [*chain_edges, (30, 31), (31, 30), (32, 30), (40, 40), (50, None)],
            "node parent",
        )
    )
    chain_ancestors = [
        (node, ancestor) for node in range(20) for ancestor in range(node)
    ]
    assert to_multiset(ancestors_df.collect()) == to_multiset(
        [*chain_ancestors, (30, 31), (31, 30), (32, 30), (32, 31)]
    )


@pytest.mark.usefixtures("small_slices")
def test_calls_between_visits_spreads_skewed_interval_across_partitions(spark, source):
    events = [visit(n, "04-01") for n in range(2000)] + [
        call(2000 + n, "03-15") for n in range(2000)
    ]
    pairs_df = calls_between_visits(
        spark, source(tracker_events=[visit(-1, "03-01"), *events])
    )
    checksum = expr("sum(2000 * visit_id + call_id - 2000)")
    _, counts, checksums = zip(
        *pairs_df.groupBy(spark_partition_id()).agg(F.count("*"), checksum).collect(),
        strict=True,
    )
    assert (sum(counts), sum(checksums)) == (2000**2, sum(range(2000**2)))
    assert len(counts) == 8 and max(counts) < 2000**2 / 3
