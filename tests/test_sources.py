"""Tests for reading tracker tables, publishing outputs, and managing scratch storage."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import isnull

from careloop import Program, Store, Tracker
from careloop.sources.lookup import build_key_range_filter
from careloop.sources.scratch import (
    IterationScratch,
    materialize,
    scratch_scope,
    get_scratch_root,
)
from tests.tables import VISIT, collect_as_dict, read_published_rows, visit


def rows(spark, values):
    return spark.sql(
        f"SELECT bigint(id), string(value) FROM VALUES {values} AS given(id, value)"
    )


def test_tables_become_visible_atomically_on_publish(spark, output):
    store = Store(spark, output)
    store.replace("a", rows(spark, "(1, 'first')"))
    store.replace("b", rows(spark, "(2, 'first')"))
    assert "a" not in Store(spark, output)
    store.publish(note="both")
    assert Store(spark, output).facts == {"note": "both"}

    store.replace("a", rows(spark, "(1, 'second')"))
    with pytest.raises(PySparkException, match="stopped"):
        store.replace(
            "b",
            spark.range(1).selectExpr("id", "string(raise_error('stopped')) AS value"),
        )
    assert read_published_rows(spark, output, "a") + read_published_rows(
        spark, output, "b"
    ) == {(1, "first"): 1, (2, "first"): 1}
    assert set(Store(spark, output).unlisted_folders()) >= set(store.folders("a"))
    assert not set(Store(spark, output).unlisted_folders()) & set(
        Store(spark, output).folders("a")
    )


def test_second_concurrent_publish_fails(spark, output):
    first_store = Store(spark, output)
    second_store = Store(spark, output)
    first_store.publish(run=1)
    with pytest.raises(FileExistsError):
        second_store.publish(run=2)
    assert Store(spark, output).facts == {"run": 1}


def test_exactly_one_concurrent_publish_succeeds(spark, output):
    stores = [Store(spark, output) for _ in range(16)]
    with ThreadPoolExecutor(16) as executor:
        futures = [
            executor.submit(store.publish, run=n) for n, store in enumerate(stores)
        ]
    assert [
        {"run": n} for n, future in enumerate(futures) if not future.exception()
    ] == [Store(spark, output).facts]


def test_partial_release_is_not_read_and_blocks_publish_until_stale(spark, output):
    Store(spark, output).publish(run=1)
    # Simulate the truncated manifest left by a crash during publish.
    partial_manifest = Path(output, "_releases", "0000000002.json")
    partial_manifest.write_text('{"release": 2, "fac')
    with pytest.raises(FileExistsError):
        Store(spark, output).publish(again=True)
    os.utime(partial_manifest, (1, 1))
    Store(spark, output).publish(again=True)
    assert (Store(spark, output).release, Store(spark, output).facts) == (
        3,
        {"run": 1, "again": True},
    )


@pytest.mark.parametrize("wanted", [range(0), range(5, 9000, 1000), range(0, 9000, 7)])
def test_lookup_returns_latest_rows_for_small_and_large_key_sets(spark, output, wanted):
    store = Store(spark, output)
    store.upsert("t", spark.range(9000).selectExpr("id", "'old' AS value"), ["id"])
    store.upsert(
        "t", spark.range(0, 9000, 5).selectExpr("id", "'new' AS value"), ["id"]
    )
    values_by_id = collect_as_dict(
        store.read_from("t", spark.range(wanted.start, wanted.stop, wanted.step), "id"),
        "id",
        "value",
    )
    assert {n: values_by_id[n] for n in wanted} == {
        n: "old" if n % 5 else "new" for n in wanted
    }
    assert len(wanted) > 256 or len(values_by_id) == len(wanted)


def test_key_range_filter_excludes_largest_gaps(spark):
    df = spark.range(100_000)
    keys_df = df.where("id % 10000 < 400 AND id % 2 = 0")
    matched_ids = {
        row.id for row in df.where(build_key_range_filter(keys_df, "id")).collect()
    }
    assert (
        {row.id for row in keys_df.collect()}
        <= matched_ids
        <= {n for n in range(100_000) if n % 10_000 < 400}
    )


@pytest.mark.parametrize("chosen", ["id % 3 = 0", "id = -20000", "false"])
def test_key_range_filter_matches_all_requested_keys(spark, chosen):
    keys_df = spark.range(-20_000, 20_000).where(chosen)
    assert (
        keys_df.where(build_key_range_filter(keys_df, "id")).count() == keys_df.count()
    )


def test_key_range_filter_uses_separate_lower_bounds_for_adjacent_keys(spark):
    df = spark.range(30).selectExpr("id DIV 10 AS key", "id % 10 AS position")
    keys_df = spark.sql(
        "FROM VALUES (0L, 8L), (1L, 9L), (1L, 7L), (NULL, 0L) AS wanted(key, position)"
    )
    matched_rows = df.where(
        build_key_range_filter(keys_df, "key", onward="position")
    ).collect()
    assert sorted(matched_rows) == [(0, 8), (0, 9), (1, 7), (1, 8), (1, 9)]


@pytest.mark.parametrize("base_rows", [5, 200_000])
def test_compaction_preserves_upserts_and_deletes(spark, output, base_rows):
    store = Store(spark, output)
    store.replace("t", spark.range(base_rows).selectExpr("id", "'stored' AS value"))
    base_folders = store.folders("t")
    store.upsert(
        "t",
        rows(spark, "(0, NULL), (1, NULL), (NULL, 'old')"),
        ["id"],
        withdraw=isnull("value"),
    )
    store.upsert("t", rows(spark, "(1, 'back'), (NULL, 'new')"), ["id"])
    for version in range(7):
        store.upsert("t", rows(spark, f"(2, {version})"), ["id"])

    subset_df = store.read("t").where("id IS NULL OR id < 4")
    assert collect_as_dict(subset_df, "id", "value") == {
        None: "new",
        1: "back",
        2: "6",
        3: "stored",
    }
    assert len(store.folders("t")) <= 4
    assert (store.folders("t")[:1] == base_folders) == (
        base_rows > 5
    ), "a large base is not rewritten for a few upserts"


def test_unseen_and_newer_filter_out_existing_and_stale_rows(spark, output):
    store = Store(spark, output)
    store.replace("t", rows(spark, "(5, 'a'), (8, 'b')"))
    incoming_df = rows(spark, "(4, 'a'), (5, 'a'), (6, 'a'), (7, 'b'), (1, 'c')")
    assert set(
        collect_as_dict(store.unseen("t", incoming_df, "id"), "id", "value")
    ) == {1, 4, 6, 7}
    assert set(
        collect_as_dict(store.newer("t", incoming_df, "value", "id"), "id", "value")
    ) == {1, 6}


def test_tracker_reads_table_from_first_location_containing_it(spark, source, output):
    base_path = source(tracker_events=[visit(1, "03-01"), visit(2, "04-01")])
    store = Store(spark, output)
    store.replace(
        "tracker_events", Tracker(spark, base_path).events.where("event_id = 2")
    )
    store.publish()

    layered_tracker = Tracker(spark, [output, base_path])
    assert (layered_tracker.events.count(), layered_tracker.patients.count()) == (1, 9)
    (folder,) = store.folders("tracker_events")
    assert (
        spark.read.parquet(folder).schema
        == spark.read.parquet(f"{base_path}/tracker_events.parquet").schema
    )
    with pytest.raises(FileNotFoundError, match="patients"):
        Tracker(spark, output).table("patients")


def test_stage_filter_is_pushed_down_and_payload_column_is_pruned(
    spark, source, capsys
):
    Tracker(spark, source()).visits.select("event_id").explain("formatted")
    plan = capsys.readouterr().out
    assert f"EqualTo(programstageid,{VISIT})" in plan
    assert "eventdatavalues" not in plan


def test_unknown_stage_uid_matches_no_rows(spark, source):
    assert Tracker(
        spark,
        source(tracker_events=[visit(1, "03-01")]),
        Program(visit_stage="unknown"),
    ).visits.isEmpty()


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        scratch_file = Path(
            materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert scratch_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        assert scratch_file.exists()
    assert not scratch_file.exists()


def test_iteration_scratch_keeps_only_latest_table(spark):
    scratch = IterationScratch()
    first_df = scratch.materialize(spark.range(3))
    first_file = Path(first_df.inputFiles()[0].removeprefix("file://"))
    assert scratch.materialize(first_df.where("id > 0")).count() == 2
    assert not first_file.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))
