"""Tests for the working list jobs: due date rules, output tables, and run metrics."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from careloop import Store
from careloop.config import CALLED, OVERDUE_PENDING_CALL
from careloop.plans.worklist.history import became_overdue
from careloop.plans.worklist.overdue import overdue_call_list
from careloop.plans.worklist.upkeep import (
    SeedConflictError,
    refresh_working_list,
    replay_working_list,
    seed_working_list,
    sweep_overdue,
)
from tests.tables import (
    LIST,
    STATUS,
    at,
    attribute,
    to_multiset,
    booking,
    call,
    change,
    enrollment,
    collect_as_dict,
    read_published_rows,
    visit,
)


def test_sweep_uses_latest_open_appointment_and_exclusive_cutoff(spark, source, output):
    events = [
        booking(1, "06-01 11:59:59.999999", enrollment=1),
        booking(2, "06-01 12:00", enrollment=2),
        booking(3, "03-01", enrollment=3),
        booking(4, "07-01", enrollment=3),
        booking(5, "03-01", enrollment=4),
    ]
    attribute_rows = [
        attribute(patient_id, LIST, CALLED) for patient_id in (1, 2, 3)
    ] + [attribute(1, STATUS, "DIED")]
    sweep_overdue(
        spark,
        source(tracker_events=events, attribute_values=attribute_rows),
        output,
        as_of=at("06-01 10:00"),
    )

    attribute_rows[0] |= {
        "value": OVERDUE_PENDING_CALL,
        "lastupdated": at("06-01 10:00"),
        "storedby": "trigger",
    }
    assert read_published_rows(spark, output, "attribute_values") == to_multiset(
        row.values() for row in attribute_rows
    )
    assert collect_as_dict(
        Store(spark, output).read("swept_enrollments"), "enrollment_id", "patient_id"
    ) == {1: 1}


@pytest.fixture
def due_patients(source):
    """Create source tables for four patients with overdue bookings.

    Patient 1 has two due enrollments and is not on the working list, patient 2 is already listed,
    patient 3 is listed with a null value, and patient 4 has a completed enrollment.
    """
    return source(
        tracker_events=[booking(n, "03-01", enrollment=n) for n in range(1, 6)],
        enrollments=[enrollment(n, n) for n in (1, 2, 3)]
        + [enrollment(4, 4, "COMPLETED"), enrollment(5, 1)],
        attribute_values=[attribute(2, LIST, ""), attribute(3, LIST, None)],
    )


def test_seed_inserts_each_unlisted_patient_once(spark, due_patients, output):
    result = seed_working_list(spark, due_patients, output)
    assert collect_as_dict(result, "patient_id", "outcome") == {
        1: "inserted",
        2: "skipped",
        3: "conflict",
    }
    store = Store(spark, output)
    assert collect_as_dict(store.read("attribute_values"), "patient_id", "value") == {
        1: OVERDUE_PENDING_CALL,
        2: "",
        3: None,
    }
    assert store.facts == {"inserted": 1, "skipped": 1, "conflict": 1}


def test_strict_seed_raises_on_conflict_before_writing(spark, due_patients, output):
    with pytest.raises(SeedConflictError, match="patient 3"):
        seed_working_list(spark, due_patients, output, strict=True)
    assert not Path(output).exists()


def test_became_overdue_requires_update_from_different_non_null_status(spark, source):
    overdue_booking = booking(1, "03-01", status="OVERDUE")
    changes = [change(1, overdue_booking)]
    changes += [
        change(n, overdue_booking, op="U", old_status=old_status)
        for n, old_status in enumerate([None, "OVERDUE", "SCHEDULE"], 2)
    ]
    assert [
        row.seq
        for row in became_overdue(spark, source(event_changes=changes * 2)).collect()
    ] == [4]


def test_replay_sets_created_from_first_changed_enrollment_and_quarantines_orphan_changes(
    spark, source, output
):
    orphan_change = change(3, call(3, "04-01", enrollment=99))
    changes = [
        change(2, call(2, "04-01"), "04-02"),
        change(1, booking(1, "03-01", enrollment=2), "04-03"),
    ]
    enrollments = [enrollment(1, 1, created="01-01"), enrollment(2, 1, created="01-15")]
    source_path = source(
        event_changes=[*changes, orphan_change, orphan_change], enrollments=enrollments
    )
    result = replay_working_list(spark, source_path, output)
    assert result.collect() == [
        (1, CALLED, at("01-15"), at("04-02"), "trigger", "inserted")
    ]
    assert collect_as_dict(
        Store(spark, output).read("changes_without_patient"), "seq", "enrollment_id"
    ) == {3: 99}


def test_refresh_reports_rows_written_per_stage(spark, source, output):
    events = [booking(n, "03-01", enrollment=n) for n in (1, 2)]
    changes = [
        change(5, visit(2, "12-15", enrollment=2), "12-15", "U"),
        change(6, call(3, "12-16", enrollment=3), "12-16"),
    ]
    result = refresh_working_list(
        spark, source(tracker_events=events, event_changes=changes), output
    )
    assert collect_as_dict(result, "patient_id", "set_by") == {
        1: "sweep",
        2: "seed",
        3: "change",
    }
    assert Store(spark, output).facts == {"seed": 2, "change": 1, "sweep": 1}


def test_call_list_is_partitioned_by_facility_and_sorted_by_rank(
    spark, odd_source, output
):
    row_count = overdue_call_list(spark, odd_source, output).count()
    (folder,) = Store(spark, output).folders("call_lists")
    partition_dirs = Path(folder).glob("org_unit_id=*")
    ranks_per_partition = [
        pq.read_table(partition_dir, partitioning=None)["list_rank"].to_pylist()
        for partition_dir in partition_dirs
    ]
    assert len(ranks_per_partition) > 1
    assert all(ranks == list(range(1, len(ranks) + 1)) for ranks in ranks_per_partition)
    assert sum(map(len, ranks_per_partition)) == row_count
