"""Tests that streaming results are independent of feed batching, arrival order, and restarts."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import partial

import pytest

from careloop import Store
from careloop.config import CALLED, OVERDUE_PENDING_CALL
from careloop.jobs import JOBS
from careloop.plans.worklist.upkeep import sweep_overdue
from careloop.streaming.all_rules import stream_all_followup_rules
from careloop.streaming.attributes import (
    stream_called,
    stream_overdue_pending_call,
    stream_patient_status,
    stream_upcoming_visit,
    stream_working_list,
)
from careloop.streaming.enrichment import stream_after_backfill
from careloop.streaming.events import stream_event_mirror
from careloop.streaming.monitoring import (
    stream_daily_call_counts,
    stream_due_enrollments,
)
from careloop.streaming.runner import StreamOptions
from careloop.streaming.stamps import stream_first_call_stamps
from tests.odd_tracker import generate_edge_case_tables
from tests.tables import (
    LIST,
    RESULT,
    SEX,
    STAMP,
    STATUS,
    SYSTOLIC,
    assert_matches_plain_sql,
    attribute,
    booking,
    call,
    change,
    enrollment,
    collect_as_dict,
    read_published_payloads,
    visit,
    write_table,
)

SINGLE_RULE_JOBS = (stream_overdue_pending_call, stream_upcoming_visit, stream_called)
STREAMING_JOBS = [
    job
    for job in JOBS
    if job.__name__.startswith("stream_") and job not in SINGLE_RULE_JOBS
]


def deliver_to(folder, rows, table="event_changes"):
    """Append rows to the feed as a new Parquet file and return the stream options for reading the feed."""
    file_count = len(list(folder.glob("feed/*")))
    temp_file = folder / "feed" / "_incomplete"
    write_table(temp_file, table, rows)
    # The streaming file source orders files by modification time.
    os.utime(temp_file, (file_count + 1, file_count + 1))
    temp_file.rename(temp_file.with_name(f"{file_count}.parquet"))
    return StreamOptions(
        feed=str(temp_file.parent), progress=str(folder / "progress"), files_per_batch=1
    )


@pytest.fixture
def deliver(tmp_path):
    return partial(deliver_to, tmp_path)


def test_booking_closed_earlier_by_late_change_stays_closed(spark, source, deliver):
    deliver([change(1, booking(1, "03-01")), change(10, visit(1, "03-20"), op="U")])
    deliver([change(5, booking(1, "03-01", status="SKIPPED"), op="U")])
    deliver([change(7, call(2, "04-05"))])
    result = stream_first_call_stamps(
        spark, source(), stream=deliver([change(3, call(3, "03-05"))])
    )
    assert collect_as_dict(result, "visit_id", "call_id", "n_writes") == {1: (3, 1)}


def test_stream_matches_reference_sql_after_compaction(
    spark, odd_source, output, deliver
):
    changes = generate_edge_case_tables()["event_changes"]
    options = [deliver(changes[n::9]) for n in range(9)][-1]
    assert_matches_plain_sql(
        stream_event_mirror(spark, odd_source, output, stream=options),
        stream_event_mirror,
        odd_source,
    )
    assert (
        len(Store(spark, output).folders("tracker_events"))
        < 9
        == Store(spark, output).release
    )


def test_late_call_is_attributed_only_after_visit_update(
    spark, source, output, deliver
):
    source_path = source(
        tracker_events=[visit(1, "11-01"), booking(2, "12-01", status="OVERDUE")]
    )
    completed_visit = visit(3, "12-15", values={SYSTOLIC: "150"})
    changes = [
        change(10, completed_visit, "12-15"),
        change(11, call(4, "12-12"), "12-16"),
    ]
    result = stream_after_backfill(spark, source_path, output, stream=deliver(changes))
    attributions = collect_as_dict(result, "visit_id", "status", "call_id")
    assert attributions == {
        1: ("COMPLETED", None),
        2: ("SCHEDULE", None),
        3: ("COMPLETED", None),
    }

    # Restart with an empty snapshot, so rerunning the backfill would lose the first visit.
    stream_after_backfill(
        spark,
        source(),
        output,
        stream=deliver([change(12, completed_visit, "12-17", "U")]),
    )
    visit_payload = read_published_payloads(spark, output, "enriched_visits")[3]
    values = {element: cell["value"] for element, cell in visit_payload.items()}
    assert values == {
        SYSTOLIC: "150",
        RESULT: "AGREE_TO_VISIT",
        STAMP: "2024-12-12T00:00:00",
    }


def test_call_updates_publish_atomically_and_late_change_retracts_stamp(
    spark, source, output, deliver
):
    events = [booking(1, "12-01", values={"note": "own"})]
    attribute_rows = [attribute(1, STATUS, "ACTIVE"), attribute(1, SEX, "MALE")]
    source_path = source(tracker_events=events, attribute_values=attribute_rows)
    removal = change(20, call(2, "12-12", "REMOVE_FROM_OVERDUE", "DIED"), "12-12")
    stream_all_followup_rules(spark, source_path, output, stream=deliver([removal]))

    store = Store(spark, output)
    assert store.release == 2
    attributes = collect_as_dict(
        store.read("attribute_values"), "attribute_id", "value"
    )
    assert attributes == {STATUS: "DIED", LIST: CALLED, SEX: "MALE"}
    assert (
        read_published_payloads(spark, output)[1][STAMP]["value"]
        == "2024-12-12T00:00:00"
    )

    stream_all_followup_rules(
        spark,
        source_path,
        output,
        stream=deliver([change(19, booking(3, "12-11"), "12-11")]),
    )
    payloads = read_published_payloads(spark, output)
    assert (set(payloads[1]), set(payloads[3])) == ({"note"}, {STAMP})


def test_enrollment_becomes_due_over_time_and_is_cleared_by_visit(
    spark, source, output, deliver
):
    def get_due_ids_after(event_change):
        result = stream_due_enrollments(
            spark, source(), output, stream=deliver([event_change])
        )
        return [row.enrollment_id for row in result.collect()]

    assert get_due_ids_after(change(1, booking(1, "03-01"), "02-01")) == []
    assert get_due_ids_after(change(2, call(2, "03-02", enrollment=2), "03-02")) == [1]
    assert get_due_ids_after(change(3, visit(1, "03-03"), "03-03", "U")) == []


def test_duplicate_change_does_not_undo_sweep(spark, source, output, deliver):
    source_path = source(tracker_events=[booking(1, "03-01")])
    call_changes = [change(5, call(2, "03-05"), "03-05")]
    assert (
        stream_working_list(spark, source_path, output, stream=deliver(call_changes))
        .first()
        .value
        == CALLED
    )
    sweep_overdue(spark, [output, source_path], output)
    assert (
        stream_working_list(spark, source_path, output, stream=deliver(call_changes))
        .first()
        .value
        == OVERDUE_PENDING_CALL
    )


def test_running_stream_picks_up_new_enrollments(
    spark, source, output, deliver, monkeypatch
):
    original_publish = Store.publish

    def publish_and_enroll(store, **metadata):
        original_publish(store, **metadata)
        source(enrollments=[enrollment(n, n) for n in range(1, 60)])

    monkeypatch.setattr(Store, "publish", publish_and_enroll)
    deliver([change(1, call(1, "03-05"))])
    result = stream_called(
        spark,
        source(),
        output,
        stream=deliver([change(2, call(2, "03-06", enrollment=50))]),
    )
    assert collect_as_dict(result, "patient_id", "value") == {1: CALLED, 50: CALLED}


def test_stream_with_trigger_interval_processes_new_files_until_stopped(
    spark, source, output, deliver
):
    def wait_for_release(release_number):
        deadline = time.monotonic() + 120
        while Store(spark, output).release < release_number:
            assert time.monotonic() < deadline and not stream_future.done()
            time.sleep(0.1)

    options = replace(
        deliver([change(1, call(1, "03-05"))]), interval="100 milliseconds"
    )
    with ThreadPoolExecutor(1) as executor:
        stream_future = executor.submit(
            stream_daily_call_counts, spark, source(), output, stream=options
        )
        try:
            wait_for_release(1)
            deliver([change(2, call(2, "03-05"))])
            wait_for_release(2)
            spark.streams.active[0].processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
    assert stream_future.result().first().n_calls == 2


def test_rejects_checkpoint_from_different_output(spark, source, output, deliver):
    options = deliver([change(1, call(1, "03-05"))])
    stream_due_enrollments(spark, source(), output, stream=options)
    with pytest.raises(RuntimeError, match="another output"):
        stream_due_enrollments(spark, source(), f"{output}-new", stream=options)


def test_empty_feed_directory_produces_empty_tables(spark, source, tmp_path):
    (tmp_path / "empty").mkdir()
    assert stream_daily_call_counts(
        spark, source(), stream=StreamOptions(feed=str(tmp_path / "empty"))
    ).isEmpty()


def test_rejects_unknown_status_mode(spark, source):
    with pytest.raises(ValueError, match="updates"):
        stream_patient_status(spark, source(), modes=["updates"])
