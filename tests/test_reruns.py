"""Tests that jobs can be rerun on their own output and interrupted at any point."""

import pytest

from careloop import Store
from careloop.plans.events.edits import merge_event_changes
from careloop.plans.exchange.documents import apply_posted_events, stamp_posted_calls
from careloop.plans.patients.attributes import append_attribute
from careloop.plans.worklist.upkeep import refresh_working_list, sweep_overdue
from tests.tables import assert_matches_plain_sql, read_published_rows


@pytest.mark.parametrize("job", [refresh_working_list])
def test_interrupt_between_table_writes_preserves_published_tables(
    spark, odd_source, output, job, monkeypatch
):
    merge_event_changes(spark, odd_source, output)
    events_before = read_published_rows(spark, output, "tracker_events")
    original_replace = Store.replace

    def interrupt_after_attribute_write(store, name, df):
        result = original_replace(store, name, df)
        if name == "attribute_values":
            raise KeyboardInterrupt
        return result

    monkeypatch.setattr(Store, "replace", interrupt_after_attribute_write)
    with pytest.raises(KeyboardInterrupt):
        job(spark, odd_source, output)
    assert read_published_rows(spark, output, "tracker_events") == events_before
    assert "attribute_values" not in Store(spark, output)

    monkeypatch.undo()
    assert_matches_plain_sql(job(spark, odd_source, output), job, odd_source)
