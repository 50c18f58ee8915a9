"""Business rules of the follow-up program, as column expressions over events and change records."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    create_map,
    expr,
    lit,
    try_element_at,
    when,
)

from careloop.config import (
    AGREE_TO_VISIT,
    ATTENDED_STATUSES,
    CALL_RESULTS,
    DUE_HORIZON,
    GRACE_DAYS,
    OPEN_STATUSES,
    REMIND_TO_CALL,
    REMOVE_FROM_OVERDUE,
    RETURN_WINDOW,
    STATUS_BY_REASON,
    Program,
)
from careloop.functions import ColumnOrName, as_column
from careloop.functions.dates import days_between, moment
from careloop.functions.json_text import may_contain_string
from careloop.functions.payload import data_value, has_data_element


def is_open() -> Column:
    """Check whether the event is still scheduled or overdue."""
    return expr(f"status IN {OPEN_STATUSES}")


def is_attended() -> Column:
    """Check whether the patient attended the event."""
    return expr(f"status IN {ATTENDED_STATUSES}")


def is_not_deleted() -> Column:
    """Check whether the event's ``deleted`` flag is false. A null flag does not match."""
    return expr("deleted = false")


def has_event_time() -> Column:
    """Check whether the event has an execution date."""
    return expr("executiondate IS NOT NULL")


def is_booking() -> Column:
    """Check whether the event is a scheduled visit that a reminder call can refer to. Excludes OVERDUE visits."""
    return expr("status = 'SCHEDULE' AND deleted = false AND duedate IS NOT NULL")


def is_insert() -> Column:
    """Check whether the change record is an insert."""
    return expr("op = 'I'")


def turned_overdue() -> Column:
    """Check whether the change updated the event to OVERDUE from a different, non-null status."""
    return expr("op = 'U' AND status = 'OVERDUE' AND old_status <> 'OVERDUE'")


def changed_since(cutoff: datetime) -> Column:
    """Check whether the change was written at or after ``cutoff``."""
    return col("changed_at") >= moment(cutoff)


def occurred_before(cutoff: datetime) -> Column:
    """Check whether the event occurred strictly before ``cutoff``."""
    return col("executiondate") < moment(cutoff)


def is_due(due_date: ColumnOrName, as_of: datetime) -> Column:
    """Check whether the due date is strictly before ``as_of`` plus ``DUE_HORIZON``."""
    return as_column(due_date) < moment(as_of + DUE_HORIZON)


def is_late() -> Column:
    """Check whether the event occurred more than ``GRACE_DAYS`` calendar days after its due date."""
    return days_between("duedate", "executiondate") > GRACE_DAYS


def returned_within_window() -> Column:
    """Check whether ``returned_at`` is no later than ``call_at`` plus ``RETURN_WINDOW``. Never null."""
    return (col("returned_at") <= col("call_at") + lit(RETURN_WINDOW)).eqNullSafe(True)


def call_result(program: Program) -> Column:
    """Extract the call result from the payload."""
    return data_value("payload", program.result_element)


def removal_reason(program: Program) -> Column:
    """Extract the removal reason from the payload."""
    return data_value("payload", program.reason_element)


def is_removal(program: Program) -> Column:
    """Check whether the call removed the patient from the overdue list. Skips parsing for most other calls."""
    return may_contain_string("payload", REMOVE_FROM_OVERDUE) & (
        call_result(program) == REMOVE_FROM_OVERDUE
    )


def has_first_call_date(program: Program) -> Column:
    """Check whether the payload has a first-call cell, regardless of its value."""
    return has_data_element("payload", program.stamp_element)


def first_call_date_value(program: Program) -> Column:
    """Extract the raw first-call date string from the payload. Most payloads have none and are not parsed."""
    return when(
        may_contain_string("payload", program.stamp_element),
        data_value("payload", program.stamp_element),
    )


def recode_removal_reason(
    reason: ColumnOrName, current_status: ColumnOrName | None = None
) -> Column:
    """Map a removal reason to a patient status, falling back to ``current_status``."""
    status_map = create_map(
        *(lit(code) for pair in STATUS_BY_REASON.items() for code in pair)
    )
    mapped_status = try_element_at(status_map, as_column(reason))
    return (
        mapped_status
        if current_status is None
        else coalesce(mapped_status, current_status)
    )


def result_group(result: ColumnOrName) -> Column:
    """Return the call result if it is a known code, otherwise OTHER."""
    group_map = create_map(
        *(lit(code) for code in CALL_RESULTS for _ in ("key", "value"))
    )
    return coalesce(try_element_at(group_map, as_column(result)), lit("OTHER"))


def result_counts(result: ColumnOrName) -> list[Column]:
    """Return the aggregate expressions ``n_calls``, ``n_agree``, ``n_remind`` and ``n_remove``."""
    result = as_column(result)
    return [
        count("*").alias("n_calls"),
        count_if(result == AGREE_TO_VISIT).alias("n_agree"),
        count_if(result == REMIND_TO_CALL).alias("n_remind"),
        count_if(result == REMOVE_FROM_OVERDUE).alias("n_remove"),
    ]
