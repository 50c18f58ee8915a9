"""Match reminder calls to overdue visits and stamp those visits with the first-call date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, struct, when

from careloop.config import Program
from careloop.functions.dates import (
    to_epoch_days,
    day_of,
    parse_iso_timestamp,
    to_micros,
)
from careloop.functions.payload import first_call_cell, keep_elements, merge_payloads
from careloop.functions.rules import (
    has_first_call_date,
    is_booking,
    first_call_date_value,
)
from careloop.operators.keyed import earliest_per_key
from careloop.operators.ordered import MIN_POSITION, OrderedRows, asof_join, max_before
from careloop.operators.standing import standing_asof_join

CALL_OUTCOMES = ("stamped", "ignored", "no_overdue_visit", "failed")


def select_call_fields(calls: DataFrame) -> DataFrame:
    """Select the columns needed for stamping from call events or call inserts."""
    return calls.selectExpr(
        "event_id AS call_id",
        "enrollment_id",
        "seq",
        "executiondate AS call_at",
        "created AS stamp_created",
        "lastupdated AS stamp_updated",
    )


def parse_stamp(program: Program) -> Column:
    """Parse a payload's stamp into ``struct<value, day, unreadable>``, or null if it has no stamp cell.

    ``day`` is null unless the value is a valid date string. ``unreadable`` distinguishes a parse failure from null.
    """
    value = first_call_date_value(program)
    day = day_of(parse_iso_timestamp(value))
    is_malformed = value.isNotNull() & day.isNull()
    return when(
        has_first_call_date(program),
        struct(
            value.alias("value"), day.alias("day"), is_malformed.alias("unreadable")
        ),
    )


def match_overdue_visits(calls: DataFrame, visits: DataFrame) -> DataFrame:
    """Add the ``visit_id`` and ``duedate`` of the most recently overdue booking to each call.

    The match is the enrollment's booking with the latest ``duedate`` on a day strictly before the day
    of ``call_at``; ties go to the highest id. Both columns are null if there is no match.
    """
    bookings = visits.where(is_booking()).select(
        "enrollment_id",
        to_epoch_days("duedate").alias("position"),
        "duedate",
        col("event_id").alias("visit_id"),
    )
    return asof_join(
        calls.withColumn("position", to_epoch_days("call_at")),
        bookings,
        ["enrollment_id"],
    )


def match_open_bookings(calls: DataFrame, bookings: DataFrame) -> DataFrame:
    """Like :func:`match_overdue_visits`, but only match bookings that were open when the call was entered.

    ``bookings`` have ``enrollment_id``, ``event_id`` and ``booked_for``, and are valid from ``seq`` to ``until_seq``.
    """
    start_of_day = to_micros(day_of("call_at").cast("timestamp_ntz"))
    probes = calls.select(
        "enrollment_id",
        col("call_id").alias("id"),
        start_of_day.alias("position"),
        "seq",
    )
    versions = bookings.select(
        "enrollment_id",
        col("event_id").alias("id"),
        to_micros("booked_for").alias("position"),
        "seq",
        "until_seq",
    )
    matches = standing_asof_join(probes, versions, ["enrollment_id"])
    return calls.join(matches.selectExpr("seq", "match_id AS visit_id"), "seq", "left")


def extract_existing_stamps(visits: DataFrame, program: Program) -> DataFrame:
    """Return the bookings' stamps before any call is applied, in the schema :func:`classify_calls` expects."""
    return visits.where(is_booking() & has_first_call_date(program)).select(
        col("event_id").alias("visit_id"),
        lit(MIN_POSITION).alias("seq"),
        parse_stamp(program).alias("held"),
    )


def classify_calls(calls: DataFrame, stamps: DataFrame) -> DataFrame:
    """Apply calls to their visits in ``seq`` order and add each call's ``outcome``.

    ``calls`` have ``visit_id``, ``seq`` and ``call_at``. ``stamps`` (``visit_id, seq, held``) are those
    written to a visit's payload by other means. Both inputs should be cheap to read.

    A call is ``stamped`` if the visit has no stamp, or the call's day is earlier or in a later
    month than the current stamp; otherwise it is ``ignored``. A stamp with a null day blocks all
    calls, which are marked ``failed`` if the stamp is malformed.

    The rule looks sequential, but after any call the current stamp falls in that call's month. A
    visit's entries therefore form runs of the same month, and a call writes if and only if it
    starts a run or has the earliest day in its run so far.
    """
    entries = calls.withColumn("day", day_of("call_at")).unionByName(
        stamps.selectExpr("visit_id", "seq", "held.day", "held AS given"),
        allowMissingColumns=True,
    )
    scanned = (
        OrderedRows.of(entries, ["visit_id"], "seq")
        .scan(
            previous=max_before("struct(seq, day)"),
            last=max_before("IF(given IS NULL, NULL, struct(seq, given))"),
        )
        .derive(
            opens_run="given IS NOT NULL OR NOT trunc(previous.day, 'month') <=> trunc(day, 'month')"
        )
        .scan(run_before=max_before("IF(opens_run, seq, NULL)"))
        .scan(
            best=max_before(
                "struct(IF(opens_run, seq, run_before) AS run, -unix_date(day) AS earliness, day)"
            )
        )
    )
    outcome_expr = """
        CASE WHEN last.given.unreadable THEN 'failed'
             WHEN last IS NOT NULL AND last.given.day IS NULL THEN 'ignored'
             WHEN opens_run OR day < best.day THEN 'stamped'
             ELSE 'ignored' END AS outcome"""
    return scanned.rows.where("given IS NULL").selectExpr(*calls.columns, outcome_expr)


def resolve_first_call(classified_calls: DataFrame) -> DataFrame:
    """Return the last call that stamped each visit, with the number of stamp writes (``n_writes``)."""
    call_struct = "struct(enrollment_id, call_id, call_at AS first_call_at, stamp_created, stamp_updated, seq)"
    return (
        classified_calls.where("outcome = 'stamped'")
        .groupBy("visit_id")
        .agg(expr(f"max_by({call_struct}, seq) AS call"), expr("count(*) AS n_writes"))
        .select("visit_id", "call.*", "n_writes")
    )


def build_stamp_patches(stamped_visits: DataFrame, program: Program) -> DataFrame:
    """Build ``(event_id, patch)`` rows that write only the stamp of each resolved call."""
    patch = first_call_cell(
        program.stamp_element, "first_call_at", "stamp_created", "stamp_updated"
    )
    return stamped_visits.select(
        col("visit_id").alias("event_id"), patch.alias("patch")
    )


def get_first_calls_by_seq(
    calls: DataFrame, visits: DataFrame, program: Program
) -> DataFrame:
    """Return the call with the lowest ``seq`` for each overdue booking without a stamp."""
    call_fields = select_call_fields(calls).drop("stamp_created", "stamp_updated")
    matched_calls = match_overdue_visits(call_fields, visits).where(
        "visit_id IS NOT NULL"
    )
    candidates = matched_calls.selectExpr(
        "visit_id", "call_id", "call_at AS first_call_at", "seq"
    )
    first_calls = earliest_per_key(candidates, ["visit_id"], ["seq"])
    return first_calls.join(
        extract_existing_stamps(visits, program), "visit_id", "left_anti"
    )


def build_detail_patches(call_details: DataFrame, program: Program) -> DataFrame:
    """Build ``(event_id, patch)`` rows that copy each selected call's result, reason and stamp."""
    copied_cells = keep_elements(
        "call_payload", program.result_element, program.reason_element
    )
    return call_details.select(
        col("visit_id").alias("event_id"),
        merge_payloads(copied_cells, "stamp").alias("patch"),
    )
