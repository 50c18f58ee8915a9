"""Attribution of attended visits to the reminder calls that preceded them.

An enrollment's visit times divide its history into half-open *intervals*, each from one visit time up
to, but not including, the next. An attended visit is attributed to the earliest call of the latest
month with a call in the interval that it ends. There is no interval before the first visit.
Deleted events are included; undated events are excluded.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    col,
    explode,
    expr,
    greatest,
    lit,
    struct,
    when,
)

from careloop.config import Program
from careloop.functions.dates import from_micros, month_of, to_micros
from careloop.functions.payload import first_call_cell, merge_payloads
from careloop.functions.rules import is_attended, has_event_time, returned_within_window
from careloop.operators.keyed import salted_join
from careloop.operators.ordered import OrderedRows, asof_join, max_before
from careloop.operators.standing import standing_asof_join
from careloop.sources.scratch import materialize


def build_visit_timeline(
    events: DataFrame, is_visit: Column, is_call: Column
) -> OrderedRows:
    """Order dated visits and calls by time and add ``previous_at``, the start of each row's interval or null.

    A call with the same timestamp as a visit sorts after that visit, so it falls into the next interval.
    """
    dated_events = events.where((is_visit | is_call) & has_event_time()).select(
        "event_id",
        "enrollment_id",
        "executiondate",
        is_call.alias("is_call"),
        (is_visit & is_attended()).alias("is_attended"),
        (2 * to_micros("executiondate") + is_call.cast("long")).alias("position"),
    )
    return OrderedRows.of(dated_events, ["enrollment_id"], "position").scan(
        previous_at=max_before("IF(is_call, NULL, executiondate)")
    )


def attribution_sort_key(call_at: str, call_id: str) -> Column:
    """Build a sort key that ranks the earliest call of the latest month highest; the lowest id breaks ties."""
    return struct(
        month_of(call_at).alias("month"),
        bitwise_not(to_micros(call_at)).alias("earliness"),
        bitwise_not(call_id).alias("lowness"),
    )


def credit_calls(events: DataFrame, is_visit: Column, is_call: Column) -> DataFrame:
    """Return ``visit_id, enrollment_id, visit_at, call_id, first_call_at`` for each attended visit with a call.

    Calls are ranked by interval first, so the running maximum is the top call of the latest interval that has one.
    """
    candidate = struct(
        "previous_at",
        attribution_sort_key("executiondate", "event_id").alias("credit"),
        "event_id",
        "executiondate",
    )
    timeline = build_visit_timeline(events, is_visit, is_call).scan(
        best=max_before(when(col("is_call"), candidate))
    )
    return timeline.rows.where(
        "is_attended AND best.previous_at = previous_at"
    ).selectExpr(
        "event_id AS visit_id",
        "enrollment_id",
        "executiondate AS visit_at",
        "best.event_id AS call_id",
        "best.executiondate AS first_call_at",
    )


def credit_calls_as_known(visits: DataFrame, versions: DataFrame) -> DataFrame:
    """Point-in-time variant of :func:`credit_calls`, using the event versions valid at each visit's ``seq``.

    ``visits`` must be attended and dated. ``versions`` are the dated versions of visits and calls, with
    ``is_call``, ``seq`` and ``until_seq``. Returns ``visit_id, seq, call_id, call_seq, first_call_at``.
    """
    common_cols = [
        "enrollment_id",
        col("event_id").alias("id"),
        to_micros("executiondate").alias("position"),
        "seq",
    ]
    candidates = versions.select(
        *common_cols, "until_seq", col("is_call").cast("int").alias("of_calls")
    )
    probes = visits.select(*common_cols, explode(lit([0, 1])).alias("of_calls"))
    intervals_with_calls = (
        standing_asof_join(probes, candidates, ["enrollment_id", "of_calls"])
        .groupBy("enrollment_id", "id", "seq")
        .agg(
            expr("max(match_position) FILTER (WHERE of_calls = 0) AS previous_visit"),
            expr("max(match_position) FILTER (WHERE of_calls = 1) AS last_call"),
        )
        .where("last_call >= previous_visit")
    )
    # The attributed call is the first at or after this time. Bitwise NOT reverses the order for a backward as-of join.
    start = greatest(
        "previous_visit",
        to_micros(month_of(from_micros("last_call")).cast("timestamp_ntz")),
    )
    inverted_probes = intervals_with_calls.select(
        "enrollment_id", "id", "seq", bitwise_not(start - 1).alias("position")
    )
    inverted_calls = candidates.where("of_calls = 1").withColumns(
        {name: bitwise_not(name) for name in ("id", "position")}
    )
    # The as-of join reads its input several times, so materialize the calls without the other versions first.
    inverted = materialize(
        inverted_probes.unionByName(inverted_calls, allowMissingColumns=True)
    )
    start_probes = inverted.where("of_calls IS NULL")
    calls = inverted.where("of_calls = 1")
    return standing_asof_join(start_probes, calls, ["enrollment_id"]).select(
        col("id").alias("visit_id"),
        "seq",
        bitwise_not("match_id").alias("call_id"),
        col("match_seq").alias("call_seq"),
        from_micros(bitwise_not("match_position")).alias("first_call_at"),
    )


def attach_call_details(
    attributions: DataFrame, calls: DataFrame, program: Program
) -> DataFrame:
    """Add the attributed call's ``call_payload`` and ``stamp``. Joining them last keeps payloads out of all sorts.

    Each attribution has a ``visit_id`` and references its call by ``call_id`` and, if ``calls`` holds
    several versions of it, by ``call_seq``. ``attributions`` should be cheap to read.
    """
    details = calls.selectExpr(
        "event_id AS call_id",
        "seq AS call_seq",
        "payload AS call_payload",
        "struct(executiondate, created, lastupdated) AS call",
    )
    stamp = first_call_cell(
        program.stamp_element, "call.executiondate", "call.created", "call.lastupdated"
    )
    join_keys = [
        name for name in ("call_id", "call_seq") if name in attributions.columns
    ]
    # Visits with the same timestamp share a call, which can heavily skew the join in a catch-all enrollment.
    joined = salted_join(attributions, details, join_keys, "inner", by="visit_id")
    return joined.select(*attributions.columns, "call_payload", stamp.alias("stamp"))


def build_enrichment_patches(enriched_attributions: DataFrame) -> DataFrame:
    """Build an ``(event_id, patch)`` row per visit by merging its call's full payload, then the call's stamp."""
    patch = merge_payloads("call_payload", "stamp")
    return enriched_attributions.select(
        col("visit_id").alias("event_id"), patch.alias("patch")
    )


def with_next_attendance(calls: DataFrame, attendances: DataFrame) -> DataFrame:
    """Match each call (``enrollment_id, call_at``) to the next attended visit. Visits may be events or changes.

    Adds ``returned_at``, the first attendance strictly after the call, and ``returned``, which indicates
    whether it falls within the return window.
    """
    visits = attendances.selectExpr(
        "enrollment_id", "executiondate AS returned_at", "seq AS attendance"
    )
    matched = asof_join(
        calls.withColumn("position", to_micros("call_at")),
        visits.withColumn("position", to_micros("returned_at")),
        ["enrollment_id"],
        ahead=True,
    )
    return matched.drop("attendance").withColumn("returned", returned_within_window())
