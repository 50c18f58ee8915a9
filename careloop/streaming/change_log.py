"""Persisted change log for streaming rules that need point-in-time event state.

After each micro-batch, an enrollment's changes are reprocessed from ``since``, its lowest ``seq`` in
the batch. This usually covers only new changes; late-arriving data also pulls in already processed
changes with a higher ``seq``. These functions read the event versions that can affect the results, each
with ``until_seq``, the ``seq`` of the event's next version. The rest of the history is skipped.
"""

from collections import Counter
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    isnull,
    least,
    lit,
    max_by,
)

from careloop.functions.dates import to_micros
from careloop.functions.rules import is_attended, has_event_time
from careloop.operators.keyed import salted_join
from careloop.operators.ordered import MIN_POSITION, OrderedRows, min_after
from careloop.sources.scratch import materialize
from careloop.sources.store import Store

_OPEN = "open_bookings"
_ENDED = "ended_bookings"
_TIMELINES = "timelines"
_VERSION_KEY = ["enrollment_id", "event_id", "seq"]
_TIMELINE_COLUMNS = [*_VERSION_KEY, "is_call", "status", "executiondate"]

# Version count at which an enrollment is treated as a hot key, and the maximum number of hot keys to track.
_BUSY_VERSIONS = 1024
_MAX_HOT_ENROLLMENTS = 128
_MARGIN_MICROS = timedelta(days=7) // timedelta(microseconds=1)


def append_to_log(
    store: Store, log_table: str, batch: DataFrame, cluster_by: Sequence[str] = ()
) -> DataFrame:
    """Append and return the changes not already in the log, deduplicated by ``seq``.

    Later reads that filter on the ``cluster_by`` columns benefit from Parquet page skipping.
    """
    return store.append(
        log_table, store.unseen(log_table, batch, "seq"), order=[*cluster_by, "seq"]
    )


def init_bookings(store: Store, bookings: DataFrame) -> None:
    """Initialize open bookings from a snapshot, storing their ids and ``booked_for``."""
    versions = bookings.withColumn("seq", lit(MIN_POSITION)).select(
        *_VERSION_KEY, "booked_for"
    )
    store.upsert(_OPEN, versions, _VERSION_KEY)


def get_affected_bookings(
    store: Store, affected_enrollments: DataFrame, recent_versions: DataFrame
) -> DataFrame:
    """Update booking state and return the affected enrollments' bookings that were open at any point after ``since``.

    ``recent_versions`` holds those enrollments' visit versions from ``since`` onward; ``booked_for`` is null
    for versions that are not bookings. Open bookings are stored separately and ended bookings are sorted
    by when they ended, so a batch scans back only as far as its lowest ``seq``.
    """
    versions = recent_versions.selectExpr(
        *_VERSION_KEY,
        "booked_for",
        "bigint(NULL) AS until_seq",
        "bigint(NULL) AS filed_at"
    )
    versions = versions.withColumn("was_open", lit(False))
    if _OPEN in store:
        open_bookings = store.read_from(
            _OPEN, affected_enrollments, "enrollment_id"
        ).withColumn("was_open", lit(True))
        versions = versions.unionByName(open_bookings, allowMissingColumns=True)
    if _ENDED in store:
        ended_bookings = store.read(_ENDED).where(
            col("filed_at") > affected_enrollments.agg(F.min("since")).first()[0]
        )
        versions = versions.unionByName(ended_bookings, allowMissingColumns=True)
    merged_versions = (
        _join_affected_enrollments(versions, affected_enrollments)
        .groupBy(*_VERSION_KEY, "booked_for", "since")
        .agg(
            F.min("until_seq").alias("known_end"),
            F.max("filed_at").alias("filed_at"),
            F.max("was_open").alias("was_open"),
        )
    )
    bookings = materialize(
        OrderedRows.of(merged_versions, ["event_id"], "seq", like=recent_versions)
        .scan(next_seq=min_after("seq"))
        .rows.where("booked_for IS NOT NULL")
        .withColumn("until_seq", least("known_end", "next_seq"))
    )
    state_changes = bookings.where("(until_seq IS NULL) <> (was_open IS TRUE)")
    state_changes = state_changes.selectExpr(
        *_VERSION_KEY, "IF(until_seq IS NULL, booked_for, NULL) AS booked_for"
    )
    store.upsert(_OPEN, state_changes, _VERSION_KEY, withdraw=isnull("booked_for"))
    # A late change can end a booking earlier. The correction keeps the original filed_at, so both are read together.
    ended_bookings = bookings.where("NOT until_seq <=> known_end").withColumn(
        "filed_at", coalesce("filed_at", "until_seq")
    )
    store.append(
        _ENDED,
        ended_bookings.select(*_VERSION_KEY, "booked_for", "until_seq", "filed_at"),
        order=["filed_at"],
    )
    return bookings.where("until_seq IS NULL OR until_seq > since")


def get_affected_enrollments(new_changes: DataFrame) -> DataFrame:
    """Return each enrollment in the batch with its lowest ``seq`` as ``since``."""
    return materialize(
        new_changes.groupBy("enrollment_id").agg(F.min("seq").alias("since"))
    )


def read_changes_since(
    store: Store, log_table: str, affected_enrollments: DataFrame
) -> DataFrame:
    """Read each affected enrollment's logged changes from its ``since`` onward."""
    recent_changes = store.read(log_table).where(
        col("seq") >= affected_enrollments.agg(F.min("since")).first()[0]
    )
    return _join_affected_enrollments(recent_changes, affected_enrollments).where(
        "seq >= since"
    )


def append_to_timelines(store: Store, versions: DataFrame) -> None:
    """Append visit and call versions to the timelines, sorted by enrollment and event time, and track hot keys."""
    sort_columns = ["enrollment_id", "position", "event_id"]
    timeline_rows = versions.select(
        *_TIMELINE_COLUMNS, to_micros("executiondate").alias("position")
    )
    store.append(
        _TIMELINES, timeline_rows.repartitionByRange(*sort_columns), order=sort_columns
    )
    top_enrollments = (
        versions.groupBy("enrollment_id")
        .count()
        .dropna()
        .orderBy(desc("count"))
        .limit(_MAX_HOT_ENROLLMENTS)
    )
    counts = Counter(dict(store.facts.get("busy_enrollments", []))) + Counter(
        dict(top_enrollments.collect())
    )
    store.facts["busy_enrollments"] = counts.most_common(_MAX_HOT_ENROLLMENTS)


def is_updated_visit() -> Column:
    """Return a predicate matching a visit's latest version if it was written at or after ``since``."""
    return expr("NOT is_call AND seq >= since AND until_seq IS NULL")


def update_and_read_timelines(
    store: Store, log_table: str, new_versions: DataFrame
) -> DataFrame:
    """Append new versions to the timelines and return the versions relevant to visits written from ``since`` onward.

    The result holds the updated visits and the versions with an event time in their lookback range. Other
    versions with no event time only set the previous version's ``until_seq`` and are then dropped.
    """
    is_first_batch = _TIMELINES not in store
    append_to_timelines(store, new_versions)
    if is_first_batch:
        versions = new_versions.select(
            *_TIMELINE_COLUMNS, lit(MIN_POSITION).alias("since")
        )
    else:
        affected_enrollments = get_affected_enrollments(new_versions)
        recent_versions = read_changes_since(
            store, log_table, affected_enrollments
        ).select(*_TIMELINE_COLUMNS, "since")
        versions = materialize(
            recent_versions.unionByName(
                _read_lookback_versions(store, log_table, recent_versions)
            )
        )
    scanned = OrderedRows.of(versions, ["event_id"], "seq").scan(
        until_seq=min_after("seq")
    )
    effective_versions = scanned.rows.where("until_seq IS NULL OR until_seq > since")
    return materialize(effective_versions.where(has_event_time() | is_updated_visit()))


def _read_lookback_versions(
    store: Store, log_table: str, recent_versions: DataFrame
) -> DataFrame:
    """Read the versions before ``since`` that the recent attended visits need for their lookback.

    Most enrollments are read in full. A hot enrollment is read only from a short margin before those visits,
    provided the margin contains an unchanged visit, because that visit bounds the lookback.
    """
    position = to_micros("executiondate")
    windows = materialize(
        recent_versions.where(~col("is_call") & is_attended() & has_event_time())
        .groupBy("enrollment_id", "since")
        .agg(
            (F.min(position) - _MARGIN_MICROS).alias("opens"),
            F.max(position).alias("closes"),
        )
    )
    hot_ids = {
        enrollment_id
        for enrollment_id, count in store.facts["busy_enrollments"]
        if count >= _BUSY_VERSIONS
    }

    def read_full_history(
        enrollments: DataFrame, included_hot_ids: set[int]
    ) -> DataFrame:
        # The lookup can return keys that were not requested. Filter out unrequested hot keys before the shuffle,
        # and run skew detection only on the remaining hot enrollments.
        timelines = store.read_from(_TIMELINES, enrollments, "enrollment_id").where(
            ~_is_in_enrollments(hot_ids - included_hot_ids)
        )
        versions = _join_affected_enrollments(
            timelines,
            enrollments,
            like=timelines.where(_is_in_enrollments(included_hot_ids)),
        )
        return versions.where("seq < since").select(recent_versions.columns)

    hot_windows = windows.where(_is_in_enrollments(hot_ids))
    requested_hot_ids = {
        row[0] for row in hot_windows.select("enrollment_id").collect()
    }
    if not requested_hot_ids:
        return read_full_history(windows, requested_hot_ids)
    hot_windows = broadcast(hot_windows)
    hot_timelines = store.read_from(
        _TIMELINES,
        hot_windows.withColumnRenamed("opens", "position"),
        "enrollment_id",
        onward="position",
    )
    event_ids = (
        hot_timelines.join(hot_windows, "enrollment_id")
        .where("position BETWEEN opens AND closes")
        .select("event_id")
    )
    event_ids = materialize(event_ids.distinct())
    window_versions = (
        store.read_from(log_table, event_ids, "event_id")
        .select(_TIMELINE_COLUMNS)
        .join(event_ids, "event_id", "left_semi")
    )
    window_versions = materialize(window_versions.join(hot_windows, "enrollment_id"))

    in_margin = position.between(col("opens"), col("opens") + _MARGIN_MICROS - 1)
    is_boundary = max_by(in_margin & expr("NOT is_call AND seq < since"), "seq").alias(
        "stops_looking_back"
    )
    boundary_visits = (
        window_versions.groupBy("enrollment_id", "event_id")
        .agg(is_boundary)
        .where("stops_looking_back")
    )
    bounded_ids = {
        row[0] for row in boundary_visits.select("enrollment_id").distinct().collect()
    }
    full_history = read_full_history(
        windows.where(~_is_in_enrollments(bounded_ids)), requested_hot_ids - bounded_ids
    )
    return (
        window_versions.where(_is_in_enrollments(bounded_ids))
        .where("seq < since")
        .select(recent_versions.columns)
        .union(full_history)
    )


def _is_in_enrollments(enrollment_ids: set[int]) -> Column:
    return col("enrollment_id").isin(sorted(enrollment_ids))


def _join_affected_enrollments(
    versions: DataFrame, affected_enrollments: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    # Salt on both columns: snapshot rows share one seq, and an event's versions share one event_id.
    return salted_join(
        versions,
        affected_enrollments,
        ["enrollment_id"],
        "inner",
        by="struct(event_id, seq)",
        like=like,
    )
