"""Reading event history from the change feed and applying changes to a snapshot."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, max_by

from careloop.operators.keyed import latest_per_key
from careloop.operators.ordered import OrderedRows
from careloop.sources.schemas import EVENT_COLUMNS


def event_histories(changes: DataFrame, columns: Sequence[str]) -> OrderedRows:
    """Return each event's changes in ``seq`` order, with duplicate deliveries removed."""
    deduplicated = changes.select("event_id", "seq", *columns).distinct()
    return OrderedRows.of(deduplicated, ["event_id"], "seq", like=changes)


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest version of each event, with the ``first_seq`` and ``last_seq`` of its changes."""
    event_struct = expr(f"struct({', '.join(EVENT_COLUMNS)})")
    return (
        changes.groupBy("event_id")
        .agg(
            max_by(event_struct, "seq").alias("row"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
        .select("row.*", "first_seq", "last_seq")
    )


def apply_changes(
    events: DataFrame, changes: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Upsert each event's latest change into the snapshot, returning ``event_id`` and the given columns."""
    latest = latest_per_key(
        changes.select("event_id", "seq", *columns), ["event_id"], ["seq"]
    ).drop("seq")
    unchanged = events.join(
        changes.select("event_id").distinct(), "event_id", "left_anti"
    )
    return unchanged.select(latest.columns).unionByName(latest)
