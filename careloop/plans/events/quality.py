"""Data quality checks for records that the follow-up jobs would silently skip or misinterpret."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from careloop.config import (
    CALL_RESULTS,
    FEED_START,
    PROGRAM,
    REMOVE_FROM_OVERDUE,
    SNAPSHOT_AT,
    Program,
)
from careloop.functions.dates import moment, parse_iso_timestamp
from careloop.functions.payload import cells_as_json, payload_to_list
from careloop.functions.rules import (
    call_result,
    changed_since,
    has_first_call_date,
    is_attended,
    has_event_time,
    is_not_deleted,
    is_open,
    removal_reason,
    first_call_date_value,
)
from careloop.operators.events import with_patient
from careloop.operators.keyed import count_by_value, latest_per_key, salted_join
from careloop.sources.schemas import TABLE_SCHEMAS, SchemaError
from careloop.sources.scratch import materialize
from careloop.sources.store import Store
from careloop.sources.tracker import Source, Tracker

# Maps each core table to the tables referenced by its foreign keys.
_REFERENCED_TABLES = {
    "tracker_events": ("enrollments", "program_stages"),
    "enrollments": ("patients",),
    "patients": (),
    "attribute_values": ("patients", "attribute_types"),
    "program_stages": (),
    "attribute_types": (),
}
_COMPARED_COLUMNS = [
    "deleted",
    "duedate",
    "eventdatavalues",
    "executiondate",
    "lastupdated",
    "status",
]


def load_tracker_tables(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load the six core tables and report completeness and referential integrity for each.

    Raises ``SchemaError`` without publishing on a missing column, type mismatch or duplicate key.
    Otherwise publishes the six tables and ``event_cells``, the decoded payloads.
    """
    tracker = Tracker(spark, source)
    store = Store(spark, output)
    tables = {name: tracker.table(name, verify=True) for name in _REFERENCED_TABLES}
    report = materialize(
        reduce(
            DataFrame.unionByName, (_profile_table(tracker, name) for name in tables)
        )
    )
    if violation := report.where("n_keys < n_rows").first():
        key = ", ".join(TABLE_SCHEMAS[violation.table_name].key)
        raise SchemaError(
            f"table {violation.table_name}: {violation.n_rows - violation.n_keys} rows repeat a key ({key})"
        )

    for name, df in tables.items():
        store.replace(name, df)
    events = tables["tracker_events"]
    event_cells = events.select(
        "event_id", explode(cells_as_json("payload")).alias("element", "cell")
    )
    n_cells = store.replace("event_cells", event_cells).count()
    store.publish(cells=n_cells)
    return report.drop("n_keys").selectExpr(
        "*", f"IF(table_name = 'tracker_events', {n_cells}L, 0) AS n_cells"
    )


def validate_events(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    program: Program = PROGRAM,
) -> DataFrame:
    """Flag events that the follow-up jobs would ignore or misinterpret, one row per rule violation.

    Publishes and returns ``event_findings``, recording the violation count per rule as metrics.
    """
    tracker = Tracker(spark, source, program)
    store = Store(spark, output)
    result = col("result")
    rules = {
        "no_status": isnull("status"),
        "open_without_due": is_open() & isnull("duedate"),
        "attended_undated": is_attended() & ~has_event_time(),
        "future_time": expr("executiondate > lastupdated"),
        "bad_result": tracker.is_call & (result.isNull() | ~result.isin(*CALL_RESULTS)),
        "removal_without_reason": result.eqNullSafe(REMOVE_FROM_OVERDUE)
        & removal_reason(program).isNull(),
        "bad_stamp": has_first_call_date(program)
        & parse_iso_timestamp(first_call_date_value(program)).isNull(),
    }
    violated_rules = array(
        *(when(is_violated, rule) for rule, is_violated in rules.items())
    )
    row_violations = (
        tracker.events.withColumn("result", when(tracker.is_call, call_result(program)))
        .select("event_id", explode(violated_rules).alias("rule"), "org_unit_id")
        .where("rule IS NOT NULL")
    )
    orphaned_events = with_patient(
        tracker.events, tracker.enrollments, "left_anti", like=tracker.events
    )
    findings = store.replace(
        "event_findings",
        row_violations.union(
            orphaned_events.select("event_id", lit("no_patient"), "org_unit_id")
        ),
    )
    store.publish(**count_by_value(findings, "rule", ["no_patient", *rules]))
    return findings


def duplicate_events(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate form submissions with different ids and map each to the event to keep.

    Duplicates share an enrollment, stage, execution date and all data values. The earliest by ``seq``
    is kept. Events are compared by a SHA-256 hash of these fields to avoid shuffling payloads.
    """
    events = Tracker(spark, source).events.where(is_not_deleted() & has_event_time())
    dedup_key = struct(
        "enrollment_id",
        "stage_id",
        col("executiondate").cast("string"),
        payload_to_list("payload"),
    )
    hashes = materialize(
        events.select(
            "event_id", "seq", unhex(sha2(to_json(dedup_key), 256)).alias("digest")
        )
    )
    groups = hashes.groupBy("digest").agg(
        expr("min_by(event_id, seq) AS kept_id"), expr("count(*) AS group_size")
    )
    duplicates = salted_join(
        hashes, groups.where("group_size > 1"), ["digest"], "inner", by="event_id"
    )
    return duplicates.where("event_id <> kept_id").select(
        "event_id", "kept_id", "group_size"
    )


def reconcile_snapshot_with_feed(
    spark: SparkSession,
    source: Source,
    *,
    feed_start: datetime = FEED_START,
    snapshot_at: datetime = SNAPSHOT_AT,
) -> DataFrame:
    """Reconcile the snapshot with the change feed to detect missing changes and hard deletes.

    Payloads are compared by SHA-256 hash to avoid shuffling them.
    """
    tracker = Tracker(spark, source)

    def select_comparison_columns(df: DataFrame, alias: str) -> DataFrame:
        hashed = df.withColumn("eventdatavalues", unhex(sha2("payload", 256)))
        return hashed.select("event_id", "seq", struct(*_COMPARED_COLUMNS).alias(alias))

    pre_snapshot_changes = tracker.changes.where(~changed_since(snapshot_at))
    latest_changes = latest_per_key(
        select_comparison_columns(pre_snapshot_changes, "logged"), ["event_id"], ["seq"]
    )
    issue = (
        when(isnull("stored"), "missing_in_snapshot")
        .when(
            isnull("logged") & (col("stored.lastupdated") >= moment(feed_start)),
            "missing_in_feed",
        )
        .when(expr("stored <> logged"), "differs")
    )
    mismatched_columns = concat_ws(
        ",",
        *(
            when(expr(f"NOT stored.{name} <=> logged.{name}"), name)
            for name in _COMPARED_COLUMNS
        ),
    )
    return (
        select_comparison_columns(tracker.events, "stored")
        .drop("seq")
        .join(latest_changes, "event_id", "full")
        .withColumn("issue", issue)
        .where("issue IS NOT NULL")
        .select(
            "event_id",
            "issue",
            col("seq").alias("feed_seq"),
            when(col("issue") == "differs", mismatched_columns).alias("differing"),
        )
    )


def _profile_table(tracker: Tracker, table_name: str) -> DataFrame:
    """Return one row counting a table's rows, distinct keys, rows with nulls and rows with dangling foreign keys."""
    df = tracker.table(table_name)
    df = df.selectExpr(
        "*", " OR ".join(f"{column} IS NULL" for column in df.columns) + " AS has_null"
    )
    has_dangling_key = lit(False)
    for parent in _REFERENCED_TABLES[table_name]:
        (key,) = TABLE_SCHEMAS[parent].key
        parent_df = (
            tracker.table(parent)
            if parent in ("enrollments", "patients")
            else tracker.code_list(parent)
        )
        parent_keys = parent_df.selectExpr(key, f"true AS in_{parent}")
        df = salted_join(
            df,
            parent_keys,
            [key],
            "left",
            by=f"struct({', '.join(TABLE_SCHEMAS[table_name].key)})",
            like=tracker.table(table_name),
        )
        has_dangling_key |= expr(f"{key} IS NOT NULL AND in_{parent} IS NULL")
    return df.agg(
        lit(table_name).alias("table_name"),
        count("*").alias("n_rows"),
        count_distinct(struct(*TABLE_SCHEMAS[table_name].key)).alias("n_keys"),
        count_if("has_null").alias("n_with_null"),
        count_if(has_dangling_key).alias("n_dangling"),
    )
