"""Jobs that validate and reconcile raw web API responses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_distinct, expr, inline, lit, struct

from careloop.functions.json_text import json_type, parse_entries, parse_object
from careloop.sources.scratch import materialize
from careloop.sources.store import Store
from careloop.operators.keyed import salted_join
from careloop.sources.scratch import materialize
from careloop.sources.tracker import Source, Tracker

INVALID_JSON = "Invalid JSON response"

# A successful response contains either import summaries or a list of events.
REPLY_SCHEMA = "response struct<importSummaries:array<string>>, events array<string>"
IMPORT_SUMMARY_SCHEMA = "reference string"
LISTED_EVENT_SCHEMA = "event string"


def quarantine_invalid_json(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Quarantine responses whose body is not exactly one JSON value, instead of failing the job.

    Publishes ``valid_replies`` and ``quarantined_replies``, and returns one row per response.
    """
    tracker = Tracker(spark, source)
    store = Store(spark, output)
    responses = tracker.table("api_responses").dropDuplicates(["response_id"])
    classified = materialize(responses.withColumn("json_kind", json_type("body")))
    valid = store.replace("valid_replies", classified.where("json_kind IS NOT NULL"))
    quarantined = store.replace(
        "quarantined_replies",
        classified.where("json_kind IS NULL").selectExpr(
            "response_id",
            "received_at",
            "http_status",
            f"'{INVALID_JSON}' AS error",
            "body AS raw_body",
        ),
    )
    store.publish(quarantined=quarantined.count())
    all_responses = valid.unionByName(quarantined, allowMissingColumns=True)
    return all_responses.select(
        "response_id", "http_status", "json_kind", "error", "raw_body"
    )


def reconcile_api_references(spark: SparkSession, source: Source) -> DataFrame:
    """Check that every event acknowledged or listed by the API exists in the snapshot or the change feed."""
    tracker = Tracker(spark, source)
    responses = (
        tracker.table("api_responses")
        .where("http_status IN (200, 201)")
        .dropDuplicates(["response_id"])
    )

    def build_reference_group(uids: Column, acknowledged: bool) -> Column:
        return struct(
            lit(acknowledged).alias("acknowledged"), array_distinct(uids).alias("uids")
        )

    reference_groups = array(
        build_reference_group(
            parse_entries("reply.response.importSummaries", IMPORT_SUMMARY_SCHEMA)[
                "reference"
            ],
            acknowledged=True,
        ),
        build_reference_group(
            parse_entries("reply.events", LISTED_EVENT_SCHEMA)["event"],
            acknowledged=False,
        ),
    )
    references = (
        responses.withColumn("reply", parse_object("body", REPLY_SCHEMA))
        .select("received_at", inline(reference_groups))
        .selectExpr("received_at", "acknowledged", "explode(uids) AS event_uid")
        .where("event_uid IS NOT NULL")
    )
    reference_stats = materialize(
        references.groupBy("event_uid").agg(
            expr("count_if(acknowledged) AS n_acknowledged"),
            expr("count_if(NOT acknowledged) AS n_listed"),
            expr("min(received_at) AS first_seen"),
        )
    )
    stored_events = tracker.events.selectExpr(
        "event_uid", "seq", "true AS in_snapshot"
    ).union(tracker.changes.selectExpr("event_uid", "seq", "false AS in_snapshot"))
    matched_events = (
        salted_join(
            stored_events,
            reference_stats.select("event_uid"),
            ["event_uid"],
            "left_semi",
            by="seq",
        )
        .groupBy("event_uid")
        .agg(expr("IF(max(in_snapshot), 'snapshot', 'feed') AS found_in"))
    )
    return reference_stats.join(matched_events, "event_uid", "left").fillna(
        {"found_in": "nowhere"}
    )
