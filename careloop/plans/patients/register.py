"""Patient-level tables: demographics, latest events and duplicate clusters."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    explode,
    expr,
    isnotnull,
    length,
    lit,
    nullif,
    regexp_replace,
    upper,
    when,
)

from careloop.config import PROGRAM, Program
from careloop.functions.dates import parse_iso_timestamp
from careloop.functions.payload import data_value
from careloop.functions.rules import (
    is_attended,
    has_event_time,
    is_not_deleted,
    is_open,
)
from careloop.operators.events import with_patient
from careloop.operators.graphs import connected_components
from careloop.operators.keyed import salted_join
from careloop.sources.scratch import materialize
from careloop.sources.store import Store
from careloop.sources.tracker import Source, Tracker

_MIN_PHONE_DIGITS = 7


def patient_register(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    program: Program = PROGRAM,
) -> DataFrame:
    """Build a wide table with one row per patient from attribute values and enrollments.

    Publishes and returns ``patient_register``.
    """
    tracker = Tracker(spark, source, program)
    store = Store(spark, output)
    attributes = pivot_attributes(
        tracker,
        full_name=program.full_name_attribute,
        sex=program.sex_attribute,
        birth_date=program.birth_date_attribute,
        phone=program.phone_attribute,
        card=program.card_attribute,
        patient_status=program.status_attribute,
        working_list=program.working_list_attribute,
    )
    enrollment_stats = tracker.enrollments.groupBy("patient_id").agg(
        expr("count(*) AS n_enrollments"),
        expr("count_if(status = 'ACTIVE') AS n_active"),
        expr("min(created) AS first_enrolled"),
    )
    register = store.replace(
        "patient_register",
        tracker.patients.select("patient_id", "patient_uid")
        .join(attributes, "patient_id", "left")
        .join(enrollment_stats, "patient_id", "left")
        .fillna({"n_enrollments": 0, "n_active": 0}),
    )
    store.publish()
    return register


def latest_events_per_patient(
    spark: SparkSession, source: Source, *, program: Program = PROGRAM
) -> DataFrame:
    """Return each patient's latest attended visit, call and booking across all their enrollments."""
    tracker = Tracker(spark, source, program)
    event_filters = {
        "visit": tracker.is_visit & is_attended() & has_event_time(),
        "call": tracker.is_call & has_event_time(),
        "booking": tracker.is_visit & is_open() & isnotnull("duedate"),
    }

    def get_latest_event(event_type: str, time_col: str) -> Column:
        return F.max(
            when(event_filters[event_type], expr(f"struct({time_col} AS at, event_id)"))
        ).alias(event_type)

    latest_per_enrollment = (
        tracker.events.where(
            is_not_deleted()
            & (
                event_filters["visit"]
                | event_filters["call"]
                | event_filters["booking"]
            )
        )
        .groupBy("enrollment_id")
        .agg(
            get_latest_event("visit", "executiondate"),
            get_latest_event("call", "executiondate"),
            get_latest_event("booking", "duedate"),
        )
    )
    latest_per_patient = materialize(
        with_patient(latest_per_enrollment, tracker.enrollments)
        .groupBy("patient_id")
        .agg(*(F.max(event_type).alias(event_type) for event_type in event_filters))
    )

    def lookup_data_value(event_type: str, element: str, alias: str) -> DataFrame:
        latest_ids = latest_per_patient.select(
            "patient_id", f"{event_type}.event_id"
        ).dropna()
        events = tracker.events.where(event_filters[event_type]).join(
            latest_ids, "event_id"
        )
        return events.select("patient_id", data_value("payload", element).alias(alias))

    return (
        latest_per_patient.join(
            lookup_data_value("visit", program.systolic_element, "systolic"),
            "patient_id",
            "left",
        )
        .join(
            lookup_data_value("call", program.result_element, "result"),
            "patient_id",
            "left",
        )
        .select(
            "patient_id",
            expr("visit.event_id AS visit_id"),
            expr("visit.at AS visit_at"),
            "systolic",
            expr("call.event_id AS call_id"),
            expr("call.at AS call_at"),
            "result",
            expr("booking.event_id AS booking_id"),
            expr("booking.at AS booking_due"),
        )
    )


def duplicate_patient_clusters(
    spark: SparkSession, source: Source, *, program: Program = PROGRAM
) -> DataFrame:
    """Cluster duplicate patient records to avoid following up with someone who attends under a new registration.

    Two records match on health card, or on both phone and birth date, since households share phones.
    Matches are transitive: each cluster is a connected component of the match graph.
    """
    tracker = Tracker(spark, source, program)
    patients = tracker.patients.select("patient_id")
    attributes = pivot_attributes(
        tracker,
        card=program.card_attribute,
        phone=program.phone_attribute,
        born=program.birth_date_attribute,
    )
    card = upper(regexp_replace("card", "[^A-Za-z0-9]", ""))
    phone = regexp_replace("phone", "[^0-9]", "")
    has_valid_phone_key = (
        (length(phone) >= _MIN_PHONE_DIGITS)
        & phone.rlike("[1-9]")
        & parse_iso_timestamp("born").isNotNull()
    )
    match_keys = array(
        nullif(card, lit("")), when(has_valid_phone_key, concat_ws("/", phone, "born"))
    )
    patient_keys = materialize(
        attributes.join(patients, "patient_id", "left_semi")
        .select(col("patient_id").alias("node"), explode(match_keys).alias("identity"))
        .where("identity IS NOT NULL")
    )
    # Link each patient to the lowest id sharing its match key, giving one edge per patient instead of one per pair.
    shared_keys = (
        patient_keys.groupBy("identity")
        .agg(F.min("node").alias("other"), count("*").alias("n"))
        .where("n > 1")
    )
    members = connected_components(
        salted_join(patient_keys, shared_keys, ["identity"], "inner", by="node")
    )

    cluster_sizes = members.groupBy("component").agg(expr("count(*) + 1 AS size"))
    root_nodes = cluster_sizes.withColumn("node", col("component"))
    clustered = salted_join(
        members, cluster_sizes, ["component"], "inner", by="node"
    ).unionByName(root_nodes)
    return patients.join(clustered, expr("patient_id = node"), "left").selectExpr(
        "patient_id",
        "coalesce(component, patient_id) AS cluster_id",
        "coalesce(size, 1) AS cluster_size",
    )


def pivot_attributes(tracker: Tracker, **attribute_uids: str) -> DataFrame:
    """Pivot the attributes, given as ``column_name=uid``, into one row per patient who has any of them."""
    attribute_filters = {
        name: tracker.is_attribute(uid) for name, uid in attribute_uids.items()
    }
    return (
        tracker.attribute_values.where(reduce(or_, attribute_filters.values()))
        .groupBy("patient_id")
        .agg(
            *(
                F.max(when(condition, col("value"))).alias(name)
                for name, condition in attribute_filters.items()
            )
        )
    )
