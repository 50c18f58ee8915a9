"""Jobs that import and export web API event documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, when

from careloop.config import PROGRAM, Program
from careloop.functions.payload import cell_count, data_value, payload_to_list
from careloop.functions.rules import (
    call_result,
    has_first_call_date,
    is_booking,
    has_event_time,
    is_not_deleted,
    removal_reason,
)
from careloop.operators.attributes import KEY_COLUMNS, upsert
from careloop.operators.attribution import attach_call_details
from careloop.operators.documents import (
    build_accepted_events,
    sequence_new_events,
    document,
    document_key,
    import_uid,
    is_imported,
    validate_documents,
    event_sort_key,
    rejected_documents,
)
from careloop.operators.events import patch_payloads
from careloop.operators.keyed import earliest_per_key, salted_join
from careloop.operators.stamping import (
    select_call_fields,
    build_detail_patches,
    get_first_calls_by_seq,
    match_open_bookings,
)
from careloop.operators.status import reported_statuses, set_statuses
from careloop.operators.worklist import aggregate_list_changes, select_list_changes
from careloop.plans.events.views import join_event_identifiers
from careloop.sources.files import overwrite_folder
from careloop.sources.schemas import ATTRIBUTE_COLUMNS
from careloop.sources.scratch import materialize, resolve_output_location
from careloop.sources.store import Store
from careloop.sources.tracker import Source, Tracker


def import_events(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    program: Program = PROGRAM
) -> DataFrame:
    """Convert posted documents to event rows, resolving uids and rejecting invalid documents with a reason.

    Appends to ``imported_events``, ``rejected_documents`` and ``import_summary``, skipping documents
    already in the summary. Returns one row per document imported to ``output`` so far.
    """
    tracker = Tracker(spark, source, program)
    store = Store(spark, output)
    import_documents(tracker, store, tracker.table("event_documents"))
    store.publish()
    return read_imported_documents(store).select(
        "doc_id",
        "error",
        "reference",
        "enrollment_id",
        "stage_id",
        "org_unit_id",
        "status",
        "executiondate",
        "duedate",
        "n_cells",
        call_result(program).alias("result"),
        data_value("payload", program.systolic_element).alias("systolic"),
    )


def read_imported_documents(store: Store) -> DataFrame:
    """Read the import summary, adding the event columns and ``n_cells`` for each accepted document."""
    summary = store.read("import_summary")
    events = store.read("imported_events").withColumn("n_cells", cell_count("payload"))
    accepted = summary.join(events, expr("reference = event_uid"))
    return accepted.unionByName(
        summary.where("error IS NOT NULL"), allowMissingColumns=True
    )


def import_documents(tracker: Tracker, store: Store, documents: DataFrame) -> None:
    """Validate unprocessed documents and append the results to the store's three import tables."""
    validated = _validate_documents(
        tracker, store.unseen("import_summary", documents, "doc_id")
    )
    store.append("imported_events", build_accepted_events(validated))
    store.append("rejected_documents", rejected_documents(validated))
    uid = when(isnull("error"), import_uid("doc_id"))
    store.append(
        "import_summary", validated.select("doc_id", "error", uid.alias("reference"))
    )


def stamp_posted_calls(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    program: Program = PROGRAM
) -> DataFrame:
    """Import posted calls, copy each first call's details to its overdue booking, and export those visits.

    The first call is the document with the lowest key. Publishes ``tracker_events`` with the new calls
    and updated bookings, ``rejected_calls``, and ``stamped_visit_documents`` as JSON Lines. Returns one
    row per visit updated by this run.
    """
    tracker = Tracker(spark, source, program)
    store = Store(spark, output)
    booking_filter = tracker.is_visit & is_booking()
    validated = (
        _validate_documents(tracker, tracker.table("event_documents"))
        .where(
            (col("stage_uid") == program.call_stage) | (col("error") == "invalid_json")
        )
        .withColumn(
            "error",
            expr("coalesce(error, IF(executiondate IS NULL, 'undated_call', NULL))"),
        )
    )
    calls = build_accepted_events(validated)
    posted_calls = calls.withColumn("seq", document_key("event_id"))
    first_calls = materialize(
        get_first_calls_by_seq(posted_calls, tracker.visits, program).withColumnRenamed(
            "seq", "doc_id"
        )
    )
    patches = build_detail_patches(
        attach_call_details(first_calls, calls, program), program
    )
    new_calls = sequence_new_events(calls, tracker.events)
    events = store.replace(
        "tracker_events",
        patch_payloads(tracker.events, patches, booking_filter).unionByName(new_calls),
    )

    updated_visits = materialize(
        events.where(booking_filter).join(first_calls, expr("event_id = visit_id"))
    )
    store.append(
        "stamped_visit_documents",
        _build_export_rows(tracker, updated_visits).select("document"),
        "text",
    )
    store.replace("rejected_calls", rejected_documents(validated))
    store.publish(stamped=first_calls.count())
    return updated_visits.select(
        "visit_id",
        col("event_uid").alias("visit_uid"),
        "doc_id",
        "first_call_at",
        call_result(program).alias("result"),
        removal_reason(program).alias("reason"),
    )


def apply_posted_events(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    program: Program = PROGRAM
) -> DataFrame:
    """Import posted bookings, visits and calls into the tracker tables and apply all business rules.

    Documents are applied in arrival order, skipping those already imported. A call copies its date, result
    and reason to its overdue booking unless that already has a first-call date, may mark the patient as dead
    or transferred, and sets their working-list state to called; a booking sets it to expected.
    Publishes ``tracker_events``, ``attribute_values``, ``posted_stamps`` and ``quarantined_documents``
    together. Returns one row per accepted document, with its patient's state and the visit it updated.
    """
    tracker = Tracker(spark, source, program)
    store = Store(spark, output)
    validated = _validate_documents(tracker, tracker.table("event_documents"))
    posted_events = materialize(
        sequence_new_events(build_accepted_events(validated), tracker.events)
    )
    first_calls = store.upsert(
        "posted_stamps", _get_first_posted_calls(tracker, posted_events), ["call_id"]
    )
    patches = build_detail_patches(
        attach_call_details(first_calls, posted_events, program), program
    )
    booking_filter = tracker.is_visit & is_booking()
    visits_to_patch = tracker.events.where(booking_filter).join(
        first_calls, expr("event_id = visit_id"), "left_semi"
    )
    all_events, changed_events = (
        patch_payloads(df.unionByName(posted_events), patches, booking_filter)
        for df in (tracker.events, visits_to_patch)
    )
    tracker.revise(store, "tracker_events", all_events, changed_events)

    upserted_values = materialize(_derive_posted_attributes(tracker, posted_events))
    unchanged_values = tracker.attribute_values.join(
        upserted_values, KEY_COLUMNS, "left_anti"
    )
    values = tracker.revise(
        store,
        "attribute_values",
        unchanged_values.unionByName(upserted_values),
        upserted_values,
    )
    store.replace("quarantined_documents", rejected_documents(validated))
    store.publish(imported=posted_events.count(), stamped=first_calls.count())

    attribute_uids = {
        "patient_status": program.status_attribute,
        "list_value": program.working_list_attribute,
    }
    patient_states = values.groupBy("patient_id").agg(
        *(
            F.max(when(tracker.is_attribute(uid), col("value"))).alias(name)
            for name, uid in attribute_uids.items()
        )
    )
    call_visit_links = (
        store.read("posted_stamps")
        .withColumnRenamed("visit_id", "event_id")
        .select(
            document_key("call_id").alias("doc_id"),
            when(~is_imported(), col("event_id")).alias("visit_id"),
            when(is_imported(), document_key("event_id")).alias("visit_doc_id"),
        )
    )
    accepted = validated.where("error IS NULL").select("doc_id", "patient_id")
    return salted_join(
        accepted, patient_states, ["patient_id"], "left", by="doc_id"
    ).join(call_visit_links, "doc_id", "left")


def export_events(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export non-deleted events as web API documents, with uids in place of ids and the payload as a list.

    Overwrites ``output/documents`` with one document per line. Returns each document along with
    its source columns.
    """
    tracker = Tracker(spark, source)
    exported = _build_export_rows(
        tracker, tracker.events.where(is_not_deleted())
    ).select(
        "event_id",
        "event_uid",
        "stage_uid",
        "patient_uid",
        "org_unit_uid",
        "status",
        "executiondate",
        "duedate",
        "data_values",
        "document",
    )
    exported = materialize(exported)
    overwrite_folder(
        exported.select("document").write.format("text"),
        resolve_output_location(spark, output),
        "documents",
    )
    return exported


def _get_first_posted_calls(tracker: Tracker, posted_events: DataFrame) -> DataFrame:
    """Return the earliest matching posted call for each existing or posted booking without a first-call date."""
    bookings = tracker.events.unionByName(posted_events).where(
        tracker.is_visit & is_booking()
    )
    bookings = bookings.withColumns(
        {"visit_id": col("event_id"), "event_id": event_sort_key()}
    )
    open_bookings = bookings.selectExpr(
        "enrollment_id",
        "event_id",
        "duedate AS booked_for",
        "seq",
        "bigint(NULL) AS until_seq",
    )
    calls = match_open_bookings(
        select_call_fields(posted_events.where(tracker.is_call & has_event_time())),
        open_bookings,
    )
    first_calls = earliest_per_key(
        calls.selectExpr("visit_id AS event_id", "call_id", "seq").dropna(),
        ["event_id"],
        ["seq"],
    )
    eligible_bookings = bookings.where(~has_first_call_date(tracker.program)).select(
        "event_id", "visit_id"
    )
    return first_calls.join(eligible_bookings, "event_id").select("visit_id", "call_id")


def _derive_posted_attributes(tracker: Tracker, posted_events: DataFrame) -> DataFrame:
    """Derive the patient status and working-list rows to upsert from the posted events."""
    status_updates = reported_statuses(
        posted_events.where(tracker.is_call), tracker.enrollments, tracker.program
    )
    statuses = set_statuses(tracker.status_rows, status_updates).where(
        "seq IS NOT NULL"
    )
    inserts = posted_events.selectExpr(
        "*", "'I' AS op", "string(NULL) AS old_status", "created AS changed_at"
    )
    list_changes = select_list_changes(inserts, tracker.is_visit, tracker.is_call)
    working_list = upsert(
        tracker.working_list,
        aggregate_list_changes(
            list_changes, tracker.enrollments, tracker.working_list_id
        ),
    )
    return statuses.select(ATTRIBUTE_COLUMNS).union(
        working_list.where("outcome <> 'kept'").select(ATTRIBUTE_COLUMNS)
    )


def _build_export_rows(tracker: Tracker, events: DataFrame) -> DataFrame:
    """Build each event's API document, extracting payload values before the joins to reduce shuffle size."""
    events_with_values = events.withColumn("data_values", payload_to_list("payload"))
    return join_event_identifiers(tracker, events_with_values).withColumn(
        "document", document()
    )


def _validate_documents(tracker: Tracker, documents: DataFrame) -> DataFrame:
    stages = tracker.code_list("program_stages")
    org_units = tracker.code_list("org_units")
    return materialize(
        validate_documents(
            documents, stages, tracker.patients, tracker.enrollments, org_units
        )
    )
