"""Registry of all jobs and reports in the library."""

from careloop.models.call_effect import estimate_call_effect
from careloop.models.predictions import predict_missed_visit, predict_return_after_call
from careloop.models.segments import attendance_segments
from careloop.models.workload import forecast_call_workload
from careloop.plans.attribution.enrichment import (
    backfill_history,
    enrich_attended_visits,
    refresh_late_attributions,
)
from careloop.plans.attribution.lookups import (
    asof_overdue_visit,
    calls_between_visits,
    enriched_visit_cells,
    first_call_per_month,
    previous_visit_date,
)
from careloop.plans.attribution.stamping import (
    attribution_outcomes,
    compare_stamp_rules,
    stamp_first_call_details,
    stamp_overdue_visits,
)
from careloop.plans.events.edits import (
    delete_patient_events,
    merge_event_changes,
    merge_payloads,
    normalize_overdue,
    update_event_payloads,
)
from careloop.plans.events.history import (
    data_value_audit,
    event_versions,
    skipped_visit_audit,
)
from careloop.plans.events.quality import (
    duplicate_events,
    load_tracker_tables,
    reconcile_snapshot_with_feed,
    validate_events,
)
from careloop.plans.events.views import (
    decode_data_values,
    find_events,
    flatten_visits,
    resolve_keys,
    select_events,
)
from careloop.plans.exchange.database import (
    extract_from_database,
    extract_tracker_tables,
    write_back_events,
    write_back_to_database,
)
from careloop.plans.exchange.documents import (
    apply_posted_events,
    export_events,
    import_events,
    stamp_posted_calls,
)
from careloop.plans.exchange.replies import (
    quarantine_invalid_json,
    reconcile_api_references,
)
from careloop.plans.patients.attributes import (
    append_attribute,
    update_attribute,
    upsert_attribute,
)
from careloop.plans.patients.register import (
    duplicate_patient_clusters,
    latest_events_per_patient,
    patient_register,
)
from careloop.plans.patients.status import (
    apply_patient_status,
    removal_calls,
    visits_after_removal,
)
from careloop.plans.reports.calls import (
    call_results_rollup,
    return_to_care_after_call,
    time_to_return_curve,
)
from careloop.plans.reports.estimates import (
    approx_delay_quantiles,
    approx_heavy_keys,
    approx_patients_called,
)
from careloop.plans.reports.outcomes import (
    care_outcomes_monthly,
    cohort_retention,
    pressure_control_by_call,
)
from careloop.plans.worklist.history import (
    became_overdue,
    overdue_patients_monthly,
    replay_with_nightly_sweeps,
    working_list_daily_counts,
    working_list_drift,
    working_list_history,
)
from careloop.plans.worklist.overdue import (
    latest_open_due_date,
    overdue_by_org_hierarchy,
    overdue_call_list,
    unlisted_overdue_enrollments,
)
from careloop.plans.worklist.upkeep import (
    refresh_working_list,
    replay_working_list,
    run_summary,
    seed_working_list,
    sweep_overdue,
)
from careloop.streaming.all_rules import stream_all_followup_rules
from careloop.streaming.attributes import (
    stream_called,
    stream_overdue_pending_call,
    stream_patient_status,
    stream_upcoming_visit,
    stream_working_list,
)
from careloop.streaming.enrichment import stream_after_backfill, stream_visit_enrichment
from careloop.streaming.events import stream_event_mirror, stream_import_events
from careloop.streaming.lookback_rules import stream_lookback_rules
from careloop.streaming.monitoring import (
    stream_call_returns,
    stream_daily_call_counts,
    stream_due_enrollments,
)
from careloop.streaming.stamps import stream_first_call_stamps
from careloop.streaming.sweeps import stream_working_list_with_sweeps

JOBS = (
    enrich_attended_visits,
    backfill_history,
    refresh_late_attributions,
    stamp_overdue_visits,
    stamp_first_call_details,
    attribution_outcomes,
    compare_stamp_rules,
    asof_overdue_visit,
    previous_visit_date,
    calls_between_visits,
    first_call_per_month,
    enriched_visit_cells,
    seed_working_list,
    sweep_overdue,
    replay_working_list,
    refresh_working_list,
    run_summary,
    latest_open_due_date,
    unlisted_overdue_enrollments,
    overdue_call_list,
    overdue_by_org_hierarchy,
    became_overdue,
    working_list_history,
    working_list_drift,
    working_list_daily_counts,
    overdue_patients_monthly,
    replay_with_nightly_sweeps,
    upsert_attribute,
    update_attribute,
    append_attribute,
    apply_patient_status,
    removal_calls,
    visits_after_removal,
    patient_register,
    latest_events_per_patient,
    duplicate_patient_clusters,
    normalize_overdue,
    update_event_payloads,
    merge_payloads,
    delete_patient_events,
    merge_event_changes,
    select_events,
    find_events,
    resolve_keys,
    decode_data_values,
    flatten_visits,
    event_versions,
    data_value_audit,
    skipped_visit_audit,
    load_tracker_tables,
    validate_events,
    duplicate_events,
    reconcile_snapshot_with_feed,
    import_events,
    stamp_posted_calls,
    apply_posted_events,
    export_events,
    quarantine_invalid_json,
    reconcile_api_references,
    extract_from_database,
    extract_tracker_tables,
    write_back_to_database,
    write_back_events,
    call_results_rollup,
    return_to_care_after_call,
    time_to_return_curve,
    cohort_retention,
    pressure_control_by_call,
    care_outcomes_monthly,
    approx_patients_called,
    approx_delay_quantiles,
    approx_heavy_keys,
    stream_first_call_stamps,
    stream_visit_enrichment,
    stream_after_backfill,
    stream_patient_status,
    stream_working_list,
    stream_overdue_pending_call,
    stream_upcoming_visit,
    stream_called,
    stream_all_followup_rules,
    stream_lookback_rules,
    stream_working_list_with_sweeps,
    stream_event_mirror,
    stream_import_events,
    stream_daily_call_counts,
    stream_due_enrollments,
    stream_call_returns,
    predict_missed_visit,
    predict_return_after_call,
    attendance_segments,
    forecast_call_workload,
    estimate_call_effect,
)
