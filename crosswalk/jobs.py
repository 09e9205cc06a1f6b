"""The jobs that can be started with nothing but a session and the location of the tables, by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from crosswalk.apply import cycle, incremental, restart, run, steps
from crosswalk.maintenance import consolidation, queue_repair, queue_setup, retention
from crosswalk.models import cancellation, edit_patterns, gap_return, inflow
from crosswalk.plans import dry_run, gap_outlook, gap_view, loaders, requests, status
from crosswalk.reports import (
    audit_trail,
    code_quality,
    coverage,
    identity,
    integrity,
    queue_checks,
    queue_flow,
    worklists,
    workplaces,
)
from crosswalk.sources import snapshot
from crosswalk.streaming import apply, audit, codes, encounters, plan, unattended

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        snapshot.snapshot_source_tables,
        loaders.plan_all,
        loaders.plan_pm,
        loaders.plan_lab,
        run.apply_pm,
        run.apply_lab,
        cycle.reconcile_all,
        incremental.reconcile_incrementally,
        cycle.reconcile_until_stable,
        cycle.gaps_left_after_reconcile,
        restart.apply_after_stop,
        requests.discover_interfaces,
        status.eligible_providers,
        status.active_facilities,
        status.current_codes,
        status.encounter_activity,
        status.pm_facility_status,
        status.lab_facility_status,
        status.pm_provider_status,
        status.lab_provider_status,
        dry_run.pm_mapping_gaps,
        dry_run.lab_mapping_gaps,
        dry_run.gap_constraint_violations,
        dry_run.skipped_gaps,
        dry_run.mapping_actions,
        dry_run.snapshot_actions,
        dry_run.pm_actions,
        dry_run.lab_actions,
        dry_run.plan_report,
        gap_view.refresh_gaps,
        gap_outlook.upcoming_gap_changes,
        steps.pending_actions,
        steps.sync_provider_hl7,
        steps.upsert_pm_codes,
        steps.upsert_lab_codes,
        steps.append_audit_entries,
        queue_setup.create_mapping_queue,
        queue_repair.recover_half_applied,
        queue_repair.withdraw_obsolete_actions,
        retention.archive_done_actions,
        retention.compact_code_versions,
        consolidation.consolidate_store,
        coverage.interface_coverage,
        coverage.provider_outcomes,
        coverage.gap_counts_by_run_date,
        worklists.appointments_at_risk,
        worklists.visiting_provider_gaps,
        worklists.unready_facility_impact,
        worklists.unconnected_facilities,
        workplaces.home_facility_mismatch,
        workplaces.provider_activity_periods,
        workplaces.facility_rollout_groups,
        workplaces.approx_active_providers,
        code_quality.npi_quality,
        code_quality.wrong_code_causes,
        code_quality.shared_code_collisions,
        code_quality.provider_code_conflicts,
        code_quality.frequent_code_values,
        integrity.orphan_references,
        integrity.retired_item_codes,
        identity.likely_duplicate_providers,
        identity.provider_identity_clusters,
        queue_checks.stale_pending_actions,
        queue_checks.conflicting_pending_writes,
        queue_checks.hl7_side_effects,
        queue_checks.mapping_drift,
        queue_flow.queue_backlog_daily,
        queue_flow.queue_turnaround,
        queue_flow.approx_turnaround_quantiles,
        queue_flow.recurring_gaps,
        audit_trail.mapping_history,
        audit_trail.manual_overrides,
        audit_trail.lab_code_at_appointment,
        audit_trail.unaudited_actions,
        cancellation.predict_cancellation,
        gap_return.predict_gap_return,
        inflow.forecast_queue_inflow,
        edit_patterns.unusual_edit_days,
        encounters.stream_encounter_ingest,
        encounters.stream_encounter_activity,
        plan.stream_plan_queue,
        apply.stream_apply_queue,
        codes.stream_current_codes,
        audit.stream_audit_hourly,
        audit.stream_edit_sessions,
        audit.stream_audit_confirmation,
        unattended.stream_follow_planner,
    )
}
