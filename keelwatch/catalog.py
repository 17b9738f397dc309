"""Every query and job that can be run by name, by subject."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from keelwatch.jobs import (
    backfill,
    bulk_load,
    gold,
    housekeeping,
    ingest,
    master,
    predictive,
    sequences,
    serving,
)
from keelwatch.models import anomaly, failure_risk, repair_hours
from keelwatch.plans import (
    audit,
    backlog,
    clipping,
    drift,
    equipment,
    health,
    health_history,
    integrity,
    kpis,
    orders,
    panel,
    people,
    permits,
    read_load,
    repairs,
    safety,
    telemetry,
)
from keelwatch.streaming.audit import stream_audit_validate, stream_live_backlog
from keelwatch.streaming.enrichment import continuous_enrichment
from keelwatch.streaming.handover import batch_stream_handover
from keelwatch.streaming.read_load import stream_load_metrics
from keelwatch.streaming.requests import stream_apply_requests
from keelwatch.streaming.sync import stream_sync_continuous
from keelwatch.streaming.telemetry import (
    stream_daily_telemetry,
    stream_degradation_alerts,
)
from keelwatch.workflow import batch, replay

Query = Callable[..., DataFrame]
"""A function of a session and a source. All of its other parameters are optional keywords."""

QUERIES_BY_CATEGORY: dict[str, list[Query]] = {
    "Loading": [
        master.equipment_master_load,
        master.equipment_change_feed,
        master.equipment_master_history,
        ingest.telemetry_load,
        ingest.telemetry_append_new,
        bulk_load.order_history_bulk_load,
        backfill.backfill_missing_permits,
        backfill.backfill_order_audit,
        backfill.backfill_permit_audit,
        housekeeping.purge_load_test_orders,
        sequences.order_id_sequence,
    ],
    "Gold tables": [
        gold.refresh_gold,
        gold.gold_refresh_job,
        gold.gold_daily_telemetry,
        gold.gold_equipment_health,
        gold.gold_health_diagnosis,
        gold.gold_unit_kpis,
        gold.gold_risk_changes,
        predictive.predictive_orders,
        predictive.daily_maintenance_loop,
    ],
    "Serving": [
        serving.sync_serving_copies,
        serving.sync_gold_triggered,
        master.sync_master_snapshot,
        master.equipment_search_with_fallback,
    ],
    "Streams": [
        continuous_enrichment,
        batch_stream_handover,
        stream_daily_telemetry,
        stream_degradation_alerts,
        stream_sync_continuous,
        stream_audit_validate,
        stream_live_backlog,
        stream_load_metrics,
        stream_apply_requests,
    ],
    "Requests": [
        batch.create_orders,
        batch.edit_orders_versioned,
        batch.apply_order_transitions,
        batch.cascade_cancel_permits,
        batch.request_permits,
        batch.decide_permits,
        batch.start_permits,
        batch.close_permits,
        batch.apply_lockouts,
        batch.remove_lockouts,
        replay.replay_order_requests,
        replay.replay_all_requests,
    ],
    "Machine condition": [
        drift.degrading_equipment,
        drift.degrading_without_order,
        drift.signal_deviation,
        drift.sensor_faults,
        health.health_strict_missing,
        health_history.health_score_history,
        clipping.robust_baseline,
        repairs.repair_effect,
        telemetry.equipment_trend_summary,
        telemetry.last_readings_per_machine,
        telemetry.telemetry_coverage,
        telemetry.signal_quantiles_approx,
        telemetry.reporting_machines_approx,
    ],
    "Maintenance work": [
        backlog.backlog_by_unit,
        backlog.backlog_mttr_by_equipment,
        backlog.slowest_repairs,
        backlog.unit_status_downtime,
        kpis.unit_kpi_history,
        audit.permit_decision_time,
        audit.time_in_status,
        people.people_workload,
        people.assign_technician,
    ],
    "Screens": [
        panel.panel_live_counts,
        panel.panel_unit_cards,
        panel.panel_worst_equipment,
        panel.orders_opened_closed_daily,
        panel.orders_by_status,
        equipment.equipment_health_view,
        equipment.equipment_detail_view,
        equipment.fleet_composition,
        orders.order_serving_view,
        orders.order_list,
        orders.order_list_page,
        orders.order_title_search,
        orders.order_lookup,
        orders.order_timeline,
        orders.order_detail_view,
        orders.order_case_file,
        orders.stale_orders_queue,
        permits.permit_serving_view,
        permits.permit_list_recent,
        permits.permit_board,
        permits.permit_search,
    ],
    "Safety": [
        permits.permit_expiry,
        permits.lockout_gate,
        permits.permit_hazard_profile,
        safety.check_permit_safety,
        safety.check_padlock_overlaps,
    ],
    "Data quality": [
        integrity.table_inventory,
        integrity.check_import_domains,
        integrity.check_stored_domains,
        integrity.check_unique_rules,
        integrity.check_foreign_keys,
        audit.check_transitions,
        audit.check_status_against_history,
    ],
    "Load tests": [
        read_load.read_load_report,
        read_load.read_load_runs,
        read_load.read_load_throughput,
        read_load.top_statements,
        read_load.latency_percentiles_approx,
    ],
    "Models": [
        failure_risk.failure_risk_model,
        repair_hours.repair_hours_model,
        anomaly.telemetry_anomaly_model,
    ],
}


def get_query_catalog() -> dict[str, Query]:
    return {
        query.__name__: query
        for queries in QUERIES_BY_CATEGORY.values()
        for query in queries
    }
