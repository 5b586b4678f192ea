"""Compare every exact query with its reference SQL on the sample and edge-case datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from runledger.plans import (
    chunks,
    chunks_sql,
    deliveries,
    deliveries_sql,
    events,
    events_sql,
    rebuild,
    rebuild_sql,
    retention,
    retention_sql,
)
from runledger.reports import (
    hosts,
    hosts_sql,
    logs,
    logs_sql,
    notifications,
    notifications_sql,
    runs,
    runs_sql,
    streams,
    streams_sql,
    tasks,
    tasks_sql,
)
from runledger.streaming import replays, replays_sql
from tests.support.compare import assert_matches_sql

REFERENCE_SQL = {
    events.project_job_events: events_sql.RUN_TABLE,
    events.incremental_projection_merge: events_sql.SECOND_LOAD_CHANGES,
    events.job_event_log: events_sql.EVENT_LOG,
    events.unresolved_events: events_sql.HELD_MESSAGES,
    events.new_events: events_sql.DEDUPLICATED_EVENTS,
    events.resolve_job: events_sql.EVENT_JOBS,
    events.resolve_host: events_sql.EVENT_HOSTS,
    events.event_payload: events_sql.STORED_PAYLOADS,
    events.host_summary: events_sql.HOST_SUMMARIES,
    events.lifecycle_events: events_sql.LIFECYCLE_EVENTS,
    events.accepted_transitions: events_sql.ACCEPTED_TRANSITIONS,
    events.rejected_transitions: events_sql.REJECTED_TRANSITIONS,
    events.run_state: events_sql.RUN_TABLE,
    events.run_cursor: events_sql.RUN_CURSORS,
    events.job_state: events_sql.JOB_STATES,
    events.events_projected_total: events_sql.EVENTS_PROJECTED,
    events.terminal_transitions_total: events_sql.TERMINAL_TRANSITIONS,
    events.projection_counters: events_sql.COUNTERS,
    events.job_resources: events_sql.JOB_RESOURCES,
    events.notifiable_transitions: events_sql.NOTIFIABLE_TRANSITIONS,
    events.match_policies: events_sql.POLICY_MATCHES,
    events.delivery_identity: events_sql.DELIVERY_IDENTITIES,
    events.delivery_outbox: events_sql.QUEUED_DELIVERIES,
    chunks.log_chunk_index: chunks_sql.CHUNK_INDEX,
    rebuild.rebuild_from_event_log: rebuild_sql.REBUILT_RUNS,
    retention.purge_finished_jobs: retention_sql.PURGED_ROW_COUNTS,
    deliveries.delivery_cycle: deliveries_sql.DELIVERIES_AFTER_ONE_PASS,
    deliveries.drain_delivery_outbox: deliveries_sql.DRAINED_DELIVERIES,
    deliveries.due_deliveries: deliveries_sql.DUE_DELIVERIES,
    deliveries.next_due_deliveries: deliveries_sql.NEXT_DUE_DELIVERIES,
    deliveries.delivery_targets: deliveries_sql.OPEN_DELIVERY_TARGETS,
    deliveries.recover_expired_attempts: deliveries_sql.EXPIRED_ATTEMPTS,
    deliveries.begin_attempts: deliveries_sql.CLAIMS,
    deliveries.render_messages: deliveries_sql.MESSAGES,
    deliveries.dispatch_messages: deliveries_sql.SEND_RESULTS,
    deliveries.classify_outcomes: deliveries_sql.CLASSIFIED_RESULTS,
    deliveries.current_outcomes: deliveries_sql.REPORT_VERDICTS,
    deliveries.delivery_attempt_log: deliveries_sql.ATTEMPT_LOG,
    deliveries.settle_deliveries: deliveries_sql.SETTLED_DELIVERIES,
    replays.run_event_service: replays_sql.RUN_OVERVIEW,
    replays.stream_event_projection: replays_sql.RUNS_WITH_EVENT_COUNTS,
    replays.stream_chunk_index: chunks_sql.CHUNK_INDEX,
    replays.stream_delivery_settlement: replays_sql.SETTLEMENTS,
    replays.stream_host_summary: events_sql.HOST_SUMMARIES,
    replays.stream_event_throughput: replays_sql.HOURLY_THROUGHPUT,
    replays.stream_failure_alerts: replays_sql.FAILURE_ALERTS,
    replays.stream_run_activity: replays_sql.RUN_SESSIONS,
    replays.stream_failure_log_links: replays_sql.FAILURE_LOG_LINKS,
    streams.event_stream_quality: streams_sql.DAILY_QUALITY,
    streams.sequence_gaps: streams_sql.SEQUENCE_GAPS,
    streams.conflicting_redeliveries: streams_sql.CONFLICTING_REDELIVERIES,
    streams.redelivery_delays: streams_sql.REDELIVERY_DELAYS,
    streams.out_of_order_events: streams_sql.OUT_OF_ORDER_EVENTS,
    streams.conflicting_outcomes: streams_sql.CONFLICTING_TERMINAL_EVENTS,
    streams.event_payload_profile: streams_sql.PAYLOAD_PROFILE,
    streams.approx_noisy_sources: streams_sql.NOISY_SOURCES,
    logs.log_chunk_offsets: logs_sql.CHUNK_OFFSETS,
    logs.failed_run_log_tails: logs_sql.FAILED_RUN_LOG_TAILS,
    logs.log_completeness: logs_sql.LOG_COMPLETENESS,
    logs.unreferenced_log_objects: logs_sql.UNREFERENCED_OBJECTS,
    logs.log_storage_rollup: logs_sql.STORAGE_ROLLUP,
    runs.lost_run_recovery: runs_sql.LOST_RUN_RECOVERY,
    runs.job_run_mismatches: runs_sql.JOB_RUN_MISMATCHES,
    runs.stalled_runs: runs_sql.STALLED_RUNS,
    runs.daily_run_states: runs_sql.DAILY_RUN_STATES,
    runs.template_reliability: runs_sql.TEMPLATE_RELIABILITY,
    runs.run_duration_outliers: runs_sql.DURATION_OUTLIERS,
    runs.concurrent_runs_peak: runs_sql.HOURLY_LOAD,
    runs.job_rerun_outcomes: runs_sql.RERUN_OUTCOMES,
    tasks.first_failure_per_run: tasks_sql.FIRST_FAILURES,
    tasks.task_durations: tasks_sql.TASK_DURATIONS,
    tasks.task_failure_hotspots: tasks_sql.FAILURE_HOTSPOTS,
    tasks.failure_signatures: tasks_sql.FAILURE_SIGNATURES,
    tasks.flaky_tasks: tasks_sql.FLAKY_TASKS,
    tasks.configuration_drift: tasks_sql.CONFIGURATION_DRIFT,
    hosts.unmatched_hosts: hosts_sql.UNMATCHED_HOSTS,
    hosts.host_latest_status: hosts_sql.LATEST_STATUS,
    hosts.host_outage_windows: hosts_sql.OUTAGE_WINDOWS,
    hosts.overlapping_host_runs: hosts_sql.OVERLAPPING_RUNS,
    notifications.policy_audit: notifications_sql.POLICY_AUDIT,
    notifications.unwatched_failures: notifications_sql.UNWATCHED_FAILURES,
    notifications.missing_notifications: notifications_sql.MISSING_NOTIFICATIONS,
    notifications.notification_bursts: notifications_sql.NOTIFICATION_BURSTS,
    notifications.worker_health: notifications_sql.WORKER_HEALTH,
    notifications.delivery_audit: notifications_sql.DELIVERY_AUDIT,
    notifications.retry_schedule: notifications_sql.RETRY_SCHEDULE,
    notifications.target_reliability: notifications_sql.TARGET_RELIABILITY,
    notifications.target_outage_windows: notifications_sql.TARGET_OUTAGES,
    notifications.outbox_backlog: notifications_sql.BACKLOG,
    notifications.retry_funnel: notifications_sql.RETRY_FUNNEL,
    notifications.outbox_consistency_check: notifications_sql.INVARIANT_VIOLATIONS,
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future per selected case, run concurrently as small jobs leave most cores idle."""

    # Disable auto-broadcast so the edge-case tables are planned as if they were large.
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    sessions = {"small_dir": spark, "odd_dir": no_broadcast_session}

    def run_query(query, dataset_name, data_dir):
        return query(sessions[dataset_name], data_dir).toArrow()

    selected_items = request.session.items
    cases = [
        item.callspec.params for item in selected_items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["query"], case["tables"]): pool.submit(
            run_query,
            case["query"],
            case["tables"],
            request.getfixturevalue(case["tables"]),
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(request, results, query, tables):
    result = results[query, tables].result()
    assert_matches_sql(result, request.getfixturevalue(tables), REFERENCE_SQL[query])
    assert (
        result.num_rows or tables != "odd_dir"
    ), "the awkward tables should exercise every query"
