"""The jobs that need nothing but a session and a source, by name."""

from runtally.learning import (
    anomalies,
    causes,
    forecast,
    similarity,
    templates,
    wait_times,
)
from runtally.learning.outcomes import infer_run_failure
from runtally.plans.audit import deliveries, gated, inventory
from runtally.plans.counts import history, ranges, reconcile, warehouse
from runtally.plans.lineage import critical_paths, dependencies
from runtally.plans.logs import gaps, loading, output, search, shipping, volume
from runtally.plans.runs import failures, keywords, outcomes, results, schedules
from runtally.plans.waits import costs, states
from runtally.streaming import counts, lines, matches, monitoring, sensors

BATCH_JOBS = (
    inventory.table_contents,
    inventory.table_size,
    inventory.warehouse_sizes,
    inventory.platform_sizes,
    inventory.closing_sizes,
    gated.audit_when_ready,
    deliveries.feed_deliveries,
    history.count_changes,
    history.count_daily_series,
    history.count_zero_episodes,
    history.count_outliers,
    ranges.count_validity_ranges,
    warehouse.audit_coverage,
    warehouse.database_growth,
    reconcile.copy_count_mismatches,
    reconcile.copy_origin_counts,
    reconcile.reported_vs_audited_rows,
    output.captured_lines,
    output.log_lines_from_chunks,
    output.undecodable_output,
    search.watch_list_hits,
    search.last_keyword_lines,
    search.keyword_context,
    search.error_blocks,
    gaps.log_gaps,
    gaps.run_silences,
    shipping.shipping_delays,
    loading.ingest_run_lines,
    loading.merge_late_lines,
    volume.approx_distinct_lines,
    volume.approx_frequent_messages,
    results.run_statuses,
    results.run_results_from_outputs,
    results.run_results_in_any_codec,
    results.run_results_from_chunks,
    results.run_results_from_lines,
    results.run_results_from_any_store,
    keywords.result_fields,
    keywords.keyword_health,
    failures.failed_run_tails,
    failures.failure_signatures,
    failures.failure_streaks,
    failures.host_failure_rates,
    outcomes.run_outcomes_daily,
    outcomes.retry_outcomes,
    schedules.schedule_adherence,
    schedules.missed_slots,
    schedules.overlapping_runs,
    states.wait_readiness,
    states.wait_deadlines,
    states.readiness_from_counts,
    states.runs_before_ready,
    costs.sensor_costs,
    costs.open_waits_hourly,
    costs.approx_wait_quantiles,
    dependencies.results_for_downstream,
    dependencies.failure_impact,
    dependencies.stuck_wait_causes,
    critical_paths.workflow_critical_paths,
)

STREAM_JOBS = (
    matches.stream_last_match,
    matches.stream_last_match_expiring,
    matches.stream_run_results,
    lines.stream_log_lines,
    monitoring.stream_keyword_alerts,
    monitoring.stream_keyword_rates,
    sensors.stream_readiness,
    sensors.stream_wait_timeouts,
    counts.stream_count_drops,
)

LEARNING_JOBS = (
    forecast.forecast_table_counts,
    wait_times.predict_wait_time,
    infer_run_failure,
    similarity.similar_failed_runs,
    templates.mine_log_templates,
    causes.cluster_failed_runs,
    anomalies.unusual_run_logs,
)

JOBS = {job.__name__: job for job in (*BATCH_JOBS, *STREAM_JOBS, *LEARNING_JOBS)}
