"""Registry of jobs by name.

A job takes a session and a source, and returns a DataFrame. Jobs that write also take an ``output``
directory, which stores their state and should stay the same across runs. If it is omitted, the job
starts with empty state in a new directory under ``spark.checkpoint.dir``.
"""

from casetide.learning import case_types, forecast, rule_suggestions, topics
from casetide.plans import (
    addresses,
    corrections,
    estimates,
    exclusions,
    export,
    fields,
    loading,
    logs,
    quality,
    query_file,
    queues,
    replay,
    report,
    sites,
    volumes,
    weekly,
    weeks,
)
from casetide.streaming import cases, feeds, incidents

JOBS = {
    job.__name__: job
    for job in (
        report.case_report,
        report.case_report_ignore_case,
        report.case_detail_join,
        report.field_rule_verdicts,
        weekly.weekly_report_run,
        weekly.query_file_weekly_delivery,
        weekly.weekly_run_summary,
        weekly.watermark_upsert,
        weekly.weekly_runs_with_restart,
        export.report_file_export,
        export.report_workbook_export,
        export.report_column_widths,
        export.report_backfill,
        loading.source_tables_load,
        loading.deleted_case_erasure,
        loading.database_source_extract,
        query_file.query_file_run,
        queues.queue_run,
        queues.queue_release_stuck,
        queues.queue_drain,
        queues.queue_report_requests,
        queues.queue_date_parse,
        queues.queue_backlog_daily,
        weeks.run_calendar,
        weeks.case_reporting_weeks,
        replay.run_replay,
        replay.rereported_cases,
        replay.missed_late_cases,
        replay.report_deliver_once,
        replay.lateness_days_tradeoff,
        replay.report_drift,
        corrections.case_changes_merge,
        corrections.case_version_history,
        corrections.report_corrections,
        corrections.case_report_as_of,
        exclusions.case_exclusion_reasons,
        exclusions.exclusion_funnel,
        exclusions.exclusion_rule_hits,
        exclusions.proposed_rule_impact,
        exclusions.rule_near_misses,
        exclusions.excluded_review_sample,
        quality.case_outcome_split,
        quality.intake_reconciliation,
        quality.source_column_profile,
        quality.join_key_audit,
        quality.duplicate_case_numbers,
        quality.case_number_gaps,
        volumes.weekly_counts_by_type,
        volumes.weekly_volume_anomalies,
        volumes.class_code_rollup,
        sites.address_case_history,
        sites.address_spelling_pairs,
        sites.related_case_groups,
        addresses.address_canonical_forms,
        fields.case_fields_latest,
        fields.case_referral_chains,
        logs.run_log_outcomes,
        logs.silent_delivery_failures,
        logs.run_failure_causes,
        logs.process_freshness,
        estimates.approx_distinct_addresses,
        estimates.approx_load_lag_quantiles,
        estimates.approx_frequent_field_values,
        cases.stream_case_report,
        cases.stream_weekly_counts,
        cases.stream_case_info_match,
        feeds.stream_field_verdicts,
        feeds.stream_changes_upsert,
        feeds.stream_queue_outcomes,
        incidents.stream_error_bursts,
        case_types.case_type_classifier,
        forecast.weekly_volume_forecast,
        topics.title_topic_clusters,
        rule_suggestions.exclusion_rule_suggestions,
    )
}
