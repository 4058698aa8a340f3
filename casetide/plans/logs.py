"""Analyze the logs of the weekly jobs.

Log lines have no run ID, so a run spans from one ``Run started`` line of a process to the next.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casetide import runs
from casetide.defaults import LAST_DAY
from casetide.functions.dates import (
    as_date,
    date_literal,
    date_of,
    seconds_between,
    parse_iso_date,
    week_start,
)
from casetide.functions.text import matches_regex
from casetide.operators.timeline import Timeline
from casetide.sources.tables import RUN_LOGS

LINE_ORDER = ("log_ts", "log_id")
FAILURE_PREFIXES = {
    "try": runs.ATTEMPT_FAILED,
    "rule": runs.RULE_VIOLATED,
    "upload": runs.UPLOAD_FAILED,
    "mail": runs.MAIL_FAILED,
}


def run_log_outcomes(spark: SparkSession, source: str) -> DataFrame:
    """Classify each run as ok, stopped, gave up or unfinished; exit codes do not show this."""
    message = F.col("message")
    row_count_text = _text_after(f"{runs.ROWS_FOUND} ")
    logs_df = RUN_LOGS.read(spark, source).select(
        "process_name",
        *LINE_ORDER,
        F.when(message == runs.RUN_STARTED, F.col("log_id")).alias("opens"),
        (message == runs.RUN_ENDED).alias("ends"),
        message.startswith(runs.ATTEMPT_FAILED).alias("fails"),
        message.startswith(runs.RULE_VIOLATED).alias("stops"),
        F.when(
            matches_regex(row_count_text, "[0-9]{1,9}"),
            row_count_text.try_cast("bigint"),
        ).alias("rows_found"),
    )
    timeline = Timeline.of(logs_df, "process_name", LINE_ORDER)
    outcome = f"""
        CASE WHEN bool_or(stops) THEN 'stopped'
             WHEN count_if(fails) >= {runs.MAX_ATTEMPTS} THEN 'gave up'
             WHEN bool_or(ends) THEN 'ok'
             ELSE 'unfinished' END"""
    return (
        timeline.scan(last_before={"opened": F.col("opens")})
        .rows.withColumn("start_log_id", F.coalesce("opens", "opened"))
        .where("start_log_id IS NOT NULL")
        .groupBy("start_log_id", "process_name")
        .agg(
            F.count_if("fails").alias("n_failed_tries"),
            F.expr(outcome).alias("outcome"),
            seconds_between(F.min("log_ts"), F.max("log_ts")).alias("seconds"),
            _last_logged_value(F.col("rows_found")).alias("rows_found"),
        )
    )


def silent_delivery_failures(spark: SparkSession, source: str) -> DataFrame:
    """Find runs that advanced the watermark after a failed upload, and the date range to resend."""
    message = F.col("message")
    # Treat a run start as an event so that a failure does not carry over from the previous run.
    event = (
        F.when(message == runs.RUN_STARTED, "started")
        .when(message == runs.UPLOAD_DONE, "uploaded")
        .when(message.startswith(runs.UPLOAD_FAILED), "failed")
    )
    logs_df = RUN_LOGS.read(spark, source).select(
        "process_name",
        *LINE_ORDER,
        event.alias("event"),
        _parse_logged_watermark().alias("resend_to"),
    )
    events_df = logs_df.where("event IS NOT NULL OR resend_to IS NOT NULL")
    timeline = Timeline.of(events_df, "process_name", LINE_ORDER).scan(
        last_before={
            "in_run": F.expr("if(event = 'started', true, NULL)"),
            "last_event": F.col("event"),
            "resend_from": F.col("resend_to"),
        }
    )
    failures_df = timeline.rows.where(
        "resend_to IS NOT NULL AND in_run AND last_event = 'failed'"
    )
    return failures_df.select("log_id", "process_name", "resend_from", "resend_to")


def run_failure_causes(spark: SparkSession, source: str) -> DataFrame:
    """Count failures and affected processes by week, step and cause.

    A cause shared by many processes suggests an outage rather than a faulty job. The cause is the
    first line of the message, with each number replaced by ``#``. Upload and email failures are
    included, although they are not logged as errors.
    """
    message = F.col("message")
    step = F.coalesce(
        *(
            F.when(message.startswith(prefix), name)
            for name, prefix in FAILURE_PREFIXES.items()
        )
    )
    first_line = F.regexp_extract(
        F.coalesce(*map(_text_after, FAILURE_PREFIXES.values())), "[^\r\n]*", 0
    )
    return (
        RUN_LOGS.read(spark, source)
        .where(step.isNotNull())
        .groupBy(
            week_start(date_of("log_ts")).alias("week_start"),
            step.alias("step"),
            F.regexp_replace(F.trim(first_line), "[0-9]+", "#").alias("cause"),
        )
        .agg(
            F.count("*").alias("n_lines"),
            F.count_distinct("process_name").alias("n_processes"),
        )
    )


def process_freshness(
    spark: SparkSession, source: str, last_day: date | str = LAST_DAY
) -> DataFrame:
    """Return each process's watermark lag and skipped week count as of the end of ``last_day``.

    A job that no longer starts, or whose watermark has stalled, logs no error. ``n_weeks_skipped``
    counts the weeks without a run, from the week of the first run through the week of ``last_day``.
    """
    as_of_date = date_literal(as_date(last_day))
    started_at = F.when(F.col("message") == runs.RUN_STARTED, F.col("log_ts"))
    run_week = week_start(date_of(started_at))
    watermark = _last_logged_value(_parse_logged_watermark())
    n_weeks = F.floor(F.date_diff(as_of_date, F.min(run_week)) / 7) + 1
    return (
        RUN_LOGS.read(spark, source)
        .where(date_of("log_ts") <= as_of_date)
        .groupBy("process_name")
        .agg(
            F.count(started_at).alias("n_runs"),
            F.max(started_at).alias("last_run_ts"),
            (n_weeks - F.count_distinct(run_week)).alias("n_weeks_skipped"),
            watermark.alias("watermark"),
            F.date_diff(as_of_date, watermark).alias("days_behind"),
        )
    )


def _text_after(prefix: str) -> Column:
    """Return the message text after ``prefix``, or null if the message does not start with it."""
    message = F.col("message")
    return F.when(message.startswith(prefix), F.substr(message, F.lit(len(prefix) + 1)))


def _parse_logged_watermark() -> Column:
    return parse_iso_date(_text_after(f"{runs.WATERMARK_SET} "))


def _last_logged_value(value: Column) -> Column:
    """Return the last non-null value in a group, in log order."""
    return F.max_by(value, F.when(value.isNotNull(), F.struct(*LINE_ORDER)))
