"""Replay past weekly runs to find delivered, repeated and missed cases, and evaluate look-backs.

Each run's date range starts on the last reported date, so cases on that date are reported again.
A late-arriving case, loaded after the watermark has passed its date, is never reported.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetide.functions.dates import (
    cutoff_sunday,
    date_of,
    last_sunday,
    scheduled_run_timestamp,
)
from casetide.operators.frames import union_by_name
from casetide.operators.rules import RuleSet
from casetide.operators.schedule import Schedule
from casetide.operators.screening import build_case_facts
from casetide.sources.folders import materialize, new_temp_path
from casetide.sources.register import Register
from casetide.sources.tables import Table
from casetide.sources.versions import StoredTable

LOOK_BACK_DAYS = 28
LOOK_BACK_CHOICES = (0, 7, 14, 28, 56, 112)

DELIVERED_CASES = Table(
    "delivered_cases",
    {
        "case_id": "string",
        "run_id": "bigint",
        "case_date": "date",
        "recovered": "boolean",
    },
)


def run_replay(spark: SparkSession, source: str) -> DataFrame:
    """Return each past run's date range, reported and new case counts, and next watermark."""
    runs, reads = _build_runs_and_reads(spark, source, look_back_days=0)
    reported = reads.where("days_behind <= 0")
    counts = reported.groupBy("run_no").agg(
        F.sum("n").alias("n"), F.sum("n_due").alias("n_due")
    )
    return runs.join(counts, "run_no", "left").select(
        "run_id",
        F.col("watermark").alias("date_from"),
        last_sunday(date_of("run_ts")).alias("date_to"),
        F.expr("coalesce(n, 0) AS n_cases"),
        F.expr("coalesce(n_due, 0) AS n_new"),
        "next_watermark",
    )


def rereported_cases(spark: SparkSession, source: str) -> DataFrame:
    """Return cases reported by multiple runs because the watermark stayed on their date."""
    schedule, due_cases = _load_due_cases(spark, source)
    due_cases = materialize(due_cases)
    last_run_per_watermark = (
        schedule.watermarks(due_cases)
        .groupBy(F.col("watermark").alias("case_date"))
        .agg(
            F.max("run_no").alias("last_no"),
            F.max_by("run_id", "run_no").alias("last_run_id"),
        )
    )
    rereported = due_cases.join(
        schedule.lookup(last_run_per_watermark), "case_date"
    ).where("last_no > due_no")
    return rereported.selectExpr(
        "case_id",
        "case_date",
        "bigint(last_no - due_no + 1) AS times_reported",
        "due_run_id AS first_run_id",
        "last_run_id",
    )


def missed_late_cases(spark: SparkSession, source: str) -> DataFrame:
    """Return cases never reported because they were behind the watermark when they became due."""
    late_cases = _load_due_cases_with_lag(spark, source).where("days_behind > 0")
    return late_cases.select(
        "case_id", "case_date", "due_run_id", "watermark", "days_behind"
    )


def report_deliver_once(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    look_back_days: int = LOOK_BACK_DAYS,
) -> DataFrame:
    """Deliver each case once, using a look-back window before the watermark for late arrivals.

    Appends deliveries to a ledger and returns it. Cases already in the ledger are skipped.
    ``recovered`` marks cases that would have been missed without the look-back window.
    """
    ledger = StoredTable(
        spark, output or new_temp_path(spark, "ledger"), DELIVERED_CASES
    )
    eligible_cases = _load_due_cases_with_lag(spark, source).where(
        F.col("days_behind") <= look_back_days
    )
    deliveries = eligible_cases.selectExpr(
        "*", "due_run_id AS run_id", "days_behind > 0 AS recovered"
    )
    ledger.append(deliveries.join(ledger.read(), "case_id", "left_anti"))
    return ledger.read()


def lateness_days_tradeoff(
    spark: SparkSession, source: str, choices: Sequence[int] = LOOK_BACK_CHOICES
) -> DataFrame:
    """Count the delivered cases, missed cases and case reads for each look-back window."""
    _, reads = _build_runs_and_reads(spark, source, max(choices))

    def sum_if(column: str, condition: str) -> str:
        return f"coalesce(sum({column}) FILTER (WHERE {condition}), 0)"

    metric_exprs = (
        f"""struct({days:d} AS lateness_days,
                   {sum_if("n_due", "true")} AS n_due,
                   {sum_if("n_due", f"days_behind <= {days}")} AS n_delivered,
                   {sum_if("n_due", f"days_behind > {days}")} AS n_missed,
                   {sum_if("n", f"days_behind <= {days}")} AS n_reads)"""
        for days in choices
    )
    return reads.selectExpr(f"array({', '.join(metric_exprs)}) AS figures").selectExpr(
        "inline(figures)"
    )


def report_drift(spark: SparkSession, source: str) -> DataFrame:
    """Return cases that their Monday run misclassified because of late-arriving rows."""
    facts = build_case_facts(
        Register.read(spark, source).dated(), RuleSet.read(spark, source)
    )
    late_reason_expr = """
        CASE WHEN loaded_at > due_ts THEN 'late case'
             WHEN info_ok_at > due_ts THEN 'late info'
             WHEN fields_at <= due_ts AND (fields_ok_at <= due_ts) IS NOT TRUE THEN 'late fields'
        END"""
    # Late rows can only exclude a listed case if they are its first user fields and all are rejected.
    cause_expr = f"CASE WHEN reportable THEN {late_reason_expr} WHEN {late_reason_expr} IS NULL THEN 'wrongly listed' END"
    return (
        facts.where("class_code_ok AND title_ok AND info_ok")
        .withColumn("due_ts", scheduled_run_timestamp(cutoff_sunday(F.col("case_ts"))))
        .selectExpr("case_id", "due_ts", f"{cause_expr} AS cause")
        .where("cause IS NOT NULL")
    )


def _load_due_cases(spark: SparkSession, source: str) -> tuple[Schedule, DataFrame]:
    schedule = Schedule.read(spark, source)
    facts = build_case_facts(
        Register.read(spark, source).dated(), RuleSet.read(spark, source)
    )
    return schedule, schedule.due(facts.where("reportable"))


def _with_watermark_lag(due_cases: DataFrame, runs: DataFrame) -> DataFrame:
    """Join cases to the run in which they become due, and add the days behind its watermark."""
    joined = due_cases.join(
        runs.select("run_no", "watermark"), F.expr("due_no = run_no")
    )
    return joined.withColumn("days_behind", F.date_diff("watermark", "case_date"))


def _load_due_cases_with_lag(spark: SparkSession, source: str) -> DataFrame:
    schedule, due_cases = _load_due_cases(spark, source)
    due_cases = materialize(due_cases)
    return _with_watermark_lag(
        due_cases, schedule.lookup(schedule.watermarks(due_cases))
    )


def _build_runs_and_reads(
    spark: SparkSession, source: str, look_back_days: int
) -> tuple[DataFrame, DataFrame]:
    """Return the runs and the case groups each reads, with size ``n`` and lag ``days_behind``.

    A group is read by the run in which it becomes due, where it also counts toward ``n_due``, and
    by each later run whose look-back window contains its date.
    """
    schedule, due_cases = _load_due_cases(spark, source)
    case_groups = materialize(
        due_cases.groupBy("due_no", "case_date").agg(F.count("*").alias("n"))
    )
    runs = schedule.watermarks(case_groups)
    look_back_dates = runs.selectExpr(
        "run_no",
        "watermark",
        f"explode(sequence(0, {look_back_days:d})) AS days_behind",
    ).withColumn("case_date", F.date_sub("watermark", "days_behind"))
    first_reads = _with_watermark_lag(case_groups, runs).withColumn("n_due", F.col("n"))
    repeat_reads = case_groups.join(look_back_dates, "case_date").where(
        "due_no < run_no"
    )
    return runs, union_by_name([first_reads, repeat_reads]).select(
        "run_no", "days_behind", "n", "n_due"
    )
