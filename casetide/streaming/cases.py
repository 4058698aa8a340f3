"""Streaming jobs for incoming cases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetide.functions.dates import (
    date_of,
    hours,
    scheduled_run_timestamp,
    month_of,
    week_start,
)
from casetide.operators.frames import collect_distinct_dates, union_by_name
from casetide.operators.narrowing import prefilter_by_keys
from casetide.operators.rules import STANDARD_RULES, RuleSet
from casetide.operators.screening import REPORT, REPORT_ORDER, build_report_rows
from casetide.operators.skew import join_to_unique
from casetide.sources.folders import materialize, new_temp_path
from casetide.sources.register import Register
from casetide.sources.tables import CASE_INFO, CASES, Table
from casetide.sources.versions import MonthlyTable, StoredTable
from casetide.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream

INFO_HOURS_BEFORE = 24
INFO_HOURS_AFTER = 168

RECENT_CASES = Table("recent_cases", CASES.columns)
"""Cases to re-evaluate in the next batch, since their info and field rows may arrive late."""

WEEKLY_COUNTS = Table(
    "weekly_counts", {"week_start": "date", "n_cases": "bigint", "n_late": "bigint"}
)
ARRIVALS = Table(
    "arrivals", {"case_id": "string", "loaded_at": "timestamp_ntz", "address": "string"}
)
"""The cases and addresses seen so far. A row with a null address represents the case itself."""

INFO_MATCHES = Table(
    "info_matches",
    {
        "case_id": "string",
        "status": "string",
        "n_addresses": "bigint",
        "ready_at": "timestamp_ntz",
    },
)


def stream_case_report(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    rules: RuleSet = STANDARD_RULES,
    store: str | None = None,
    recheck_days: int = 0,
) -> DataFrame:
    """Report cases as their files arrive, and return all rows reported so far.

    The checkpoint replaces the date watermark, so late-arriving cases are not lost. Each batch
    writes one report, deduplicated against earlier reports by reading only the relevant month
    partitions. If ``store`` is given, info and field rows are read from it, pruned to the months
    needed for the batch's cases. Otherwise the source's info and field tables must be scanned.

    A case is evaluated against the info and field rows available when its batch runs. If those can
    arrive after the case, set ``recheck_days``: every batch then re-evaluates the case, up to and
    including the first batch with a case loaded more than ``recheck_days`` days after it.
    """
    if recheck_days < 0:
        raise ValueError("The days to recheck cannot be negative")
    output = output or new_temp_path(spark, "stream")
    report_table = MonthlyTable(spark, output, REPORT, REPORT_ORDER)
    recent_table = StoredTable(spark, output, RECENT_CASES)

    def write_report(batch_df: DataFrame, label: str) -> None:
        cases = batch_df.where("case_ts IS NOT NULL")
        if recheck_days:
            cases = materialize(
                union_by_name([cases, recent_table.read(before=label)]).distinct()
            )
            recent_table.replace(_filter_recently_loaded(cases, recheck_days), label)
        report_rows = build_report_rows(
            Register.read(spark, store or source).only(cases), rules
        )
        keys = cases.selectExpr(
            "trim(case_no) AS case_no", "date(case_ts) AS case_date"
        )
        months = collect_distinct_dates(cases, month_of("case_ts"))
        (existing_rows,) = prefilter_by_keys(
            keys, keys.columns, report_table.read_months(months)
        )
        report_table.append(report_rows.subtract(existing_rows), label)

    cases = CASES.read_stream(spark, source, pace.files_per_batch)
    run_stream(cases, f"{output}/progress/case_report", pace, write_report)
    return report_table.read()


def stream_weekly_counts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain weekly counts of all cases and of those loaded too late for their Monday run."""
    output = output or new_temp_path(spark, "stream")
    count_table = StoredTable(spark, output, WEEKLY_COUNTS)

    def update_counts(new_cases: DataFrame, label: str) -> None:
        deltas = new_cases.selectExpr(
            "week_start", "1L AS n_cases", "bigint(is_late) AS n_late"
        )
        by_week = union_by_name([deltas, count_table.read(before=label)]).groupBy(
            "week_start"
        )
        count_table.replace(
            by_week.sum("n_cases", "n_late").toDF(*WEEKLY_COUNTS.columns), label
        )

    week = week_start(date_of("case_ts"))
    is_late = F.col("loaded_at") > scheduled_run_timestamp(F.date_add(week, 6))
    cases = CASES.read_stream(spark, source, pace.files_per_batch).where(
        "case_ts IS NOT NULL"
    )
    cases = cases.select("case_id", week.alias("week_start"), is_late.alias("is_late"))
    run_stream(
        _deduplicate_stream(cases),
        f"{output}/progress/weekly_counts",
        pace,
        update_counts,
        "update",
    )
    return count_table.read()


def stream_case_info_match(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Join incoming cases to incoming addresses, and flag cases with no match within a week.

    Either side can arrive first, with any delay. Arrivals are therefore persisted in a table, and
    each batch re-evaluates the affected cases from the few month partitions that can hold matches.
    A stream-stream join would keep the same rows in state, but put all of a case's in one task.
    """
    output = output or new_temp_path(spark, "stream")
    arrival_table = MonthlyTable(spark, output, ARRIVALS, ["loaded_at"])
    match_table = StoredTable(spark, output, INFO_MATCHES, ["case_id"])
    # Related arrivals are at most this far apart. That is under half a month, so the lookup window
    # spans at most two month partitions.
    max_gap = hours(INFO_HOURS_BEFORE + INFO_HOURS_AFTER)
    month_bounds = month_of(F.col("loaded_at") - max_gap), month_of(
        F.col("loaded_at") + max_gap
    )

    def upsert_matches(batch_df: DataFrame, label: str) -> None:
        arrival_table.append(batch_df, label)
        new_rows = arrival_table.read_written(label)
        history = arrival_table.read_months(
            collect_distinct_dates(new_rows, *month_bounds), before=label
        )
        (history,) = prefilter_by_keys(new_rows, ["case_id"], history)
        existing_rows = join_to_unique(
            history, new_rows.select("case_id").distinct(), "case_id", "left_semi"
        )
        match_table.upsert(
            _compute_match_outcomes(
                union_by_name(
                    [new_rows.withColumn("is_new", F.lit(True)), existing_rows]
                )
            )
        )

    cases = CASES.read_stream(spark, source, pace.files_per_batch).select(
        "case_id", "loaded_at"
    )
    info = CASE_INFO.read_stream(spark, source, pace.files_per_batch).select(
        *ARRIVALS.columns
    )
    arrivals = union_by_name([cases, info.where("address IS NOT NULL")])
    run_stream(arrivals, f"{output}/progress/info_match", pace, upsert_matches)
    return match_table.read()


def _filter_recently_loaded(cases: DataFrame, days: int) -> DataFrame:
    """Return the cases loaded at most ``days`` days before the latest load date in ``cases``."""
    load_date = date_of("loaded_at")
    max_load_date = F.lit(cases.agg(F.max(load_date)).first()[0]).cast("date")
    return cases.where(load_date >= F.date_sub(max_load_date, days))


def _deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears. Requires update mode.

    Unlike streaming ``dropDuplicates``, an aggregation combines duplicates before the shuffle.
    """
    is_new = F.expr("min(batch_time) = max(batch_time) AS is_new")
    with_batch_time = stream.withColumn("batch_time", F.current_timestamp())
    return (
        with_batch_time.groupBy(*stream.columns)
        .agg(is_new)
        .where("is_new")
        .drop("is_new")
    )


def _compute_match_outcomes(arrivals: DataFrame) -> DataFrame:
    """Compute the outcome of each case whose own row or a matching address is marked ``is_new``."""
    cases = arrivals.where("address IS NULL").groupBy("case_id")
    cases = cases.agg(F.min("loaded_at").alias("case_at"))
    delay = F.col("loaded_at") - F.col("case_at")
    in_window = delay.between(hours(-INFO_HOURS_BEFORE), hours(INFO_HOURS_AFTER))
    # A case's own row is always within the window, so cases with no address are retained.
    return (
        join_to_unique(arrivals, cases, "case_id")
        .where(in_window)
        .groupBy("case_id")
        .agg(
            F.count_distinct("address").alias("n_addresses"),
            F.expr(
                "min(if(address IS NULL, NULL, greatest(loaded_at, case_at))) AS ready_at"
            ),
            F.bool_or("is_new").alias("is_affected"),
        )
        .where("is_affected")
        .withColumn("status", F.expr("if(n_addresses > 0, 'complete', 'overdue')"))
    )
