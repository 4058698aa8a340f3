"""Incremental weekly report: publish the cases since the watermark, then advance the watermark."""

import logging
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetide.defaults import CATCH_UP_DATES, RUN_DATE
from casetide.functions.dates import (
    as_date,
    date_literal,
    in_range,
    get_previous_sunday,
    written_date,
)
from casetide.operators.frames import union_by_name
from casetide.operators.rules import STANDARD_RULES, RuleSet
from casetide.operators.screening import (
    REPORT,
    build_case_facts,
    build_listings,
    build_report_rows,
)
from casetide.plans.export import DATE_HEADER, ReportData
from casetide.plans.publishing import ReportStore, WeeklyReportRunner, summarize_run
from casetide.plans.query_file import QueryFile
from casetide.runs import run_with_retries
from casetide.sources.constants import (
    MalformedWatermarkError,
    ConstantsStore,
    read_watermark,
)
from casetide.sources.database import Database
from casetide.sources.folders import materialize, new_temp_path
from casetide.sources.register import Register
from casetide.sources.tables import JOB_CONSTANTS
from casetide.sources.workbook import read_workbooks

EXAMPLE_QUERY = "new_cases_with_address.sql"

log = logging.getLogger(__name__)


def weekly_report_run(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_date: date | str = RUN_DATE,
    workbook: bool = True,
    database: str | None = None,
    look_back_days: int | None = None,
    rules: RuleSet = STANDARD_RULES,
) -> DataFrame:
    """Run the weekly job end to end and return the published report.

    Writes the cases from the watermark through the last Sunday before ``run_date`` to a table and
    to Excel. The first run for an output folder reads the watermark (any ISO date, with or without
    a time) from the source's constants. If ``database`` is set to a JDBC URL or a connection config
    file, cases are read directly from that database instead of the source. ``look_back_days`` moves
    the start date back by that many days and excludes rows already sent by any other run.

    Nothing is written if there are no rows or the watermark is malformed; the latter is logged as
    an error. A source that fails schema validation is rejected. Any other failure retries the whole
    run, and the error is raised if the third attempt fails.
    """
    run_date = as_date(run_date)
    report_store = ReportStore(spark, output or new_temp_path(spark, "weekly"))

    def build_report(start: date, end: date) -> ReportData:
        start -= timedelta(look_back_days or 0)
        if database:
            register = Database.at(spark, database).extract(start, end)
        else:
            register = Register.read(spark, source, checked=True).between(start, end)
        df = build_report_rows(register, rules)
        return ReportData(
            df if look_back_days is None else report_store.unsent(df, run_date, start)
        )

    watermark = _deliver_with_retries(
        report_store, source, run_date, build_report, workbook
    )
    return report_store.read(run_date) if watermark else REPORT.empty(spark)


def query_file_weekly_delivery(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_date: date | str = RUN_DATE,
    query_file: str | None = None,
) -> DataFrame:
    """Run the weekly job from a query file. The default selects all new cases with an address.

    The watermark is bound to ``:date_from`` and the previous Sunday to ``:date_to``. Results are
    exported to Excel with the query's row order and column names, and the latest date in the
    ``Sagsdato`` column becomes the new watermark. Otherwise behaves like ``weekly_report_run``.

    Returns the rows read back from the workbooks, with ``Sagsdato`` renamed to ``case_date``, plus
    ``n_rows`` (the notification's row count) and ``next_watermark``.
    """
    run_date = as_date(run_date)
    report_store = ReportStore(spark, output or new_temp_path(spark, "weekly"))

    def build_report(start: date, end: date, validate: bool = True) -> ReportData:
        query = QueryFile.read(spark, source, query_file, EXAMPLE_QUERY, validate)
        return ReportData.of_query(query.run(start, end))

    watermark = _deliver_with_retries(
        report_store, source, run_date, build_report, workbook=True
    )
    if notification := watermark and report_store.notice(run_date):
        path = report_store.folder(run_date).current()
        schema = spark.read.parquet(REPORT.path(path)).schema
        df = read_workbooks(spark, f"{path}/workbook", schema)
    else:
        df = build_report(run_date, run_date, validate=False).shown().limit(0)
    return df.withColumnRenamed(DATE_HEADER, "case_date").select(
        "*",
        F.lit(notification["n_cases"] if notification else 0)
        .cast("bigint")
        .alias("n_rows"),
        date_literal(watermark).alias("next_watermark"),
    )


def weekly_run_summary(
    spark: SparkSession, source: str, run_date: date | str = RUN_DATE
) -> DataFrame:
    """Summarize a dry run: date range, row count, next watermark, ISO weeks and report name."""
    run_date = as_date(run_date)
    date_from = _try_read_watermark(JOB_CONSTANTS.read(spark, source))
    if date_from is None:
        return summarize_run(REPORT.empty(spark), run_date, None)
    register = Register.read(spark, source).between(
        date_from, get_previous_sunday(run_date)
    )
    return summarize_run(
        build_report_rows(register, RuleSet.read(spark, source)), run_date, date_from
    )


def watermark_upsert(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_date: date | str = RUN_DATE,
) -> DataFrame:
    """Upsert the watermark as a run would, without publishing, and return the stored constants."""
    output = output or new_temp_path(spark, "constants")
    constants = ConstantsStore(JOB_CONSTANTS.read(spark, source), output)
    if date_from := _try_read_watermark(constants.read()):
        register = Register.read(spark, source).between(
            date_from, get_previous_sunday(as_date(run_date))
        )
        reportable = build_case_facts(register, RuleSet.read(spark, source)).where(
            "reportable"
        )
        if max_case_date := reportable.selectExpr("date(max(case_ts))").first()[0]:
            constants.advance_watermark(max_case_date)
    constants.create()
    return constants.read()


def weekly_runs_with_restart(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_dates: Sequence[date | str] = CATCH_UP_DATES,
    stopped_dates: Sequence[date | str] = CATCH_UP_DATES[1:2],
) -> DataFrame:
    """Execute consecutive runs that share a watermark and return the union of their reports.

    Exclusion rules are applied to the register once for all runs. To simulate crash recovery, runs
    in ``stopped_dates`` stop between writing the report and storing the watermark, then restart.
    """
    run_dates, output = sorted(map(as_date, run_dates)), output or new_temp_path(
        spark, "weekly"
    )
    constants = ConstantsStore(JOB_CONSTANTS.empty(spark), output)
    date_from = constants.watermark_of_run(run_dates[0])
    register = Register.read(spark, source).between(
        date_from, get_previous_sunday(run_dates[-1])
    )
    listings = materialize(
        build_listings(register, RuleSet.read(spark, source)).drop("case_id")
    )

    def build_report(start: date, end: date) -> ReportData:
        return ReportData(
            listings.where(in_range(start, end)).selectExpr(*REPORT.columns).distinct()
        )

    report_store = ReportStore(spark, output)
    runner = WeeklyReportRunner(report_store, constants, build_report, workbook=False)
    for run_date in run_dates:
        if run_date in map(as_date, stopped_dates):
            runner.publish(run_date)
        runner.run(run_date)
    return union_by_name(
        report_store.read(day).select(date_literal(day).alias("run_date"), "*")
        for day in run_dates
    )


def _deliver_with_retries(
    report_store: ReportStore,
    source: str,
    run_date: date,
    build_report: Callable[[date, date], ReportData],
    workbook: bool,
) -> date | None:
    """Execute one run with retries. Return the resulting watermark, or None if it is malformed."""

    def run_once() -> date:
        initial = JOB_CONSTANTS.read(report_store.spark, source)
        constants = ConstantsStore(initial, report_store.output, written_date)
        WeeklyReportRunner(report_store, constants, build_report, workbook).run(
            run_date
        )
        return read_watermark(constants.read(), written_date)

    try:
        return run_with_retries(run_once)
    except MalformedWatermarkError:
        return None


def _try_read_watermark(constants: DataFrame) -> date | None:
    try:
        return read_watermark(constants)
    except MalformedWatermarkError as error:
        log.error("%s", error)
        return None
