"""Publish weekly reports, ordering the writes so that a run is safe to interrupt at any point."""

import json
import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from casetide.functions.dates import (
    date_literal,
    report_name,
    run_labels,
    get_previous_sunday,
)
from casetide.operators.frames import alias_columns, union_by_name
from casetide.operators.screening import REPORT
from casetide.plans.export import ReportData
from casetide.runs import ROWS_FOUND, UPLOAD_DONE
from casetide.session import run_in_parallel
from casetide.sources.commits import VersionedFolder
from casetide.sources.constants import ConstantsStore
from casetide.sources.folders import SharedPath

NOTIFICATION_TEMPLATE = "Nye byggesager i uge {iso_week_current}: {n_cases}."

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReportStore:
    """Reports stored in an output folder, which also serve as the delivery history."""

    spark: SparkSession
    output: str

    def folder(self, run_date: date) -> VersionedFolder:
        return VersionedFolder(
            self.spark, f"{self.output}/reports/{_report_file_stem(run_date)}"
        )

    def read(self, run_date: date) -> DataFrame:
        """Read a run's report with the standard schema, or return an empty DataFrame if missing."""
        path = self.folder(run_date).current()
        return REPORT.read(self.spark, path) if path else REPORT.empty(self.spark)

    def notice(self, run_date: date) -> dict | None:
        """Return a run's notification payload, or None if it wrote none."""
        path = self.folder(run_date).current()
        return path and json.loads(
            SharedPath(self.spark, f"{path}/notice.json").read_text()
        )

    def unsent(self, df: DataFrame, run_date: date, date_from: date) -> DataFrame:
        """Exclude rows dated ``date_from`` or later that another run sent. A rerun resends its own.

        Only reports from runs after that date are read, since no others can contain such rows.
        """
        folders = SharedPath(
            self.spark, f"{self.output}/reports/{'[0-9]' * 8} *"
        ).matches()
        report_dates = {
            date.fromisoformat(folder.rpartition("/")[2][:8]) for folder in folders
        }
        sent_dfs = [
            self.read(day) for day in report_dates - {run_date} if day > date_from
        ]
        in_date_range = F.col("case_date") >= date_literal(date_from)
        return (
            df.subtract(union_by_name(sent_dfs).where(in_date_range))
            if sent_dfs
            else df
        )


@dataclass(frozen=True)
class WeeklyReportRunner:
    """Publishes weekly reports to ``reports`` and tracks progress between runs with a watermark.

    ``listing_between`` returns the report data for a date range. If ``workbook`` is true, each
    report is also exported to Excel.
    """

    reports: ReportStore
    constants: ConstantsStore
    listing_between: Callable[[date, date], ReportData]
    workbook: bool

    def run(self, run_date: date) -> None:
        """Publish a run's report before advancing the watermark, so that no case is skipped."""
        if max_case_date := self.publish(run_date):
            self.constants.advance_watermark(max_case_date, run_date)

    def publish(self, run_date: date) -> date | None:
        """Write the report and its notification if there are rows, and return the latest case date.

        A rerun starts from the same watermark as the original run and replaces its report.
        """
        spark = self.reports.spark
        date_from = self.constants.watermark_of_run(run_date)
        report = self.listing_between(date_from, get_previous_sunday(run_date)).stored()
        summary = summarize_run(report.rows, run_date, date_from).first()
        log.info("%s %d", ROWS_FOUND, summary.n_cases)
        if summary.n_cases:
            with self.reports.folder(run_date).new_version() as path:
                writers = [lambda: report.shown().write.parquet(REPORT.path(path))]
                if self.workbook:
                    folder = f"{path}/workbook"
                    name = _report_file_stem(run_date)
                    writers.append(lambda: report.write_workbooks(folder, name))
                workbooks = (
                    run_in_parallel(spark, lambda write: write(), writers)[-1] or []
                )
                SharedPath(spark, f"{path}/notice.json").write_text(
                    _build_notification(summary, workbooks)
                )
            log.info(UPLOAD_DONE)
        return summary.max_case_date


def summarize_run(
    report_df: DataFrame, run_date: date, date_from: date | None
) -> DataFrame:
    """Return a single-row summary of a run and its report rows."""
    totals_df = report_df.agg(
        F.count("*").alias("n_cases"), F.max("case_date").alias("max_case_date")
    )
    return totals_df.select(
        date_literal(run_date).alias("run_date"),
        date_literal(date_from).alias("date_from"),
        date_literal(get_previous_sunday(run_date)).alias("date_to"),
        "*",
        *alias_columns(run_labels(date_literal(run_date))),
    )


def _report_file_stem(run_date: date) -> str:
    return report_name(run_date).removesuffix(".xlsx")


def _build_notification(summary: Row, workbooks: list[str]) -> str:
    """Build the JSON payload for a downstream mailer: run summary, file names and message text."""
    payload = summary.asDict() | {"workbooks": workbooks}
    return json.dumps(
        {**payload, "text": NOTIFICATION_TEMPLATE.format(**payload)},
        default=str,
        indent=2,
    )
