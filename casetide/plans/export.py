"""Export the report as delimited text, Excel workbooks or weekly Parquet partitions."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casetide.defaults import FIRST_DAY, REPORT_END
from casetide.functions.dates import as_date, cutoff_sunday, date_literal, date_of
from casetide.functions.text import display_address, display_length, display_width
from casetide.operators.frames import union_by_name
from casetide.operators.rules import RuleSet, any_of
from casetide.operators.screening import (
    REPORT,
    REPORT_HEADERS,
    REPORT_ORDER,
    build_case_facts,
    is_info_reportable,
    build_listings,
    build_report_rows,
)
from casetide.runs import BusinessRuleError
from casetide.sources.commits import DELTA, FULL, VersionedFolder
from casetide.sources.delimited import ROWS_PER_FILE, read_delimited, write_delimited
from casetide.sources.folders import materialize, new_temp_path
from casetide.sources.register import Register
from casetide.sources.tables import Table
from casetide.sources.workbook import ROWS_PER_WORKBOOK, write_workbooks

SHEET_NAME = "Byggesager"
DATE_HEADER = REPORT_HEADERS["case_date"]

WEEKLY_REPORTS = Table("weekly_reports", {"date_to": "date", **REPORT.columns})


@dataclass(frozen=True)
class ReportData:
    """Report data to export. ``rows`` has the output columns, ``case_date`` and the ``order`` keys.

    ``columns`` lists the output columns, which are renamed to ``names`` in a table and to
    ``headers`` in a workbook.
    """

    rows: DataFrame
    columns: Sequence[str] = tuple(REPORT_HEADERS)
    names: Sequence[str] = tuple(REPORT_HEADERS)
    headers: Sequence[str] = tuple(REPORT_HEADERS.values())
    order: Sequence[str] = REPORT_ORDER

    @classmethod
    def of_query(cls, query_df: DataFrame) -> Self:
        """Wrap a query result, preserving its headers and row order. Requires the date column."""
        lowercase_headers = [header.lower() for header in query_df.columns]
        if DATE_HEADER.lower() not in lowercase_headers or len(
            set(lowercase_headers)
        ) < len(lowercase_headers):
            raise BusinessRuleError(
                f"The query needs a column {DATE_HEADER}, and no name twice"
            )
        columns = [f"column{index}" for index in range(len(lowercase_headers))]
        case_date = F.col(
            columns[lowercase_headers.index(DATE_HEADER.lower())]
        ).try_cast("date")
        extra_columns = {
            "case_date": case_date,
            "place": F.monotonically_increasing_id(),
        }
        report_df = query_df.toDF(*columns).withColumns(extra_columns)
        return cls(report_df, columns, query_df.columns, query_df.columns, ["place"])

    def stored(self) -> Self:
        """Return a copy with the rows materialized, so that all outputs are consistent."""
        return replace(self, rows=materialize(self.rows))

    def shown(self) -> DataFrame:
        """Return the sorted rows with only the output columns, renamed to ``names``."""
        return self.rows.orderBy(*self.order).select(*self.columns).toDF(*self.names)

    def write_workbooks(
        self, path: str, name: str, rows_per_file: int = ROWS_PER_WORKBOOK
    ) -> list[str]:
        """Write materialized rows in order with auto-fitted columns, and return the file names."""
        widths = (
            display_width(F.max(display_length(F.col(column))), header)
            for column, header in zip(self.columns, self.headers)
        )
        n_rows, *widths = self.rows.agg(F.count("*"), *widths).first()
        # Range partition boundaries are sampled, so leave headroom below the per-file row limit.
        n_files = (
            1 if n_rows <= rows_per_file else math.ceil(n_rows / rows_per_file * 1.25)
        )
        partitioned_df = self.rows.repartitionByRange(n_files, *self.order)
        output_df = partitioned_df.sortWithinPartitions(*self.order).select(
            *self.columns
        )
        return write_workbooks(
            output_df.toDF(*self.headers), path, name, SHEET_NAME, widths, rows_per_file
        )


def report_file_export(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    date_from: date | str = FIRST_DAY,
    date_to: date | str = REPORT_END,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Write the report as delimited text files, and return their rows with ``line_no``.

    The files have a header row and day-first dates. They are sorted by date and then by the other
    columns, so the output is deterministic. Each export replaces the previous one.
    """
    register = Register.read(spark, source).between(date_from, date_to)
    report_df = build_report_rows(register, RuleSet.read(spark, source)).orderBy(
        *REPORT_ORDER
    )
    output_df = report_df.withColumn(
        "case_date", F.date_format("case_date", "dd-MM-yyyy")
    )
    output_df = output_df.withColumnsRenamed(REPORT_HEADERS)
    folder = VersionedFolder(
        spark, f"{output or new_temp_path(spark, 'export')}/report_files"
    )
    with folder.new_version() as path:
        write_delimited(output_df, path, rows_per_file)
    return read_delimited(spark, path, output_df.schema).toDF(
        "line_no", *REPORT.columns
    )


def report_workbook_export(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    date_from: date | str = FIRST_DAY,
    date_to: date | str = REPORT_END,
    rows_per_file: int = ROWS_PER_WORKBOOK,
) -> DataFrame:
    """Write the report as Excel workbooks, and return the file names and sizes.

    Each export replaces the previous one. An empty report produces no files.
    """
    register = Register.read(spark, source).between(date_from, date_to)
    report = ReportData(
        build_report_rows(register, RuleSet.read(spark, source))
    ).stored()
    folder = VersionedFolder(
        spark, f"{output or new_temp_path(spark, 'export')}/report_workbooks"
    )
    with folder.new_version() as path:
        report.write_workbooks(
            path, f"{SHEET_NAME} {date_from} - {date_to}", rows_per_file
        )
    files_df = spark.read.format("binaryFile").load(path)
    return files_df.selectExpr(
        "substring_index(path, '/', -1) AS file_name", "length AS n_bytes"
    )


def report_column_widths(
    spark: SparkSession,
    source: str,
    date_from: date | str = FIRST_DAY,
    date_to: date | str = REPORT_END,
) -> DataFrame:
    """Return each report column's required width in characters, or no rows for an empty report.

    String lengths are computed during the scan, so only the lengths are shuffled.
    """
    rules = RuleSet.read(spark, source)
    is_reportable = is_info_reportable(rules)
    lengths_df = build_case_facts(
        Register.read(spark, source).between(date_from, date_to),
        rules,
        of_cases={
            "case_no": display_length(F.trim("case_no")),
            "case_date": display_length(date_of("case_ts")),
            "title": display_length(F.trim("title")),
        },
        of_info={
            "case_type": F.when(is_reportable, display_length(F.trim("case_type"))),
            "address": F.when(
                is_reportable, display_length(display_address(F.col("address")))
            ),
        },
    )
    widths = (
        F.struct(F.lit(ordinal), F.lit(header), display_width(F.max(name), header))
        for ordinal, (name, header) in enumerate(REPORT_HEADERS.items())
    )
    return (
        lengths_df.where("reportable")
        .agg(F.when(F.count("*") > 0, F.array(*widths)).alias("widths"))
        .selectExpr("inline(widths) AS (ordinal, header, width)")
    )


def report_backfill(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    first_week: date | str | None = None,
    last_week: date | str | None = None,
) -> DataFrame:
    """Backfill the weekly reports in one pass, partitioned by week, and return all stored weeks.

    Each week is keyed by ``date_to`` and ends at 00:00 on that Sunday. With ``first_week`` and
    ``last_week``, only the weeks ending in that range are replaced. The watermark is not updated.
    """
    register = Register.read(spark, source).dated()
    rules = RuleSet.read(spark, source)
    label, week_filter = "", F.lit(True)
    if first_week or last_week:
        week = timedelta(days=7)
        start_date = as_date(first_week or date.min + week)
        end_date = as_date(last_week or date.max)
        register = register.between(start_date - week, end_date)
        label = f"{start_date}_{end_date}"
        week_filter = _in_backfill_range(label)
    report_df = build_listings(register, rules).withColumn(
        "date_to", cutoff_sunday(F.col("case_ts"))
    )
    report_df = (
        report_df.where(week_filter).selectExpr(*WEEKLY_REPORTS.columns).distinct()
    )

    output = output or new_temp_path(spark, "backfill")
    folder = VersionedFolder(spark, f"{output}/{WEEKLY_REPORTS.name}")
    with folder.new_version(label, DELTA if label else FULL) as path:
        # The sort range-partitions the data: small weeks get one file each and large ones are split.
        report_df.orderBy("date_to", *REPORT_ORDER).write.partitionBy(
            "date_to"
        ).parquet(path)
    return read_backfill(spark, output)


def read_backfill(spark: SparkSession, output: str) -> DataFrame:
    """Read each week stored by :func:`report_backfill` from the latest backfill that covers it."""
    dfs = [WEEKLY_REPORTS.empty(spark)]
    superseded_ranges = []
    for version in reversed(
        VersionedFolder(spark, f"{output}/{WEEKLY_REPORTS.name}").versions()
    ):
        version_df = spark.read.schema(WEEKLY_REPORTS.schema).parquet(version.path)
        dfs.append(version_df.where(~any_of(superseded_ranges)))
        if version.kind == FULL:
            break
        superseded_ranges.append(_in_backfill_range(version.label))
    return union_by_name(dfs)


def _in_backfill_range(label: str) -> Column:
    return F.col("date_to").between(
        *(date_literal(as_date(bound)) for bound in label.split("_"))
    )
