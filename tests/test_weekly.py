"""Tests for the weekly run's outputs, watermark updates and failure recovery."""

import json
import logging
from datetime import date, datetime
from pathlib import Path

import pytest

from casetide.functions.dates import written_date
from casetide.plans.logs import process_freshness, run_log_outcomes
from casetide.plans.weekly import (
    query_file_weekly_delivery,
    watermark_upsert,
    weekly_report_run,
    weekly_run_summary,
    weekly_runs_with_restart,
)
from casetide.plans.weekly_sql import WEEKLY_REPORT_RUN
from casetide.runs import BusinessRuleError
from casetide.sources.constants import DEFAULT_WATERMARK, read_watermark
from casetide.sources.tables import JOB_CONSTANTS, REGISTER_TABLES
from casetide.sources.versions import StoredTable
from tests.awkward import generate_edge_case_tables
from tests.support import (
    NOON,
    add_rows,
    assert_matches_sql,
    case,
    collect_sorted_column,
    failing_commits,
    list_files,
    info,
    part,
    collect_row_counts,
)

DAYS = {"old": 1, "first": 5, "second": 7, "next week": 12}


@pytest.fixture
def register(make_source):
    def make_register(*watermarks):
        return make_source(
            cases=[
                case(case_id, datetime(2024, 6, day, 9))
                for case_id, day in DAYS.items()
            ],
            case_info=map(info, [*DAYS, "late"]),
            job_constants=[{"constant_name": "other", "constant_value": None}]
            + [
                {"constant_name": "report_watermark", "constant_value": value}
                for value in watermarks
            ],
        )

    return make_register


def read_stored_watermark(spark, output):
    return read_watermark(StoredTable(spark, output, JOB_CONSTANTS).read())


def test_next_run_resumes_from_inclusive_watermark(spark, register, output):
    source = register("2024-06-03")
    first_df = weekly_report_run(spark, source, output, "2024-06-10")
    assert [row.case_no for row in first_df.collect()] == ["first", "second"]
    assert read_stored_watermark(spark, output) == date(2024, 6, 7)

    name = "20240610 Byggesager fra uge 23 2024"
    folder = Path(output, "reports", name)
    (notice,) = (json.loads(file.read_text()) for file in folder.glob("*/notice.json"))
    assert (notice["n_cases"], notice["iso_week_current"]) == (2, 24)
    assert [file.name for file in folder.glob("*/workbook/2*")] == [f"{name}.xlsx"]
    assert notice["workbooks"] == [notice["report_name"]] == [f"{name}.xlsx"]

    second_df = weekly_report_run(spark, source, output, "2024-06-17")
    assert collect_sorted_column(second_df, "case_no") == ["next week", "second"]


def test_rerunning_past_date_overwrites_report_and_preserves_watermark(
    spark, register, output
):
    source = register("2024-06-03")
    for run_date in ("2024-06-10", "2024-06-17"):
        weekly_report_run(spark, source, output, run_date)
    add_rows(source, "cases", [case("late", datetime(2024, 6, 4))])
    rerun_df = weekly_report_run(spark, source, output, "2024-06-10")
    assert collect_sorted_column(rerun_df, "case_no") == ["first", "late", "second"]
    assert read_stored_watermark(spark, output) == date(2024, 6, 12)


def test_lookback_includes_late_case_without_duplicates(spark, register, output):
    def run_report(run_date):
        report_df = weekly_report_run(spark, source, output, run_date, look_back_days=3)
        return collect_sorted_column(report_df, "case_no")

    source = register("2024-06-05")
    with failing_commits("job_constants", times=1), failing_commits("reports", times=1):
        assert run_report("2024-06-10") == ["first", "second"]
    add_rows(source, "cases", [case("late", datetime(2024, 6, 4))])
    assert run_report("2024-06-17") == ["late", "next week"]
    assert run_report("2024-06-10") == ["first", "second"]
    assert run_report("2024-06-24") == []


def test_enabling_lookback_does_not_redeliver_rows(spark, register, output):
    source = register("2024-06-01")
    with failing_commits("job_constants", times=2):
        weekly_report_run(spark, source, output, "2024-06-10")
    add_rows(source, "cases", [case("late", datetime(2024, 6, 4))])
    report_df = weekly_report_run(
        spark, source, output, "2024-06-17", look_back_days=28
    )
    assert collect_sorted_column(report_df, "case_no") == ["late", "next week"]


@pytest.mark.parametrize(
    "text",
    [
        "2024-06-05T23:30:00-05:00",
        "2024-06-05 12:00",
        "20240605",
        "2024-W23-3",
        "2024W233T01",
    ],
)
def test_parses_iso_watermark_formats(text):
    assert written_date(text) == date(2024, 6, 5)


@pytest.mark.parametrize(
    "text", ["", "2024-06-05T", "2024-06-05_12", "2024-06-05 25:00", "2024-W54"]
)
def test_rejects_malformed_watermarks(text):
    with pytest.raises(ValueError):
        written_date(text)


def test_run_truncates_watermark_to_midnight(spark, register):
    source = register("2024-W23-3T18:00")
    assert_matches_sql(
        report_df := weekly_report_run(spark, source), source, WEEKLY_REPORT_RUN
    )
    assert collect_sorted_column(report_df, "case_no") == [
        "first",
        "next week",
        "second",
    ]


def test_delivers_weekly_report_from_custom_query_file(
    spark, register, output, tmp_path
):
    source = register("2024-06-03")
    query_file = tmp_path / "own.sql"
    query_file.write_text(
        """SELECT case_no AS `Nr. (sag)`, length(case_no) / 2 AS half, case_no > 'g' AS late,
            case_ts AS SAGSDATO, DATE '1900-01-01' AS since
        FROM cases WHERE case_ts BETWEEN :date_from AND :date_to ORDER BY case_no DESC"""
    )

    def deliver(run_date):
        return query_file_weekly_delivery(
            spark, source, output, run_date, str(query_file)
        )

    with failing_commits("job_constants", times=1):
        first_run_rows = sorted(deliver("2024-06-10").collect())
    common_values = date(1900, 1, 1), 2, date(2024, 6, 7)
    assert first_run_rows == [
        ("first", 2.5, False, datetime(2024, 6, 5, 9), *common_values),
        ("second", 3.0, True, datetime(2024, 6, 7, 9), *common_values),
    ]
    deliver("2024-06-17")
    (workbook,) = Path(output).rglob("20240617 Byggesager fra uge 24 2024.xlsx")
    header, *rows = (
        [*row.itertext()] for row in part(workbook, "sheet").iterfind(".//{*}row")
    )
    assert header == ["Nr. (sag)", "half", "late", "SAGSDATO", "since"]
    assert [row[0] for row in rows] == ["second", "next week"]

    query_file.write_text("SELECT case_no FROM cases")
    with pytest.raises(BusinessRuleError, match="Sagsdato"):
        deliver("2024-06-24")
    assert read_stored_watermark(spark, output) == date(2024, 6, 12)


def test_empty_run_writes_no_output(spark, register, output):
    assert weekly_report_run(
        spark, register("2024-06-13"), output, "2024-06-24"
    ).isEmpty()
    assert not list_files(output)


def test_malformed_watermark_logs_error_and_skips_writes(
    spark, register, output, caplog
):
    source = register("03/06/2024")
    with caplog.at_level(logging.INFO, "casetide"):
        assert weekly_report_run(spark, source, output).isEmpty()
    assert [(record.levelname, record.message[:24]) for record in caplog.records] == [
        ("INFO", "Run started"),
        ("ERROR", "Rule broken: Malformed r"),
        ("INFO", "Run ended"),
    ]
    assert not list_files(output)
    summary = weekly_run_summary(spark, source).first()
    assert (summary.date_from, summary.n_cases, summary.max_case_date) == (
        None,
        0,
        None,
    )
    assert (
        dict(watermark_upsert(spark, source).collect())["report_watermark"]
        == "03/06/2024"
    )


@pytest.mark.parametrize("failing_table", ["reports", "job_constants"])
def test_third_attempt_succeeds_without_duplicates(
    spark, register, output, failing_table
):
    with failing_commits(failing_table, times=2):
        report_df = weekly_report_run(
            spark, register("2024-06-03"), output, "2024-06-10"
        )
    assert collect_sorted_column(report_df, "case_no") == ["first", "second"]
    assert read_stored_watermark(spark, output) == date(2024, 6, 7)


def test_log_jobs_parse_weekly_run_logs(spark, register, output, caplog):
    source = register("2024-06-03")
    with caplog.at_level(logging.INFO, "casetide"), failing_commits("reports", times=1):
        weekly_report_run(spark, source, output, "2024-06-10")
    lines = (
        {"log_id": log_id, "process_name": "weekly", "log_ts": NOON, "message": message}
        for log_id, message in enumerate(caplog.messages)
    )
    add_rows(source, "run_logs", lines)
    assert run_log_outcomes(spark, source).collect() == [(0, "weekly", 1, "ok", 0, 2)]
    assert process_freshness(spark, source).first().watermark == date(2024, 6, 7)


def test_run_reads_database_with_custom_table_and_column_names(
    spark, awkward, database_with, make_source, tmp_path
):
    lines = [
        f'url = "{database_with(awkward, prefix="own_")}"',
        "connections = 3",
        "[tables]",
    ]
    for table in REGISTER_TABLES:
        columns = ", ".join(f"own_{name} AS {name}" for name in table.columns)
        lines.append(f'{table.name} = "SELECT {columns} FROM own_{table.name}"')
    config_path = tmp_path / "database.toml"
    config_path.write_text("\n".join(lines))
    constants_source = make_source(
        job_constants=generate_edge_case_tables()["job_constants"]
    )
    report_df = weekly_report_run(spark, constants_source, database=str(config_path))
    assert_matches_sql(report_df, awkward, WEEKLY_REPORT_RUN)


def test_exhausted_retries_raise_and_preserve_watermark(spark, register, output):
    with failing_commits("reports", times=3), pytest.raises(OSError):
        weekly_report_run(spark, register(), output, "2024-06-10")
    assert read_stored_watermark(spark, output) == DEFAULT_WATERMARK


@pytest.mark.parametrize("stored", [(), (None,), ("2024-06-12",)])
def test_watermark_upsert_is_idempotent(spark, register, output, stored):
    source = register(*stored)
    for _ in range(2):
        constants_df = watermark_upsert(spark, source, output)
        assert sorted(constants_df.collect()) == [
            ("other", None),
            ("report_watermark", "2024-06-12"),
        ]


def test_failed_constants_commit_preserves_previous_watermark(spark, register, output):
    source = register()
    watermark_upsert(spark, source, output, "2024-06-10")
    with failing_commits("job_constants"), pytest.raises(OSError):
        watermark_upsert(spark, source, output, "2024-06-17")
    assert read_stored_watermark(spark, output) == date(2024, 6, 7)


def test_restarted_runs_match_uninterrupted_runs(spark, register):
    source = register()
    dates = ["2024-06-03", "2024-06-17"]
    baseline_df = weekly_runs_with_restart(
        spark, source, run_dates=dates, stopped_dates=[]
    )
    restarted_df = weekly_runs_with_restart(
        spark, source, run_dates=dates, stopped_dates=dates
    )
    assert collect_row_counts(restarted_df) == collect_row_counts(baseline_df)
    assert collect_sorted_column(baseline_df, "case_no") == [
        "first",
        "next week",
        "old",
        "old",
        "second",
    ]
