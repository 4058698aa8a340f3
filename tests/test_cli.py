"""Tests that the CLI exposes every job and its parameters."""

import inspect
import os
import subprocess
import sys
from dataclasses import asdict
from datetime import date
from pathlib import Path

import pytest

from casetide.cli import OPTIONS, build_parser, main
from casetide.jobs import JOBS
from casetide.operators.rules import Rule
from tests.support import case, collect_sorted_column, info


def test_cli_exposes_all_jobs_and_parameters():
    parameters = {
        name for job in JOBS.values() for name in inspect.signature(job).parameters
    }
    assert parameters - set(OPTIONS) == {"spark", "source", "rules", "pace"}
    assert all(name in build_parser().format_help() for name in JOBS)


def test_run_date_defaults_to_today_and_output_is_required():
    args = build_parser().parse_args(
        ["weekly_report_run", "tables", "--output", "reports"]
    )
    assert args.run_date == date.today()
    with pytest.raises(SystemExit):
        build_parser().parse_args(["weekly_report_run", "tables"])


def test_result_is_printed_or_saved(spark, make_source, output, tmp_path, capsys):
    source = make_source(cases=[case("B100")], case_info=[info("B100")])
    main(["weekly_report_run", source, "--output", output, "--run-date", "2024-06-10"])
    assert "B100" in capsys.readouterr().out
    save_path = str(tmp_path / "saved")
    main(["stream_case_report", source, "--output", output, "--save", save_path])
    assert collect_sorted_column(spark.read.parquet(save_path), "case_no") == ["B100"]


def test_weekly_run_supports_stored_rules_and_ignore_case(
    spark, make_source, output, tmp_path
):
    source = make_source(
        cases=[case("a", title="SKUR"), case("b", title="testsag")],
        case_info=map(info, "ab"),
        exclusion_rules=[asdict(Rule("title", "Skur", rule_id=1))],
    )
    save_path = str(tmp_path / "saved")
    flags = ["--stored-rules", "--ignore-case"]
    main(["weekly_report_run", source, "--output", output, "--save", save_path, *flags])
    assert collect_sorted_column(spark.read.parquet(save_path), "case_no") == ["b"]


def test_process_exit_keeps_output_and_removes_own_intermediate_tables(
    make_source, tmp_path
):
    source = make_source(cases=[case("a")], case_info=[info("a")])
    shared = tmp_path / "shared"
    (shared / "step-of-another-run").mkdir(parents=True)
    # Capturing output reads until EOF, so this also waits for the JVM, which exits after Python.
    subprocess.run(
        [
            sys.executable,
            "-m",
            "casetide",
            "weekly_report_run",
            source,
            "--output",
            shared / "out",
        ],
        env=os.environ
        | {"PYSPARK_SUBMIT_ARGS": f"-c spark.checkpoint.dir={shared} pyspark-shell"},
        cwd=Path(__file__).parents[1],
        capture_output=True,
        check=True,
        timeout=300,
    )
    assert [folder.name for folder in shared.glob("step-*")] == ["step-of-another-run"]
    assert list(shared.glob("out/reports/*/*/notice.json"))
