"""Tests for the report files exported to recipients. The edge-case strings are synthetic."""

import csv
import re
from collections import Counter
from datetime import date, datetime, timedelta
from pathlib import Path

from casetide.operators.screening import REPORT_HEADERS
from casetide.plans.export import (
    report_backfill,
    report_file_export,
    report_workbook_export,
)
from casetide.plans.export_sql import REPORT_COLUMN_WIDTHS, REPORT_FILE_EXPORT
from casetide.plans.weekly import query_file_weekly_delivery
from tests.support import (
    add_rows,
    assert_matches_sql,
    case,
    collect_sorted_column,
    info,
    part,
    query,
    collect_row_counts,
    write_source,
)

HEADERS = list(REPORT_HEADERS.values())
EDGE_CASE_TEXTS = [
    "",
    '"',
    '""',
    "\\",
    '\\"',
    ";",
    "a\rb",
    "a\r\nb",
    "\n",
    "#",
    "\0",
    "\ufeffa",
    "\x0b",
]
EDGE_CASE_TEXTS += ["<a & b>", "&lt;", "_x0041_", "=1+1", "Sagsnummer", "😀" * 9_000]


def odd_register(make_source):
    texts_by_id = dict(zip("abcdefghijklmnopqrstuvwxyz", [*EDGE_CASE_TEXTS, None]))
    return make_source(
        cases=[
            case(case_id, case_no=text, title=text or "")
            for case_id, text in texts_by_id.items()
        ],
        case_info=[
            info(case_id, f" {text}. ") for case_id, text in texts_by_id.items()
        ],
    )


def read_sheet_rows(workbook: Path) -> list[tuple]:
    def parse_cell(cell):
        if (date_serial := cell.findtext("{*}v")) is not None:
            return f"{date(1899, 12, 30) + timedelta(days=int(date_serial)):%d-%m-%Y}"
        text = cell.findtext("{*}is/{*}t")
        return text and re.sub(
            "_x([0-9A-F]{4})_", lambda match: chr(int(match[1], 16)), text
        )

    return [
        tuple(map(parse_cell, row))
        for row in part(workbook, "sheet").iterfind(".//{*}row")
    ]


def test_csv_part_files_have_headers_and_preserve_row_order(spark, awkward, output):
    exported_df = report_file_export(spark, awkward, output, rows_per_file=40)
    assert_matches_sql(exported_df, awkward, REPORT_FILE_EXPORT)
    files = sorted(Path(output).rglob("part-*.csv"))
    assert len(files) > 3
    titles = []
    for file in files:
        with file.open(encoding="utf-8", newline="") as handle:
            header, *rows = csv.reader(handle, delimiter=";")
        assert header == HEADERS
        titles += [row[-1] for row in rows]
    assert titles == [row.title for row in exported_df.orderBy("line_no").collect()]


def test_csv_export_preserves_edge_case_text_and_overwrites_on_rerun(
    spark, make_source, output
):
    source = odd_register(make_source)
    df = report_file_export(spark, source, output).select("case_no", "address", "title")
    assert collect_row_counts(df) == Counter(
        (text, f" {text}. ", text or "") for text in [*EDGE_CASE_TEXTS, None]
    )
    assert report_file_export(spark, source, output, date_to="2021-01-01").isEmpty()


def test_workbook_export_writes_ordered_tables_with_autofit_columns(
    spark, awkward, output
):
    manifest_df = report_workbook_export(spark, awkward, output, rows_per_file=60)
    files = sorted(Path(output).rglob("B*.xlsx"))
    assert (
        collect_sorted_column(manifest_df, "file_name") == [file.name for file in files]
        and len(files) > 2
    )
    widths = [width for *_, width in sorted(query(awkward, REPORT_COLUMN_WIDTHS))]
    actual = []
    for file in files:
        header, *rows = read_sheet_rows(file)
        assert list(header) == HEADERS and len(rows) <= 60
        assert part(file, "table").get("ref") == f"A1:E{len(rows) + 1}"
        assert [
            int(col.get("width")) for col in part(file, "sheet").find("{*}cols")
        ] == widths
        actual += rows
    assert actual == [row[1:] for row in sorted(query(awkward, REPORT_FILE_EXPORT))]


def test_workbook_export_preserves_edge_case_text(spark, make_source, output):
    report_workbook_export(spark, odd_register(make_source), output)
    (file,) = Path(output).rglob("B*.xlsx")
    assert {row[0] for row in read_sheet_rows(file)[1:]} == {*EDGE_CASE_TEXTS, None}


def test_workbook_round_trips_edge_case_text_up_to_cell_length_limit(
    spark, make_source
):
    source = odd_register(make_source)
    add_rows(source, "cases", [case("long", case_no="😀" + "<" * 40_000)])
    add_rows(source, "case_info", [info("long")])
    actual = {
        row.case_no for row in query_file_weekly_delivery(spark, source).collect()
    }
    assert actual == {*EDGE_CASE_TEXTS, None, "😀" + "<" * 32_765} - {""}


def test_empty_report_produces_no_workbook(spark, empty):
    assert report_workbook_export(spark, empty).isEmpty()


def test_backfill_overwrites_only_requested_week_partitions(spark, tmp_path, output):
    def write_register(name, days):
        timestamps = {f"{name} {day:02d}": datetime(2024, 6, day) for day in days}
        cases = map(case, timestamps, timestamps.values())
        info_rows = map(info, timestamps)
        return write_source(tmp_path / name, cases=cases, case_info=info_rows)

    report_backfill(spark, write_register("old", [2, 3, 12, 17]), output)
    assert len(list(Path(output).glob("weekly_reports/*/date_to=*"))) == 4
    weekly_df = report_backfill(
        spark, write_register("new", [2, 4, 17]), output, "2024-06-09", "2024-06-16"
    )
    assert collect_sorted_column(weekly_df, "case_no") == ["new 04", "old 02", "old 17"]
    weekly_df = report_backfill(spark, write_register("last", [5]), output)
    assert collect_sorted_column(weekly_df, "case_no") == ["last 05"]
