"""Check the report's filtering and cleaning rules on small inputs with known results."""

from datetime import date, datetime

import pytest

from casetide.operators import rules as rules_module
from casetide.operators.rules import RuleSet
from casetide.plans.query_file import query_file_run
from casetide.plans.report import case_report, case_report_ignore_case
from casetide.plans.report_sql import STANDARD_ROWS
from casetide.sources.register import Register
from tests.support import (
    assert_matches_sql,
    case,
    collect_sorted_column,
    field,
    info,
    get_query_plan,
)


def test_one_allowed_field_value_overrides_excluded_values(spark, make_source):
    field_values = {
        "none": [],
        "mixed": ["Aktindsigt", "Privat"],
        "empty text": [""],
        "barred": ["Aktindsigt", "Juridisk"],
        "null": [None],
    }
    source = make_source(
        cases=map(case, field_values),
        case_info=map(info, field_values),
        case_fields=[
            field(case_id, value)
            for case_id in field_values
            for value in field_values[case_id]
        ],
    )
    assert collect_sorted_column(case_report(spark, source), "case_no") == [
        "empty text",
        "mixed",
        "none",
    ]


def test_null_in_any_filter_column_excludes_case(spark, make_source):
    source = make_source(
        cases=[
            case("a", class_code=None),
            case("b", title=None),
            case("c"),
            case("d"),
            case("e"),
        ]
        + [case("f", None), case("kept", case_no=None)],
        case_info=[
            *map(info, ["a", "b", "f", "kept"]),
            info("c", None),
            info("d", case_type=None),
        ],
    )
    assert collect_sorted_column(case_report(spark, source), "case_no") == [None]


def test_date_range_ends_at_start_of_last_day(spark, make_source):
    timestamps = {
        "before": datetime(2024, 5, 31, 23, 59, 59),
        "first": datetime(2024, 6, 1),
        "last": datetime(2024, 6, 9),
        "after": datetime(2024, 6, 9, 0, 0, 0, 1),
    }
    source = make_source(
        cases=map(case, timestamps, timestamps.values()),
        case_info=map(info, timestamps),
    )
    report_df = case_report(spark, source, "2024-06-01", date(2024, 6, 9))
    assert [row.case_no for row in report_df.collect()] == ["first", "last"]


def test_report_cleans_only_spaces_and_deduplicates_rows(spark, make_source):
    source = make_source(
        cases=[case(case_id, case_no=" 7 ", title=" \tSkur\n ") for case_id in "ab"],
        case_info=[
            info(case_id, " a  b   c    d", case_type=" Hus ") for case_id in "ab"
        ],
    )
    expected = ("7", date(2024, 6, 5), "Hus", " a b  c  d", "\tSkur\n")
    assert case_report(spark, source).collect() == [expected]


def test_case_insensitive_report_ignores_trailing_but_not_leading_spaces(
    spark, make_source
):
    types = {
        "upper": "STIKPRØVEKONTROL",
        "trailing": "Aktindsigt ",
        "leading": " Aktindsigt",
    }
    source = make_source(
        cases=map(case, types),
        case_info=[info(case_id, case_type=types[case_id]) for case_id in types],
    )
    assert collect_sorted_column(case_report(spark, source), "case_no") == sorted(types)
    assert collect_sorted_column(case_report_ignore_case(spark, source), "case_no") == [
        "leading"
    ]


def test_report_sorts_by_date_and_pushes_down_filters(spark, sample):
    report_df = case_report(spark, sample)
    dates = [row.case_date for row in report_df.collect()]
    assert dates == sorted(dates)
    plan = get_query_plan(report_df)
    assert "GreaterThanOrEqual(case_ts" in plan and "IsNotNull(address)" in plan
    assert "loaded_at" not in plan and "field_name" not in plan


def test_weekly_report_prefilters_detail_tables_by_case_id(spark, sample, as_if_large):
    start, end = "2024-06-02", "2024-06-09"
    week_register = Register.read(spark, sample).between(start, end)
    week_ids, *detail_id_sets = (
        set(collect_sorted_column(df, "case_id")) for df in week_register.tables
    )
    assert all(case_ids and case_ids <= week_ids for case_ids in detail_id_sets)
    reference_sql = (
        f"{STANDARD_ROWS} AND case_ts BETWEEN DATE '{start}' AND DATE '{end}'"
    )
    assert_matches_sql(case_report(spark, sample, start, end), sample, reference_sql)


def test_oversized_rules_table_raises_instead_of_truncating(
    spark, awkward, monkeypatch
):
    monkeypatch.setattr(rules_module, "MAX_RULES", 3)
    with pytest.raises(ValueError, match="more than 3 rules"):
        RuleSet.read(spark, awkward)


def test_custom_query_file_runs_without_job_changes(spark, make_source, tmp_path):
    source = make_source(case_fields=[field("a", "Æ {1}"), field("b", "x")])
    query_file = tmp_path / "own query.sql"
    sql = "SELECT case_id, :date_to AS day FROM case_fields WHERE field_value = 'Æ {1}' -- note"
    query_file.write_text(sql, encoding="utf-8-sig")
    result_df = query_file_run(spark, source, str(query_file), date_to="2024-02-29")
    assert result_df.collect() == [("a", date(2024, 2, 29))]
    assert not spark.catalog.tableExists("case_fields")


# The SQL injection string here and the destructive query file below are synthetic test inputs.
@pytest.mark.parametrize(
    "value", ["2024-01-01' OR 1=1 --", "2023-02-29", "20240101", None, 5]
)
def test_query_parameter_must_be_valid_date(spark, empty, value):
    with pytest.raises(ValueError, match="not a date"):
        query_file_run(spark, empty, date_from=value)


def test_query_file_allows_only_read_queries(spark, empty, tmp_path):
    (tmp_path / "drop.sql").write_text("DROP TABLE cases")
    with pytest.raises(Exception, match="PARSE_SYNTAX_ERROR"):
        query_file_run(spark, empty, str(tmp_path / "drop.sql"))
