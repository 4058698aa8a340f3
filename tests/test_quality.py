"""Tests for duplicate case number detection. The cases are synthetic."""

from collections import Counter
from datetime import timedelta

from casetide.plans.quality import duplicate_case_numbers
from casetide.plans.quality_sql import DUPLICATE_CASE_NUMBERS
from casetide.sources.tables import CASES
from tests.support import (
    NOON,
    assert_matches_sql,
    case,
    get_query_plan,
    collect_row_counts,
    measure_shuffle_bytes,
)

HOUR = timedelta(hours=1)


def test_duplicate_detection_shuffles_each_case_once(spark, make_source, as_if_large):
    source = make_source(
        cases=[case(f"c{i}", case_no=f"B{i % 900}") for i in range(1_000)]
    )
    duplicates_df = duplicate_case_numbers(spark, source)
    single_shuffle_bytes = measure_shuffle_bytes(
        CASES.read(spark, source).repartition("case_no")
    )
    assert measure_shuffle_bytes(duplicates_df) <= single_shuffle_bytes
    assert duplicates_df.count() == 100


def test_duplicate_detection_avoids_window_for_hot_keys(
    spark, make_source, as_if_large
):
    cases = [case(f"c{i}", case_no="B1") for i in range(50)] * 2 + [case("copied")] * 50
    duplicates_df = duplicate_case_numbers(spark, make_source(cases=cases))
    assert duplicates_df.collect() == [("B1", 50, "c0", "double entry")]
    final_plan, _ = get_query_plan(duplicates_df).split("== Initial Plan ==")
    assert "Window" not in final_plan


def test_duplicate_detection_handles_identical_rows_nulls_and_blanks(
    spark, make_source, either_size
):
    cases = [
        case("a", case_no=" b/1\t", title=" Carport "),
        case("b", NOON + HOUR, case_no="B-1", loaded_at=NOON - HOUR),
        *(case(case_id, None, case_no="B-2", title=None) for case_id in "cdcd"),
        *[case("e", case_no="B-3", title=None), case("f", case_no="B-3", title="")]
        * 10,
        case("g", None, case_no="B-4"),
        case("h", case_no="B-4"),
        # Rows that share an ID but differ in other columns are not deduplicated.
        *(case("i", case_no="B-5", title=title) for title in ("Skur", "skur", "Skur")),
        *[case("twice")] * 2,
        *[case("often")] * 20,
        *(
            case(f"x{i}", case_no=blank)
            for i, blank in enumerate([None, "", " \t"] * 10)
        ),
    ]
    assert collect_row_counts(
        duplicate_case_numbers(spark, make_source(cases=cases))
    ) == Counter(
        [
            ("B-1", 2, "b", "double entry"),
            ("B-2", 2, "c", "double entry"),
            ("B-3", 2, "e", "reused"),
            ("B-4", 2, "g", "reused"),
            ("B-5", 2, "i", "reused"),
        ]
    )


def test_duplicate_detection_with_hot_keys_matches_reference_sql(
    spark, awkward, as_if_large
):
    assert_matches_sql(
        duplicate_case_numbers(spark, awkward), awkward, DUPLICATE_CASE_NUMBERS
    )
