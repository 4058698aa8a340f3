"""Check that every job with an exact result matches its DuckDB reference query."""

import pytest

from casetide.jobs import JOBS
from casetide.operators import spelling
from tests.support import (
    assert_matches_sql,
    get_query_plan,
    collect_row_counts,
    get_reference_sql,
)

EXACT_JOBS = [name for name, job in JOBS.items() if get_reference_sql(job)]

JOBS_THAT_SPLIT_HOT_KEYS = [
    "case_report",
    "case_detail_join",
    "weekly_report_run",
    "case_version_history",
    "address_case_history",
    "case_referral_chains",
    "run_log_outcomes",
    "silent_delivery_failures",
    "stream_case_info_match",
    "case_report_as_of",
]

JOBS_THAT_USE_ROW_POSITIONS = [
    "case_detail_join",
    "queue_drain",
    "report_file_export",
    "run_log_outcomes",
    "address_spelling_pairs",
]


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_matches_reference_sql(spark, request, name, tables):
    source = request.getfixturevalue(tables)
    result_df = JOBS[name](spark, source)
    assert_matches_sql(result_df, source, get_reference_sql(JOBS[name]))
    plan = get_query_plan(result_df)
    assert not any(
        operator in plan for operator in ("Cartesian", "NestedLoop", "EvalPython")
    )


@pytest.mark.parametrize("name", JOBS_THAT_SPLIT_HOT_KEYS)
def test_hot_key_splitting_preserves_results(spark, awkward, as_if_large, name):
    assert_matches_sql(
        JOBS[name](spark, awkward), awkward, get_reference_sql(JOBS[name])
    )


@pytest.mark.parametrize(
    "name", ["report_corrections", "weekly_run_summary", "watermark_upsert"]
)
def test_key_prefiltering_preserves_results(spark, sample, as_if_large, name):
    assert_matches_sql(JOBS[name](spark, sample), sample, get_reference_sql(JOBS[name]))


@pytest.mark.parametrize("name", JOBS_THAT_USE_ROW_POSITIONS)
def test_recomputing_lost_shuffle_output_preserves_results(
    spark, awkward, as_if_large, name
):
    result_df = JOBS[name](spark, awkward)
    expected = collect_row_counts(result_df)
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert collect_row_counts(result_df) == expected


@pytest.mark.parametrize("most_compared", [0, 3])
def test_address_pairs_in_large_groups_match_sql_before_and_after_shuffle_loss(
    spark, awkward, as_if_large, monkeypatch, most_compared
):
    monkeypatch.setattr(spelling, "MAX_COMPARED_TEXTS", most_compared)
    job = JOBS["address_spelling_pairs"]
    spark_env = spark.sparkContext._jsc.sc().env()
    result_df = job(spark, awkward)
    assert_matches_sql(result_df, awkward, get_reference_sql(job))
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_matches_sql(result_df, awkward, get_reference_sql(job))
