"""Tests that streaming results are independent of batching, arrival order and restarts."""

from datetime import date, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from casetide.jobs import JOBS
from casetide.operators.screening import REPORT, REPORT_ORDER
from casetide.sources.versions import MonthlyTable, StoredTable
from casetide.streaming.cases import RECENT_CASES
from casetide.streaming.incidents import stream_error_bursts
from casetide.streaming.runner import STATE_STORE_SETTINGS, TriggerConfig
from tests.awkward import generate_edge_case_tables
from tests.support import (
    NOON,
    add_rows,
    assert_matches_sql,
    case,
    collect_sorted_column,
    failing_commits,
    field,
    list_files,
    info,
    settings,
    get_reference_sql,
)

OLD_TIMESTAMP = datetime(2021, 3, 15)

# (job name, last sink table written in each micro-batch, streaming source tables)
STREAMS = [
    ("stream_case_report", "report", ["cases"]),
    ("stream_weekly_counts", "weekly_counts", ["cases"]),
    ("stream_case_info_match", "info_matches", ["cases", "case_info"]),
    ("stream_field_verdicts", "field_verdicts", ["case_fields"]),
    ("stream_changes_upsert", "case_states", ["case_changes"]),
    ("stream_queue_outcomes", "quarantined_elements", ["queue_elements"]),
    ("stream_error_bursts", "incidents", ["run_logs"]),
]


def fail_before_checkpoint_commit():
    """Patch foreachBatch to fail after writing a micro-batch, forcing a replay on restart."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, process_batch):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise OSError("made-up outage")

        return original_foreach_batch(writer, process_then_fail)

    return patch.object(DataStreamWriter, "foreachBatch", failing_foreach_batch)


@pytest.mark.parametrize(("name", "sink", "followed"), STREAMS)
def test_output_is_unaffected_by_batching_and_replay(
    spark, tmp_path, output, name, sink, followed
):
    source = str(tmp_path / "source")
    tables = generate_edge_case_tables(seed=1)
    for table_name in tables.keys() - followed:
        add_rows(source, table_name, tables[table_name])

    def append_chunk(chunk_index):
        for table_name in followed:
            add_rows(source, table_name, tables[table_name][chunk_index::3])

    def run_stream():
        return JOBS[name](spark, source, output, TriggerConfig(files_per_batch=1))

    append_chunk(0)
    run_stream()
    append_chunk(1)
    append_chunk(2)
    for failure in (failing_commits(sink), fail_before_checkpoint_commit()):
        with failure, pytest.raises(StreamingQueryException, match="made-up outage"):
            run_stream()
    run_stream()

    written_files = list_files(f"{output}/{sink}")
    assert_matches_sql(run_stream(), source, get_reference_sql(JOBS[name]))
    assert list_files(f"{output}/{sink}") == written_files
    assert not any(spark.conf.get(setting, None) for setting in STATE_STORE_SETTINGS)


@pytest.mark.parametrize("name", ["stream_case_report", "stream_case_info_match"])
def test_small_batch_after_large_batch_matches_sql(
    spark, make_source, output, as_if_large, name
):
    tables = generate_edge_case_tables(seed=2)
    source = make_source(**tables | {"cases": tables["cases"][15:]})
    JOBS[name](spark, source, output)
    add_rows(source, "cases", tables["cases"][:30])
    assert_matches_sql(
        JOBS[name](spark, source, output), source, get_reference_sql(JOBS[name])
    )


def corrupt_files(files):
    """Overwrite files with null bytes so that any attempt to read them fails."""
    assert (files := list(files))
    for file in files:
        file.write_bytes(bytes(file.stat().st_size))


@pytest.mark.parametrize("name", ["stream_case_report", "stream_case_info_match"])
def test_batch_prunes_month_partitions_of_stored_tables(
    spark, make_source, output, name
):
    old_rows = case("old", OLD_TIMESTAMP, loaded_at=OLD_TIMESTAMP), info(
        "old", loaded_at=OLD_TIMESTAMP
    )
    source = make_source(
        cases=[old_rows[0], case("a")], case_info=[old_rows[1], info("a"), info("b")]
    )
    JOBS[name](spark, source, output)
    corrupt_files(Path(output).glob("*/*/month=2021-*/*.parquet"))
    add_rows(source, "cases", [case("a"), case("b")])
    add_rows(source, "case_info", [info("old", "Too late 1")])
    result_df = JOBS[name](spark, source, output)
    if name == "stream_case_report":
        june_df = MonthlyTable(spark, output, REPORT, REPORT_ORDER).read_months(
            [date(2024, 6, 1)]
        )
        assert collect_sorted_column(june_df, "case_no") == ["a", "b"]
    else:
        assert collect_sorted_column(result_df, "n_addresses") == [1, 1, 1]


def test_reports_recent_cases_when_related_rows_arrive_late(spark, make_source, output):
    def make_case(case_id, load_offset_days):
        return case(case_id, loaded_at=NOON + timedelta(load_offset_days))

    def run_report():
        report_df = JOBS["stream_case_report"](spark, source, output, recheck_days=7)
        return collect_sorted_column(report_df, "case_no")

    source = make_source(
        case_info=[info("prompt"), info("late field")],
        case_fields=[field("late field", "Juridisk")],
    )
    assert run_report() == []
    initial_cases = (
        make_case("prompt", 0),
        make_case("late field", 0),
        make_case("late address", -7),
    )
    add_rows(
        source, "cases", [*initial_cases, *initial_cases, make_case("given up", -8)]
    )
    assert run_report() == ["prompt"]

    add_rows(source, "case_info", [info("late address"), info("given up")])
    add_rows(source, "case_fields", [field("late field", "Bolig")])
    add_rows(source, "cases", [make_case("next", 30)])
    for failure in (failing_commits("report"), fail_before_checkpoint_commit()):
        with failure, pytest.raises(StreamingQueryException, match="made-up outage"):
            run_report()
    assert run_report() == ["late address", "late field", "prompt"]
    assert collect_sorted_column(
        StoredTable(spark, output, RECENT_CASES).read(), "case_id"
    ) == ["next"]


def test_new_info_preserves_existing_match_across_month_boundary(
    spark, make_source, output
):
    june_1 = datetime(2024, 6, 1)
    may_info = info("a", loaded_at=june_1 - timedelta(hours=1))
    source = make_source(cases=[case("a", loaded_at=june_1)], case_info=[may_info])
    JOBS["stream_case_info_match"](spark, source, output)
    for days, n_addresses in ((15, 1), (7, 2)):
        add_rows(
            source,
            "case_info",
            [info("a", f"Vej {days}", loaded_at=june_1 + timedelta(days))],
        )
        (row,) = JOBS["stream_case_info_match"](spark, source, output).collect()
        assert row == ("a", "complete", n_addresses, june_1)


def test_local_mode_defaults_to_one_state_store_per_core(spark, awkward, output):
    with settings(spark, {"spark.sql.shuffle.partitions": 8}):
        spark.conf.unset("spark.sql.shuffle.partitions")
        JOBS["stream_field_verdicts"](spark, awkward, output)
        assert spark.conf.get("spark.sql.shuffle.partitions", None) is None
    state_stores = Path(output).glob("progress/field_verdicts/state/0/[0-9]*")
    assert len(list(state_stores)) == spark.sparkContext.defaultParallelism


def test_stream_raises_on_missing_source(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="run_logs"):
        stream_error_bursts(spark, str(tmp_path / "mistyped"))


def test_late_error_merges_two_incidents_and_triggers_alert(spark, make_source, output):
    def make_error_log(minute):
        log_ts = NOON + timedelta(minutes=minute)
        return {
            "log_id": minute,
            "process_name": "job",
            "log_ts": log_ts,
            "log_level": "ERROR",
        }

    source = make_source(run_logs=[make_error_log(0), make_error_log(60)])
    incidents_df = stream_error_bursts(spark, source, output)
    assert [row.alert for row in incidents_df.collect()] == [False, False]
    add_rows(source, "run_logs", [make_error_log(30)])
    merged_incident = ("job", NOON, NOON + timedelta(hours=1), 3, True)
    assert stream_error_bursts(spark, source, output).collect() == [merged_incident]
