"""Tests for stored tables and their batch jobs, including failure recovery and idempotency."""

from collections import Counter
from datetime import timedelta
from unittest.mock import Mock, patch

import pytest

from casetide.operators.changes import CASE_STATES, QUARANTINED_CHANGES
from casetide.operators.frames import literal_table
from casetide.plans import corrections
from casetide.plans.corrections import case_changes_merge, case_report_as_of
from casetide.plans.quality import case_outcome_split
from casetide.plans.replay import report_deliver_once
from casetide.plans.replay_sql import REPORT_DELIVER_ONCE
from casetide.sources import versions
from casetide.sources.commits import VersionedFolder
from casetide.sources.folders import (
    SharedPath,
    materialize,
    new_temp_path,
    temporary_steps,
)
from casetide.sources.tables import SchemaMismatchError, Table
from casetide.sources.versions import StoredTable
from tests.support import (
    NOON,
    add_rows,
    assert_matches_sql,
    case,
    collect_sorted_column,
    failing_commits,
    list_files,
    info,
    get_query_plan,
    collect_row_counts,
)

PAIRS = Table("pairs", {"name": "string", "n": "bigint"})


def pairs(spark, **values):
    return literal_table(spark, values.items(), PAIRS.schema)


def change(change_id, case_id, op, title=None):
    row = {
        "change_id": change_id,
        "op": op,
        "changed_at": NOON + timedelta(hours=change_id),
    }
    return {**case(case_id, title=title), **row}


def test_upsert_keeps_latest_value_across_compaction(spark, output, monkeypatch):
    monkeypatch.setattr(versions, "MAX_DELTAS", 3)
    table = StoredTable(spark, output, PAIRS, ["name"])
    expected = {}
    written_files = set()
    for n, name in enumerate("abbacb"):
        table.upsert(pairs(spark, **{name: n}))
        expected[name] = n
        assert collect_row_counts(table.read()) == Counter(expected.items())
        assert written_files < (written_files := list_files(output))
    assert [version.kind for version in table.versions()].count(versions.FULL) == 1


@pytest.mark.parametrize("keys", [["name"], []])
def test_compacts_small_deltas_without_full_rewrite(spark, output, monkeypatch, keys):
    monkeypatch.setattr(versions, "MAX_DELTAS", 3)
    table = StoredTable(spark, output, PAIRS, keys)
    rows = [(f"k{n}", n) for n in range(100)]
    table.append(pairs(spark, **dict(rows)))
    for n, name in enumerate(["k1", "new", "k1", "k2", "new", "k3"]):
        table.append(pairs(spark, **{name: -n}), f"batch-{n}")
        rows.append((name, -n))
    for stored_df, written in (
        (table.read(), rows),
        (table.read(before="batch-5"), rows[:-1]),
    ):
        assert collect_row_counts(stored_df) == Counter(
            dict(written).items() if keys else written
        )
    kind_counts = Counter(version.kind for version in table.versions())
    assert kind_counts == {versions.DELTA: 7, versions.MERGED: 2}


def test_labelled_append_is_idempotent_and_atomic(spark, output):
    table = StoredTable(spark, output, PAIRS)
    table.append(pairs(spark, a=1), "first")
    with failing_commits("pairs"), pytest.raises(OSError):
        table.append(pairs(spark, lost=0), "second")
    for _ in range(2):
        table.append(pairs(spark, b=2), "second")
    assert collect_sorted_column(table.read(), "name") == ["a", "b"]
    assert collect_sorted_column(table.read(before="second"), "name") == ["a"]
    with pytest.raises(SchemaMismatchError):
        table.append(pairs(spark, c=3).drop("n"))


def test_temp_path_requires_shared_storage_on_cluster():
    mock_spark = Mock(**{"sparkContext.master": "yarn"})
    mock_spark.conf.get.return_value = "hdfs:///shared/"
    assert new_temp_path(mock_spark, "step").startswith("hdfs:///shared/step-")
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_temp_path(mock_spark, "step")


def test_temporary_steps_cleans_up_only_its_own_temp_files(spark):
    outer_df = materialize(pairs(spark, a=1))
    with temporary_steps():
        files = (temp_df := materialize(outer_df)).inputFiles()
        result_df = materialize(temp_df, lasting=True)
    assert files and not any(SharedPath(spark, file).exists() for file in files)
    assert collect_row_counts(materialize(result_df)) == collect_row_counts(outer_df)


def test_incremental_merge_handles_failed_commit_and_late_change(
    spark, make_source, output
):
    source = make_source(
        cases=[case("a"), case("b"), case("c")],
        case_changes=[change(5, "a", "delete"), change(6, "b", None, "unusable")],
    )
    case_changes_merge(spark, source, output)
    states = StoredTable(spark, output, CASE_STATES, ["case_id"])
    counts_before = collect_row_counts(states.read())

    add_rows(
        source,
        "case_changes",
        [change(1, "a", "update", "old"), change(7, "b", "update")],
    )
    with failing_commits("case_states"), pytest.raises(OSError):
        case_changes_merge(spark, source, output)
    assert collect_row_counts(states.read()) == counts_before

    for n_written in (1, 0):
        merged_df = case_changes_merge(spark, source, output)
        actual_df = merged_df.select("case_id", "title", "last_change_id")
        assert sorted(actual_df.collect()) == [("b", None, 7), ("c", "Carport", None)]
        assert spark.read.parquet(states.current()).count() == n_written
    quarantine = StoredTable(spark, output, QUARANTINED_CHANGES, ["change_id"])
    assert collect_sorted_column(quarantine.read(), "title") == ["unusable"]


def test_as_of_report_ignores_later_changes(spark, make_source):
    changes = [change(24, "a", "update", "Skur"), change(48, "a", "delete")]
    source = make_source(cases=[case("a")], case_info=[info("a")], case_changes=changes)
    reports = (
        case_report_as_of(spark, source, f"2024-06-0{day}") for day in (5, 6, 7, 8)
    )
    assert [collect_sorted_column(df, "title") for df in reports] == [
        [],
        ["Carport"],
        ["Skur"],
        [],
    ]


def test_as_of_report_pushes_down_filter_and_applies_date_updates(
    spark, make_source, as_if_large
):
    old_ts = NOON - timedelta(days=90)
    updates = [
        change(1, "in", "update", "A"),
        change(2, "out", "update", "B") | {"case_ts": old_ts},
    ]
    other_ids = [f"other {number}" for number in range(30)]
    source = make_source(
        cases=[
            case("stays"),
            case("out"),
            *(case(case_id, old_ts) for case_id in ["in", *other_ids]),
        ],
        case_info=map(info, ["stays", "in", "out", *other_ids]),
        case_changes=updates,
    )
    report_df = case_report_as_of(
        spark, source, date_from="2024-06-03", date_to="2024-06-09"
    )
    assert "GreaterThanOrEqual(case_ts" in get_query_plan(
        report_df
    ) and "LeftSemi" in get_query_plan(report_df)
    assert collect_sorted_column(report_df, "case_no") == ["in", "stays"]


def test_incremental_merge_processes_only_new_cases_and_changes(
    spark, make_source, output
):
    source = make_source(
        cases=map(case, "abc"), case_changes=[change(1, "b", "update", "Skur")]
    )
    case_changes_merge(spark, source, output)
    add_rows(source, "cases", [case("new")])
    with patch.object(
        corrections, "latest_states", wraps=corrections.latest_states
    ) as spy:
        merged_df = case_changes_merge(spark, source, output)
    assert collect_sorted_column(spy.call_args.args[0], "case_id") == ["b", "new"]
    assert collect_sorted_column(merged_df, "case_id") == ["a", "b", "c", "new"]


def test_report_delivery_is_idempotent(spark, awkward, output):
    report_deliver_once(spark, awkward, output)
    assert_matches_sql(
        report_deliver_once(spark, awkward, output), awkward, REPORT_DELIVER_ONCE
    )


def test_corrected_case_moves_from_failed_to_done_partition(spark, make_source, output):
    def read_partition(status):
        path = VersionedFolder(spark, f"{output}/case_outcomes").current()
        df = spark.read.parquet(f"{path}/status={status}").select(
            "case_id", "case_no", "message"
        )
        return sorted(df.collect())

    source = make_source(cases=[case("a"), case("b", case_no="  ")])
    case_outcome_split(spark, source, output)
    assert read_partition("FAILED") == [
        ("a", "a", "missing info"),
        ("b", "  ", "missing key"),
    ]
    add_rows(source, "case_info", [info("a")])
    case_outcome_split(spark, source, output)
    assert (read_partition("DONE"), read_partition("FAILED")) == (
        [("a", "a", None)],
        [("b", "  ", "missing key")],
    )
