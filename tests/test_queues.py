"""Check that queue workers process each element exactly once, even across failures and reruns.

All payloads, including the malformed ones, are synthetic.
"""

import json
from datetime import date, timedelta
from unittest.mock import patch

import pytest

from casetide.operators.intake import QUARANTINED_ELEMENTS
from casetide.plans import queues_sql
from casetide.plans.quality import intake_reconciliation
from casetide.plans.queues import (
    queue_drain,
    queue_release_stuck,
    queue_report_requests,
    queue_run,
    sync_stored_queue,
)
from casetide.sources.register import Register
from casetide.sources.versions import StoredTable
from tests.support import (
    NOON,
    add_rows,
    assert_matches_sql,
    case,
    collect_sorted_column,
    failing_commits,
    info,
    collect_row_counts,
    write_source,
)

VALID_PAYLOAD = json.dumps(
    {"case_id": "a", "case_date": "2024-06-05", "address": "Vej 1"}
)


def element(element_id, payload=VALID_PAYLOAD, queue_name="case_intake"):
    """Build a pending queue element. Higher IDs get earlier creation times."""
    created_at = NOON - timedelta(minutes=element_id)
    row = {
        "queue_name": queue_name,
        "status": "NEW",
        "created_at": created_at,
        "message": "note",
    }
    return {"element_id": element_id, "payload": payload, **row}


def taken(queue_df):
    return collect_sorted_column(queue_df.where("taken"), "element_id")


def test_queue_run_processes_oldest_elements_first(spark, make_source, output):
    source = make_source(queue_elements=[element(1), element(2), element(3, "{")])
    assert taken(queue_run(spark, source, output, limit=2)) == [2, 3]
    add_rows(source, "queue_elements", [element(0), element(9, queue_name="other")])
    assert taken(queue_run(spark, source, output, limit=2)) == [0, 1]
    assert sorted(queue_run(spark, source, output).drop("queue_name").collect()) == [
        *((element_id, "DONE", None, False) for element_id in range(3)),
        (3, "FAILED", "bad payload", False),
        (9, "NEW", "note", False),
    ]
    assert taken(queue_run(spark, source, output, queue_name="other")) == [9]


def test_retried_run_claims_only_the_same_elements(spark, make_source, output):
    source = make_source(queue_elements=map(element, range(5)))
    sync_stored_queue(spark, source, output)
    with failing_commits("queue_elements"), pytest.raises(OSError):
        queue_run(spark, source, output, limit=2, run_id="monday")
    for _ in range(2):
        queue_df = queue_run(spark, source, output, limit=2, run_id="monday")
        assert (
            taken(queue_df)
            == collect_sorted_column(queue_df.where("status != 'NEW'"), "element_id")
            == [3, 4]
        )


def test_queue_drain_is_idempotent_across_failures_and_reruns(spark, awkward, output):
    with failing_commits("quarantined_elements"), pytest.raises(OSError):
        queue_drain(spark, awkward, output)
    for _ in range(2):
        outcomes_df = queue_drain(spark, awkward, output)
        assert_matches_sql(outcomes_df, awkward, queues_sql.QUEUE_DRAIN)

    drained_df = (
        sync_stored_queue(spark, awkward, output).read().where("taken_by IS NOT NULL")
    )
    outcome_cols = ["element_id", "status", "message"]
    raw_cols = ["element_id", "payload", "message"]
    assert collect_row_counts(drained_df.select(outcome_cols)) == collect_row_counts(
        outcomes_df.select(outcome_cols)
    )
    quarantine_df = StoredTable(
        spark, output, QUARANTINED_ELEMENTS, ["element_id"]
    ).read()
    failed_df = drained_df.where("status = 'FAILED'")
    assert collect_row_counts(quarantine_df.select(raw_cols)) == collect_row_counts(
        failed_df.select(raw_cols)
    )


def test_processed_report_requests_are_recorded_and_not_reprocessed(
    spark, awkward, output
):
    queue_report_requests(spark, awkward, output)
    responses_df = queue_report_requests(spark, awkward, output)
    assert_matches_sql(responses_df, awkward, queues_sql.QUEUE_REPORT_REQUESTS)
    stored_df = (
        sync_stored_queue(spark, awkward, output).read().where("taken_by IS NOT NULL")
    )
    assert collect_row_counts(
        stored_df.select("element_id", "status")
    ) == collect_row_counts(responses_df.drop("n_rows"))


def test_releasing_stuck_elements_is_idempotent_and_preserves_order(
    spark, make_source, output
):
    def make_in_progress(element_id, started_at):
        return element(element_id) | {"status": "IN_PROGRESS", "started_at": started_at}

    recent = make_in_progress(4, NOON + timedelta(hours=12))
    source = make_source(
        queue_elements=[
            element(1),
            make_in_progress(2, NOON),
            make_in_progress(3, None),
            recent,
        ]
    )

    def release_stuck():
        return collect_sorted_column(
            queue_release_stuck(spark, source, output, "2024-06-07"), "element_id"
        )

    assert release_stuck() == release_stuck() == [2, 3]
    assert taken(queue_run(spark, source, output, limit=1)) == [3]
    assert release_stuck() == [2]


def test_element_finished_in_source_is_not_reprocessed(spark, tmp_path, output):
    def write_snapshot(*statuses):
        rows = (element(i) | {"status": status} for i, status in enumerate(statuses))
        return write_source(tmp_path / "-".join(statuses), queue_elements=rows)

    assert taken(
        queue_run(spark, write_snapshot("IN_PROGRESS", "IN_PROGRESS", "NEW"), output)
    ) == [2]
    released_df = queue_release_stuck(
        spark, write_snapshot("DONE", "IN_PROGRESS", "NEW"), output
    )
    assert collect_sorted_column(released_df, "element_id") == [1]
    queue_df = queue_run(spark, write_snapshot("DONE", "FAILED", "NEW"), output)
    assert not taken(queue_df) and collect_sorted_column(queue_df, "status") == [
        "DONE",
        "DONE",
        "FAILED",
    ]


def test_validates_payloads_per_queue_and_responds_to_report_requests(
    spark, make_source, output
):
    week_payload = json.dumps({"date_from": "2024-06-03", "date_to": "2024-06-09"})
    requests = [
        element(i, payload, "report_request")
        for i, payload in enumerate([week_payload, week_payload, "{}"])
    ]
    scans = [element(5, "{}", "archive_scan"), element(6, "[]", "archive_scan")]
    source = make_source(
        cases=[case("a")], case_info=[info("a")], queue_elements=requests + scans
    )
    queue_run(spark, source, output, "report_request", limit=2)
    queue_rows = sorted(queue_run(spark, source, output, "archive_scan").collect())
    assert [row.status for row in queue_rows] == [
        "NEW",
        "DONE",
        "FAILED",
        "DONE",
        "FAILED",
    ]

    with patch.object(
        Register, "between", autospec=True, side_effect=Register.between
    ) as between_spy:
        responses = sorted(queue_report_requests(spark, source, output).collect())
    assert responses == [(0, "DONE", 1), (1, "DONE", 1), (2, "FAILED", None)]
    assert between_spy.call_args.args[1:] == (date(2024, 6, 3), date(2024, 6, 9))


def test_run_followed_by_drain_stores_all_outcomes(spark, make_source, output):
    source = make_source(queue_elements=[element(1), element(2), element(3, "{")])
    with failing_commits("accepted_elements", times=1):
        queue_run(spark, source, output, limit=2)
    outcomes_df = queue_drain(spark, source, output).select(
        "element_id", "run_no", "status"
    )
    assert sorted(outcomes_df.collect()) == [
        (1, 1, "DONE"),
        (2, None, "DONE"),
        (3, None, "FAILED"),
    ]


def test_completed_intake_is_reconciled_against_register(
    spark, make_source, either_size
):
    values_by_finding = {
        "agrees": ("a", "2024-06-05", " VEJ,  1"),
        "other address": ("a", "2024-06-05", "Vej 2"),
        "other date": ("undated", "2024-06-05", "Vej 2"),
        "unknown case": ("A", "2024-06-05", "Vej 1"),
        "unreadable": ("a", "05-06-2024", "Vej 1"),
    }
    fields = "case_id", "case_date", "address"
    payloads = [
        json.dumps(dict(zip(fields, values))) for values in values_by_finding.values()
    ] * 9
    source = make_source(
        cases=[case("a"), case("a"), case("undated", None)],
        case_info=[info("a"), info("a"), info("a", None), info("undated", "Vej 2")],
        queue_elements=[
            element(*args) | {"status": "DONE"} for args in enumerate(payloads)
        ],
    )
    actual = sorted(intake_reconciliation(spark, source).collect())
    assert [row.finding for row in actual] == list(values_by_finding) * 9
