"""Tests on small datasets with hand-computed expected results. All log lines are synthetic."""

from dataclasses import asdict
from datetime import date, datetime, timedelta

from casetide.operators.rules import Rule
from casetide.plans.corrections import case_version_history, report_corrections
from casetide.plans.exclusions import proposed_rule_impact
from casetide.plans.logs import run_failure_causes, silent_delivery_failures
from casetide.plans.queues import queue_backlog_daily
from casetide.plans.replay import report_drift
from tests.support import NOON, case, field, info

JUNE_5 = NOON.date()
ACTIVE_RULES = [
    asdict(Rule("title", "%testsag%", rule_id=1)),
    asdict(Rule("field_value", "Juridisk", rule_id=2)),
]


def change(change_id, case_id, op, offset_hours, **overrides):
    changed_at = NOON + timedelta(hours=offset_hours)
    return case(case_id, **overrides) | {
        "change_id": change_id,
        "op": op,
        "changed_at": changed_at,
    }


def make_log_lines(process_name, messages, first_id=0, log_ts=NOON):
    return [
        {
            "log_id": log_id,
            "process_name": process_name,
            "log_ts": log_ts,
            "message": message,
        }
        for log_id, message in enumerate(messages, first_id)
    ]


def test_drift_cause_is_first_input_missing_at_monday_cutoff(spark, make_source):
    cutoff = datetime(2024, 6, 10, 6)
    late = {"loaded_at": cutoff + timedelta(microseconds=1)}
    source = make_source(
        cases=[case("on time", loaded_at=cutoff), case("a", **late), *map(case, "bcd")],
        case_info=[
            info("on time"),
            info("a", **late),
            info("b", None),
            info("b", **late),
        ]
        + [info("c"), info("d")],
        case_fields=[
            field("c", "Juridisk"),
            field("c", "x", **late),
            field("d", None, **late),
        ],
        exclusion_rules=ACTIVE_RULES,
    )
    causes = "late case", "late info", "late fields", "wrongly listed"
    assert sorted(report_drift(spark, source).collect()) == list(
        zip("abcd", [cutoff] * 4, causes)
    )


def test_corrections_include_only_changes_visible_in_report(spark, make_source):
    june_6 = NOON + timedelta(days=1)
    source = make_source(
        cases=[
            *map(case, ["moved", "gone", "same", "back"]),
            case("mended", title="testsag"),
        ],
        case_info=map(info, ["moved", "gone", "same", "back", "mended", "new"]),
        case_changes=[
            change(1, "moved", "update", 1, case_ts=june_6),
            change(2, "gone", "update", 1, case_ts=None),
            change(3, "same", "update", 1, title=" Carport ", class_code="other"),
            change(5, "back", "delete", 1),
            change(4, "back", "insert", 2),
            change(6, "mended", "update", 1),
            change(7, "new", "insert", 1),
            change(8, "without info", "insert", 1),
            change(9, "same", "DELETE", 2),
        ],
        exclusion_rules=ACTIVE_RULES,
    )
    assert sorted(report_corrections(spark, source).collect()) == [
        ("gone", "withdrawn", JUNE_5, None),
        ("mended", "added", None, JUNE_5),
        ("moved", "amended", JUNE_5, june_6.date()),
        ("new", "added", None, JUNE_5),
    ]


def test_version_history_skips_duplicate_and_noop_changes(spark, make_source):
    update_ts, delete_ts = (NOON + timedelta(hours=hour) for hour in (2, 3))
    changes = [
        change(1, "a", "update", 1),
        *[change(2, "a", "update", 2, title="Skur")] * 2,
    ]
    changes += [
        change(4, "a", "insert", 3),
        change(3, "a", "delete", 3),
        change(5, "a", None, 4),
    ]
    history_df = case_version_history(
        spark, make_source(cases=[case("a")] * 2, case_changes=changes)
    )
    actual_df = history_df.select(
        "version", "title", "deleted", "valid_from", "valid_to"
    )
    assert sorted(actual_df.collect()) == [
        (1, "Carport", False, None, update_ts),
        (2, "Skur", False, update_ts, delete_ts),
        (3, None, True, delete_ts, delete_ts),
        (4, "Carport", False, delete_ts, None),
    ]


def test_proposed_rule_excludes_only_cases_with_no_remaining_rows(spark, make_source):
    proposals = [
        ("case_type", "Hus"),
        ("field_value", "x"),
        ("title", "Car%"),
        ("address", "%"),
    ]
    source = make_source(
        cases=[*map(case, "aabc"), case("out", title="Carport testsag")],
        case_info=[*map(info, ["a", "b", "c", "out"]), info("b", case_type="Skur")],
        case_fields=[
            field("a", "x"),
            field("a", "Juridisk"),
            field("b", "x"),
            field("b", "y"),
        ],
        exclusion_rules=ACTIVE_RULES
        + [
            asdict(Rule(*rule, active=False, rule_id=n))
            for n, rule in enumerate(proposals, 10)
        ],
    )
    expected = [(10, 3, 2), (11, 3, 1), (12, 3, 3), (13, 3, 0)]
    assert sorted(proposed_rule_impact(spark, source).collect()) == expected


def test_flags_watermark_advance_only_if_last_upload_in_run_failed(spark, make_source):
    start = "Run started"
    failed = "Upload failed: full"
    watermark_prefix = "Watermark set to 2024-05-"
    messages = [
        f"{watermark_prefix}01",
        start,
        failed,
        "Upload done",
        f"{watermark_prefix}08",
        start,
        failed,
    ]
    messages += [
        start,
        f"{watermark_prefix}15",
        start,
        "Upload done",
        failed,
        None,
        f"{watermark_prefix}32",
        f"{watermark_prefix}22",
    ]
    lines = make_log_lines("a", messages) + make_log_lines(
        "b", [start, failed, f"{watermark_prefix}02"], 100
    )
    assert sorted(
        silent_delivery_failures(spark, make_source(run_logs=lines)).collect()
    ) == [
        (14, "a", date(2024, 5, 15), date(2024, 5, 22)),
        (102, "b", None, date(2024, 5, 2)),
    ]


def test_groups_failures_by_normalized_message(spark, make_source):
    lines = make_log_lines(
        "a", ["Try failed: timeout 30 s\nline 4", "Try failed: timeout 5 s", None]
    )
    lines += make_log_lines(
        "b", ["Try failed: timeout 7 s", "Mail failed: timeout 7 s"], 10
    )
    lines += make_log_lines("b", ["Try failed: timeout 7 s"], 20, datetime(2024, 6, 10))
    assert sorted(run_failure_causes(spark, make_source(run_logs=lines)).collect()) == [
        (date(2024, 6, 3), "mail", "timeout # s", 1, 1),
        (date(2024, 6, 3), "try", "timeout # s", 3, 2),
        (date(2024, 6, 10), "try", "timeout # s", 1, 1),
    ]


def test_backlog_carries_forward_across_days_without_activity(spark, make_source):
    lifecycles = [
        ("NEW", 1, 4),
        ("DONE", 1, 4),
        ("FAILED", 4, None),
        ("DONE", 6, 2),
        ("DONE", 6, 20),
    ]
    elements = [
        {"element_id": element_id, "queue_name": "q", "status": status}
        | {
            "created_at": NOON.replace(day=start),
            "ended_at": end and NOON.replace(day=end),
        }
        for element_id, (status, start, end) in enumerate(lifecycles)
    ]
    source = make_source(queue_elements=elements)
    daily_rows = sorted(
        queue_backlog_daily(spark, source, "2024-06-03", "2024-06-06").collect()
    )
    assert [row[2:] for row in daily_rows] == [
        (0, 0, 0, 2),
        (1, 1, 1, 1),
        (0, 0, 0, 1),
        (2, 1, 0, 2),
    ]
