"""Check the replay jobs, which read the register once, against a sequential run simulation."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, time, timedelta

import pytest

from casetide.plans import replay
from tests.support import NOON, case, info, collect_row_counts, write_source

RNG = random.Random(4)
DATES = [NOON + timedelta(hours=12 * RNG.randrange(300)) for _ in range(70)]
CASES = [
    case(
        f"case {i}", ts, loaded_at=ts + timedelta(RNG.choice([-2, 0, 0, 1, 9, 25, 60]))
    )
    for i, ts in enumerate(DATES)
]
RUNS = [
    {"run_id": -i, "run_ts": NOON + timedelta(days=RNG.randrange(-9, 190, 3))}
    for i in range(40)
]


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return write_source(
        tmp_path_factory.mktemp("replay"),
        cases=[*CASES, *CASES[:9], case("without info"), case("undated", None)],
        case_info=[info("undated"), *(info(row["case_id"]) for row in CASES)],
        report_runs=RUNS,
    )


def simulate_runs(lookback_days=0):
    """Yield each run's ID, watermark, cutoff Sunday, and dates of due and selected cases by ID."""
    watermark = date(1900, 1, 1)
    for run_ts, run_id in sorted((run["run_ts"], run["run_id"]) for run in RUNS):
        cutoff = run_ts.date() - timedelta(run_ts.isoweekday())
        due = {
            row["case_id"]: row["case_ts"].date()
            for row in CASES
            if row["loaded_at"] <= run_ts
            and row["case_ts"] <= datetime.combine(cutoff, time())
        }
        start_date = watermark - timedelta(lookback_days)
        selected = {case_id: day for case_id, day in due.items() if day >= start_date}
        yield run_id, watermark, cutoff, due, selected
        watermark = max([watermark, *selected.values()])


def test_run_ranges_and_counts_match_simulation(spark, source):
    expected, seen = [], set()
    for run_id, watermark, cutoff, _, selected in simulate_runs():
        next_watermark = max(selected.values(), default=watermark)
        expected.append(
            (
                run_id,
                watermark,
                cutoff,
                len(selected),
                len(selected.keys() - seen),
                next_watermark,
            )
        )
        seen |= selected.keys()
    assert collect_row_counts(replay.run_replay(spark, source)) == Counter(expected)


def test_rereported_cases_match_simulation(spark, source):
    runs_by_case = defaultdict(list)
    for run_id, *_, selected in simulate_runs():
        for case_key in selected.items():
            runs_by_case[case_key].append(run_id)
    expected = [
        (*key, len(ids), ids[0], ids[-1])
        for key, ids in runs_by_case.items()
        if len(ids) > 1
    ]
    assert expected and collect_row_counts(
        replay.rereported_cases(spark, source)
    ) == Counter(expected)


def test_missed_late_cases_match_simulation(spark, source):
    first_due, seen = {}, set()
    for run_id, watermark, _, due, selected in simulate_runs():
        for case_id, day in due.items():
            first_due.setdefault(
                case_id, (case_id, day, run_id, watermark, (watermark - day).days)
            )
        seen |= selected.keys()
    expected = [row for case_id, row in first_due.items() if case_id not in seen]
    assert expected and collect_row_counts(
        replay.missed_late_cases(spark, source)
    ) == Counter(expected)


def test_delivery_ledger_matches_simulation(spark, source):
    ledger = {}
    for run_id, watermark, *_, selected in simulate_runs(28):
        for case_id, day in selected.items():
            ledger.setdefault(case_id, (case_id, run_id, day, day < watermark))
    assert collect_row_counts(replay.report_deliver_once(spark, source)) == Counter(
        ledger.values()
    )


def test_lookback_coverage_and_read_counts_match_simulation(spark, source):
    expected = []
    for days in (0, 7, 14, 28, 56, 112):
        due_ids = {case_id for *_, due, _ in simulate_runs(days) for case_id in due}
        reads = [
            case_id for *_, selected in simulate_runs(days) for case_id in selected
        ]
        expected.append(
            (days, len(due_ids), len(set(reads)), len(due_ids - set(reads)), len(reads))
        )
    assert collect_row_counts(replay.lateness_days_tradeoff(spark, source)) == Counter(
        expected
    )
