"""Check column expressions against plain Python equivalents. Malformed inputs are synthetic."""

import json
import random
import re
from datetime import date, datetime, timedelta
from itertools import product

from pyspark.sql import functions as F

from casetide.functions import dates
from casetide.functions.payloads import with_payload_fields
from casetide.operators.frames import literal_table, alias_columns
from casetide.operators.rules import matches_like_pattern


def make_string_df(spark, values, col_name="text"):
    return literal_table(spark, ((value,) for value in values), f"{col_name} string")


def test_calendar_expressions_match_python_over_twenty_years(spark):
    day = F.col("day")
    days_df = spark.sql(
        "SELECT explode(sequence(DATE '2015-01-01', DATE '2035-12-31')) AS day"
    )
    calendar_df = days_df.select(
        "day",
        dates.last_sunday(day).alias("last_sunday"),
        dates.cutoff_sunday(dates.midnight(day)).alias("cutoff_at_midnight"),
        dates.cutoff_sunday(dates.midnight(day) + dates.hours(1)).alias("cutoff_later"),
        *alias_columns(dates.run_labels(day)),
    )
    for row in calendar_df.collect():
        sunday = row.day + timedelta(days=6 - row.day.weekday())
        assert (
            row.last_sunday
            == dates.get_previous_sunday(row.day)
            == sunday - timedelta(days=7)
        )
        assert row.cutoff_at_midnight == sunday
        assert row.cutoff_later == sunday + timedelta(days=7 * (sunday == row.day))
        assert row.iso_week_current == row.day.isocalendar().week
        assert (row.iso_year_prev, row.iso_week_prev) == row.last_sunday.isocalendar()[
            :2
        ]
        assert row.report_name == dates.report_name(row.day)
    assert (
        dates.report_name(date(2025, 1, 1))
        == "20250101 Byggesager fra uge 52 2025.xlsx"
    )


def test_parses_manually_entered_timestamps(spark):
    leap_day = datetime(2024, 2, 29)
    expected = dict.fromkeys(
        [" 2024-02-29 ", "20240229", "29-02-2024", "29/02/2024"], leap_day
    )
    expected |= {
        "2024-03-31T02:30:00": datetime(2024, 3, 31, 2, 30),
        "00010101": datetime.min,
    }
    expected |= dict.fromkeys(
        [
            "2023-02-29",
            "29/02-2024",
            "2024-2-9",
            "2024-02-29\n",
            "2024-02-29 23:59:60",
            "",
            None,
        ]
        + [
            "0000-01-01",
            "2024-02-29 24:00:00",
            "2024-02-29T10:00:00Z",
            "２０２４-02-29",
        ]
    )
    parsed_df = make_string_df(spark, expected).select(
        "text", dates.parse_manual_timestamp(F.col("text"))
    )
    assert dict(parsed_df.collect()) == expected


def test_seconds_between_floors_positive_and_negative_intervals(spark):
    start, end = (
        F.expr(f"TIMESTAMP_NTZ '2024-03-31 {time}'")
        for time in ("01:00:00", "04:00:00.5")
    )
    df = spark.range(1).select(
        dates.seconds_between(start, end), dates.seconds_between(end, start)
    )
    assert tuple(df.first()) == (10_800, -10_801)


def test_payload_parsing_matches_strict_json_parser(spark):
    def reject_constant(constant):
        raise ValueError(constant)

    def parse_strict(payload):
        try:
            body = json.loads(payload, parse_constant=reject_constant)
        except (TypeError, ValueError):
            body = None
        value = body.get("a") if isinstance(body, dict) else None
        return isinstance(body, dict), value if isinstance(value, str) else None

    valid_json = '{"b": [1, {"a": 2.5e3}, null], "a": "x\\u00e6\\n", "c": {}}'
    rng = random.Random(1)
    payloads = [
        None,
        "",
        "null",
        "[{}]",
        '{"a": NaN}',
        "{'a': 'x'}",
        '{"a": "x",}',
        '{"a": true}',
    ]
    payloads += [
        '{"a": "x"} {}',
        '{}, {"_seal": 0}]',
        '{"a": 1, "a": "x"}',
        '{"\\u0061": "x"}\n',
    ]
    payloads += [valid_json[:end] for end in range(len(valid_json) + 1)]
    for _ in range(600):
        pos = rng.randrange(len(valid_json) + 1)
        char = rng.choice('{}[]",:\\ 0a\t')
        payloads.append(valid_json[:pos] + char + valid_json[pos + rng.randrange(2) :])
    for payload, *actual in with_payload_fields(
        make_string_df(spark, payloads, "payload"), "a"
    ).collect():
        assert tuple(actual) == parse_strict(payload), payload


def test_like_matching_agrees_with_regex_for_all_short_inputs(spark):
    def generate_strings(alphabet, max_len):
        return [
            "".join(chars)
            for n in range(max_len + 1)
            for chars in product(alphabet, repeat=n)
        ]

    patterns = generate_strings("a%_", 3) + [
        "a%a%a",
        "%a%a%",
        "aa%aa",
        "\\%",
        "%\n%.",
        ".%\\",
        "😀%😀",
    ]
    values_df = make_string_df(
        spark, generate_strings("a_\n", 4) + generate_strings(".\\😀\n", 3)
    )
    matches_col = F.array(
        *(matches_like_pattern(F.col("text"), pattern) for pattern in patterns)
    )
    for value, matches in values_df.select("text", matches_col).collect():
        for pattern, is_match in zip(patterns, matches):
            regex = ".*".join(map(re.escape, pattern.split("%")))
            assert is_match == bool(re.fullmatch(regex, value, re.DOTALL)), (
                pattern,
                value,
            )


def test_like_pattern_with_many_wildcards_stays_fast_on_long_input(spark):
    df = make_string_df(spark, ["b" + "a" * 50_000])
    assert not df.select(matches_like_pattern(F.col("text"), "%a%a%a%a%a%b%")).first()[
        0
    ]
