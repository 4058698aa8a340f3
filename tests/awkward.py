"""A small synthetic dataset covering the edge cases that the table schemas allow.

Values are drawn from short lists, so ties, duplicates and boundary timestamps are common. One hot
key accounts for about a third of each table.
"""

import json
import random
from dataclasses import asdict, replace
from datetime import datetime, timedelta

from casetide.operators.rules import STANDARD_RULES, Rule

HOT_CASE_ID = "case-007"
CASE_IDS = [f"case-{i:03d}" for i in range(260)] + ["", "CASE-001", "Ø", "😀", "\uff5e"]
ORPHAN_IDS = ["unknown-1", "unknown-2"]

CASE_NUMBERS = [
    *(None, "", "  ", "\t"),
    *("b100/2024/000003", "\tB100-2024-000009 ", "B100-2024-000001\n"),
]
CLASS_CODES = [
    None,
    "",
    " ",
    "02.00.20",
    "02.00.20 ",
    " 01.02.05",
    "02.41",
    "02.41.95",
    "00.00.07",
]
TITLES = [
    *(
        None,
        "",
        " ",
        " Plansager ",
        "plansager",
        "\tPlansager",
        "Plansager\u00a0",
        "TESTSAG",
    ),
    *("en testsag", "Fejl oprettet", "HENVIST TIL ny\nANSØGNINGSTYPE"),
    *(
        "ANSØGNINGSTYPE HENVIST TIL",
        "henvist til ansøgningstype",
        "BBR Erhvervsindsats  ",
    ),
    *("Fejloprettet testsag", "Hus (test_1)"),
    *(
        "Hus (testx1)",
        'a "b"; c\\',
        "a\r\nb\rc",
        "pa\u030a 😀",
        "c:\\temp",
        "aba",
        "abba",
        "#1",
    ),
]
CASE_TYPES = [
    *(
        None,
        "",
        "Aktindsigt",
        "Aktindsigt ",
        " Aktindsigt",
        "STIKPRØVEKONTROL",
        " Forhåndsdialog",
    ),
    *("Henvist til ny ansøgningstype i BOM 2", "henvist til ny ansøgningstype i bom"),
]
ADDRESSES = [
    *(
        None,
        "",
        "  ",
        "Ukendt",
        "Åvej 1,  8000 By",
        " ÅVEJ   1 8000 BY ",
        "Avej 1, 8000 By",
    ),
    *(
        "Åvejj 1, 8000 By",
        "vej 1, 8000 By",
        "Åvje 1, 8000 By",
        "Åvej\u00a01, 8000 By",
        "Åvej 2",
    ),
    *("1", "a1", "😀1", "\uff5e1", "a    b 3", "a\nb 3", "a\tb 3", 'Vej 4; "bag"'),
]
FIELD_VALUES = {
    "Kategori": [
        None,
        "",
        "Aktindsigt",
        "Juridisk",
        "Adresser",
        "juridisk ",
        "Arkiv",
        "Privat",
    ],
    "kategori": ["Juridisk"],
    None: [None, "Adresser", "x"],
    "Team": [None, "Team 1", "😀", "\uff5e"],
    "Status": [None, "Aktindsigt", "Afgjort"],
    "Areal": [
        "12",
        " 12,5 ",
        "12.50",
        "12,555",
        "1234567890",
        "999999999,99",
        "12\n",
        ",5",
        "-1",
    ],
    "Matrikel": [None, " ", "1", " 7-a", "7-a", "8-b", "9-c"],
}
DATE_TEXTS = [
    *(
        "2024-11-24",
        "2024-12-01",
        "2024-12-04",
        "2024-12-22",
        "1900-01-01",
        "9999-12-31",
    ),
    *(
        "0001-01-01",
        "2024-02-29",
        "2023-02-29",
        "0000-01-01",
        " 2024-12-01 ",
        "2024-12-01\n",
    ),
    *(
        "2024-1-5",
        "20241201",
        "01-12-2024",
        "01/12/2024",
        "01/12-2024",
        "2024-12-01T23:59:59",
    ),
    *("2024-12-01 24:00:00", "2024-12-01 10:00", "", None, 20241201),
]
MALFORMED_PAYLOADS = [
    None,
    "",
    "[]",
    "null",
    "7",
    '"x"',
    "{}",
    '{"case_id": "a"',
    "{} x",
    "{'a': 1}",
]
MESSAGES = [
    *("Run started", "Run ended", "Upload done", "Upload failed: x", "Try failed: a\nb")
    * 3,
    *(
        "Try failed:",
        "run started",
        "Run started ",
        None,
        "Rule broken: x",
        "Upload done!",
    ),
    *("Rows found: 7", "Rows found: 012", "Rows found: 1234567890", "Rows found: 5\n"),
    *(
        "Watermark set to 2024-12-01",
        "Watermark set to 2024-12-08",
        "Watermark set to 2024-02-30",
    ),
]
RULES = [
    *STANDARD_RULES.rules,
    Rule("title", "%testsag%"),
    Rule("title", "ab%ba"),
    Rule("title", "c:\\t%"),
    Rule("address", "%"),
    Rule("no such column", "%", active=False),
    Rule("title", "%(test_1)", trimmed=True, active=False),
    Rule("title", "%Fejl%oprettet%", active=False),
    Rule("title", "", trimmed=True, active=False),
    Rule("class_code", "%%", active=False),
    Rule("case_type", "Forhåndsdialog", trimmed=True, active=False),
    Rule("field_value", "Arkiv", active=False),
]
BOUNDARY_TIMESTAMPS = [
    *(None, datetime(1899, 12, 30), datetime(1900, 1, 1), datetime(2099, 12, 31)),
    *(datetime(2020, 12, 31, 23, 59), datetime(2021, 1, 1), datetime(2020, 2, 3)),
    *(datetime(2023, 12, 2), datetime(2023, 12, 3, 6), datetime(2023, 12, 9)),
]
TIMES_OF_DAY = [
    timedelta(0),
    timedelta(0),
    timedelta(microseconds=1),
    timedelta(hours=6),
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate the rows of every table, keyed by table name."""
    rng = random.Random(seed)
    choose = rng.choice

    def default_or_random(default, alternatives: list, default_prob: float = 0.7):
        return default if rng.random() < default_prob else choose(alternatives)

    def random_timestamp() -> datetime:
        day = datetime(2024, 11, 3) + timedelta(
            weeks=rng.randrange(10), days=choose([0, 0, 1, 3])
        )
        return day + choose(TIMES_OF_DAY)

    def random_case_id() -> str:
        return default_or_random(HOT_CASE_ID, CASE_IDS + ORPHAN_IDS, 1 / 3)

    def make_case_attributes() -> dict:
        return {
            "case_no": default_or_random(
                f"B10{choose('01')}-2024-{rng.randrange(90):06d}", CASE_NUMBERS
            ),
            "case_ts": default_or_random(random_timestamp(), BOUNDARY_TIMESTAMPS, 0.8),
            "class_code": default_or_random("02.41.10", CLASS_CODES, 0.8),
            "title": default_or_random(" Carport", TITLES, 0.5),
        }

    def make_case_info() -> dict:
        row = {
            "case_type": default_or_random("Hus ", CASE_TYPES),
            "loaded_at": random_timestamp(),
        }
        return {
            "case_id": random_case_id(),
            "address": default_or_random("Torvet 1", ADDRESSES, 1 / 3),
            **row,
        }

    def make_case_field() -> dict:
        name = choose([*FIELD_VALUES, "Kategori", "Kategori", "Henvist til"])
        value = choose(
            FIELD_VALUES.get(name)
            or [f" {random_case_id()}", random_case_id(), random_case_id(), " ", None]
        )
        field = {"field_name": name, "field_value": value}
        return {"case_id": random_case_id(), **field, "loaded_at": random_timestamp()}

    def make_case_change(change_id: int) -> dict:
        row = {
            **choose(
                [
                    cases[0],
                    choose(cases),
                    {**make_case_attributes(), "case_id": random_case_id()},
                ]
            )
        }
        op = default_or_random(
            "update", ["insert", "delete", "delete", "Update", None], 0.5
        )
        return {
            **row,
            "change_id": change_id,
            "op": op,
            "changed_at": random_timestamp(),
        }

    def make_queue_element(element_id: int) -> dict:
        payload = {
            "case_id": default_or_random(" a", [None, "", " ", "\t", 7]),
            "address": default_or_random("Vej 1", [None, " ", ["Vej 1"]]),
            **{
                name: default_or_random(choose(DATE_TEXTS[:6]), DATE_TEXTS)
                for name in ("date_from", "date_to")
            },
            "case_date": default_or_random("2024-12-01", DATE_TEXTS, 0.3),
        }
        return {
            "element_id": element_id,
            "queue_name": default_or_random(
                "case_intake", ["report_request"] * 3 + ["archive_scan"]
            ),
            "status": default_or_random(
                "NEW", ["DONE", "FAILED", "IN_PROGRESS", "done"]
            ),
            "payload": default_or_random(json.dumps(payload), MALFORMED_PAYLOADS, 0.85),
            "created_at": default_or_random(
                random_timestamp(), BOUNDARY_TIMESTAMPS[1:], 0.9
            ),
            "ended_at": default_or_random(random_timestamp(), BOUNDARY_TIMESTAMPS),
            "message": choose([None, "note"]),
        }

    def make_log_entry(log_id: int) -> dict:
        offset = timedelta(
            minutes=15 * rng.randrange(300), microseconds=choose([0, 0, 1])
        )
        return {
            "log_id": log_id,
            "process_name": choose(["big", "big", "big", "small", "Small", ""]),
            "log_ts": datetime(2024, 3, 30) + offset,
            "log_level": choose(["ERROR", "INFO", "error"]),
            "message": choose(MESSAGES),
        }

    def add_duplicates(rows: list[dict]) -> list[dict]:
        all_rows = rows + rng.choices(rows, k=30) + [rows[0]] + [rows[1]] * 25
        return rng.sample(all_rows, len(all_rows))

    hot_case = {
        "case_no": "B1",
        "case_ts": random_timestamp(),
        "class_code": "02.41.10",
        "title": "Carport",
    }
    cases = [{"case_id": HOT_CASE_ID, **hot_case, "loaded_at": random_timestamp()}]
    cases += [
        {"case_id": id_, **make_case_attributes(), "loaded_at": random_timestamp()}
        for id_ in CASE_IDS
        if id_ != HOT_CASE_ID
    ]
    cloned_cases = [{**row, "case_id": f"twin-{row['case_id']}"} for row in cases[:40]]
    cloned_case_info = [
        {**make_case_info(), "case_id": row["case_id"], "address": "Torvet 1"}
        for row in cloned_cases
    ]
    return {
        "cases": add_duplicates(cases + cloned_cases),
        "case_info": add_duplicates(
            [make_case_info() for _ in range(560)] + cloned_case_info
        ),
        "case_fields": add_duplicates([make_case_field() for _ in range(600)]),
        "case_changes": add_duplicates([make_case_change(i) for i in range(300)]),
        "queue_elements": [make_queue_element(i) for i in rng.sample(range(700), 700)],
        "run_logs": [make_log_entry(i) for i in rng.sample(range(900), 900)],
        "report_runs": [{"run_id": i, "run_ts": random_timestamp()} for i in range(16)],
        "job_constants": [
            {"constant_name": "report_watermark", "constant_value": "2024-11-24"},
            {"constant_name": "copy_contact", "constant_value": None},
        ],
        "exclusion_rules": [
            asdict(replace(rule, rule_id=i - 2)) for i, rule in enumerate(RULES)
        ],
    }
