"""DuckDB SQL fragments shared by the jobs' queries. They favor clarity over performance."""

TESTED_VALUES_CTE = """
tested AS (
    SELECT 'class_code' AS column_name, case_id, class_code AS value FROM cases
    UNION ALL SELECT 'title', case_id, title FROM cases
    UNION ALL SELECT 'case_type', case_id, case_type FROM case_info
    UNION ALL SELECT 'field_value', case_id, field_value FROM case_fields
)"""

LIKE_PATTERN = r"replace(replace(match_pattern, '\', '\\'), '_', '\_')"

RULE_MATCHES_CTE = rf"""{TESTED_VALUES_CTE},
known_values AS (
    SELECT column_name, value FROM tested
    UNION SELECT 'class_code', class_code FROM case_changes
    UNION SELECT 'title', title FROM case_changes
),
matches AS (
    SELECT rule_id, active, column_name, value
    FROM known_values JOIN exclusion_rules USING (column_name)
    WHERE if(trimmed, trim(value, ' '), value) LIKE {LIKE_PATTERN} ESCAPE '\'
),
passing AS (
    SELECT column_name, value FROM known_values WHERE value IS NOT NULL
    EXCEPT SELECT column_name, value FROM matches WHERE active
)"""


def passes(column: str) -> str:
    """Build a predicate that checks an optionally qualified column against the exclusion rules.

    Requires ``RULE_MATCHES_CTE``.
    """
    name = column.rpartition(".")[2]
    return f"coalesce({column} IN (SELECT value FROM passing WHERE column_name = '{name}'), false)"


def passes_field_rules(case_alias: str, condition: str = "true") -> str:
    """Build a predicate for cases with no field rows or at least one that passes the rules.

    Only field rows (aliased ``f``) that match ``condition`` are considered.
    """
    subquery = f"SELECT 1 FROM case_fields f WHERE f.case_id = {case_alias}.case_id AND {condition}"
    return f"(NOT EXISTS ({subquery}) OR EXISTS ({subquery} AND {passes('f.field_value')}))"


def has_eligible_info(case_alias: str, condition: str = "true") -> str:
    """Build a predicate for cases with an eligible info row ``i`` that matches ``condition``."""
    return f"""EXISTS (
        SELECT 1 FROM case_info i
        WHERE i.case_id = {case_alias}.case_id AND i.address IS NOT NULL AND {condition}
            AND {passes("i.case_type")})"""


def is_reportable(case_alias: str) -> str:
    case_filter = (
        f"{passes(f'{case_alias}.class_code')} AND {passes(f'{case_alias}.title')}"
    )
    return f"({case_filter} AND {has_eligible_info(case_alias)} AND {passes_field_rules(case_alias)})"


def strict_date(expr: str) -> str:
    is_iso = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {expr} >= '0001'"
    return f"CASE WHEN {is_iso} THEN try_cast({expr} AS DATE) END"


REPORTABLE_CTE = f"""{RULE_MATCHES_CTE},
reportable AS (SELECT DISTINCT * FROM cases c WHERE {is_reportable("c")})"""

REPORT_COLUMNS = "case_no, case_date, case_type, address, title"

CLEANED_COLUMNS = """
    trim(c.case_no, ' ') AS case_no, c.case_ts::DATE AS case_date,
    trim(i.case_type, ' ') AS case_type, replace(coalesce(i.address, ''), '  ', ' ') AS address,
    trim(c.title, ' ') AS title"""

REPORT_ROWS_CTE = f"""{REPORTABLE_CTE},
listed AS (
    SELECT case_id, c.case_ts, {CLEANED_COLUMNS}
    FROM reportable c JOIN case_info i USING (case_id)
    WHERE i.address IS NOT NULL AND {passes("i.case_type")}
)"""

IN_REPORT_RANGE = "case_ts BETWEEN TIMESTAMP '2021-01-01' AND TIMESTAMP '2024-12-22'"

WEEK_START = "date_trunc('week', case_ts)::DATE"

CUTOFF = f"({WEEK_START} + if(case_ts > {WEEK_START} + 6, 13, 6))"

ADDRESS_KEY = (
    "trim(regexp_replace(replace(lower(address), ',', ' '), ' +', ' ', 'g'), ' ')"
)

ADDRESS_KEYS_CTE = f"""
address_keys AS (
    SELECT case_id, loaded_at, {ADDRESS_KEY} AS address_key
    FROM case_info WHERE regexp_matches(address, '[0-9]')
)"""

LATEST_CHANGES_CTE = """
latest AS (
    SELECT * FROM case_changes WHERE op IN ('insert', 'update', 'delete')
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY changed_at DESC, change_id DESC) = 1
)"""
