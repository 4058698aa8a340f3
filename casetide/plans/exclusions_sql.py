"""DuckDB SQL equivalents of the queries in :mod:`casetide.plans.exclusions`."""

from casetide.plans.shared_sql import (
    LIKE_PATTERN,
    REPORTABLE_CTE,
    RULE_MATCHES_CTE,
    WEEK_START,
    passes_field_rules,
    has_eligible_info,
    passes,
)

CASE_CHECKS_CTE = f"""{RULE_MATCHES_CTE},
judged AS (
    SELECT DISTINCT case_id, case_ts, {passes("c.class_code")} AS code_ok,
        {passes_field_rules("c")} AS fields_ok, case_id IN (SELECT case_id FROM case_info) AS has_info,
        case_id IN (SELECT case_id FROM case_info WHERE {passes("case_type")}) AS type_ok,
        {passes("c.title")} AS title_ok, {has_eligible_info("c")} AS address_ok
    FROM cases c
)"""

CASE_EXCLUSION_REASONS = f"""
WITH {CASE_CHECKS_CTE},
explained AS (
    SELECT case_id, concat_ws(',',
        if(case_ts IS NULL, 'date', NULL), if(code_ok, NULL, 'class_code'),
        if(fields_ok, NULL, 'fields'), if(has_info, NULL, 'no_info'),
        if(has_info AND NOT type_ok, 'case_type', NULL), if(title_ok, NULL, 'title'),
        if(type_ok AND NOT address_ok, 'address', NULL)) AS reasons
    FROM judged
)
SELECT case_id, split_part(reasons, ',', 1) AS first_reason, reasons
FROM explained WHERE reasons != ''"""

EXCLUSION_FUNNEL = f"""
WITH {CASE_CHECKS_CTE},
stopped AS (
    SELECT *, list_position(
        [code_ok, fields_ok, has_info, type_ok, title_ok, address_ok, false], false) AS at_step
    FROM judged
)
SELECT {WEEK_START} AS week_start, count(*) AS n_cases,
    count(*) FILTER (at_step > 1) AS after_class_code,
    count(*) FILTER (at_step > 2) AS after_fields,
    count(*) FILTER (at_step > 3) AS after_info,
    count(*) FILTER (at_step > 4) AS after_case_type,
    count(*) FILTER (at_step > 5) AS after_title,
    count(*) FILTER (at_step > 6) AS after_address
FROM stopped GROUP BY week_start"""

EXCLUSION_RULE_HITS = f"""
WITH {RULE_MATCHES_CTE},
hits AS (
    SELECT rule_id, case_id, NOT EXISTS (
        SELECT 1 FROM matches other
        WHERE other.active AND other.rule_id != m.rule_id
            AND other.column_name = m.column_name AND other.value = m.value) AS alone
    FROM matches m JOIN tested USING (column_name, value)
)
SELECT rule_id, active, count(case_id) AS n_rows, count(DISTINCT case_id) AS n_cases,
    count(*) FILTER (alone) AS n_only
FROM exclusion_rules LEFT JOIN hits USING (rule_id) GROUP BY rule_id, active"""

PROPOSED_RULE_IMPACT = f"""
WITH {REPORTABLE_CTE},
needed AS (
    SELECT * FROM (
        SELECT * FROM tested WHERE column_name != 'case_type'
        UNION SELECT 'case_type', case_id, case_type FROM case_info WHERE address IS NOT NULL)
    SEMI JOIN passing USING (column_name, value) SEMI JOIN reportable USING (case_id)
),
lost AS (
    SELECT rule_id, case_id
    FROM exclusion_rules JOIN needed USING (column_name)
    LEFT JOIN matches m USING (rule_id, column_name, value)
    GROUP BY rule_id, case_id HAVING count(m.active) = count(*)
)
SELECT rule_id, (SELECT count(*) FROM reportable) AS n_reportable, count(case_id) AS n_lost
FROM exclusion_rules LEFT JOIN lost USING (rule_id) WHERE NOT active GROUP BY rule_id"""

RULE_NEAR_MISSES = rf"""
WITH {RULE_MATCHES_CTE}
SELECT rule_id, value, count(*) AS n_rows, count(DISTINCT case_id) AS n_cases
FROM tested JOIN passing USING (column_name, value) JOIN exclusion_rules USING (column_name)
WHERE active
    AND lower(trim(value, E' \t\r\n')) LIKE lower(trim({LIKE_PATTERN}, E' \t\r\n')) ESCAPE '\'
GROUP BY rule_id, value"""

EXCLUDED_REVIEW_SAMPLE = f"""
WITH {RULE_MATCHES_CTE}
SELECT rule_id, case_id,
    (row_number() OVER (
        PARTITION BY rule_id ORDER BY md5(rule_id || ':' || case_id), case_id))::INT AS pick,
    count(*) OVER (PARTITION BY rule_id) AS n_population
FROM (
    SELECT DISTINCT rule_id, case_id FROM matches JOIN tested USING (column_name, value)
    WHERE active)
QUALIFY pick <= 20"""
