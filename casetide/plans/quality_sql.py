"""DuckDB SQL equivalents of the plans in :mod:`casetide.plans.quality`."""

from casetide.plans.queues_sql import validated_intake_cte
from casetide.plans.shared_sql import ADDRESS_KEY

CASE_OUTCOME_SPLIT = """
SELECT case_id, if(message IS NULL, 'DONE', 'FAILED') AS status, message
FROM (
    SELECT DISTINCT case_id,
        CASE WHEN coalesce(trim(case_no, ' '), '') = '' THEN 'missing key'
            WHEN case_ts IS NULL THEN 'bad date'
            WHEN coalesce(trim(class_code, ' '), '') = '' THEN 'missing class code'
            WHEN case_id NOT IN (SELECT case_id FROM case_info) THEN 'missing info'
            WHEN case_id NOT IN (SELECT case_id FROM case_info WHERE trim(address, ' ') != '')
                THEN 'missing address'
        END AS message
    FROM cases)"""

INTAKE_RECONCILIATION = f"""
WITH {validated_intake_cte("DONE")},
sent AS (SELECT *, {ADDRESS_KEY} AS sent_key FROM checked)
SELECT element_id, case_id,
    CASE WHEN fault IS NOT NULL THEN 'unreadable'
        WHEN case_id NOT IN (SELECT case_id FROM cases) THEN 'unknown case'
        WHEN NOT EXISTS (FROM cases c WHERE c.case_id = s.case_id AND case_ts::DATE = case_date)
            THEN 'other date'
        WHEN NOT EXISTS (FROM case_info i WHERE i.case_id = s.case_id AND {ADDRESS_KEY} = sent_key)
            THEN 'other address'
        ELSE 'agrees' END AS finding
FROM sent s"""

TEXT_COLUMNS = {
    "cases": ("case_no", "class_code", "title"),
    "case_info": ("case_type", "address"),
    "case_fields": ("field_name", "field_value"),
}

SOURCE_COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS n_rows,
            count(*) FILTER (v IS NULL) AS n_null,
            count(*) FILTER (regexp_full_match(v, ' *')) AS n_blank,
            count(*) FILTER (regexp_matches(v, '[^ ]') AND (v LIKE ' %' OR v LIKE '% ')) n_padded,
            count(*) FILTER (v LIKE '%  %') AS n_double_space,
            count(DISTINCT v) AS n_distinct, max(length(v))::INT AS max_length
        FROM (SELECT {name} AS v FROM {table})"""
    for table, column_names in TEXT_COLUMNS.items()
    for name in column_names
)

JOIN_KEY_AUDIT = """
WITH counted AS (
    SELECT case_id,
        [(SELECT count(*) FROM cases t WHERE t.case_id = ids.case_id),
         (SELECT count(*) FROM case_info t WHERE t.case_id = ids.case_id),
         (SELECT count(*) FROM case_fields t WHERE t.case_id = ids.case_id)] AS n
    FROM (
        SELECT case_id FROM cases UNION SELECT case_id FROM case_info
        UNION SELECT case_id FROM case_fields) ids
),
banded AS (
    SELECT case_id, n[1] * greatest(n[2], 1) * greatest(n[3], 1) AS joined,
        [if(k < 2, k::VARCHAR, if(k < 10, '2-9', if(k < 100, '10-99', '100+'))) FOR k IN n] AS bands
    FROM counted
)
SELECT bands[1] AS case_band, bands[2] AS info_band, bands[3] AS field_band,
    count(*) AS n_case_ids, sum(joined)::BIGINT AS n_joined_rows,
    first(case_id ORDER BY joined DESC, case_id) AS worst_case_id
FROM banded GROUP BY case_band, info_band, field_band"""

NUMBERED_CASES_CTE = """
numbered AS (
    SELECT DISTINCT *, replace(upper(trim(case_no, ' ' || chr(9))), '/', '-') AS number FROM cases
)"""

DUPLICATE_CASE_NUMBERS = f"""
WITH {NUMBERED_CASES_CTE}
SELECT number, count(*) AS n_cases, first(case_id ORDER BY loaded_at, case_id) AS first_case_id,
    if(count(DISTINCT [case_ts::DATE::VARCHAR, trim(title, ' ')]) = 1, 'double entry', 'reused')
        AS kind
FROM numbered WHERE number != '' GROUP BY number HAVING count(*) > 1"""

CASE_NUMBER_GAPS = f"""
WITH {NUMBERED_CASES_CTE},
used AS (
    SELECT DISTINCT split_part(number, '-', 1) AS series,
        try_cast(split_part(number, '-', 2) AS INT) AS year,
        try_cast(split_part(number, '-', 3) AS INT) AS n
    FROM numbered WHERE regexp_full_match(number, '[A-Z][0-9]{{3}}-[0-9]{{4}}-[0-9]{{6}}')
)
SELECT series, year, n + 1 AS gap_from,
    lead(n) OVER (PARTITION BY series, year ORDER BY n) - 1 AS gap_to,
    gap_to - gap_from + 1 AS n_missing
FROM used QUALIFY n_missing > 0"""
