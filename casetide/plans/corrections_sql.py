"""DuckDB SQL reference queries for :mod:`casetide.plans.corrections`."""

from casetide.plans.shared_sql import (
    CLEANED_COLUMNS,
    IN_REPORT_RANGE,
    LATEST_CHANGES_CTE,
    RULE_MATCHES_CTE,
    passes_field_rules,
    is_reportable,
    passes,
)

VALUES = "case_no, case_ts, class_code, title"

MERGED = f"""{LATEST_CHANGES_CTE},
merged AS (
    SELECT case_id, {VALUES}, change_id AS last_change_id FROM latest WHERE op != 'delete'
    UNION SELECT case_id, {VALUES}, NULL FROM cases ANTI JOIN latest USING (case_id)
)"""

CASE_CHANGES_MERGE = f"WITH {MERGED} SELECT * FROM merged"

CASE_VERSION_HISTORY = f"""
WITH states AS (
    SELECT case_id, changed_at, change_id, {VALUES}, false AS deleted
    FROM case_changes WHERE op IN ('insert', 'update')
    UNION SELECT case_id, changed_at, change_id, NULL, NULL, NULL, NULL, true
    FROM case_changes WHERE op = 'delete'
    UNION SELECT case_id, NULL, NULL, {VALUES}, false FROM cases
),
kept AS (
    SELECT *, to_json(struct_pack({VALUES}, deleted))::VARCHAR AS content FROM states
    QUALIFY content IS DISTINCT FROM
        lag(content) OVER (PARTITION BY case_id ORDER BY changed_at NULLS FIRST, change_id)
)
SELECT case_id, (row_number() OVER in_order)::INT AS version, {VALUES}, deleted,
    changed_at AS valid_from, lead(changed_at) OVER in_order AS valid_to
FROM kept WINDOW in_order AS (PARTITION BY case_id ORDER BY changed_at NULLS FIRST, change_id)"""

REPORTED_COLUMNS = "case_id, case_ts::DATE AS day, trim(case_no, ' ') AS case_no, trim(title, ' ') AS title"

REPORT_CORRECTIONS = f"""
WITH {RULE_MATCHES_CTE}, {MERGED},
was AS (SELECT DISTINCT {REPORTED_COLUMNS} FROM cases c WHERE case_ts IS NOT NULL AND {is_reportable("c")}),
now AS (SELECT {REPORTED_COLUMNS} FROM merged c WHERE case_ts IS NOT NULL AND {is_reportable("c")})
SELECT case_id,
    if(was.day IS NULL, 'added', if(now.day IS NULL, 'withdrawn', 'amended')) AS correction,
    was.day AS old_date, now.day AS new_date
FROM was FULL JOIN now USING (case_id)
WHERE was.day IS DISTINCT FROM now.day OR was.case_no IS DISTINCT FROM now.case_no
    OR was.title IS DISTINCT FROM now.title"""

AS_OF = "TIMESTAMP '2025-01-01'"

CASE_REPORT_AS_OF = f"""
WITH {RULE_MATCHES_CTE},
latest AS (
    SELECT * FROM case_changes WHERE op IN ('insert', 'update', 'delete') AND changed_at <= {AS_OF}
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY changed_at DESC, change_id DESC) = 1
),
corrected AS (
    SELECT case_id, {VALUES} FROM latest WHERE op != 'delete'
    UNION SELECT case_id, {VALUES} FROM cases ANTI JOIN latest USING (case_id)
    WHERE loaded_at <= {AS_OF}
)
SELECT DISTINCT {CLEANED_COLUMNS}
FROM corrected c JOIN case_info i USING (case_id)
WHERE {IN_REPORT_RANGE} AND {passes("c.class_code")} AND {passes("c.title")}
    AND i.loaded_at <= {AS_OF} AND i.address IS NOT NULL AND {passes("i.case_type")}
    AND {passes_field_rules("c", f"f.loaded_at <= {AS_OF}")}"""
