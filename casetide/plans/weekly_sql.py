"""DuckDB SQL equivalents of the jobs in :mod:`casetide.plans.weekly`."""

from casetide.plans.report_sql import STANDARD_ROWS
from casetide.plans.shared_sql import (
    REPORT_ROWS_CTE,
    REPORT_COLUMNS,
    REPORTABLE_CTE,
    strict_date,
)

RAW_WATERMARK = """(
    SELECT coalesce(max(constant_value), '1900-01-01') AS stored
    FROM job_constants WHERE constant_name = 'report_watermark')"""

WATERMARK = f"(SELECT {strict_date('stored')} FROM {RAW_WATERMARK})"

ISO_WATERMARK = f"""(
    SELECT try_strptime(
        regexp_extract(stored, '^[^T ]*'), ['%Y-%m-%d', '%Y%m%d', '%G-W%V-%u', '%GW%V%u', '%G-W%V']
    )::DATE FROM {RAW_WATERMARK})"""

IN_RUN_RANGE = f"case_ts BETWEEN {WATERMARK} AND TIMESTAMP '2024-12-29'"

IN_DELIVERY_RANGE = f"case_ts BETWEEN {ISO_WATERMARK} AND TIMESTAMP '2024-12-29'"

WEEKLY_REPORT_RUN = f"{STANDARD_ROWS} AND {IN_DELIVERY_RANGE}"

QUERY_FILE_WEEKLY_DELIVERY = f"""
SELECT nullif(case_no, '') AS case_no, case_date, nullif(class_code, '') AS class_code,
    nullif(case_type, '') AS case_type, nullif(address, '') AS address, nullif(title, '') AS title,
    count(*) OVER () AS n_rows, max(case_date) OVER () AS next_watermark
FROM (
    SELECT DISTINCT case_no, case_ts::DATE AS case_date, class_code, case_type, address, title
    FROM cases JOIN case_info USING (case_id)
    WHERE address IS NOT NULL AND {IN_DELIVERY_RANGE})"""

WEEKLY_RUN_SUMMARY = f"""
WITH {REPORT_ROWS_CTE}
SELECT DATE '2025-01-01' AS run_date, {WATERMARK} AS date_from, DATE '2024-12-29' AS date_to,
    count(*) AS n_cases, max(case_date) AS max_case_date,
    1 AS iso_week_current, 52 AS iso_week_prev, 2024 AS iso_year_prev,
    '20250101 Byggesager fra uge 52 2025.xlsx' AS report_name
FROM (SELECT DISTINCT {REPORT_COLUMNS} FROM listed WHERE {IN_RUN_RANGE})"""

WATERMARK_UPSERT = f"""
WITH {REPORTABLE_CTE},
moved AS (
    SELECT 'report_watermark' AS constant_name, max(case_ts)::DATE::VARCHAR AS constant_value
    FROM reportable WHERE {IN_RUN_RANGE} HAVING count(*) > 0
)
SELECT * FROM moved UNION ALL SELECT * FROM job_constants ANTI JOIN moved USING (constant_name)"""

WEEKLY_RUNS_WITH_RESTART = f"""
WITH {REPORT_ROWS_CTE},
first_run AS (
    SELECT DISTINCT DATE '2024-12-02' AS run_date, {REPORT_COLUMNS}
    FROM listed WHERE case_ts BETWEEN DATE '1900-01-01' AND DATE '2024-12-01'
),
two_runs AS (
    SELECT * FROM first_run
    UNION SELECT DATE '2024-12-09', {REPORT_COLUMNS} FROM listed
    WHERE case_ts >= (SELECT coalesce(max(case_date), DATE '1900-01-01') FROM first_run)
        AND case_ts <= DATE '2024-12-08'
)
SELECT * FROM two_runs
UNION SELECT DATE '2024-12-23', {REPORT_COLUMNS} FROM listed
WHERE case_ts >= (SELECT coalesce(max(case_date), DATE '1900-01-01') FROM two_runs)
    AND case_ts <= DATE '2024-12-22'"""
