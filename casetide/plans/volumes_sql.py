"""DuckDB SQL equivalents of the jobs in :mod:`casetide.plans.volumes`."""

from casetide.plans.shared_sql import REPORT_ROWS_CTE, REPORTABLE_CTE, WEEK_START


def week_starts_sql(first_week: str) -> str:
    return f"unnest(generate_series(DATE '{first_week}', DATE '2024-12-30', INTERVAL 7 DAY))::DATE"


WEEKLY_COUNTS_BY_TYPE = f"""
WITH {REPORT_ROWS_CTE},
typed AS (
    SELECT DISTINCT case_type, case_id, {WEEK_START} AS week FROM listed WHERE case_ts IS NOT NULL
),
grid AS (
    SELECT case_type, {week_starts_sql("2021-01-04")} AS week_start
    FROM (SELECT DISTINCT case_type FROM typed)
)
SELECT case_type, week_start, count(*) FILTER (week = week_start) AS n_cases,
    count(*) FILTER (week BETWEEN week_start - 21 AND week_start) AS n_four_weeks,
    count(*) FILTER (week = week_start - 364) AS n_year_before
FROM grid JOIN typed USING (case_type) GROUP BY case_type, week_start"""

WEEKLY_VOLUME_ANOMALIES = f"""
WITH counts AS (
    SELECT week_start, count(DISTINCT case_id) AS n_cases
    FROM (SELECT {week_starts_sql("2021-01-04")} AS week_start) LEFT JOIN cases ON {WEEK_START} = week_start
    GROUP BY week_start
)
SELECT week_start, n_cases,
    median(n_cases) OVER (ORDER BY week_start ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS usual,
    if(n_cases > 2 * usual, 'surge', if(2 * n_cases < usual, 'drop', 'normal')) AS flag
FROM counts QUALIFY week_start >= DATE '2021-03-01'"""

CLASS_CODE_ROLLUP = rf"""
WITH {REPORTABLE_CTE},
coded AS (
    SELECT DISTINCT case_id, year(case_ts)::INT AS year, trim(class_code, ' ') AS bare,
        if(regexp_full_match(bare, '\d\d\.\d\d\.\d\d'),
            ['all', bare[:2], bare[:5], bare], ['all', 'unknown']) AS codes
    FROM cases WHERE case_ts IS NOT NULL
)
SELECT year, level, code, count(*) AS n_cases,
    count(*) FILTER (case_id IN (SELECT case_id FROM reportable)) AS n_reportable
FROM (SELECT *, unnest(range(len(codes)))::INT AS level, unnest(codes) AS code FROM coded)
GROUP BY year, level, code"""
