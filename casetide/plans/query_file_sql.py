"""DuckDB SQL equivalent of the example query in :mod:`casetide.plans.query_file`."""

from casetide.plans.shared_sql import IN_REPORT_RANGE

QUERY_FILE_RUN = f"""
SELECT class_code, count(DISTINCT case_id) AS n_cases,
    n_cases - count(DISTINCT case_id) FILTER (address IS NOT NULL) AS n_without_address,
    max(case_ts)::DATE AS max_case_date
FROM cases LEFT JOIN case_info USING (case_id)
WHERE {IN_REPORT_RANGE} GROUP BY class_code"""
