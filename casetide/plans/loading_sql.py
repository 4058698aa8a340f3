"""DuckDB SQL equivalents of the queries in :mod:`casetide.plans.loading`."""

from casetide.plans.shared_sql import LATEST_CHANGES_CTE


def monthly_counts_sql(condition: str) -> str:
    """Build a query that counts the register rows matching ``condition``, per table and month."""
    return " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, date_trunc('month', {timestamp_col})::DATE AS month,
                count(*) AS n_rows, count(DISTINCT t) AS n_distinct_rows,
                count(DISTINCT case_id) AS n_case_ids
            FROM {table} t WHERE {condition} GROUP BY month"""
        for table, timestamp_col in (
            ("cases", "case_ts"),
            ("case_info", "loaded_at"),
            ("case_fields", "loaded_at"),
        )
    )


SOURCE_TABLES_LOAD = monthly_counts_sql("true")

DELETED_CASE_ERASURE = f"""
WITH {LATEST_CHANGES_CTE},
register AS (
    SELECT 'cases' AS table_name, case_ts AS moment, case_id FROM cases
    UNION ALL SELECT 'case_info', loaded_at, case_id FROM case_info
    UNION ALL SELECT 'case_fields', loaded_at, case_id FROM case_fields
)
SELECT table_name, date_trunc('month', moment)::DATE AS month,
    count(*) FILTER (op = 'delete') AS n_erased_rows,
    count(DISTINCT case_id) FILTER (op = 'delete') AS n_erased_cases,
    count(*) - n_erased_rows AS n_kept_rows
FROM register LEFT JOIN latest USING (case_id) GROUP BY table_name, month"""
