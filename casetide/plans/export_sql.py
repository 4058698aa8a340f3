"""DuckDB SQL equivalents of the queries in :mod:`casetide.plans.export`."""

from casetide.plans.shared_sql import (
    CUTOFF,
    IN_REPORT_RANGE,
    REPORT_ROWS_CTE,
    REPORT_COLUMNS,
)

REPORT_FILE_EXPORT = f"""
WITH {REPORT_ROWS_CTE}
SELECT
    row_number() OVER (
        ORDER BY r.case_date, case_no NULLS FIRST, case_type, address, title) AS line_no,
    case_no, strftime(r.case_date, '%d-%m-%Y') AS case_date, case_type, address, title
FROM (SELECT DISTINCT {REPORT_COLUMNS} FROM listed WHERE {IN_REPORT_RANGE}) r"""

REPORT_COLUMN_WIDTHS = f"""
WITH {REPORT_ROWS_CTE},
cells AS (
    SELECT unnest([0, 1, 2, 3, 4]) AS ordinal,
        unnest(['Sagsnummer', 'Sagsdato', 'Sagsart', 'Adresse', 'Titel']) AS header,
        unnest([case_no, case_date::VARCHAR, case_type, address, title]) AS cell
    FROM listed WHERE {IN_REPORT_RANGE}
)
SELECT ordinal, header, (2 + greatest(length(header), max(coalesce(length(cell), 4))))::INT AS width
FROM cells GROUP BY ordinal, header"""

REPORT_BACKFILL = f"""
WITH {REPORT_ROWS_CTE}
SELECT DISTINCT {CUTOFF} AS date_to, {REPORT_COLUMNS} FROM listed WHERE case_ts IS NOT NULL"""
