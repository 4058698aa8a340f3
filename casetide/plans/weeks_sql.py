"""DuckDB SQL equivalents of the jobs in :mod:`casetide.plans.weeks`."""

from casetide.plans.shared_sql import CUTOFF, WEEK_START

RUN_CALENDAR = """
SELECT run_id, run_ts::DATE AS run_date, strftime(run_date, '%d/%m/%Y') AS run_date_text,
    isodow(run_date)::INT - 1 AS weekday, run_date - isodow(run_date)::INT AS date_to,
    week(run_date)::INT AS iso_week_current, week(run_date - 7)::INT AS iso_week_prev,
    isoyear(run_date - 7)::INT AS iso_year_prev,
    strftime(run_date, '%Y%m%d') || ' Byggesager fra uge ' || iso_week_prev || ' '
        || year(run_date) || '.xlsx' AS report_name,
    year(run_date) != iso_year_prev AS year_mismatch
FROM report_runs"""

CASE_REPORTING_WEEKS = f"""
SELECT *, (
    SELECT run_id FROM report_runs WHERE run_ts::DATE > cutoff ORDER BY run_ts, run_id LIMIT 1
) AS due_run_id
FROM (
    SELECT DISTINCT case_id, case_ts::DATE AS case_date, isoyear(case_ts)::INT AS iso_year,
        week(case_ts)::INT AS iso_week, {WEEK_START} AS week_start, {CUTOFF} AS cutoff
    FROM cases)"""
