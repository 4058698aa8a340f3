"""DuckDB SQL equivalents of the final results of :mod:`casetide.streaming.cases`."""

from casetide.plans.report_sql import STANDARD_ROWS
from casetide.plans.shared_sql import WEEK_START

STREAM_CASE_REPORT = f"{STANDARD_ROWS} AND case_ts IS NOT NULL"

STREAM_WEEKLY_COUNTS = f"""
SELECT {WEEK_START} AS week_start, count(DISTINCT case_id) AS n_cases,
    count(DISTINCT case_id) FILTER (loaded_at > {WEEK_START} + 7 + INTERVAL 6 HOUR) AS n_late
FROM cases WHERE case_ts IS NOT NULL GROUP BY week_start"""

STREAM_CASE_INFO_MATCH = """
SELECT c.case_id, if(count(address) > 0, 'complete', 'overdue') AS status,
    count(DISTINCT address) AS n_addresses,
    if(count(address) > 0, greatest(c.loaded_at, min(i.loaded_at)), NULL) AS ready_at
FROM cases c LEFT JOIN case_info i
    ON i.case_id = c.case_id AND address IS NOT NULL
    AND i.loaded_at BETWEEN c.loaded_at - INTERVAL 24 HOUR AND c.loaded_at + INTERVAL 168 HOUR
GROUP BY c.case_id, c.loaded_at"""
