"""DuckDB SQL equivalents of the queries in :mod:`casetide.plans.logs`."""

from casetide.plans.shared_sql import strict_date

NUMBERED_LINES_CTE = """
lines AS (
    SELECT *, row_number() OVER in_order AS line_no,
        count(*) FILTER (message = 'Run started') OVER in_order AS run_no
    FROM run_logs WINDOW in_order AS (PARTITION BY process_name ORDER BY log_ts, log_id)
)"""

RUN_LOG_OUTCOMES = f"""
WITH {NUMBERED_LINES_CTE}
SELECT arg_min(log_id, line_no) AS start_log_id, process_name,
    count(*) FILTER (message LIKE 'Try failed:%') AS n_failed_tries,
    CASE WHEN bool_or(message LIKE 'Rule broken:%') THEN 'stopped'
        WHEN n_failed_tries >= 3 THEN 'gave up'
        WHEN count(*) FILTER (message = 'Run ended') = 0 THEN 'unfinished'
        ELSE 'ok' END AS outcome,
    (epoch_us(max(log_ts)) - epoch_us(min(log_ts))) // 1000000 AS seconds,
    arg_max(try_cast(message[13:] AS BIGINT), line_no)
        FILTER (regexp_full_match(message, 'Rows found: [0-9]{{1,9}}')) AS rows_found
FROM lines WHERE run_no > 0 GROUP BY process_name, run_no"""

SILENT_DELIVERY_FAILURES = f"""
WITH {NUMBERED_LINES_CTE},
moves AS (
    SELECT *, {strict_date("message[18:]")} AS resend_to,
        lag(resend_to) OVER (PARTITION BY process_name ORDER BY line_no) AS resend_from
    FROM lines WHERE message LIKE 'Watermark set to %' AND resend_to IS NOT NULL
),
uploads AS (SELECT * FROM lines WHERE message = 'Upload done' OR message LIKE 'Upload failed:%')
SELECT m.log_id, m.process_name, resend_from, resend_to
FROM moves m JOIN uploads u
    ON u.process_name = m.process_name AND u.run_no = m.run_no AND u.line_no < m.line_no
WHERE m.run_no > 0
GROUP BY ALL HAVING arg_max(u.message, u.line_no) != 'Upload done'"""

RUN_FAILURE_CAUSES = r"""
WITH failures AS (
    SELECT process_name, log_ts,
        regexp_extract(message, '^(Try failed|Rule broken|Upload failed|Mail failed):([^\r\n]*)',
            ['what', 'why']) AS parts
    FROM run_logs
)
SELECT date_trunc('week', log_ts)::DATE AS week_start,
    lower(split_part(parts.what, ' ', 1)) AS step,
    regexp_replace(trim(parts.why, ' '), '[0-9]+', '#', 'g') AS cause,
    count(*) AS n_lines, count(DISTINCT process_name) AS n_processes
FROM failures WHERE parts.what != '' GROUP BY ALL"""

PROCESS_FRESHNESS = f"""
WITH lines AS (SELECT * FROM run_logs WHERE log_ts < DATE '2025-01-06'),
starts AS (SELECT *, date_trunc('week', log_ts) AS week FROM lines WHERE message = 'Run started'),
runs AS (
    SELECT process_name, count(*) AS n_runs, max(log_ts) AS last_run_ts,
        len(generate_series(min(week), TIMESTAMP '2025-01-05', INTERVAL 7 DAY))
            - count(DISTINCT week) AS n_weeks_skipped
    FROM starts GROUP BY process_name
),
last_moves AS (
    SELECT process_name, {strict_date("message[18:]")} AS watermark
    FROM lines WHERE message LIKE 'Watermark set to %' AND watermark IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY process_name ORDER BY log_ts DESC, log_id DESC) = 1
)
SELECT process_name, coalesce(n_runs, 0) AS n_runs, last_run_ts, n_weeks_skipped, watermark,
    (DATE '2025-01-05' - watermark)::INT AS days_behind
FROM (SELECT DISTINCT process_name FROM lines)
LEFT JOIN runs USING (process_name) LEFT JOIN last_moves USING (process_name)"""
