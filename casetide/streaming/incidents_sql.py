"""DuckDB SQL equivalent of the final result of :mod:`casetide.streaming.incidents`."""

STREAM_ERROR_BURSTS = """
WITH errors AS (
    SELECT process_name, log_ts,
        lag(log_ts) OVER (PARTITION BY process_name ORDER BY log_ts) AS previous_ts
    FROM run_logs WHERE log_level = 'ERROR'
),
numbered AS (
    SELECT *, count(*) FILTER (log_ts > previous_ts + INTERVAL 30 MINUTE)
        OVER (PARTITION BY process_name ORDER BY log_ts) AS incident_no
    FROM errors
)
SELECT process_name, min(log_ts) AS first_ts, max(log_ts) AS last_ts, count(*) AS n_errors,
    count(*) >= 3 AS alert
FROM numbered GROUP BY process_name, incident_no"""
