"""DuckDB SQL equivalents of the plans in :mod:`casetide.plans.replay`, replaying runs in order."""

from casetide.plans.shared_sql import (
    CUTOFF,
    REPORTABLE_CTE,
    RULE_MATCHES_CTE,
    passes_field_rules,
    has_eligible_info,
    is_reportable,
    passes,
)

REPLAY_CTE = f"""RECURSIVE {REPORTABLE_CTE},
runs AS (
    SELECT *, row_number() OVER (ORDER BY run_ts, run_id) AS run_no,
        run_ts::DATE - isodow(run_ts)::INT AS date_to
    FROM report_runs
),
due AS MATERIALIZED (
    SELECT run_no, run_id, case_id, case_ts::DATE AS case_date
    FROM runs JOIN reportable ON loaded_at <= run_ts AND case_ts <= date_to
),
due_dates AS MATERIALIZED (SELECT DISTINCT run_no, case_date FROM due),
marks(run_no, watermark) AS (
    SELECT 1::BIGINT, DATE '1900-01-01'
    UNION ALL
    SELECT m.run_no + 1, coalesce(max(case_date), watermark)
    FROM marks m JOIN runs USING (run_no)
    LEFT JOIN due_dates d ON d.run_no = m.run_no AND case_date >= watermark
    GROUP BY m.run_no, watermark
),
in_view AS (SELECT * FROM due JOIN marks USING (run_no)),
reported AS (SELECT * FROM in_view WHERE case_date >= watermark)"""

RUN_REPLAY = f"""
WITH {REPLAY_CTE},
firsts AS (SELECT min(run_no) AS run_no FROM reported GROUP BY case_id)
SELECT run_id, started.watermark AS date_from, date_to,
    (SELECT count(*) FROM reported WHERE run_no = runs.run_no) AS n_cases,
    (SELECT count(*) FROM firsts WHERE run_no = runs.run_no) AS n_new,
    ended.watermark AS next_watermark
FROM runs JOIN marks started ON started.run_no = runs.run_no
JOIN marks ended ON ended.run_no = runs.run_no + 1"""

REREPORTED_CASES = f"""
WITH {REPLAY_CTE}
SELECT case_id, case_date, count(*) AS times_reported,
    arg_min(run_id, run_no) AS first_run_id, arg_max(run_id, run_no) AS last_run_id
FROM reported GROUP BY case_id, case_date HAVING count(*) > 1"""

MISSED_LATE_CASES = f"""
WITH {REPLAY_CTE}
SELECT case_id, case_date, run_id AS due_run_id, watermark,
    (watermark - case_date)::INT AS days_behind
FROM in_view ANTI JOIN reported USING (case_id)
QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY run_no) = 1"""

REPORT_DELIVER_ONCE = f"""
WITH {REPLAY_CTE}
SELECT case_id, run_id, case_date, case_date < watermark AS recovered
FROM in_view WHERE case_date >= watermark - 28
QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY run_no) = 1"""

LATENESS_DAYS_TRADEOFF = f"""
WITH {REPLAY_CTE}
SELECT lateness_days, (SELECT count(DISTINCT case_id) FROM due) AS n_due,
    count(DISTINCT case_id) AS n_delivered,
    (SELECT count(DISTINCT case_id) FROM due) - n_delivered AS n_missed, count(case_id) AS n_reads
FROM (SELECT unnest([0, 7, 14, 28, 56, 112]) AS lateness_days)
LEFT JOIN in_view ON watermark - case_date <= lateness_days
GROUP BY lateness_days"""

REPORT_DRIFT = f"""
WITH {RULE_MATCHES_CTE},
dated AS (
    SELECT DISTINCT *, {CUTOFF} + INTERVAL 30 HOUR AS due_ts FROM cases WHERE case_ts IS NOT NULL
),
judged AS (
    SELECT *, {is_reportable("c")} AS listed_now,
        {passes("c.class_code")} AND {passes("c.title")} AS own_ok,
        {has_eligible_info("c", "i.loaded_at <= c.due_ts")} AS info_then,
        {passes_field_rules("c", "f.loaded_at <= c.due_ts")} AS fields_then
    FROM dated c
)
SELECT case_id, due_ts,
    CASE WHEN NOT listed_now THEN 'wrongly listed'
        WHEN loaded_at > due_ts THEN 'late case'
        WHEN NOT info_then THEN 'late info'
        ELSE 'late fields' END AS cause
FROM judged WHERE listed_now != (loaded_at <= due_ts AND own_ok AND info_then AND fields_then)"""
