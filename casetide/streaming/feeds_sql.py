"""DuckDB SQL equivalents of the final results of :mod:`casetide.streaming.feeds`."""

from casetide.plans.corrections_sql import VALUES
from casetide.plans.queues_sql import validated_intake_cte
from casetide.plans.report_sql import IS_ACCEPTED_VALUE
from casetide.plans.shared_sql import LATEST_CHANGES_CTE

STREAM_FIELD_VERDICTS = f"""
SELECT case_id, count(*) AS n_fields, min(loaded_at) AS first_seen_at,
    min(loaded_at) FILTER ({IS_ACCEPTED_VALUE}) AS accepted_at,
    CASE WHEN accepted_at = first_seen_at THEN 'accepted'
        WHEN accepted_at IS NOT NULL THEN 'accepted later'
        ELSE 'rejected' END AS verdict
FROM case_fields GROUP BY case_id"""

STREAM_CHANGES_UPSERT = f"""
WITH {LATEST_CHANGES_CTE}
SELECT case_id, change_id, false AS deleted, {VALUES} FROM latest WHERE op != 'delete'
UNION ALL SELECT case_id, change_id, true, NULL, NULL, NULL, NULL FROM latest WHERE op = 'delete'"""

STREAM_QUEUE_OUTCOMES = f"""
WITH {validated_intake_cte("NEW")}
SELECT created_at::DATE AS day, coalesce(fault, 'done') AS outcome, count(*) AS n_elements
FROM checked GROUP BY day, fault"""
