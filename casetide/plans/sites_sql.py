"""DuckDB SQL equivalents of the jobs in :mod:`casetide.plans.sites`, where expressible in SQL."""

from casetide.plans.shared_sql import ADDRESS_KEYS_CTE

ADDRESS_CASE_HISTORY = f"""
WITH {ADDRESS_KEYS_CTE},
visits AS (
    SELECT DISTINCT address_key, case_id, case_ts, case_ts::DATE AS day
    FROM address_keys JOIN cases USING (case_id) WHERE case_ts IS NOT NULL
)
SELECT v.address_key, v.case_id, count(e.case_id) AS n_earlier,
    last(e.case_id ORDER BY e.case_ts, e.case_id) AS previous_case_id,
    min(v.day - e.day)::INT AS days_since_previous,
    count(*) FILTER (v.day - e.day <= 365) AS n_past_year
FROM visits v LEFT JOIN visits e
    ON e.address_key = v.address_key AND (e.case_ts, e.case_id) < (v.case_ts, v.case_id)
GROUP BY v.address_key, v.case_id"""

ADDRESS_SPELLING_PAIRS = f"""
WITH {ADDRESS_KEYS_CTE},
spellings AS (
    SELECT address_key, count(DISTINCT case_id) AS n_cases,
        regexp_extract(address_key, '^[^0-9]*') AS street, address_key[length(street) + 1:] AS rest
    FROM address_keys GROUP BY address_key
)
SELECT a.address_key AS key_a, b.address_key AS key_b,
    a.n_cases AS n_cases_a, b.n_cases AS n_cases_b
FROM spellings a JOIN spellings b ON a.rest = b.rest AND a.address_key < b.address_key
WHERE list_bool_or([
    left(a.street, n) = left(b.street, n) AND (
        substr(a.street, n + 2) IN (substr(b.street, n + 1), substr(b.street, n + 2))
        OR substr(a.street, n + 1) = substr(b.street, n + 2))
    FOR n IN range(length(a.street) + 1)])"""
