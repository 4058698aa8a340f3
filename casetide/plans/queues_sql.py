"""DuckDB SQL equivalents of the plans in :mod:`casetide.plans.queues`."""

from casetide.plans.shared_sql import REPORT_ROWS_CTE, REPORT_COLUMNS, strict_date

PARSED_ELEMENTS_CTE = """
parsed AS (
    SELECT *, if(json_valid(payload) AND regexp_matches(payload, '^\\s*[{]'), payload, NULL) AS body
    FROM queue_elements
)"""


def json_string_field(name: str) -> str:
    return f"if(json_type(body, '$.{name}') = 'VARCHAR', body ->> '$.{name}', NULL)"


def validated_intake_cte(status: str) -> str:
    return f"""{PARSED_ELEMENTS_CTE},
checked AS (
    SELECT element_id, created_at, row_number() OVER (ORDER BY created_at, element_id) AS place,
        {json_string_field("case_id")} AS case_id, {strict_date(json_string_field("case_date"))} AS case_date,
        {json_string_field("address")} AS address,
        CASE WHEN body IS NULL THEN 'bad payload'
            WHEN coalesce(trim(case_id, ' '), '') = '' THEN 'missing key'
            WHEN case_date IS NULL THEN 'bad date'
            WHEN coalesce(trim(address, ' '), '') = '' THEN 'missing address'
        END AS fault,
        if(fault IS NULL, 'DONE', 'FAILED') AS outcome
    FROM parsed WHERE queue_name = 'case_intake' AND status = '{status}'
)"""


QUEUE_RUN = f"""
WITH {validated_intake_cte("NEW")}
SELECT element_id, queue_name, coalesce(outcome, status) AS status,
    if(outcome IS NULL, message, fault) AS message, outcome IS NOT NULL AS taken
FROM queue_elements LEFT JOIN (SELECT * FROM checked WHERE place <= 100) USING (element_id)"""

QUEUE_RELEASE_STUCK = """
SELECT element_id, queue_name, 'NEW' AS status, created_at, started_at FROM queue_elements e
WHERE e.status = 'IN_PROGRESS' AND coalesce(started_at, created_at) < TIMESTAMP '2024-12-31'"""

QUEUE_DRAIN = f"""
WITH {validated_intake_cte("NEW")}
SELECT element_id, (place + 99) // 100 AS run_no, outcome AS status, fault AS message,
    if(fault IS NULL, case_id, NULL) AS case_id, if(fault IS NULL, case_date, NULL) AS case_date
FROM checked"""

QUEUE_REPORT_REQUESTS = f"""
WITH {REPORT_ROWS_CTE}, {PARSED_ELEMENTS_CTE},
requests AS (
    SELECT element_id, {strict_date(json_string_field("date_from"))} AS date_from,
        {strict_date(json_string_field("date_to"))} AS date_to, date_from IS NULL OR date_to IS NULL AS is_bad
    FROM parsed WHERE queue_name = 'report_request' AND status = 'NEW'
),
report_lines AS (SELECT case_ts, dense_rank() OVER (ORDER BY {REPORT_COLUMNS}) AS line FROM listed)
SELECT element_id, if(is_bad, 'FAILED', 'DONE') AS status,
    if(is_bad, NULL, count(DISTINCT line)) AS n_rows
FROM requests LEFT JOIN report_lines ON case_ts BETWEEN date_from AND date_to
GROUP BY element_id, is_bad"""

QUEUE_DATE_PARSE = f"""
WITH {PARSED_ELEMENTS_CTE},
typed AS (
    SELECT element_id, {json_string_field("case_date")} AS date_text, trim(date_text, ' ') AS bare,
        CASE regexp_replace(bare, '[0-9]', '9', 'g')
            WHEN '9999-99-99' THEN try_strptime(bare, '%Y-%m-%d')
            WHEN '9999-99-99 99:99:99' THEN try_strptime(bare, '%Y-%m-%d %H:%M:%S')
            WHEN '9999-99-99T99:99:99' THEN try_strptime(bare, '%Y-%m-%dT%H:%M:%S')
            WHEN '99999999' THEN try_strptime(bare, '%Y%m%d')
            WHEN '99-99-9999' THEN try_strptime(bare, '%d-%m-%Y')
            WHEN '99/99/9999' THEN try_strptime(bare, '%d/%m/%Y')
        END AS moment
    FROM parsed WHERE queue_name = 'case_intake'
)
SELECT element_id, date_text, if(year(moment) >= 1, moment, NULL) AS parsed_ts,
    parsed_ts::DATE AS case_date
FROM typed"""

QUEUE_BACKLOG_DAILY = """
WITH spans AS (
    SELECT queue_name, status, created_at::DATE AS opened,
        CASE WHEN status NOT IN ('DONE', 'FAILED') THEN NULL
            WHEN ended_at >= created_at THEN ended_at::DATE
            ELSE opened END AS closed
    FROM queue_elements
),
days AS (
    SELECT queue_name,
        unnest(generate_series(DATE '2021-01-01', DATE '2025-01-05', INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT DISTINCT queue_name FROM queue_elements)
)
SELECT queue_name, day, count(*) FILTER (opened = day) AS n_opened,
    count(*) FILTER (closed = day AND status = 'DONE') AS n_done,
    count(*) FILTER (closed = day AND status = 'FAILED') AS n_failed,
    count(*) FILTER (opened <= day AND (closed IS NULL OR closed > day)) AS backlog
FROM days JOIN spans USING (queue_name) GROUP BY queue_name, day"""
