-- Cases per subject code between two dates' 00:00, and how many of them have no address.
WITH in_range AS (
    SELECT DISTINCT case_id, class_code, CAST(case_ts AS DATE) AS case_date
    FROM cases
    WHERE case_ts BETWEEN :date_from AND :date_to
),
with_address AS (
    SELECT DISTINCT case_id FROM case_info WHERE address IS NOT NULL
)
SELECT
    class_code,
    count(*) AS n_cases,
    count_if(with_address.case_id IS NULL) AS n_without_address,
    max(case_date) AS max_case_date
FROM in_range
LEFT JOIN with_address ON with_address.case_id = in_range.case_id
GROUP BY class_code;
