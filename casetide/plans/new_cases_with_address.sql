-- The cases with an address between two dates' 00:00, as they stand and without any exclusion.
SELECT DISTINCT
    cases.case_no,
    CAST(cases.case_ts AS DATE) AS Sagsdato,
    cases.class_code,
    case_info.case_type,
    case_info.address,
    cases.title
FROM cases
JOIN case_info ON case_info.case_id = cases.case_id
WHERE cases.case_ts BETWEEN :date_from AND :date_to
    AND case_info.address IS NOT NULL
ORDER BY Sagsdato, case_no;
