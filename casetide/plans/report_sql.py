"""DuckDB SQL equivalents of the jobs in :mod:`casetide.plans.report`."""

from casetide.plans.shared_sql import CLEANED_COLUMNS, IN_REPORT_RANGE

JOINED_TABLES = """
cases c LEFT JOIN case_info i ON i.case_id = c.case_id
LEFT JOIN case_fields f ON f.case_id = c.case_id"""

IS_ACCEPTED_VALUE = "field_value NOT IN ('Aktindsigt', 'Juridisk', 'Adresser')"

STANDARD_ROWS = f"""
SELECT DISTINCT {CLEANED_COLUMNS}
FROM cases c JOIN case_info i USING (case_id)
WHERE i.address IS NOT NULL
    AND NOT (c.class_code IN ('02.00.20', '01.02.05', '01.04.00')
        OR i.case_type IN ('Stikprøvekontrol', 'Aktindsigt', 'Klagesager JUR', 'Klagesager BYG')
        OR starts_with(i.case_type, 'Henvist til ny ansøgningstype i BOM')
        OR trim(c.title, ' ') IN ('Plansager', 'BBR Erhvervsindsats')
        OR regexp_matches(c.title, '(?s)HENVIST TIL.*ANSØGNINGSTYPE|Fejloprettet|testsag'))
    AND case_id NOT IN (
        SELECT case_id FROM case_fields
        EXCEPT SELECT case_id FROM case_fields WHERE {IS_ACCEPTED_VALUE})"""

CASE_REPORT = f"{STANDARD_ROWS} AND {IN_REPORT_RANGE}"

CASE_REPORT_IGNORE_CASE = f"""
SELECT DISTINCT {CLEANED_COLUMNS}
FROM cases c JOIN case_info i USING (case_id)
WHERE {IN_REPORT_RANGE} AND i.address IS NOT NULL
    AND NOT (rtrim(c.class_code, ' ') IN ('02.00.20', '01.02.05', '01.04.00')
        OR rtrim(lower(i.case_type), ' ')
            IN ('stikprøvekontrol', 'aktindsigt', 'klagesager jur', 'klagesager byg')
        OR starts_with(lower(i.case_type), 'henvist til ny ansøgningstype i bom')
        OR trim(lower(c.title), ' ') IN ('plansager', 'bbr erhvervsindsats')
        OR regexp_matches(c.title, '(?is)HENVIST TIL.*ANSØGNINGSTYPE|Fejloprettet|testsag'))
    AND case_id NOT IN (
        SELECT case_id FROM case_fields
        EXCEPT SELECT case_id FROM case_fields
        WHERE rtrim(lower(field_value), ' ') NOT IN ('aktindsigt', 'juridisk', 'adresser'))"""

CASE_DETAIL_JOIN = f"""
SELECT c.case_id, {CLEANED_COLUMNS}, f.field_name, f.field_value,
    i.case_id IS NOT NULL AS has_info, f.case_id IS NOT NULL AS has_field
FROM {JOINED_TABLES}"""

FIELD_RULE_VERDICTS = f"""
SELECT c.case_id, count(f.case_id) AS n_fields,
    count(*) FILTER ({IS_ACCEPTED_VALUE}) AS n_accepted,
    if(n_fields = 0, 'no fields', if(n_accepted > 0, 'accepted', 'rejected')) AS verdict,
    verdict != 'rejected' AS kept
FROM (SELECT DISTINCT case_id FROM cases) c LEFT JOIN case_fields f ON f.case_id = c.case_id
GROUP BY c.case_id"""
