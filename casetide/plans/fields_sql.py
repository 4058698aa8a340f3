"""DuckDB SQL equivalents of the queries in :mod:`casetide.plans.fields`."""

CASE_FIELDS_LATEST = r"""
WITH current_values AS (
    SELECT *, trim(field_value, ' ') AS bare FROM case_fields
    QUALIFY row_number() OVER (
        PARTITION BY case_id, field_name ORDER BY loaded_at DESC, field_value DESC NULLS LAST) = 1
)
SELECT case_id,
    max(field_value) FILTER (field_name = 'Kategori') AS category,
    max(field_value) FILTER (field_name = 'Team') AS team,
    max(field_value) FILTER (field_name = 'Status') AS status,
    max(field_value) FILTER (field_name = 'Matrikel') AS parcel,
    max(try_cast(replace(bare, ',', '.') AS DECIMAL(11, 2)))
        FILTER (field_name = 'Areal' AND regexp_full_match(bare, '\d{1,9}([,.]\d{1,2})?')) area_m2
FROM current_values GROUP BY case_id"""

CASE_REFERRAL_CHAINS = """
WITH RECURSIVE successors AS MATERIALIZED (
    SELECT case_id, trim(field_value, ' ') AS successor
    FROM case_fields WHERE field_name = 'Henvist til' AND successor != ''
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY loaded_at DESC, successor DESC) = 1
),
walks(case_id, reached, visited) AS (
    SELECT case_id, successor, [case_id] FROM successors
    UNION ALL
    SELECT w.case_id, s.successor, list_append(visited, reached)
    FROM walks w JOIN successors s ON s.case_id = w.reached
    WHERE NOT list_contains(visited, reached)
),
ends AS (SELECT * FROM walks WHERE reached NOT IN (SELECT case_id FROM successors))
SELECT case_id,
    CASE WHEN reached IS NULL THEN 'loop'
        WHEN reached IN (SELECT case_id FROM cases) THEN 'resolved'
        ELSE 'dangling' END AS outcome,
    reached AS final_case_id, len(visited)::INT AS hops
FROM successors LEFT JOIN ends USING (case_id)"""
