-- Catalog of observation codes with row, patient and value counts and time span.
SELECT code, code_display, category, value_unit, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(DISTINCT patient_id) AS BIGINT) AS patients,
       CAST(COUNT(value_quantity) AS BIGINT) AS numeric_rows,
       CAST(COUNT(value_string) AS BIGINT) AS text_rows,
       MIN(effective_date) AS first_seen, MAX(effective_date) AS last_seen
FROM observations GROUP BY code, code_display, category, value_unit
