-- Rows, distinct ids, repeated ids and exact duplicate rows per data table.
SELECT 'patients' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(DISTINCT patient_id) AS BIGINT) AS distinct_ids,
       CAST((SELECT COUNT(*) FROM (SELECT patient_id FROM patients GROUP BY 1 HAVING COUNT(*) >= 2)) AS BIGINT) AS repeated_ids,
       CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM patients)) AS BIGINT) AS exact_duplicate_rows
FROM patients
UNION ALL
SELECT 'conditions', CAST(COUNT(*) AS BIGINT), CAST(COUNT(DISTINCT condition_id) AS BIGINT),
       CAST((SELECT COUNT(*) FROM (SELECT condition_id FROM conditions GROUP BY 1 HAVING COUNT(*) >= 2)) AS BIGINT),
       CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM conditions)) AS BIGINT)
FROM conditions
UNION ALL
SELECT 'observations', CAST(COUNT(*) AS BIGINT), CAST(COUNT(DISTINCT observation_id) AS BIGINT),
       CAST((SELECT COUNT(*) FROM (SELECT observation_id FROM observations GROUP BY 1 HAVING COUNT(*) >= 2)) AS BIGINT),
       CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM observations)) AS BIGINT)
FROM observations
