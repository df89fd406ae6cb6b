-- Row count of each clinical data table.
SELECT 'patients' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM patients
UNION ALL SELECT 'conditions', CAST(COUNT(*) AS BIGINT) FROM conditions
UNION ALL SELECT 'observations', CAST(COUNT(*) AS BIGINT) FROM observations
