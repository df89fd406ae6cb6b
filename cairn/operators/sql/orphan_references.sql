-- Fact rows whose patient id matches no patient, and those a urn:uuid strip resolves.
WITH ids AS (SELECT DISTINCT patient_id FROM patients),
f AS (SELECT 'conditions' AS table_name, patient_id FROM conditions
      UNION ALL SELECT 'observations', patient_id FROM observations),
o AS (SELECT f.* FROM f WHERE patient_id NOT IN (SELECT patient_id FROM ids))
SELECT t.table_name,
       CAST(COUNT(o.patient_id) AS BIGINT) AS orphan_rows,
       CAST(COUNT(*) FILTER (WHERE starts_with(o.patient_id, 'urn:uuid:')
            AND substr(o.patient_id, 10) IN (SELECT patient_id FROM ids)) AS BIGINT) AS urn_rows,
       CAST(COUNT(o.patient_id) - COUNT(*) FILTER (WHERE starts_with(o.patient_id, 'urn:uuid:')
            AND substr(o.patient_id, 10) IN (SELECT patient_id FROM ids)) AS BIGINT) AS unknown_rows,
       CAST(COUNT(DISTINCT o.patient_id) AS BIGINT) AS orphan_patients
FROM (VALUES ('conditions'), ('observations')) t(table_name)
LEFT JOIN o ON o.table_name = t.table_name
GROUP BY t.table_name
