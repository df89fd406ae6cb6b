-- Living patient rows per risk tier, and how many have an active condition.
WITH cc AS (
  SELECT patient_id, COUNT(DISTINCT code) AS condition_count
  FROM conditions WHERE clinical_status = 'active' GROUP BY patient_id),
j AS (
  SELECT cc.condition_count,
         year(TIMESTAMP '2024-02-01 00:00:00') - year(p.birth_date) AS age
  FROM patients p LEFT JOIN cc ON p.patient_id = cc.patient_id
  WHERE p.deceased IS NOT TRUE)
SELECT CASE WHEN condition_count >= 5 AND age >= 65 THEN 'HIGH'
            WHEN condition_count >= 3 THEN 'MEDIUM' ELSE 'LOW' END AS risk_tier,
       CAST(COUNT(*) AS BIGINT) AS patients,
       CAST(COUNT(condition_count) AS BIGINT) AS with_conditions
FROM j GROUP BY 1
