-- Population summary by gender, race, ethnicity and state over every patients row.
SELECT gender, race, ethnicity, state,
       CAST(COUNT(*) AS BIGINT) AS patient_count,
       ROUND(CAST(ROUND((COUNT(*) * 100.0::DOUBLE / SUM(COUNT(*)) OVER ()), 9) AS DECIMAL(38, 9)), 2)::DOUBLE AS percentage,
       CAST(COUNT(*) FILTER (WHERE deceased) AS BIGINT) AS deceased_count,
       ROUND(CAST(ROUND(AVG(year(TIMESTAMP '2024-02-01 00:00:00') - year(birth_date)), 9) AS DECIMAL(38, 9)), 1)::DOUBLE AS avg_age
FROM patients
GROUP BY gender, race, ethnicity, state
ORDER BY patient_count DESC
