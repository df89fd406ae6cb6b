-- Vital sign statistics per code, display and unit with the exact lower median.
SELECT code, code_display AS vital_sign, value_unit AS unit,
       CAST(COUNT(*) AS BIGINT) AS observation_count,
       CAST(COUNT(DISTINCT patient_id) AS BIGINT) AS patient_count,
       ROUND(CAST(ROUND(AVG(value_quantity), 9) AS DECIMAL(38, 9)), 2)::DOUBLE AS avg_value,
       ROUND(CAST(ROUND(STDDEV_SAMP(value_quantity), 9) AS DECIMAL(38, 9)), 2)::DOUBLE AS std_dev,
       ROUND(CAST(ROUND(MIN(value_quantity), 9) AS DECIMAL(38, 9)), 2)::DOUBLE AS min_value,
       ROUND(CAST(ROUND(QUANTILE_DISC(value_quantity, 0.5), 9) AS DECIMAL(38, 9)), 2)::DOUBLE AS median_value,
       ROUND(CAST(ROUND(MAX(value_quantity), 9) AS DECIMAL(38, 9)), 2)::DOUBLE AS max_value
FROM observations
WHERE category = 'vital-signs' AND value_quantity IS NOT NULL
GROUP BY code, code_display, value_unit
ORDER BY observation_count DESC
