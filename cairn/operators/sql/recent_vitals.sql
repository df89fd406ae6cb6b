-- Per patient id: vital-sign maxima since 365 days before the clock, and the latest time.
SELECT patient_id,
       MAX(CASE WHEN code = '8310-5' THEN value_quantity END) AS last_temp_c,
       MAX(CASE WHEN code = '8867-4' THEN value_quantity END) AS last_heart_rate,
       MAX(CASE WHEN code = '8480-6' THEN value_quantity END) AS last_systolic_bp,
       MAX(effective_date) AS last_vital_date
FROM observations
WHERE category = 'vital-signs'
  AND effective_date >= TIMESTAMPTZ '2024-02-01 00:00:00+00' - INTERVAL 365 DAY
GROUP BY patient_id
