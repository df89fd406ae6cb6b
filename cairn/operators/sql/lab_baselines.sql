-- Laboratory baselines per code, display and unit for groups of 50 or more values.
SELECT code, code_display, value_unit,
       AVG(value_quantity) AS mean_val, STDDEV_SAMP(value_quantity) AS std_val,
       CAST(COUNT(*) AS BIGINT) AS total_obs
FROM observations
WHERE category = 'laboratory' AND value_quantity IS NOT NULL
GROUP BY code, code_display, value_unit
HAVING COUNT(*) >= 50
