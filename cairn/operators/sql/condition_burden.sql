-- Per patient id: distinct active codes and the first ten distinct names in code-point order.
SELECT patient_id,
       CAST(COUNT(DISTINCT code) AS BIGINT) AS condition_count,
       COALESCE(list_slice(list_sort(list_distinct(list(code_display) FILTER (WHERE code_display IS NOT NULL))), 1, 10), [])
         AS conditions
FROM conditions
WHERE clinical_status = 'active'
GROUP BY patient_id
