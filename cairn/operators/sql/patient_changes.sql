-- Patients loaded more than once, with distinct values per demographic (NULL is a value).
WITH p AS (
  SELECT patient_id, COUNT(*) AS loads,
         COUNT(DISTINCT birth_date) + MAX(CASE WHEN birth_date IS NULL THEN 1 ELSE 0 END) AS birth_dates,
         COUNT(DISTINCT gender) + MAX(CASE WHEN gender IS NULL THEN 1 ELSE 0 END) AS genders,
         COUNT(DISTINCT race) + MAX(CASE WHEN race IS NULL THEN 1 ELSE 0 END) AS races,
         COUNT(DISTINCT city) + MAX(CASE WHEN city IS NULL THEN 1 ELSE 0 END) AS cities,
         COUNT(DISTINCT state) + MAX(CASE WHEN state IS NULL THEN 1 ELSE 0 END) AS states,
         COUNT(DISTINCT postal_code) + MAX(CASE WHEN postal_code IS NULL THEN 1 ELSE 0 END) AS postal_codes,
         COUNT(DISTINCT deceased) + MAX(CASE WHEN deceased IS NULL THEN 1 ELSE 0 END) AS deceased_flags
  FROM patients GROUP BY patient_id)
SELECT patient_id, CAST(loads AS BIGINT) AS loads, CAST(birth_dates AS BIGINT) AS birth_dates,
       CAST(genders AS BIGINT) AS genders, CAST(races AS BIGINT) AS races,
       CAST(cities AS BIGINT) AS cities, CAST(states AS BIGINT) AS states,
       CAST(postal_codes AS BIGINT) AS postal_codes, CAST(deceased_flags AS BIGINT) AS deceased_flags,
       (birth_dates > 1 OR genders > 1 OR races > 1 OR cities > 1 OR states > 1
        OR postal_codes > 1 OR deceased_flags > 1) AS changed
FROM p WHERE loads >= 2
