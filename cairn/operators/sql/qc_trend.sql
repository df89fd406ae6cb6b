-- Monthly QC trend over every qc_summary row.
WITH m AS (
  SELECT strftime(created_at AT TIME ZONE 'UTC', '%Y-%m') AS month, CAST(COUNT(*) AS BIGINT) AS runs,
         CAST(COALESCE(SUM(files_processed), 0) AS BIGINT) AS files_processed,
         CAST(COALESCE(SUM(files_failed), 0) AS BIGINT) AS files_failed,
         COALESCE(SUM(observations_count), 0) AS obs, COALESCE(SUM(patients_count), 0) AS pat
  FROM qc_summary GROUP BY 1)
SELECT month, runs, files_processed, files_failed,
       CASE WHEN files_processed + files_failed > 0
            THEN 100.0::DOUBLE * files_processed / (files_processed + files_failed) ELSE 0.0 END AS success_rate,
       CASE WHEN pat > 0 THEN obs::DOUBLE / pat ELSE 0.0 END AS observations_per_patient
FROM m
