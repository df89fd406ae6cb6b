-- The ten most recently started runs with whole-second duration.
WITH cur AS (
  SELECT * FROM ingest_runs
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY completed_at DESC NULLS LAST, status DESC) = 1)
SELECT run_id, started_at, completed_at, status, files_processed, patients_loaded,
       conditions_loaded, observations_loaded,
       CAST(trunc(epoch_us(completed_at) - epoch_us(started_at)) // 1000000 AS BIGINT) AS duration_seconds
FROM cur ORDER BY started_at DESC, run_id DESC LIMIT 10
