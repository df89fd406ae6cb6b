-- Runs still running more than 1,800 seconds before the clock.
WITH cur AS (
  SELECT * FROM ingest_runs
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY completed_at DESC NULLS LAST, status DESC) = 1)
SELECT run_id, started_at,
       CAST((epoch_us(TIMESTAMPTZ '2024-02-01 00:00:00+00') - epoch_us(started_at)) // 1000000 AS BIGINT) AS age_seconds
FROM cur
WHERE status = 'running' AND started_at < TIMESTAMPTZ '2024-02-01 00:00:00+00' - INTERVAL 1800 SECOND
