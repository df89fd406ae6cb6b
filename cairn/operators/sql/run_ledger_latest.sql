-- Current ledger row per run: greatest completed_at (NULL lowest), then greatest status.
SELECT * FROM ingest_runs
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY completed_at DESC NULLS LAST, status DESC) = 1
