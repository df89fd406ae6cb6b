-- Ledger counts against rows present per run id.
WITH cur AS (
  SELECT * FROM ingest_runs
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY completed_at DESC NULLS LAST, status DESC) = 1),
p AS (SELECT run_id, COUNT(*) AS n FROM patients GROUP BY 1),
c AS (SELECT run_id, COUNT(*) AS n FROM conditions GROUP BY 1),
o AS (SELECT run_id, COUNT(*) AS n FROM observations GROUP BY 1),
ids AS (SELECT run_id FROM cur UNION SELECT run_id FROM p UNION SELECT run_id FROM c
        UNION SELECT run_id FROM o)
SELECT ids.run_id, cur.status,
       cur.patients_loaded, CAST(COALESCE(p.n, 0) AS BIGINT) AS patients_found,
       cur.conditions_loaded, CAST(COALESCE(c.n, 0) AS BIGINT) AS conditions_found,
       cur.observations_loaded, CAST(COALESCE(o.n, 0) AS BIGINT) AS observations_found,
       COALESCE(cur.status = 'success' AND cur.patients_loaded = COALESCE(p.n, 0)
                AND cur.conditions_loaded = COALESCE(c.n, 0)
                AND cur.observations_loaded = COALESCE(o.n, 0), FALSE) AS consistent
FROM ids LEFT JOIN cur USING (run_id) LEFT JOIN p USING (run_id) LEFT JOIN c USING (run_id)
LEFT JOIN o USING (run_id)
