-- Per run: rows, undated rows, rows over a year older than their load, future-dated rows.
SELECT run_id, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE effective_date IS NULL) AS BIGINT) AS undated_rows,
       CAST(COUNT(*) FILTER (WHERE effective_date < loaded_at - INTERVAL 365 DAY) AS BIGINT) AS late_rows,
       CAST(COUNT(*) FILTER (WHERE effective_date > loaded_at) AS BIGINT) AS future_rows
FROM observations GROUP BY run_id
