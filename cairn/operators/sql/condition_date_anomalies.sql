-- Per condition code and display: contradictory or impossible condition dates.
SELECT code, code_display, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE abatement_date < onset_date) AS BIGINT) AS abatement_before_onset,
       CAST(COUNT(*) FILTER (WHERE onset_date > DATE '2024-02-01') AS BIGINT) AS onset_after_as_of,
       CAST(COUNT(*) FILTER (WHERE clinical_status = 'active' AND abatement_date IS NOT NULL) AS BIGINT)
         AS active_with_abatement,
       CAST(COUNT(*) FILTER (WHERE onset_date IS NULL) AS BIGINT) AS missing_onset
FROM conditions GROUP BY code, code_display
