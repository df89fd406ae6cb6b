-- Current row per condition_id: greatest loaded_at, ties by greatest run_id, then by the whole row.
SELECT * FROM conditions
QUALIFY row_number() OVER (PARTITION BY condition_id ORDER BY loaded_at DESC, run_id DESC, condition_id DESC NULLS LAST, patient_id DESC NULLS LAST, code DESC NULLS LAST, code_display DESC NULLS LAST, clinical_status DESC NULLS LAST, onset_date DESC NULLS LAST, abatement_date DESC NULLS LAST, run_id DESC NULLS LAST, loaded_at DESC NULLS LAST) = 1
