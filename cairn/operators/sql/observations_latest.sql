-- Current row per observation_id: greatest loaded_at, ties by greatest run_id, then by the whole row.
SELECT * FROM observations
QUALIFY row_number() OVER (PARTITION BY observation_id ORDER BY loaded_at DESC, run_id DESC, observation_id DESC NULLS LAST, patient_id DESC NULLS LAST, code DESC NULLS LAST, code_display DESC NULLS LAST, category DESC NULLS LAST, value_quantity DESC NULLS LAST, value_unit DESC NULLS LAST, value_string DESC NULLS LAST, effective_date DESC NULLS LAST, run_id DESC NULLS LAST, loaded_at DESC NULLS LAST) = 1
