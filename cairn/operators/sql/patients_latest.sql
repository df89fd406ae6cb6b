-- Current row per patient_id: greatest loaded_at, ties by greatest run_id, then by the whole row.
SELECT * FROM patients
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY loaded_at DESC, run_id DESC, patient_id DESC NULLS LAST, birth_date DESC NULLS LAST, gender DESC NULLS LAST, race DESC NULLS LAST, ethnicity DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, postal_code DESC NULLS LAST, deceased DESC NULLS LAST, deceased_date DESC NULLS LAST, run_id DESC NULLS LAST, loaded_at DESC NULLS LAST) = 1
