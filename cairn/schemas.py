"""Declared schemas of the bundle landing table and the warehouse tables.

Tables are always read with these schemas, never inferred, so a run id such as
``007`` stays text and dates stay dates.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

BUNDLE_FILES = "path string, modified_at timestamp, content string"

PATIENTS = (
    "patient_id string, birth_date date, gender string, race string, ethnicity string, "
    "city string, state string, postal_code string, deceased boolean, deceased_date date, "
    "run_id string, loaded_at timestamp"
)

CONDITIONS = (
    "condition_id string, patient_id string, code string, code_display string, "
    "clinical_status string, onset_date date, abatement_date date, "
    "run_id string, loaded_at timestamp"
)

OBSERVATIONS = (
    "observation_id string, patient_id string, code string, code_display string, "
    "category string, value_quantity double, value_unit string, value_string string, "
    "effective_date timestamp, run_id string, loaded_at timestamp"
)

INGEST_RUNS = (
    "run_id string, started_at timestamp, completed_at timestamp, status string, "
    "source_bucket string, source_prefix string, files_processed bigint, "
    "patients_loaded bigint, conditions_loaded bigint, observations_loaded bigint, "
    "error_message string, parameters string"
)

QC_SUMMARY = (
    "run_id string, created_at timestamp, files_processed bigint, files_failed bigint, "
    "success_rate double, patients_count bigint, conditions_count bigint, "
    "observations_count bigint, conditions_per_patient double, "
    "observations_per_patient double, observation_date_min string, "
    "observation_date_max string, processing_duration_seconds double, "
    "records_per_second double"
)

# One row per committed batch of an ingest run; resuming a run skips these.
INGEST_PROGRESS = (
    "run_id string, batch_no int, files bigint, patients bigint, conditions bigint, "
    "observations bigint, loaded_at timestamp, committed_at timestamp"
)

# Files an earlier run has taken, so an incremental run can skip them.
FILES_SEEN = "path string, run_id string, batch_no int, failed boolean, taken_at timestamp"

# Files set aside by a run, with the reason.
REJECTED_FILES = "run_id string, path string, error string"

DATA_TABLES = ("patients", "conditions", "observations")

TABLE_DDL = {
    "bundle_files": BUNDLE_FILES,
    "patients": PATIENTS,
    "conditions": CONDITIONS,
    "observations": OBSERVATIONS,
    "ingest_runs": INGEST_RUNS,
    "qc_summary": QC_SUMMARY,
    "ingest_progress": INGEST_PROGRESS,
    "files_seen": FILES_SEEN,
    "rejected_files": REJECTED_FILES,
}

# The first column of each data table is its resource id.
ID_COLUMN = {"patients": "patient_id", "conditions": "condition_id",
             "observations": "observation_id"}

# Columns that must not be NULL when a data table row is written.
REQUIRED = {
    "patients": ("patient_id", "run_id", "loaded_at"),
    "conditions": ("condition_id", "patient_id", "run_id", "loaded_at"),
    "observations": ("observation_id", "patient_id", "run_id", "loaded_at"),
}


def struct(table: str) -> StructType:
    """The declared schema of a table as a StructType."""
    return StructType.fromDDL(TABLE_DDL[table])


def columns(table: str) -> list[str]:
    """Declared column names of a table, in order."""
    return struct(table).fieldNames()
