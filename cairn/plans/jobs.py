"""Job entry points: each takes a session and the location of the tables.

``location`` is either an export folder holding ``<table>.parquet`` files
(``bundle_files``, ``patients``, ``conditions``, ``observations``,
``ingest_runs``, ``qc_summary``) or a warehouse root. Read-only reports
return their result as a DataFrame; jobs that write take the warehouse to
change and leave every other table as it was.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn import schemas
from cairn.operators import analytics, bundle_reports, cohorts, courses, export, flatten, quality
from cairn.operators import runs as ledger
from cairn.plans import ingest as ingest_plan
from cairn.session import apply_required_conf, scratch_path
from cairn.sources import bundles as B
from cairn.sources.landing import read_landing
from cairn.sources.tables import BATCH_COLUMN, FolderTables, Warehouse, open_tables

DEFAULT_RUN_ID = "20240201_000000_0a1b2c3d"


def _tables(spark: SparkSession, location: str) -> FolderTables | Warehouse:
    apply_required_conf(spark)
    return open_tables(spark, location)


def _bundles(spark: SparkSession, location: str) -> DataFrame:
    apply_required_conf(spark)
    return read_bundles(spark, location)


def _data(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    t = _tables(spark, location)
    return {name: t.read(name) for name in schemas.DATA_TABLES}


# ---- bundle files ---------------------------------------------------------------

def bundle_scan(spark: SparkSession, location: str, prefix: str = "") -> DataFrame:
    return bundle_reports.bundle_scan(_bundles(spark, location), prefix)


def bundle_scan_capped(spark: SparkSession, location: str, max_files: int | None = 100,
                       prefix: str = "") -> DataFrame:
    return bundle_reports.bundle_scan_capped(_bundles(spark, location), max_files, prefix)


def bundle_decode(spark: SparkSession, location: str, prefix: str = "") -> DataFrame:
    return bundle_reports.bundle_decode(_bundles(spark, location), prefix)


def bundle_rejects(spark: SparkSession, location: str, prefix: str = "") -> DataFrame:
    return bundle_reports.bundle_rejects(_bundles(spark, location), prefix)


def bundle_profile(spark: SparkSession, location: str, prefix: str = "") -> DataFrame:
    return bundle_reports.bundle_profile(_bundles(spark, location), prefix)


def resource_routing(spark: SparkSession, location: str, prefix: str = "") -> DataFrame:
    return bundle_reports.resource_routing(_bundles(spark, location), prefix)


def resource_type_counts(spark: SparkSession, location: str, prefix: str = "") -> DataFrame:
    return bundle_reports.resource_type_counts(_bundles(spark, location), prefix)


def reference_forms(spark: SparkSession, location: str, prefix: str = "") -> DataFrame:
    return bundle_reports.reference_forms(_bundles(spark, location), prefix)


def extension_text(spark: SparkSession, location: str, prefix: str = "") -> DataFrame:
    return bundle_reports.extension_text(_bundles(spark, location), prefix)


def first_address(spark: SparkSession, location: str, prefix: str = "") -> DataFrame:
    return bundle_reports.first_address(_bundles(spark, location), prefix)


def deceased_status(spark: SparkSession, location: str, prefix: str = "") -> DataFrame:
    return bundle_reports.deceased_status(_bundles(spark, location), prefix)


def first_coding(spark: SparkSession, location: str, prefix: str = "") -> DataFrame:
    return bundle_reports.first_coding(_bundles(spark, location), prefix)


def observation_value(spark: SparkSession, location: str, prefix: str = "") -> DataFrame:
    return bundle_reports.observation_value(_bundles(spark, location), prefix)


def reference_id(spark: SparkSession, location: str, prefix: str = "") -> DataFrame:
    return bundle_reports.reference_id(_bundles(spark, location), prefix)


def date_prefix(spark: SparkSession, location: str, prefix: str = "") -> DataFrame:
    return bundle_reports.date_prefix(_bundles(spark, location), prefix)


def effective_timestamp(spark: SparkSession, location: str, prefix: str = "") -> DataFrame:
    return bundle_reports.effective_timestamp(_bundles(spark, location), prefix)


def flatten_patients(spark: SparkSession, location: str, prefix: str = "") -> DataFrame:
    return bundle_reports.flatten_patients(_bundles(spark, location), prefix)


def flatten_conditions(spark: SparkSession, location: str, prefix: str = "") -> DataFrame:
    return bundle_reports.flatten_conditions(_bundles(spark, location), prefix)


def flatten_observations(spark: SparkSession, location: str, prefix: str = "") -> DataFrame:
    return bundle_reports.flatten_observations(_bundles(spark, location), prefix)


def panel_components(spark: SparkSession, location: str, prefix: str = "") -> DataFrame:
    """The readings inside panel observations, which the observations table leaves out."""
    return flatten.component_rows(bundle_reports.kept(_bundles(spark, location), prefix))


def load_totals(spark: SparkSession, location: str, prefix: str = "") -> DataFrame:
    return bundle_reports.load_totals(_bundles(spark, location), prefix)


def observation_date_range(spark: SparkSession, location: str, prefix: str = "") -> DataFrame:
    return bundle_reports.observation_date_range(_bundles(spark, location), prefix)


def schema_violations(spark: SparkSession, location: str, prefix: str = "") -> DataFrame:
    return bundle_reports.schema_violations(_bundles(spark, location), prefix)


def lineage_stamp(spark: SparkSession, location: str, run_id: str = DEFAULT_RUN_ID,
                  batch_size: int = 100, prefix: str = "") -> DataFrame:
    options = ingest_plan.IngestOptions(prefix=prefix, batch_size=batch_size)
    return ingest_plan.ingest_stamps(_bundles(spark, location), run_id, options)


def qc_summary(spark: SparkSession, location: str, run_id: str = DEFAULT_RUN_ID,
               prefix: str = "", started: float | None = None) -> DataFrame:
    """The QC row a successful run over the bundle files would append (nothing is written)."""
    started = time.monotonic() if started is None else started
    totals = bundle_reports.load_figures(_bundles(spark, location), prefix).first()
    loaded = {"patients": totals.patients, "conditions": totals.conditions,
              "observations": totals.observations}
    return ingest_plan.qc_row(spark, run_id, totals.files_processed, totals.files_failed, loaded,
                              totals.observation_date_min, totals.observation_date_max,
                              time.monotonic() - started)


# ---- tables -----------------------------------------------------------------------

def table_scan(spark: SparkSession, location: str, table: str = "patients") -> DataFrame:
    return _tables(spark, location).read(table)


def table_counts(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    parts = []
    for name in schemas.DATA_TABLES:
        count = (t.read(name).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
                 if t.exists(name) else
                 spark.range(1).select(F.lit(0).cast("bigint").alias("row_count")))
        parts.append(count.select(F.lit(name).alias("table_name"), "row_count"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def duplicate_loads(spark: SparkSession, location: str) -> DataFrame:
    return quality.duplicate_loads(_data(spark, location))


def orphan_references(spark: SparkSession, location: str) -> DataFrame:
    d = _data(spark, location)
    return quality.orphan_references(d["conditions"], d["observations"], d["patients"])


def late_observations(spark: SparkSession, location: str) -> DataFrame:
    return quality.late_observations(_tables(spark, location).read("observations"))


def observation_codes(spark: SparkSession, location: str) -> DataFrame:
    return quality.observation_codes(_tables(spark, location).read("observations"))


def qc_trend(spark: SparkSession, location: str) -> DataFrame:
    return quality.qc_trend(_tables(spark, location).read("qc_summary"))


def _write_latest(spark: SparkSession, location: str, table: str,
                  out_dir: str | None) -> DataFrame:
    latest = quality.latest_rows(_tables(spark, location).read(table), schemas.ID_COLUMN[table])
    out = out_dir or scratch_path(spark, f"{table}_latest")
    latest.write.mode("errorifexists").parquet(out)
    return spark.read.schema(schemas.TABLE_DDL[table]).parquet(out)


def patients_latest(spark: SparkSession, location: str, out_dir: str | None = None) -> DataFrame:
    """Write the current-state patients table (one row per patient_id) and return it."""
    return _write_latest(spark, location, "patients", out_dir)


def conditions_latest(spark: SparkSession, location: str,
                      out_dir: str | None = None) -> DataFrame:
    """Write the current-state conditions table (one row per condition_id) and return it."""
    return _write_latest(spark, location, "conditions", out_dir)


def observations_latest(spark: SparkSession, location: str,
                        out_dir: str | None = None) -> DataFrame:
    """Write the current-state observations table (one row per observation_id) and return it."""
    return _write_latest(spark, location, "observations", out_dir)


# ---- ledger ---------------------------------------------------------------------------

def run_ledger_latest(spark: SparkSession, location: str) -> DataFrame:
    return ledger.current_state(_tables(spark, location).read("ingest_runs"))


def run_history(spark: SparkSession, location: str, limit: int = 10) -> DataFrame:
    return ledger.run_history(_tables(spark, location).read("ingest_runs"), limit)


def stale_runs(spark: SparkSession, location: str,
               as_of: dt.datetime | str | None = None) -> DataFrame:
    return ledger.stale_runs(_tables(spark, location).read("ingest_runs"), as_of)


def run_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return ledger.run_reconciliation(t.read("ingest_runs"),
                                     {n: t.read(n) for n in schemas.DATA_TABLES})


# ---- clinical reports -------------------------------------------------------------------

def patient_demographics(spark: SparkSession, location: str,
                         as_of: dt.datetime | str | None = None) -> DataFrame:
    return analytics.patient_demographics(_tables(spark, location).read("patients"), as_of)


def active_patient_conditions(spark: SparkSession, location: str,
                              as_of: dt.datetime | str | None = None) -> DataFrame:
    d = _data(spark, location)
    return analytics.active_patient_conditions(d["conditions"], d["patients"], as_of)


def condition_prevalence(spark: SparkSession, location: str,
                         as_of: dt.datetime | str | None = None) -> DataFrame:
    d = _data(spark, location)
    return analytics.condition_prevalence(d["conditions"], d["patients"], as_of)


def condition_prevalence_strip_urn(spark: SparkSession, location: str,
                                   as_of: dt.datetime | str | None = None) -> DataFrame:
    d = _data(spark, location)
    return analytics.condition_prevalence(d["conditions"], d["patients"], as_of, strip_urn=True)


def condition_burden(spark: SparkSession, location: str) -> DataFrame:
    return analytics.condition_burden(_tables(spark, location).read("conditions"))


def vital_signs_summary(spark: SparkSession, location: str) -> DataFrame:
    return analytics.vital_signs_summary(_tables(spark, location).read("observations"))


def vital_signs_exact_median(spark: SparkSession, location: str) -> DataFrame:
    return analytics.vital_signs_exact_median(_tables(spark, location).read("observations"))


def recent_vitals(spark: SparkSession, location: str,
                  as_of: dt.datetime | str | None = None) -> DataFrame:
    return analytics.recent_vitals(_tables(spark, location).read("observations"), as_of)


def lab_baselines(spark: SparkSession, location: str) -> DataFrame:
    return analytics.lab_baselines(_tables(spark, location).read("observations"))


def abnormal_labs(spark: SparkSession, location: str) -> DataFrame:
    return analytics.abnormal_labs(_tables(spark, location).read("observations"))


def abnormal_labs_by_unit(spark: SparkSession, location: str) -> DataFrame:
    return analytics.abnormal_labs(_tables(spark, location).read("observations"), match_unit=True)


def risk_cohort(spark: SparkSession, location: str,
                as_of: dt.datetime | str | None = None) -> DataFrame:
    d = _data(spark, location)
    return analytics.risk_cohort(d["patients"], d["conditions"], d["observations"], as_of)


def risk_cohort_full(spark: SparkSession, location: str,
                     as_of: dt.datetime | str | None = None) -> DataFrame:
    d = _data(spark, location)
    return analytics.risk_cohort(d["patients"], d["conditions"], d["observations"], as_of,
                                 top=None)


def risk_tier_counts(spark: SparkSession, location: str,
                     as_of: dt.datetime | str | None = None) -> DataFrame:
    d = _data(spark, location)
    return analytics.risk_tier_counts(d["patients"], d["conditions"], d["observations"], as_of)


def condition_resolution_time(spark: SparkSession, location: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    return courses.condition_resolution_time(_tables(spark, location).read("conditions"), as_of)


def comorbidity_pairs(spark: SparkSession, location: str) -> DataFrame:
    return courses.comorbidity_pairs(_tables(spark, location).read("conditions"))


def reading_trends(spark: SparkSession, location: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    return courses.reading_trends(_tables(spark, location).read("observations"), as_of)


def condition_incidence(spark: SparkSession, location: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    d = _data(spark, location)
    return cohorts.condition_incidence(d["conditions"], d["patients"], as_of)


def matched_controls(spark: SparkSession, location: str, code: str | None = None, controls_per_case: int = 2) -> DataFrame:
    d = _data(spark, location)
    return cohorts.matched_controls(d["patients"], d["conditions"], code, controls_per_case)


def patient_history(spark: SparkSession, location: str, out_dir: str | None = None) -> DataFrame:
    """Write every version of every patient's record as a table and return it."""
    history = cohorts.patient_history(_tables(spark, location).read("patients"))
    history.write.mode("errorifexists").parquet(out := out_dir or scratch_path(spark, "patient_history"))
    return spark.read.schema(history.schema).parquet(out)


def unloaded_resources(spark: SparkSession, location: str, bundles: str | None = None, prefix: str = "") -> DataFrame:
    """Landing files at ``bundles`` (default: ``location``) with resources that the tables at ``location`` lack."""
    ids = [rows.select(F.lit(name).alias("table_name"), F.col(schemas.ID_COLUMN[name]).alias("resource_id")) for name, rows in _data(spark, location).items()]
    return bundle_reports.unloaded_resources(_bundles(spark, bundles or location), ids[0].union(ids[1]).union(ids[2]), prefix)


def current_rows(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    """One current row per id of each data table."""
    return {name: quality.latest_rows(rows, schemas.ID_COLUMN[name]) for name, rows in _data(spark, location).items()}


def export_bundles(spark: SparkSession, location: str, out_dir: str | None = None, max_entries: int = 1000) -> DataFrame:
    """Write the current tables as bundle files below ``out_dir`` and list the files with their text."""
    bundles = export.export_bundles(*current_rows(spark, location).values(), max_entries)
    bundles.write.parquet(path := scratch_path(spark, "bundles"))
    bundles = spark.read.parquet(path)
    export.write_bundles(bundles, out_dir or scratch_path(spark, "export"))
    return bundles


# ---- jobs that change a warehouse -----------------------------------------------------------

def _result_frame(spark: SparkSession, result: ingest_plan.RunResult) -> DataFrame:
    return result.ledger_frame(spark)


def ingest_run(spark: SparkSession, warehouse: str, bundles: str,
               run_id: str = DEFAULT_RUN_ID, prefix: str = "", batch_size: int = 100,
               max_files: int | None = None, per_batch_commit: bool = False,
               source: str | None = None) -> DataFrame:
    """Ingest the bundle files at ``bundles`` into ``warehouse``; returns the final ledger row.

    ``source`` names the bucket or landing area in the ledger.
    """
    apply_required_conf(spark)
    wh = Warehouse(spark, warehouse)
    options = ingest_plan.IngestOptions(prefix=prefix, batch_size=batch_size, source_bucket=source,
                                        max_files=max_files, per_batch_commit=per_batch_commit)
    return _result_frame(spark, ingest_plan.ingest(wh, read_bundles(spark, bundles), run_id, options))


def rollback_run(spark: SparkSession, warehouse: str, run_id: str | None = None) -> DataFrame:
    """Remove one run's rows from the three data tables; ledger and QC stay.

    Without ``run_id`` the most recently started run in the ledger is rolled back.
    """
    apply_required_conf(spark)
    wh = Warehouse(spark, warehouse)
    if run_id is None:
        latest = (wh.read("ingest_runs").orderBy(F.col("started_at").desc(), F.col("run_id").desc())
                  .select("run_id").limit(1).collect())
        if not latest:
            raise ValueError("the ledger holds no run")
        run_id = latest[0].run_id
    ledger.check_run_id(run_id)
    deleted = [(name, wh.drop_run(name, run_id)) for name in schemas.DATA_TABLES]
    return spark.createDataFrame(deleted, "table_name string, rows_deleted bigint")


def cleanup_failed_runs(spark: SparkSession, warehouse: str) -> DataFrame:
    """Remove the rows that failed runs left in the data tables; the ledger stays."""
    apply_required_conf(spark)
    wh = Warehouse(spark, warehouse)
    failed = (ledger.current_state(wh.read("ingest_runs")).filter(F.col("status") == "failed")
              .select("run_id").collect())
    run_ids = sorted(r.run_id for r in failed)
    removed = []
    for name in schemas.DATA_TABLES:
        for run_id, n in sorted(wh.drop_runs(name, run_ids).items()):
            removed.append((run_id, name, n))
    return spark.createDataFrame(removed, "run_id string, table_name string, rows_deleted bigint")


def write_modes(spark: SparkSession, warehouse: str, new_rows: dict[str, DataFrame],
                mode: str) -> list[tuple[str, str, str, int, int]]:
    """Write ``new_rows`` per data table in ``append``, ``truncate`` or ``empty_only`` mode.

    Returns ``(table_name, mode, outcome, rows_written, rows_after)`` per table.
    Empty inputs are skipped; ``empty_only`` refuses a table that has rows.
    """
    wh = Warehouse(spark, warehouse)
    out = []
    for name in schemas.DATA_TABLES:
        rows = new_rows[name]
        n = rows.count()
        existing = wh.read(name).count() if wh.exists(name) else 0
        if n == 0:
            out.append((name, mode, "skipped", 0, existing))
            continue
        if mode == "append":
            # Batches of its own, so that an earlier append of the same run stays.
            rows = rows.withColumn(BATCH_COLUMN, F.col(BATCH_COLUMN) + wh.next_batch(name))
            wh.write_batch(name, rows)
            wh.publish(rows, name)
            out.append((name, mode, "written", n, wh.read(name).count()))
        elif mode == "truncate":
            wh.replace(name, rows)
            wh.publish(rows, name)
            out.append((name, mode, "written", n, wh.read(name).count()))
        elif mode == "empty_only":
            if existing > 0:
                out.append((name, mode, "refused", 0, existing))
            else:
                wh.write_batch(name, rows)
                wh.publish(rows, name)
                out.append((name, mode, "written", n, wh.read(name).count()))
        else:
            raise ValueError(f"unknown write mode: {mode!r}")
    return out


def stamped_rows(bundles: DataFrame, run_id: str, loaded_at: dt.datetime | None = None,
                 prefix: str = "") -> dict[str, DataFrame]:
    """Flattened rows of the processed bundle files, stamped as one batch of ``run_id``.

    The files are parsed once, into a table that all three results read.
    """
    spark, at = bundles.sparkSession, loaded_at or ledger.utc_now()
    listed = B.list_bundles(bundles, prefix).withColumn("batch_no", F.lit(0))
    ingest_plan.staged_items(B.spread(listed)).write.parquet(path := scratch_path(spark, "flattened"))
    kept = ingest_plan.staged_kept(spark.read.schema(ingest_plan.staged_ddl()).parquet(path))
    return {name: ingest_plan.batch_stamp(flatten.from_staged(kept, name, carry=("batch_no",)), run_id, at)
            for name in schemas.DATA_TABLES}


def ingest_feeds(spark: SparkSession, warehouse: str, landing: str, feeds: list[str], source: str,
                 batch_size: int = 100) -> DataFrame:
    """Ingest each feed's folder below ``landing`` as a run of its own; one row per feed.

    ``feeds`` are name prefixes such as ``landing/feed_a/``. A feed whose data breaks the
    table rules ends as ``failed`` and leaves the others alone. The ledger names the
    bucket ``source`` and the feed's prefix.
    """
    apply_required_conf(spark)
    wh, rows = Warehouse(spark, warehouse), []
    for feed in feeds:
        files = read_landing(spark, landing, feed)
        options = ingest_plan.IngestOptions(prefix=feed, source_bucket=source, batch_size=batch_size, per_batch_commit=False)
        run = ingest_plan.ingest(wh, files, ledger.new_run_id(), options)
        rows.append((source, feed, run.status, B.list_bundles(files, feed).count(), run.files_processed,
                     *[run.loaded[name] for name in schemas.DATA_TABLES]))
    return spark.createDataFrame(rows, "source_bucket string, source_prefix string, status string, files_listed bigint, files_processed bigint, "
                                       "patients_loaded bigint, conditions_loaded bigint, observations_loaded bigint")


def read_bundles(spark: SparkSession, location: str) -> DataFrame:
    """Bundle files at ``location``: a landing table, a folder holding one, or the files.

    A ``.parquet`` path is read as a landing table; a folder holding
    ``bundle_files.parquet`` reads that table; any other folder is read as
    the bundle files themselves, one row per file.
    """
    if location.endswith(".parquet"):
        return B.read_bundle_table(spark, location)
    folder = FolderTables(spark, location)
    if folder.exists("bundle_files"):
        return folder.read("bundle_files")
    return read_landing(spark, location)


def condition_date_anomalies(spark: SparkSession, location: str,
                             as_of: dt.datetime | str | None = None) -> DataFrame:
    return quality.condition_date_anomalies(_tables(spark, location).read("conditions"), as_of)


def patient_changes(spark: SparkSession, location: str) -> DataFrame:
    return quality.patient_changes(_tables(spark, location).read("patients"))


def run_progress(spark: SparkSession, warehouse: str) -> DataFrame:
    """Committed batches per run: files and rows each batch appended, and when."""
    apply_required_conf(spark)
    return Warehouse(spark, warehouse).read("ingest_progress")
