"""Data-quality reports over the loaded tables and the QC history."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn import schemas
from cairn.functions import calc, fhir


def _count() -> Column:
    return F.count(F.lit(1)).cast("bigint")


def latest_rows(table: DataFrame, key: str) -> DataFrame:
    """One current row per ``key``: the greatest ``loaded_at``, ties by greatest ``run_id``.

    Rows still tied are settled by the greatest whole row (column by column,
    NULL lowest) so the result is deterministic. The aggregate keeps one
    candidate row per key in each map task before the shuffle, so a key
    loaded many times costs no more than others.
    """
    order = ["loaded_at", "run_id"]
    order += [c for c in table.columns if c not in (key, *order)]
    return (table.groupBy(key).agg(F.max(F.struct(*order)).alias("_row"))
            .select(*[F.col(c) if c == key else F.col(f"_row.{c}").alias(c) for c in table.columns]))


def duplicate_loads(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per data table: rows, distinct ids, ids loaded twice or more, exact duplicate rows."""
    parts = []
    for name in schemas.DATA_TABLES:
        df = tables[name]
        key = schemas.ID_COLUMN[name]
        per_id = df.groupBy(key).agg(_count().alias("n")).agg(
            F.sum("n").cast("bigint").alias("rows"),
            _count().alias("distinct_ids"),
            F.count_if(F.col("n") >= 2).cast("bigint").alias("repeated_ids"))
        whole = df.groupBy(*df.columns).agg(_count().alias("n")).agg(
            _count().alias("distinct_rows"))
        parts.append(per_id.crossJoin(whole).select(
            F.lit(name).alias("table_name"),
            F.coalesce("rows", F.lit(0).cast("bigint")).alias("rows"), "distinct_ids",
            "repeated_ids",
            (F.coalesce("rows", F.lit(0).cast("bigint")) - F.col("distinct_rows"))
            .alias("exact_duplicate_rows")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def orphan_references(conditions: DataFrame, observations: DataFrame,
                      patients: DataFrame) -> DataFrame:
    """Fact rows whose patient id matches no patient, and how many a urn strip resolves.

    Fact rows are counted per patient id before the anti-join, so the join
    sees each id once however many rows it holds.
    """
    known = patients.select("patient_id").distinct()
    parts = []
    for name, facts in (("conditions", conditions), ("observations", observations)):
        per_id = (facts.groupBy("patient_id").agg(_count().alias("n"))
                  .join(known, "patient_id", "left_anti"))
        resolvable = (per_id.filter(F.col("patient_id").startswith("urn:uuid:"))
                      .select("patient_id", fhir.strip_urn(F.col("patient_id")).alias("_bare"))
                      .join(known.withColumnRenamed("patient_id", "_bare"), "_bare", "left_semi")
                      .select("patient_id", F.lit(True).alias("_urn")))
        flagged = per_id.join(resolvable, "patient_id", "left")
        parts.append(flagged.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("orphan_rows"),
            F.coalesce(F.sum(F.when(F.col("_urn"), F.col("n"))), F.lit(0)).cast("bigint")
            .alias("urn_rows"),
            _count().alias("orphan_patients"),
        ).select(F.lit(name).alias("table_name"), "orphan_rows", "urn_rows",
                 (F.col("orphan_rows") - F.col("urn_rows")).alias("unknown_rows"),
                 "orphan_patients"))
    return parts[0].unionByName(parts[1])


def late_observations(observations: DataFrame, late_days: int = 365) -> DataFrame:
    """Per run: rows, undated rows, rows dated over ``late_days`` before their load, future rows."""
    eff, loaded = F.col("effective_date"), F.col("loaded_at")
    return observations.groupBy("run_id").agg(
        _count().alias("rows"),
        F.count_if(eff.isNull()).cast("bigint").alias("undated_rows"),
        F.count_if(eff < loaded - F.expr(f"INTERVAL {int(late_days)} DAYS"))
        .cast("bigint").alias("late_rows"),
        F.count_if(eff > loaded).cast("bigint").alias("future_rows"),
    )


def observation_codes(observations: DataFrame) -> DataFrame:
    """Catalog of (code, display, category, unit) with row, patient and value counts.

    Rows are first reduced per group and patient, then per group; the second
    step combines map-side, so a code held by most patients costs no more
    than its partial rows.
    """
    keys = ["code", "code_display", "category", "value_unit"]
    per_patient = observations.groupBy(*keys, "patient_id").agg(
        _count().alias("n"),
        F.count("value_quantity").alias("numeric"),
        F.count("value_string").alias("text"),
        F.min("effective_date").alias("first"),
        F.max("effective_date").alias("last"))
    return per_patient.groupBy(*keys).agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count("patient_id").cast("bigint").alias("patients"),
        F.sum("numeric").cast("bigint").alias("numeric_rows"),
        F.sum("text").cast("bigint").alias("text_rows"),
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
    )


def qc_trend(qc: DataFrame) -> DataFrame:
    """Monthly QC trend: runs, files, success rate and observations per patient."""
    processed, failed = F.sum("files_processed"), F.sum("files_failed")
    monthly = qc.groupBy(F.date_format("created_at", "yyyy-MM").alias("month")).agg(
        _count().alias("runs"),
        F.coalesce(processed, F.lit(0)).cast("bigint").alias("files_processed"),
        F.coalesce(failed, F.lit(0)).cast("bigint").alias("files_failed"),
        F.coalesce(F.sum("observations_count"), F.lit(0)).alias("_obs"),
        F.coalesce(F.sum("patients_count"), F.lit(0)).alias("_pat"),
    )
    files = F.col("files_processed") + F.col("files_failed")
    return monthly.select(
        "month", "runs", "files_processed", "files_failed",
        F.when(files > 0, F.lit(100.0) * F.col("files_processed") / files)
        .otherwise(F.lit(0.0)).alias("success_rate"),
        calc.ratio(F.col("_obs"), F.col("_pat")).alias("observations_per_patient"))


def condition_date_anomalies(conditions: DataFrame,
                             as_of: dt.datetime | str | None = None) -> DataFrame:
    """Per condition code and display: rows whose dates contradict each other or the clock.

    ``abatement_before_onset``: abatement date earlier than onset date;
    ``onset_after_as_of``: onset after the report clock; ``active_with_abatement``:
    status exactly ``active`` although an abatement date is set;
    ``missing_onset``: no onset date.
    """
    onset, abatement = F.col("onset_date"), F.col("abatement_date")
    clock = F.to_date(calc.as_of_literal(as_of))
    return conditions.groupBy("code", "code_display").agg(
        _count().alias("rows"),
        F.count_if(abatement < onset).cast("bigint").alias("abatement_before_onset"),
        F.count_if(onset > clock).cast("bigint").alias("onset_after_as_of"),
        F.count_if((F.col("clinical_status") == "active") & abatement.isNotNull())
        .cast("bigint").alias("active_with_abatement"),
        F.count_if(onset.isNull()).cast("bigint").alias("missing_onset"),
    )


def patient_changes(patients: DataFrame) -> DataFrame:
    """Patients loaded more than once, with how many distinct values each demographic took.

    Counts are over the patient's rows (NULL counts as a value), so a reload
    that moved a patient to a new city shows ``cities = 2``. ``changed`` is true
    when any of the counted fields took more than one value. Rows are first
    reduced to each patient's distinct demographics, and only patients loaded
    more than once go on to the distinct counts.
    """
    fields = {"birth_dates": "birth_date", "genders": "gender", "races": "race",
              "cities": "city", "states": "state", "postal_codes": "postal_code",
              "deceased_flags": "deceased"}
    versions = patients.groupBy("patient_id", *fields.values()).agg(_count().alias("n"))
    reloaded = (versions.groupBy(F.col("patient_id").alias("_id"))
                .agg(F.sum("n").alias("loads")).filter(F.col("loads") >= 2))
    per_patient = (versions.join(reloaded, F.col("patient_id").eqNullSafe(F.col("_id")))
                   .groupBy("patient_id", "loads")
                   .agg(*[(F.count_distinct(c) + F.max(F.col(c).isNull().cast("int")))
                          .cast("bigint").alias(name) for name, c in fields.items()]))
    changed = F.lit(False)
    for name in fields:
        changed = changed | (F.col(name) > 1)
    return per_patient.select("patient_id", "loads", *fields, changed.alias("changed"))
