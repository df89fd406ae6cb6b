"""Round trip: flattened rows rendered back as bundles flatten to the same rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from cairn.operators import bundle_reports as R
from cairn.sources import bundles as B


def _coding(code: Column, display: Column | None = None) -> Column:
    fields = [code.alias("code")] + ([display.alias("display")] if display is not None else [])
    return F.array(F.struct(*fields))


def _patient(r) -> Column:
    ext = F.array(
        F.struct(F.lit("x/us-core-race").alias("url"),
                 F.array(F.struct(F.lit("text").alias("url"),
                                  r["race"].alias("valueString"))).alias("extension")),
        F.struct(F.lit("x/us-core-ethnicity").alias("url"),
                 F.array(F.struct(F.lit("text").alias("url"),
                                  r["ethnicity"].alias("valueString"))).alias("extension")))
    has_address = r["city"].isNotNull() | r["state"].isNotNull() | r["postal_code"].isNotNull()
    address = F.when(has_address, F.array(F.struct(
        r["city"].alias("city"), r["state"].alias("state"),
        r["postal_code"].alias("postalCode"))))
    dated = r["deceased"].eqNullSafe(True) & r["deceased_date"].isNotNull()
    return F.struct(
        F.lit("Patient").alias("resourceType"), r["patient_id"].alias("id"),
        F.date_format(r["birth_date"], "yyyy-MM-dd").alias("birthDate"),
        r["gender"].alias("gender"), ext.alias("extension"), address.alias("address"),
        F.when(dated, F.date_format(r["deceased_date"], "yyyy-MM-dd")).alias("deceasedDateTime"),
        F.when(~dated, r["deceased"]).alias("deceasedBoolean"))


def _condition(r) -> Column:
    return F.struct(
        F.lit("Condition").alias("resourceType"), r["condition_id"].alias("id"),
        F.struct(F.concat(F.lit("Patient/"), r["patient_id"]).alias("reference")).alias("subject"),
        F.struct(_coding(r["code"], r["code_display"]).alias("coding")).alias("code"),
        F.struct(_coding(r["clinical_status"]).alias("coding")).alias("clinicalStatus"),
        F.date_format(r["onset_date"], "yyyy-MM-dd").alias("onsetDateTime"),
        F.date_format(r["abatement_date"], "yyyy-MM-dd").alias("abatementDateTime"))


def _observation(r) -> Column:
    has_quantity = r["value_quantity"].isNotNull() | r["value_unit"].isNotNull()
    return F.struct(
        F.lit("Observation").alias("resourceType"), r["observation_id"].alias("id"),
        F.struct(F.concat(F.lit("Patient/"), r["patient_id"]).alias("reference")).alias("subject"),
        F.struct(_coding(r["code"], r["code_display"]).alias("coding")).alias("code"),
        F.array(F.struct(_coding(r["category"]).alias("coding"))).alias("category"),
        F.when(has_quantity, F.struct(r["value_quantity"].alias("value"),
                                      r["value_unit"].alias("unit"))).alias("valueQuantity"),
        r["value_string"].alias("valueString"),
        F.date_format(r["effective_date"], "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
        .alias("effectiveDateTime"))


RENDER = {"patients": (R.flatten_patients, _patient, "patient_id"),
          "conditions": (R.flatten_conditions, _condition, "condition_id"),
          "observations": (R.flatten_observations, _observation, "observation_id")}


@pytest.mark.parametrize("table", sorted(RENDER))
def test_rendered_rows_flatten_back_unchanged(spark, small_dir, table):
    flatten, render, key = RENDER[table]
    source = B.read_bundle_table(spark, os.path.join(small_dir, "bundle_files.parquet"))
    rows = flatten(source).filter(F.col(key).isNotNull())
    bundle = F.to_json(F.struct(F.array(F.struct(render(F.struct(*rows.columns)).alias("resource")))
                                .alias("entry")))
    rendered = rows.select(
        F.concat(F.lit(f"rt/{table}/"), F.monotonically_increasing_id().cast("string"),
                 F.lit(".json")).alias("path"),
        F.current_timestamp().alias("modified_at"), bundle.alias("content"))
    again = flatten(rendered)
    assert sorted(map(tuple, again.collect()), key=repr) == \
        sorted(map(tuple, rows.collect()), key=repr)
    assert R.bundle_rejects(rendered).count() == 0
