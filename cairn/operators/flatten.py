"""Flatten kept FHIR resources into patients, conditions and observations rows.

Each function takes the output of :func:`cairn.sources.bundles.kept_resources`
(one row per kept entry, with its resource as a VARIANT) and returns one row
per resource of its type. Columns listed in ``carry`` (for example ``path`` or
a batch number) are passed through in front. With ``with_raw=True`` the raw
date and time texts are kept in ``raw_*`` columns, which validation needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn import schemas
from cairn.functions import fhir

# Typed views of the nested lists the flattening reads.
EXTENSIONS = "array<struct<url:string, extension:array<struct<url:string, valueString:string>>>>"
ADDRESSES = "array<struct<city:string, state:string, postalCode:string>>"
CATEGORIES = "array<struct<coding:array<struct<code:string>>>>"


def _of_type(kept: DataFrame, resource_type: str) -> DataFrame:
    return kept.filter(F.col("resource_type") == resource_type)


def race_ethnicity(resource: Column) -> tuple[Column, Column]:
    """Race and ethnicity texts from a Patient's US Core extensions."""
    exts = F.try_variant_get(resource, "$.extension", EXTENSIONS)
    race = fhir.extension_text(exts, "us-core-race")
    ethnicity = fhir.extension_text(exts, "us-core-ethnicity", exclude="us-core-race")
    return race, ethnicity


def first_address(resource: Column) -> Column:
    """The first address of a Patient as a struct (city, state, postalCode)."""
    return F.get(F.try_variant_get(resource, "$.address", ADDRESSES), 0)


def deceased(resource: Column) -> tuple[Column, Column]:
    """Deceased flag and date from the ``deceased[x]`` choice field.

    The key ``deceasedDateTime`` wins whenever present, even with a null value:
    the flag is true and the date is its date prefix. Else ``deceasedBoolean``
    gives the flag and no date. Else both are NULL.
    """
    has_dt = fhir.present(resource, "$.deceasedDateTime")
    has_bool = fhir.present(resource, "$.deceasedBoolean")
    flag = (F.when(has_dt, F.lit(True))
            .when(has_bool, F.try_variant_get(resource, "$.deceasedBoolean", "boolean")))
    date = F.when(has_dt, fhir.date_prefix(fhir.text(resource, "$.deceasedDateTime")))
    return flag, date


def observation_value(resource: Column) -> tuple[Column, Column, Column]:
    """``value[x]`` by precedence: quantity and unit, then string, then coded display."""
    has_q = fhir.present(resource, "$.valueQuantity")
    has_s = fhir.present(resource, "$.valueString")
    has_c = fhir.present(resource, "$.valueCodeableConcept")
    quantity = F.try_variant_get(resource, "$.valueQuantity.value", "double")
    unit = fhir.text(resource, "$.valueQuantity.unit")
    concept = fhir.first_coding(resource, "$.valueCodeableConcept.coding", "display:string")
    string = (F.when(has_q, F.lit(None).cast("string"))
              .when(has_s, fhir.text(resource, "$.valueString"))
              .when(has_c, concept["display"]))
    return quantity, unit, string


def first_category(resource: Column) -> Column:
    """Code of the first coding of the first category."""
    cats = F.try_variant_get(resource, "$.category", CATEGORIES)
    return F.get(F.get(cats, 0)["coding"], 0)["code"]


def subject_reference(resource: Column) -> Column:
    return fhir.text(resource, "$.subject.reference")


def shared_parts(R: Column) -> dict[str, Column]:
    """The parts of a resource that several columns and rules are made of, by name.

    A caller that needs many of these can select them first and hand on the
    selected columns, so that each is read once.
    """
    paths = {"id": "$.id", "subject": "$.subject.reference", "birth": "$.birthDate", "deceased": "$.deceasedDateTime",
             "onset": "$.onsetDateTime", "abatement": "$.abatementDateTime", "effective": "$.effectiveDateTime"}
    return {name: fhir.text(R, path) for name, path in paths.items()} | {"coding": fhir.first_coding(R, "$.code.coding")}


def patient_columns(R: Column, with_raw: bool = False, parts: dict[str, Column] | None = None) -> list[Column]:
    """The patients columns of a Patient resource, as expressions."""
    parts = parts or shared_parts(R)
    race, ethnicity = race_ethnicity(R)
    address = first_address(R)
    flag, date = deceased(R)
    birth_raw = parts["birth"]
    cols = [
        parts["id"].alias("patient_id"),
        fhir.date_prefix(birth_raw).alias("birth_date"),
        fhir.text(R, "$.gender").alias("gender"),
        race.alias("race"),
        ethnicity.alias("ethnicity"),
        address["city"].alias("city"),
        address["state"].alias("state"),
        address["postalCode"].alias("postal_code"),
        flag.alias("deceased"),
        date.alias("deceased_date"),
    ]
    if with_raw:
        cols += [birth_raw.alias("raw_birth_date"),
                 parts["deceased"].alias("raw_deceased_date")]
    return cols


def condition_columns(R: Column, with_raw: bool = False, parts: dict[str, Column] | None = None) -> list[Column]:
    """The conditions columns of a Condition resource, as expressions."""
    parts = parts or shared_parts(R)
    coding = parts["coding"]
    status = fhir.first_coding(R, "$.clinicalStatus.coding", "code:string")
    onset_raw, abatement_raw = parts["onset"], parts["abatement"]
    cols = [
        parts["id"].alias("condition_id"),
        fhir.reference_id(parts["subject"]).alias("patient_id"),
        coding["code"].alias("code"),
        coding["display"].alias("code_display"),
        status["code"].alias("clinical_status"),
        fhir.date_prefix(onset_raw).alias("onset_date"),
        fhir.date_prefix(abatement_raw).alias("abatement_date"),
    ]
    if with_raw:
        cols += [onset_raw.alias("raw_onset_date"), abatement_raw.alias("raw_abatement_date")]
    return cols


def observation_columns(R: Column, with_raw: bool = False, parts: dict[str, Column] | None = None) -> list[Column]:
    """The observations columns of an Observation resource; ``component[]`` is not read."""
    parts = parts or shared_parts(R)
    coding = parts["coding"]
    quantity, unit, string = observation_value(R)
    effective_raw = parts["effective"]
    cols = [
        parts["id"].alias("observation_id"),
        fhir.reference_id(parts["subject"]).alias("patient_id"),
        coding["code"].alias("code"),
        coding["display"].alias("code_display"),
        first_category(R).alias("category"),
        quantity.alias("value_quantity"),
        unit.alias("value_unit"),
        string.alias("value_string"),
        fhir.iso_timestamp(effective_raw).alias("effective_date"),
    ]
    if with_raw:
        cols += [effective_raw.alias("raw_effective_date")]
    return cols


def component_rows(kept: DataFrame) -> DataFrame:
    """One row per object in the ``component`` list of an Observation, with its place in the list from 1.

    A panel such as a blood pressure holds its readings there. A component in
    an unexpected shape never fails a file: an item that is not an object gives
    no row, and text or a number where an object or a list belongs gives NULL.
    """
    R, C = F.col("resource"), F.col("component")
    parent = {name: col for name, col in zip(schemas.columns("observations"), observation_columns(R))}
    rows = _of_type(kept, "Observation").select(
        *[parent[n] for n in ("observation_id", "patient_id", "category", "effective_date")],
        F.posexplode(fhir.as_list(R, "$.component")).alias("_at", "component")).filter(fhir.is_object(C))
    has_quantity, has_string = fhir.present(C, "$.valueQuantity"), fhir.present(C, "$.valueString")
    concept = fhir.text(C, "$.valueCodeableConcept.coding[0].display")
    return rows.select(
        "observation_id", (F.col("_at") + 1).alias("component_no"), "patient_id",
        fhir.text(C, "$.code.coding[0].code").alias("code"), fhir.text(C, "$.code.coding[0].display").alias("code_display"), "category",
        F.try_variant_get(C, "$.valueQuantity.value", "double").alias("value_quantity"), fhir.text(C, "$.valueQuantity.unit").alias("value_unit"),
        F.when(~has_quantity, F.when(has_string, fhir.text(C, "$.valueString")).otherwise(concept)).alias("value_string"), "effective_date")


COLUMN_BUILDERS = {
    "patients": ("Patient", patient_columns),
    "conditions": ("Condition", condition_columns),
    "observations": ("Observation", observation_columns),
}


def rows_of(table: str, kept: DataFrame, carry: Sequence[str] = (),
            with_raw: bool = False) -> DataFrame:
    """One ``table`` row per kept resource of the matching type."""
    rtype, build = COLUMN_BUILDERS[table]
    return _of_type(kept, rtype).select(*carry, *build(F.col("resource"), with_raw))


def patient_rows(kept: DataFrame, carry: Sequence[str] = (), with_raw: bool = False) -> DataFrame:
    """One patients row per Patient resource."""
    return rows_of("patients", kept, carry, with_raw)


def condition_rows(kept: DataFrame, carry: Sequence[str] = (), with_raw: bool = False) -> DataFrame:
    """One conditions row per Condition resource."""
    return rows_of("conditions", kept, carry, with_raw)


def observation_rows(kept: DataFrame, carry: Sequence[str] = (),
                     with_raw: bool = False) -> DataFrame:
    """One observations row per Observation resource; ``component[]`` is not read."""
    return rows_of("observations", kept, carry, with_raw)


ROW_BUILDERS = {
    "patients": patient_rows,
    "conditions": condition_rows,
    "observations": observation_rows,
}


def staged_columns(R: Column, rtype: Column, parts: dict[str, Column] | None = None) -> list[Column]:
    """All three tables' columns for one resource, prefixed ``patients__`` and so on.

    Only the columns of the resource's own type are filled; a staged row
    then serves whichever table its type feeds.
    """
    cols = []
    for table, (name, build) in COLUMN_BUILDERS.items():
        for field_name, col in zip(staged_names(table), build(R, with_raw=True, parts=parts)):
            cols.append(F.when(rtype == name, col).alias(f"{table}__{field_name}"))
    return cols


# Raw source texts kept next to the flattened columns for validation.
RAW_COLUMNS = {
    "patients": ("raw_birth_date", "raw_deceased_date"),
    "conditions": ("raw_onset_date", "raw_abatement_date"),
    "observations": ("raw_effective_date",),
}


def staged_names(table: str) -> list[str]:
    """Flattened column names of ``table`` (without run stamps), then its raw texts."""
    return [c for c in schemas.columns(table) if c not in ("run_id", "loaded_at")] + \
        list(RAW_COLUMNS[table])


def from_staged(staged: DataFrame, table: str, carry: Sequence[str] = ()) -> DataFrame:
    """The ``table`` rows held in a staged frame, with their declared column names."""
    rtype = COLUMN_BUILDERS[table][0]
    names = [c for c in schemas.columns(table) if c not in ("run_id", "loaded_at")]
    return staged.filter(F.col("resource_type") == rtype).select(
        *carry, *[F.col(f"{table}__{n}").alias(n) for n in names])
