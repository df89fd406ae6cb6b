"""Turn clinical tables back into FHIR bundles."""

from __future__ import annotations

import hashlib
import posixpath
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.operators.ordinal import with_row_number
from cairn.sources.landing import open_store

PROFILE = "http://hl7.org/fhir/us/core/StructureDefinition/us-core-"


def _some(value: Column, *parts: Column) -> Column:
    """``value`` where one of ``parts`` is set; null fields are left out of the JSON text."""
    return F.when(F.coalesce(*[p.isNotNull().cast("int") * 0 + F.when(p.isNotNull(), 1) for p in parts]).isNotNull(), value)


def _coding(**fields: str) -> Column:
    columns = [F.col(column).alias(name) for name, column in fields.items()]
    return _some(F.struct(F.array(F.struct(*columns)).alias("coding")), *map(F.col, fields.values()))


def _subject() -> Column:
    patient = F.col("patient_id")
    return F.struct(F.when(patient.startswith("urn:uuid:"), patient).otherwise(F.concat(F.lit("Patient/"), patient)).alias("reference"))


def patient_resource() -> Column:
    """A patients row as a Patient resource."""
    def extension(name: str) -> Column:
        text = F.array(F.struct(F.lit("text").alias("url"), F.col(name).alias("valueString")))
        return F.when(F.col(name).isNotNull(), F.struct(F.lit(PROFILE + name).alias("url"), text.alias("extension")))

    extensions = F.array_compact(F.array(extension("race"), extension("ethnicity")))
    address = F.array(F.struct("city", "state", F.col("postal_code").alias("postalCode")))
    dated = F.col("deceased") & F.col("deceased_date").isNotNull()
    return F.struct(
        F.lit("Patient").alias("resourceType"), F.col("patient_id").alias("id"), F.when(F.size(extensions) > 0, extensions).alias("extension"), "gender",
        F.col("birth_date").cast("string").alias("birthDate"), F.when(dated, F.col("deceased_date").cast("string")).alias("deceasedDateTime"),
        F.when(~F.coalesce(dated, F.lit(False)), F.col("deceased")).alias("deceasedBoolean"),
        _some(address, F.col("city"), F.col("state"), F.col("postal_code")).alias("address"))


def condition_resource() -> Column:
    """A conditions row as a Condition resource."""
    return F.struct(
        F.lit("Condition").alias("resourceType"), F.col("condition_id").alias("id"), _coding(code="clinical_status").alias("clinicalStatus"),
        _coding(code="code", display="code_display").alias("code"), _subject().alias("subject"),
        F.col("onset_date").cast("string").alias("onsetDateTime"), F.col("abatement_date").cast("string").alias("abatementDateTime"))


def observation_resource() -> Column:
    """An observations row as an Observation resource. Text beside a number or unit, and numbers that are not finite, have no place in one."""
    number = F.when(~F.isnan("value_quantity") & (F.abs("value_quantity") != float("inf")), F.col("value_quantity"))
    measured = number.isNotNull() | F.col("value_unit").isNotNull()
    at = F.date_format("effective_date", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    return F.struct(
        F.lit("Observation").alias("resourceType"), F.col("observation_id").alias("id"),
        F.when(F.col("category").isNotNull(), F.array(_coding(code="category"))).alias("category"), _coding(code="code", display="code_display").alias("code"),
        _subject().alias("subject"), at.alias("effectiveDateTime"),
        F.when(measured, F.struct(number.alias("value"), F.col("value_unit").alias("unit"))).alias("valueQuantity"),
        F.when(~measured, F.col("value_string")).alias("valueString"))


def export_bundles(patients: DataFrame, conditions: DataFrame, observations: DataFrame, max_entries: int = 1000) -> DataFrame:
    """Bundles of one patient's entries: patient_id, file_no (from 1), entries and content.

    Every row becomes one entry; all files of a patient but the last hold
    ``max_entries``. Entries are numbered over all tasks, so a patient with very many
    is spread over tasks and no task holds more of them than a file does.
    """
    text = lambda resource: F.to_json(F.struct(resource.alias("resource"))).alias("text")
    rows = patients.select("patient_id", text(patient_resource())).unionByName(conditions.select("patient_id", text(condition_resource()))).unionByName(
        observations.select("patient_id", text(observation_resource())))
    numbered = with_row_number(rows.withColumn("_key", F.struct("patient_id", F.xxhash64("text"))), "_key")
    first = numbered.groupBy("patient_id").agg(F.min("row_no").alias("first"))
    placed = numbered.join(first, "patient_id").withColumn("file_no", (F.floor((F.col("row_no") - F.col("first")) / max_entries) + 1).cast("int"))
    content = F.concat(F.lit('{"resourceType":"Bundle","type":"collection","entry":['), F.array_join(F.collect_list("text"), ","), F.lit("]}"))
    return placed.groupBy("patient_id", "file_no").agg(F.count(F.lit(1)).alias("entries"), content.alias("content"))


def write_bundles(bundles: DataFrame, root: str) -> None:
    """Write each bundle as a ``.json`` file of its own under ``root``; writing again replaces the same files."""
    def write(rows) -> None:
        store, folder = open_store(root)
        for row in rows:
            name = hashlib.sha256(row.patient_id.encode()).hexdigest()[:16]  # ids may hold what file names may not
            path = f"{folder}/{name[:2]}/{quote(row.patient_id, safe='')[:80]}-{name}-{row.file_no}.json"
            store.create_dir(posixpath.dirname(path), recursive=True)
            with store.open_output_stream(path) as file:
                file.write(row.content.encode())

    bundles.foreachPartition(write)
