"""Reports over the bundle files of a landing area, before anything is written.

Every function takes a bundle source (``path``, ``modified_at``, ``content``)
and a name ``prefix``; files are listed as in :func:`bundles.list_bundles`,
failed files are set aside as in :func:`bundles.decode`, and the rest are the
processed files. All work stays in Spark expressions: per-file figures are
computed inside the file's row, and only the final figures are aggregated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.functions import fhir
from cairn.operators import flatten
from cairn.sources import bundles as B


def decoded(bundle_source: DataFrame, prefix: str = "") -> DataFrame:
    """Listed files, parsed, with their verdict."""
    return B.decode(B.spread(B.list_bundles(bundle_source, prefix)))


def kept(bundle_source: DataFrame, prefix: str = "") -> DataFrame:
    """Kept resources (Patient, Condition, Observation) of processed files."""
    return B.kept_resources(B.processed(decoded(bundle_source, prefix)))


# ---- listing and decoding ---------------------------------------------------

def bundle_scan(bundle_source: DataFrame, prefix: str = "") -> DataFrame:
    return B.list_bundles(bundle_source, prefix).select("path", "modified_at")


def bundle_scan_capped(bundle_source: DataFrame, max_files: int | None = 100,
                       prefix: str = "") -> DataFrame:
    listed = B.list_bundles(bundle_source, prefix).select("path")
    return B.cap_listing(listed, max_files)


def bundle_decode(bundle_source: DataFrame, prefix: str = "") -> DataFrame:
    return decoded(bundle_source, prefix).select("path", "is_object", "entry_count")


def bundle_rejects(bundle_source: DataFrame, prefix: str = "") -> DataFrame:
    return B.rejected(decoded(bundle_source, prefix))


# ---- routing and profiles ---------------------------------------------------

def resource_routing(bundle_source: DataFrame, prefix: str = "") -> DataFrame:
    return kept(bundle_source, prefix).select("path", "resource_type", "resource_id", "table_name")


def _entry_type(entry: Column) -> Column:
    return fhir.text(fhir.field(entry, "$.resource"), "$.resourceType")


def bundle_profile(bundle_source: DataFrame, prefix: str = "") -> DataFrame:
    """Per processed file, entries routed to each table and the other entries."""
    ok = B.processed(decoded(bundle_source, prefix))
    types = F.transform(F.col("entries"), _entry_type)

    def count_of(name: str) -> Column:
        hits = F.size(F.filter(types, lambda t: F.coalesce(t == name, F.lit(False))))
        return F.coalesce(hits, F.lit(0)).cast("bigint")

    total = F.coalesce(F.size(F.col("entries")), F.lit(0)).cast("bigint")
    with_counts = ok.select(
        "path",
        count_of("Patient").alias("patients"),
        count_of("Condition").alias("conditions"),
        count_of("Observation").alias("observations"),
        total.alias("_total"),
    )
    return with_counts.select(
        "path", "patients", "conditions", "observations",
        (F.col("_total") - F.col("patients") - F.col("conditions") - F.col("observations"))
        .alias("ignored"),
    )


def resource_type_counts(bundle_source: DataFrame, prefix: str = "") -> DataFrame:
    """Entries and files per resource type over processed files.

    Each file first reduces its own entries to (type, count) pairs, so the
    final aggregate sums one row per file and type; no distinct count over
    paths is needed and a dominant type costs nothing extra.
    """
    ok = B.processed(decoded(bundle_source, prefix))
    types = F.transform(F.col("entries"), _entry_type)
    per_file = ok.select(
        F.explode(F.transform(
            F.array_distinct(types),
            lambda t: F.struct(
                t.alias("resource_type"),
                F.size(F.filter(types, lambda x: x.eqNullSafe(t))).alias("n")),
        )).alias("tc"))
    return (per_file.groupBy(F.col("tc.resource_type").alias("resource_type"))
            .agg(F.sum("tc.n").cast("bigint").alias("entries"),
                 F.count(F.lit(1)).cast("bigint").alias("files"))
            .withColumn("kept", F.coalesce(
                F.col("resource_type").isin(*fhir.KEPT_TYPES), F.lit(False))))


def reference_form(reference: Column) -> Column:
    """How a subject reference names its patient: urn, history, relative, other or missing."""
    return (F.when(reference.isNull(), F.lit("missing"))
            .when(reference.startswith("urn:uuid:"), F.lit("urn"))
            .when(reference.contains("/_history/"), F.lit("history"))
            .when(reference.startswith("Patient/")
                  & ~F.substring(reference, 9, 1 << 30).contains("/"), F.lit("relative"))
            .otherwise(F.lit("other")))


def reference_forms(bundle_source: DataFrame, prefix: str = "") -> DataFrame:
    k = kept(bundle_source, prefix).filter(F.col("resource_type").isin("Condition", "Observation"))
    ref = flatten.subject_reference(F.col("resource"))
    return (k.groupBy("resource_type", reference_form(ref).alias("form"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("entries")))


# ---- field-level views ------------------------------------------------------

def extension_text(bundle_source: DataFrame, prefix: str = "") -> DataFrame:
    race, ethnicity = flatten.race_ethnicity(F.col("resource"))
    return (kept(bundle_source, prefix).filter(F.col("resource_type") == "Patient")
            .select("path", F.col("resource_id").alias("patient_id"),
                    race.alias("race"), ethnicity.alias("ethnicity")))


def first_address(bundle_source: DataFrame, prefix: str = "") -> DataFrame:
    address = flatten.first_address(F.col("resource"))
    return (kept(bundle_source, prefix).filter(F.col("resource_type") == "Patient")
            .select("path", F.col("resource_id").alias("patient_id"),
                    address["city"].alias("city"), address["state"].alias("state"),
                    address["postalCode"].alias("postal_code")))


def deceased_status(bundle_source: DataFrame, prefix: str = "") -> DataFrame:
    flag, date = flatten.deceased(F.col("resource"))
    return (kept(bundle_source, prefix).filter(F.col("resource_type") == "Patient")
            .select("path", F.col("resource_id").alias("patient_id"),
                    flag.alias("deceased"), date.alias("deceased_date")))


def first_coding(bundle_source: DataFrame, prefix: str = "") -> DataFrame:
    r = F.col("resource")
    coding = fhir.first_coding(r, "$.code.coding")
    is_condition = F.col("resource_type") == "Condition"
    status = fhir.first_coding(r, "$.clinicalStatus.coding", "code:string")["code"]
    return (kept(bundle_source, prefix)
            .filter(F.col("resource_type").isin("Condition", "Observation"))
            .select("path", "resource_type", "resource_id",
                    coding["code"].alias("code"), coding["display"].alias("code_display"),
                    F.when(is_condition, status).alias("clinical_status"),
                    F.when(~is_condition, flatten.first_category(r)).alias("category")))


def observation_value(bundle_source: DataFrame, prefix: str = "") -> DataFrame:
    quantity, unit, string = flatten.observation_value(F.col("resource"))
    return (kept(bundle_source, prefix).filter(F.col("resource_type") == "Observation")
            .select("path", F.col("resource_id").alias("observation_id"),
                    quantity.alias("value_quantity"), unit.alias("value_unit"),
                    string.alias("value_string")))


def reference_id(bundle_source: DataFrame, prefix: str = "") -> DataFrame:
    ref = flatten.subject_reference(F.col("resource"))
    return (kept(bundle_source, prefix)
            .filter(F.col("resource_type").isin("Condition", "Observation"))
            .select("path", "resource_id", ref.alias("reference"),
                    fhir.reference_id(ref).alias("patient_id")))


# Date fields read as calendar dates, by resource type.
DATE_FIELDS = {"Patient": ("birthDate", "deceasedDateTime"),
               "Condition": ("onsetDateTime", "abatementDateTime")}


def date_prefix(bundle_source: DataFrame, prefix: str = "") -> DataFrame:
    """One row per present date field of a kept Patient or Condition."""
    r = F.col("resource")
    items = []
    for rtype, names in DATE_FIELDS.items():
        for name in names:
            items.append(F.when(
                (F.col("resource_type") == rtype) & fhir.present(r, f"$.{name}"),
                F.struct(F.lit(name).alias("field"), fhir.text(r, f"$.{name}").alias("raw"))))
    k = kept(bundle_source, prefix).filter(F.col("resource_type").isin(*DATE_FIELDS))
    exploded = k.select("path", "resource_id",
                        F.explode(F.filter(F.array(*items), lambda x: x.isNotNull())).alias("d"))
    return exploded.select("path", "resource_id", F.col("d.field").alias("field"),
                           F.col("d.raw").alias("raw"),
                           fhir.date_prefix(F.col("d.raw")).alias("date_value"))


def effective_timestamp(bundle_source: DataFrame, prefix: str = "") -> DataFrame:
    raw = fhir.text(F.col("resource"), "$.effectiveDateTime")
    return (kept(bundle_source, prefix).filter(F.col("resource_type") == "Observation")
            .select("path", F.col("resource_id").alias("observation_id"), raw.alias("raw"),
                    fhir.iso_timestamp(raw).alias("effective_date")))


# ---- flattened tables -------------------------------------------------------

def flatten_patients(bundle_source: DataFrame, prefix: str = "") -> DataFrame:
    return flatten.patient_rows(kept(bundle_source, prefix))


def flatten_conditions(bundle_source: DataFrame, prefix: str = "") -> DataFrame:
    return flatten.condition_rows(kept(bundle_source, prefix))


def flatten_observations(bundle_source: DataFrame, prefix: str = "") -> DataFrame:
    return flatten.observation_rows(kept(bundle_source, prefix))


# ---- run figures ------------------------------------------------------------

def _type_count(name: str) -> Column:
    types = F.transform(F.col("entries"), _entry_type)
    return F.coalesce(F.size(F.filter(types, lambda t: F.coalesce(t == name, F.lit(False)))),
                      F.lit(0))


def load_totals(bundle_source: DataFrame, prefix: str = "") -> DataFrame:
    """Files listed, processed and failed, and rows flattened per table."""
    return load_figures(bundle_source, prefix).drop("observation_date_min", "observation_date_max")


def load_figures(bundle_source: DataFrame, prefix: str = "") -> DataFrame:
    """The load totals with the range of raw observation dates, from one pass over the files."""
    d = decoded(bundle_source, prefix)
    ok = F.col("error").isNull()
    dates = F.transform(F.col("entries"), lambda e: F.when(
        _entry_type(e) == "Observation", fhir.text(fhir.field(e, "$.resource"), "$.effectiveDateTime")))
    dates = F.when(ok, F.filter(dates, lambda raw: raw != ""))

    def rows_of(name: str) -> Column:
        return F.sum(F.when(ok, _type_count(name)).otherwise(0)).cast("bigint")

    return d.agg(
        F.count(F.lit(1)).cast("bigint").alias("files_listed"),
        F.count_if(ok).cast("bigint").alias("files_processed"),
        F.count_if(~ok).cast("bigint").alias("files_failed"),
        F.coalesce(rows_of("Patient"), F.lit(0).cast("bigint")).alias("patients"),
        F.coalesce(rows_of("Condition"), F.lit(0).cast("bigint")).alias("conditions"),
        F.coalesce(rows_of("Observation"), F.lit(0).cast("bigint")).alias("observations"),
        F.min(F.array_min(dates)).alias("observation_date_min"),
        F.max(F.array_max(dates)).alias("observation_date_max"),
    )


def date_range_of(kept_resources: DataFrame) -> DataFrame:
    """Smallest and largest non-empty raw ``effectiveDateTime`` text (code-point order)."""
    raw = fhir.text(F.col("resource"), "$.effectiveDateTime")
    obs = kept_resources.filter(F.col("resource_type") == "Observation").select(raw.alias("raw"))
    usable = F.when(F.col("raw") != "", F.col("raw"))
    return obs.agg(F.min(usable).alias("observation_date_min"),
                   F.max(usable).alias("observation_date_max"))


def observation_date_range(bundle_source: DataFrame, prefix: str = "") -> DataFrame:
    return date_range_of(kept(bundle_source, prefix))


def violation_list(r: Column, rtype: Column, parts: dict[str, Column] | None = None) -> Column:
    """The rule violations of one kept resource, as an array of (table, column, kind).

    Kinds: ``missing`` (a NULL required id), ``bad_date`` (non-empty date text
    whose first ten characters are not a date) and ``bad_timestamp``
    (non-empty date-time text that is not ISO 8601).
    """
    parts = parts or flatten.shared_parts(r)
    resource_id, subject_id = parts["id"], fhir.reference_id(parts["subject"])
    rules = [
        ("patients", "Patient", "patient_id", "missing", resource_id.isNull()),
        ("patients", "Patient", "birth_date", "bad_date",
         fhir.bad_date(parts["birth"])),
        ("patients", "Patient", "deceased_date", "bad_date",
         fhir.bad_date(parts["deceased"])),
        ("conditions", "Condition", "condition_id", "missing", resource_id.isNull()),
        ("conditions", "Condition", "patient_id", "missing", subject_id.isNull()),
        ("conditions", "Condition", "onset_date", "bad_date",
         fhir.bad_date(parts["onset"])),
        ("conditions", "Condition", "abatement_date", "bad_date",
         fhir.bad_date(parts["abatement"])),
        ("observations", "Observation", "observation_id", "missing", resource_id.isNull()),
        ("observations", "Observation", "patient_id", "missing", subject_id.isNull()),
        ("observations", "Observation", "effective_date", "bad_timestamp",
         fhir.bad_timestamp(parts["effective"])),
    ]
    found = F.array(*[
        F.when((rtype == kind_of) & test,
               F.struct(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                        F.lit(kind).alias("violation")))
        for table, kind_of, column, kind, test in rules])
    return F.filter(found, lambda x: x.isNotNull())


def violations_of(kept_resources: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Rule violations of the rows a load would write, counted per table, column and kind.

    One row per ``carry`` values, table, column and kind with its count; all
    rules are checked in one pass over the kept resources.
    """
    hits = kept_resources.select(
        *carry, F.explode(violation_list(F.col("resource"), F.col("resource_type"))).alias("v"))
    return (hits.groupBy(*carry, F.col("v.table_name").alias("table_name"),
                         F.col("v.column_name").alias("column_name"),
                         F.col("v.violation").alias("violation"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows")))


def schema_violations(bundle_source: DataFrame, prefix: str = "") -> DataFrame:
    return violations_of(kept(bundle_source, prefix))


def unloaded_resources(bundle_source: DataFrame, loaded: DataFrame, prefix: str = "") -> DataFrame:
    """Processed files with resources that are in no table, and how many ids of each kind are missing.

    ``loaded`` has the ``table_name`` and ``resource_id`` of all rows in the tables. Ids
    are compared as text. Resources without an id are always missing and
    count as one per file and kind.
    """
    sent = kept(bundle_source, prefix).select("path", "modified_at", "table_name", "resource_id").distinct()
    missing = sent.join(loaded.distinct(), ["table_name", "resource_id"], "left_anti")
    return missing.groupBy("path", "modified_at").agg(
        *[F.count_if(F.col("table_name") == table).alias(f"{table}_missing") for table in fhir.KEPT_TYPES.values()])
