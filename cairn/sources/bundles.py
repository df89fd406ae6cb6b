"""Bundle files: listing, capping, decoding and the per-file verdict.

A bundle source is any DataFrame with ``path``, ``modified_at`` and
``content`` (the whole file text), one row per file. It comes from a landing
table (:func:`read_bundle_table`) or straight from files in storage
(:func:`cairn.sources.landing.read_landing`).

Decoding reads each file's entries as one VARIANT each, so the size of a file is
not bound by the size of a VARIANT. A file fails as a whole when
its text is not exactly one JSON object, or when a field that the flattening
reads as an object or a list holds another kind of value (``null`` included).
The verdict is computed inside the file's row with higher-order functions, so
setting failed files aside needs no shuffle. A failed file gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn import schemas
from cairn.functions import fhir


#: Texts of up to so many bytes fit into a VARIANT in any case.
VARIANT_TEXT = 16_000_000
ANY_LENGTH = {"maxStringLen": "2147483647"}
#: The fields that the flattening reads from any of the three kept types.
READ_FIELDS = ("resourceType", "id", "birthDate", "gender", "extension", "address", "deceasedDateTime", "deceasedBoolean", "subject", "code", "clinicalStatus",
               "onsetDateTime", "abatementDateTime", "category", "valueQuantity", "valueString", "valueCodeableConcept", "effectiveDateTime", "component")


def read_bundle_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a landing table of bundle files (path, modified_at, content)."""
    return spark.read.schema(schemas.BUNDLE_FILES).parquet(path)


def list_bundles(bundles: DataFrame, prefix: str = "") -> DataFrame:
    """Files to ingest: names starting with ``prefix`` and ending in lower-case ``.json``.

    The prefix is a plain text prefix of the path, not a folder, and any depth
    matches. ``.JSON``, ``.ndjson``, ``.json.tmp`` and ``.json.bak`` are not
    listed; empty files are.
    """
    listed = bundles.filter(F.col("path").endswith(".json"))
    if prefix:
        listed = listed.filter(F.col("path").startswith(prefix))
    return listed


def cap_listing(listed: DataFrame, max_files: int | None) -> DataFrame:
    """The first ``max_files`` listed files in byte order of path; 0 or None keeps all."""
    if not max_files:
        return listed
    return listed.orderBy(F.col("path").asc()).limit(int(max_files))


def spread(df: DataFrame) -> DataFrame:
    """Deal the files out evenly, so that every core parses.

    Parsing takes far longer than moving a text. The partitions of a scan
    say little about the work in them: a Parquet file of one row group
    is read by one task, however many tasks its bytes are split into.
    Adaptive execution does not merge a fixed partition count into too few tasks.
    """
    spark = df.sparkSession
    return df.repartition(max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))), "path")


def _strict_single_object(content: Column) -> Column:
    """True when the text, ignoring surrounding white space, is exactly one JSON object.

    The VARIANT parser ignores text after the first value, so two JSON array
    lengths are checked as well: ``[text]`` must hold one element and
    ``[text,0]`` two. Together they reject trailing junk, a second value and
    stray closing brackets.
    """
    one = F.json_array_length(F.concat(F.lit("["), content, F.lit("]")))
    two = F.json_array_length(F.concat(F.lit("["), content, F.lit(",0]")))
    return content.rlike(r"^\s*\{") & F.coalesce((one == 1) & (two == 2), F.lit(False))


def _patient_problem(e: Column) -> Column:
    inner_bad = F.exists(
        fhir.as_list(e, "$.resource.extension"),
        lambda ext: fhir.bad_object_list(ext, "$.extension"),
    )
    return (
        F.when(fhir.bad_object_list(e, "$.resource.extension"),
               F.lit("Patient extension is not a list of objects"))
        .when(F.coalesce(inner_bad, F.lit(False)),
              F.lit("Patient inner extension is not a list of objects"))
        .when(fhir.bad_object_list(e, "$.resource.address"),
              F.lit("Patient address is not a list of objects"))
    )


def _coded_problems(e: Column, kind: str) -> Column:
    return (
        F.when(fhir.bad_object(e, "$.resource.code"), F.lit(f"{kind} code is not an object"))
        .when(fhir.bad_object_list(e, "$.resource.code.coding"),
              F.lit(f"{kind} code.coding is not a list of objects"))
        .when(fhir.bad_object(e, "$.resource.subject"), F.lit(f"{kind} subject is not an object"))
    )


def _condition_problem(e: Column) -> Column:
    return F.coalesce(
        _coded_problems(e, "Condition"),
        F.when(fhir.bad_object(e, "$.resource.clinicalStatus"),
               F.lit("Condition clinicalStatus is not an object"))
        .when(fhir.bad_object_list(e, "$.resource.clinicalStatus.coding"),
              F.lit("Condition clinicalStatus.coding is not a list of objects")),
    )


def _observation_problem(e: Column) -> Column:
    reads_concept = ~fhir.present(e, "$.resource.valueQuantity") & ~fhir.present(e, "$.resource.valueString")
    return F.coalesce(
        _coded_problems(e, "Observation"),
        F.when(fhir.bad_object_list(e, "$.resource.category"),
               F.lit("Observation category is not a list of objects"))
        .when(fhir.bad_object_list(e, "$.resource.category[0].coding"),
              F.lit("Observation category.coding is not a list of objects"))
        .when(fhir.bad_object(e, "$.resource.valueQuantity"),
              F.lit("Observation valueQuantity is not an object"))
        .when(fhir.bad_object(e, "$.resource.valueCodeableConcept") & reads_concept,
              F.lit("Observation valueCodeableConcept is not an object"))
        .when(fhir.bad_object_list(e, "$.resource.valueCodeableConcept.coding") & reads_concept,
              F.lit("Observation valueCodeableConcept.coding is not a list of objects")),
    )


def _first_problem(entries: Column) -> Column:
    """The first problem of a list of entries; NULL if there is none.

    Reading a resource out of its entry would copy it, so the checks go through the entry.
    """
    typed = F.transform(entries, lambda e: F.struct(e.alias("entry"), fhir.text(e, "$.resource.resourceType").alias("type")))
    return F.get(F.filter(F.transform(typed, lambda x: _entry_problem(x["entry"], x["type"])), lambda p: p.isNotNull()), 0)


def _entry_problem(e: Column, rtype: Column) -> Column:
    return (
        F.when(~fhir.is_object(e), F.lit("entry is not an object"))
        .when(fhir.bad_object(e, "$.resource"), F.lit("resource is not an object"))
        .when(rtype == "Patient", _patient_problem(e))
        .when(rtype == "Condition", _condition_problem(e))
        .when(rtype == "Observation", _observation_problem(e))
    )


def _bounded_entry(text: Column) -> Column:
    """An entry of a large file as a VARIANT, without what nobody reads if it is large itself.

    A VARIANT cannot hold a scanned report of 150 MB. Of a large resource only the
    fields that the flattening reads are kept, and of an ignored type none but the type.
    """
    kind = F.from_json(text, "resource struct<resourceType:string>", ANY_LENGTH)["resource"]["resourceType"]
    read = F.from_json(text, f"resource struct<{', '.join(f'{name}:variant' for name in READ_FIELDS)}>", ANY_LENGTH)
    named = F.struct(F.struct(kind.alias("resourceType")).alias("resource"))
    short = F.when(kind.isin(*fhir.KEPT_TYPES), F.to_json(read)).otherwise(F.to_json(named))
    return F.try_parse_json(F.when(F.octet_length(text) <= VARIANT_TEXT, text).otherwise(short))


def _entries(content: Column) -> Column:
    """The top-level ``entry`` list as ``array<variant>``; NULL where the text has none or is broken."""
    options = ANY_LENGTH | {"columnNameOfCorruptRecord": "_bad", "allowSingleQuotes": "false"}
    as_read = F.from_json(content, "entry array<variant>, _bad string", options)["entry"]
    as_text = F.from_json(content, "entry array<string>, _bad string", options)["entry"]
    return F.when(F.octet_length(content) <= VARIANT_TEXT, as_read).otherwise(F.transform(as_text, _bounded_entry))


def decode(listed: DataFrame) -> DataFrame:
    """Parse each listed file once and attach its verdict.

    Every input column but ``content`` is kept. Added columns: ``is_object`` (the text is
    exactly one JSON object), ``entry_count`` (length of the top-level
    ``entry`` list; 0 when absent; NULL when the file is not an object or
    ``entry`` is not a list), ``entries`` (``array<variant>``) and ``error``
    (NULL for a processed file, else the reason it was set aside).
    """
    content = F.col("content")
    carry = [c for c in listed.columns if c != "content"]
    strict = ANY_LENGTH | {"columnNameOfCorruptRecord": "_bad", "allowSingleQuotes": "false"}
    parsed = listed.select(
        *carry, F.coalesce(content, F.lit("")).alias("content"),
    ).select(
        *carry, "content",
        _strict_single_object(content).alias("_single"),
        _entries(content).alias("_list"),
    )
    # Where the list was not read, tell apart broken text, another kind of value, an explicit null and no entry at all.
    listless = F.col("_list").isNull()
    sound = ~listless | F.from_json(content, "_bad string", strict)["_bad"].isNull()
    has_entry = ~listless | F.array_contains(F.json_object_keys(content), "entry")
    with_entries = parsed.select(
        *carry,
        F.when(content.rlike(r"^\s*$"), F.lit("empty file")).alias("_empty"),
        (F.col("_single") & F.coalesce(sound, F.lit(False))).alias("is_object"),
        "_list", has_entry.alias("_has_entry"),
    ).select(
        *carry, "is_object", "_empty",
        F.when(F.col("is_object"), F.col("_list")).alias("entries"),
        F.when(F.col("is_object"), F.when(~F.col("_has_entry"), F.lit(0)).otherwise(F.size("_list"))).cast("bigint").alias("entry_count"),
        (F.col("is_object") & F.col("_has_entry") & F.col("_list").isNull()).alias("_bad_entry"),
    )
    error = (
        F.when(F.col("_empty").isNotNull(), F.col("_empty"))
        .when(~F.col("is_object"), F.lit("content is not exactly one JSON object"))
        .when(F.col("_bad_entry"), F.lit("entry is not a list"))
        .otherwise(_first_problem(F.col("entries")))
    )
    return with_entries.select(*carry, "is_object", "entry_count", "entries", error.alias("error"))


def _where_error(decoded: DataFrame, test: Column, columns: list[str]) -> DataFrame:
    """Rows of ``decoded`` passing ``test``, through a one-row generator per file.

    A plain filter on ``error`` would be pushed below the projection that
    parses the file, so every file would be parsed twice (once for the filter,
    once for the output). Filters are not pushed below a generator, so the
    verdict and the parsed document are computed once per file.
    """
    packed = F.struct(*[F.col(c) for c in columns])
    return decoded.select(F.inline(F.when(test, F.array(packed))))


def processed(decoded: DataFrame) -> DataFrame:
    """Files that decoded cleanly (every column but ``error``)."""
    return _where_error(decoded, F.col("error").isNull(),
                        [c for c in decoded.columns if c != "error"])


def rejected(decoded: DataFrame) -> DataFrame:
    """Files set aside, with the reason."""
    return _where_error(decoded, F.col("error").isNotNull(), ["path", "error"])


def entries_of(decoded_ok: DataFrame) -> DataFrame:
    """One row per entry of the given (processed) files, with its resource.

    Columns: ``path``, ``modified_at``, ``entry_no``, ``resource``
    (VARIANT, NULL for an entry without one) and ``resource_type``.
    """
    exploded = decoded_ok.select(
        "path", "modified_at",
        F.posexplode(F.col("entries")).alias("entry_no", "entry"),
    )
    resource = fhir.field(F.col("entry"), "$.resource")
    return exploded.select(
        "path", "modified_at", "entry_no",
        resource.alias("resource"),
        fhir.text(resource, "$.resourceType").alias("resource_type"),
    )


def kept_resources(decoded_ok: DataFrame) -> DataFrame:
    """Entries whose resource type is exactly Patient, Condition or Observation.

    Adds ``resource_id`` and ``table_name``; other types and entries without a
    resource are dropped.
    """
    entries = entries_of(decoded_ok).filter(
        F.col("resource_type").isin(*fhir.KEPT_TYPES))
    table = F.create_map(*[F.lit(x) for kv in fhir.KEPT_TYPES.items() for x in kv])
    return entries.select(
        "path", "modified_at", "entry_no", "resource_type",
        fhir.text(F.col("resource"), "$.id").alias("resource_id"),
        table[F.col("resource_type")].alias("table_name"),
        "resource",
    )
