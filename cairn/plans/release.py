"""A research copy of the clinical tables without identifiers."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.functions import fhir

#: Earlier years would tell who is above 89.
FIRST_YEAR = 1935


def keyed_hash(text: Column, secret: str) -> Column:
    """HMAC-SHA256 of a text, in hexadecimal. Without the secret, nobody can compute it from a guessed text."""
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(byte ^ pad for byte in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(text, "utf-8")), 256))), 256)


def year_of(date: str) -> Column:
    """The year of a date or UTC time; null before ``FIRST_YEAR``."""
    year = F.year(date)
    return F.when(year >= FIRST_YEAR, year)


def release(patients: DataFrame, conditions: DataFrame, observations: DataFrame, secret: str, path: str) -> DataFrame:
    """Write patients, conditions and observations below ``path``, linked by ``person_key``, and return the patients.

    Each input has one current row per id. A person keeps the same key in every
    release made with the same secret. Dates become years; source ids, run stamps, city,
    postal code and free text are left out, and so are rows of unknown patients.
    """
    if not secret:
        raise ValueError("a release needs a secret")
    spark = patients.sparkSession
    known = patients.select(F.col("patient_id").alias("_known"))

    def linked(facts: DataFrame, *columns: str | Column) -> DataFrame:
        own = facts.withColumn("_person", fhir.strip_urn(F.col("patient_id")))
        return own.join(known, F.col("_person") == F.col("_known"), "left_semi").select(keyed_hash(F.col("_person"), secret).alias("person_key"), *columns)

    facts = {
        "conditions": linked(conditions, "code", "code_display", "clinical_status", year_of("onset_date").alias("onset_year"),
                             year_of("abatement_date").alias("abatement_year")),
        "observations": linked(observations, "code", "code_display", "category", "value_quantity", "value_unit", year_of("effective_date").alias("effective_year")),
    }
    people = patients.select(keyed_hash(F.col("patient_id"), secret).alias("person_key"), year_of("birth_date").alias("birth_year"), "gender", "race", "ethnicity",
                             "state", "deceased", year_of("deceased_date").alias("deceased_year"))
    for name, rows in facts.items():
        rows.write.parquet(f"{path}/{name}")
        counts = spark.read.parquet(f"{path}/{name}").groupBy("person_key").agg(F.count(F.lit(1)).alias(name))
        people = people.join(counts, "person_key", "left").withColumn(name, F.coalesce(name, F.lit(0).cast("bigint")))
    people.write.parquet(f"{path}/patients")
    return spark.read.parquet(f"{path}/patients")
