"""Erase patients from the clinical tables and the landing table.

Rows are removed from storage, not hidden: every partition that holds one is
written anew without it, the partitions of rolled-back runs included. Other
partitions stay as they are. Spark replaces a partition only with rows, so
a partition that loses all keeps one row without an id, which reads leave out.
"""

from __future__ import annotations

from collections.abc import Sequence

import ahocorasick
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cairn import schemas
from cairn.operators import runs as ledger
from cairn.plans import ingest
from cairn.session import apply_required_conf, checkpoint_root, scratch_path
from cairn.sources.tables import BATCH_COLUMN, Warehouse, path_exists

#: A landing table is partitioned by the day on which files were written.
LANDED = "landed_on"


def write_landing_table(bundles: DataFrame, path: str) -> None:
    """Store bundle files as a landing table from which patients can be erased."""
    bundles.withColumn(LANDED, F.to_date("modified_at")).hint("rebalance", LANDED).write.partitionBy(LANDED).parquet(path)


def mentions(text: Column, ids: Sequence[str]) -> Column:
    """True where the text contains one of the ids; one pass over the text looks for all of them."""
    search = ahocorasick.Automaton()
    for word in ids:
        search.add_word(word, True)
    search.make_automaton()
    return F.udf(lambda content: content is not None and next(search.iter(content), None) is not None, "boolean")(text)


def _remove(spark: SparkSession, path: str, ddl: StructType | str, parts: Sequence[str], key: str, doomed: Column) -> None:
    """Rewrite the partitions of a table that hold rows to be removed; ``key`` is never null in a row that counts."""
    checkpoint_root(spark)
    doomed = F.coalesce(doomed, F.lit(False))
    stored = lambda: spark.read.schema(ddl).option("basePath", path).parquet(path).where(F.col(key).isNotNull())
    touched = stored().where(doomed).select(*parts).distinct().checkpoint()
    if touched.isEmpty():
        return
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in parts]
    rows = stored().join(F.broadcast(touched.toDF(*[f"_{c}" for c in parts])), same, "left_semi")  # a row per partition
    rows.where(~doomed).write.parquet(kept := scratch_path(spark, "kept"))
    left = spark.read.schema(ddl).parquet(kept)
    empty = touched.join(left.select(*parts).distinct(), list(parts), "left_anti")
    (left.unionByName(empty, allowMissingColumns=True).hint("rebalance", *parts).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path))


def erase_patients(spark: SparkSession, warehouse: str, landing: str, patient_ids: Sequence[str]) -> DataFrame:
    """Erase patients from the data tables and from the landing table; rows deleted and left per table.

    A row of the data tables goes if its ``patient_id`` is one of the ids, alone or
    behind ``urn:uuid:``; a landing file goes if its text contains one anywhere, even if
    it cannot be read as a bundle. The ledger and QC stay. A list that is empty or
    holds an empty or null id is refused before anything changes.
    """
    if not patient_ids or not all(patient_ids):
        raise ValueError("name the patients to erase; an id cannot be empty")
    apply_required_conf(spark)
    wh, rows = Warehouse(spark, warehouse), []
    files = lambda: spark.read.schema(f"{schemas.BUNDLE_FILES}, {LANDED} date").parquet(landing).where(F.col("path").isNotNull())
    before = files().count()
    _remove(spark, landing, f"{schemas.BUNDLE_FILES}, {LANDED} date", [LANDED], "path", mentions(F.col("content"), list(patient_ids)))
    rows.append(("bundle_files", before - (left := files().count()), left))
    names = [form for patient in patient_ids for form in (patient, f"urn:uuid:{patient}")]
    for table in schemas.DATA_TABLES:
        before = wh.read(table).count()
        if path_exists(spark, wh.path(table)):
            _remove(spark, wh.path(table), wh.stored_schema(table), ["run_id", BATCH_COLUMN], schemas.ID_COLUMN[table], F.col("patient_id").isin(names))
        if path_exists(spark, wh.merged_path(table)):
            _remove(spark, wh.merged_path(table), wh.merged_schema(table), ["part"], schemas.ID_COLUMN[table], F.col("patient_id").isin(names))
        rows.append((table, before - (left := wh.read(table).count()), left))
    # A run that stopped half-way would bring back what it has staged.
    runs = ledger.current_state(wh.read("ingest_runs")).where("status <> 'success'").select("run_id").collect()
    for path in [ingest.staging_path(wh, run.run_id) for run in runs]:
        if path_exists(spark, f"{path}/_SUCCESS"):
            staged = F.coalesce(*[F.col(f"{table}__patient_id") for table in schemas.DATA_TABLES]).isin(names)
            _remove(spark, path, ingest.staged_ddl(), ["batch_no"], "path", staged)
    return spark.createDataFrame(rows, "table_name string, rows_deleted bigint, rows_left bigint")


def most_observed(patients: DataFrame, observations: DataFrame) -> str | None:
    """The id of the patient with the most observations, the smallest of several."""
    counts = observations.groupBy("patient_id").agg(F.count(F.lit(1)).alias("n")).join(patients.select("patient_id").distinct(), "patient_id", "right")
    first = counts.orderBy(F.coalesce("n", F.lit(0)).desc(), "patient_id").select("patient_id").first()
    return first and first.patient_id
