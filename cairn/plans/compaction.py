"""Merge the small files that batch loads leave in the clinical tables.

Small partitions are copied into files of about a chosen size, sorted by run,
and readers switch to the copies at once. The old files stay for readers that
have begun with them. Files that are large enough are neither read nor
written, so the work follows what was loaded since the last call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn import schemas
from cairn.session import apply_required_conf, scratch_path
from cairn.sources.tables import BATCH_COLUMN, Warehouse


def data_files(wh: Warehouse, table: str) -> DataFrame:
    """One row per data file that holds current rows: its rows, bytes and the partition or merged part it belongs to."""
    batches, parts = wh.pieces(table)
    file = F.struct(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("bytes")).alias("file")
    rows = wh.read_pieces(table, batches, parts, file)
    if "part" not in rows.columns:
        rows = rows.withColumn("part", F.lit(None).cast("string"))
    loose = F.col("part").isNull()
    files = rows.groupBy("file", "part", F.when(loose, F.col("run_id")).alias("run_id"), F.when(loose, F.col(BATCH_COLUMN)).alias(BATCH_COLUMN)).agg(
        F.count(F.lit(1)).alias("rows")).select("file.*", "part", "run_id", BATCH_COLUMN, "rows")
    files.write.parquet(path := scratch_path(wh.spark, "data-files"))
    return wh.spark.read.parquet(path)


def _merge(wh: Warehouse, table: str, files: DataFrame, target_bytes: int) -> None:
    """Copy the partitions and parts that hold small files into new parts, then let reads take these."""
    unit = ["part", "run_id", BATCH_COLUMN]
    small = files.groupBy(*unit).agg(F.min("bytes").alias("least"), F.sum("bytes").alias("bytes")).where(F.col("least") < target_bytes / 2)
    batches, parts = small.where("part IS NULL").select("run_id", BATCH_COLUMN), small.where("part IS NOT NULL").select("part")
    count = max(1, small.agg(F.sum("bytes")).first()[0] // target_bytes)
    rows = wh.read_pieces(table, batches, parts)
    # The hash of the row parts even a single id that has very many rows.
    order = ["run_id", BATCH_COLUMN, schemas.ID_COLUMN[table], F.xxhash64(*rows.columns)]
    new = wh.write_parts(table, rows.repartitionByRange(count, *order).sortWithinPartitions("run_id"))
    before = wh.merged(table)
    if before is not None:
        new = new.union(before.where("part <> ''").select("part").join(parts, "part", "left_anti"))
        batches = batches.union(before.where("run_id IS NOT NULL").select("run_id", BATCH_COLUMN))
    wh.set_merged(table, new, batches)


def compact_tables(spark: SparkSession, warehouse: str, target_bytes: int = 128 << 20) -> DataFrame:
    """Merge small files until at most one file of each data table is below half of ``target_bytes``.

    Returns the rows of each table and the files that hold them before and
    after. No row changes; runs can still be rolled back, resumed or erased from.
    A call that stops half-way changes nothing for readers, and a call with
    nothing to merge writes nothing. Ingests may go on meanwhile, but only one
    compaction, truncating write or erasure may run at a time.
    """
    apply_required_conf(spark)
    wh, out = Warehouse(spark, warehouse), []
    for table in schemas.DATA_TABLES:
        if not wh.exists(table):
            out.append((table, 0, 0, 0))
            continue
        counts = []
        while True:
            files = data_files(wh, table)
            rows, count, small = files.agg(F.coalesce(F.sum("rows"), F.lit(0)), F.count(F.lit(1)), F.count_if(F.col("bytes") < target_bytes / 2)).first()
            counts.append(count)
            if small < 2:
                break
            _merge(wh, table, files, target_bytes)  # leaves at most half as many small files
        out.append((table, rows, counts[0], counts[-1]))
    return spark.createDataFrame(out, "table_name string, rows bigint, files_before bigint, files_after bigint")
