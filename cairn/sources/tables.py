"""The warehouse: Parquet tables under one root folder.

Data tables (patients, conditions, observations) are partitioned by
``run_id`` and, below it, by ``load_batch``, the batch number within the run.
Each batch is written with a dynamic partition overwrite of exactly its own
``(run_id, load_batch)`` partition, so replaying a batch after a fault
replaces its files instead of appending them twice. ``load_batch`` is a
storage detail: reads return the declared columns only.

A batch becomes visible only when it is published: once all of its tables
are written, its ``(run_id, load_batch)`` pair is appended to
``visible_batches`` for each table at once, and reads keep only published partitions (a semi-join
on the partition columns, which the planner broadcasts when the list is
small). A batch therefore appears in the three tables together or not at
all.

Rolling back a run records it in ``rolled_back_runs``; reads leave out the
partitions of rolled-back runs with a filter on the partition column, which
Spark resolves while planning, so those files are never opened. The engine
deletes no folders itself; reclaiming the space of rolled-back partitions is
left to the storage's own lifecycle rules.

Compaction copies the rows of small partitions into large files of a folder
beside the table, where ``run_id`` and ``load_batch`` are ordinary columns. One
file in ``merged_files`` then names the copies to read and the partitions that
they stand for, so readers switch from one to the other at once.

The ledger (``ingest_runs``), ``qc_summary`` and the run bookkeeping tables
are small append-only tables.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from cairn import schemas

BATCH_COLUMN = "load_batch"

# Published (run_id, load_batch) pairs of each data table; reads see only these partitions.
VISIBLE = "visible_batches"
VISIBLE_DDL = f"table_name string, run_id string, {BATCH_COLUMN} int, published_at timestamp"

# Log of rolled-back runs per data table.
ROLLBACKS = "rolled_back_runs"
ROLLBACK_DDL = "table_name string, run_id string, rolled_back_at timestamp"

# What reads take from merged files: per table and version, the parts to read and the batches that they replace.
MERGED = "merged_files"
MERGED_DDL = f"table_name string, version bigint, part string, run_id string, {BATCH_COLUMN} int"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists; resolving a read checks it without reading any data."""
    try:
        spark.read.format("binaryFile").load(path).schema
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


class Warehouse:
    """Tables of one warehouse root, read and written with their declared schemas."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # ---- paths and files -------------------------------------------------

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def exists(self, table: str) -> bool:
        """True once ``table`` has been written.

        Small tables are checked by their ``_SUCCESS`` marker, which avoids
        listing files. Data tables are written by partition overwrite, which
        leaves no marker at the root; they exist once something is published
        and their folder is there, or once they have merged files.
        """
        if table in schemas.DATA_TABLES:
            return (path_exists(self.spark, f"{self.path(VISIBLE)}/_SUCCESS")
                    and path_exists(self.spark, self.path(table))) or path_exists(self.spark, self.merged_path(table))
        return path_exists(self.spark, f"{self.path(table)}/_SUCCESS")

    # ---- reads -------------------------------------------------------------

    def stored_schema(self, table: str) -> StructType:
        declared = schemas.struct(table)
        if table in schemas.DATA_TABLES:
            return StructType(list(declared.fields) + [StructField(BATCH_COLUMN, IntegerType())])
        return declared

    def read(self, table: str) -> DataFrame:
        """Every row of ``table`` with its declared columns; empty when it does not exist."""
        return self.read_batches(table).select(*schemas.columns(table))

    def read_batches(self, table: str) -> DataFrame:
        """A table as stored; data tables keep their ``load_batch`` column."""
        if table in schemas.DATA_TABLES:
            return self.read_pieces(table, *self.pieces(table))
        if not self.exists(table):
            return self.spark.createDataFrame([], self.stored_schema(table))
        return self._stored(table)

    def pieces(self, table: str) -> tuple[DataFrame, DataFrame | None]:
        """What a data table consists of now: its (run_id, load_batch) partitions and its merged parts, if any."""
        merged = self.merged(table)  # one listing for both, so that no row is seen twice or missed
        if merged is None:
            return self.published(table), None
        replaced = merged.where("part IS NULL").select("run_id", BATCH_COLUMN)
        return self.published(table).join(replaced, ["run_id", BATCH_COLUMN], "left_anti"), merged.where("part IS NOT NULL").select("part")

    def read_pieces(self, table: str, batches: DataFrame, parts: DataFrame | None, *more: Column) -> DataFrame:
        """Rows of some partitions and merged parts of a data table, with ``more`` columns of their files."""
        gone, columns = self.rolled_back(table), self.stored_schema(table).fieldNames()

        def rows(stored: DataFrame, chosen: DataFrame) -> DataFrame:
            stored = stored.filter(F.col(schemas.ID_COLUMN[table]).isNotNull())  # a partition emptied by an erasure keeps one such row
            if gone:
                stored = stored.filter(~F.col("run_id").isin(*gone))
            return stored.select("*", *more).join(chosen, chosen.columns, "left_semi")

        try:
            out = rows(self._stored(table), batches)
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            out = self.spark.createDataFrame([], self.stored_schema(table))
        if parts is not None:
            out = out.unionByName(rows(self._merged_rows(table), parts), allowMissingColumns=True)
        return out if more else out.select(*columns)

    def _stored(self, table: str) -> DataFrame:
        return (self.spark.read.schema(self.stored_schema(table))
                .option("basePath", self.path(table)).parquet(self.path(table)))

    def merged_path(self, table: str) -> str:
        return f"{self.path(table)}_merged"

    def merged_schema(self, table: str) -> StructType:
        return StructType(list(self.stored_schema(table).fields) + [StructField("part", StringType())])

    def _merged_rows(self, table: str) -> DataFrame:
        if not path_exists(self.spark, self.merged_path(table)):
            return self.spark.createDataFrame([], self.merged_schema(table))
        return self.spark.read.schema(self.merged_schema(table)).parquet(self.merged_path(table))

    def merged(self, table: str) -> DataFrame | None:
        """The newest state of a table's merged files; None if it has none."""
        if not self.exists(MERGED):
            return None
        log = self.spark.read.schema(MERGED_DDL).parquet(self.path(MERGED)).where(F.col("table_name") == table)
        version = log.agg(F.max("version")).first()[0]
        return None if version is None else log.where(F.col("version") == version)

    def set_merged(self, table: str, parts: DataFrame, replaced: DataFrame) -> None:
        """Make reads take ``parts`` instead of the ``replaced`` partitions, by adding a single file."""
        before = self.merged(table)
        version = 1 if before is None else before.first().version + 1
        state = parts.select("part").unionByName(replaced.select("run_id", BATCH_COLUMN), allowMissingColumns=True)
        mark = self.spark.createDataFrame([("",)], "part string")  # a state without parts and batches is one as well
        (state.unionByName(mark, allowMissingColumns=True).select(F.lit(table).alias("table_name"), F.lit(version).cast("bigint").alias("version"), "part", "run_id", BATCH_COLUMN)
         .coalesce(1).write.mode("append").parquet(self.path(MERGED)))

    def write_parts(self, table: str, rows: DataFrame) -> DataFrame:
        """Write rows as new merged parts, one for each partition of ``rows``, and return their names; no read sees them yet."""
        name = uuid.uuid4().hex[:12]
        (rows.withColumn("part", F.concat(F.lit(f"{name}-"), F.spark_partition_id().cast("string")))
         .write.mode("append").partitionBy("part").parquet(self.merged_path(table)))
        return self._merged_rows(table).where(F.col("part").startswith(name)).select("part").distinct()

    def next_batch(self, table: str) -> int:
        """A batch number above all that a data table holds, published or not."""
        if not path_exists(self.spark, self.path(table)):
            return 0
        last = self._stored(table).agg(F.max(BATCH_COLUMN)).first()[0]
        return 0 if last is None else last + 1

    def published(self, table: str) -> DataFrame:
        """The (run_id, load_batch) partitions of a data table that reads see."""
        if not self.exists(VISIBLE):
            return self.spark.createDataFrame([], f"run_id string, {BATCH_COLUMN} int")
        pairs = self.spark.read.schema(VISIBLE_DDL).parquet(self.path(VISIBLE))
        return pairs.filter(F.col("table_name") == table).select("run_id", BATCH_COLUMN)

    def publish(self, pairs: DataFrame, *tables: str) -> None:
        """Make the given (run_id, load_batch) partitions of ``tables`` visible to reads, all at once."""
        (pairs.select("run_id", F.col(BATCH_COLUMN).cast("int").alias(BATCH_COLUMN)).distinct()
         .select(F.explode(F.array(*[F.lit(t) for t in tables])).alias("table_name"), "run_id", BATCH_COLUMN)
         .withColumn("published_at", F.current_timestamp())
         .write.mode("append").parquet(self.path(VISIBLE)))

    def publish_batches(self, run_id: str, batches: list[int]) -> None:
        """Publish batches of one run (a short list of batch numbers) in all data tables."""
        rows = [(run_id, int(b)) for b in batches]
        self.publish(self.spark.createDataFrame(rows, f"run_id string, {BATCH_COLUMN} int"), *schemas.DATA_TABLES)

    def rolled_back(self, table: str) -> list[str]:
        """Run ids rolled back from a data table (a short list: one per rollback)."""
        if not self.exists(ROLLBACKS):
            return []
        log = self.spark.read.schema(ROLLBACK_DDL).parquet(self.path(ROLLBACKS))
        rows = log.filter(F.col("table_name") == table).select("run_id").distinct().collect()
        return sorted(r.run_id for r in rows)

    # ---- writes ------------------------------------------------------------

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to a small append-only table."""
        df.select(*schemas.columns(table)).write.mode("append").parquet(self.path(table))

    def write_batch(self, table: str, df: DataFrame) -> None:
        """Write rows of a data table; each (run_id, load_batch) partition present is replaced.

        The rebalance hint lets adaptive execution size the output files per
        partition and split a partition that holds a large share of the rows.
        """
        cols = schemas.columns(table) + [BATCH_COLUMN]
        (df.select(*cols).hint("rebalance", "run_id", BATCH_COLUMN).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("run_id", BATCH_COLUMN)
         .parquet(self.path(table)))

    def replace(self, table: str, df: DataFrame) -> None:
        """Replace a whole table with ``df`` (a fresh table when it did not exist)."""
        if table in schemas.DATA_TABLES:
            if self.merged(table) is not None:  # back to the partitions, which are replaced now
                self.set_merged(table, self.spark.createDataFrame([], "part string"), self.published(table).limit(0))
            cols = schemas.columns(table) + [BATCH_COLUMN]
            (df.select(*cols).hint("rebalance", "run_id", BATCH_COLUMN).write.mode("overwrite")
             .partitionBy("run_id", BATCH_COLUMN).parquet(self.path(table)))
        else:
            df.select(*schemas.columns(table)).write.mode("overwrite").parquet(self.path(table))

    def import_table(self, table: str, df: DataFrame, batch_no: int = 0) -> None:
        """Load existing rows of a data table (from another store) as one published batch per run."""
        self.replace(table, df.withColumn(BATCH_COLUMN, F.lit(batch_no)))
        self.publish(df.select("run_id", F.lit(batch_no).alias(BATCH_COLUMN)), table)

    def import_merged(self, table: str, df: DataFrame) -> DataFrame:
        """Make a data table consist of existing rows (from another store), kept in merged files; returns the names of their parts.

        The number of files follows the rows, not the runs that they come from.
        """
        parts = self.write_parts(table, df.select(*schemas.columns(table), F.lit(0).alias(BATCH_COLUMN)))
        self.restore(table, parts)
        return parts

    def restore(self, table: str, parts: DataFrame) -> None:
        """Make a data table consist of the given merged parts alone, whatever was written since; no row is copied."""
        self.set_merged(table, parts, self.published(table))

    # ---- runs ----------------------------------------------------------------

    def run_rows(self, table: str, run_id: str) -> int:
        """Rows of ``table`` carrying ``run_id`` (a pruned scan of one partition)."""
        return self.read(table).filter(F.col("run_id") == run_id).count()

    def drop_run(self, table: str, run_id: str) -> int:
        """Remove every row of ``run_id`` from a data table; returns the rows removed."""
        return self.drop_runs(table, [run_id]).get(run_id, 0)

    def drop_runs(self, table: str, run_ids: list[str]) -> dict[str, int]:
        """Remove every row of the given runs from a data table; returns rows removed per run.

        One grouped count finds the rows, then the runs are recorded as rolled
        back in one append, after which no read returns them.
        """
        if not run_ids or not self.exists(table):
            return {}
        counts = (self.read(table).filter(F.col("run_id").isin(*run_ids))
                  .groupBy("run_id").agg(F.count(F.lit(1)).alias("n")).collect())
        removed = {r.run_id: int(r.n) for r in counts}
        if removed:
            entries = self.spark.createDataFrame(
                [(table, run_id) for run_id in sorted(removed)], "table_name string, run_id string"
            ).withColumn("rolled_back_at", F.current_timestamp())
            entries.write.mode("append").parquet(self.path(ROLLBACKS))
        return removed


class FolderTables:
    """Tables exported as ``<folder>/<name>.parquet``, read with their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def exists(self, table: str) -> bool:
        return path_exists(self.spark, self.path(table))

    def read(self, table: str) -> DataFrame:
        if not self.exists(table):
            return self.spark.createDataFrame([], schemas.struct(table))
        return self.spark.read.schema(schemas.TABLE_DDL[table]).parquet(self.path(table))


def open_tables(spark: SparkSession, location: str) -> FolderTables | Warehouse:
    """The tables at ``location``: an export folder of ``<name>.parquet`` files or a warehouse."""
    folder = FolderTables(spark, location)
    if any(folder.exists(t) for t in ("patients", "conditions", "observations", "ingest_runs",
                                      "qc_summary", "bundle_files")):
        return folder
    return Warehouse(spark, location)
