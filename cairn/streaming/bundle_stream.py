"""Streaming ingest of arriving bundle files.

The landing area is a folder of Parquet files, each holding rows of bundle
files (``path``, ``modified_at``, ``content``) as they arrive. A Structured
Streaming query reads it with ``maxFilesPerTrigger`` and handles every
micro-batch in ``foreachBatch``:

* the micro-batch's bundles are listed, parsed once and staged;
* processed files' rows are flattened, stamped with the run id and the
  micro-batch's load instant and written to the three data tables, each into
  its own ``(run_id, load_batch = batch id)`` partition;
* failed files are written to the ``stream_rejects`` quarantine table.

Every write replaces exactly the partition of its batch id, so a micro-batch
that Spark replays after a failure replaces its own output instead of adding
to it; the checkpoint makes a restarted query resume after the last
committed batch, so a restart adds nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn import schemas
from cairn.operators import flatten
from cairn.operators import runs as ledger
from cairn.plans import ingest as ingest_plan
from cairn.sources import bundles as B
from cairn.sources.tables import BATCH_COLUMN, Warehouse

REJECTS = "stream_rejects"


def _handle_batch(wh: Warehouse, run_id: str, prefix: str, batch: DataFrame,
                  batch_id: int) -> None:
    listed = B.list_bundles(batch, prefix).withColumn("batch_no", F.lit(int(batch_id)))
    staging = f"{wh.root}/{ingest_plan.STAGING_FOLDER}/stream-{run_id}/batch={int(batch_id)}"
    ingest_plan.staged_items(B.spread(listed)).write.mode("overwrite").parquet(staging)
    staged = wh.spark.read.schema(ingest_plan.staged_ddl()).parquet(staging)
    loaded_at = ledger.utc_now()
    kept = ingest_plan.staged_kept(staged)
    for table in schemas.DATA_TABLES:
        rows = ingest_plan.batch_stamp(flatten.from_staged(kept, table, carry=("batch_no",)),
                                       run_id, loaded_at)
        wh.write_batch(table, rows)
    wh.publish_batches(run_id, [int(batch_id)])
    rejected = ingest_plan.staged_files(staged).filter(F.col("error").isNotNull()).select(
        F.lit(run_id).alias("run_id"), "path", "error", F.col("batch_no").alias(BATCH_COLUMN))
    (rejected.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_id", BATCH_COLUMN).parquet(wh.path(REJECTS)))
    # The tables hold the batch now; a replay stages it again.
    wh.spark.createDataFrame([], ingest_plan.staged_ddl()).write.mode("overwrite").parquet(staging)


def start_stream(spark: SparkSession, landing: str, wh: Warehouse, checkpoint: str,
                 run_id: str, files_per_trigger: int = 1, prefix: str = "",
                 available_now: bool = True):
    """Start the streaming ingest of ``landing`` into ``wh``; returns the StreamingQuery."""
    ledger.check_run_id(run_id)
    source = (spark.readStream.schema(schemas.BUNDLE_FILES)
              .option("maxFilesPerTrigger", int(files_per_trigger))
              .option("latestFirst", "false")
              .parquet(landing))
    writer = (source.writeStream
              .foreachBatch(lambda df, batch_id: _handle_batch(wh, run_id, prefix, df, batch_id))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_stream(spark: SparkSession, landing: str, wh: Warehouse, checkpoint: str, run_id: str,
               files_per_trigger: int = 1, prefix: str = "") -> DataFrame:
    """Consume everything in ``landing`` and return rows appended per data table."""
    query = start_stream(spark, landing, wh, checkpoint, run_id, files_per_trigger, prefix)
    query.awaitTermination()
    counts = [(name, wh.run_rows(name, run_id)) for name in schemas.DATA_TABLES]
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def stream_rejects(wh: Warehouse) -> DataFrame:
    """Files the stream set aside, with the reason."""
    ddl = f"run_id string, path string, error string, {BATCH_COLUMN} int"
    try:
        return (wh.spark.read.schema(ddl).option("basePath", wh.path(REJECTS))
                .parquet(wh.path(REJECTS)))
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return wh.spark.createDataFrame([], ddl)
        raise
