"""End-to-end ingest of bundle files into the warehouse, in batches of files.

A run:

1. registers itself in the ledger as ``running`` with its parameters as JSON;
2. lists the bundle files (prefix, optional cap, optionally only files no
   earlier run took) and numbers them in byte order of path, cutting the list
   into batches of ``batch_size`` files;
3. stages the run: every listed file is parsed exactly once, its verdict and
   its kept resources are written to a staging table partitioned by batch;
4. validates the rows each batch would write (required ids, dates, times);
   the first batch with a violation stops the run, earlier batches stay;
5. commits batches: stamps ``run_id`` and the batch's ``loaded_at`` and writes
   the three data tables, one ``(run_id, load_batch)`` partition per batch,
   notes their files and publishes them, then records the batch in ``ingest_progress``;
6. completes the ledger as ``success`` (with counts and a QC row) or
   ``failed`` (zero counts, error text, no QC row).

Staging makes the run restartable: a restart with the same run id reuses the
staged batches, skips batches already recorded as committed and overwrites
any partly written batch, so no file's rows are appended twice.
"""

from __future__ import annotations

import datetime as dt
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cairn import schemas
from cairn.functions import calc, fhir
from cairn.operators import bundle_reports, flatten
from cairn.operators import runs as ledger
from cairn.operators.ordinal import with_row_number
from cairn.sources import bundles as B
from cairn.sources.tables import BATCH_COLUMN, Warehouse, path_exists

STAGING_FOLDER = "_staging"

# The path -> batch map is broadcast up to this many files (about 100 bytes a
# row); larger lists are joined by an explicit shuffle on path.
BROADCAST_FILES = 200_000

#: A commit takes over a second, however little it writes; runs of more batches commit several at a time.
MAX_COMMITS = 50

#: How the error text of a run begins that its own data stopped; other failed runs can go on.
VIOLATION = "schema violation"


def staged_ddl() -> str:
    """Schema of a run's staging table."""
    cols = ["path string", "modified_at timestamp", "error string", "file_row boolean",
            "entry_no int", "resource_type string", "resource_id string",
            "violations array<struct<table_name:string,column_name:string,violation:string>>"]
    for table in schemas.DATA_TABLES:
        types = dict(f.split(" ", 1) for f in (x.strip() for x in schemas.TABLE_DDL[table].split(",")))
        for name in flatten.staged_names(table):
            cols.append(f"{table}__{name} {types.get(name, 'string')}")
    return ", ".join(cols + ["batch_no int"])


@dataclass
class IngestOptions:
    """How a run selects and batches its files."""
    prefix: str = ""
    max_files: int | None = None
    batch_size: int = 100
    max_workers: int = 10
    source_bucket: str | None = None
    only_new_files: bool = False
    per_batch_commit: bool = True
    batch_limit: int | None = None
    stop_on_violation: bool = True


@dataclass
class RunResult:
    """The final ledger state of a run and what it did."""
    run_id: str
    status: str
    files_processed: int = 0
    files_failed: int = 0
    loaded: dict[str, int] = field(default_factory=lambda: {t: 0 for t in schemas.DATA_TABLES})
    error_message: str | None = None
    committed_batches: list[int] = field(default_factory=list)

    def ledger_frame(self, spark: SparkSession) -> DataFrame:
        row = (self.run_id, self.status, self.files_processed, self.loaded["patients"],
               self.loaded["conditions"], self.loaded["observations"], self.error_message)
        return spark.createDataFrame(
            [row], "run_id string, status string, files_processed bigint, "
                   "patients_loaded bigint, conditions_loaded bigint, "
                   "observations_loaded bigint, error_message string")


# ---- listing and batches --------------------------------------------------------

def list_run_files(wh: Warehouse, bundle_source: DataFrame, options: IngestOptions) -> DataFrame:
    """Paths a run takes: listed, optionally unseen, capped, numbered into batches."""
    listed = B.list_bundles(bundle_source, options.prefix).select("path")
    if options.only_new_files:
        listed = listed.join(taken_files(wh), "path", "left_anti")
    listed = B.cap_listing(listed, options.max_files)
    numbered = with_row_number(listed, "path", "_ordinal")
    return numbered.select(
        "path", (F.col("_ordinal") / F.lit(options.batch_size)).cast("int").alias("batch_no"))


def taken_files(wh: Warehouse) -> DataFrame:
    """Paths of the files whose batch is in the tables.

    A file is noted before its batch is published and counts from then on, so a run
    that stops in between leaves it new. Files of rolled-back runs are new again.
    """
    gone = sorted({run for table in schemas.DATA_TABLES for run in wh.rolled_back(table)})
    loaded = wh.published(schemas.DATA_TABLES[0]).withColumnRenamed(BATCH_COLUMN, "batch_no")
    return (wh.read("files_seen").filter(~F.col("run_id").isin(*gone))
            .join(loaded, ["run_id", "batch_no"], "left_semi").select("path"))


def batch_stamp(rows: DataFrame, run_id: str, loaded_at: dt.datetime,
                batch: str = "batch_no") -> DataFrame:
    """Stamp flattened rows with the run id and their batch's load instant."""
    return rows.withColumns({
        "run_id": F.lit(run_id),
        "loaded_at": F.lit(loaded_at).cast("timestamp"),
        BATCH_COLUMN: F.col(batch).cast("int"),
    })


# ---- staging ----------------------------------------------------------------------

def staged_items(contents: DataFrame) -> DataFrame:
    """One row per kept entry of a processed file, plus one row for every other file.

    ``contents`` has ``path``, ``modified_at``, ``content`` and ``batch_no``, dealt out for parsing.
    Each file is parsed once. A kept entry's row holds its flattened columns
    for its own table (``patients__*``, ``conditions__*``,
    ``observations__*``), the raw date texts and its rule violations, so the
    staged table is typed and small: no raw JSON is kept. ``file_row`` marks
    exactly one row per file, so file verdicts come from the same table.
    """
    decoded = B.decode(contents)

    def item(e, i):
        return F.struct(i.alias("entry_no"),
                        fhir.text(e, "$.resource.resourceType").alias("resource_type"),
                        e.alias("entry"))

    kept = F.filter(F.transform(F.col("entries"), item),
                    lambda x: x["resource_type"].isin(*fhir.KEPT_TYPES))
    kept = F.transform(kept, lambda x: F.struct(x["entry_no"].alias("entry_no"), x["resource_type"].alias("resource_type"),
                                                fhir.field(x["entry"], "$.resource").alias("resource")))
    rows = decoded.select("batch_no", "path", "modified_at", "error",
                          F.posexplode_outer(F.when(F.col("error").isNull(), kept)).alias("_at", "item"))
    with_item = rows.select(
        "batch_no", "path", "modified_at", "error",
        (F.coalesce(F.col("_at"), F.lit(0)) == 0).alias("file_row"),
        F.col("item.entry_no").alias("entry_no"),
        F.col("item.resource_type").alias("resource_type"),
        F.col("item.resource").alias("resource"))
    r, rtype = F.col("resource"), F.col("resource_type")
    read = with_item.select("*", *[part.alias(f"_{name}") for name, part in flatten.shared_parts(r).items()])
    parts = {name: F.col(f"_{name}") for name in flatten.shared_parts(r)}
    return read.select(
        "batch_no", "path", "modified_at", "error", "file_row", "entry_no", "resource_type",
        parts["id"].alias("resource_id"),
        bundle_reports.violation_list(r, rtype, parts).alias("violations"),
        *flatten.staged_columns(r, rtype, parts))


def attach_batches(contents: DataFrame, batches: DataFrame) -> DataFrame:
    """Add each listed file's batch number to its content, dealt out for parsing.

    A map of at most ``BROADCAST_FILES`` files is broadcast (its size is
    checked first), so files not taken are not shuffled. A larger map is
    joined by a shuffle on path.
    """
    if batches.count() <= BROADCAST_FILES:
        return B.spread(contents.join(F.broadcast(batches), "path"))
    return B.spread(contents).join(B.spread(batches), "path")


def staging_path(wh: Warehouse, run_id: str) -> str:
    return f"{wh.root}/{STAGING_FOLDER}/{ledger.check_run_id(run_id)}"


def stage(wh: Warehouse, bundle_source: DataFrame, run_id: str,
          options: IngestOptions) -> DataFrame:
    """Write (or reuse) the run's staging table and return it."""
    path = staging_path(wh, run_id)
    if not path_exists(wh.spark, f"{path}/_SUCCESS"):
        batches = list_run_files(wh, bundle_source, options)
        contents = attach_batches(bundle_source.select("path", "modified_at", "content"), batches)
        (staged_items(contents).hint("rebalance", "batch_no").write.mode("overwrite")
         .partitionBy("batch_no").parquet(path))
    return wh.spark.read.schema(staged_ddl()).parquet(path)


def clear_staging(wh: Warehouse, run_id: str) -> None:
    """Drop the staged rows of a run that has ended; the tables hold what was loaded."""
    wh.spark.createDataFrame([], staged_ddl()).write.mode("overwrite").parquet(staging_path(wh, run_id))


def staged_files(staged: DataFrame) -> DataFrame:
    return staged.filter(F.col("file_row")).select("batch_no", "path", "error")


def staged_kept(staged: DataFrame) -> DataFrame:
    return staged.filter(F.col("resource_type").isNotNull())


# ---- validation and commit ------------------------------------------------------------

def batch_counts(staged: DataFrame) -> dict[int, dict]:
    """Per batch: files processed and failed, rows per table, first violation, date range.

    One small row per batch, from a single aggregate over the staged table.
    """
    raw = F.col("observations__raw_effective_date")
    usable = F.when(raw != "", raw)
    per_batch = staged.groupBy("batch_no").agg(
        F.count_if(F.col("file_row") & F.col("error").isNull()).alias("files"),
        F.count_if(F.col("file_row") & F.col("error").isNotNull()).alias("failed"),
        *[F.count_if(F.col("resource_type") == rtype).alias(table)
          for rtype, table in fhir.KEPT_TYPES.items()],
        F.min(F.get(F.array_sort("violations"), 0)).alias("violation"),
        F.min(usable).alias("date_min"), F.max(usable).alias("date_max"))
    return {int(r.batch_no): r.asDict() for r in per_batch.collect()}


def first_violation(counts: dict[int, dict]) -> tuple[int, str] | None:
    """The first batch whose rows break the table rules, with a message; None if clean."""
    for b in sorted(counts):
        v = counts[b]["violation"]
        if v is not None:
            return b, (f"{VIOLATION} in batch {b}: {v.table_name}.{v.column_name} "
                       f"{v.violation}")
    return None


def commit_batches(wh: Warehouse, staged: DataFrame, run_id: str, batches: list[int],
                   counts: dict[int, dict[str, int]], loaded_at: dt.datetime) -> None:
    """Write the given batches to the three tables, then record them as committed.

    Most of the time of a small write is its start, so the tables are written side by side.
    """
    if not batches:
        return
    low, high = min(batches), max(batches)
    chosen = staged_kept(staged).filter(F.col("batch_no").between(low, high))
    if high - low + 1 != len(batches):
        chosen = chosen.filter(F.col("batch_no").isin(*batches))
    writes = []
    for table in schemas.DATA_TABLES:
        if sum(counts[b][table] for b in batches) == 0:
            continue
        rows = batch_stamp(flatten.from_staged(chosen, table, carry=("batch_no",)),
                           run_id, loaded_at)
        writes.append(partial(wh.write_batch, table, rows))
    with ThreadPoolExecutor(len(schemas.DATA_TABLES)) as pool:
        for written in [pool.submit(inheritable_thread_target(wh.spark)(write)) for write in writes]:
            written.result()
    files = staged_files(staged).filter(F.col("batch_no").isin(*batches) if high - low + 1 != len(batches)
                                        else F.col("batch_no").between(low, high))
    wh.append("files_seen", files.select("path", F.lit(run_id).alias("run_id"), "batch_no", F.col("error").isNotNull().alias("failed"),
                                         F.current_timestamp().alias("taken_at")))
    wh.publish_batches(run_id, batches)
    committed_at = ledger.utc_now()
    progress = [(run_id, b, counts[b]["files"], counts[b]["patients"], counts[b]["conditions"],
                 counts[b]["observations"], loaded_at, committed_at) for b in batches]
    wh.append("ingest_progress",
              wh.spark.createDataFrame(progress, schemas.struct("ingest_progress")))


def committed(wh: Warehouse, run_id: str) -> set[int]:
    if not wh.exists("ingest_progress"):
        return set()
    rows = (wh.read("ingest_progress").filter(F.col("run_id") == run_id)
            .select("batch_no").distinct().collect())
    return {int(r.batch_no) for r in rows}


# ---- QC ----------------------------------------------------------------------------------

def qc_row(spark: SparkSession, run_id: str, files_processed: int, files_failed: int,
           loaded: dict[str, int], date_min: str | None, date_max: str | None,
           duration: float, created_at: dt.datetime | None = None) -> DataFrame:
    """The QC summary row of a completed run; ratios are 0 when their denominator is 0."""
    known = {"run_id": run_id, "created_at": created_at or ledger.utc_now(), "files_processed": files_processed,
             "files_failed": files_failed, "observation_date_min": date_min, "observation_date_max": date_max,
             "processing_duration_seconds": float(duration), **{f"{table}_count": n for table, n in loaded.items()}}
    types = schemas.struct("qc_summary")
    count = {table: F.col(f"{table}_count") for table in schemas.DATA_TABLES}
    return spark.createDataFrame([tuple(known.values())], StructType([types[name] for name in known])).withColumns({
        "success_rate": 100 * calc.ratio(F.col("files_processed"), F.col("files_processed") + F.col("files_failed")),
        "conditions_per_patient": calc.ratio(count["conditions"], count["patients"]),
        "observations_per_patient": calc.ratio(count["observations"], count["patients"]),
        "records_per_second": calc.ratio(sum(count.values()), F.col("processing_duration_seconds")),
    }).select(*schemas.columns("qc_summary"))


# ---- the run ------------------------------------------------------------------------------

def ingest(wh: Warehouse, bundle_source: DataFrame, run_id: str | None = None,
           options: IngestOptions | None = None) -> RunResult:
    """Run (or resume) an ingest and return its final state.

    Schema violations end the run as ``failed`` and return normally. Any
    other error marks the run ``failed`` in the ledger and is raised again;
    the same run id then goes on after the last committed batch. The id of a
    run that was rolled back is refused.
    """
    options = options or IngestOptions()
    spark = wh.spark
    start = time.monotonic()
    run_id = ledger.check_run_id(run_id or ledger.new_run_id())
    existing = (ledger.current_state(wh.read("ingest_runs")).filter(F.col("run_id") == run_id)
                .collect() if wh.exists("ingest_runs") else [])
    if existing and any(run_id in wh.rolled_back(table) for table in schemas.DATA_TABLES):
        # Reads leave out all rows under this id, so new ones would never be seen.
        raise ValueError(f"run {run_id} was rolled back; ingest its files under a new run id")
    stopped = existing and existing[0].status == "failed" and not (existing[0].error_message or "").startswith(VIOLATION)
    if existing and existing[0].status != "running" and not stopped:
        r = existing[0]
        return RunResult(run_id, r.status, r.files_processed or 0, 0,
                         {"patients": r.patients_loaded or 0,
                          "conditions": r.conditions_loaded or 0,
                          "observations": r.observations_loaded or 0}, r.error_message)
    if not existing:
        params = ledger.parameters_json(options.source_bucket, options.prefix or None,
                                        options.max_files, options.batch_size,
                                        options.max_workers)
        wh.append("ingest_runs", ledger.start_row(spark, run_id, options.source_bucket,
                                                  options.prefix or None, params))
    try:
        staged = stage(wh, bundle_source, run_id, options)
        counts = batch_counts(staged)
        order = sorted(counts)
        violation = first_violation(counts) if options.stop_on_violation else None
        stop_at = violation[0] if violation else None
        allowed = [b for b in order if stop_at is None or b < stop_at]
        done = committed(wh, run_id)
        todo = [b for b in allowed if b not in done]
        if options.batch_limit is not None:
            todo = todo[:max(0, options.batch_limit)]
        step = max(1, -(-len(todo) // MAX_COMMITS)) if options.per_batch_commit else max(1, len(todo))
        for i in range(0, len(todo), step):
            commit_batches(wh, staged, run_id, todo[i:i + step], counts, ledger.utc_now())
        done = done | set(todo)
        if any(b not in done for b in allowed):
            return RunResult(run_id, "running", committed_batches=sorted(done))
        files_processed = sum(c["files"] for c in counts.values())
        files_failed = sum(c["failed"] for c in counts.values())
        rejected = staged_files(staged).filter(F.col("error").isNotNull())
        wh.append("rejected_files",
                  rejected.select(F.lit(run_id).alias("run_id"), "path", "error"))
        current = ledger.current_state(wh.read("ingest_runs"))
        if violation is not None:
            wh.append("ingest_runs", ledger.completion_row(
                current, run_id, "failed", {}, violation[1]))
            clear_staging(wh, run_id)
            return RunResult(run_id, "failed", error_message=violation[1],
                             committed_batches=sorted(done))
        loaded = {t: sum(counts[b][t] for b in allowed) for t in schemas.DATA_TABLES}
        totals = {"files_processed": files_processed,
                  **{f"{t}_loaded": n for t, n in loaded.items()}}
        mins = [counts[b]["date_min"] for b in allowed if counts[b]["date_min"] is not None]
        maxs = [counts[b]["date_max"] for b in allowed if counts[b]["date_max"] is not None]
        # The ledger closes last, so that a run stopped in between is taken up again; it then has its QC row already.
        if not wh.exists("qc_summary") or wh.read("qc_summary").where(F.col("run_id") == run_id).isEmpty():
            wh.append("qc_summary", qc_row(spark, run_id, files_processed, files_failed, loaded,
                                           min(mins) if mins else None, max(maxs) if maxs else None,
                                           time.monotonic() - start))
        wh.append("ingest_runs", ledger.completion_row(current, run_id, "success", totals, None))
        clear_staging(wh, run_id)
        return RunResult(run_id, "success", files_processed, files_failed, loaded, None,
                         sorted(done))
    except Exception as exc:
        current = ledger.current_state(wh.read("ingest_runs"))
        wh.append("ingest_runs", ledger.completion_row(current, run_id, "failed", {}, str(exc)))
        raise


def ingest_stamps(bundle_source: DataFrame, run_id: str, options: IngestOptions,
                  loaded_at: dt.datetime | None = None) -> DataFrame:
    """Rows per table and batch that a run would stamp, without writing anything.

    All batches share the instant ``loaded_at`` here, which satisfies the rule
    that load instants do not decrease with the batch number.
    """
    ledger.check_run_id(run_id)
    loaded_at = loaded_at or ledger.utc_now()
    listed = B.cap_listing(B.list_bundles(bundle_source, options.prefix).select("path"),
                           options.max_files)
    batches = with_row_number(listed, "path", "_ordinal").select(
        "path", (F.col("_ordinal") / F.lit(options.batch_size)).cast("int").alias("batch_no"))
    decoded = B.decode(attach_batches(bundle_source.select("path", "modified_at", "content"), batches))
    kept = B.processed(decoded)
    types = F.transform(F.col("entries"),
                        lambda e: fhir.text(fhir.field(e, "$.resource"), "$.resourceType"))
    per_file = kept.select("batch_no", F.explode(F.array(*[
        F.struct(F.lit(table).alias("table_name"),
                 F.size(F.filter(types, lambda t: F.coalesce(t == rtype, F.lit(False))))
                 .alias("n"))
        for rtype, table in fhir.KEPT_TYPES.items()])).alias("t"))
    return (per_file.groupBy(F.col("t.table_name").alias("table_name"), "batch_no")
            .agg(F.sum("t.n").cast("bigint").alias("rows"))
            .filter(F.col("rows") > 0)
            .select("table_name", F.col("batch_no").cast("int").alias("batch_no"),
                    F.lit(run_id).alias("run_id"),
                    F.lit(loaded_at).cast("timestamp").alias("loaded_at"), "rows"))
