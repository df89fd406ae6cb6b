"""The run ledger: registering and completing runs, and reading their current state.

Parquet files cannot be updated in place, so the ledger is append-only: a run
gets a ``running`` row when it starts and a newer row when it completes. The
current state of a run is its row with the greatest ``completed_at`` (NULL
lowest), ties broken by the greatest status text.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn import schemas
from cairn.functions import calc

RUN_ID_PATTERN = re.compile(r"^[0-9]{8}_[0-9]{6}_[0-9a-f]{8}$")

# Ingest time limit in seconds; a run still running past it is stale.
RUN_TIME_LIMIT_SECONDS = 1800


def new_run_id(now: dt.datetime | None = None) -> str:
    """A run id: UTC ``YYYYMMDD_HHMMSS_`` followed by 8 hex digits."""
    now = now or dt.datetime.now(dt.timezone.utc)
    return f"{now.astimezone(dt.timezone.utc):%Y%m%d_%H%M%S}_{uuid.uuid4().hex[:8]}"


def check_run_id(run_id: str) -> str:
    """Return ``run_id`` if it has the run id form, else raise ``ValueError``."""
    if not isinstance(run_id, str) or not RUN_ID_PATTERN.match(run_id):
        raise ValueError(f"not a run id: {run_id!r}")
    return run_id


def parameters_json(source_bucket: str | None, source_prefix: str | None,
                    max_files: int | None, batch_size: int, max_workers: int) -> str:
    """The run parameters as a JSON object; a missing ``max_files`` stays ``null``."""
    return json.dumps({"source_bucket": source_bucket, "source_prefix": source_prefix,
                       "max_files": max_files, "batch_size": batch_size,
                       "max_workers": max_workers})


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def ledger_row(spark: SparkSession, **values) -> DataFrame:
    """A one-row ledger DataFrame with the declared schema; unnamed columns are NULL."""
    row = tuple(values.get(c) for c in schemas.columns("ingest_runs"))
    return spark.createDataFrame([row], schemas.struct("ingest_runs"))


def start_row(spark: SparkSession, run_id: str, source_bucket: str | None,
              source_prefix: str | None, parameters: str,
              started_at: dt.datetime | None = None) -> DataFrame:
    """The ``running`` ledger row that registers a run."""
    return ledger_row(spark, run_id=check_run_id(run_id), started_at=started_at or utc_now(),
                      status="running", source_bucket=source_bucket,
                      source_prefix=source_prefix, parameters=parameters)


def current_state(ledger: DataFrame) -> DataFrame:
    """One row per run id: its row with the greatest completed_at (NULL lowest), then status."""
    cols = ledger.columns
    packed = F.struct(*[F.col(c) for c in cols])
    order = F.struct(F.coalesce(F.col("completed_at").isNotNull(), F.lit(False)),
                     F.col("completed_at"), F.col("status"))
    return (ledger.groupBy("run_id").agg(F.max_by(packed, order).alias("_row"))
            .select(*[F.col(f"_row.{c}").alias(c) for c in cols]))


def completion_row(current: DataFrame, run_id: str, status: str, counts: dict[str, int],
                   error_message: str | None, completed_at: dt.datetime | None = None
                   ) -> DataFrame:
    """A newer ledger row completing ``run_id``, keeping its start, source and parameters."""
    at = completed_at or utc_now()
    base = current.filter(F.col("run_id") == run_id)
    return base.select(
        "run_id", "started_at",
        F.lit(at).cast("timestamp").alias("completed_at"),
        F.lit(status).alias("status"),
        "source_bucket", "source_prefix",
        *[F.lit(int(counts.get(c, 0))).cast("bigint").alias(c)
          for c in ("files_processed", "patients_loaded", "conditions_loaded",
                    "observations_loaded")],
        F.lit(error_message).cast("string").alias("error_message"),
        "parameters",
    )


def stop_latest_running(ledger: DataFrame, message: str = "stopped",
                        completed_at: dt.datetime | None = None) -> DataFrame:
    """The completion row that marks the most recently started running run as failed."""
    current = current_state(ledger)
    target = (current.filter(F.col("status") == "running")
              .orderBy(F.col("started_at").desc(), F.col("run_id").desc()).limit(1))
    at = completed_at or utc_now()
    return target.select(
        "run_id", "started_at", F.lit(at).cast("timestamp").alias("completed_at"),
        F.lit("failed").alias("status"), "source_bucket", "source_prefix",
        *[F.lit(0).cast("bigint").alias(c)
          for c in ("files_processed", "patients_loaded", "conditions_loaded",
                    "observations_loaded")],
        F.lit(message).alias("error_message"), "parameters")


def whole_seconds(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("SECOND", start, end).cast("bigint")


def run_history(ledger: DataFrame, limit: int = 10) -> DataFrame:
    """The ``limit`` most recently started runs, with whole-second duration."""
    current = current_state(ledger)
    return (current.orderBy(F.col("started_at").desc(), F.col("run_id").desc()).limit(limit)
            .select("run_id", "started_at", "completed_at", "status", "files_processed",
                    "patients_loaded", "conditions_loaded", "observations_loaded",
                    whole_seconds(F.col("started_at"), F.col("completed_at"))
                    .alias("duration_seconds")))


def stale_runs(ledger: DataFrame, as_of: dt.datetime | str | None = None,
               limit_seconds: int = RUN_TIME_LIMIT_SECONDS) -> DataFrame:
    """Runs still running more than ``limit_seconds`` after they started."""
    clock = calc.as_of_literal(as_of)
    current = current_state(ledger)
    age = whole_seconds(F.col("started_at"), clock)
    return (current.filter((F.col("status") == "running")
                           & (F.col("started_at") < clock - F.expr(
                               f"INTERVAL {int(limit_seconds)} SECONDS")))
            .select("run_id", "started_at", age.alias("age_seconds")))


def run_reconciliation(ledger: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Ledger counts against the rows present per run, flagging inconsistent runs."""
    current = current_state(ledger).select(
        "run_id", "status", "patients_loaded", "conditions_loaded", "observations_loaded")
    found = None
    for name in schemas.DATA_TABLES:
        counts = tables[name].groupBy("run_id").agg(
            F.count(F.lit(1)).cast("bigint").alias(f"{name}_found"))
        found = counts if found is None else found.join(counts, "run_id", "full_outer")
    joined = current.join(found, "run_id", "full_outer")
    for name in schemas.DATA_TABLES:
        joined = joined.withColumn(f"{name}_found",
                                   F.coalesce(F.col(f"{name}_found"), F.lit(0).cast("bigint")))
    consistent = F.col("status").eqNullSafe("success")
    for name in schemas.DATA_TABLES:
        consistent = consistent & F.col(f"{name}_loaded").eqNullSafe(F.col(f"{name}_found"))
    return joined.select(
        "run_id", "status", "patients_loaded", "patients_found", "conditions_loaded",
        "conditions_found", "observations_loaded", "observations_found",
        F.coalesce(consistent, F.lit(False)).alias("consistent"))
