"""A daily summary of vital signs that arriving observations, late ones included, keep up to date.

Each micro-batch is summed up by patient, code, unit and day, and written as a
partition of its own, which a replayed batch replaces. Reading the summary
merges these parts. A late row therefore corrects its day however old it is, and
neither the order of arrival nor the size of the batches shows in the result.
Means are exact: values are added as decimals, whose sum has no order.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn import schemas

GROUP = ("patient_id", "code", "value_unit", "day")
PARTS = ("patient_id string, code string, value_unit string, day date, readings bigint, min_value double, max_value double, "
         "total decimal(38,12), large_total double, last struct<at:timestamp,value:double>, batch_id bigint")
#: Larger values, and those that are not finite, are added as they are.
LARGEST = 1e15


def summed_up(observations: DataFrame) -> DataFrame:
    """Mergeable figures per group of vital-sign readings with a code, a number and a time."""
    value = F.col("value_quantity")
    small = F.abs(value) < LARGEST
    rows = observations.where((F.col("category") == "vital-signs") & F.col("code").isNotNull() & value.isNotNull() & F.col("effective_date").isNotNull())
    return rows.groupBy("patient_id", "code", "value_unit", F.to_date("effective_date").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.min(value).alias("min_value"), F.max(value).alias("max_value"),
        F.sum(F.when(small, value).cast("decimal(28,12)")).alias("total"), F.sum(F.when(~small, value)).alias("large_total"),
        F.max(F.struct(F.col("effective_date").alias("at"), value.alias("value"))).alias("last"))


def follow(spark: SparkSession, arrivals: str, table: str, checkpoint: str, files_per_trigger: int = 1, available_now: bool = True):
    """Start the stream from the folder ``arrivals`` of observation files into ``table``; returns the StreamingQuery."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (summed_up(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(table))

    source = spark.readStream.schema(schemas.OBSERVATIONS).option("maxFilesPerTrigger", files_per_trigger).parquet(arrivals)
    writer = source.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_summary(spark: SparkSession, table: str) -> DataFrame:
    """The current summary: one row per patient, code, unit and day (UTC). Empty before the first batch."""
    try:
        parts = spark.read.schema(PARTS).parquet(table)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        parts = spark.createDataFrame([], PARTS)
    total = F.coalesce(F.sum("total").cast("double"), F.lit(0.0)) + F.coalesce(F.sum("large_total"), F.lit(0.0))
    return parts.groupBy(*GROUP).agg(
        F.sum("readings").alias("readings"), F.min("min_value").alias("min_value"), (total / F.sum("readings")).alias("mean_value"),
        F.max("max_value").alias("max_value"), F.max("last")["value"].alias("last_value"))
