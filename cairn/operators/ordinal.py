"""Global row numbers without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned and sorted, each partition counts its
rows, and a running sum over the (few) partitions gives each partition's
starting number. The sorted frame is checkpointed first so the counts and the
numbered rows come from the same materialized partitions, which also keeps
the numbering stable if an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.session import checkpoint_root


def with_row_number(df: DataFrame, order_by: str, name: str = "row_no") -> DataFrame:
    """``df`` with a 0-based ``name`` column numbering rows in ascending ``order_by``.

    ``order_by`` should be unique (a path, an id) so the numbering is total.
    """
    checkpoint_root(df.sparkSession)
    ordered = df.repartitionByRange(F.col(order_by).asc()).sortWithinPartitions(
        F.col(order_by).asc())
    tagged = ordered.select("*", F.spark_partition_id().alias("_pid"),
                            F.monotonically_increasing_id().alias("_mid")).checkpoint(eager=True)
    per_part = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"),
                                          F.min("_mid").alias("_first"))
    # One row per partition: a bounded table, so the running sum runs in one task.
    starts = per_part.select(
        "_pid", "_first",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_start"))
    numbered = tagged.join(F.broadcast(starts), "_pid")
    return numbered.select(
        *df.columns,
        (F.coalesce(F.col("_start"), F.lit(0)) + F.col("_mid") - F.col("_first"))
        .cast("bigint").alias(name))
