"""Archive web pages as WARC records, and find damaged records by comparing hash trees of two replicas.

Each record is hashed where it is stored. Hashes of neighbouring records form
ranges of file offsets, ranges form larger ranges, and the largest cover whole
files. Two replicas compare the largest ranges first, and look only into those
that differ. Record contents never travel between replicas.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Bits of offset that a range of each level covers: 1 MiB, 64 MiB, 4 GiB, and files of up to 16 TiB.
RANGE_BITS = (20, 26, 32, 44)


def archive_files(pages: DataFrame, page: str = "html", file_bytes: int = 256 << 20) -> int:
    """How many archive files of about ``file_bytes`` the pages fill; 64 at least, so that small archives are written in parallel."""
    return max(64, (pages.agg(F.sum(F.octet_length(page))).first()[0] or 0) // file_bytes)


def as_records(pages: DataFrame, files: int, date: Column | None = None, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """One WARC resource record per page: ``file``, ``offset``, ``record`` bytes and the page's ``key``.

    Pages are dealt to ``files`` archive files by a hash of their key and follow each other in
    key order. A null page is an empty one; a null address is left out of the header.
    ``date`` is the time of capture; where it is null or not given, the records bear the time of writing.
    """
    body = F.coalesce(F.col(page), F.lit(""))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    now = F.current_timestamp()
    date = F.date_format(F.to_utc_timestamp(now if date is None else F.coalesce(date, now), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\n"), line("WARC-Record-ID", F.concat(F.lit("<urn:sha256:"), F.sha2(F.concat_ws("|", key, url, body), 256), F.lit(">"))),
        line("WARC-Date", date), F.coalesce(line("WARC-Target-URI", F.col(url)), F.lit("")), line("Content-Type", F.lit("text/html; charset=utf-8")),
        line("Content-Length", F.octet_length(body).cast("string")), F.lit("\r\n"))
    rows = pages.select(F.pmod(F.xxhash64(key), F.lit(files)).alias("file"), key, F.concat(head, body, F.lit("\r\n\r\n")).cast("binary").alias("record"))
    order = Window.partitionBy("file").orderBy(key, F.xxhash64("record")).rowsBetween(Window.unboundedPreceding, -1)
    return rows.select("file", F.coalesce(F.sum(F.octet_length("record")).over(order), F.lit(0)).alias("offset"), key, "record")


def _digest(children: Column) -> Column:
    """Hash of the sorted children; their number is bounded by the range they lie in."""
    return F.sha2(F.to_json(F.array_sort(children)), 256)


def write_tree(records: DataFrame, path: str) -> None:
    """Write the hash tree of a replica: a table per level, record hashes first.

    Rows at the same file and offset are hashed together. A null record differs from an empty one.
    """
    spark = records.sparkSession
    leaf = F.struct(F.sha2(F.col("record").cast("binary"), 256).alias("digest"))
    records.groupBy("file", F.col("offset").cast("bigint").alias("at")).agg(_digest(F.collect_list(leaf)).alias("digest")).write.parquet(f"{path}/level0")
    below = 0
    for level, bits in enumerate(RANGE_BITS, 1):
        spark.read.parquet(f"{path}/level{level - 1}").groupBy("file", F.shiftright("at", bits - below).alias("at")).agg(
            _digest(F.collect_list(F.struct("at", "digest"))).alias("digest")).write.parquet(f"{path}/level{level}")
        below = bits


def damaged_records(spark: SparkSession, tree: str, replica: str) -> DataFrame:
    """Records that differ between two replicas, from their trees: ``file``, ``offset`` and ``state``.

    ``state`` is ``changed``, ``missing`` (only the first tree has the record) or ``extra``.
    """
    bits, suspects = (0, *RANGE_BITS), None
    for level in range(len(RANGE_BITS), -1, -1):
        one, other = (spark.read.parquet(f"{path}/level{level}") for path in (tree, replica))
        if suspects is not None:
            inside = F.shiftright("at", bits[level + 1] - bits[level])
            one, other = (side.withColumn("_range", inside).join(suspects, ["file", "_range"], "left_semi") for side in (one, other))
        both = one.select("file", "at", F.col("digest").alias("_one")).join(other.select("file", "at", F.col("digest").alias("_other")), ["file", "at"], "full")
        differ = both.where(~F.col("_one").eqNullSafe(F.col("_other")))
        suspects = differ.select("file", F.col("at").alias("_range"))
    return differ.select("file", F.col("at").alias("offset"), F.when(F.col("_other").isNull(), "missing").when(
        F.col("_one").isNull(), "extra").otherwise("changed").alias("state"))
