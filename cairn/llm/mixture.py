"""Mix document sources to target weights by weighted random order.

Each source gets a target in words. A source smaller than its target first
gives complete copies of itself (epochs). The rest of the target is filled
by an Efraimidis-Spirakis sample: a document's key is an exponential draw
divided by its quality weight, and documents are taken in key order until the
words taken reach the rest. The draws are hashes of the document, so a rerun
takes the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
#: A source's documents are summed up in ranges of about this many, so that no task has to sort a whole source.
RANGE_ROWS = 10_000


def symbol_quality(text: str = "text") -> Column:
    """A quality weight in (0, 1]: the share of characters that are not markup or currency symbols."""
    symbols = F.regexp_count(F.col(text), F.lit(r"[#*$%&|<>]"))
    return F.coalesce(F.greatest(1 - symbols / F.greatest(F.length(text), F.lit(1)), F.lit(0.01)), F.lit(1.0))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Add ``_target`` to one row per source: its weight's part of all words, at most ``most`` times its size.

    Words that a full source cannot take go to the others by weight. Sources
    fill up in order of size per weight, so running sums over the sources
    (one short row each) find the level at which the rest stop.
    """
    named = (F.col("_source") == "").asc(), F.col("_source").asc()  # the null source is ""
    place = F.row_number().over(Window.orderBy(*named)) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    rows = sizes.withColumn("_weight", F.get(cycle, F.pmod(place, F.lit(len(weights))))).withColumn("_most", most * F.col("_source_size"))
    order = Window.orderBy(F.col("_most") / F.col("_weight"), *named)
    everything = Window.partitionBy()
    earlier = F.coalesce(F.sum("_most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rows = rows.withColumn("_level", (share * F.sum("_source_size").over(everything) - earlier)
                           / F.sum("_weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
    level = F.max(F.when(F.col("_level") * F.col("_weight") < F.col("_most"), F.col("_level"))).over(everything)
    return rows.select("_source", "_source_size",
                       F.least(F.col("_most"), F.coalesce(level * F.col("_weight"), F.col("_most"))).alias("_target"))


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
                quality: Column | None = None, text: str = "text", source: str = "source", key: str = "doc_id",
                seed: int = 0, into: str = "mix") -> DataFrame:
    """``documents`` with a struct column ``into``: size, source_size, target and copies.

    Sizes count words parted by ASCII white space. ``weights`` repeat over the
    sources in code-point order, with the null source last; all targets add up
    to ``share`` times all words unless every source is full. ``copies`` says how
    often the mix holds the document. A null or wordless text has size 0 and a
    null ``key`` is drawn by its text. Documents whose ``quality`` is null weigh 1, and those at or below 0
    come last. Repeated rows follow each other in the
    order and count each. An existing column ``into`` is replaced; ``_source``,
    ``_size``, ``_order``, ``_range`` and ``_inside`` are reserved names.
    """
    quality = symbol_quality(text) if quality is None else F.greatest(F.coalesce(quality, F.lit(1.0)), F.lit(1e-9))
    ranges_of_keys = max(1024, documents.count() // RANGE_ROWS)
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key), F.col(text)), 11) + 0.5) / float(1 << 53)
    names = [c for c in documents.columns if c != into]
    rows = documents.select(
        *names, F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit("")).alias("_source"),
        F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("bigint").alias("_size"),
        (-F.log(draw) / quality).alias("_order"))
    rows = rows.withColumn("_range", F.floor((1 - F.exp(-F.col("_order"))) * ranges_of_keys))
    ranges = rows.groupBy("_source", "_range").agg(F.sum("_size").alias("_range_size"))
    targets = source_targets(ranges.groupBy("_source").agg(F.sum("_range_size").alias("_source_size")), weights, share, most)
    before = Window.partitionBy("_source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("_source", "_range", F.coalesce(F.sum("_range_size").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("_source", "_range").orderBy("_order", "_size").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_inside", F.coalesce(F.sum("_size").over(inside), F.lit(0)))
    rows = rows.join(ranges.join(targets, "_source"), ["_source", "_range"])
    epochs = F.coalesce(F.floor(F.try_divide("_target", "_source_size")), F.lit(0))
    # The document at the edge is taken if that brings the sum nearer to the target.
    extra = F.col("_before") + F.col("_inside") + F.col("_size") / 2 < F.col("_target") - epochs * F.col("_source_size")
    return rows.select(*names, F.struct(
        F.col("_size").alias("size"), F.col("_source_size").alias("source_size"), F.col("_target").cast("double").alias("target"),
        (epochs + extra.cast("int")).cast("bigint").alias("copies")).alias(into))


def mixture_report(spark: SparkSession, tables: str) -> DataFrame:
    """Words that the mix takes from each row of documents, with its source's size and target."""
    mix = F.col("mix")
    return mix_sources(spark.read.parquet(f"{tables}/documents.parquet")).select(
        "doc_id", mix["size"].alias("size"), mix["source_size"].alias("source_size"), mix["target"].alias("target"),
        (mix["size"] * mix["copies"]).alias("taken"))
