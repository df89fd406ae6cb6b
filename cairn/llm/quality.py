"""Clean documents line by line, then reject those that lose too much text.

A line is removed if it has no closing punctuation, looks like navigation,
or holds boilerplate. A document is rejected if too little of its text remains,
if it is very short, or if it mostly repeats itself. All rules are Spark
expressions on the text.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]"
SPACES = " \t\n\x0b\f\r"
SYMBOLS = r"[#*$%&|<>]"
#: A line ends a sentence with a mark of its script, closing quotes, brackets and spaces aside. Thai and Lao have no such mark.
CLOSED = r"[.!?:;…。｡！？।॥؟۔։።፧။។៕།\u0E00-\u0EFF]['\"»”’)\]」』）】》〉\x20\x09-\x0D]*$"
#: Menus and breadcrumbs: several short entries between bars, arrows or dots.
NAVIGATION = r"^[^|›»>•·]{0,40}([|›»>•·][^|›»>•·]{0,40}){2,}$"
#: Phrases of page furniture, in lower case.
BOILERPLATE = ["all rights reserved", "terms of use", "terms of service", "privacy policy", "cookie policy", "uses cookies",
               "accept cookies", "enable cookies", "enable javascript", "lorem ipsum", "sign up for our", "subscribe to our",
               "click here", "read more", "back to top", "skip to content", "skip to main content", "share on facebook"]


def lines_of(text: Column) -> Column:
    """The lines that hold a word."""
    return F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))


def good_line(line: Column) -> Column:
    """Whether a line passes the punctuation, symbol, boilerplate and navigation rules; the cheapest come first.

    A line of several sentences is prose even if its last one is cut off.
    """
    good = F.right(line, F.lit(8)).rlike(CLOSED) | F.contains(line, F.lit(". "))
    good &= F.regexp_count(line, F.lit(SYMBOLS)) * 25 <= F.length(line)
    holds = lambda lower: reduce(or_, [F.contains(lower, F.lit(phrase)) for phrase in BOILERPLATE])
    return good & ~F.exists(F.array(F.lower(line)), holds) & ~line.rlike(NAVIGATION)


def with_run_hashes(rows: DataFrame, words: str, window: int, into: str) -> DataFrame:
    """Add an array with a hash of the run of ``window`` words, a power of two, that begins at each word.

    Each step joins neighbouring runs into runs twice as long. It is a column of
    its own, so Spark computes it once. Near the end of the text the runs are
    shorter; each has another length, so none equals another run.
    """
    length, runs = 1, words
    while length < window:
        rows = rows.withColumn(into, F.transform(runs, lambda run, at: F.xxhash64(run, F.get(F.col(runs), at + length))))
        length, runs = length * 2, into
    return rows


def repeated_words(runs: str, window: int) -> Column:
    """How many words lie in a run of ``window`` words whose hash the array ``runs`` holds twice or more."""
    # Sorted by hash, equal runs are neighbours: fold them into the places that have an equal neighbour.
    ordered = F.array_sort(F.transform(runs, lambda run, at: F.struct(run.alias("run"), at.cast("int").alias("at"))))
    ends = F.transform(F.array(ordered), lambda s: F.filter(F.transform(s, lambda x, i: F.when(
        F.coalesce(x["run"] == F.get(s, i - 1)["run"], F.lit(False)) | F.coalesce(x["run"] == F.get(s, i + 1)["run"], F.lit(False)),
        x["at"])), lambda at: at.isNotNull()))[0]
    total = F.aggregate(
        F.array_sort(ends), F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")),
        lambda done, at: F.struct((done["words"] + at + window - F.greatest(at, done["end"])).alias("words"), (at + window).alias("end")),
        lambda done: done["words"])
    # Most texts repeat nothing, so only the others are sorted.
    return F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0).otherwise(total)


def judge_documents(documents: DataFrame, text: str = "text", fewest_words: int = 20, most_repeated: float = 0.3,
                    least_left: float = 0.7, window: int = 8, into: str = "quality") -> DataFrame:
    """``documents`` with a struct column ``into``: figures, the cleaned text and the verdict ``kept``.

    Words are parted by ASCII white space. ``least_left`` is the smallest share of
    characters that the line rules may leave. A null or wordless text has zero words,
    an empty cleaned text, and is rejected. Each row is judged alone, so ties and
    repeated rows get equal results. An existing column ``into`` is replaced;
    names that begin with ``_`` are reserved.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    spaced = whole
    for one in SPACES[1:]:
        spaced = F.replace(spaced, F.lit(one), F.lit(" "))
    names = [c for c in documents.columns if c != into]
    rows = documents.select(
        *names, F.array_remove(F.split(spaced, " "), "").alias("_words"), lines_of(whole).alias("_lines"), whole.alias("_whole"))
    rows = with_run_hashes(rows, "_words", window, "_runs")
    spaces = F.col("_whole")
    for one in SPACES:
        spaces = F.replace(spaces, F.lit(one), F.lit(""))
    rows = rows.select(
        *names, F.size("_words").cast("bigint").alias("_n"), F.length(spaces).cast("bigint").alias("_chars"),
        F.regexp_count("_whole", F.lit(SYMBOLS)).cast("bigint").alias("_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("_dup"),
        repeated_words("_runs", window).cast("bigint").alias("_repeat"), F.array_join(F.filter("_lines", good_line), "\n").alias("_clean"),
        F.length("_whole").alias("_length"))
    failed = (F.col("_n") < fewest_words) | (F.col("_repeat") > most_repeated * F.col("_n"))
    verdict = F.struct(
        F.col("_n").alias("n_words"), F.col("_chars").alias("word_chars"), F.col("_symbols").alias("n_symbols"),
        F.col("_dup").alias("n_dup_lines"), F.col("_repeat").alias("n_repeat_words"), F.col("_clean").alias("clean_text"),
        failed.alias("base_failed"), (~failed & (F.length("_clean") >= least_left * F.col("_length"))).alias("kept"))
    # Spark moves a filter on a plain column below the steps above and then repeats them inside each other; a generated column stays.
    return rows.select(*names, F.explode(F.array(verdict)).alias(into))


def quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Figures and verdict for each row of documents."""
    verdict = F.col("quality")
    return judge_documents(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")).select(
        "doc_id", *[verdict[name].alias(name) for name in
                    ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")])
