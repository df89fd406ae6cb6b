"""Prepare the documents of a training corpus: clean, deduplicate, decontaminate, mix and encode them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.decontaminate import find_benchmark_words
from cairn.llm.mixture import mix_sources
from cairn.llm.neardup import drop_near_duplicates
from cairn.llm.quality import judge_documents
from cairn.llm.tokens import default_tokenizer, read_token_ids, write_token_ids
from cairn.session import scratch_path


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the documents that pass the quality rules, with their whole text."""
    return judge_documents(docs, into="_verdict").where("_verdict.kept").drop("_verdict")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return drop_near_duplicates(docs, similarity=0.8)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold a window of a benchmark item."""
    benchmark = spark.read.parquet(f"{tables}/benchmark.parquet")
    return find_benchmark_words(docs, benchmark, into="_hits").where("_hits.n_hit = 0").drop("_hits")


def mix_to_targets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of words."""
    copies = F.explode(F.sequence(F.lit(1), F.col("_mix")["copies"]))
    return mix_sources(docs, into="_mix").where("_mix.copies > 0").select(*docs.columns, copies.alias("_copy")).drop("_copy")


def encode_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Write the mix as a token folder and list the documents it holds, in order."""
    write_token_ids(docs, path := scratch_path(spark, "tokens"), default_tokenizer())
    return read_token_ids(spark, path)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixture", mix_to_targets),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply the stages to the documents table; each reads what the one before it wrote."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in STAGES:
        stage(spark, docs, tables).write.parquet(path := scratch_path(spark, "corpus"))
        docs = spark.read.parquet(path)
    return docs
