"""Find words of benchmark items inside documents, by winnowed fingerprints.

A window is a run of ``window`` item words; an item with fewer words is one
window of its own length. Text is hashed in k-grams half as long as the
window, and each window keeps its smallest k-gram hash. Equal windows keep
equal hashes, so no shared window is missed. Document windows whose
fingerprint also occurs in the benchmark are extended to their full length and
compared there; overlapping hits then merge into spans.
"""

from __future__ import annotations

from collections import defaultdict
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.words import ALPHANUMERIC, covered, hash_runs, hash_words, run_starts, slices
from cairn.session import scratch_path

RESULT = "struct<n_words:bigint,n_hit:bigint,items:array<string>,spans:array<struct<start:bigint,length:bigint>>>"
#: Words of benchmark text that one broadcast lookup holds (16 bytes each); more text is searched in more passes.
BLOCK_WORDS = 2_000_000


def fingerprints(hashes: np.ndarray, length: int) -> np.ndarray:
    """The smallest k-gram hash of every run of ``length`` words."""
    k = (length + 1) // 2
    least, left, step = hash_runs(hashes, k), length - k, 1
    while left:
        take = min(step, left)
        least = np.minimum(least[: len(least) - take], least[take:])
        left, step = left - take, step * 2
    return least


class Lookup:
    """Windows of a block of benchmark items, by length: fingerprints, sorted window hashes and their items."""

    def __init__(self, items: list[str | None], texts: pa.Array, window: int):
        self.items, self.by_length = items, {}
        found, at = defaultdict(list), 0
        for part in slices(texts):
            words = hash_words(part, ALPHANUMERIC)
            for t in range(len(part)):
                own = words.hashes[words.offsets[t] : words.offsets[t + 1]]
                if len(own):
                    length = min(window, len(own))
                    runs = hash_runs(own, length)
                    found[length].append((runs, fingerprints(own, length), np.full(len(runs), at)))
                at += 1
        for length, parts in found.items():
            runs, prints, owner = (np.concatenate(x) for x in zip(*parts))
            order = np.lexsort((owner, runs))
            self.by_length[length] = np.unique(prints), runs[order], owner[order]

    def search(self, hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, list[set[int]]]:
        """Mark the hit words, and name each text's items."""
        hit, items = np.zeros(len(hashes), bool), [set() for _ in offsets[1:]]
        for length, (prints, runs, owner) in self.by_length.items():
            if len(hashes) < length:
                continue
            least = fingerprints(hashes, length)
            # A fingerprint mostly stays the same over some windows: look it up once.
            new = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
            known = prints[np.minimum(np.searchsorted(prints, least[new]), len(prints) - 1)] == least[new]
            if not known.any():
                continue
            maybe = np.flatnonzero(np.repeat(known, np.diff(np.append(new, len(least)))))
            maybe = maybe[run_starts(offsets, length, len(hashes))[maybe]]
            own = hash_runs(hashes, length)[maybe]
            low, high = np.searchsorted(runs, own), np.searchsorted(runs, own, "right")
            maybe, low, high = (x[high > low] for x in (maybe, low, high))
            hit |= covered(maybe, length, len(hashes))
            text = np.searchsorted(offsets, maybe, "right") - 1
            for t, a, b in set(zip(text.tolist(), low.tolist(), high.tolist())):
                items[t].update(owner[a:b].tolist())
        return hit, items


def _search(lookup, kind: pa.DataType):
    def search(texts: pa.Array, before: pa.Array) -> pa.Array:
        out, at = [], 0
        for part in slices(texts):
            words = hash_words(part, ALPHANUMERIC)
            hit, items = lookup.value.search(*words)
            for t in range(len(part)):
                start, end = int(words.offsets[t]), int(words.offsets[t + 1])
                own, names = hit[start:end], {lookup.value.items[i] for i in items[t]}
                if (earlier := before[at].as_py()) is not None:
                    names.update(earlier["items"])
                    for span in earlier["spans"]:
                        own[span["start"] : span["start"] + span["length"]] = True
                edges = np.flatnonzero(np.diff(np.concatenate(([0], own.view(np.int8), [0])))).tolist() if own.any() else []
                out.append({"n_words": end - start, "n_hit": int(own.sum()), "items": sorted(names - {None}),
                            "spans": [{"start": a, "length": b - a} for a, b in zip(edges[::2], edges[1::2])]})
                at += 1
        return pa.array(out, kind)
    return search


def find_benchmark_words(documents: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                         item_text: str = "text", window: int = 10, into: str = "contamination",
                         block_words: int = BLOCK_WORDS) -> DataFrame:
    """``documents`` with a struct column ``into``: word count, hit words, item names and hit spans.

    A word is a run of digits, letters A-Z in either case, and characters
    outside ASCII. A null or wordless text has no words and no hits; items
    without words match nothing; an item without a name is hit but not named.
    Repeated rows get equal results. An existing column ``into`` is replaced.
    The benchmark is searched in blocks of at most ``block_words`` words
    (a longer item is a block of its own), each held by the tasks as a lookup.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col(item).cast("string").alias("item"), F.col(item_text).alias("text"))
    total = items.agg(F.sum(F.length("text") / 2 + 1)).first()[0] or 0
    blocks = max(1, ceil(total / block_words))
    kind = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
                      ("spans", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())])))])
    out = documents.withColumn(into, F.lit(None).cast(RESULT))
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).toArrow()
        lookup = spark.sparkContext.broadcast(
            Lookup(own["item"].to_pylist(), own["text"].combine_chunks().cast(pa.string()), window))
        out = out.withColumn(into, F.arrow_udf(_search(lookup, kind), RESULT)(text, into))
        if block < blocks - 1:  # one lookup at a time in a task's memory
            out.write.parquet(path := scratch_path(spark, "benchmark-hits"))
            out = spark.read.parquet(path)
    return out


def contamination_report(spark: SparkSession, tables: str) -> DataFrame:
    """Words of the benchmark in each row of documents, with a digest of the item names."""
    found = find_benchmark_words(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"),
                                 spark.read.parquet(f"{tables}/benchmark.parquet"))
    hits = F.col("contamination")
    return found.select(
        "doc_id", hits["n_words"].alias("n_words"), hits["n_hit"].alias("n_hit"),
        F.size(hits["items"]).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(hits["items"]), ","), 256).alias("items_sha256"),
        (hits["n_hit"] > 0).alias("contaminated"))
