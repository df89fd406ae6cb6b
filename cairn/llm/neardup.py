"""Group near-duplicate documents: banded MinHash candidates, sequential Bayesian pruning, exact confirmation.

A document is its set of distinct five-word shingles; documents with equal
sets form a class, and only classes are compared. Classes that share a band
of their MinHash signature are candidates. Their signatures are compared a
batch of values at a time, and a pair is dropped as soon as the posterior
probability that it is similar enough falls below a chosen miss probability.
The survivors are confirmed on their full shingle sets.

Only the groups matter, so a band's bucket is not expanded into pairs. First
each member is compared with one member drawn for the bucket. The groups
found that way cover most of a bucket, and a second pass compares only
members of different groups.
"""

from __future__ import annotations

from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.components import connected_components
from cairn.llm.words import hash_runs, hash_words, mix, slices
from cairn.session import scratch_path

SHINGLE = 5
#: A pair of similarity s shares a band with probability 1 - (1 - s**ROWS)**BANDS: 0.99993 at 0.8.
BANDS, ROWS = 24, 5
#: Signature values compared before each look at the posterior.
BATCH = 24
#: Members and strangers of a group are dealt into blocks of about this size; a cell compares two blocks.
BLOCK = 1000
_FACTORS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)
SKETCH = "struct<n:bigint,node:bigint,bands:array<bigint>,signature:binary>"


def shingles(hashes: np.ndarray) -> np.ndarray:
    """The sorted distinct shingle hashes of a text's words; a shorter text is one shingle."""
    if not len(hashes):
        return hashes
    runs = np.sort(hash_runs(hashes, min(SHINGLE, len(hashes))))
    return runs[np.concatenate(([True], runs[1:] != runs[:-1]))]


def _sketch(texts: pa.Array) -> pa.Array:
    n, node, bands, signature = [], [], [], []
    for part in slices(texts):
        words = hash_words(part)
        for a, b in zip(words.offsets[:-1], words.offsets[1:]):
            own = shingles(words.hashes[a:b])
            n.append(len(own))
            node.append(int(mix(own).sum(dtype=np.uint64).astype(np.int64)) if len(own) else None)
            if len(own):
                least = np.full(BANDS * ROWS, np.iinfo(np.uint64).max, np.uint64)
                for at in range(0, len(own), 2048):
                    least = np.minimum(least, (own[at : at + 2048, None] * _FACTORS).min(axis=0))
                band = np.arange(BANDS, dtype=np.uint64)
                for row in least.reshape(BANDS, ROWS).T:
                    band = mix(band * np.uint64(31) + row)
                bands.append(band.astype(np.int64))
                signature.append(mix(least).astype(np.uint8).tobytes())
            else:
                bands.append(None)
                signature.append(None)
    return pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(node, pa.int64()), pa.array(bands, pa.list_(pa.int64())),
                                       pa.array(signature, pa.binary())], ["n", "node", "bands", "signature"])


def fewest_matches(similarity: float, miss: float) -> list[int]:
    """For each number of batches seen, the fewest equal values at which a pair stays a candidate.

    With a uniform prior, the probability that the similarity is at least
    ``similarity`` after m of n values matched is P(Binomial(n + 1, similarity) <= m).
    """
    out = []
    for n in range(BATCH, BANDS * ROWS + 1, BATCH):
        tail, m = 0.0, -1
        while tail < miss:
            m += 1
            tail += comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)
        out.append(m)
    return out


def survivors(one: np.ndarray, other: np.ndarray, fewest: list[int]) -> np.ndarray:
    """Places of the pairs of signatures (rows of bytes) that no batch ruled out."""
    left, equal = np.arange(len(one)), np.zeros(len(one), np.int64)
    for batch, least in enumerate(fewest):
        part = slice(batch * BATCH, (batch + 1) * BATCH)
        equal = equal + (one[left, part] == other[left, part]).sum(axis=1)
        left, equal = left[equal >= least], equal[equal >= least]
    return left


def _signatures(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), BANDS * ROWS)


def _plausible(fewest: list[int]):
    def plausible(one: pa.Array, other: pa.Array) -> pa.Array:
        out = np.zeros(len(one), bool)
        out[survivors(_signatures(one), _signatures(other), fewest)] = True
        return pa.array(out)
    return F.arrow_udf(plausible, "boolean")


def _sets(texts: pa.Array) -> pa.Array:
    out = []
    for part in slices(texts):
        words = hash_words(part)
        out += [shingles(words.hashes[a:b]).tobytes() for a, b in zip(words.offsets[:-1], words.offsets[1:])]
    return pa.array(out, pa.binary())


def _similar(percent: int):
    def similar(one: pa.Array, other: pa.Array) -> pa.Array:
        out = []
        for a, b in zip(one, other):
            a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
            both = np.sort(np.concatenate((a, b)))
            shared = int((both[1:] == both[:-1]).sum())
            out.append(100 * shared >= percent * (len(both) - shared))
        return pa.array(out, pa.bool_())
    return F.arrow_udf(similar, "boolean")


def _across(fewest: list[int], percent: int | None):
    """Compare the strangers of a block with another block, in each cell of a home group.

    Blocks of settled members count from 0 up and blocks of strangers from -1 down. A
    cell holds the block ``other`` of strangers and a block ``one`` of either kind; the
    strangers of one block are compared among themselves where ``one`` is 0.

    Without ``percent``, return the rows of members that stay candidates by their
    signatures. With it, look at the full sets of those, and return one link for
    each stranger and other group that it is similar enough to.
    """
    names = ["home", "one", "other", "own", "node", "root"]
    kind = pa.schema([(name, pa.int64()) for name in (names if percent is None else ["a", "b"])])

    def across(cells: pa.Table) -> pa.Table:
        cells = cells.sort_by([(name, "ascending") for name in ("home", "one", "other", "node")])
        home, one, other, own, node, root = (cells[name].to_numpy() for name in names)
        signature = _signatures(cells["signature"].combine_chunks())
        sets = None if percent is None else [np.frombuffer(value.as_buffer(), np.uint64) for value in cells["set"]]
        new = (home[1:] != home[:-1]) | (one[1:] != one[:-1]) | (other[1:] != other[:-1])
        cuts = np.flatnonzero(np.concatenate(([True], new, [True])))
        good, links = np.zeros(len(node), bool), []
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            for i in (a + np.flatnonzero(own[a:b] == other[a])).tolist():
                others = (own[a:b] != own[i]) | ((one[a] == 0) & (np.arange(a, b) > i))
                others = a + np.flatnonzero(others & (root[a:b] != root[i]))
                others = others[survivors(np.broadcast_to(signature[i], (len(others), BANDS * ROWS)), signature[others], fewest)]
                if not len(others):
                    continue
                good[i] = good[others] = True
                if sets:
                    sizes = np.array([len(sets[j]) for j in others])
                    values = np.concatenate([sets[j] for j in others])
                    inside = sets[i][np.minimum(np.searchsorted(sets[i], values), len(sets[i]) - 1)] == values
                    shared = np.add.reduceat(inside.astype(np.int64), np.cumsum(sizes) - sizes)
                    near = others[100 * shared >= percent * (len(sets[i]) + sizes - shared)]
                    links += [(int(node[i]), int(node[j])) for j in near[np.unique(root[near], return_index=True)[1]]]
        if sets is None:
            return cells.select(names).filter(pa.array(good)).cast(kind)
        return pa.table([pa.array(side, pa.int64()) for side in (zip(*links) if links else ([], []))], schema=kind)
    return across


def _stored(df: DataFrame, name: str) -> DataFrame:
    df.write.parquet(path := scratch_path(df.sparkSession, name))
    return df.sparkSession.read.parquet(path)


def near_duplicates(documents: DataFrame, similarity: float = 0.8, miss: float = 1e-5, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``row`` (a hash of key and text), ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest key reachable over links of at least ``similarity``
    (in whole percent), the document itself included. Letters A-Z match in either
    case; words are parted by ASCII white space. A text without words is linked
    with nothing, so it is its own component. Rows with a null key join groups but
    never name them; a group without any key has a null ``component_id``. Repeated rows are exact copies.
    """
    rows = documents.select(F.col(key).alias("id"), F.xxhash64(key, text).alias("row"), F.col(text).alias("text"))
    sketches = _stored(rows.select("id", "row", F.arrow_udf(_sketch, SKETCH)("text").alias("s")).select("id", "row", "s.*"), "sketches")
    classes = _stored(sketches.where("node is not null").groupBy("node").agg(
        F.min("id").alias("id"), F.min("row").alias("row"), F.first("bands").alias("bands"), F.first("signature").alias("signature")), "classes")
    signatures, fewest = classes.select("node", "signature"), fewest_matches(similarity, miss)
    percent = round(100 * similarity)

    def sets_of(nodes: DataFrame) -> DataFrame:
        """The full shingle sets of some classes, made from the text of one document of each."""
        members = nodes.distinct().join(classes.select("node", "row"), "node")
        return _stored(members.join(rows.select("row", "text"), "row").dropDuplicates(["node"]).select(
            "node", F.arrow_udf(_sets, "binary")("text").alias("set")), "shingle-sets")

    buckets = classes.select(F.explode("bands").alias("key"), "node")
    drawn = buckets.groupBy("key").agg(F.min(F.struct(F.xxhash64("key", "node").alias("draw"), "node"))["node"].alias("drawn"),
                                       F.count("*").alias("members")).where("members > 1")
    crowded = _stored(buckets.join(drawn, "key"), "buckets")
    stars = crowded.where("node != drawn").select(F.greatest("node", "drawn").alias("a"), F.least("node", "drawn").alias("b")).distinct()
    tried = _stored(stars.join(signatures.toDF("a", "s_a"), "a").join(signatures.toDF("b", "s_b"), "b")
                    .where(_plausible(fewest)("s_a", "s_b")).select("a", "b"), "candidates")
    sets = sets_of(tried.select(F.explode(F.array("a", "b")).alias("node")))
    similar = tried.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b").where(_similar(percent)("set_a", "set_b"))
    roots = connected_components(similar.select("a", "b"))

    # A bucket's home group is that of its drawn member. Members of other groups, strangers, still have to be compared.
    def root_of(frame: DataFrame, node: str, name: str) -> DataFrame:
        return frame.join(roots.toDF(node, "_root"), node, "left").withColumn(name, F.coalesce("_root", node)).drop("_root")

    members = _stored(root_of(root_of(crowded.where("members > 2"), "node", "root"), "drawn", "home"), "members")
    mixed = members.groupBy("key").agg(F.max(F.col("root") != F.col("home")).alias("mixed")).where("mixed").select("key")
    rest = members.join(mixed, "key").select("home", "node", "root").distinct()
    settled = F.col("root") == F.col("home")
    sizes = rest.groupBy("home").agg(F.ceil(F.count_if(settled) / BLOCK).alias("settled"), F.ceil(F.count_if(~settled) / BLOCK).alias("strangers"))
    block = F.when(settled, F.pmod(F.xxhash64("node"), F.col("settled"))).otherwise(-1 - F.pmod(F.xxhash64("node"), F.col("strangers")))
    strangers = F.sequence(-F.col("strangers"), F.lit(-1).cast("bigint"))
    # A settled member meets every block of strangers, and a stranger every other block.
    met = F.when(settled, strangers).otherwise(F.concat(F.sequence(F.lit(0).cast("bigint"), F.col("settled") - 1), F.array_remove(strangers, F.col("own"))))
    rest = rest.join(sizes, "home").withColumn("own", block).withColumn("met", F.explode(met))
    rest = _stored(rest.select("home", F.greatest("own", "met").alias("one"), F.least("own", "met").alias("other"), "own", "node", "root"), "cells")
    task = F.pmod(F.xxhash64("home", "one", "other"), F.lit(max(32, ceil(rest.count() / 20_000))))
    rest = _stored(rest.join(signatures, "node").groupBy(task).applyInArrow(
        _across(fewest, None), "home bigint, one bigint, other bigint, own bigint, node bigint, root bigint"), "candidates")
    if not rest.isEmpty():
        full = rest.join(signatures, "node").join(sets_of(rest.select("node")), "node")
        more = full.groupBy(task).applyInArrow(_across(fewest, percent), "a bigint, b bigint")
        roots = connected_components(roots.toDF("a", "b").union(more))

    grouped = classes.select("node", "id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    first = grouped.groupBy("root").agg(F.min("id").alias("component_id"))
    grouped = grouped.join(first, "root").select("node", "component_id")
    return sketches.select("id", "row", "n", "node").join(grouped, "node", "left").select(
        F.col("id").alias(key), "row", F.col("n").alias("n_shingles"), F.when(F.col("node").isNull(), F.col("id")).otherwise(
            F.col("component_id")).alias("component_id"))


def drop_near_duplicates(documents: DataFrame, similarity: float = 0.8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with one document of each near-duplicate group: that with the smallest key.

    Of rows with the same key and text one stays. Groups without any key stay whole.
    """
    found = near_duplicates(documents, similarity, key=key, text=text)
    gone = found.where(F.col("component_id") != F.coalesce(F.col(key), F.col("component_id") - 1)).select(F.col("row").alias("_row")).distinct()
    rows = documents.withColumn("_row", F.xxhash64(key, text))
    return rows.join(gone, "_row", "left_anti").dropDuplicates(["_row"]).drop("_row")


def near_duplicate_report(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate group of each row of documents, linked at a similarity of 0.85 or more."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"), 0.85).drop("row").withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))
