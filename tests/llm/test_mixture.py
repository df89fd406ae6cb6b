"""Targets, epochs and the weighted order of the mix."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from cairn.llm.mixture import mix_sources


def plain_targets(sizes, weights=(5, 2, 1), share=1.5, most=2.0):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, rest, open_ = {}, share * sum(sizes.values()), set(names)
    while open_:
        level = rest / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] >= most * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in open_}
        target |= {s: most * sizes[s] for s in full}
        rest -= sum(target[s] for s in full)
        open_ -= full
    return target


def test_targets_are_met(spark):
    rng = random.Random(5)
    rows = [(i, "w " * rng.randint(1, 40), rng.choice(["a", "a", "a", "a", "b", "B", "é", None]), "x") for i in range(3000)]
    rows += [(5000, None, "a", "x"), (5001, "", "void", "x"), (None, "null key", "b", "x"), rows[0], rows[0]]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    out = mix_sources(documents).select("doc_id", "mix.*").collect()
    assert len(out) == len(rows)
    assert sorted(out, key=str) == sorted(mix_sources(documents.repartition(5)).select("doc_id", "mix.*").collect(), key=str)
    sizes, source, taken = defaultdict(int), {}, defaultdict(int)
    for key, text, name, _ in rows:
        sizes[name] += len((text or "").split())
        source[key] = name
    expected = plain_targets(sizes)
    for row in out:
        name = source[row.doc_id]
        assert row.source_size == sizes[name] and abs(row.target - expected[name]) < 1e-6 * (1 + row.target)
        assert 0 <= row.copies <= 2
        taken[name] += row.copies * row.size
    for name, target in expected.items():
        assert abs(taken[name] - target) <= 20, name
    by_source = defaultdict(set)
    for row in out:
        by_source[source[row.doc_id]].add(row.copies)
    assert all(max(copies) - min(copies) <= 1 for copies in by_source.values())


def test_better_documents_are_taken_first(spark):
    documents = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("a b").alias("text"), F.lit("s").alias("source"))
    out = mix_sources(documents, share=0.25, quality=F.when(F.col("doc_id") % 2 == 0, 4.0).otherwise(1.0)).where("mix.copies = 1")
    good = out.where("doc_id % 2 = 0").count() / out.count()
    assert 0.72 < good < 0.84  # 1-q^4 of the good and 1-q of the others make up a quarter at q = 0.891: 77%


def test_documents_without_a_quality_stay(spark):
    rows = [(n, "a b", "s", quality) for n, quality in enumerate([None, 0.0, -1.0, 2.0] * 50)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, quality double")
    out = mix_sources(documents, share=0.5, quality=F.col("quality")).select("quality", "mix.copies").collect()
    assert len(out) == 200 and sum(row.copies for row in out) == 100
    assert all(row.copies == (row.quality is None or row.quality > 0) for row in out)


def test_empty_table(spark):
    documents = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mix_sources(documents).count() == 0
