"""Repeated passages against a count of every run of words."""

import random
from collections import Counter

from cairn.llm import substrings
from cairn.llm.substrings import remove_repeats


def expected(texts, length):
    words = [(text or "").encode().split() for text in texts]
    runs = Counter(tuple(own[i : i + length]) for own in words for i in range(len(own) - length + 1))
    for own in words:
        gone = {j for i in range(len(own) - length + 1) if runs[tuple(own[i : i + length])] > 1 for j in range(i, i + length)}
        yield len(own), len(gone), b" ".join(w for i, w in enumerate(own) if i not in gone).decode()


def test_every_copy_of_a_passage_goes(spark, monkeypatch):
    rng = random.Random(6)
    pick = lambda n: " ".join(rng.choice("abcdefghij") + rng.choice("0123456789") for _ in range(n))
    shared = [pick(n) for n in (34, 35, 36, 80)]
    texts = [None, "", " \n", shared[0], pick(20) + "\n" + shared[0], "x " * 60, shared[3], shared[3]]
    texts += [f"{pick(rng.randint(0, 50))} {rng.choice(shared)}\t{pick(rng.randint(0, 50))}" for _ in range(40)]
    rows = [(i, text, "own") for i, text in enumerate(texts)] + [(None, shared[2], "own"), (9, texts[9], "own")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, hash string")
    for size, most in ((100, 3), (16_000_000, 500_000)):
        monkeypatch.setattr(substrings, "BATCH_BYTES", size)
        monkeypatch.setattr(substrings, "MOST_SUFFIXES", most)
        for length in (35, 3):
            found = remove_repeats(documents, length)
            assert found.columns == ["doc_id", "text", "hash", "unique"]
            got = sorted((str(r.doc_id), r.text or "", r.unique.n_words, r.unique.n_removed, r.unique.text) for r in found.collect())
            assert got == sorted((str(r[0]), r[1] or "", *e) for r, e in zip(rows, expected([r[1] for r in rows], length)))


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_frequent_prefixes_grow_until_few_suffixes_share_them(spark, monkeypatch):
    monkeypatch.setattr(substrings, "MOST_SUFFIXES", 5)
    texts = [(f"a b {n} x y z",) for n in range(9)] + [("c d e f g h",)] * 9
    found = substrings.frequent_prefixes(spark.createDataFrame(texts, "text string"), 5)
    # a, b, c, d; then "a b", "c d", "d e"; then "c d e f" and "d e f g"
    assert [len(prefixes) for prefixes in found] == [4, 3, 2]


def test_text_keys_columns_of_any_name_and_long_texts(spark):
    long = " ".join(str(n) for n in range(200_000))
    rows = [("a", long, 1, 2), ("b", "x " + long[-1000:], 3, 4), (None, None, 5, 6)]
    found = remove_repeats(spark.createDataFrame(rows, "name string, text string, id int, spans int"), key="name").collect()
    assert sorted((r.id, r.spans, r.unique.n_words, r.unique.n_removed) for r in found) == [(1, 2, 200_000, 143), (3, 4, 144, 143), (5, 6, 0, 0)]
