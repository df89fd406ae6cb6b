"""Near-duplicate groups against a comparison of all pairs."""

import random
from itertools import combinations

import pyarrow as pa
from pyspark.sql import functions as F

from cairn.llm import neardup
from cairn.llm.components import connected_components
from cairn.llm.neardup import drop_near_duplicates, near_duplicates


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} - {()}


def groups(nodes, links):
    root = {n: n for n in nodes}
    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components(spark):
    rng = random.Random(8)
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(200, 290)] + [(rng.randint(300, 800), rng.randint(300, 800)) for _ in range(260)] + [(5, 5)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = groups({n for link in links for n in link}, links)
    assert {n: found.get(n, n) for n in expected} == expected


def test_groups_match_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(neardup, "BLOCK", 20)
    rng = random.Random(9)
    pick = lambda n: [f"{rng.choice('abcdefgh')}{rng.randint(0, 99)}" for _ in range(n)]
    texts = [None, "", " \n", None, "one", "ONE", "one two", "a b c d e", "a b c d e f"]
    for _ in range(12):
        base = pick(rng.choice([60, 150, 300]))
        for _ in range(rng.choice([1, 3, 40])):
            copy = list(base)
            for _ in range(rng.randint(0, len(base) // 40)):
                copy[rng.randrange(len(copy))] = "new"
            texts.append("  ".join(copy))
    texts += texts[9:20] + [t.upper() for t in texts[20:24]]
    rng.shuffle(texts)
    rows = [(i, text, "x") for i, text in enumerate(texts)]
    sets = [shingles(t) for t in texts]
    links = [(a, b) for a, b in combinations(range(len(texts)), 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and sets[b]]
    expected = groups(range(len(texts)), links)
    documents = spark.createDataFrame(rows, "doc_id long, text string, node string")
    found = near_duplicates(documents, 0.85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), expected[i]) for i in expected}
    assert len(found) == len(rows)
    kept = drop_near_duplicates(documents, 0.85)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {n for n, root in expected.items() if n == root}


def test_null_keys_repeated_rows_and_empty_tables(spark):
    words = " ".join(map(str, range(50)))
    documents = spark.createDataFrame([(None, words), (4, words), (4, words), (None, "alone"), (9, None)], "doc_id long, text string")
    assert sorted(map(str, near_duplicates(documents).select("doc_id", "component_id").collect())) == sorted(map(str, spark.createDataFrame(
        [(None, 4), (4, 4), (4, 4), (None, None), (9, 9)], "doc_id long, component_id long").collect()))
    assert sorted(r.text or "" for r in drop_near_duplicates(documents).collect()) == sorted(["", words, "alone"])
    assert near_duplicates(documents.limit(0)).count() == 0


def test_many_documents_that_share_a_passage(spark, monkeypatch):
    """Few of them are similar, so most members of a bucket are strangers to its group."""
    monkeypatch.setattr(neardup, "BLOCK", 7)
    passage, rows = " ".join(f"s{n}" for n in range(150)), []
    for pair in range(60):
        own = " ".join(f"p{pair}-{n}" for n in range(60))
        rows += [(2 * pair, f"{passage} {own}"), (2 * pair + 1, f"{passage} {own} end")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 0.85).collect()
    assert {r.doc_id: r.component_id for r in found} == {n: n - n % 2 for n in range(120)}


def test_strangers_meet_once_whatever_order_their_rows_arrive_in():
    signature, across = bytes(neardup.BANDS * neardup.ROWS), neardup._across(neardup.fewest_matches(0.85, 1e-5), 85)
    row = lambda one, other, own, node: {"home": 1, "one": one, "other": other, "own": own, "node": node, "root": node, "signature": signature, "set": bytes(8)}
    same, apart = [row(0, -1, -1, 11), row(0, -1, -1, 10)], [row(-1, -2, -1, 11), row(-1, -2, -2, 10)]
    elsewhere = [row(1, -1, -1, 11), row(1, -1, -1, 10)]  # strangers of one block are compared beside block 0 only
    for rows, links in ((same, 1), (same[::-1], 1), (apart, 1), (apart[::-1], 1), (elsewhere, 0), (same + elsewhere, 1)):
        found = across(pa.Table.from_pylist(rows)).to_pylist()
        assert [{link["a"], link["b"]} for link in found] == [{10, 11}] * links
