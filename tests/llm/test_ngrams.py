"""The trie against plain dictionaries, and the model on texts it has not seen."""

import random
from collections import Counter
from math import log10

import numpy as np

from cairn.llm.monotone import Monotone, encode
from cairn.llm.ngrams import score_texts, train


def test_monotone_sequences():
    rng = np.random.default_rng(3)
    for first, limit, n in ((0, 10, 10), (5, 1 << 40, 3000), (0, 1 << 64, 5000), (7, 9, 0), (1 << 63, 1 << 64, 1), (0, 5000, 1500)):
        values = np.unique(rng.integers(first, limit - 1, n, dtype=np.uint64, endpoint=True))
        values = np.unique(np.concatenate((values, np.arange(first, min(limit, first + n), dtype=np.uint64)))) if n > 10 else values
        asked = np.concatenate((values, rng.integers(first, limit - 1, 500, dtype=np.uint64, endpoint=True)))
        where = {v: i for i, v in enumerate(values.tolist())}
        assert Monotone(encode(values, first, limit)).find(asked).tolist() == [where.get(v, -1) for v in asked.tolist()]


def plain_scores(training, texts):
    tokens = lambda text: (text or "").encode().lower().split() + [None]
    grams = [Counter(tuple(own[i : i + n]) for own in map(tokens, training) for i in range(len(own) - n + 1)) for n in (1, 2, 3)]
    total, words = sum(grams[0].values()), len(grams[0])
    rest = {}
    for n in (1, 2):
        for gram, count in grams[n].items():
            rest[gram[:-1]] = rest.get(gram[:-1], 1) - (count - 0.75) / grams[n - 1][gram[:-1]]
    for own in map(tokens, texts):
        base = score = 0
        for i, word in enumerate(own):
            p = (grams[0][(word,)] + 0.5) / (total + 0.5 * (words + 1))
            base += log10(p)
            for n in (1, 2):
                context = tuple(own[max(0, i - n) : i])
                if len(context) == n and grams[n - 1][context]:
                    count = grams[n][(*context, word)]
                    p = ((count - 0.75) / grams[n - 1][context] if count else 0) + rest.get(context, 1) * p
            score += log10(p)
        yield len(own), sum(grams[0][(w,)] > 0 for w in own), base, score


def test_scores_match_plain_counts_and_beat_single_words(spark):
    rng = random.Random(7)
    after = {w: [rng.randrange(300) for _ in range(4)] for w in range(300)}
    def text():
        word, out = rng.randrange(300), []
        for _ in range(rng.randint(1, 80)):
            out.append(f"Word{word}")
            word = rng.choice(after[word])
        return " ".join(out)
    training = [text() for _ in range(400)] + [None, "", " "]
    unseen = [text() for _ in range(60)] + [None, "", "never seen words", "never seen words"]
    frame = lambda texts: spark.createDataFrame([(t, 1) for t in texts], "text string, score int")
    trie = train(frame(training).repartition(4))
    rows = score_texts(frame(unseen), trie).collect()
    assert [r.text for r in rows] == unseen
    for row, (n, known, base, score) in zip(rows, plain_scores(training, unseen)):
        assert (row.lm.n_tokens, row.lm.n_known) == (n, known)
        assert abs(row.lm.base_score - base) < 1e-6 and abs(row.lm.score - score) < 0.001 * n
    assert sum(r.lm.score for r in rows) > 0.6 * sum(r.lm.base_score for r in rows)


def test_a_passage_seen_once_is_known(spark):
    words = [f"w{i}" for i in range(200)]
    mixed = random.Random(1).sample(words, 200)
    frame = lambda *texts: spark.createDataFrame([(" ".join(t),) for t in texts], "text string")
    same, other = (r.lm.score for r in score_texts(frame(words, mixed), train(frame(words))).collect())
    assert same > 0.3 * other


def test_empty_training(spark):
    none = spark.createDataFrame([], "text string")
    assert score_texts(spark.createDataFrame([("a b",)], "text string"), train(none)).first().lm.n_known == 0
    assert score_texts(none, train(none)).count() == 0
