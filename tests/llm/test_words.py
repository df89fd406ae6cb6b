"""Word hashes against plain Python splitting."""

import re

import numpy as np
import pyarrow as pa

from cairn.llm.words import ALPHANUMERIC, SPACED, hash_runs, hash_words, run_starts, slices

TEXTS = ["The cat sat", "", None, " a\tb\nc ", "x" * 50 + " x", "ünï-Code 12,a", "the CAT", "é", "  b\x0bc\x1cd"]


def split(text, lower=True, pattern=rb"[^\x20\x09-\x0D]+"):
    data = (text or "").encode()
    return re.findall(pattern, data.lower() if lower else data)


def test_equal_words_have_equal_hashes():
    for kept, pattern in ((SPACED, rb"[^\x20\x09-\x0D]+"), (ALPHANUMERIC, rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")):
        seen, back = {}, {}
        for most in (1, 10, 10_000):
            at = 0
            for part in slices(pa.array(TEXTS), most):
                words = hash_words(part, kept)
                for t in range(len(part)):
                    expected = split(TEXTS[at + t], pattern=pattern)
                    got = words.hashes[words.offsets[t] : words.offsets[t + 1]].tolist()
                    assert len(got) == len(expected)
                    for word, value in zip(expected, got):
                        assert seen.setdefault(word, value) == value
                        assert back.setdefault(value, word) == word
                at += len(part)
            assert at == len(TEXTS)


def test_runs_depend_on_their_words_alone():
    rng = np.random.default_rng(1)
    words = rng.integers(0, 3, 500).astype(np.uint64)
    for length in (1, 2, 5, 7, 8, 35):
        runs = hash_runs(words, length)
        assert len(runs) == 500 - length + 1
        keys = [tuple(words[i : i + length].tolist()) for i in range(len(runs))]
        assert len(set(zip(keys, runs.tolist()))) == len(set(keys)) == len(set(runs.tolist()))
    assert len(hash_runs(words[:3], 4)) == 0


def test_runs_start_inside_one_text():
    assert run_starts(np.array([0, 3, 3, 4, 8]), 3, 8).tolist() == [True, False, False, False, True, True, False, False]
