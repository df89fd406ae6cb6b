"""Figures of the quality rules against plain Python, and verdicts on typical texts."""

import random
import re

from cairn.llm.quality import judge_documents


def figures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    twice = {r for r in runs if runs.count(r) > 1}
    inside = {j for i, r in enumerate(runs) if r in twice for j in range(i, i + 8)}
    seen, dup = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(inside),
            len(words) < 20 or 100 * len(inside) > 30 * len(words))


def test_figures_match_plain_python(spark):
    rng = random.Random(2)
    texts = [None, "", " \n\t", "one", "a b c d e f g h", "a b c d e f g h " * 3, "ü x y #|\n\n#|\n#|", "x" * 30000]
    texts += [" ".join(rng.choice(["a", "b", "\n", "c.\n", "😀", "\x0b", "%", "\x1c"]) for _ in range(rng.randint(1, 90))) for _ in range(150)]
    texts += [("u v w x y z . " * rng.randint(1, 4)) + " ".join(str(rng.randint(0, 99)) for _ in range(60)) for _ in range(20)]
    rows = judge_documents(spark.createDataFrame([(t, 1) for t in texts], "text string, kept int")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        q = row.quality
        assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words, q.base_failed) == figures(row.text), row.text


def test_lines_are_removed_before_the_verdict(spark):
    prose = "\n".join(f"Line {n} tells {n} short {n} stories {n} about the {n} river, the {n} mill and its owner {n}." for n in range(9))
    pages = {prose: True, prose + "\nHome | News | About | Contact\nAll rights reserved.": True,
             "\n".join(f"menu entry {n} without any stop" for n in range(20)): False,
             prose[:200] + ".\n" + "Home | News | About\n" * 40: False}
    for row in judge_documents(spark.createDataFrame([(t,) for t in pages], "text string")).collect():
        assert row.quality.kept == pages[row.text], row.text
        assert "Home" not in row.quality.clean_text


def test_sentences_of_other_scripts_are_kept(spark):
    # Made-up lines; each ends as sentences of its script do.
    lines = {"ሰላም ለዓለም {} ነው።": True, "คน {} เดิน ไป ตลาด": True, "「村 は {} 静か だった。」": True, "नदी {} बहती है।": True, "word {} without stop": False}
    texts = {"\n".join(line.format(n) for n in range(12)): kept for line, kept in lines.items()}
    for row in judge_documents(spark.createDataFrame([(t,) for t in texts], "text string")).collect():
        assert row.quality.kept == texts[row.text], row.text


def test_an_empty_table(spark):
    assert judge_documents(spark.createDataFrame([], "text string")).count() == 0
