"""Token groups and links against a comparison of all pairs of byte ranges."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest

from cairn.llm.alignment import Aligner, align_tokens, byte_alphabet, common_groups, score_alignments, stretches

SPECIAL = "<|endoftext|>"
TEXTS = ["The quick brown fox.", "Naïve café – 東京タワー 🗼🏽 naïve", "  two  spaces\n\n\ttabs \r\n", "<s> </s> <|endoftext|> <unk> <0x0A>", "", None, "a", " ",
         "underscores ▁ are changed", "The quick brown fox.", "internationalization " * 300, "x" * 5000, " 　 wide", "é ﬁ ½", "\x00\x01"]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def expected(files, texts):
    """Figures of each text by comparing the byte range of every token with every other, group by group."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a_model, b_model = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a_model.encode_special_tokens = True
    letters, found = byte_alphabet(), []
    for text in texts:
        a = a_model.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        a_bytes = [bytes(letters[c] for c in a_model.id_to_token(i)) for i in a]
        pieces = [b_model.id_to_piece(i) for i in b]
        b_bytes = [bytes.fromhex(p[3:5]) if b_model.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            found.append(([], [], [], []))
            continue
        a_ends, b_ends = ([sum(map(len, parts[: n + 1])) for n in range(len(parts))] for parts in (a_bytes, b_bytes))
        links, groups, start = [], [], 0
        for i, a_end in enumerate(a_ends):
            links += [(a[i], b[k]) for k, b_end in enumerate(b_ends) if max(a_end - len(a_bytes[i]), b_end - len(b_bytes[k])) < min(a_end, b_end)]
        for end in [e for e in a_ends if e in set(b_ends)]:
            groups.append(",".join(str(x) for x, e in zip(a, a_ends) if start < e <= end) + "|" + ",".join(str(x) for x, e in zip(b, b_ends) if start < e <= end))
            start = end
        found.append((a, b, groups, links))
    counts = Counter(pair for *_, links in found for pair in set(links))
    most = Counter()
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    return [(len(a), len(b), len(groups), len(links), sum(counts[p] == most[p[0]] for p in links), sum(counts[p] for p in links),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if a else "") for a, b, groups, links in found]


def test_figures_match_a_comparison_of_all_ranges(spark, files):
    texts = [t if t is None or len(t) < 1000 else t[:1000] for t in TEXTS]
    rows = [(n, text, 1) for n, text in enumerate(texts)]
    found = {r.doc_id: tuple(r)[1:] for r in score_alignments(spark.createDataFrame(rows, "doc_id long, text string, key int").repartition(3), *files).collect()}
    wanted = expected(files, texts)
    assert [found[n] for n in range(len(texts))] == wanted
    assert sum(w[0] > 0 for w in wanted) > 8 and wanted[8][0] == 0


def test_groups_cover_the_text(spark, files):
    rows = align_tokens(spark.createDataFrame([(str(n), t) for n, t in enumerate(TEXTS)], "name string, body string"), *files, key="name", text="body").collect()
    assert len(rows) == len(TEXTS)
    with open(files[0], encoding="utf-8") as a, open(files[1], "rb") as b:
        align = Aligner(a.read(), b.read())
    for row in rows:
        assert all(group.a and group.b for group in row.groups)
        assert b"".join(align.a_bytes[i] for group in row.groups for i in group.a) == (" " + TEXTS[int(row.name)]).encode() if row.groups else True
        assert bool(row.groups) == bool(align([TEXTS[int(row.name)]]).groups[0])


def test_groups_end_where_both_end():
    groups = lambda a, b: [ends.tolist() for ends in common_groups(a, b)]
    assert groups([2, 3, 6], [1, 3, 6]) == [[2, 3], [2, 3]]
    assert groups([6], [1, 3, 6]) == [[1], [3]]
    assert groups([], []) == [[], []]


def test_texts_are_cut_after_words():
    assert stretches("one two\nthree") == ["one", "two\nthree"]
    for text in (" one  two\n three \n ", "  ", "a", " a", "a ", "a  b" + " " * 9, "\n a\n\n  b"):
        parts = stretches(text)
        assert " ".join(parts) == text and all(part.strip() for part in parts[bool(not text.strip()):])


def test_a_very_long_text_and_an_empty_table(spark, files):
    text = "Some words, and more words. " * 100_000
    rows = spark.createDataFrame([(1, text), (2, None)], "doc_id int, text string")
    found = {r.doc_id: r for r in score_alignments(rows, *files).collect()}
    assert found[1].n_links == found[1].n_a + found[1].n_b - found[1].n_groups > 500_000
    assert found[2].n_a == 0 and found[2].groups_sha256 == ""
    assert score_alignments(rows.where("doc_id > 5"), *files).count() == 0


def test_vocabularies_give_back_their_bytes(files):
    with open(files[0], encoding="utf-8") as a, open(files[1], "rb") as b:
        align = Aligner(a.read(), b.read())
    assert len({*align.a_bytes}) == 50_256 + (b"" in align.a_bytes)
    found = align([SPECIAL, "", "a ▁"])
    assert found.sizes[0, 0] > 1 and not found.sizes[1:].any() and found.groups[1:] == ["", ""]
