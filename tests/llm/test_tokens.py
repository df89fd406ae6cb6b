"""Token folders: an exact round trip against the tokenizer itself."""

import random
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from cairn.llm.tokens import Encoder, default_tokenizer, read_token_ids, write_token_ids
from cairn.session import scratch_path

PIECES = ["the", "The", "don't", "'s", " ", "  ", "\n", "\n\n ", "\t", "\xa0", " ", "\x1c", "é", "漢字", "😀", "123", "...", ",", "<|endoftext|>", "́", "\r\n", "\x85"]


def texts():
    rng = random.Random(4)
    return [None, "", " ", "a" * 9000, *["".join(rng.choice(PIECES) for _ in range(rng.randint(1, 40))) for _ in range(400)]]


def plain(text, tokenizer=[]):
    tokenizer or tokenizer.append(Tokenizer.from_file(default_tokenizer()))
    return [*tokenizer[0].encode(text or "", add_special_tokens=False).ids, 0]


def test_pieces_give_the_ids_of_the_whole_text():
    with open(default_tokenizer(), encoding="utf-8") as file:
        encode = Encoder(file.read(), 0)
    encode.places = 64  # so that pieces take each other's places
    encode.forget()
    own = [text or "" for text in texts()]
    for _ in range(2):
        ids, starts = encode(pa.array(own, pa.large_string()))
        for text, begin, end in zip(own, starts[:-1], starts[1:]):
            assert ids[begin:end].tolist() == plain(text), repr(text)
    assert encode(pa.array([], pa.large_string()))[1].tolist() == [0]


def test_round_trip(spark):
    rows = [(i * 7 % 1009, text) for i, text in enumerate(texts())] + [(None, "no key"), (3, "again"), (3, "again")]
    documents = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, part int")
    write_token_ids(documents.repartition(3), path := scratch_path(spark, "tokens"), default_tokenizer(), block_bytes=500)
    found = read_token_ids(spark, path).orderBy("start").collect()
    assert [r.doc_id for r in found] == sorted((r[0] for r in rows), key=lambda k: (k is not None, k))
    assert [r.start for r in found] == np.cumsum([0, *[r.n_tokens for r in found]])[:-1].tolist()
    expected = sorted((k if k is not None else -1, np.array(plain(t), "<u4").tobytes()) for k, t in rows)
    assert sorted((r.doc_id if r.doc_id is not None else -1, bytes(r.ids)) for r in found) == expected
    assert all(r.ids_crc32 == zlib.crc32(r.ids) and r.n_tokens * 4 == len(r.ids) for r in found)
    assert {r.doc_id: r.start for r in read_token_ids(spark, path, [14, 21]).collect()} == {r.doc_id: r.start for r in found if r.doc_id in (14, 21)}


def test_empty_table(spark):
    write_token_ids(spark.createDataFrame([], "doc_id long, text string"), path := scratch_path(spark, "tokens"), default_tokenizer())
    assert read_token_ids(spark, path).count() == 0
