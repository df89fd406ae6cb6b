"""Line up the tokens of two tokenizers, and count which token ids stand for the same text.

Both tokenizers cut the same bytes. A dictionary for each takes the byte
offset at which a token ends to the token's place. The offsets that both
dictionaries hold, sorted, cut the two id lists into groups that cover the same
bytes. Inside a group, tokens whose bytes overlap are linked. How many documents
hold a pair of ids linked tells how well the ids stand for each other; those
counts cover the whole corpus.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.words import slices
from cairn.session import scratch_path

#: Documents share a list of id pairs, and are encoded together, up to so many bytes of text.
BLOCK_BYTES, ENCODED_BYTES = 16_000_000, 1_000_000
ARRAY = "array<struct<a:array<int>,b:array<int>>>"
#: Spaces after another character, and white space before a space or the end.
CUT, LOOSE = re.compile(r"(?<=\S) "), re.compile(r"\s(?: |\Z)")


def byte_alphabet() -> dict[str, int]:
    """The characters by which byte-level vocabularies write bytes: printable Latin-1 as itself, the others from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(0x100 + n): byte for n, byte in enumerate(others)}


def common_groups(a_ends: list[int], b_ends: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Where groups end in two token lists, given the byte offsets at which their tokens end."""
    a_at, b_at = dict(zip(a_ends, range(1, len(a_ends) + 1))), dict(zip(b_ends, range(1, len(b_ends) + 1)))
    common = sorted(a_at.keys() & b_at.keys())
    return np.array([a_at[end] for end in common], np.int64), np.array([b_at[end] for end in common], np.int64)


class Texts(NamedTuple):
    """Token groups of some texts.

    ``sizes`` has a row per text: tokens of the first and of the second tokenizer,
    groups and links. ``groups`` are written like ``a1,a2|b1;a3|b2``. ``pairs`` are the linked
    ids of one text after the other, the first id in the upper half of the number.
    """

    sizes: np.ndarray
    groups: list[str]
    pairs: np.ndarray


def stretches(text: str) -> list[str]:
    """Cut a text at the spaces that follow a character other than white space; white space at the end stays."""
    if not LOOSE.search(" " + text):
        return text.split(" ")
    cuts = [match.start() for match in CUT.finditer(text)]
    if cuts and not text[cuts[-1]:].strip():
        cuts.pop()
    return [text[a + 1:b] for a, b in zip([-1, *cuts], [*cuts, len(text)])]


class Aligner:
    """Encode texts with a byte-level BPE tokenizer and a sentencepiece model, and group the ids.

    No token of either goes on past a space that follows another character, so
    texts are cut there and each stretch is encoded and grouped once while it is
    remembered. A model with tokens that do gets whole texts.
    """

    most = 500_000

    def __init__(self, definition: str, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_str(definition)
        self.a.encode_special_tokens = True  # their names inside a text are ordinary text
        self.b = SentencePieceProcessor(model_proto=model)
        byte = byte_alphabet()
        words = self.a.get_vocab(with_added_tokens=False)
        self.a_bytes = [b""] * (max(words.values(), default=0) + 1)
        for word, at in words.items():
            self.a_bytes[at] = bytes(byte[c] for c in word)
        pieces = [self.b.id_to_piece(at) for at in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(piece[1:-1], 16)]) if self.b.is_byte(at) else piece.replace("▁", " ").encode() for at, piece in enumerate(pieces)]
        self.a_size, self.b_size = (np.array([*map(len, tokens)]) for tokens in (self.a_bytes, self.b_bytes))
        whole = any("▁" in piece.lstrip("▁") for piece in pieces) or any(
            b" " in token.lstrip(b" ") and token.decode(errors="replace").strip() for token in self.a_bytes)
        self.cut = (lambda text: [text]) if whole else stretches
        self.forget()

    def forget(self) -> None:
        """Stretch ``n`` has the sizes ``sizes[n]`` (see :class:`Texts`) and the ids and links up to ``ends[n]``."""
        self.places: dict[str, int] = {}
        self.groups: list[str | None] = []
        self.sizes = np.zeros((0, 4), np.int64)
        self.pairs, self.changed = np.zeros(0, np.int64), False

    def __call__(self, texts: list[str]) -> Texts:
        """Group the ids of each text; an empty text, and one that either tokenizer changes, has none."""
        if len(self.groups) > self.most:
            self.forget()
        cut = [self.cut(text) if text else [] for text in texts]
        new = list({part: None for parts in cut for part in parts if part not in self.places})
        if new:
            found = [self._learn(new[at : at + 10_000]) for at in range(0, len(new), 10_000)]
            self.sizes = np.concatenate([self.sizes, *[sizes for sizes, _ in found]])
            self.pairs = np.concatenate([self.pairs, *[pairs for _, pairs in found]])
            self.pair_ends = np.cumsum(self.sizes[:, 3])
        own = [[self.places[part] for part in parts] for parts in cut]
        if self.changed:
            own = [[] if any(self.groups[at] is None for at in places) else places for places in own]
        ends = np.cumsum([0, *map(len, own)])
        places = np.fromiter(chain.from_iterable(own), np.int64, int(ends[-1]))
        sums = np.concatenate((np.zeros((1, 4), np.int64), np.cumsum(self.sizes[places], axis=0)))[ends]
        counts = self.sizes[places, 3]
        before = np.cumsum(counts) - counts
        at = np.repeat(self.pair_ends[places] - counts - before, counts) + np.arange(int(counts.sum())) if len(places) else places
        return Texts(np.diff(sums, axis=0), [";".join([self.groups[at] for at in places]) for places in own], self.pairs[at])

    def _learn(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The sizes and links of new stretches, all grouped in one go: both tokenizers end a token at each one's end."""
        by_a = [found.ids for found in self.a.encode_batch_fast([" " + part for part in parts], add_special_tokens=False)]
        by_b = self.b.encode(parts, num_threads=1)
        data = [(" " + part).encode() for part in parts]
        text = lambda ids, tokens: b"".join([tokens[i] for i in ids])
        whole = b"".join(data)
        if not whole == text(chain.from_iterable(by_a), self.a_bytes) == text(chain.from_iterable(by_b), self.b_bytes):
            for at, part in enumerate(data):
                if not part == text(by_a[at], self.a_bytes) == text(by_b[at], self.b_bytes):
                    by_a[at], by_b[at], data[at], self.changed = [], [], b"", True
        a, b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (by_a, by_b))
        a_ends, b_ends = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])
        a_cuts, b_cuts = common_groups(a_ends.tolist(), b_ends.tolist())
        # Tokens of a group are linked if they share bytes: one link for each offset at which either of them ends.
        link_ends = np.union1d(a_ends, b_ends)
        pairs = a[np.searchsorted(a_ends, link_ends)] << 32 | b[np.searchsorted(b_ends, link_ends)]
        names_a, names_b, groups, i, k = [*map(str, a.tolist())], [*map(str, b.tolist())], [], 0, 0
        for j, l in zip(a_cuts.tolist(), b_cuts.tolist()):
            groups.append(f"{names_a[i]}|{names_b[k]}" if j - i == l - k == 1 else f"{','.join(names_a[i:j])}|{','.join(names_b[k:l])}")
            i, k = j, l
        ends = np.cumsum([*map(len, data)])
        stops = [np.searchsorted(all_ends, ends, "right") for all_ends in (a_ends, b_ends, a_ends[a_cuts - 1], link_ends)]
        start = 0
        for part, stop, some in zip(parts, stops[2].tolist(), data):
            self.places[part] = len(self.groups)
            self.groups.append(";".join(groups[start:stop]) if some else None)
            start = stop
        return np.diff(np.stack(stops, axis=1), axis=0, prepend=0), pairs


@lru_cache(maxsize=1)
def worker_aligner(definition: str, model: bytes) -> Aligner:
    """The aligner that all tasks of a Python worker share."""
    return Aligner(definition, model)


def _shared(spark: SparkSession, a_tokenizer: str, b_model: str):
    """Both vocabularies, a few megabytes, for every task."""
    with open(a_tokenizer, encoding="utf-8") as a, open(b_model, "rb") as b:
        return spark.sparkContext.broadcast((a.read(), b.read()))


def align_tokens(documents: DataFrame, a_tokenizer: str, b_model: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each text's token groups: the key and ``groups``, an array of structs of the ids ``a`` and ``b`` that cover the same bytes.

    The array is empty for a null or empty text and for one that a tokenizer does not
    keep byte for byte. Repeated rows and null keys are kept; other columns are left out.
    """
    given = _shared(documents.sparkSession, a_tokenizer, b_model)

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = worker_aligner(*given.value)
        for batch in batches:
            at = 0
            for texts in slices(batch["text"], ENCODED_BYTES):
                yield pa.RecordBatch.from_arrays([batch["key"].slice(at, len(texts)), pa.array(align(texts.to_pylist()).groups, pa.string())], ["key", "groups"])
                at += len(texts)

    kind = documents.schema[key].dataType.simpleString()
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(aligned, f"key {kind}, groups string")
    ids = lambda group, n: F.split(F.split_part(group, F.lit("|"), F.lit(n)), ",").cast("array<int>")
    groups = F.transform(F.split("groups", ";"), lambda group: F.struct(ids(group, 1).alias("a"), ids(group, 2).alias("b")))
    return rows.select(F.col("key").alias(key), F.when(F.col("groups") == "", F.array().cast(ARRAY)).otherwise(groups).alias("groups"))


def _blocks(rows: DataFrame, given, kind: str) -> DataFrame:
    """Figures and links of every document, and the id pairs of each block of documents.

    A document's row holds its links as places in the block's sorted list of pairs;
    a pair's row has its place and how many of the block's documents hold it.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align, part, no = worker_aligner(*given.value), TaskContext.get().partitionId(), 0
        keys, groups, size = [], [], 0
        sizes, linked, pairs, times = [], [], [], []

        def finished() -> Iterator[pa.RecordBatch]:
            listed, place, docs = np.unique(np.concatenate(pairs), return_inverse=True, return_counts=True)
            lengths = np.concatenate(linked)
            cuts = np.cumsum(lengths)
            # Places rise within a document, so steps between them are small numbers, which compress well.
            steps = np.diff(place, prepend=0)
            first = (cuts - lengths)[lengths > 0]
            steps[first] = place[first]
            packed = lambda numbers: pa.array([numbers[a:b].tobytes() for a, b in zip((cuts - lengths).tolist(), cuts.tolist())], pa.binary())
            columns = [pa.concat_arrays(keys), *np.concatenate(sizes).T, pa.array(groups), packed(steps.astype("<i4")), packed(np.concatenate(times).astype("<i4"))]
            names = ["key", "n_a", "n_b", "n_groups", "n_links", "groups", "links", "times"]
            yield block(len(lengths), {name: column if isinstance(column, pa.Array) else pa.array(column) for name, column in zip(names, columns)})
            for at in range(0, len(listed), 50_000):
                some = slice(at, at + 50_000)
                places = np.arange(at, min(at + 50_000, len(listed)), dtype=np.int32)
                yield block(len(places), {"at": pa.array(places), "pair": pa.array(listed[some]), "docs": pa.array(docs[some])})

        def block(n: int, columns: dict) -> pa.RecordBatch:
            columns |= {"part": pa.array(np.full(n, part, np.int32)), "no": pa.array(np.full(n, no, np.int32))}
            return pa.RecordBatch.from_arrays([columns[f.name].cast(f.type) if f.name in columns else pa.nulls(n, f.type) for f in schema], schema=schema)

        schema = None
        for batch in batches:
            schema = schema or pa.schema([("part", pa.int32()), ("no", pa.int32()), ("key", batch["key"].type), *[(n, pa.int64()) for n in ("n_a", "n_b", "n_groups", "n_links")],
                                          ("groups", pa.string()), ("links", pa.binary()), ("times", pa.binary()), ("at", pa.int32()), ("pair", pa.int64()), ("docs", pa.int64())])
            at = 0
            for texts in slices(batch["text"], ENCODED_BYTES):
                found = align(texts.to_pylist())
                # Equal links of a document become one, with a count.
                document = np.repeat(np.arange(len(texts)), found.sizes[:, 3])
                order = np.lexsort((found.pairs, document))
                pair = found.pairs[order]
                first = np.flatnonzero((np.diff(pair, prepend=-1) != 0) | (np.diff(document, prepend=-1) != 0))
                pairs.append(pair[first])
                times.append(np.diff(first, append=len(pair)))
                linked.append(np.bincount(document[first], minlength=len(texts)))
                sizes.append(found.sizes)
                groups += [hashlib.sha256(text.encode()).hexdigest() if text else "" for text in found.groups]
                keys.append(batch["key"].slice(at, len(texts)))
                at, size = at + len(texts), size + texts.nbytes
                if size >= BLOCK_BYTES:
                    yield from finished()
                    keys, groups, size, no = [], [], 0, no + 1
                    sizes, linked, pairs, times = [], [], [], []
        if keys:
            yield from finished()

    return rows.mapInArrow(blocks, f"part int, no int, key {kind}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
                                   "groups string, links binary, times binary, at int, pair bigint, docs bigint")


def score_alignments(documents: DataFrame, a_tokenizer: str, b_model: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How each document's tokens line up, and how common its links are in the whole corpus.

    A pair of ids counts the documents that hold it linked. Columns: the key, n_a and n_b
    (tokens), n_groups, n_links, n_best (links whose count is the highest of their first
    id, ties included), count_sum (the counts of all links) and groups_sha256 (a hash of
    the groups as text: `a1,a2|b1;a3|b2`). All are zero, and the hash empty,
    for texts without tokens, as in :func:`align_tokens`. Repeated rows are documents of their own.

    Counts go back to the blocks of documents that asked for them, so no task holds
    the counts of more pairs than a block has.
    """
    spark, kind = documents.sparkSession, documents.schema[key].dataType.simpleString()
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    _blocks(rows, _shared(spark, a_tokenizer, b_model), kind).write.parquet(path := scratch_path(spark, "alignment"))
    asked = spark.read.parquet(path).where("pair is not null").select("part", "no", "at", "pair", "docs")
    counts = asked.groupBy("pair").agg(F.sum("docs").alias("n"))
    first = F.shiftright("pair", 32)
    best = counts.groupBy(first.alias("a")).agg(F.max("n").alias("most"))  # at most as many rows as the vocabulary has ids
    told = counts.join(F.broadcast(best), first == F.col("a")).select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    answers = asked.join(told, "pair").select("part", "no", "at", "n", "best")

    def scored(docs: pa.Table, answers: pa.Table) -> pa.Table:
        n, best = np.zeros(len(answers), np.int64), np.zeros(len(answers), bool)
        at = answers["at"].to_numpy()
        n[at], best[at] = answers["n"].to_numpy(), answers["best"].to_numpy()
        sums, bests = [], []
        for links, times in zip(docs["links"], docs["times"]):
            own, often = np.cumsum(np.frombuffer(links.as_buffer(), "<i4")), np.frombuffer(times.as_buffer(), "<i4")
            sums.append(int((n[own] * often).sum()))
            bests.append(int(often[best[own]].sum()))
        columns = {name: docs[name] for name in ("key", "n_a", "n_b", "n_groups", "n_links")}
        return pa.table(columns | {"n_best": pa.array(bests, pa.int64()), "count_sum": pa.array(sums, pa.int64()), "groups_sha256": docs["groups"]})

    docs = spark.read.parquet(path).where("links is not null").select("part", "no", "key", "n_a", "n_b", "n_groups", "n_links", "groups", "links", "times")
    return docs.groupBy("part", "no").cogroup(answers.groupBy("part", "no")).applyInArrow(
        scored, f"key {kind}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string"
    ).withColumnRenamed("key", key)


def alignment_report(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of a byte-level and of a sentencepiece vocabulary line up in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    return score_alignments(spark.read.parquet(f"{tables}/documents.parquet"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
