"""Write documents as token ids in compressed blocks with an offset index, and read them back.

A token folder is a Parquet table whose rows are blocks of documents in
ascending key order. Each document's ids are one zstandard frame, made with a
dictionary that all documents share, so a short document compresses well and
is read without its neighbours. A block holds its documents' keys, id counts
and frame offsets. The dictionary is a table beside the blocks, under its hash.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.llm.words import SPACED, hash_spans, slices, text_bytes
from cairn.session import scratch_path

#: A dictionary of at most this many bytes is trained on the beginnings of this many documents, of so many characters.
DICTIONARY_BYTES, SAMPLE_DOCUMENTS, SAMPLE_CHARS = 65_536, 600, 4_000
BLOCK = ("part int, block int, dictionary string, width int, keys array<bigint>, counts array<bigint>, "
         "offsets array<bigint>, frames binary")
# Lead bytes, of three, of the characters that may be white space; of two, it is C2.
_LEADS = np.isin(np.arange(256), (0xE1, 0xE2, 0xE3))


def _runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places ``start, start + 1, ...`` of each run, one run after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


class Encoder:
    """Encode texts with a byte-level BPE tokenizer, each piece once while it is remembered.

    Such a tokenizer never joins a character to white space that follows it, so
    a text can be cut there, and pieces recur far more often than texts. Pieces
    are remembered by their hash, first bytes and length in a table of fixed
    size; a piece that lost its place to another is encoded again.
    """

    places, most_ids = 1 << 22, 1 << 25

    def __init__(self, definition: str, end_id: int):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.end = end_id
        self.bytes_of = np.zeros(max(self.tokenizer.get_vocab().values(), default=0) + 1, np.int64)
        for token, at in self.tokenizer.get_vocab(with_added_tokens=False).items():
            self.bytes_of[at] = len(token)  # a character stands for a byte
        for at, token in self.tokenizer.get_added_tokens_decoder().items():
            self.bytes_of[at] = len(token.content.encode())
        self.forget()

    def forget(self) -> None:
        self.hashes, self.heads = np.zeros((2, self.places), np.uint64)
        self.starts, self.counts = np.zeros(self.places, np.int32), np.zeros(self.places, np.int32)
        self.ids, self.used = np.full(1 << 16, self.end, self.kind), 1  # the end id comes first

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a large-string array's texts, each with the end id behind it, and where each text's ids begin."""
        data, offsets = text_bytes(texts)
        size = len(data) - 8
        one, two, three = (np.concatenate((np.zeros(n, np.uint8), data[:size]))[:size] for n in (1, 2, 3))  # the bytes before
        cut = ~SPACED[data[:size]] & SPACED[one] & (two != 0xC2) & ~_LEADS[three]
        edges = offsets[offsets < size]
        cut[edges] = True
        starts = np.flatnonzero(cut)
        lengths = np.diff(starts, append=size)
        hashes = hash_spans(data, starts, lengths)
        heads = np.ndarray((size + 1,), "<u8", data, strides=(1,))[starts] ^ lengths.astype(np.uint64)
        heads[lengths < 8] = 0  # the hash of a short piece is its own
        slots = (hashes & np.uint64(self.places - 1)).astype(np.int64)
        at, counts = self.starts[slots].astype(np.int64), self.counts[slots].astype(np.int64)
        new = np.flatnonzero((self.hashes[slots] != hashes) | (self.heads[slots] != heads) | (counts == 0))
        if len(new):
            _, one, place = np.unique(hashes[new], return_index=True, return_inverse=True)
            one = new[one]
            outer = np.zeros(len(starts) + 1, bool)
            outer[np.searchsorted(starts, edges)] = True
            outer[-1] = True
            ids, begin, n = self._encode(data, starts[one], lengths[one], outer[one] | outer[one + 1])
            if self.used + len(ids) > len(self.ids):
                self.ids = np.concatenate((self.ids[: self.used], np.empty(self.used + 2 * len(ids), self.kind)))
            begin += self.used
            self.ids[self.used : self.used + len(ids)] = ids
            self.used += len(ids)
            slot = slots[one]
            _, last = np.unique(slot[::-1], return_index=True)  # one piece for each place
            last = len(slot) - 1 - last
            self.hashes[slot[last]], self.heads[slot[last]] = hashes[one[last]], heads[one[last]]
            self.starts[slot[last]], self.counts[slot[last]] = begin[last], n[last]
            at[new], counts[new] = begin[place], n[place]
        behind = np.searchsorted(starts, offsets[1:])
        at, counts = np.insert(at, behind, 0), np.insert(counts, behind, 1)
        ends = np.cumsum(counts)[behind + np.arange(len(behind))]
        out = self.ids[_runs(at, counts)]
        if self.used > self.most_ids:
            self.forget()
        return out, np.concatenate(([0], ends))

    def _encode(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, outer: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of pieces, where each piece's begin, and how many it has.

        Pieces are encoded in a row and told apart by the bytes that their ids
        stand for. ``outer`` marks pieces at an end of a text: white space may be
        missing before them or stand behind them, so they are encoded alone.
        """
        inner, alone = np.flatnonzero(~outer), np.flatnonzero(outer).tolist()
        found, order, counts = [], [], []
        for at in range(0, len(inner), 20_000):
            some = inner[at : at + 20_000]
            text = data[_runs(starts[some], lengths[some])].tobytes().decode()
            ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids)
            ends, wanted = np.cumsum(self.bytes_of[ids]), np.cumsum(lengths[some])
            cuts = np.searchsorted(ends, wanted)
            if ends[-1] == wanted[-1] and (ends[cuts] == wanted).all():
                found, order, counts = [*found, ids], [*order, some], [*counts, np.diff(cuts, prepend=-1)]
            else:  # an added token took white space from a neighbour
                alone += some.tolist()
        if alone:
            texts = [data[starts[piece] : starts[piece] + lengths[piece]].tobytes().decode() for piece in alone]
            own = [encoding.ids for encoding in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            found, order, counts = [*found, np.concatenate(own)], [*order, alone], [*counts, [*map(len, own)]]
        order, counts = np.concatenate(order), np.concatenate(counts)
        begin, n = np.empty((2, len(starts)), np.int64)
        begin[order], n[order] = np.cumsum(counts) - counts, counts
        return np.concatenate(found).astype(self.kind), begin, n


def train_dictionary(samples: list[bytes]) -> bytes:
    """A shared dictionary, or an empty one where the samples are too few or too alike to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(data) if data else None


@lru_cache(maxsize=1)
def worker_encoder(definition: str, end_id: int) -> Encoder:
    """The encoder that all tasks of a Python worker share, with the pieces it remembers."""
    return Encoder(definition, end_id)


def write_token_ids(documents: DataFrame, path: str, tokenizer: str, end_id: int = 0, key: str = "doc_id",
                    text: str = "text", block_bytes: int = 4_000_000) -> None:
    """Write the token folder ``path``, which must not exist yet, from whole texts.

    ``tokenizer`` is the file of a byte-level BPE tokenizer. A null or empty text
    is the end id alone. Null keys come first; rows with the same key stay
    separate documents, ordered by a hash of the text. Other columns are left out.
    """
    spark = documents.sparkSession
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    rows = documents.select(F.col(key).cast("bigint").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    # The documents with the smallest hashes; finding the limit reads the keys alone.
    draw = F.xxhash64("key")
    limit = rows.select(draw.alias("draw")).orderBy("draw").limit(SAMPLE_DOCUMENTS).agg(F.max("draw")).first()[0]
    sample = rows.where(draw <= (limit or 0)).select(F.left("text", F.lit(SAMPLE_CHARS)).alias("text")).limit(SAMPLE_DOCUMENTS)
    ids, starts = Encoder(definition, end_id)(pa.array([row.text for row in sample.collect()], pa.large_string()))
    shared = train_dictionary([ids[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:])])
    name = hashlib.sha256(shared).hexdigest()
    spark.createDataFrame([(name, shared)], "dictionary string, content binary").coalesce(1).write.parquet(f"{path}/dictionary")
    given = spark.sparkContext.broadcast((definition, shared))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        definition, shared = given.value
        encode = worker_encoder(definition, end_id)
        press = zstandard.ZstdCompressor(level=3, dict_data=_dictionary(shared))
        part, block = TaskContext.get().partitionId(), 0
        for batch in batches:
            at = 0
            for texts in slices(batch["text"], block_bytes):
                ids, starts = encode(texts)
                frames = [press.compress(ids[a:b]) for a, b in zip(starts[:-1].tolist(), starts[1:].tolist())]
                yield pa.RecordBatch.from_pylist([{
                    "part": part, "block": block, "dictionary": name, "width": encode.kind.itemsize,
                    "keys": batch["key"].slice(at, len(texts)).to_pylist(), "counts": np.diff(starts).tolist(),
                    "offsets": np.cumsum([0, *map(len, frames)]).tolist(), "frames": b"".join(frames)}], schema=kind)
                at, block = at + len(texts), block + 1

    longs = pa.list_(pa.int64())
    kind = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("dictionary", pa.string()), ("width", pa.int32()),
                      ("keys", longs), ("counts", longs), ("offsets", longs), ("frames", pa.binary())])
    rows.repartitionByRange("key", F.xxhash64("text")).sortWithinPartitions("key", F.xxhash64("text")).mapInArrow(blocks, BLOCK).write.option("compression", "uncompressed").parquet(f"{path}/blocks")


def read_token_ids(spark: SparkSession, path: str, keys: list[int] | None = None) -> DataFrame:
    """Each document of a token folder: ``doc_id``, ``start`` (ids before it), ``n_tokens``, ``ids_crc32`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers. With ``keys``, only the
    frames of those documents are decompressed.
    """
    blocks = spark.read.parquet(f"{path}/blocks")
    sizes = blocks.select("part", "block", F.aggregate("counts", F.lit(0).cast("bigint"), lambda a, b: a + b).alias("n"))
    parts = sizes.groupBy("part").agg(F.sum("n").alias("part_n"))  # one short row per partition of the writer
    before = lambda order: order.rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("part_start", F.coalesce(F.sum("part_n").over(before(Window.orderBy("part"))), F.lit(0)))
    starts = sizes.withColumn("in_part", F.coalesce(F.sum("n").over(before(Window.partitionBy("part").orderBy("block"))), F.lit(0)))
    starts = starts.join(parts, "part").select("part", "block", (F.col("part_start") + F.col("in_part")).alias("first"))
    found = {row.dictionary: bytes(row.content) for row in spark.read.parquet(f"{path}/dictionary").collect()}
    wanted = None if keys is None else set(keys)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_with = {name: zstandard.ZstdDecompressor(dict_data=_dictionary(shared)) for name, shared in found.items()}
        for batch in batches:
            for block in range(len(batch)):
                row = {name: batch[name][block] for name in batch.schema.names}
                frames, start, out = row["frames"].as_buffer(), row["first"].as_py(), []
                offsets, kind = row["offsets"].as_py(), f"<u{row['width'].as_py()}"
                expand = open_with[row["dictionary"].as_py()]
                for at, (key, n) in enumerate(zip(row["keys"].as_py(), row["counts"].as_py())):
                    if wanted is None or key in wanted:
                        ids = np.frombuffer(expand.decompress(frames[offsets[at] : offsets[at + 1]]), kind).astype("<u4").tobytes()
                        out.append((key, start, len(ids) // 4, zlib.crc32(ids), ids))
                    start += n
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out), out_kind.types)], schema=out_kind)

    out_kind = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64()), ("ids", pa.binary())])
    if keys is not None:
        blocks = blocks.where(F.arrays_overlap("keys", F.array(*[F.lit(k).cast("bigint") for k in keys])))
    return blocks.join(starts, ["part", "block"]).mapInArrow(
        documents, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint, ids binary")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_report(spark: SparkSession, tables: str) -> DataFrame:
    """Write documents as a token folder and list what it holds for each."""
    path = scratch_path(spark, "tokens")
    write_token_ids(spark.read.parquet(f"{tables}/documents.parquet"), path, default_tokenizer())
    return read_token_ids(spark, path).drop("ids")
