"""Remove passages that occur more than once in a corpus.

Every word of a document begins a suffix. The suffix tree of the corpus is cut
into subtrees by prefixes of varying length: one word where few suffixes begin
with it, and more words until a prefix has few enough. A group of subtrees fits
in a task's memory. Within a group, suffixes below the same inner node at depth
``length`` begin with the same words; such a node with more than one leaf is a
repeat. Leaves that follow each other in a document are parts of one longer
repeat and are merged into maximal spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.words import covered, hash_runs, hash_words, mix, run_starts, slices

#: Characters of text whose suffixes make up one group (about a sixth as many suffixes of ten bytes).
GROUP_CHARS = 8_000_000
#: A prefix with more suffixes than this is made longer, so that no subtree fills a group.
MOST_SUFFIXES = 500_000
#: Prefixes are counted in so many classes of their hashes. In a corpus where every class is frequent, all prefixes grow to the full length.
CLASSES = 1 << 16
#: Texts of so many bytes are hashed together. A prefix found twice there is sent on once.
BATCH_BYTES = 16_000_000
_SENT = pa.schema([("dealt", pa.int32()), ("batch", pa.string()), ("prefixes", pa.binary()), ("places", pa.binary()),
                   ("ids", pa.list_(pa.int64())), ("texts", pa.list_(pa.int64())), ("offsets", pa.list_(pa.int64()))])
SENT = "dealt int, batch string, prefixes binary, places binary, ids array<bigint>, texts array<bigint>, offsets array<bigint>"
SPANS = "array<struct<start:bigint,length:bigint>>"


def _pack(places: np.ndarray) -> bytes:
    """Ascending places as gaps, with equal bytes together so that the shuffle compresses them."""
    return np.diff(places, prepend=0).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpack(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(data, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel().astype(np.int64))


def _among(values: np.ndarray, some: np.ndarray) -> np.ndarray:
    """Which values are among ``some``, which are sorted."""
    return some[np.minimum(np.searchsorted(some, values), len(some) - 1)] == values if len(some) else np.zeros(len(values), bool)


def _spread(hashes: np.ndarray, n: int) -> np.ndarray:
    """A number below ``n`` for each hash."""
    return ((hashes >> np.uint64(32)) * np.uint64(n) >> np.uint64(32)).astype(np.int64)


def _depths(length: int) -> list[int]:
    """Lengths that a prefix may have: 1, 2, 4 and so on up to ``length`` words."""
    return [1 << n for n in range((length - 1).bit_length())] + [length]


def _subtrees(hashes: np.ndarray, places: np.ndarray, length: int, frequent: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each suffix's shortest prefix that is not known to be frequent, and which suffixes needed the longest one."""
    prefixes, longest = hash_runs(hashes, 1)[places], np.arange(len(places))
    for depth, known in zip(_depths(length)[1:], frequent):
        longest = longest[_among(_spread(prefixes[longest], CLASSES), known)]
        prefixes[longest] = hash_runs(hashes, depth)[places[longest]]
    return prefixes, longest


def _survey(length: int, frequent: list[np.ndarray]):
    """Count suffixes by the class of the prefix that follows the known frequent ones."""
    def survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(CLASSES, np.int64)
        for batch in batches:
            for texts in slices(batch["text"], BATCH_BYTES):
                words = hash_words(texts, lower=False)
                places = np.flatnonzero(run_starts(words.offsets, length, len(words.hashes)))
                prefixes, longest = _subtrees(words.hashes, places, length, frequent)
                counts += np.bincount(_spread(prefixes[longest], CLASSES), minlength=CLASSES)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["class", "n"])
    return survey


def frequent_prefixes(rows: DataFrame, length: int) -> list[np.ndarray]:
    """For each prefix length that needs it, the classes of prefixes with too many suffixes for one subtree.

    Each pass counts only suffixes whose shorter prefix is frequent, but all of
    those. A rare prefix in the class of a frequent one is made longer with it, which
    changes no result. ``MOST_SUFFIXES`` bounds how many classes can be frequent: a few for each group.
    """
    frequent: list[np.ndarray] = []
    for _ in _depths(length)[1:]:
        counts = rows.select("text").mapInArrow(_survey(length, frequent), "class bigint, n bigint").groupBy("class").agg(F.sum("n").alias("n"))
        found = [row["class"] for row in counts.where(F.col("n") > MOST_SUFFIXES).select("class").collect()]
        if not found:
            break
        frequent.append(np.sort(np.array(found)))
    return frequent


def _deal(length: int, groups: int, frequent: list[np.ndarray]):
    """Send each suffix to the group of its subtree, with the hash of its first ``length`` words; one more row says where the batch's texts begin."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            at = 0
            for texts in slices(batch["text"], BATCH_BYTES):
                words = hash_words(texts, lower=False)
                places = np.flatnonzero(run_starts(words.offsets, length, len(words.hashes)))
                prefixes = hash_runs(words.hashes, length)[places]
                order = np.argsort(prefixes, kind="stable")
                ordered = prefixes[order]
                again, twice = np.zeros((2, len(ordered)), bool)
                again[1:] = ordered[1:] == ordered[:-1]
                twice[:-1] = again[1:]
                twice |= again
                once = np.sort(order[~again])
                name, own = f"{task}-{number}", {"ids": None, "texts": None, "offsets": None}
                rows = [{"dealt": number % groups, "batch": name, "prefixes": None, "places": _pack(places[np.sort(order[twice])]),
                         "ids": batch["id"].slice(at, len(texts)).to_pylist(), "texts": batch["hash"].slice(at, len(texts)).to_pylist(),
                         "offsets": words.offsets.tolist()}]
                places, prefixes = places[once], prefixes[once]
                group = _spread(mix(_subtrees(words.hashes, places, length, frequent)[0]), groups)
                order = np.argsort(group, kind="stable")
                cuts = np.searchsorted(group[order], np.arange(groups + 1))
                for g in np.flatnonzero(np.diff(cuts)).tolist():
                    some = order[cuts[g] : cuts[g + 1]]
                    rows.append({"dealt": g, "batch": name, "prefixes": prefixes[some].tobytes(), "places": _pack(places[some]), **own})
                yield pa.RecordBatch.from_pylist(rows, schema=_SENT)
                at, number = at + len(texts), number + 1
    return deal


def _repeated(group: pa.Table) -> pa.Table:
    """Keep the leaves of inner nodes at the full depth: places whose first words more than one batch of the group has."""
    out, parts = [], []
    for row in group.to_pylist():
        if row["prefixes"] is None:
            out.append(row)
        else:
            parts.append((row, np.frombuffer(row["prefixes"], np.uint64)))
    if parts:
        ordered = np.sort(np.concatenate([own for _, own in parts]))
        twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        if len(twice):
            for row, own in parts:
                found = _among(own, twice)
                if found.any():
                    out.append(row | {"prefixes": b"", "places": _pack(_unpack(row["places"])[found])})
    return pa.Table.from_pylist(out, schema=_SENT)


def _spans(length: int):
    """Merge a batch's repeated prefixes into spans of words, by document."""
    def spans(batch: pa.Table) -> pa.Table:
        rows = batch.to_pylist()
        texts = next(row for row in rows if row["ids"] is not None)
        offsets = np.array(texts["offsets"])
        gone = covered(np.concatenate([_unpack(row["places"]) for row in rows]), length, int(offsets[-1]))
        out = []
        some = np.unique(np.searchsorted(offsets, np.flatnonzero(gone), "right") - 1)
        for t in some.tolist():
            edges = np.flatnonzero(np.diff(np.concatenate(([0], gone[offsets[t] : offsets[t + 1]].view(np.int8), [0])))).tolist()
            out.append({"id": texts["ids"][t], "hash": texts["texts"][t],
                        "spans": [{"start": a, "length": b - a} for a, b in zip(edges[::2], edges[1::2])]})
        return pa.Table.from_pylist(out, schema=pa.schema([("id", pa.int64()), ("hash", pa.int64()), ("spans", pa.list_(
            pa.struct([("start", pa.int64()), ("length", pa.int64())])))]))
    return spans


def repeated_spans(documents: DataFrame, length: int = 35, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Spans of words covered by a run of ``length`` words that occurs elsewhere in the corpus.

    One row (``id`` and ``hash``, the hashes of key and text, and ``spans``) for each
    distinct document that has any. Hashes have 64 bits. ``documents`` should be a
    stored table, so that a task run again reads the same rows in the same order.
    """
    rows = documents.select(F.xxhash64(key).alias("id"), F.xxhash64(text).alias("hash"), F.col(text).alias("text"))
    groups = max(32, ceil((documents.agg(F.sum(F.length(text))).first()[0] or 0) / GROUP_CHARS))
    sent = rows.mapInArrow(_deal(length, groups, frequent_prefixes(rows, length)), SENT)
    found = sent.groupBy("dealt").applyInArrow(_repeated, SENT)
    return found.groupBy("batch").applyInArrow(_spans(length), f"id bigint, hash bigint, spans {SPANS}").dropDuplicates(["id", "hash"])


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for text, own in zip(texts, spans):
        words = (text.as_py() or "").encode().split()
        n, end, kept = len(words), 0, []
        for span in own.as_py() or []:
            kept += words[end : span["start"]]
            end = span["start"] + span["length"]
        kept += words[end:]
        out.append({"n_words": n, "n_removed": n - len(kept), "text": b" ".join(kept).decode()})
    return pa.array(out, pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string())]))


def remove_repeats(documents: DataFrame, length: int = 35, key: str = "doc_id", text: str = "text", into: str = "unique") -> DataFrame:
    """``documents`` with a struct column ``into``: word count, words removed, and the kept words joined by spaces.

    Words are parted by ASCII white space and compared as they are. Every copy of
    a repeated passage goes, the first included. A null or wordless text has no
    words. Repeated rows count as copies of each other. Keys may have any type and be
    null. An existing column ``into`` is replaced.
    """
    spans = repeated_spans(documents, length, key, text)
    rows = documents.drop(into).select(F.struct("*").alias("row"), F.xxhash64(key).alias("id"), F.xxhash64(text).alias("hash"))
    cut = F.arrow_udf(_cut, "struct<n_words:bigint,n_removed:bigint,text:string>")
    return rows.join(spans, ["id", "hash"], "left").select("row", cut(F.col("row")[text], "spans").alias("rest")).select("row.*", F.col("rest").alias(into))


def repeats_report(spark: SparkSession, tables: str) -> DataFrame:
    """Words removed from each row of documents, with a digest of the words kept."""
    rest = F.col("unique")
    return remove_repeats(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")).select(
        "doc_id", rest["n_words"].alias("n_words"), rest["n_removed"].alias("n_removed"), F.sha2(rest["text"], 256).alias("kept_sha256"))
