"""Score texts with an n-gram language model kept as an Elias-Fano trie.

Level 1 of the trie holds the hashes of all training words; a word's id is
its place there. On a further level an n-gram is the place of its context on
the level before, times the vocabulary size, plus the id of its last word:
one rising sequence in which each context's words lie together. Looking up a
word after a context is a successor search near the place that the context
points to. Levels are built one after the other and hold every n-gram of the
training texts. Each level is cut into files by ranges of contexts; tasks map
the files into memory and never hold the model as objects.

The smoothing is interpolated absolute discounting: each n-gram gives a part
of its count to the shorter context, also one seen once. Shares are quantised.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.monotone import Monotone, encode, map_arrays, save_arrays
from cairn.llm.words import hash_words, slices
from cairn.session import scratch_path

#: The word that ends every text.
END = np.uint64(0x0123456789ABCDEF)
DISCOUNT = 0.75
#: Characters of training text per file of a level.
FILE_CHARS = 8_000_000
BATCH_BYTES = 12_000_000
#: Shares are stored in two bytes as steps of their logarithm, down to 10 ** -12, and rounded down.
STEP = 12 / 65535
COUNTED = "part int, keys binary, counts binary"
BUILT = "part int, n bigint, total bigint, places array<bigint>, sums array<bigint>"


def _planes(values: np.ndarray) -> bytes:
    """64-bit integers with equal bytes together, so that the shuffle compresses them."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unplanes(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view("<u8").ravel()


class Level:
    """The files of one level: ``firsts`` are their first keys' contexts (for level 1, first hashes), ``bases`` their first places."""

    def __init__(self, folder: str, firsts: list[int], bases: list[int]):
        self.folder, self.firsts, self.bases = folder, np.array(firsts, np.uint64), np.array(bases, np.int64)
        self.files: dict[int, tuple[Monotone, dict[str, np.ndarray]]] = {}

    def file(self, part: int) -> tuple[Monotone, dict[str, np.ndarray]]:
        if part not in self.files:
            arrays = map_arrays(f"{self.folder}/{part}")
            self.files[part] = Monotone(arrays), arrays
        return self.files[part]

    def by_file(self, contexts: np.ndarray) -> Iterator[tuple[int, slice]]:
        """Each file that holds some of the sorted contexts, and where those are."""
        cuts = np.append(np.searchsorted(contexts, self.firsts), len(contexts))
        for part in np.flatnonzero(np.diff(cuts)).tolist():
            yield part, slice(cuts[part], cuts[part + 1])


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct keys, and each key's place among them."""
    order = np.argsort(keys)
    ordered = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    places = np.empty(len(keys), np.int64)
    places[order] = np.cumsum(new) - 1
    return ordered[new], places


class Trie:
    """Look up and score the words of many texts at once."""

    def __init__(self, tokens: int = 0, words: int = 0, levels: list[Level] | None = None):
        self.tokens, self.words, self.levels = tokens, words, levels or []

    def word_ids(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The id of each word, -1 if unknown, and its count."""
        words, each = _distinct(hashes)
        ids, counts = np.full(len(words), -1), np.zeros(len(words), np.int64)
        for part, some in self.levels[0].by_file(words):
            file, arrays = self.levels[0].file(part)
            place = file.find(words[some])
            known = place >= 0
            ids[some][known] = place[known] + self.levels[0].bases[part]
            counts[some][known] = arrays["counts"][place[known]]
        return ids[each], counts[each]

    def extend(self, level: int, contexts: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Place, share and rest for words after known contexts, on 0-based ``level``.

        The place is -1 and the share 0 where training has not seen the n-gram. The rest is what the context leaves to shorter ones.
        Each distinct n-gram is looked up once, in the order of the files. An unknown word stands as the vocabulary's size.
        """
        scale = np.uint64(self.words + 1)
        grams, each = _distinct(contexts.astype(np.uint64) * scale + np.where(ids < 0, self.words, ids).astype(np.uint64))
        contexts = grams // scale
        ids = grams - contexts * scale
        places, share, rest = np.full(len(grams), -1), np.zeros(len(grams)), np.ones(len(grams))
        for part, some in self.levels[level].by_file(contexts):
            file, arrays = self.levels[level].file(part)
            rest[some] = arrays["rest"][contexts[some] - self.levels[level].firsts[part]] / 65535
            known = some.start + np.flatnonzero(ids[some] < self.words)
            place = file.find(contexts[known] * np.uint64(self.words) + ids[known])
            known, place = known[place >= 0], place[place >= 0]
            places[known] = place + self.levels[level].bases[part]
            share[known] = 10 ** (-STEP * arrays["shares"][place])
        return places[each], share[each], rest[each]

    def follow(self, ids: np.ndarray, first: np.ndarray, score: np.ndarray | None = None) -> np.ndarray:
        """Places on the last level of the n-grams that end at each word; ``score`` is mixed with each level's share.

        ``first`` marks first words of texts, which have no context.
        """
        places = ids
        for level in range(1, len(self.levels)):
            before = np.full(len(ids), -1)
            before[1:] = places[:-1]
            before[first] = -1
            some = np.flatnonzero(before >= 0)
            found, share, rest = self.extend(level, before[some], ids[some])
            places = np.full(len(ids), -1)
            places[some] = found
            if score is not None:
                score[some] = share + rest * score[some]
        return places


def _texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end after each text, and where texts begin."""
    words = hash_words(texts)
    offsets = words.offsets + np.arange(len(words.offsets))
    hashes = np.full(offsets[-1], END)
    inside = np.ones(len(hashes), bool)
    inside[offsets[1:] - 1] = False
    hashes[inside] = words.hashes
    return hashes, offsets


def _count(trie: Trie, firsts: list[int]):
    """Count a batch's n-grams of the next level, by the file that their context belongs to."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch["text"], BATCH_BYTES):
                keys, offsets = _texts(texts)
                if trie.levels:
                    ids, _ = trie.word_ids(keys)
                    first = np.zeros(len(ids), bool)
                    first[offsets[:-1]] = True
                    places = trie.follow(ids, first)
                    some = 1 + np.flatnonzero((places[:-1] >= 0) & ~first[1:])
                    keys = places[some - 1].astype(np.uint64) * np.uint64(trie.words) + ids[some].astype(np.uint64)
                keys = np.sort(keys)
                new = np.flatnonzero(np.concatenate((np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1])))
                counts, keys = np.diff(np.append(new, len(keys))), keys[new]
                starts = np.array(firsts, np.uint64) * np.uint64(trie.words if trie.levels else 1)
                cuts = np.append(np.searchsorted(keys, starts), len(keys)).tolist()
                rows = [{"part": part, "keys": _planes(np.diff(keys[a:b], prepend=np.uint64(0))), "counts": _planes(counts[a:b])}
                        for part, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
                yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([("part", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())]))
    return count


def _build(trie: Trie, firsts: list[int], limit: int, folder: str):
    """Sum up one file's counts, write it, and say how its counts are spread."""
    def build(rows: pa.Table) -> pa.Table:
        part = rows["part"][0].as_py()
        keys = np.concatenate([np.cumsum(_unplanes(k.as_py()), dtype=np.uint64) for k in rows["keys"]])
        counts = np.concatenate([_unplanes(c.as_py()) for c in rows["counts"]]).astype(np.int64)
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        new = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        keys, counts = keys[new], np.add.reduceat(counts, new)
        begin, end = firsts[part], firsts[part + 1] if part + 1 < len(firsts) else limit
        extra = {}
        if trie.levels:
            context = (keys // np.uint64(trie.words)).astype(np.int64)
            seen = np.concatenate([trie.levels[-1].file(at)[1]["counts"] for at in range(len(trie.levels[-1].firsts))
                                   if trie.levels[-1].bases[at] < end and (at + 1 == len(trie.levels[-1].bases) or trie.levels[-1].bases[at + 1] > begin)])
            offset = int(trie.levels[-1].bases[np.searchsorted(trie.levels[-1].bases, begin, "right") - 1])
            code = np.minimum(np.ceil(-np.log10((counts - DISCOUNT) / seen[context - offset]) / STEP), 65535).astype("<u2")
            taken = np.bincount(context - begin, weights=10 ** (-STEP * code), minlength=end - begin)
            extra = {"shares": code, "rest": np.floor(np.clip(1 - taken, 0, 1) * 65535).astype("<u2")}
            scale = trie.words
        else:
            scale = 1
        save_arrays(f"{folder}/{part}", encode(keys, begin * scale, end * scale) | {"counts": counts.astype("<u4" if counts.max() < 1 << 32 else "<u8")} | extra)
        places = np.unique(np.linspace(0, len(keys), 65).astype(np.int64))
        sums = np.concatenate(([0], np.cumsum(counts)))[places]
        return pa.Table.from_pylist([{"part": part, "n": len(keys), "total": int(counts.sum()), "places": places.tolist(), "sums": sums.tolist()}],
                                    schema=pa.schema([("part", pa.int32()), ("n", pa.int64()), ("total", pa.int64()), ("places", pa.list_(pa.int64())), ("sums", pa.list_(pa.int64()))]))
    return build


def train(documents: DataFrame, order: int = 3, text: str = "text") -> Trie:
    """Build the trie of all words of the documents, with n-grams up to ``order`` words, in the shared work folder.

    Letters A-Z match in either case; words are parted by ASCII white space. A null text is its end alone.
    """
    spark, texts = documents.sparkSession, documents.select(F.col(text).alias("text"))
    parts = max(32, ceil((texts.agg(F.sum(F.length("text"))).first()[0] or 0) / FILE_CHARS))
    trie, folder = Trie(), scratch_path(spark, "ngrams")
    firsts, limit = [(part << 64) // parts for part in range(parts)], 1 << 64
    for level in range(order):
        built = texts.mapInArrow(_count(trie, firsts), COUNTED).groupBy("part").applyInArrow(
            _build(trie, firsts, limit, f"{folder}/{level}"), BUILT)
        about = {row.part: row for row in built.collect()}  # a short row for each file
        kept = sorted(about)
        if not kept:
            break
        bases = np.cumsum([0, *[about[part].n for part in kept]]).tolist()
        if level == 0:
            trie.tokens, trie.words = sum(row.total for row in about.values()), bases[-1]
        # A file without n-grams was not written; its contexts have nothing to add.
        found = Level(f"{folder}/{level}", firsts, [bases[np.searchsorted(kept, part)] for part in range(parts)])
        for part in set(range(parts)) - set(kept):
            begin, end = firsts[part], firsts[part + 1] if part + 1 < parts else limit
            scale = trie.words if level else 1
            nothing = encode(np.empty(0, np.uint64), begin * scale, end * scale) | {"counts": np.empty(0, "<u4")}
            save_arrays(f"{folder}/{level}/{part}", nothing | ({"shares": np.empty(0, "<u2"), "rest": np.full(end - begin, 65535, "<u2")} if level else {}))
        trie.levels.append(found)
        # The next level's files get about equal numbers of tokens.
        places, sums, total = [0], [0], 0
        for at, part in enumerate(kept):
            places += [bases[at] + place for place in about[part].places[1:]]
            sums += [total + value for value in about[part].sums[1:]]
            total += about[part].total
        limit = bases[-1]
        if level + 1 < order and limit * (trie.words + 1) >= 1 << 64:
            raise OverflowError(f"{limit} contexts of {trie.words} words are too many for keys of 64 bits; train on fewer texts or with a lower order")
        firsts = np.unique(np.interp(np.arange(parts) * total / parts, sums, places).astype(np.int64)).tolist()
        parts = len(firsts)
        if not limit:
            break
    return trie


SCORES = "struct<n_tokens:bigint,n_known:bigint,base_score:double,score:double>"


def score_texts(documents: DataFrame, trie: Trie, text: str = "text", into: str = "lm") -> DataFrame:
    """``documents`` with a struct column ``into``: tokens, known tokens, and the text's log10 probability by single words and by the model.

    The end of the text is a token, also of a null text. Each row is scored alone. An existing column ``into`` is replaced.
    """
    for level in trie.levels:
        level.files.clear()

    def score(texts: pa.Array) -> pa.Array:
        out = []
        for part in slices(texts, BATCH_BYTES):
            hashes, offsets = _texts(part)
            ids, counts = trie.word_ids(hashes) if trie.levels else (np.full(len(hashes), -1), np.zeros(len(hashes)))
            base = (counts + 0.5) / (trie.tokens + 0.5 * (trie.words + 1))
            first = np.zeros(len(ids), bool)
            first[offsets[:-1]] = True
            trie.follow(ids, first, mixed := base.copy())
            begin = offsets[:-1]
            out.append(pa.StructArray.from_arrays([
                pa.array(np.diff(offsets)), pa.array(np.add.reduceat((counts > 0).astype(np.int64), begin)),
                pa.array(np.add.reduceat(np.log10(base), begin)), pa.array(np.add.reduceat(np.log10(mixed), begin))],
                ["n_tokens", "n_known", "base_score", "score"]))
        return pa.concat_arrays(out) if out else pa.array([], pa.struct([
            ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())]))
    return documents.withColumn(into, F.arrow_udf(score, SCORES)(text))


def score_report(spark: SparkSession, tables: str) -> DataFrame:
    """Score each row of documents by a model of four fifths of them; ``held_out`` marks the rest."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    trie, lm = train(documents.where(~held_out)), F.col("lm")
    return score_texts(documents, trie).select(
        "doc_id", held_out.alias("held_out"), lm["n_tokens"].alias("n_tokens"), lm["n_known"].alias("n_known"),
        F.lit(trie.tokens).cast("bigint").alias("train_tokens"), lm["base_score"].alias("base_score"), lm["score"].alias("score"))
