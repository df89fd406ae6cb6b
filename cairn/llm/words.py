"""Word and word-sequence hashes of many texts at once, in numpy.

The functions work on the UTF-8 bytes of an Arrow string array, so a task
hashes millions of words without making a Python object for each. A hash has
64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_BYTES = np.arange(256)
#: Bytes of words parted by ASCII white space.
SPACED = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
#: Bytes of words made of digits, lower-case ASCII letters and all non-ASCII characters.
ALPHANUMERIC = (_BYTES >= 0x80) | ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A))
_LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    """Words of a run of texts: text ``t`` has the words ``offsets[t]`` to ``offsets[t + 1]``."""

    hashes: np.ndarray
    offsets: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of the 64-bit values over all their bits, one to one."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def slices(texts: pa.Array, most_bytes: int = 4_000_000) -> Iterator[pa.Array]:
    """Cut an array into runs of about ``most_bytes``; a longer text is a run of its own. Null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most_bytes, "right")) - 1)
        yield texts.slice(at, end - at)
        at = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a large-string array, with eight zeros behind them, and where each text begins."""
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    size = int(offsets[-1] - offsets[0])
    data = np.zeros(size + 8, np.uint8)
    if size:
        data[:size] = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash the bytes of each span; ``data`` has eight bytes more than the spans cover."""
    eight = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    hashes = mix((eight[starts] & _KEEP[np.minimum(lengths, 8)]) + lengths.astype(np.uint64) * np.uint64(_BASE))
    more, done = np.flatnonzero(lengths > 8), 8
    while len(more):
        part = eight[starts[more] + done] & _KEEP[np.minimum(lengths[more] - done, 8)]
        hashes[more] = mix(hashes[more] * np.uint64(3) + part)
        done += 8
        more = more[lengths[more] > done]
    return hashes


def hash_words(texts: pa.Array, kept: np.ndarray = SPACED, lower: bool = True) -> Words:
    """Hash each word of the large-string array, a word being a longest run of the ``kept`` bytes."""
    data, offsets = text_bytes(texts)
    size = len(data) - 8
    if not size:
        return Words(np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
    if lower:
        data = _LOWER[data]
    inside = kept[data[:size]]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < size)]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(first)
    return Words(hash_spans(data, starts, np.flatnonzero(last) + 1 - starts), np.searchsorted(starts, offsets))


def hash_runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every run of ``length`` neighbouring words; the result has ``length - 1`` fewer entries."""
    if len(hashes) < length:
        return np.empty(0, np.uint64)
    out, done, block, size = None, 0, hashes, 1
    while True:
        if length & size:
            if out is None:
                out = block
            else:
                n = min(len(out), len(block) - done)
                out = out[:n] * np.uint64(pow(_BASE, size, 1 << 64)) + block[done : done + n]
            done += size
        if done == length:
            return mix(out[: len(hashes) - length + 1] + np.uint64(length))
        block = block[:-size] * np.uint64(pow(_BASE, size, 1 << 64)) + block[size:]
        size *= 2


def run_starts(offsets: np.ndarray, length: int, n: int) -> np.ndarray:
    """Mark which of the first ``n`` words start a run of ``length`` words inside one text."""
    change = np.zeros(n + 1, np.int64)
    begin, end = offsets[:-1], offsets[1:] - length + 1
    some = end > begin
    np.add.at(change, begin[some], 1)
    np.add.at(change, end[some], -1)
    return np.cumsum(change[:-1]) > 0


def covered(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Mark the words, out of ``n``, inside a run of ``length`` words that begins at one of ``starts``."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + length, -1)
    return np.cumsum(change[:-1]) > 0
