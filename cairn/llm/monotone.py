"""Elias-Fano sequences in numpy, and files of arrays that tasks map into memory."""

from __future__ import annotations

import json
import os
import tempfile
import uuid

import numpy as np
import pyarrow as pa
from pyarrow import fs

_ONE = np.uint64(1)


def encode(values: np.ndarray, first: int, limit: int) -> dict[str, np.ndarray]:
    """Encode sorted distinct values in [first, limit) in about 2 + log2(range / count) bits each.

    The low bits of each value are packed side by side. The high bits are
    written in unary: a one per value and a zero per step of the high part, so
    the place of a zero points to the first value with that high part.
    """
    n, span = len(values), max(1, limit - first)
    low = min(56, max(0, (span // max(1, n)).bit_length() - 1))
    relative = values - np.uint64(first)
    high = (relative >> np.uint64(low)).astype(np.int64)
    bits = np.zeros(((n + (span >> low) + 2) // 64 + 1) * 64, np.uint8)
    bits[high + np.arange(n)] = 1
    upper = np.packbits(bits, bitorder="little").view("<u8")
    zeros = np.concatenate(([0], np.cumsum(64 - np.bitwise_count(upper).astype(np.int64))))
    lows = np.empty((n, low), np.uint8)
    for bit in range(low):
        lows[:, bit] = (relative >> np.uint64(bit)) & _ONE
    packed = np.append(np.packbits(lows.ravel(), bitorder="little"), np.zeros(8, np.uint8))
    return {"upper": upper, "zeros": zeros.astype("<u4"), "lows": packed,
            "shape": np.array([n, low, first], "<u8")}


class Monotone:
    """Search an encoded sequence, for many values at once."""

    def __init__(self, parts: dict[str, np.ndarray]):
        self.upper, self.zeros = parts["upper"], parts["zeros"]
        n, low, first = parts["shape"].tolist()
        self.n, self.low, self.first = int(n), int(low), np.uint64(first)
        lows = parts["lows"]
        self.lows = np.ndarray((len(lows) - 7,), "<u8", lows, strides=(1,))
        self.mask = np.uint64((1 << self.low) - 1)

    def _before(self, step: np.ndarray) -> np.ndarray:
        """How many values have a high part below ``step``: the ones before the step-th zero."""
        word = np.maximum(np.searchsorted(self.zeros, step.astype(self.zeros.dtype)) - 1, 0)
        rest = ~self.upper[word]
        left = (step - self.zeros[word]).astype(np.int64)
        place = np.zeros(len(step), np.int64)
        for half in (32, 16, 8, 4, 2, 1):
            count = np.bitwise_count(rest & np.uint64((1 << half) - 1))
            over = count < left
            left -= count * over
            over = over * np.uint8(half)
            place += over
            rest >>= over
        return np.where(step > 0, word * 64 + place - step + 1, 0)

    def _low(self, at: np.ndarray) -> np.ndarray:
        bit = at * self.low
        return (self.lows[bit >> 3] >> (bit & 7).astype(np.uint64)) & self.mask

    def find(self, values: np.ndarray) -> np.ndarray:
        """The place of each value, or -1; all must lie in the encoded range. Sorted values are found fastest."""
        if not self.n:
            return np.full(len(values), -1)
        relative = values - self.first
        step = (relative >> np.uint64(self.low)).astype(np.int64)
        wanted = relative & self.mask
        start = self._before(step)
        # The values with this high part are a run of ones from here on; where it leaves its word, search for its end.
        place = start + step
        rest = ~self.upper[place >> 6] >> (place & 63).astype(np.uint64)
        end = start + np.bitwise_count((rest & (~rest + _ONE)) - _ONE)
        long = np.flatnonzero(rest == 0)
        if len(long):
            end[long] = self._before(step[long] + 1)
        out = np.full(len(values), -1)
        some = np.flatnonzero(end > start)
        start, end, wanted = start[some], end[some], wanted[some]
        last = end
        while True:  # the successor of the wanted low part among the values with this high part
            open_ = np.flatnonzero(end > start)
            if not len(open_):
                break
            middle = (start[open_] + end[open_]) >> 1
            less = self._low(middle) < wanted[open_]
            start[open_] = np.where(less, middle + 1, start[open_])
            end = end.copy() if end is last else end
            end[open_] = np.where(less, end[open_], middle)
        found = start < last
        found[found] = self._low(start[found]) == wanted[found]
        out[some[found]] = start[found]
        return out


def save_arrays(path: str, arrays: dict[str, np.ndarray]) -> None:
    """Write arrays as one file, complete or not at all."""
    store, name = fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)
    about, at = {}, 0
    for key, array in arrays.items():
        about[key] = [array.dtype.str, at, len(array)]
        at += -(-array.nbytes // 8) * 8
    head = json.dumps(about).encode()
    head += b" " * (-len(head) % 8)
    store.create_dir(os.path.dirname(name), recursive=True)
    with store.open_output_stream(part := f"{name}.{uuid.uuid4().hex}") as file:
        file.write(len(head).to_bytes(8, "little") + head)
        for array in arrays.values():
            file.write(np.ascontiguousarray(array).tobytes() + b"\0" * (-array.nbytes % 8))
    store.move(part, name)


def map_arrays(path: str) -> dict[str, np.ndarray]:
    """Map a file of arrays into memory. A file in a remote store is first copied to a local one, which has no name and goes with the task."""
    store, name = fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)
    if isinstance(store, fs.LocalFileSystem):
        buffer = pa.memory_map(name).read_buffer()
    else:
        with tempfile.NamedTemporaryFile() as local:
            with store.open_input_stream(name) as file:
                while part := file.read(1 << 24):
                    local.write(part)
            local.flush()
            buffer = pa.memory_map(local.name).read_buffer()
    size = int.from_bytes(buffer[:8].to_pybytes(), "little")
    about = json.loads(buffer[8 : 8 + size].to_pybytes())
    return {key: np.frombuffer(buffer, np.dtype(kind), n, 8 + size + at) for key, (kind, at, n) in about.items()}
