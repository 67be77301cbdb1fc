"""Vectorised helpers over the UTF-8 bytes of many texts at once.

An Arrow string column already holds its texts back to back with their offsets, so
words and hashes of a whole batch come from a few NumPy passes without a Python
object per word.  Hashes are Rabin-Karp polynomials modulo 2**64 over random byte
values; ``mixed`` spreads their bits.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15  # odd and 5 modulo 8: its powers repeat as late as possible
_INVERSE = pow(_BASE, -1, 2**64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

#: True for bytes that are not ASCII white space (space and 0x09-0x0D).
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: True for letters and digits once A-Z is folded, and for all non-ASCII bytes.
ALNUM = np.zeros(256, bool)
ALNUM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

#: Lower-cases A-Z and leaves every other byte.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[0x41:0x5B] += 32


_TRIM = getattr(ctypes.CDLL(None), "malloc_trim", None)


def give_back() -> None:
    """Return freed memory to the system.  A Python worker outlives its task, next to the
    workers of other tasks, and what it has freed but holds is lost to them."""
    pa.default_memory_pool().release_unused()
    if _TRIM:
        _TRIM(0)


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes back to back and the n + 1 offsets between them; null is empty."""
    array = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    if isinstance(array, pa.ChunkedArray):
        array = pa.concat_arrays(array.chunks) if array.num_chunks else pa.array([], pa.string())
    array = array.fill_null("") if array.null_count else array
    if not len(array):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    width = np.int64 if pa.types.is_large_string(array.type) else np.int32
    offsets = np.frombuffer(array.buffers()[1], width)[array.offset:array.offset + len(array) + 1].astype(np.int64)
    data = array.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def blocks(offsets: np.ndarray, size: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``size`` bytes together; a longer text stands alone."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, last
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words, and for each text the number of its first word."""
    inside = is_word[data]
    full = offsets[:-1] < offsets[1:]
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    before[offsets[:-1][full]] = False
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    after[offsets[1:][full] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    return starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, offsets)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) <= n:
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(max(n + 1, 1 << 20), base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def _prefix(values: np.ndarray) -> np.ndarray:
    power, _ = _power_tables(len(values))
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[:len(values)], out=total[1:])
    return total


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for the bytes of each span."""
    total = _prefix(_BYTE_VALUES[data])
    return mixed((total[ends] - total[starts]) * _powers[1][starts] + (ends - starts).astype(np.uint64))


def window_hashes(values: np.ndarray, starts: np.ndarray, length: int | np.ndarray) -> np.ndarray:
    """Rabin-Karp hashes of the ``length`` consecutive values from each start."""
    total = _prefix(values)
    return mixed((total[starts + length] - total[starts]) * _powers[1][starts])


def byte_values(data: np.ndarray) -> np.ndarray:
    return _BYTE_VALUES[data]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word (one-to-one)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each range, one after the other."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(total)


def covered(starts: np.ndarray, lengths: np.ndarray | int, size: int) -> np.ndarray:
    """True for the places 0 ... size - 1 that lie in any of the ranges."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + lengths, -1)
    return np.cumsum(change[:-1]) > 0


def packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary column whose rows hold ``values`` between successive bounds."""
    values = np.ascontiguousarray(values)
    places = (np.asarray(bounds, np.int64) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(places) - 1, [None, pa.py_buffer(places), pa.py_buffer(values)])


def unpacked(column: pa.ChunkedArray, dtype: str) -> list[np.ndarray]:
    """The arrays that ``packed`` stored, one for each row."""
    return [np.frombuffer(x.as_buffer(), dtype) if x.as_buffer() is not None else np.zeros(0, dtype) for x in column]


def strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A string column of the texts that lie between successive offsets."""
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])
