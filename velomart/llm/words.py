"""Words of whole Arrow text columns, hashed without a Python loop over words.

A word is a maximal run of bytes other than 0x20 and 0x09-0x0D. A text column arrives as one
byte buffer with offsets, so all words of a slice are found and hashed by numpy at once. Slices
hold about ``SLICE_BYTES`` of text (one longer text is a slice of its own), which bounds memory
to some fifty bytes per byte of that slice however many rows a batch has.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18

_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE_CODES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Slice(NamedTuple):
    """Some consecutive rows of a batch: their bytes, and the words in them."""

    first: int  # row of the batch
    rows: int
    data: np.ndarray  # bytes of all texts, one after the other
    offsets: np.ndarray  # rows + 1 positions in data
    starts: np.ndarray  # of words, positions in data
    ends: np.ndarray
    bounds: np.ndarray  # rows + 1 positions in starts: the words of each row


def text_slices(texts: pa.Array, lower: bool = False) -> Iterator[Slice]:
    """Cut a string column into slices and find their words; a null text has none.

    With ``lower`` the bytes A-Z are lower-cased and all others kept.
    """
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, where, raw = texts.buffers()
    n = len(texts)
    offsets = np.frombuffer(where, dtype=np.int64 if wide else np.int32)[texts.offset : texts.offset + n + 1].astype(np.int64)
    everything = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1
        end = min(n, max(end, row + 1))
        data = everything[offsets[row] : offsets[end]]
        if lower:
            data = _LOWER[data]
        own = offsets[row : end + 1] - offsets[row]
        yield _words(row, end - row, data, own)
        row = end


def _words(first: int, rows: int, data: np.ndarray, offsets: np.ndarray) -> Slice:
    solid = ~_BLANK[data]
    opens, closes = solid.copy(), solid.copy()
    opens[1:] &= ~solid[:-1]
    closes[:-1] &= ~solid[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]  # a word never spans two texts
    opens[edges] = solid[edges]
    closes[edges - 1] = solid[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Slice(first, rows, data, offsets, starts, ends, np.searchsorted(starts, offsets))


_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of each."""
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, SLICE_BYTES + 1)
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        _powers, _inverses = tables
    return _powers, _inverses


def byte_sums(data: np.ndarray) -> np.ndarray:
    """Running sums from which ``span_hashes`` gets the hash of any span of ``data``."""
    powers, _ = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers[: len(data)], out=sums[1:])
    return sums


def span_scales(starts: np.ndarray) -> np.ndarray:
    """What the running sums over spans from ``starts`` on are multiplied by, so that equal spans are equal anywhere.
    The text must have been passed to ``byte_sums``."""
    return _inverses[starts]


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span."""
    return mix64((sums[ends] - sums[starts]) * span_scales(starts))


def word_hashes(words: Slice) -> np.ndarray:
    """A 64-bit hash of each word of a slice."""
    return span_hashes(byte_sums(words.data), words.starts, words.ends)


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive items; shorter by ``size - 1`` than the input."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total, power, base = np.zeros(count, np.uint64), 1, 0xD6E8FEB86659FD93
    for k in range(size):
        total += hashes[k : k + count] * np.uint64(power)
        power = power * base % (1 << 64)
    return mix64(total)


def shingle_sets(words: Slice, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of ``size`` words of each row of a slice, as sorted hashes, with rows + 1 bounds.

    A row with fewer words has its whole sequence as its only item; a row without words has none.
    """
    hashes, counts = word_hashes(words), np.diff(words.bounds)
    found = np.maximum(counts - size + 1, counts > 0)
    bounds = np.concatenate(([0], np.cumsum(found)))
    items = np.empty(bounds[-1], np.uint64)
    runs = run_hashes(hashes, size)
    full = np.repeat(counts >= size, found)
    row = np.repeat(np.arange(words.rows), found)
    place = np.arange(bounds[-1]) - bounds[row] + words.bounds[row]
    items[full] = runs[place[full]]
    for r in np.flatnonzero((counts > 0) & (counts < size)):
        items[bounds[r]] = run_hashes(hashes[words.bounds[r] : words.bounds[r + 1]], int(counts[r]))[0] + np.uint64(counts[r])
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        items[a:b].sort()
    fresh = np.ones(len(items), bool)
    fresh[1:] = items[1:] != items[:-1]
    fresh[bounds[:-1][found > 0]] = True
    return items[fresh], np.concatenate(([0], np.cumsum(fresh)))[bounds]


def sums_by_row(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values between consecutive bounds; 0 for an empty stretch."""
    total = np.zeros(len(values) + 1, values.dtype)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]
