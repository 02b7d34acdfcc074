"""Elias-Fano coding of non-decreasing integers, with select.

Each of n numbers up to u is split: the low bits are stored as they are, and the high parts as a bit
vector in which the i-th one stands at (high part of number i) + i. That takes about 2 + log2(u / n)
bits a number. The positions of every ``SAMPLE``-th one let ``select`` find any number by looking at
a few bytes.
"""

from __future__ import annotations

import struct

import numpy as np

SAMPLE = 256
_HEAD = struct.Struct("<QQQQ")  # count, low bits of a number, bytes of low bits, bytes of high bits
_ONES = np.array([bin(b).count("1") for b in range(256)], np.uint8)


def encode(values: np.ndarray) -> bytes:
    """Encode non-negative, non-decreasing integers."""
    values = np.asarray(values, np.int64)
    count = len(values)
    width = max(0, int(values[-1] // count).bit_length() - 1) if count else 0
    low = np.packbits((values[:, None] >> np.arange(width)) & 1, bitorder="little") if width else np.zeros(0, np.uint8)
    places = (values >> width) + np.arange(count)
    high = np.zeros(int(places[-1]) // 8 + 1 if count else 0, np.uint8)
    np.bitwise_or.at(high, places >> 3, (1 << (places & 7)).astype(np.uint8))
    return _HEAD.pack(count, width, len(low), len(high)) + places[::SAMPLE].astype("<i8").tobytes() + low.tobytes() + high.tobytes()


class EliasFano:
    """Read access to an encoded sequence; nothing is unpacked until asked for."""

    def __init__(self, data: bytes | memoryview):
        self.count, self.width, low, high = _HEAD.unpack_from(data)
        samples = -(-self.count // SAMPLE)
        self.samples = np.frombuffer(data, "<i8", samples, _HEAD.size)
        self.low = np.frombuffer(data, np.uint8, low, _HEAD.size + 8 * samples)
        self.high = np.frombuffer(data, np.uint8, high, _HEAD.size + 8 * samples + low)

    def __len__(self) -> int:
        return self.count

    def select(self, i: int) -> int:
        """The i-th number."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        place, left = int(self.samples[i // SAMPLE]), i % SAMPLE
        at = place >> 3
        bits = int(self.high[at]) >> (place & 7) << (place & 7)  # ones before the sampled one don't count
        while (ones := int(_ONES[bits])) <= left:
            left -= ones
            at += 1
            bits = int(self.high[at])
        for _ in range(left):
            bits &= bits - 1
        place = at * 8 + (bits & -bits).bit_length() - 1
        first = i * self.width
        chunk = int.from_bytes(self.low[first >> 3 : (first + self.width + 7) >> 3].tobytes(), "little")
        return (place - i) << self.width | (chunk >> (first & 7)) & ((1 << self.width) - 1)

    def all(self) -> np.ndarray:
        """Every number."""
        places = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))
        values = (places - np.arange(self.count)) << self.width
        if self.width:
            bits = np.unpackbits(self.low, count=self.count * self.width, bitorder="little").reshape(self.count, self.width)
            values |= bits.astype(np.int64) @ (1 << np.arange(self.width))
        return values
