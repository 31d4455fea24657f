"""A wavelet matrix: a sequence of numbers as bit-planes that also answer where and how often a number occurs."""

from __future__ import annotations

import numpy as np


def _least_type(bits: int) -> type:
    return np.uint16 if bits <= 16 else np.uint32


class WaveletMatrix:
    """Numbers below ``2 ** bits`` in ``bits`` planes of one bit a number.

    The first plane has the highest bits in order. Each next plane has its bits in the order that results from moving the
    numbers with a 0 in the plane before ahead of those with a 1. Counts of ones at every 64th place make a rank one look
    at a table and one machine word.
    """

    def __init__(self, planes: np.ndarray, size: int):
        self.planes, self.size = planes, size  # 64-bit words by plane, lowest bit first
        ones = np.bitwise_count(planes).astype(np.int64)
        self.before = np.concatenate([np.zeros((len(planes), 1), np.int64), np.cumsum(ones, 1)], 1)
        self.zeros = size - self.before[:, -1]

    @classmethod
    def build(cls, values: np.ndarray, bits: int) -> WaveletMatrix:
        words = len(values) // 64 + 1
        planes = np.zeros((bits, words), np.uint64)
        values = values.astype(_least_type(bits))
        for level in range(bits):
            one = (values >> (bits - 1 - level) & 1).astype(bool)
            packed = np.packbits(one, bitorder="little")
            planes[level].view(np.uint8)[: len(packed)] = packed
            values = np.concatenate([values[~one], values[one]])
        return cls(planes, len(values))

    def to_bytes(self) -> bytes:
        return self.planes.astype("<u8").tobytes()

    @classmethod
    def from_bytes(cls, data, bits: int, size: int) -> WaveletMatrix:
        return cls(np.frombuffer(data, "<u8").reshape(bits, -1), size)

    def _bit(self, level: int, at: np.ndarray) -> np.ndarray:
        return (self.planes[level][at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(np.int64)

    def _ones(self, level: int, at: np.ndarray) -> np.ndarray:
        """The ones before each place."""
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[level][at >> 6] + np.bitwise_count(self.planes[level][at >> 6] & below)

    def access(self, at: np.ndarray) -> np.ndarray:
        """The numbers at places ``at``."""
        at, value = np.asarray(at, np.int64), np.zeros(len(at), np.int64)
        for level in range(len(self.planes)):
            one, ones = self._bit(level, at), self._ones(level, at)
            value = value << 1 | one
            at = np.where(one == 1, self.zeros[level] + ones, at - ones)
        return value

    def _range(self, value: int, stop: int) -> tuple[int, int]:
        """Where the occurrences of ``value`` among the first ``stop`` numbers end up below the last plane."""
        ends = np.array([0, stop])
        for level in range(len(self.planes)):
            ones = self._ones(level, ends)
            ends = self.zeros[level] + ones if value >> (len(self.planes) - 1 - level) & 1 else ends - ones
        return int(ends[0]), int(ends[1])

    def count(self, value: int, stop: int | None = None) -> int:
        """How often ``value`` occurs among the first ``stop`` numbers, or all."""
        if not 0 <= value < 1 << len(self.planes):
            return 0
        first, last = self._range(value, self.size if stop is None else stop)
        return last - first

    def find(self, value: int) -> np.ndarray:
        """The places of ``value``, ascending: its range below the last plane, traced back up plane by plane."""
        if not self.count(value):
            return np.zeros(0, np.int64)
        at = np.arange(*self._range(value, self.size))
        for level in reversed(range(len(self.planes))):
            one = value >> (len(self.planes) - 1 - level) & 1
            at = self._select(level, at - self.zeros[level] if one else at, one)
        return at

    def _select(self, level: int, rank: np.ndarray, one: int) -> np.ndarray:
        """The place of each ``rank``-th one or zero of a plane."""
        before = self.before[level] if one else np.arange(self.before.shape[1]) * 64 - self.before[level]
        word = np.searchsorted(before, rank, "right") - 1
        bits = self.planes[level][word] if one else ~self.planes[level][word]
        each = np.unpackbits(bits.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        return word * 64 + (each.cumsum(1) > (rank - before[word])[:, None]).argmax(1)

    def values(self) -> np.ndarray:
        """All numbers in order, put together from the last plane up."""
        out = np.zeros(self.size, _least_type(len(self.planes)))
        for level in reversed(range(len(self.planes))):
            one = np.unpackbits(self.planes[level].view(np.uint8), count=self.size, bitorder="little").astype(bool)
            above = np.empty_like(out)
            above[~one] = out[: self.zeros[level]]
            above[one] = out[self.zeros[level] :] | out.dtype.type(1 << (len(self.planes) - 1 - level))
            out = above
        return out
