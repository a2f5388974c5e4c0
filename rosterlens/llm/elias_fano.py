"""Rising sequences of integers in little memory, searchable as they are.

An Elias-Fano sequence keeps the low bits of each value packed side by side and
the high bits as steps in a bit vector, about ``2 + log2(largest / count)`` bits a
value. All operations take and give arrays. The data are plain byte buffers, so
a sequence read from a memory-mapped file needs no copy.
"""

from __future__ import annotations

import numpy as np

ONE = np.uint64(1)


class EliasFano:
    """A non-decreasing sequence of integers from 0 to 2**63 - 1."""

    def __init__(self, header: np.ndarray, low: np.ndarray, high: np.ndarray):
        self.header, self.low, self.high = header, low, high
        self.count, self.low_bits = header.tolist()
        ones = np.bitwise_count(high.view("<u8")).astype(np.int64)
        # Bits of either kind before each 64-bit word.
        self.before = {1: np.concatenate([[0], np.cumsum(ones)]), 0: np.concatenate([[0], np.cumsum(64 - ones)])}

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        n = len(values)
        low_bits = max(0, (int(values[-1]) // n).bit_length() - 1) if n else 0
        steps = (values >> low_bits) + np.arange(n)
        length = int(steps[-1]) + 2 if n else 1
        high = np.zeros(-(-length // 64) * 64, np.uint8)
        high[steps] = 1
        planes = [(values >> bit & 1).astype(np.uint8) for bit in range(low_bits)]
        low = np.packbits(np.stack(planes, axis=1).ravel(), bitorder="little") if planes else np.zeros(0, np.uint8)
        low = np.concatenate([low, np.zeros(9, np.uint8)])  # so that a whole word can be read at the end
        return cls(np.array([n, low_bits], np.int64), low, np.packbits(high, bitorder="little"))

    def buffers(self) -> list[np.ndarray]:
        """What the constructor takes."""
        return [self.header, self.low, self.high]

    def _select(self, bit: int, number: np.ndarray) -> np.ndarray:
        """Position of the ``number``-th bit (from 0) of that kind."""
        word = np.searchsorted(self.before[bit], number, side="right") - 1
        bits = self.high.view("<u8")[word]
        bits = bits if bit else ~bits
        left, at = number - self.before[bit][word], np.zeros(len(word), np.int64)
        for width in (32, 16, 8, 4, 2, 1):
            here = np.bitwise_count(bits & np.uint64((1 << width) - 1)).astype(np.int64)
            beyond = left >= here
            left = np.where(beyond, left - here, left)
            at += beyond * width
            bits = np.where(beyond, bits >> np.uint64(width), bits)
        return word * 64 + at

    def _low(self, position: np.ndarray) -> np.ndarray:
        if not self.low_bits:
            return np.zeros(len(position), np.int64)
        at = position * self.low_bits
        byte, shift = at >> 3, (at & 7).astype(np.uint64)
        words = np.ndarray(len(self.low) - 8, "<u8", self.low, strides=(1,))  # a word from every byte on
        found = words[byte] >> shift
        rest = self.low[byte + 8].astype(np.uint64) << (np.uint64(63) - shift) << ONE
        return ((found | rest) & np.uint64((1 << self.low_bits) - 1)).astype(np.int64)

    def values(self, position: np.ndarray) -> np.ndarray:
        """The values at these positions."""
        position = np.asarray(position, np.int64)
        return (self._select(1, position) - position) << self.low_bits | self._low(position)

    def successor(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Position of the first value that is not less than each wanted one, and whether it equals it."""
        wanted = np.asarray(wanted, np.int64)
        steps = int(self.before[0][-1])  # values share a step when their high bits are equal
        step = np.minimum(wanted >> self.low_bits, steps)
        inside = step < steps
        start = np.where(step > 0, self._select(0, np.maximum(np.minimum(step, steps) - 1, 0)) - step + 1, 0)
        end = np.where(inside, self._select(0, np.minimum(step, steps - 1)) - step, self.count)
        start, end = np.minimum(start, self.count), np.minimum(end, self.count)
        low, last = wanted & ((1 << self.low_bits) - 1), end.copy()
        active = np.flatnonzero(start < end)
        while len(active):
            middle = (start[active] + end[active]) >> 1
            less = self._low(middle) < low[active]
            start[active] = np.where(less, middle + 1, start[active])
            end[active] = np.where(less, end[active], middle)
            active = active[start[active] < end[active]]
        equal = start < last
        equal[equal] = self._low(start[equal]) == low[equal]
        return start, equal & inside
