"""Elias-Fano codes of ascending numbers.

``n`` ascending numbers below ``u`` take about ``n * (2 + log2(u / n))`` bits:
the low bits of each are packed side by side, the high bits are a bit vector
with one set bit per number.  A directory of set-bit counts per 512 bits
finds the i-th number without decoding the others.
"""

from __future__ import annotations

import struct

import numpy as np

BLOCK_BITS = 512
_HEADER = struct.Struct("<QQB")


def encode(values: np.ndarray) -> bytes:
    """The code of ``values``, ascending numbers from 0."""
    values = np.asarray(values, np.uint64)
    n, top = len(values), int(values[-1]) if len(values) else 0
    low_bits = max(0, (top // n).bit_length() - 1) if n else 0
    shifts = np.arange(low_bits, dtype=np.uint64)
    low = ((values[:, None] >> shifts) & np.uint64(1)).astype(np.uint8)
    high = np.zeros((top >> low_bits) + n, np.uint8)
    high[(values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)] = 1
    return _HEADER.pack(n, len(high), low_bits) + np.packbits(low, bitorder="little").tobytes() + np.packbits(high, bitorder="little").tobytes()


class EliasFano:
    """Reads a code: ``select(i)`` for one number, ``all()`` for every number."""

    def __init__(self, code: bytes):
        self.n, self.high_len, self.low_bits = _HEADER.unpack_from(code)
        low_bytes = (self.n * self.low_bits + 7) // 8
        body = np.frombuffer(code, np.uint8, offset=_HEADER.size)
        self.low, self.high = body[:low_bytes], body[low_bytes:]
        ones = np.bitwise_count(self.high)
        starts = np.arange(0, max(1, len(ones)), BLOCK_BITS // 8)
        per_block = np.add.reduceat(ones, starts, dtype=np.uint32) if len(ones) else np.zeros(1, np.uint32)
        self.before = np.concatenate([[0], np.cumsum(per_block)]).astype(np.uint32)

    def _bits(self, packed: np.ndarray, start: int, stop: int) -> np.ndarray:
        bits = np.unpackbits(packed[start // 8 : (stop + 7) // 8], bitorder="little")
        return bits[start % 8 : start % 8 + stop - start]

    def select(self, i: int) -> int:
        """The i-th number, from 0."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        block = int(np.searchsorted(self.before, i, side="right")) - 1
        bits = self._bits(self.high, block * BLOCK_BITS, min((block + 1) * BLOCK_BITS, len(self.high) * 8))
        at = block * BLOCK_BITS + int(np.flatnonzero(bits)[i - int(self.before[block])])
        low = self._bits(self.low, i * self.low_bits, (i + 1) * self.low_bits)
        return (at - i << self.low_bits) | int(sum(int(b) << k for k, b in enumerate(low)))

    def all(self) -> np.ndarray:
        high = np.flatnonzero(np.unpackbits(self.high, bitorder="little")) - np.arange(self.n)
        low = self._bits(self.low, 0, self.n * self.low_bits).reshape(self.n, self.low_bits).astype(np.int64)
        return (high << self.low_bits) + low @ (1 << np.arange(self.low_bits, dtype=np.int64))
