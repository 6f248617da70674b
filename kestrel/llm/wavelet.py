"""A wavelet matrix over token ids: one bit plane per id bit, with rank samples.

The matrix stands in for the sequence itself.  It gives the token at a place,
counts a token's occurrences before a place and finds its k-th occurrence, all
from the bytes of the file and in time that depends on the number of planes.
"""

from __future__ import annotations

import struct

import numpy as np

BLOCK = 512
"""Bits between two stored rank samples."""

_HEAD = struct.Struct("<4sQI")
_MAGIC = b"WVM1"


class WaveletMatrix:
    def __init__(self, size: int, planes: list[tuple[int, np.ndarray, np.ndarray]]) -> None:
        self.size = size
        self._planes = planes
        """Highest bit first: zero bits in the plane, its bytes, ones before each block."""

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        seq = np.asarray(ids)
        seq = seq.astype(np.uint16 if not len(seq) or seq.max() < 1 << 16 else np.uint32)
        planes = []
        for p in reversed(range(int(seq.max()).bit_length() if len(seq) else 0)):
            ones = (seq & seq.dtype.type(1 << p)) != 0
            bits = np.zeros(-(-len(seq) // BLOCK) * BLOCK // 8, dtype=np.uint8)
            packed = np.packbits(ones, bitorder="little")
            bits[:len(packed)] = packed
            per_block = np.bitwise_count(bits.view(np.uint64)).reshape(-1, BLOCK // 64).sum(1)
            before = np.concatenate([[0], np.cumsum(per_block)]).astype(np.uint32)
            planes.append((len(seq) - int(before[-1]), bits, before))
            # Taking by place is faster than by mask where ones and zeros follow each other without order.
            seq = np.concatenate([seq.take(np.flatnonzero(~ones)), seq.take(np.flatnonzero(ones))])
        return cls(len(seq), planes)

    def to_bytes(self) -> bytes:
        parts = [_HEAD.pack(_MAGIC, self.size, len(self._planes))]
        for zeros, bits, before in self._planes:
            parts += [struct.pack("<Q", zeros), bits.tobytes(), before.tobytes()]
        return b"".join(parts)

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        magic, size, n_planes = _HEAD.unpack_from(data)
        if magic != _MAGIC:
            raise ValueError("not a wavelet matrix")
        blocks, at, planes = -(-size // BLOCK), _HEAD.size, []
        for _ in range(n_planes):
            zeros, = struct.unpack_from("<Q", data, at)
            bits = np.frombuffer(data, np.uint8, blocks * BLOCK // 8, at + 8)
            before = np.frombuffer(data, np.uint32, blocks + 1, at + 8 + len(bits))
            planes.append((zeros, bits, before))
            at += 8 + len(bits) + before.nbytes
        return cls(size, planes)

    def tokens(self) -> np.ndarray:
        """The whole sequence."""
        seq = np.zeros(self.size, dtype=np.uint32 if len(self._planes) > 16 else np.uint16)
        for p, (zeros, bits, _) in enumerate(reversed(self._planes)):
            ones = np.unpackbits(bits, count=self.size, bitorder="little").astype(bool)
            above = np.empty_like(seq)
            above[~ones] = seq[:zeros]
            above[ones] = seq[zeros:] | (1 << p)
            seq = above
        return seq

    def _ones_before(self, plane: int, i: int) -> int:
        _, bits, before = self._planes[plane]
        block = i // BLOCK
        inside = np.unpackbits(bits[block * BLOCK // 8:(i + 7) // 8], bitorder="little")
        return int(before[block]) + int(inside[:i - block * BLOCK].sum())

    def _find(self, plane: int, bit: int, k: int) -> int:
        """Place of the k-th one or zero of a plane, counted from 0."""
        _, bits, before = self._planes[plane]
        upto = before if bit else np.arange(len(before), dtype=np.int64) * BLOCK - before
        block = int(np.searchsorted(upto, k, side="right")) - 1
        inside = np.unpackbits(bits[block * BLOCK // 8:(block + 1) * BLOCK // 8], bitorder="little")
        return block * BLOCK + int(np.flatnonzero(inside == bit)[k - int(upto[block])])

    def access(self, i: int) -> int:
        """The token at place ``i``."""
        if not 0 <= i < self.size:
            raise IndexError(i)
        token = 0
        for p, (zeros, bits, _) in enumerate(self._planes):
            one, ones = int(bits[i // 8] >> (i % 8) & 1), self._ones_before(p, i)
            token = token << 1 | one
            i = zeros + ones if one else i - ones
        return token

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the token's occurrences before ``end`` lie below the last plane."""
        if token < 0 or token >> len(self._planes):
            return 0, 0
        first, last = 0, end
        for p, (zeros, _, _) in enumerate(self._planes):
            a, b = self._ones_before(p, first), self._ones_before(p, last)
            one = token >> (len(self._planes) - 1 - p) & 1
            first, last = (zeros + a, zeros + b) if one else (first - a, last - b)
        return first, last

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of ``token`` before place ``end`` (default: in all)."""
        first, last = self._range(token, self.size if end is None else min(end, self.size))
        return last - first

    def locate(self, token: int, k: int) -> int:
        """Place of the token's k-th occurrence, counted from 0."""
        first, last = self._range(token, self.size)
        if not 0 <= k < last - first:
            raise IndexError(k)
        at = first + k
        for p in reversed(range(len(self._planes))):
            one = token >> (len(self._planes) - 1 - p) & 1
            at = self._find(p, one, at - self._planes[p][0] if one else at)
        return at
