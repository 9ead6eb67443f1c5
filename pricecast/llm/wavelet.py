"""Wavelet matrix: a sequence of small integers as bit planes that answer queries."""
from __future__ import annotations

import json
import struct

import numpy as np
import zstandard

MAGIC = b"WAVM"
BLOCK_BITS = 512


class WaveletMatrix:
    """Bit planes of a sequence, highest bit first.

    Each plane holds one bit of every value, in the order that results from
    sorting stably by the planes before it (zeros first). Bit counts before every
    block of a plane make counting a prefix cheap.
    """

    def __init__(self, n: int, planes: list[np.ndarray]):
        self.n = n
        self.planes = planes  # packed bits
        self.zeros: list[int] = []
        self.before: list[np.ndarray] = []
        for plane in planes:
            counts = np.add.reduceat(np.bitwise_count(plane), np.arange(0, len(plane), BLOCK_BITS // 8), dtype=np.int64) if n else np.zeros(0, np.int64)
            self.before.append(np.concatenate([[0], np.cumsum(counts)]))
            self.zeros.append(n - int(self.before[-1][-1]))

    @classmethod
    def build(cls, values: np.ndarray) -> WaveletMatrix:
        values = values.astype(np.uint16 if not len(values) or values.max() < 1 << 16 else np.uint32)
        planes = []
        for bit in reversed(range(int(values.max()).bit_length() if len(values) else 0)):
            ones = (values >> values.dtype.type(bit) & values.dtype.type(1)).astype(bool)
            planes.append(np.packbits(ones))
            values = np.concatenate([values.compress(~ones), values.compress(ones)])
        return cls(len(values), planes)

    def values(self) -> np.ndarray:
        """The whole sequence."""
        out = np.zeros(self.n, dtype=np.uint16 if len(self.planes) <= 16 else np.uint32)
        for bit, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros))):
            ones = np.unpackbits(plane, count=self.n).astype(bool)
            back = np.empty_like(out)
            back[np.flatnonzero(~ones)] = out[:zeros]
            back[np.flatnonzero(ones)] = out[zeros:] | out.dtype.type(1 << bit)
            out = back
        return out

    def _bit(self, level: int, at: int) -> int:
        return int(self.planes[level][at >> 3]) >> (7 - (at & 7)) & 1

    def _ones(self, level: int, end: int) -> int:
        """Ones of a plane before position ``end``."""
        block = end // BLOCK_BITS
        part = self.planes[level][block * BLOCK_BITS // 8:(end + 7) // 8]
        count = int(self.before[level][block]) + int(np.bitwise_count(part).sum())
        if end & 7:
            count -= (int(part[-1]) & (0xFF >> (end & 7))).bit_count()
        return count

    def __getitem__(self, at: int) -> int:
        """The value at a position."""
        if not 0 <= at < self.n:
            raise IndexError(at)
        value = 0
        for level in range(len(self.planes)):
            bit, ones = self._bit(level, at), self._ones(level, at)
            at = self.zeros[level] + ones if bit else at - ones
            value = value << 1 | bit
        return value

    def _range(self, value: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``value`` before ``end`` lie below the last plane."""
        start = 0
        for level in range(len(self.planes)):
            first, last = self._ones(level, start), self._ones(level, end)
            if value >> (len(self.planes) - 1 - level) & 1:
                start, end = self.zeros[level] + first, self.zeros[level] + last
            else:
                start, end = start - first, end - last
        return start, end

    def count(self, value: int, end: int | None = None) -> int:
        """Occurrences of ``value`` before position ``end``."""
        if value < 0 or value >> len(self.planes):
            return 0
        start, stop = self._range(value, self.n if end is None else end)
        return stop - start

    def find(self, value: int, k: int) -> int:
        """Position of the ``k``-th occurrence of ``value``, from 0."""
        if not 0 <= k < self.count(value):
            raise IndexError(k)
        low, high = 0, self.n - 1
        while low < high:
            middle = (low + high) // 2
            low, high = (low, middle) if self.count(value, middle + 1) > k else (middle + 1, high)
        return low

    def to_bytes(self, about: dict) -> bytes:
        """File content: magic, header length, JSON header with ``about``, then each plane as a Zstandard frame."""
        frames = [zstandard.compress(p.tobytes(), 1) for p in self.planes]
        header = zstandard.compress(json.dumps({"n": self.n, "frames": [len(f) for f in frames], "about": about}).encode())
        return MAGIC + struct.pack("<I", len(header)) + header + b"".join(frames)

    @classmethod
    def from_bytes(cls, data: bytes) -> tuple[WaveletMatrix, dict]:
        if data[:4] != MAGIC:
            raise ValueError("not a wavelet matrix file")
        at = 8 + struct.unpack("<I", data[4:8])[0]
        header = json.loads(zstandard.decompress(data[8:at]))
        planes = []
        for size in header["frames"]:
            planes.append(np.frombuffer(zstandard.decompress(data[at:at + size]), dtype=np.uint8))
            at += size
        return cls(header["n"], planes), header["about"]
