"""Elias-Fano encoding of a non-decreasing sequence, with random access.

Given n values up to u, the low ``floor(log2(u / n))`` bits of each are stored verbatim. Value i then
sets bit ``i + (its high bits)`` of a bit vector. This takes under ``2 + log2(u / n)`` bits per value,
within about half a bit of the optimum. Reading value i is a *select* query for the i-th set bit. The
position of every 256th set bit is sampled, so only the bits between two samples are scanned.
"""

import struct
from dataclasses import dataclass
from typing import BinaryIO, Self

import numpy as np

_SAMPLE_INTERVAL = 256
# Header fields: value count, low bits per value, and bit vector size in bytes.
_HEADER = struct.Struct("<IBI")


@dataclass(frozen=True)
class EliasFano:
    """Compressed sequence of up to a billion non-decreasing unsigned 64-bit values."""

    count: int
    low_bits: int
    low: np.ndarray
    high: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> Self:
        values = np.asarray(values, np.uint64)
        if np.any(values[1:] < values[:-1]):
            raise ValueError("the values must not decrease")
        count = len(values)
        low_bits = max((int(values[-1]) // count).bit_length() - 1, 0) if count else 0
        low = (values[:, None] >> np.arange(low_bits, dtype=np.uint64) & 1).astype(
            np.uint8
        )
        positions = (values >> low_bits).astype(np.int64) + np.arange(count)
        high = np.zeros(positions.max(initial=-1) + 1, np.uint8)
        high[positions] = 1
        return cls(
            count,
            low_bits,
            np.packbits(low),
            np.packbits(high),
            positions[::_SAMPLE_INTERVAL].astype("<u4"),
        )

    @classmethod
    def read(cls, stream: BinaryIO) -> Self:
        count, low_bits, high_bytes = _HEADER.unpack(stream.read(_HEADER.size))
        low = np.frombuffer(stream.read(-(-count * low_bits // 8)), np.uint8)
        high = np.frombuffer(stream.read(high_bytes), np.uint8)
        samples = np.frombuffer(stream.read(4 * -(-count // _SAMPLE_INTERVAL)), "<u4")
        return cls(count, low_bits, low, high, samples)

    def to_bytes(self) -> bytes:
        header = _HEADER.pack(self.count, self.low_bits, len(self.high))
        return b"".join(
            [header, self.low.tobytes(), self.high.tobytes(), self.samples.tobytes()]
        )

    def between(self, start: int, stop: int) -> np.ndarray:
        """Decode only the values at indices ``[start, stop)``."""
        if not 0 <= start <= stop <= self.count:
            raise IndexError(
                f"there are no values {start} to {stop} among {self.count}"
            )
        if start == stop:
            return np.empty(0, np.uint64)
        high = (self._select(start, stop) - np.arange(start, stop)).astype(np.uint64)
        low = _unpack_bits(
            self.low, start * self.low_bits, stop * self.low_bits
        ).reshape(stop - start, self.low_bits)
        return high << self.low_bits | low @ (
            np.uint64(1) << np.arange(self.low_bits, dtype=np.uint64)
        )

    def _select(self, start: int, stop: int) -> np.ndarray:
        """Return the positions of the set bits with ranks ``[start, stop)``."""
        sample_idx, offset = divmod(start, _SAMPLE_INTERVAL)
        end_sample_idx = -(-stop // _SAMPLE_INTERVAL)
        start_bit = int(self.samples[sample_idx])
        end_bit = (
            int(self.samples[end_sample_idx])
            if end_sample_idx < len(self.samples)
            else 8 * len(self.high)
        )
        return (
            start_bit
            + np.flatnonzero(_unpack_bits(self.high, start_bit, end_bit))[
                offset : offset + stop - start
            ]
        )


def _unpack_bits(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    return np.unpackbits(packed[start // 8 : -(-stop // 8)])[start % 8 :][
        : stop - start
    ]
