"""Succinct integer sequences with zero-copy, vectorized random access.

Each serialized structure encodes its own length, so several can be concatenated in one memory-mapped file.
"""

from __future__ import annotations

import struct

import numpy as np

_PACKED_HEADER = struct.Struct("<QB")
# A value must fit in a single byte-aligned 64-bit load.
_MAX_WIDTH = 56
_SAMPLE_STEP = 256
# Small enough for the intermediate arrays to fit in the CPU cache.
_VARINTS_PER_BATCH = 1 << 15


class PackedInts:
    """Bit-packed non-negative integers, stored as the count, the fixed bit width, then the values, LSB first."""

    def __init__(self, buffer: memoryview):
        self.size, self.width = _PACKED_HEADER.unpack_from(buffer)
        num_loads = (self.size * self.width + 7) // 8 + 1
        self._loads = np.ndarray(
            num_loads, "<i8", buffer, _PACKED_HEADER.size, strides=(1,)
        )
        self.nbytes = _PACKED_HEADER.size + num_loads + 7
        self.bytes = np.frombuffer(buffer[_PACKED_HEADER.size : self.nbytes], np.uint8)

    @staticmethod
    def encode(values: np.ndarray, width: int | None = None) -> bytes:
        """Pack the low ``width`` bits of each value. ``width`` defaults to the bit length of the largest value."""
        width = int(values.max(initial=0)).bit_length() if width is None else width
        if width > _MAX_WIDTH:
            raise ValueError(f"values may have {_MAX_WIDTH} bits at most")
        if values.dtype != bool:
            octets = values.astype("<u8").view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(
                octets[:, : (width + 7) // 8].ravel(), bitorder="little"
            )
            values = bits.reshape(len(octets), (width + 7) // 8 * 8)[:, :width]
        bits = np.packbits(values, bitorder="little").tobytes() if width else b""
        return _PACKED_HEADER.pack(len(values), width) + bits + bytes(8)

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        bit_offsets = positions * self.width
        return (self._loads[bit_offsets >> 3] >> (bit_offsets & 7)) & (
            (1 << self.width) - 1
        )


def read_structures(buffer: memoryview, *structure_types: type) -> list:
    """Read consecutive structures of the given types from ``buffer``."""
    structures = []
    for structure_type in structure_types:
        structures.append(structure_type(buffer))
        buffer = buffer[structures[-1].nbytes :]
    return structures


class EliasFano:
    """A non-decreasing sequence of n values up to u, encoded in about 2 + log2(u / n) bits per value.

    The low bits of each value are stored verbatim. The high bits are unary coded: value i sets bit ``high + i`` of a
    bit vector. The position of every 256th one and zero is sampled, so a select query (finding the k-th one or zero)
    decodes only the range between the samples that enclose the requested ranks.
    """

    def __init__(self, buffer: memoryview):
        parts = read_structures(buffer, *[PackedInts] * 4)
        self._low, self._high, *self._samples = parts
        self.size = self._low.size
        self.nbytes = sum(part.nbytes for part in parts)

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        """Encode non-decreasing ``values``, interpreted as unsigned 64-bit integers."""
        values = values.astype(np.uint64)
        if (values[1:] < values[:-1]).any():
            raise ValueError("the values must not decrease")
        max_value = int(values.max(initial=0))
        width = min(
            max((max_value // max(len(values), 1)).bit_length() - 1, 0), _MAX_WIDTH
        )
        # Add a sentinel zero at each end so that every run of equal high parts is delimited by zeros.
        high = np.zeros(len(values) + (max_value >> width) + 2, dtype=bool)
        high[(values >> width).astype(np.int64) + np.arange(1, len(values) + 1)] = True
        samples = [
            np.append(np.flatnonzero(high == bit)[::_SAMPLE_STEP], len(high))
            for bit in (False, True)
        ]
        pack = PackedInts.encode
        return b"".join([pack(values, width), pack(high, 1), *map(pack, samples)])

    def _select(self, bit: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of ``bit`` with the given zero-based ``ranks``."""
        if not ranks.size:
            return ranks
        first_sample = ranks.min() // _SAMPLE_STEP
        last_sample = ranks.max() // _SAMPLE_STEP
        start, end = self._samples[bit][np.array([first_sample, last_sample + 1])]
        bits = np.unpackbits(
            self._high.bytes[start >> 3 : (end + 7) >> 3], bitorder="little"
        )[start & 7 :].view(bool)
        return (
            np.flatnonzero(bits if bit else ~bits)[ranks - first_sample * _SAMPLE_STEP]
            + start
        )

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._select(True, positions) - positions - 1
        ) << self._low.width | self._low[positions]

    def successors(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position of the first value >= each target (``size`` if none), and an exact-match mask."""
        width = self._low.width
        max_high = self._high.size - self.size - 2
        high = np.minimum(targets >> width, max_high)
        low = targets - (high << width)
        zero_ranks = np.stack([high, high + 1])
        positions, ends = self._select(False, zero_ranks) - zero_ranks
        active = np.flatnonzero(positions < ends)
        left = positions[active]
        right = ends[active]
        target_low = low[active]
        while len(active):
            middle = (left + right) >> 1
            is_below = self._low[middle] < target_low
            left = np.where(is_below, middle + 1, left)
            right = np.where(is_below, right, middle)
            positions[active] = left
            remaining = np.flatnonzero(left < right)
            active = active[remaining]
            left = left[remaining]
            right = right[remaining]
            target_low = target_low[remaining]
        return positions, (positions < ends) & (self._low[positions] == low)


def to_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode non-negative integers as LEB128 varints, and return the bytes and each value's end offset."""
    max_bytes = max(-(-int(values.max(initial=0)).bit_length() // 7), 1)
    chunks = [np.empty(0, np.uint8)]
    for start in range(0, len(values), _VARINTS_PER_BATCH):
        remaining = values[start : start + _VARINTS_PER_BATCH]
        octets = np.empty((len(remaining), max_bytes), np.uint8)
        is_used = np.empty((len(remaining), max_bytes), bool)
        has_more = True
        for byte_index in range(max_bytes):
            is_used[:, byte_index], has_more = has_more, remaining > 127
            octets[:, byte_index], remaining = (
                remaining.astype(np.uint8) | has_more * np.uint8(128),
                remaining >> 7,
            )
        chunks.append(octets.take(np.flatnonzero(is_used)))
    data = np.concatenate(chunks)
    return data, np.flatnonzero(data < 128) + 1


def from_varints(data: np.ndarray) -> np.ndarray:
    """Decode the bytes produced by :func:`to_varints`."""
    last_byte_offsets = np.flatnonzero(data < 128)
    values = data.take(last_byte_offsets).astype(np.int64)
    for start in range(0, len(values), _VARINTS_PER_BATCH):
        offsets = last_byte_offsets[start : start + _VARINTS_PER_BATCH] - 1
        active = np.arange(start, start + len(offsets))
        while len(active):
            # Offset -1 wraps to the final byte, which has no continuation bit, so the first value also terminates.
            octets = data.take(offsets)
            continued = np.flatnonzero(octets > 127)
            active = active[continued]
            offsets = offsets[continued] - 1
            values[active] = values[active] << 7 | octets.take(continued) & 127
    return values
