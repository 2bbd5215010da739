"""A wavelet matrix over token ids, supporting access, rank and select queries without unpacking.

Based on Claude, Navarro and Ordóñez, "The wavelet matrix" (Information Systems 47, 2015). The first
bit plane holds each id's most significant bit. The ids are then stably partitioned on that bit,
zeros first, and the next plane holds the next bit in the new order. Equal ids end up contiguous.
"""

from collections.abc import Sequence

import numpy as np

_BLOCK_BITS = 512
_BLOCK_WORDS = _BLOCK_BITS // 64
# Row n has the first n bits of a block set.
_PREFIX_MASKS = np.packbits(
    np.tri(_BLOCK_BITS, k=-1, dtype=bool), 1, bitorder="little"
).view("<u8")


def build_planes(ids: np.ndarray, bit_width: int) -> list[bytes]:
    """Build the bit planes for ids below 2 ** bit_width, each zero-padded to a block boundary."""
    planes = []
    plane_bytes = (len(ids) // _BLOCK_BITS + 1) * _BLOCK_BITS // 8
    for bit in reversed(range(bit_width)):
        is_set = ids & (1 << bit) != 0
        planes.append(
            np.packbits(is_set, bitorder="little").tobytes().ljust(plane_bytes, b"\0")
        )
        ids = np.concatenate([ids.compress(~is_set), ids.compress(is_set)])
    return planes


class BitPlane:
    """A packed bit vector with a cumulative popcount for each block."""

    def __init__(self, packed: bytes, length: int):
        self.blocks = np.frombuffer(packed, "<u8").reshape(-1, _BLOCK_WORDS)
        popcounts = np.bitwise_count(self.blocks).sum(axis=1, dtype=np.int64)
        self.ones_before = np.cumsum(popcounts) - popcounts
        self.zeros = length - int(popcounts.sum())

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        block_indices, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        popcounts = np.bitwise_count(
            self.blocks[block_indices] & _PREFIX_MASKS[bit_offsets]
        )
        return self.ones_before[block_indices] + popcounts.sum(axis=1, dtype=np.int64)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of `bit` for each zero-based k in `ranks`."""
        block_starts = np.arange(len(self.blocks)) * _BLOCK_BITS
        block_ranks = self.ones_before if bit else block_starts - self.ones_before
        positions = block_starts[np.searchsorted(block_ranks, ranks, "right") - 1]
        step = _BLOCK_BITS
        while step := step // 2:
            n_ones = self.rank(positions + step)
            positions += step * (
                (n_ones if bit else positions + step - n_ones) <= ranks
            )
        return positions

    def descend(self, positions: np.ndarray, bits) -> np.ndarray:
        """Map positions holding the given bits to their positions in the next plane."""
        n_ones = self.rank(positions)
        return np.where(bits, self.zeros + n_ones, positions - n_ones)


class WaveletMatrix:
    """A sequence of `length` token ids, backed by the `planes` from `build_planes`."""

    def __init__(self, planes: Sequence[bytes], length: int):
        self.length = length
        self.planes = [BitPlane(packed, length) for packed in planes]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at the given positions."""
        ids = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.rank(positions + 1) - plane.rank(positions)
            ids = ids * 2 + bits
            positions = plane.descend(positions, bits)
        return ids

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of `token` in [start, end)."""
        return len(self._stretch(token, start, self.length if end is None else end))

    def occurrences(self, token: int) -> np.ndarray:
        """Return the positions of `token` in ascending order."""
        positions = np.array(self._stretch(token, 0, self.length), np.int64)
        for shift, plane in enumerate(reversed(self.planes)):
            bit = token >> shift & 1
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def unpack(self) -> np.ndarray:
        """Decode all ids by reversing the partitions; much faster than accessing every position."""
        ids = np.zeros(self.length, np.min_scalar_type((1 << len(self.planes)) - 1))
        for shift, plane in enumerate(reversed(self.planes)):
            bits = np.unpackbits(
                plane.blocks.view(np.uint8), count=self.length, bitorder="little"
            )
            is_set = bits.view(bool)
            partitioned_ids = ids
            ids = np.empty_like(ids)
            ids[np.flatnonzero(~is_set)] = partitioned_ids[: plane.zeros]
            ids[np.flatnonzero(is_set)] = partitioned_ids[plane.zeros :] | 1 << shift
        return ids

    def _stretch(self, token: int, start: int, end: int) -> range:
        """Map the occurrences of `token` in [start, end) to their range after the last partition."""
        if token >> len(self.planes):
            return range(0)
        bounds = np.array([start, end])
        for shift, plane in zip(reversed(range(len(self.planes))), self.planes):
            bounds = plane.descend(bounds, token >> shift & 1)
        return range(*bounds)
