"""Wavelet matrix for storing the tokens of one shard."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np

from tripdock.llm.words import lengths_to_offsets

_BLOCK_BITS = 512
_LOW_BITS = np.array([(1 << n) - 1 for n in range(65)], np.uint64)
_CHUNK_SIZE = 1 << 16


class BitPlane:
    """A bit vector that supports rank and select using one counter per 512-bit block."""

    def __init__(self, packed: np.ndarray):
        self.packed = packed
        self._blocks = packed.view("<u8").reshape(-1, _BLOCK_BITS // 64)

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return lengths_to_offsets(np.bitwise_count(self._blocks).sum(axis=1))

    @property
    def n_ones(self) -> int:
        return int(self._ones_before[-1])

    def at(self, positions: np.ndarray) -> np.ndarray:
        return self.packed[positions >> 3] >> (positions & 7) & 1

    def rank(self, bit: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``bit`` before each position."""
        block, bit_offset = np.divmod(positions, _BLOCK_BITS)
        masks = _LOW_BITS[
            (bit_offset[:, None] - np.arange(0, _BLOCK_BITS, 64)).clip(0, 64)
        ]
        ones_in_block = np.bitwise_count(self._blocks[block] & masks).sum(
            axis=1, dtype=np.int64
        )
        ones = self._ones_before[block] + ones_in_block
        return np.where(bit, ones, positions - ones)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of ``bit`` with the given zero-based ranks."""
        ones = self._ones_before
        block_ranks = ones if bit else np.arange(len(ones)) * _BLOCK_BITS - ones
        positions = (np.searchsorted(block_ranks, ranks, "right") - 1) * _BLOCK_BITS
        step = _BLOCK_BITS
        while step := step // 2:
            positions += step * (self.rank(bit, positions + step) <= ranks)
        return positions


@dataclass(frozen=True)
class WaveletMatrix:
    """A token sequence stored as one bit plane per code bit, most significant bit first.

    After each plane, tokens are stably sorted by that plane's bit. A token's code is its index in
    ``alphabet``, which is ordered by descending frequency so that the upper planes compress well.
    """

    length: int
    alphabet: np.ndarray
    planes: list[BitPlane]

    @classmethod
    def of(cls, tokens: np.ndarray) -> Self:
        counts = np.zeros(int(tokens.max(initial=0)) + 1, np.int64)
        for chunk in _iter_chunk_slices(len(tokens)):
            counts += np.bincount(tokens[chunk], minlength=len(counts))
        frequency_order = np.argsort(-counts, kind="stable")
        alphabet = frequency_order[: np.count_nonzero(counts)].astype(np.uint32)
        codes = np.argsort(frequency_order).astype(np.min_scalar_type(len(alphabet)))[
            tokens
        ]
        planes = []
        for shift in reversed(range((len(alphabet) - 1).bit_length())):
            bits = np.zeros((len(codes) // _BLOCK_BITS + 1) * _BLOCK_BITS, bool)
            zeros, ones = [codes[:0]], []
            for chunk in _iter_chunk_slices(len(codes)):
                bits[chunk] = codes[chunk] & (1 << shift) != 0
                zeros.append(codes[chunk].compress(~bits[chunk]))
                ones.append(codes[chunk].compress(bits[chunk]))
            np.concatenate(zeros + ones, out=codes)
            planes.append(BitPlane(np.packbits(bits, bitorder="little")))
        return cls(len(tokens), alphabet, planes)

    def tokens(self) -> np.ndarray:
        """Decode the full sequence by inverting the sorts from the last plane to the first."""
        codes, merged = np.zeros(
            (2, self.length), np.min_scalar_type(len(self.alphabet))
        )
        for shift, plane in enumerate(reversed(self.planes)):
            cursors = [0, self._first_one(plane)]
            codes[cursors[1] :] |= 1 << shift
            bits = np.unpackbits(
                plane.packed, count=self.length, bitorder="little"
            ).view(bool)
            for chunk in _iter_chunk_slices(self.length):
                for bit, indices in enumerate(
                    map(np.flatnonzero, (~bits[chunk], bits[chunk]))
                ):
                    merged[chunk][indices] = codes[
                        cursors[bit] : cursors[bit] + len(indices)
                    ]
                    cursors[bit] += len(indices)
            codes, merged = merged, codes
        return self.alphabet[codes]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the tokens at the given positions, using one rank query per plane for each."""
        codes = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.at(positions)
            codes = codes << 1 | bits
            positions = plane.rank(bits, positions) + bits * self._first_one(plane)
        return self.alphabet[codes]

    def count(self, token: int) -> int:
        """Count a token's occurrences, using two rank queries per plane."""
        return len(self._final_range(token))

    def occurrences(self, token: int) -> np.ndarray:
        """Return a token's positions in ascending order, using one select per plane for each."""
        positions = np.array(self._final_range(token), np.int64)
        for plane, bit in reversed(self._path(token)):
            positions = plane.select(bit, positions - bit * self._first_one(plane))
        return positions

    def _final_range(self, token: int) -> range:
        """Return the contiguous range of the token's occurrences after the last sort."""
        bounds = np.array([0, self.length if token in self.alphabet else 0])
        for plane, bit in self._path(token):
            bounds = plane.rank(bit, bounds) + bit * self._first_one(plane)
        return range(*bounds)

    def _path(self, token: int) -> list[tuple[BitPlane, int]]:
        code = int(np.argmax(np.append(self.alphabet == token, True)))
        depth = len(self.planes)
        return [
            (plane, code >> (depth - level) & 1)
            for level, plane in enumerate(self.planes, 1)
        ]

    def _first_one(self, plane: BitPlane) -> int:
        return self.length - plane.n_ones


def _iter_chunk_slices(length: int) -> Iterator[slice]:
    return (
        slice(start, min(start + _CHUNK_SIZE, length))
        for start in range(0, length, _CHUNK_SIZE)
    )
