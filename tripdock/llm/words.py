"""Vectorized word splitting and n-gram hashing for batches of texts."""

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import xxhash

_MULTIPLIER = 0x9E3779B97F4A7C15
_LANE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_LONG_WORD = 48


def _build_byte_classes(punctuation: int) -> bytes:
    ascii_bytes = [bytes([value]) for value in range(128)]
    classes = [
        0 if byte.isspace() else 1 if byte.isalnum() else punctuation
        for byte in ascii_bytes
    ]
    return bytes(classes + [1] * 128)


# Byte class tables for splitting text. A word is a run of bytes of the same class, and class 0
# marks separators. All non-ASCII characters are treated as letters.
ALPHANUMERIC = _build_byte_classes(punctuation=0)
NON_SPACE = _build_byte_classes(punctuation=1)
ALPHANUMERIC_OR_PUNCTUATION = _build_byte_classes(punctuation=2)


class WordBatch:
    """The words of a batch of texts, indexed as one flat sequence.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` contains the words from ``bounds[t]``
    to ``bounds[t + 1]`` (exclusive).
    """

    def __init__(self, texts: Sequence[bytes], byte_classes: bytes):
        self.data = b" ".join([b"", *texts, b" " * 8])
        classes = np.frombuffer(self.data.translate(byte_classes), np.uint8)
        transitions = np.flatnonzero(classes[1:] != classes[:-1]) + 1
        start_indices = np.flatnonzero(classes[transitions] != 0)
        self.starts = transitions[start_indices]
        self.ends = transitions[start_indices + 1]
        self.bounds = np.searchsorted(
            self.starts, lengths_to_offsets([len(text) + 1 for text in texts])
        )

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        lanes = byte_lanes(self.data)
        lengths = self.ends - self.starts
        hashes = mix64(lanes[self.starts] & _LANE_MASKS[np.minimum(lengths, 8)])
        long_words = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD, 8):
            remaining = lengths[long_words] - offset
            lane = (
                lanes[self.starts[long_words] + offset]
                & _LANE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[long_words] = mix64(hashes[long_words] ^ lane)
            long_words = long_words[remaining > 8]
        hashes[long_words] = [
            xxhash.xxh64_intdigest(self.excerpt(word, 1)) for word in long_words
        ]
        return hashes + lengths.view(np.uint64)

    def excerpt(self, start: int, n_words: int) -> bytes:
        """Return the text of a span of words, including the separators between them."""
        return (
            self.data[self.starts[start] : self.ends[start + n_words - 1]]
            if n_words
            else b""
        )

    def run_starts(self, length: int) -> np.ndarray:
        """Return the start index of each ``length``-word n-gram that lies within a single text."""
        end_text_indices = self.owners[length - 1 :]
        return np.flatnonzero(self.owners[: len(end_text_indices)] == end_text_indices)

    def run_hashes(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return a position-independent 64-bit rolling hash of each given n-gram."""
        prefix_sums, inverse_powers = self._polynomial
        return mix64(
            (prefix_sums[starts + lengths] - prefix_sums[starts])
            * inverse_powers[starts]
        )

    def winnow(
        self, window_size: int, ngram_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start indices of each sliding word window and of its minimum-hash n-gram.

        Ties go to the leftmost n-gram, so identical windows select the same relative position.
        """
        starts = np.arange(max(0, len(self) - ngram_size + 1))
        minima = self.run_hashes(starts, ngram_size) >> 32 << 32 | starts.view(
            np.uint64
        )
        covered, n_grams = 1, window_size - ngram_size + 1
        while covered < n_grams:
            step = min(covered, n_grams - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        window_starts = self.run_starts(window_size)
        return window_starts, (minima[window_starts] & 0xFFFFFFFF).view(np.int64)

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        powers, inverse_powers = (
            np.cumprod(np.full(len(self), base, np.uint64))
            for base in (_MULTIPLIER, pow(_MULTIPLIER, -1, 1 << 64))
        )
        return (
            np.cumulative_sum(self.hashes * powers, include_initial=True),
            inverse_powers,
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix uint64 values bijectively, so that each output bit depends on every input bit."""
    values = (values ^ values >> 32) * np.uint64(_MULTIPLIER)
    values ^= values >> 29
    values *= np.uint64(_MULTIPLIER)
    values ^= values >> 32
    return values


def byte_lanes(data: bytes) -> np.ndarray:
    """Return a view with one little-endian uint64 per byte offset, except the last seven."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by their total length."""
    return np.cumulative_sum(np.asarray(lengths, np.int64), include_initial=True)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_boundaries(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, followed by the row count."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)
