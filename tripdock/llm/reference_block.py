"""Relative Lempel-Ziv parsing of short passages against the reference block containing them."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripdock.llm.words import lengths_to_offsets, concat_ranges


class ReferenceBlock:
    """A word-level suffix array over passages whose words are separated by single spaces.

    ``has_duplicates`` flags passages that represent multiple identical copies and therefore match
    themselves in full.
    """

    def __init__(self, passages: pa.Array, has_duplicates: np.ndarray):
        words = pc.split_pattern(passages, " ")
        lengths = pc.list_value_length(words).to_numpy()
        self._bounds = lengths_to_offsets(lengths)
        self._owners = np.repeat(np.arange(len(passages)), lengths)
        self._left = self._bounds[1:][self._owners] - np.arange(self._bounds[-1])
        self._copied = has_duplicates[self._owners]

        # Prefix doubling: level h ranks the 2**h words at each position, up to the passage end.
        self._ranks = [
            words.flatten().dictionary_encode().indices.to_numpy().astype(np.int64)
        ]
        while (step := 1 << (len(self._ranks) - 1)) < lengths.max():
            ranks = self._ranks[-1]
            next_ranks = np.where(self._left > step, np.roll(ranks, -step) + 1, 0)
            self._ranks.append(
                np.unique(ranks << 32 | next_ranks, return_inverse=True)[1]
            )
        self._suffixes = np.argsort(self._ranks[-1])
        self._places = np.empty_like(self._suffixes)
        self._places[self._suffixes] = np.arange(len(self._suffixes))

    def duplicate_spans(self, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return passage indices, starts and ends of duplicate spans of at least ``window`` words.

        A greedy parse splits any repeat that crosses a factor boundary, so windows crossing each
        boundary are also checked. Passages must be shorter than two windows, which guarantees
        that the repeats in a passage overlap and form a single span.
        """
        starts, lengths = self._factors(window)
        range_starts = starts + np.maximum(1, lengths - window + 1)
        range_ends = starts + np.minimum(lengths, self._left[starts] - window + 1)
        crossing_starts = concat_ranges(
            range_starts, np.maximum(0, range_ends - range_starts)
        )
        starts = np.append(starts, crossing_starts)
        lengths = np.append(lengths, self._longest_match(crossing_starts))
        starts = starts[lengths >= window]
        lengths = lengths[lengths >= window]

        passage_ids = self._owners[starts]
        offsets = self._bounds[:-1]
        span_starts = self._bounds[1:].copy()
        span_ends = offsets.copy()
        np.minimum.at(span_starts, passage_ids, starts)
        np.maximum.at(span_ends, passage_ids, starts + lengths)
        matched_ids = np.flatnonzero(span_starts < span_ends)
        return (
            matched_ids,
            (span_starts - offsets)[matched_ids],
            (span_ends - offsets)[matched_ids],
        )

    def _factors(self, window: int) -> tuple[np.ndarray, np.ndarray]:
        """Greedily factorize all passages at once, until each has less than a full window left."""
        starts = []
        lengths = []
        cursors = self._bounds[:-1]
        while len(cursors):
            match_lengths = np.maximum(1, self._longest_match(cursors))
            starts.append(cursors)
            lengths.append(match_lengths)
            cursors = (cursors + match_lengths)[
                self._left[cursors] - match_lengths >= window
            ]
        return np.concatenate(starts), np.concatenate(lengths)

    def _longest_match(self, positions: np.ndarray) -> np.ndarray:
        """Return each position's longest match length in words, using its suffix array neighbours."""
        queries = np.tile(positions, 2)
        suffix_ranks = self._places[positions]
        neighbours = self._suffixes.take(
            np.append(suffix_ranks - 1, suffix_ranks + 1), mode="clip"
        )
        max_lcp = np.where(
            queries == neighbours,
            0,
            np.minimum(self._left[queries], self._left[neighbours]),
        )
        lcp = np.zeros(len(queries), np.int64)
        for level, ranks in reversed(list(enumerate(self._ranks))):
            is_match = ranks.take(queries + lcp, mode="clip") == ranks.take(
                neighbours + lcp, mode="clip"
            )
            lcp += (is_match & (lcp + (1 << level) <= max_lcp)) * (1 << level)
        match_lengths = lcp.reshape(2, -1).max(axis=0)
        return np.where(self._copied[positions], self._left[positions], match_lengths)
