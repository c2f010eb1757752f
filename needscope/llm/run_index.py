"""A run-length compressed Burrows-Wheeler transform (BWT) index over one shard of passages.

Based on Gagie, Navarro and Prezza, "Fully functional suffix trees and optimal text searching in BWT-runs bounded
space" (2020). Duplicate passages lengthen existing BWT runs without adding new ones, so the index grows
with the distinct content of a shard. Positions are byte offsets into the concatenated passages, with one
terminator after each passage.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from needscope.llm.windows import sliding_uint64


class RunIndex:
    """Index of BWT runs and the suffix array samples at their ends. The full suffix array is not stored."""

    def __init__(self, passages: Sequence[bytes]):
        self.lengths = np.array([len(passage) for passage in passages])
        self.terminators = np.cumsum(self.lengths + 1) - 1
        text = b"\0".join([*passages, b""])
        self.size = len(text)

        # Terminators are unique and sort first, so matches cannot cross passage boundaries.
        symbols = np.frombuffer(text, np.uint8).astype(np.int64) + len(passages)
        symbols[self.terminators] = np.arange(len(passages))
        suffixes = suffix_array(symbols)
        bwt = symbols[suffixes - 1]
        self.run_starts = np.flatnonzero(np.diff(bwt, prepend=-1))
        run_lengths = np.diff(self.run_starts, append=self.size)
        end_samples = (suffixes[self.run_starts + run_lengths - 1] - 1) % self.size

        # LF mapping: sorted by symbol, the runs are contiguous in the first column of the BWT matrix.
        run_order = np.argsort(bwt[self.run_starts], kind="stable")
        self._row_shifts = -self.run_starts
        self._row_shifts[run_order] += (
            np.cumsum(run_lengths[run_order]) - run_lengths[run_order]
        )
        self._previous_ends = np.empty_like(end_samples)
        self._previous_ends[run_order] = np.roll(end_samples[run_order], 1)
        start_samples = (suffixes[self.run_starts] - 1) % self.size
        self._head_matches = self._common_prefixes(
            text, start_samples, self._previous_ends
        )

    def matching_statistics(
        self,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Traverse all passages backwards through the index, one byte of each per step.

        Yields positions and, for each, the source position and length of its longest match among lexicographically
        smaller suffixes. Within a run, the previous match is extended by one byte. At the start of a run, matching
        restarts from the end sample of the previous run of the same byte.
        """
        rows = np.argsort(-self.lengths, kind="stable")
        active_counts = np.searchsorted(
            -self.lengths[rows], -np.arange(self.lengths.max())
        )
        positions = self.terminators[rows]
        sources = self.terminators[rows - 1]
        lengths = np.zeros_like(positions)
        row_to_run = np.repeat(
            np.arange(len(self.run_starts)), np.diff(self.run_starts, append=self.size)
        )
        for num_active in active_counts.tolist():
            rows = rows[:num_active]
            runs = row_to_run[rows]
            is_run_start = self.run_starts[runs] == rows
            positions = positions[:num_active] - 1
            sources = np.where(
                is_run_start, self._previous_ends[runs], sources[:num_active] - 1
            )
            lengths = np.where(
                is_run_start, self._head_matches[runs], lengths[:num_active] + 1
            )
            rows = rows + self._row_shifts[runs]
            yield positions, sources, lengths

    def seen_before(self, min_length: int) -> np.ndarray:
        """Return a mask of the positions whose ``min_length``-byte substring also starts at an earlier position."""
        all_positions = np.arange(self.size)
        parents = all_positions.copy()
        for positions, sources, lengths in self.matching_statistics():
            parents[positions] = np.where(lengths >= min_length, sources, positions)

        # Matches link all occurrences of a substring, but not in text order. Find each root, then its minimum position.
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        earliest = all_positions.copy()
        np.minimum.at(earliest, parents, all_positions)
        return earliest[parents] < all_positions

    def _common_prefixes(
        self, text: bytes, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        words = sliding_uint64(text)
        bytes_remaining = np.repeat(self.terminators, self.lengths + 1) - np.arange(
            self.size
        )
        max_lengths = np.minimum(bytes_remaining[left], bytes_remaining[right])
        lengths = np.zeros_like(max_lengths)
        pending = np.flatnonzero(max_lengths)
        offset = 0
        while len(pending):
            diff_bits = words[left[pending] + offset] ^ words[right[pending] + offset]
            lengths[pending] += (
                np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) // 8
            )
            offset += 8
            pending = pending[(diff_bits == 0) & (max_lengths[pending] > offset)]
        return np.minimum(lengths, max_lengths)


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of the suffixes in sorted order. The last symbol must be unique.

    Uses generalized prefix doubling: each round sorts by as many of the previous round's ranks as fit in one
    integer. If two ranks fit alongside the suffix's start position, that is packed into the key too, because
    ``sort`` is several times faster than ``argsort``.
    """
    size = len(symbols)
    starts = np.arange(size)
    ranks = symbols.astype(np.int64)
    prefix_length = 1
    start_bits = (size - 1).bit_length()
    while True:
        rank_bits = max(1, int(ranks.max()).bit_length())
        is_packed = 2 * rank_bits + start_bits <= 63
        ranks_per_key = (63 - is_packed * start_bits) // rank_bits
        keys = ranks.copy()
        for shift in range(prefix_length, prefix_length * ranks_per_key, prefix_length):
            keys <<= rank_bits
            keys[:-shift] |= ranks[shift:]
        if is_packed:
            keys <<= start_bits
            keys |= starts
            keys.sort()
            order = keys & ((1 << start_bits) - 1)
            keys >>= start_bits
        else:
            order = np.argsort(keys)
            keys = keys[order]
        is_new_key = keys[1:] != keys[:-1]
        if is_new_key.all():
            return order
        keys[0], keys[1:] = 0, is_new_key
        ranks[order] = np.cumsum(keys, out=keys)
        prefix_length *= ranks_per_key
