"""b-bit MinHash signatures of word shingles, and join keys for a multi-index Hamming join.

A signature keeps b = 8 bits of each minimum (Li and König, 2010), and the distance between two signatures is the
number of slots in which they differ. By the pigeonhole principle, two signatures split into m chunks at a distance
below m(e + 1) have a chunk with at most e mismatches (Norouzi, Punjani and Fleet, 2012). Each chunk therefore gets
one key for every combination of e omitted slots, which guarantees that every such pair shares a key.
"""

from fractions import Fraction
from itertools import combinations, count
from math import exp, lgamma, log

import numpy as np
import xxhash

from needscope.llm.windows import mix64, window_hashes

# Maximum number of slots packed into a key's low bytes. The high bits hold the probe index.
_KEY_SLOTS = 6
_SHINGLE_BATCH_SIZE = 1024

# Chunks are sized to tolerate this multiple of the expected slot mismatch rate at the threshold.
_HEADROOM = 1.6


class SignatureScheme:
    """MinHash scheme for shingling texts, computing signatures and join keys, and comparing candidates.

    The signature uses enough chunks that a pair with similarity exactly ``threshold`` exceeds ``max_distance``
    with probability at most ``false_negative_rate``. That probability drops quickly for more similar pairs.
    """

    def __init__(
        self,
        shingle_words: int = 5,
        threshold: float = 0.8,
        chunk_errors: int = 1,
        false_negative_rate: float = 1e-5,
    ):
        if (
            shingle_words < 1
            or chunk_errors < 0
            or not 0 < threshold < 1
            or not 0 < false_negative_rate < 1
        ):
            raise ValueError(
                "Expected shingle_words >= 1, chunk_errors >= 0, and the two shares between 0 and 1"
            )
        self.shingle_words = shingle_words
        self.threshold = Fraction(str(threshold))
        slots_per_key = min(
            max(
                int((chunk_errors + 1) / (_HEADROOM * (1 - threshold))) - chunk_errors,
                1,
            ),
            _KEY_SLOTS,
        )
        self._width = chunk_width = slots_per_key + chunk_errors
        num_chunks = next(
            m
            for m in count(1)
            if _binomial_tail(m * chunk_width, m * (chunk_errors + 1), 1 - threshold)
            <= false_negative_rate
        )
        self.slots = num_chunks * chunk_width
        self.max_distance = num_chunks * (chunk_errors + 1) - 1

        slot_subsets = np.array(list(combinations(range(chunk_width), slots_per_key)))
        self._probes = (
            np.arange(0, self.slots, chunk_width)[:, None, None] + slot_subsets
        ).reshape(-1, slots_per_key)
        self._chunk_probes = np.arange(num_chunks) * len(slot_subsets)
        subset_masks = (1 << slot_subsets).sum(axis=1)
        subset_matches = (
            np.arange(1 << chunk_width)[:, None] & subset_masks == subset_masks
        )
        self._first_choice = np.where(
            subset_matches.any(axis=1), subset_matches.argmax(axis=1), len(self._probes)
        )
        self._multipliers = mix64(np.arange(self.slots)).astype(np.uint32) | np.uint32(
            1
        )

    def shingles(self, data: bytes) -> set[bytes]:
        """Return the distinct shingles of a UTF-8 text. Fewer than ``shingle_words`` words form a single shingle."""
        words = data.lower().split()
        return set(
            map(
                b" ".join,
                zip(
                    *(
                        words[offset:]
                        for offset in range(min(self.shingle_words, len(words)))
                    )
                ),
            )
        )

    def are_similar(self, left: set[bytes], right: set[bytes]) -> bool:
        """Check whether the Jaccard similarity of two shingle sets meets the threshold, using exact arithmetic."""
        intersection_size = len(left & right)
        union_size = len(left) + len(right) - intersection_size
        return (
            intersection_size > 0
            and intersection_size * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )

    def sign(self, data: bytes) -> tuple[int, bytes | None, bytes | None]:
        """Return the size, 128-bit digest and signature of a text's shingle set, or ``(0, None, None)`` if empty."""
        words = data.lower().split()
        if not words:
            return 0, None, None
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        hashes = np.sort(window_hashes(hashes, min(self.shingle_words, len(words))))
        hashes = hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])]
        hashes32 = (hashes >> 32).astype(np.uint32)[:, None] | np.uint32(1)
        minima = np.full(self.slots, 0xFFFFFFFF, np.uint32)
        for start in range(0, len(hashes32), _SHINGLE_BATCH_SIZE):
            np.minimum(
                minima,
                (hashes32[start : start + _SHINGLE_BATCH_SIZE] * self._multipliers).min(
                    axis=0
                ),
                out=minima,
            )
        signature = (minima * self._multipliers >> 24).astype(np.uint8)
        return (
            len(hashes),
            xxhash.xxh3_128_digest(hashes.tobytes()),
            signature.tobytes(),
        )

    def matrix(self, signatures: list[bytes]) -> np.ndarray:
        """Stack signatures into a matrix with one row per signature and one column per slot."""
        return np.frombuffer(b"".join(signatures), np.uint8).reshape(-1, self.slots)

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return each signature's join keys in ascending order, one per chunk and combination of omitted slots."""
        keys = np.tile(
            np.arange(len(self._probes)) << 8 * _KEY_SLOTS, (len(signatures), 1)
        )
        for byte_index, slots in enumerate(self._probes.T):
            keys |= signatures[:, slots].astype(np.int64) << 8 * byte_index
        return keys

    def close_under(
        self, key: int, signature: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """Return indices of ``candidates`` within ``max_distance`` whose lowest key shared with ``signature`` is ``key``.

        All signatures must have that key. Similar pairs share many keys, so using only the lowest deduplicates them.
        """
        slot_matches = candidates == signature
        match_indices = np.flatnonzero(
            slot_matches.view(np.uint8).sum(axis=1, dtype=np.uint16)
            >= self.slots - self.max_distance
        )
        if not len(match_indices):
            return match_indices
        chunk_masks = slot_matches[match_indices].reshape(
            len(match_indices), -1, self._width
        ) @ (1 << np.arange(self._width))
        return match_indices[
            (self._first_choice[chunk_masks] + self._chunk_probes).min(axis=1)
            == key >> 8 * _KEY_SLOTS
        ]


def _binomial_tail(trials: int, min_successes: int, probability: float) -> float:
    """Return the binomial probability of at least ``min_successes`` successes."""

    def pmf(successes: int) -> float:
        log_coefficient = (
            lgamma(trials + 1) - lgamma(successes + 1) - lgamma(trials - successes + 1)
        )
        return exp(
            log_coefficient
            + successes * log(probability)
            + (trials - successes) * log(1 - probability)
        )

    return sum(map(pmf, range(min_successes, trials + 1)))
