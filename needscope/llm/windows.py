"""Vectorized sliding-window operations on arrays."""

import numpy as np

# The constants of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to pseudorandom 64-bit values using SplitMix64."""
    mixed = (values.astype(np.uint64) + np.uint64(1)) * np.uint64(_GOLDEN)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(_FIRST)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(_SECOND)
    return mixed ^ (mixed >> 31)


_MULTIPLIERS = mix64(np.arange(64)) | np.uint64(1)


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Combine each sliding window of ``window_size`` 64-bit hashes into one 64-bit hash."""
    for shift, multiplier in zip(_doubling_shifts(window_size), _MULTIPLIERS):
        combined = hashes[:-shift] * multiplier
        combined += hashes[shift:]
        hashes = combined
    return hashes


def window_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    for shift in _doubling_shifts(window_size):
        values = np.minimum(values[:-shift], values[shift:])
    return values


def duplicate_hash_mask(hashes: np.ndarray) -> np.ndarray:
    """Return a mask of all duplicated 64-bit hashes, with rare false positives that differ only in the low bits."""
    index_bits = len(hashes).bit_length()
    packed = np.sort(
        hashes >> index_bits << index_bits | np.arange(len(hashes), dtype=np.uint64)
    )
    indices = (packed & ((1 << index_bits) - 1)).view(np.int64)
    is_duplicate = (packed[1:] ^ packed[:-1]) >> index_bits == 0
    mask = np.zeros(len(hashes), bool)
    mask[indices[1:][is_duplicate]] = mask[indices[:-1][is_duplicate]] = True
    return mask


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the zero-padded little-endian 64-bit word at each byte offset from 0 to ``len(data)`` inclusive."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))


def true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each maximal run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def _doubling_shifts(window_size: int) -> list[int]:
    """Return the shifts that grow windows from 1 to ``window_size`` by repeatedly combining an array with itself."""
    return [
        min(1 << level, window_size - (1 << level))
        for level in range((window_size - 1).bit_length())
    ]
