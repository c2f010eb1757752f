"""Similarity digests based on statistically improbable features.

Follows Roussev, "Data fingerprinting with similarity digests" (2010). Each 64-byte window is assigned an entropy
class, and classes that are rare in the corpus take precedence. A window is selected as a feature if it ranks
first in enough of the neighbourhoods that contain it. Selection depends only on nearby bytes, so features are
unaffected by edits elsewhere. Features are inserted into a sequence of Bloom filters in text order, and the
fingerprint is the base64 encoding of those filters.

Fingerprints and similarity scores are column expressions: they require no shuffle, leave other columns
unchanged, and return the same value for duplicate rows.
"""

import base64
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from needscope.llm.tasks import Rows, batch_by_weight, map_rows, encode_utf8
from needscope.llm.windows import window_minima

WINDOW_SIZE = 64
MIN_POPULARITY = 16
FILTER_BITS = 2048
FILTER_FEATURES = 160
BITS_PER_FEATURE = 5

# Entropy is scaled to classes 0-1000. Windows outside INFORMATIVE_CLASSES are padding or tables and rank last.
MAX_ENTROPY_CLASS = 1000
INFORMATIVE_CLASSES = range(101, 991)

# Overlap only counts beyond this many standard deviations above the expected overlap of unrelated filters.
_NOISE = 4.0
_SLICE_BYTES = 128 * 1024
_POSITION_BITS = 20
_NO_WINDOW = np.iinfo(np.int32).max

# _ENTROPY_STEPS[i] is the drop in a window's entropy, in 1/65,536 of a class, when a byte's count rises to i.
_COUNTS = np.arange(WINDOW_SIZE + 1)
_COUNT_LOG_TERMS = _COUNTS * np.log2(np.maximum(_COUNTS, 1))
_ENTROPY_STEPS = np.diff(
    np.rint(_COUNT_LOG_TERMS / _COUNT_LOG_TERMS[-1] * (MAX_ENTROPY_CLASS << 16)),
    prepend=0,
).astype(np.int32)


def fit_precedence(docs: DataFrame) -> list[int]:
    """Return the rank of each entropy class, rarest first, counted over all windows in the ``text`` column.

    Ties go to the lower class, so the ranking is also defined for an empty table. Store the ranks with the
    fingerprints: only fingerprints computed with the same ranks are comparable.
    """

    def count_entropy_classes(rows: Rows) -> Rows:
        counts = np.zeros(MAX_ENTROPY_CLASS + 1, np.int64)
        for _, classes, segments in _iter_classified_buffers(data for (data,) in rows):
            counts += np.bincount(
                np.concatenate([classes[span] for _, span, _ in segments]),
                minlength=len(counts),
            )
        return enumerate(counts.tolist())

    partial_counts = map_rows(
        docs.select(encode_utf8("text").alias("data")),
        count_entropy_classes,
        "entropy int, windows long",
    )
    totals = dict(partial_counts.groupBy("entropy").agg(F.sum("windows")).collect())
    order = sorted(
        range(MAX_ENTROPY_CLASS + 1),
        key=lambda entropy: (
            entropy not in INFORMATIVE_CLASSES,
            totals.get(entropy, 0),
        ),
    )
    return np.argsort(order).tolist()


def fingerprint(text: Column | str, precedence: Sequence[int]) -> Column:
    """Compute the similarity digest of a full text. It is about 4% of the text's size and at least one filter.

    Null or empty text yields an empty fingerprint. Text shorter than a window yields a single feature.
    """
    ranks = np.array(precedence, np.int32) << _POSITION_BITS

    @F.arrow_udf("string")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        features: list[dict[int, None]] = [{} for _ in range(len(texts))]
        for text_idx, hashes in _select_features(
            (data.as_py() for data in texts), ranks
        ):
            features[text_idx].update(dict.fromkeys(hashes))
        return pa.array(
            [_encode_bloom_filters(list(hashes)) for hashes in features], pa.string()
        )

    return compute_fingerprints(encode_utf8(text))


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the content overlap of two texts from their fingerprints, as a symmetric score from 0 to 1.

    Identical fingerprints score 1, even if both are empty. An empty fingerprint scores 0 against a non-empty
    one. Null is treated as empty.
    """

    @F.arrow_udf("double")
    def compute_similarities(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                _bloom_filter_similarity(a.as_py() or "", b.as_py() or "")
                for a, b in zip(left_batch, right_batch)
            ],
            pa.float64(),
        )

    return compute_similarities(left, right)


def entropy_classes(data: bytes) -> np.ndarray:
    """Compute the entropy class of each window of ``data`` incrementally, from the entering and leaving bytes."""
    values = np.frombuffer(data, np.uint8)
    entering_counts, leaving_counts = np.ones((2, len(values)), np.uint8)
    for lag in range(1, WINDOW_SIZE):
        matches = (values[lag:] == values[:-lag]).view(np.uint8)
        entering_counts[lag:] += matches
        leaving_counts[:-lag] += matches
    deltas = _ENTROPY_STEPS.take(entering_counts)
    deltas[WINDOW_SIZE:] -= _ENTROPY_STEPS.take(leaving_counts[:-WINDOW_SIZE])
    return MAX_ENTROPY_CLASS - (
        np.cumsum(deltas, dtype=np.int32)[WINDOW_SIZE - 1 :] >> 16
    )


def _iter_classified_buffers(
    texts: Iterable[bytes],
) -> Iterator[tuple[bytes, np.ndarray, list[tuple[int, slice, int]]]]:
    """Batch short texts and overlapping slices of long texts into buffers of bounded size.

    Yields each buffer with its entropy classes and segments. A segment holds the index of its text, the span of
    windows assigned to it, and its end offset in the buffer.
    """
    margin = WINDOW_SIZE - 1
    padded = (
        (text_idx, data.ljust(WINDOW_SIZE, b"\xff"))
        for text_idx, data in enumerate(texts)
        if data
    )
    slices = (
        (
            text_idx,
            min(start, margin),
            data[max(start - margin, 0) : start + _SLICE_BYTES + 2 * margin],
        )
        for text_idx, data in padded
        for start in range(0, len(data) - margin, _SLICE_BYTES)
    )
    for batch in batch_by_weight(
        slices, lambda text_slice: len(text_slice[-1]), _SLICE_BYTES
    ):
        segments, end = [], 0
        for text_idx, left_overlap, data in batch:
            first, end = end + left_overlap, end + len(data)
            segments.append(
                (text_idx, slice(first, min(first + _SLICE_BYTES, end - margin)), end)
            )
        buffer = b"".join(data for _, _, data in batch)
        yield buffer, entropy_classes(buffer), segments


def _select_features(
    texts: Iterable[bytes], ranks: np.ndarray
) -> Iterator[tuple[int, list[int]]]:
    """Yield the text index and feature hashes of each segment.

    A feature is a window that ranks first in at least ``MIN_POPULARITY`` neighbourhoods. Ties go to the
    leftmost window.
    """
    for buffer, classes, segments in _iter_classified_buffers(texts):
        keys = ranks.take(classes) | np.arange(len(classes), dtype=np.int32)
        for _, _, end in segments:
            keys[end - WINDOW_SIZE + 1 : end] = _NO_WINDOW
        minima = window_minima(
            np.pad(keys, WINDOW_SIZE - 1, constant_values=_NO_WINDOW), WINDOW_SIZE
        )
        run_bounds = np.flatnonzero(
            np.concatenate([[True], minima[1:] != minima[:-1], [True]])
        )
        feature_offsets = (
            minima[run_bounds[:-1][np.diff(run_bounds) >= MIN_POPULARITY]]
            & (1 << _POSITION_BITS) - 1
        )
        for text_idx, span, _ in segments:
            starts = feature_offsets[
                slice(
                    *feature_offsets.searchsorted(
                        np.array([span.start, span.stop], np.int32)
                    )
                )
            ].tolist()
            yield text_idx, [
                xxhash.xxh3_64_intdigest(buffer[start : start + WINDOW_SIZE])
                for start in starts
            ]


def _encode_bloom_filters(features: list[int]) -> str:
    shifts = np.arange(BITS_PER_FEATURE, dtype=np.uint64) * np.uint64(
        FILTER_BITS.bit_length() - 1
    )
    bits = np.zeros((-(-len(features) // FILTER_FEATURES), FILTER_BITS), bool)
    filter_indices = np.arange(len(features))[:, None] // FILTER_FEATURES
    bits[
        filter_indices, (np.array(features, np.uint64)[:, None] >> shifts) % FILTER_BITS
    ] = True
    return base64.b64encode(np.packbits(bits)).decode()


def _bloom_filter_similarity(left: str, right: str) -> float:
    """Average each filter's best above-chance overlap with a filter of the other digest, weighted by set bits."""
    if left == right or not left or not right:
        return float(left == right)
    filters_a, filters_b = (
        np.frombuffer(base64.b64decode(digest), np.uint64).reshape(
            -1, FILTER_BITS // 64
        )
        for digest in sorted((left, right), key=lambda digest: (len(digest), digest))
    )
    popcounts_a, popcounts_b = (
        np.bitwise_count(filters).sum(axis=1, dtype=float)
        for filters in (filters_a, filters_b)
    )
    density = popcounts_b / FILTER_BITS
    weighted_sum_a = 0.0
    best_scores_b = np.zeros(len(filters_b))
    for filter_a, popcount in zip(filters_a, popcounts_a.tolist()):
        threshold = popcount * density + _NOISE * np.sqrt(
            popcount * (1 - popcount / FILTER_BITS) * density * (1 - density)
        )
        excess = np.bitwise_count(filters_b & filter_a).sum(axis=1) - threshold
        if (is_match := excess > 0).any():
            excess = excess[is_match]
            threshold = threshold[is_match]
            weighted_sum_a += popcount * (excess / (popcount - threshold)).max()
            best_scores_b[is_match] = np.maximum(
                best_scores_b[is_match], excess / (popcounts_b[is_match] - threshold)
            )
    return min(
        float(
            (weighted_sum_a + best_scores_b @ popcounts_b)
            / (popcounts_a.sum() + popcounts_b.sum())
        ),
        1.0,
    )
