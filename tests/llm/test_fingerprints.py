"""Test similarity digests against a brute-force reference, and their similarity scores after text edits."""

import base64
import random
from collections import Counter
from math import log2

import numpy as np
import pytest
import xxhash

from needscope.llm import fingerprints
from needscope.llm.fingerprints import (
    entropy_classes,
    fingerprint,
    fit_precedence,
    fingerprint_similarity,
)
from needscope.runtime import create_small_dataframe
from tests.llm.corpora import documents, generate_text


def brute_force_fingerprint(text: str | None, precedence: list[int]) -> str:
    if not text:
        return ""
    data = text.encode().ljust(64, b"\xff")
    ranks = [
        (precedence[entropy], offset)
        for offset, entropy in enumerate(entropy_classes(data))
    ]
    popularity = Counter(
        min(ranks[max(end - 64, 0) : end])[1] for end in range(1, len(ranks) + 64)
    )
    selected_windows = [
        data[offset : offset + 64]
        for offset in sorted(popularity)
        if popularity[offset] >= 16
    ]
    features = list(dict.fromkeys(map(xxhash.xxh3_64_intdigest, selected_windows)))
    bloom_filters = np.zeros((-(-len(features) // 160), 2048), bool)
    for i, feature in enumerate(features):
        bloom_filters[
            i // 160, [feature >> 11 * hash_index & 2047 for hash_index in range(5)]
        ] = True
    return base64.b64encode(np.packbits(bloom_filters)).decode()


def test_rolling_entropy_matches_per_window_entropy():
    data = generate_text(random.Random(0), 100).encode() + b"a" * 70 + bytes(range(256))
    probabilities = [
        [count / 64 for count in Counter(data[i : i + 64]).values()]
        for i in range(len(data) - 63)
    ]
    expected = [
        -sum(p * log2(p) for p in window) / 6 * 1000 for window in probabilities
    ]
    assert entropy_classes(data).tolist() == pytest.approx(expected, abs=1.001)


def test_fingerprints_match_brute_force_and_rare_classes_rank_first(spark):
    rng = random.Random(1)
    texts = [None, "", "x", "é" * 32, "ab" * 500, generate_text(rng, 20_000)]
    texts += [generate_text(rng, n) for n in range(5, 60, 5)]
    docs = documents(spark, list(enumerate(texts + texts[-2:]))).selectExpr(
        "*", "'mine' AS data"
    )
    precedence = fit_precedence(docs)
    for text, actual in docs.select("text", fingerprint("text", precedence)).collect():
        assert actual == brute_force_fingerprint(text, precedence)

    padded = [
        row.text.encode().ljust(64, b"\xff") for row in docs.collect() if row.text
    ]
    counts = Counter(
        entropy for data in padded for entropy in entropy_classes(data).tolist()
    )
    by_rank = [
        counts[entropy]
        for entropy in sorted(
            fingerprints.INFORMATIVE_CLASSES, key=precedence.__getitem__
        )
    ]
    assert by_rank == sorted(by_rank)


def test_similarity_reflects_text_overlap(spark):
    rng = random.Random(2)
    text = generate_text(rng, 6000)
    other_text = generate_text(rng, 6000)
    cases = [
        (text, text, 1.0, 1.0),
        (text, text[:20_000] + " inserted " + text[20_000:], 0.95, 1.0),
        (text, text[: len(text) // 2] + other_text[: len(text) // 2], 0.4, 0.6),
        (text[:2000], text[:1000] + other_text[:1000], 0.3, 0.65),
        (text, other_text, 0.0, 0.02),
        (text, "tiny", 0.0, 0.0),
        (text, None, 0.0, 0.0),
        (None, "", 1.0, 1.0),
    ]
    precedence = fit_precedence(documents(spark, [(1, text), (2, other_text)]))
    left = fingerprint("a", precedence)
    right = fingerprint("b", precedence)
    pairs = create_small_dataframe(
        spark, cases, "a string, b string, low double, high double"
    )
    scores = pairs.select(
        "low",
        "high",
        fingerprint_similarity(left, right),
        fingerprint_similarity(right, left),
    )
    for low, high, forward, backward in scores.collect():
        assert low <= forward == backward <= high


def test_precedence_ranks_every_class_on_empty_input(spark):
    docs = documents(spark, [])
    precedence = fit_precedence(docs)
    assert sorted(precedence) == list(range(1001))
    assert docs.select(fingerprint("text", precedence)).collect() == []
