"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
import string
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from needscope.llm.components import connected_components
from needscope.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from needscope.llm.scratch import ScratchDirectory
from needscope.llm.signatures import SignatureScheme
from needscope.runtime import create_small_dataframe
from tests.llm.corpora import documents, generate_text, words

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_groups(rows: list[tuple], width: int) -> set[tuple]:
    shingles = {}
    for doc_id, text in rows:
        tokens = re.findall(
            r"[^ \t-\r]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
        )
        shingles[doc_id] = {
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        }
    roots = {doc_id: doc_id for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 5 * overlap >= 4 * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            low, high = sorted([roots[left], roots[right]])
            roots = {
                doc_id: low if root == high else root for doc_id, root in roots.items()
            }
    return {
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    }


def make_near_duplicate(rng: random.Random, original: list[str], num_edits: int) -> str:
    edited = list(original)
    for position, word in zip(
        rng.sample(range(len(original)), num_edits), words(rng, num_edits)
    ):
        edited[position] = word
    return " ".join(edited)


@pytest.mark.parametrize("errors", [0, 1, 2])
def test_pairs_within_max_distance_match_under_exactly_one_shared_key(errors):
    scheme = SignatureScheme(chunk_errors=errors)
    rng = np.random.default_rng(errors)
    num_chunks = (scheme.max_distance + 1) // (errors + 1)
    for _ in range(50):
        # Worst case: all chunks except one have one more mismatch than allowed.
        slots = rng.permuted(np.arange(scheme.slots).reshape(num_chunks, -1), axis=1)[
            :, : errors + 1
        ]
        pair = np.tile(rng.integers(0, 256, scheme.slots, np.uint8), (2, 1))
        pair[1, rng.permutation(slots.ravel())[1:]] ^= 1
        assert (pair[0] != pair[1]).sum() == scheme.max_distance
        shared_keys = np.intersect1d(*scheme.keys(pair)).tolist()
        assert (
            sum(len(scheme.close_under(key, pair[0], pair[1:])) for key in shared_keys)
            == 1
        )


def test_signature_distances_are_binomial_at_the_threshold():
    scheme = SignatureScheme(shingle_words=1)
    distances = []
    for trial in range(1000):
        tokens = [b"%d-%d" % (trial, n) for n in range(100)]
        left, right = scheme.matrix(
            [scheme.sign(b" ".join(subset))[2] for subset in (tokens[:90], tokens[10:])]
        )
        distances.append((left != right).sum())
    assert np.mean(distances) == pytest.approx(0.2 * scheme.slots, rel=0.02)
    assert np.var(distances) == pytest.approx(0.16 * scheme.slots, rel=0.15)


@pytest.mark.parametrize(("width", "block_shingles"), [(2, 200_000), (5, 2_000)])
def test_groups_match_brute_force_near_the_threshold(spark, width, block_shingles):
    rng = random.Random(width)
    base_words = words(rng, 40 * width)
    chain_words = words(rng, 400)
    long_doc_words = words(rng, 20_000)
    texts = [
        make_near_duplicate(rng, base_words, rng.randint(0, 7)) for _ in range(150)
    ]
    texts += [
        " ".join(chain_words[start : start + 89 + width]) for start in range(0, 300, 10)
    ]
    texts += [
        " ".join(long_doc_words),
        make_near_duplicate(rng, long_doc_words, 100),
        *(generate_text(rng, 30) for _ in range(40)),
    ]
    texts += [
        None,
        None,
        "",
        " \t\n",
        "One",
        "one\n",
        "É",
        "é",
        "a b",
        "a b",
        "A\x0bB",
        "a a a a a a a",
    ]
    rows = list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))
    groups = near_duplicate_groups(
        documents(spark, rows), SignatureScheme(width), block_shingles
    )
    assert set(map(tuple, groups.collect())) == brute_force_groups(rows, width)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (2, "same words"),
        (2, "same words"),
        (5, "Same  words"),
        (7, None),
        (8, None),
        (None, "no id"),
    ]
    docs = documents(spark, rows).select(
        F.lit("mine").alias("kept"), "*", F.lit(0).alias("root")
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(map(tuple, deduplicated.collect())) == [
        ("mine", *row, 0) for row in (rows[0], rows[3], rows[4])
    ]


def test_duplicate_id_resolution_is_independent_of_row_order(spark):
    rows = [(1, "one text"), (1, "another text"), (2, "one text"), (3, "another text")]
    forward, backward = (
        drop_near_duplicates(documents(spark, ordered).coalesce(1))
        for ordered in (rows, rows[::-1])
    )
    assert sorted(forward.collect()) == sorted(backward.collect())
    assert sorted(row.text for row in forward.collect()) == ["another text", "one text"]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_connected_components_labels_chain_and_star_graphs_with_min_id(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 300)),
        (50, 50),
        (999, 100),
    ]
    with ScratchDirectory(spark, "components") as scratch:
        roots = dict(
            connected_components(
                create_small_dataframe(spark, edges, "a long, b long"), scratch
            ).collect()
        )
    assert roots == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 300), 999], 100
    )
