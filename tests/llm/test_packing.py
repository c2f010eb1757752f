"""Test tokenization against the tokenizer's own output, and packing against a reference best-two-fit."""

import os
import random
from collections import Counter
from functools import cache
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from needscope.llm.packing import best_two_fit, pack_pieces, assemble_sequences
from needscope.llm.tokens import Encoder, tokenize_documents
from tests.llm.corpora import documents, generate_text

EDGE_CASE_CHARS = [" ", "\t", "\x0b", "\x1c", "\x85", "\xa0", "\u0301"]
EDGE_CASE_CHARS += ["'s", "'", "~", "Σ", "İ", "12", "<|endoftext|>", "a", "."]


def get_tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@cache
def encoder(by_word: bool) -> Encoder:
    return Encoder(Path(get_tokenizer_path()).read_text(encoding="utf-8"), by_word)


def reference_best_two_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    unpacked, bins = list(lengths), []
    while unpacked:
        items = []
        for length in sorted(unpacked, reverse=True):
            if sum(items) + length <= capacity:
                items.append(length)
                unpacked.remove(length)
        while pairs := [
            pair
            for pair in combinations(sorted(unpacked, reverse=True), 2)
            if min(items) < sum(pair) <= capacity - sum(items) + min(items)
        ]:
            unpacked.append(items.pop(items.index(min(items))))
            for length in max(pairs, key=lambda pair: (sum(pair), min(pair))):
                items.append(length)
                unpacked.remove(length)
        bins.append(sorted(items))
    return bins


@settings(deadline=None)
@given(st.lists(st.sampled_from(EDGE_CASE_CHARS) | st.text(max_size=3)).map("".join))
def test_encoding_by_word_matches_full_text_encoding(text):
    assert encoder(True).encode([text]) == encoder(False).encode([text])


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(0, 50) | st.integers(8, 20), max_size=30))
def test_best_two_fit_matches_brute_force(lengths):
    bins = list(best_two_fit(lengths, 50))
    assert sorted(item for items in bins for item in items) == list(range(len(lengths)))
    assert [
        sorted(lengths[item] for item in items) for items in bins
    ] == reference_best_two_fit(lengths, 50)


def test_pair_exchange_uses_fewer_bins_than_greedy_packing():
    lengths = [44, 44, 34, 32, 24, 22]
    assert [
        [lengths[item] for item in items] for items in best_two_fit(lengths, 100)
    ] == [[44, 32, 24], [44, 34, 22]]
    with pytest.raises(ValueError, match="from 0 to 40"):
        list(best_two_fit(lengths, 40))


def test_packing_preserves_all_tokens_with_low_padding(spark):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    rows = [
        (n, generate_text(rng, int(rng.lognormvariate(1.2, 0.9)))) for n in range(300)
    ]
    rows += [
        rows[0],
        (None, "no id"),
        (300, None),
        (301, ""),
        (302, "a " * 127),
        (303, generate_text(rng, 3000)),
    ]
    docs_df = documents(spark, rows).withColumn("ids", F.lit("mine"))
    pieces_df = tokenize_documents(docs_df, get_tokenizer_path(), 1, 128, by_word=True)
    packed_df = pack_pieces(
        pieces_df.withColumns({"row": F.lit(0), "offset": F.lit(0)}), 128, pool_size=200
    )

    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, tuple(ids[start : start + 128]))
            for start in range(0, len(ids), 128)
        )
    actual = Counter()
    sequences = assemble_sequences(packed_df).collect()
    for row in sequences:
        ids = np.frombuffer(row.ids, "<u4")
        assert row.offsets[0] == 0 and len(ids) <= 128
        actual.update(
            zip(
                row.doc_ids,
                (tuple(part.tolist()) for part in np.split(ids, row.offsets[1:])),
            )
        )
    assert actual == expected
    assert len(sequences) <= 1.02 * sum(len(row.ids) for row in sequences) / 4 / 128 + 3
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids",
        "row",
        "sequence_id",
        "offset",
    ]


def test_empty_input_produces_no_sequences(spark):
    assert (
        assemble_sequences(
            pack_pieces(
                tokenize_documents(documents(spark, []), get_tokenizer_path(), 1, 128),
                128,
            )
        ).collect()
        == []
    )


def test_by_word_rejects_tokenizer_that_encodes_spaces(spark):
    with pytest.raises(ValueError, match="word by word"):
        tokenize_documents(
            documents(spark, []),
            get_tokenizer_path("byte_bpe_50k.json"),
            1,
            128,
            by_word=True,
        )
