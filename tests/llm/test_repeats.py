"""Test substring deduplication against a brute-force sliding-window scan."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from needscope.llm import repeats
from needscope.llm.repeats import remove_repeats, repeated_spans
from needscope.llm.run_index import RunIndex, suffix_array
from needscope.llm.windows import true_runs
from tests.llm.corpora import documents, generate_text

PASSAGES_STRATEGY = st.lists(
    st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=30).map(bytes),
    min_size=1,
    max_size=6,
)


def brute_force_spans(rows: list[tuple], length: int) -> dict[int, list[tuple]]:
    seen, spans = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        covered = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                covered[start : start + length] = True
            seen.add(window)
        spans[doc_id] = list(zip(*(bounds.tolist() for bounds in true_runs(covered))))
    return spans


def collect_repeated_spans(df, **options) -> dict[int, list[tuple]]:
    return {
        row.document.doc_id: list(map(tuple, row.spans))
        for row in repeated_spans(df, **options).collect()
    }


@settings(deadline=None)
@given(PASSAGES_STRATEGY)
def test_matching_statistics_return_longest_match_among_smaller_suffixes(passages):
    suffixes = [
        passage[start:] for passage in passages for start in range(len(passage) + 1)
    ]
    matches = [
        row for batch in RunIndex(passages).matching_statistics() for row in zip(*batch)
    ]
    assert sorted(position for position, _, _ in matches) == [
        i for i, suffix in enumerate(suffixes) if suffix
    ]
    for position, source, length in matches:
        current = suffixes[position]
        smaller = [
            other
            for i, other in enumerate(suffixes)
            if (other, i) < (current, position)
        ]
        assert length == max(
            len(os.path.commonprefix([current, other])) for other in smaller
        )
        assert suffixes[source][:length] == current[:length]
        assert (suffixes[source], source) < (current, position)


@settings(deadline=None)
@given(PASSAGES_STRATEGY, st.integers(1, 3), st.integers(1, 8))
def test_seen_before_matches_brute_force(passages, num_copies, length):
    windows = [
        passage[i : i + length]
        for passage in passages * num_copies
        for i in range(len(passage) + 1)
    ]
    expected = [
        len(window) == length and window in windows[:i]
        for i, window in enumerate(windows)
    ]
    assert RunIndex(passages * num_copies).seen_before(length).tolist() == expected


def test_duplicate_passages_add_only_terminator_runs_to_index():
    passage = generate_text(random.Random(0), 200).encode()
    assert (
        len(RunIndex([passage] * 50).run_starts)
        == len(RunIndex([passage]).run_starts) + 49
    )


def test_spans_match_brute_force_on_edge_cases(spark):
    rng = random.Random(1)
    shared_text = generate_text(rng, 60)
    long_text = generate_text(rng, 20_000)
    texts = [
        None,
        "",
        "x" * 100,
        "y" * 101,
        "ab" * 90_000,
        long_text,
        long_text[60_000:70_000] + "!" + long_text[:300],
    ]
    texts += [shared_text, shared_text]
    texts += [
        f"{generate_text(rng, 30)} {shared_text[start:]} {generate_text(rng, 9)}"
        for start in range(0, 500, 25)
    ]
    texts += ["0123456789" * 5, "0123456789" * 5, "<" + "q" * 99, ">" + "q" * 99]
    rows = list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))
    assert collect_repeated_spans(documents(spark, rows)) == brute_force_spans(
        rows, 100
    )


def test_spans_are_exact_when_hot_passage_is_split_across_shards(spark):
    rng = random.Random(2)
    hot_passage = generate_text(rng, 12)
    rows = [
        (n, f"{generate_text(rng, 4)} {hot_passage[n % 7 :]} {generate_text(rng, 3)}")
        for n in range(600)
    ]
    actual = collect_repeated_spans(
        documents(spark, rows), min_length=20, anchor_length=8, shard_bytes=4096
    )
    assert actual == brute_force_spans(rows, 20)


def test_common_line_in_varied_text_does_not_emit_one_row_per_window(
    spark, monkeypatch
):
    rng = random.Random(3)
    line = generate_text(rng, 20)[:70]
    passage = generate_text(rng, 25)
    rows = [
        (
            n,
            f"{generate_text(rng, 9)} {line} {generate_text(rng, 9)} {passage * (n % 2)}",
        )
        for n in range(2000)
    ]
    segment_count = spark.sparkContext.accumulator(0)
    original_segments = repeats._segments

    def count_segments(batches, **kwargs):
        for batch in original_segments(batches, **kwargs):
            segment_count.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(repeats, "_segments", count_segments)
    assert collect_repeated_spans(
        documents(spark, rows), shard_bytes=32_768
    ) == brute_force_spans(rows, 100)
    assert (
        0 < segment_count.value < sum(len(text.encode()) - 99 for _, text in rows) / 5
    )


def test_shard_skips_unique_windows_and_indexes_at_most_two_copies(monkeypatch):
    rng, indexed = random.Random(4), []
    duplicate = rng.randbytes(300)
    rows = [(n, 0, duplicate if n % 2 else rng.randbytes(300)) for n in range(100)]
    monkeypatch.setattr(
        repeats,
        "RunIndex",
        lambda passages: indexed.extend(passages) or RunIndex(passages),
    )
    actual = list(repeats._find_repeats([((0, None), rows)], 100, repeats.SHARD_BYTES))
    assert actual == [(n, 0, 300, None) for n in range(3, 100, 2)]
    assert indexed == [duplicate, duplicate]


@settings(deadline=None)
@given(st.lists(st.integers(1, 3), max_size=80), st.sampled_from([1, 2**28]))
def test_suffix_array_is_sorted_whether_or_not_offsets_fit_in_sort_keys(symbols, scale):
    symbols = [*(symbol * scale for symbol in symbols), 0]
    assert suffix_array(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda i: symbols[i:]
    )


def test_remove_repeats_preserves_rows_columns_nulls_and_utf8_boundaries(spark):
    # The non-ASCII characters share their first or last UTF-8 byte, so span boundaries fall inside a character.
    rows = [
        (1, "é0123456789é"),
        (1, "é0123456789é"),
        (2, "©0123456789è"),
        (2, "©0123456789è"),
        (3, None),
    ]
    rows += [(None, "é0123456789é"), (4, "0123456789"), (4, "another text")]
    docs_df = documents(spark, rows).select(
        "*", *(F.lit(name).alias(name) for name in ("spans", "base", "document"))
    )
    result_df = remove_repeats(docs_df, min_length=10)
    assert result_df.columns == docs_df.columns
    expected = [*rows[:2], (2, "©è"), (2, "©è"), (3, None), rows[5], (4, ""), rows[7]]
    assert sorted(map(tuple, result_df.collect()), key=str) == sorted(
        ((*row, "spans", "base", "document") for row in expected), key=str
    )


def test_empty_input_produces_no_spans(spark):
    assert collect_repeated_spans(documents(spark, [])) == {}


def test_rejects_anchor_longer_than_window(spark):
    with pytest.raises(ValueError, match="anchor_length"):
        repeated_spans(documents(spark, []), min_length=10, anchor_length=11)
