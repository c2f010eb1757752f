"""Exact substring deduplication using run-length indexes over shards of the corpus.

A window is a substring of ``min_length`` bytes. An index of the whole corpus is too large for a single task, so
Spark first co-locates identical windows, without missing any:

1. A window's anchor (its minimizer) is the minimum hash of its ``anchor_length``-byte substrings. Identical
   windows have the same anchor, so a window whose anchor occurs only once cannot be a duplicate.
2. Every other anchor is assigned a partition key, ``home``, identifying one of the text blocks that contain it.
   Adjacent anchors usually share a key, so a duplicated passage is shuffled in one piece.
3. The resulting groups are batched into shards. Each shard is small and highly repetitive, and a ``RunIndex``
   flags the windows that have an earlier occurrence. Windows whose hash is unique in the shard are not indexed.
4. A group too large for a shard is salted into parts. The first occurrence of each window in a part goes on to
   the next round, where the anchor covers most of the window; in later rounds it covers all of it. Only one
   occurrence per part is carried over, so the rounds shrink geometrically.

Hashes are only used to select and partition candidates. Every match is verified on the actual bytes.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from needscope.llm.run_index import RunIndex
from needscope.llm.scratch import ScratchDirectory, materialize
from needscope.llm.tasks import (
    Groups,
    Rows,
    batch_by_weight,
    map_groups,
    iter_arrow_rows,
    encode_utf8,
    row_struct,
)
from needscope.llm.windows import (
    duplicate_hash_mask,
    mix64,
    true_runs,
    window_hashes,
    window_minima,
)

MIN_LENGTH = 100
ANCHOR_LENGTH = 32
SHARD_BYTES = 512 * 1024

_SLICE_BYTES = 64 * 1024
_BYTE_HASHES = mix64(np.arange(256))

# A text is keyed by doc_id and base, the position of its first byte. `first` is an offset from base.
_SEGMENT_SCHEMA = (
    "anchor long, doc_id long, base long, first int, windows int, places long"
)
_PASSAGE_SCHEMA = "home long, doc_id long, base long, data binary"
_SEARCH_RESULT_SCHEMA = "doc_id long, base long, end long, data binary"


def repeated_spans(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    anchor_length: int = ANCHOR_LENGTH,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Find the byte spans covered by substrings of ``min_length`` UTF-8 bytes that have an earlier occurrence.

    An occurrence is earlier if it has a smaller ``doc_id``, or a smaller offset in the same ``text``; occurrences
    may overlap. Returns each input row as the struct ``document``, with its sorted, maximal ``spans``, each a
    ``start`` and an exclusive ``end``. ``anchor_length`` and ``shard_bytes`` only affect performance.

    Null, empty and short texts have no spans. Rows with a null id are excluded from matching and have no spans.
    Duplicate rows count as one document, and each gets the same spans. Different texts with the same id are
    ordered by hash. Long texts are never truncated.
    """
    if not 0 < anchor_length <= min_length <= shard_bytes // 4:
        raise ValueError("Expected 0 < anchor_length <= min_length <= shard_bytes / 4")
    base = F.shiftleft(F.hash(encode_utf8("text")).cast("long"), 32).alias("base")
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    texts = docs.select(doc_id, base, encode_utf8("text").alias("data")).filter(
        F.col("doc_id").isNotNull()
    )

    with ScratchDirectory(docs.sparkSession, "repeats") as scratch:
        # Most windows left after round one share only a common line. A longer anchor separates them but keeps runs.
        round_results = []
        anchor_lengths = iter(
            [anchor_length, min_length - (min_length - anchor_length) // 4]
        )
        while not round_results or not texts.isEmpty():
            passages = _build_candidate_passages(
                texts,
                min_length,
                next(anchor_lengths, min_length),
                shard_bytes,
                scratch,
            )
            round_results.append(
                _search_shards(passages, min_length, shard_bytes, scratch)
            )
            texts = round_results[-1].filter(F.col("data").isNotNull()).drop("end")
        spans = materialize(
            _merge_ranges(
                reduce(DataFrame.union, round_results).filter(F.col("data").isNull())
            ),
            "repeated-spans",
        )

    docs_with_spans = docs.select(
        doc_id, base, row_struct(docs).alias("document")
    ).join(spans, ["doc_id", "base"], "left")
    return docs_with_spans.select(
        "document", F.coalesce("spans", F.array()).alias("spans")
    )


def remove_repeats(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Remove the ``repeated_spans`` from ``text``, preserving all rows, other columns and null texts.

    Partially covered characters are kept, so texts remain valid UTF-8.
    """
    docs_with_spans = repeated_spans(docs, min_length, min(ANCHOR_LENGTH, min_length))
    text = F.col("document.text")
    deduplicated_text = remaining_bytes(
        text, F.col("spans"), whole_characters=True
    ).cast("string")
    updated_doc = F.col("document").withField(
        "text", F.when(text.isNotNull(), deduplicated_text)
    )
    return docs_with_spans.select(updated_doc.alias("document")).select("document.*")


def remaining_bytes(
    text: Column, spans: Column, whole_characters: bool = False
) -> Column:
    """Concatenate the UTF-8 bytes of ``text`` that fall outside ``spans``."""

    def remove_spans(data: bytes, byte_spans: list[dict]) -> bytes:
        parts, offset = [], 0
        for span in byte_spans:
            start, end = span["start"], span["end"]
            while whole_characters and start < end and data[start] & 0xC0 == 0x80:
                start += 1
            while (
                whole_characters
                and start < end < len(data)
                and data[end] & 0xC0 == 0x80
            ):
                end -= 1
            parts.append(data[offset:start])
            offset = end
        return b"".join([*parts, data[offset:]])

    @F.arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            (
                remove_spans(data.as_py(), byte_spans.as_py())
                for data, byte_spans in zip(texts, span_lists)
            ),
            pa.binary(),
        )

    # Avoid serializing texts without spans to the Python worker and back.
    has_spans = F.size(spans) > 0
    return F.when(
        has_spans, remove_spans_udf(encode_utf8(F.when(has_spans, text)), spans)
    ).otherwise(encode_utf8(text))


def _build_candidate_passages(
    texts: DataFrame,
    min_length: int,
    anchor_length: int,
    shard_bytes: int,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Merge windows with non-unique anchors into passages, each tagged with its ``home`` partition key."""
    # Windows per block. Even stored one window at a time, a block's distinct strings fill at most half a shard.
    stretch = shard_bytes // (2 * min_length)
    segments = texts.mapInArrow(
        partial(_segments, min_length=min_length, anchor_length=anchor_length),
        _SEGMENT_SCHEMA,
    )
    partition_keys = segments.groupBy("anchor").agg(
        F.min(F.xxhash64("doc_id", "base", F.floor(F.col("first") / stretch))).alias(
            "home"
        ),
        F.sum("places").alias("places"),
    )
    partition_keys = scratch.table(
        partition_keys.filter(F.col("places") > 1).drop("places")
    )
    segments_by_text = segments.join(partition_keys, "anchor").groupBy("doc_id", "base")
    segments_by_text = scratch.table(
        segments_by_text.agg(
            F.collect_set(F.struct("first", "windows", "home")).alias("segments")
        )
    )
    texts_with_segments = texts.join(segments_by_text, ["doc_id", "base"])
    passages = texts_with_segments.mapInArrow(
        partial(_cut_passages, min_length=min_length, stretch=stretch), _PASSAGE_SCHEMA
    )
    return scratch.table(passages.withColumn("size", F.length("data")))


def _segments(
    batches: Iterable[pa.RecordBatch], min_length: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of consecutive windows with the same anchor. ``places`` counts the anchor's positions in a run."""
    slices = (
        (doc_id, base, offset, data[offset : offset + _SLICE_BYTES + min_length - 1])
        for doc_id, base, data in iter_arrow_rows(batches)
        for offset in range(0, len(data) - min_length + 1, _SLICE_BYTES)
    )
    for slice_batch in batch_by_weight(slices, lambda row: len(row[-1]), _SLICE_BYTES):
        doc_ids, bases, offsets, chunks = zip(*slice_batch)
        chunk_ends = np.cumsum([len(chunk) for chunk in chunks])
        chunk_starts = np.append(0, chunk_ends[:-1])
        window_stops = chunk_ends - min_length + 1
        hashes = window_hashes(
            _BYTE_HASHES.take(np.frombuffer(b"".join(chunks), np.uint8)), anchor_length
        )
        hashes = hashes.view(np.int64)

        # Pack each hash's position into its low bits, so a window's minimum also gives the argmin.
        position_mask = (1 << len(hashes).bit_length()) - 1
        minima = window_minima(
            hashes & ~position_mask | np.arange(len(hashes)),
            min_length - anchor_length + 1,
        )
        is_boundary = np.concatenate([[True], minima[1:] != minima[:-1], [True]])
        is_boundary[chunk_starts] = is_boundary[window_stops] = True
        boundaries = np.flatnonzero(is_boundary)
        chunk_ids = np.searchsorted(chunk_ends, boundaries[:-1], "right")
        in_bounds = boundaries[:-1] < window_stops[chunk_ids]
        starts = boundaries[:-1][in_bounds]
        window_counts = np.diff(boundaries)[in_bounds]
        chunk_ids = chunk_ids[in_bounds]
        anchors = hashes[minima[starts] & position_mask]

        # Periodic text yields the same anchor at successive positions, so merge these into one run.
        run_starts = np.flatnonzero(
            np.append(
                True, (anchors[1:] != anchors[:-1]) | (chunk_ids[1:] != chunk_ids[:-1])
            )
        )
        yield pa.record_batch(
            {
                "anchor": anchors[run_starts],
                "doc_id": np.array(doc_ids)[chunk_ids[run_starts]],
                "base": np.array(bases)[chunk_ids[run_starts]],
                "first": (starts + (offsets - chunk_starts)[chunk_ids])[
                    run_starts
                ].astype(np.int32),
                "windows": np.add.reduceat(window_counts, run_starts).astype(np.int32),
                "places": np.diff(run_starts, append=len(anchors)),
            }
        )


def _cut_passages(
    batches: Iterable[pa.RecordBatch], min_length: int, stretch: int
) -> Iterator[pa.RecordBatch]:
    """Merge adjacent segments with the same partition key into passages of at most ``stretch`` windows."""

    def iter_passages() -> Rows:
        for batch in batches:
            for (doc_id, base, data), segments in zip(
                iter_arrow_rows([batch.drop_columns("segments")]), batch["segments"]
            ):
                starts, window_counts, partition_keys = (
                    field.to_numpy() for field in segments.values.flatten()
                )
                order = np.argsort(starts)
                starts, stops, partition_keys = (
                    starts[order],
                    (starts + window_counts)[order],
                    partition_keys[order],
                )
                breaks = np.flatnonzero(
                    (starts[1:] != stops[:-1])
                    | (partition_keys[1:] != partition_keys[:-1])
                ).tolist()
                for first, last in zip(
                    [0, *(index + 1 for index in breaks)], [*breaks, -1]
                ):
                    for start in range(starts[first], stops[last], stretch):
                        end = min(start + stretch, stops[last]) + min_length - 1
                        yield int(partition_keys[first]), doc_id, base + start, data[
                            start:end
                        ]

    for rows in batch_by_weight(
        iter_passages(), lambda row: len(row[-1]), 16 * _SLICE_BYTES
    ):
        yield pa.record_batch(
            [pa.array(column) for column in zip(*rows)],
            ["home", "doc_id", "base", "data"],
        )


def _search_shards(
    passages: DataFrame, min_length: int, shard_bytes: int, scratch: ScratchDirectory
) -> DataFrame:
    """Return confirmed duplicate byte ranges (with null ``data``) and unresolved passages from salted groups."""
    part_counts = passages.groupBy("home").agg(
        F.ceil(F.sum("size") / shard_bytes).alias("parts")
    )
    skewed_keys = scratch.table(part_counts.filter(F.col("parts") > 1))
    salted_passages = passages.join(skewed_keys, "home", "left").select(
        "home",
        F.pmod(F.xxhash64("doc_id", "base"), F.col("parts")).alias("part"),
        "doc_id",
        "base",
        "data",
    )
    search = partial(_find_repeats, min_length=min_length, shard_bytes=shard_bytes)
    return scratch.table(
        map_groups(salted_passages, ["home", "part"], search, _SEARCH_RESULT_SCHEMA)
    )


def _find_repeats(groups: Groups, min_length: int, shard_bytes: int) -> Rows:
    deduplicated_groups = (
        [(*row, salt is not None) for row in set(rows)] for (_, salt), rows in groups
    )
    for shard in batch_by_weight(
        deduplicated_groups, lambda rows: sum(len(row[2]) for row in rows), shard_bytes
    ):
        doc_ids, bases, passages, is_salted = zip(
            *sorted(row for rows in shard for row in rows)
        )
        text = b"\0".join([*passages, b""])
        lengths = np.array([len(passage) for passage in passages])
        terminators = np.cumsum(lengths + 1) - 1
        passage_starts = terminators - lengths
        is_window_start = np.arange(len(text)) <= np.repeat(
            terminators - min_length, lengths + 1
        )
        is_repeated = _find_repeated_windows(text, is_window_start, min_length)
        is_unresolved = (
            is_window_start & ~is_repeated & np.repeat(is_salted, lengths + 1)
        )
        for mask in (is_repeated, is_unresolved):
            starts, stops = true_runs(mask)
            passage_ids = np.searchsorted(terminators, starts)
            starts = starts - passage_starts[passage_ids]
            ends = stops - passage_starts[passage_ids] + min_length - 1
            for passage_id, start, end in zip(
                passage_ids.tolist(), starts.tolist(), ends.tolist()
            ):
                data = (
                    passages[passage_id][start:end] if mask is is_unresolved else None
                )
                yield doc_ids[passage_id], bases[passage_id] + start, bases[
                    passage_id
                ] + end, data


def _find_repeated_windows(
    text: bytes, is_window_start: np.ndarray, min_length: int
) -> np.ndarray:
    """Return a mask of the shard's windows that occur earlier, indexing only regions with duplicate hashes.

    At most two copies of a region are indexed. The result for the second applies to all later copies.
    """
    chunks = (
        text[start : start + _SLICE_BYTES + min_length - 1]
        for start in range(0, len(text), _SLICE_BYTES)
    )
    hashes = [
        window_hashes(_BYTE_HASHES.take(np.frombuffer(chunk, np.uint8)), min_length)
        for chunk in chunks
    ]
    is_repeated = np.zeros(len(text), bool)
    is_repeated[is_window_start] = duplicate_hash_mask(
        np.concatenate(hashes)[np.flatnonzero(is_window_start)]
    )
    starts, stops = true_runs(is_repeated)
    indexed_regions = []
    ids_by_region = {}
    region_ids = []
    for start, stop in zip(starts.tolist(), stops.tolist()):
        region = text[start : stop + min_length - 1]
        if len(copy_ids := ids_by_region.setdefault(region, [])) < 2:
            copy_ids.append(len(indexed_regions))
            indexed_regions.append(region)
        region_ids.append(copy_ids[-1])
    if indexed_regions:
        index = RunIndex(indexed_regions)
        offsets = np.repeat(
            (index.terminators - index.lengths)[region_ids] - starts, stops - starts
        )
        positions = np.flatnonzero(is_repeated)
        is_repeated[positions] = index.seen_before(min_length)[positions + offsets]
    return is_repeated


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge each text's overlapping or adjacent ranges, with offsets relative to the start of the text."""
    origin = F.shiftleft(F.shiftright("base", 32), 32)
    ranges = ranges.select(
        "doc_id",
        origin.alias("origin"),
        (F.col("base") - origin).alias("start"),
        (F.col("end") - origin).alias("end"),
    )
    window_spec = Window.partitionBy("doc_id", "origin").orderBy("start")
    previous_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_ranges = ranges.withColumn("opens", F.col("start") > previous_max_end)
    numbered_ranges = flagged_ranges.withColumn(
        "span", F.count_if("opens").over(window_spec)
    )
    spans = numbered_ranges.groupBy("doc_id", "origin", "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end")))
    return (
        spans.groupBy("doc_id", "origin")
        .agg(sorted_spans.alias("spans"))
        .withColumnRenamed("origin", "base")
    )
