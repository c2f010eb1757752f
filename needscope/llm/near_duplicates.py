"""Group near-duplicate documents using a multi-index Hamming join on MinHash signatures.

Documents with identical shingle sets are deduplicated first. The rest are bucketed by their pigeonhole keys
(see ``signatures``). In each bucket, every pair within the signature distance is either verified on its full
shingle sets or already connected. A bucket's pairs are never materialized:

1. Each document is compared with the nearest of its bucket leaders (the smallest id in each bucket). This
   connects most of any near-duplicate group with one comparison per document.
2. Buckets that still span multiple groups are split into tiles of bounded size, which compare signatures across
   groups. A bucket's largest group is never tiled against itself. Texts are shuffled only to tiles where they
   have a candidate match, and only edges that connect two groups are returned.
"""

from collections.abc import Iterable, Iterator
from functools import cache, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from needscope.llm.components import connected_components
from needscope.llm.scratch import ScratchDirectory, materialize
from needscope.llm.signatures import SignatureScheme
from needscope.llm.tasks import (
    Groups,
    Rows,
    batch_by_weight,
    map_groups,
    map_rows,
    iter_arrow_rows,
    encode_utf8,
    row_struct,
)
from needscope.runtime import get_shuffle_partitions

BLOCK_SHINGLES = 200_000

# Fixed cost added to each document's shingle count when sizing blocks, so blocks of tiny texts stay small too.
_DOCUMENT_OVERHEAD = 100

# The two large shuffles (all keys and all texts) run in passes so that only one pass is on disk at a time.
_PASSES = 2

_SIGNATURE_BATCH_SIZE = 512
_TILE_KEYS = ["key", "left", "right"]
_MEMBER_COLUMNS = ["doc_id", "root", "is_left", "signature"]


def near_duplicate_groups(
    docs: DataFrame,
    scheme: SignatureScheme | None = None,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Link documents with similar shingle sets and label each connected component with its smallest id.

    Returns one row per ``doc_id`` with ``n_shingles``, ``component_id`` and ``kept``, which is true for that
    smallest id. Text is split on ASCII whitespace, with A-Z lowercased. By default, shingles have five words and
    the Jaccard similarity threshold is 0.8. ``block_shingles`` bounds memory per task and does not affect the
    result.

    Text that is null or has no words has no shingles and forms a singleton component. Rows with a null id are
    dropped. Rows that share an id are treated as one document; if their texts differ, the one with the lowest
    hash is used. Texts are never truncated, and other columns are ignored.
    """
    scheme = scheme or SignatureScheme()
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), encode_utf8("text").alias("data")
    )
    texts = texts.filter(F.col("doc_id").isNotNull()).withColumn(
        "version", F.xxhash64("data")
    )

    with ScratchDirectory(docs.sparkSession, "near-duplicates") as scratch:
        signatures = scratch.table(
            _deduplicate_by_key("doc_id", _compute_signatures(texts, scheme))
        )
        unique_sets = scratch.table(
            _deduplicate_by_key("digest", signatures.filter(F.col("n_shingles") > 0))
        )
        members = reduce(
            DataFrame.union,
            (_bucket_members(unique_sets, scheme, n, scratch) for n in range(_PASSES)),
        )
        candidate_sets = unique_sets.join(members.select("doc_id").distinct(), "doc_id")
        candidates = reduce(
            DataFrame.union,
            (
                scratch.table(_with_texts(candidate_sets, texts, n))
                for n in range(_PASSES)
            ),
        )

        roots = connected_components(
            _leader_edges(members, candidates, scheme), scratch
        )
        tiles = _assign_tiles(
            members,
            _with_roots(candidates.drop("data"), roots),
            block_shingles,
            scratch,
        )
        roots = connected_components(
            roots.union(_tile_edges(tiles, candidates, scheme)), scratch
        )

        groups = scratch.table(_with_roots(unique_sets, roots).select("digest", "root"))
        grouped = (
            signatures.filter(F.col("n_shingles") > 0)
            .join(groups, "digest")
            .select("doc_id", "n_shingles", "root")
        )
        empty_docs = signatures.filter(F.col("n_shingles") == 0).select(
            "doc_id", "n_shingles", "doc_id"
        )
        result = materialize(
            grouped.union(empty_docs).withColumnRenamed("root", "component_id"),
            "near-duplicate-groups",
        )
    return result.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def drop_near_duplicates(
    docs: DataFrame, scheme: SignatureScheme | None = None
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group. Rows with a null id are dropped.

    Rows that share an id are deduplicated to a single row with the text that was used for grouping.
    """
    kept_ids = near_duplicate_groups(docs, scheme).filter("kept").select("doc_id")
    keyed = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), row_struct(docs).alias("document")
    )
    version_window = Window.partitionBy("doc_id").orderBy(
        F.xxhash64(encode_utf8("document.text"))
    )
    numbered = keyed.join(kept_ids, "doc_id", "left_semi").withColumn(
        "copy", F.row_number().over(version_window)
    )
    return numbered.filter(F.col("copy") == 1).select("document.*")


def _compute_signatures(texts: DataFrame, scheme: SignatureScheme) -> DataFrame:
    return map_rows(
        texts,
        lambda rows: (
            (doc_id, version, *scheme.sign(data)) for doc_id, data, version in rows
        ),
        "doc_id long, version long, n_shingles long, digest binary, signature binary",
    )


def _deduplicate_by_key(key: str, df: DataFrame) -> DataFrame:
    """Keep the first row for each ``key``, ordered by the remaining columns."""
    value_columns = [name for name in df.columns if name != key]
    return (
        df.groupBy(key)
        .agg(F.min(F.struct(*value_columns)).alias("first"))
        .select(key, "first.*")
    )


def _with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("root", F.coalesce("root", "doc_id"))


def _with_texts(
    candidate_sets: DataFrame, texts: DataFrame, pass_number: int
) -> DataFrame:
    """Join each shingle set in the given pass to the text it was computed from."""
    in_pass = F.pmod(F.xxhash64("doc_id"), F.lit(_PASSES)) == pass_number
    join_keys = ["doc_id", "version"]
    return (
        candidate_sets.filter(in_pass)
        .join(texts.filter(in_pass), join_keys)
        .dropDuplicates(join_keys)
        .drop("digest", "version")
    )


def _bucket_members(
    unique_sets: DataFrame,
    scheme: SignatureScheme,
    pass_number: int,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Return the members of each multi-document bucket in the given pass, with the smallest id as ``leader``.

    Buckets with identical members are deduplicated, keeping the lowest ``key``.
    """

    def explode_bucket_keys(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in batch_by_weight(
            iter_arrow_rows(batches), lambda _: 1, _SIGNATURE_BATCH_SIZE
        ):
            doc_ids, signatures = zip(*rows)
            keys = scheme.keys(scheme.matrix(signatures))[:, pass_number::_PASSES]
            yield pa.record_batch(
                {"key": keys.ravel(), "doc_id": np.repeat(doc_ids, keys.shape[1])}
            )

    # Repartition because the keys are many times larger than the signature files, whose splits give too few tasks.
    repartitioned = unique_sets.select("doc_id", "signature").repartition(
        get_shuffle_partitions(unique_sets.sparkSession), "doc_id"
    )
    keys = repartitioned.mapInArrow(explode_bucket_keys, "key long, doc_id long")
    buckets = keys.groupBy("key").agg(
        F.min("doc_id").alias("leader"),
        F.count("*").alias("size"),
        F.bit_xor(F.xxhash64("doc_id")).alias("roster"),
    )
    candidate_buckets = (
        buckets.filter(F.col("size") > 1)
        .groupBy("leader", "size", "roster")
        .agg(F.min("key").alias("key"))
    )
    return scratch.table(
        keys.join(scratch.table(candidate_buckets.select("key", "leader")), "key")
    )


def _leader_edges(
    members: DataFrame, candidates: DataFrame, scheme: SignatureScheme
) -> DataFrame:
    """Link each document to the bucket leader with the nearest signature, if their shingle sets are similar."""

    @F.arrow_udf("long")
    def hamming_distance(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            (scheme.matrix(left.to_pylist()) != scheme.matrix(right.to_pylist())).sum(
                axis=1
            )
        )

    def verify_pairs(rows: Rows) -> Rows:
        for doc_id, leader, doc_text, leader_text in rows:
            if scheme.are_similar(
                scheme.shingles(doc_text), scheme.shingles(leader_text)
            ):
                yield doc_id, leader

    def join_pair_values(pairs: DataFrame, column: str) -> DataFrame:
        doc_values = candidates.select("doc_id", F.col(column).alias("own"))
        leader_values = candidates.select(
            F.col("doc_id").alias("leader"), F.col(column).alias("other")
        )
        return (
            pairs.join(doc_values, "doc_id")
            .join(leader_values, "leader")
            .select("doc_id", "leader", "own", "other")
        )

    pairs = (
        members.filter(F.col("doc_id") != F.col("leader"))
        .select("doc_id", "leader")
        .distinct()
    )
    distances = join_pair_values(pairs, "signature").select(
        "doc_id", hamming_distance("own", "other").alias("distance"), "leader"
    )
    nearest = _deduplicate_by_key("doc_id", distances).filter(
        F.col("distance") <= scheme.max_distance
    )
    return map_rows(
        join_pair_values(nearest, "data"), verify_pairs, "node long, root long"
    )


def _assign_tiles(
    members: DataFrame,
    candidates: DataFrame,
    block_shingles: int,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Assign the members of buckets that span multiple groups to tiles (pairs of ``left`` and ``right`` blocks).

    The largest group occupies the last blocks of its bucket, which are never used as a left block.
    """
    candidates = scratch.table(candidates)
    member_sizes = members.join(
        candidates.select("doc_id", "root", "n_shingles"), "doc_id"
    )
    group_sizes = member_sizes.groupBy("key", "root").agg(
        F.sum(F.col("n_shingles") + _DOCUMENT_OVERHEAD).alias("load")
    )
    buckets = group_sizes.groupBy("key").agg(
        F.max_by("root", "load").alias("largest"),
        F.ceil(F.max("load") / block_shingles).alias("settled"),
        F.ceil((F.sum("load") - F.max("load")) / block_shingles).alias("open"),
    )
    multi_group_members = members.join(
        scratch.table(buckets.filter(F.col("open") > 0)), "key"
    ).join(candidates, "doc_id")

    doc_hash = F.xxhash64("doc_id")
    n_other_blocks = F.col("open")
    n_largest_blocks = F.col("settled")
    block = F.col("block")
    in_largest_group = F.col("root") == F.col("largest")
    assigned_block = F.when(
        in_largest_group, n_other_blocks + F.pmod(doc_hash, n_largest_blocks)
    ).otherwise(F.pmod(doc_hash, n_other_blocks))
    with_blocks = multi_group_members.withColumn("block", assigned_block)
    n_paired_blocks = F.when(in_largest_group, n_other_blocks).otherwise(
        n_other_blocks + n_largest_blocks
    )
    return with_blocks.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1))
    ).select(
        "key",
        F.least(block, "partner").alias("left"),
        F.greatest(block, "partner").alias("right"),
        "doc_id",
        "root",
        (block <= F.col("partner")).alias("is_left"),
        "signature",
    )


def _tile_edges(
    tiles: DataFrame, candidates: DataFrame, scheme: SignatureScheme
) -> DataFrame:
    """Return verified edges between groups, limited to a spanning forest per tile."""
    matched = map_groups(
        tiles,
        _TILE_KEYS,
        partial(_filter_candidate_rows, scheme=scheme),
        tiles.schema.toDDL(),
    )
    with_texts = matched.join(candidates.select("doc_id", "data"), "doc_id").select(
        *_TILE_KEYS, *_MEMBER_COLUMNS, "data"
    )
    return map_groups(
        with_texts,
        _TILE_KEYS,
        partial(_spanning_edges, scheme=scheme),
        "node long, root long",
    )


def _find_candidate_matches(
    tile: tuple, rows: list[tuple], scheme: SignatureScheme
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each left-block row with its candidate matches from other groups, as indices into ``rows``."""
    key, left, right = tile
    _, roots, is_left, signatures, *_ = zip(*rows)
    roots = np.array(roots)
    is_left = np.array(is_left)
    signatures = scheme.matrix(signatures)
    right_indices = np.flatnonzero(is_left == (left == right))
    right_signatures = signatures[right_indices]
    for row_idx in np.flatnonzero(is_left).tolist():
        start = row_idx + 1 if left == right else 0
        matches = right_indices[
            start
            + scheme.close_under(key, signatures[row_idx], right_signatures[start:])
        ]
        if len(matches) and len(matches := matches[roots[matches] != roots[row_idx]]):
            yield row_idx, matches


def _filter_candidate_rows(tiles: Groups, scheme: SignatureScheme) -> Rows:
    for tile, rows in tiles:
        has_match = np.zeros(len(rows), bool)
        for row_idx, matches in _find_candidate_matches(tile, rows, scheme):
            has_match[row_idx] = has_match[matches] = True
        yield from (tile + rows[row_idx] for row_idx in np.flatnonzero(has_match))


def _spanning_edges(tiles: Groups, scheme: SignatureScheme) -> Rows:
    for tile, rows in tiles:
        _, roots, _, _, texts = zip(*rows)
        roots = np.array(roots)
        get_shingles = cache(scheme.shingles)
        for row_idx, matches in _find_candidate_matches(tile, rows, scheme):
            for match_idx in matches[roots[matches] != roots[row_idx]].tolist():
                left_root = int(roots[row_idx])
                right_root = int(roots[match_idx])
                if left_root != right_root and scheme.are_similar(
                    get_shingles(texts[row_idx]), get_shingles(texts[match_idx])
                ):
                    roots[roots == max(left_root, right_root)] = min(
                        left_root, right_root
                    )
                    yield left_root, right_root
