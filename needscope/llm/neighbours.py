"""Approximate nearest neighbour search by inner product, using one random-projection forest per shard.

Shard size is bounded, so memory use and recall are independent of table size. Vectors in a shard have similar
norms, so a large inner product implies a small angle, which is what the trees search for. Queries are joined to
the shards in blocks, and only each shard's top candidates are shuffled.

Input rows have ``vec_id`` and ``embedding``; other columns are ignored. Rows with a null id are dropped, as are
vectors that are null, empty, all zeros, or contain a null or non-finite component. Duplicate ids keep the vector
that sorts first. Only vectors of the same dimension are compared.
"""

from functools import partial
from math import log

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from needscope.llm.projection_forest import ProjectionForest, inner_products
from needscope.llm.scratch import materialize
from needscope.llm.tasks import Groups, Rows, map_groups, map_rows

SHARD_SIZE = 8192
QUERY_BLOCK = 2048
TREES = 64
LEAF_SIZE = 64
MISS_TOLERANCE = 0.1

# Within a shard, squared norms differ by at most this factor.
_NORM_BAND = 1.5

_SHARD_SCHEMA = "dimension int, members binary, points binary, forest binary"
_QUERY_BLOCK_SCHEMA = "dimension int, ids binary, queries binary"
_TOP_K_SCHEMA = "query_id long, vec_id array<long>, score array<double>"


def build_index(
    vectors: DataFrame,
    trees: int = TREES,
    leaf_size: int = LEAF_SIZE,
    shard_size: int = SHARD_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Index all valid vectors. The result has one row per shard and can be saved as a regular table."""
    if trees < 1 or leaf_size < 2:
        raise ValueError(
            "Expected at least one tree and leaves of at least two vectors"
        )
    squared_norm = F.aggregate("embedding", F.lit(0.0), lambda acc, x: acc + x * x)
    banded = _filter_valid_vectors(vectors).withColumn(
        "band", F.rint(F.log(squared_norm + 1e-300) / log(_NORM_BAND)) + 0.0
    )
    shards = _partition_vectors(banded, ["dimension", "band"], shard_size)

    def build_forests(groups: Groups) -> Rows:
        for (dimension, _, _), rows in groups:
            ids, embeddings = zip(*sorted(rows))
            # Deduplicate identical vectors so that they do not crowd a leaf and their id order is preserved.
            points, point_indices = np.unique(
                np.array(embeddings), axis=0, return_inverse=True
            )
            forest = ProjectionForest.grow(points, trees, leaf_size, seed)
            yield dimension, np.array(
                [ids, point_indices.ravel()]
            ).tobytes(), points.tobytes(), forest.to_bytes()

    return materialize(
        map_groups(shards, ["dimension", "band", "part"], build_forests, _SHARD_SCHEMA),
        "forests",
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    doubt: float | None = MISS_TOLERANCE,
    block: int = QUERY_BLOCK,
) -> DataFrame:
    """Return the top ``k`` candidates for each query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    In each shard, leaves are scanned until the fraction of top candidates seen only once is at most ``doubt``.
    Clustered vectors therefore need fewer leaves than diffuse ones for about the same recall. Lowering ``doubt``
    increases recall, and None runs a brute-force search.

    Results exclude the query's own id. ``score`` is the exact inner product in double precision, and ties go to
    the smaller ``vec_id``. Returns no rows if the index is empty or there are no valid queries.
    """

    def serialize_query_blocks(groups: Groups) -> Rows:
        for (dimension, _), rows in groups:
            yield dimension, *(np.array(column).tobytes() for column in zip(*rows))

    partitioned = _partition_vectors(
        _filter_valid_vectors(queries), ["dimension"], block
    )
    blocks = materialize(
        map_groups(
            partitioned,
            ["dimension", "part"],
            serialize_query_blocks,
            _QUERY_BLOCK_SCHEMA,
        ),
        "queries",
    )

    # Salt both the shards and the query blocks, so that each pair of salts is a separate task.
    n_shard_salts = max(index.count(), 1)
    n_block_salts = max(blocks.count(), 1)
    join_keys = ["dimension", "shard_lane", "block_lane"]
    shards = _salt_and_replicate(index, "members", n_shard_salts, n_block_salts).toDF(
        *index.columns, "shard_lane", "block_lane"
    )
    blocks = _salt_and_replicate(blocks, "ids", n_block_salts, n_shard_salts).toDF(
        *blocks.columns, "block_lane", "shard_lane"
    )
    shard_block_pairs = shards.join(blocks.hint("merge"), join_keys).drop(
        "shard_lane", "block_lane"
    )

    shard_top_k = map_rows(
        shard_block_pairs, partial(_search_shards, k=k, doubt=doubt), _TOP_K_SCHEMA
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    candidates = shard_top_k.select(
        "query_id", F.inline(F.arrays_zip("vec_id", "score"))
    )
    ranked = candidates.select(
        "query_id", F.row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )
    return ranked.filter(F.col("rank") <= k)


def recall(
    index: DataFrame, queries: DataFrame, k: int, doubt: float = MISS_TOLERANCE
) -> float | None:
    """Return the recall@k of ``search`` against a brute-force search, or None if there are no true neighbours."""
    approximate = search(index, queries, k, doubt).select(
        "query_id", "vec_id", F.lit(1).alias("hit")
    )
    exact_with_hits = search(index, queries, k, doubt=None).join(
        approximate, ["query_id", "vec_id"], "left"
    )
    return exact_with_hits.agg(F.avg(F.coalesce("hit", F.lit(0)))).first()[0]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    embedding = F.col("embedding").cast("array<double>")
    is_finite = F.forall(embedding, lambda x: F.abs(x) < float("inf"))
    valid = vectors.filter(
        F.col("vec_id").isNotNull() & is_finite & F.exists(embedding, lambda x: x != 0)
    )
    deduplicated = valid.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(embedding).alias("embedding")
    )
    return deduplicated.withColumn("dimension", F.size("embedding"))


def _partition_vectors(
    vectors: DataFrame, keys: list[str], target_size: int
) -> DataFrame:
    """Hash-partition each ``keys`` group by id into parts of at most roughly ``target_size`` vectors."""
    part_counts = vectors.groupBy(*keys).agg(
        F.ceil(F.count("*") / target_size).alias("parts")
    )
    with_counts = vectors.join(materialize(part_counts, "vector-counts"), keys)
    return with_counts.select(
        *keys,
        F.pmod(F.xxhash64("vec_id"), F.col("parts")).alias("part"),
        "vec_id",
        "embedding",
    )


def _salt_and_replicate(
    df: DataFrame, hash_column: str, n_salts: int, n_other_salts: int
) -> DataFrame:
    """Add a hash-based salt to each row and replicate the row for every salt on the other side of the join."""
    salt = F.pmod(F.hash(hash_column), F.lit(n_salts))
    return df.select(
        "*", salt, F.explode(F.sequence(F.lit(0), F.lit(n_other_salts - 1)))
    )


def _search_shards(visits: Rows, k: int, doubt: float | None) -> Rows:
    """Yield each query's top ``k`` rows per shard. Searches for ``k + 1`` points to allow for a self-match."""
    for dimension, members, points, forest, query_ids, queries in visits:
        ids, point_indices = np.frombuffer(members, np.int64).reshape(2, -1)
        points = np.frombuffer(points).reshape(-1, dimension)
        forest = ProjectionForest.from_bytes(forest)
        for query_id, query in zip(
            np.frombuffer(query_ids, np.int64),
            np.frombuffer(queries).reshape(-1, dimension),
        ):
            if doubt is None:
                candidates = np.arange(len(points))
                scores = inner_products(points, query)
            else:
                candidates, scores = forest.candidates(points, query, k + 1, doubt)
            if len(candidates) > k + 1:
                is_top = scores >= np.partition(scores, -k - 1)[-k - 1]
                candidates = candidates[is_top]
                scores = scores[is_top]
            is_candidate = np.zeros(len(points), bool)
            is_candidate[candidates] = True
            row_indices = np.flatnonzero(
                is_candidate[point_indices] & (ids != query_id)
            )
            scores = scores[np.searchsorted(candidates, point_indices[row_indices])]
            top_k = np.argsort(-scores, kind="stable")[:k]
            yield query_id, ids[row_indices[top_k]], scores[top_k]
