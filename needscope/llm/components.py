"""Connected components using the alternating large-star/small-star algorithm.

Based on Kiveris et al., "Connected components in MapReduce and beyond" (2014). The edge count never increases,
and a path of n nodes converges in about log n iterations.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from needscope.llm.scratch import ScratchDirectory
from needscope.runtime import get_shuffle_partitions


def connected_components(edges: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest id in its component, given ``edges`` as two id columns.

    Root nodes have no row of their own.
    """
    star_edges = edges.select(
        F.greatest(*edges.columns).alias("node"), F.least(*edges.columns).alias("root")
    )
    star_edges = scratch.table(
        star_edges.filter(F.col("node") != F.col("root")).distinct()
    )
    while not _is_star_forest(star_edges):
        star_edges = scratch.table(_small_star(_large_star(star_edges)))
    return star_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest id among the node and its neighbours."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).filter(
        F.col("root") > F.col("node")
    )
    return larger_neighbours.select(
        F.col("root").alias("node"), F.least("node", "least").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        _with_min_neighbour(edges)
        .select(source_node.alias("node"), F.col("least").alias("root"))
        .distinct()
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add each node's smallest neighbour as ``least``, salting the join key to avoid skew from high-degree nodes."""
    salted = edges.withColumn(
        "salt",
        F.pmod(F.xxhash64("root"), F.lit(get_shuffle_partitions(edges.sparkSession))),
    )
    partial_mins = salted.groupBy("node", "salt").agg(F.min("root").alias("least"))
    return salted.join(
        partial_mins.withColumn(
            "least", F.min("least").over(Window.partitionBy("node"))
        ),
        ["node", "salt"],
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("root").alias("least"))
    )
    return degrees.filter(
        (F.col("degree") > 1) & (F.col("least") < F.col("node"))
    ).isEmpty()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("root", "node"))
