"""Mix sources to target weights by Pareto order sampling (Rosén, 1997), using only DataFrame operations.

If a source's target is 2.4 times its size, every document is included twice and the remaining 0.4 is sampled
without replacement. Documents are ranked by the odds ratio of a uniform random number to their inclusion
probability, then selected in rank order until the sample reaches its fixed size, measured in words.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from needscope.llm.scratch import materialize
from needscope.llm.tasks import row_struct

# Ranks are bucketed into this many blocks per source. Only the block containing the sample cutoff is sorted.
BLOCKS = 16_384

_PLAN_COLUMNS = ["doc_id", "source", "size", "source_size", "target", "inclusion"]


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace. Returns 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each distinct ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with null last."""
    source_idx = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return (
        docs.select("source")
        .distinct()
        .withColumn("weight", F.lit(list(map(float, cycle)))[source_idx % len(cycle)])
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 2,
    priority: Column | None = None,
    seed: int = 0,
    blocks: int = BLOCKS,
) -> DataFrame:
    """Compute how many ``copies`` of each (``doc_id``, ``source``, ``text``) row to include in the mix.

    A total of ``budget`` times the corpus word count is allocated to sources by their ``weight`` in ``weights``.
    Each target is capped at ``max_copies`` times the source's size, and the excess is redistributed by weight.
    A source's output is within half a document of its target. Beyond the full copies, a document's inclusion
    probability is proportional to ``priority`` (rounded to three decimals in log space) and capped at 1. The
    default priority is ``log1p(size)``, which favours full texts over stubs. Returns ``size``, ``source_size``,
    ``target``, the ``inclusion`` probability and ``copies``. Random values are hashes of ``seed`` and the id,
    so results are reproducible regardless of partitioning.

    Null is treated as a regular source, and sources without a positive weight contribute nothing. Null text has
    size 0. Documents with no words or no positive priority get full copies only, even if the target is then
    missed. Duplicate rows all count, and rows with the same id and rank, including null ids, are sampled
    together. Other columns are ignored. Empty input returns no rows.
    """
    doc_sizes = docs.select(
        "doc_id",
        "source",
        word_count("text").alias("size"),
        F.lit(priority).alias("priority"),
    )
    raw_priority = (
        F.log1p("size") if priority is None else F.col("priority").cast("double")
    )
    is_eligible = (
        (F.col("size") > 0) & (raw_priority > 0) & (raw_priority < float("inf"))
    )
    rounded_priority = F.when(
        is_eligible, F.exp(F.round(F.log(raw_priority), 3))
    ).otherwise(0.0)
    doc_sizes = materialize(
        doc_sizes.withColumn("priority", rounded_priority), "mix-sizes"
    )

    word_counts = doc_sizes.groupBy("source", "priority").agg(
        F.sum("size").alias("words")
    )
    ranked = _with_sampling_rank(
        _join_by_source(
            doc_sizes,
            materialize(
                _compute_quotas(word_counts, weights, budget, max_copies), "mix-quotas"
            ),
        ),
        seed,
    )
    # Documents with inclusion probability 1 sort before all blocks, and those with probability 0 sort after.
    inclusion = F.col("inclusion")
    block = (
        F.when(inclusion == 1, -1)
        .when(inclusion == 0, blocks + 1)
        .otherwise(F.floor(F.col("rank") * blocks))
    )
    return _sample_by_rank(ranked.withColumn("block", block))


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs`` by its number of ``copies`` in ``plan``, preserving all columns."""
    copies = plan.groupBy(F.struct("doc_id", "source").alias("key")).agg(
        F.max("copies").alias("copies")
    )
    keyed = docs.select(
        F.struct("doc_id", "source").alias("key"), row_struct(docs).alias("document")
    )
    selected = keyed.join(copies.filter(F.col("copies") > 0), "key")
    return selected.select(
        "document", F.explode(F.sequence(F.lit(1), "copies"))
    ).select("document.*")


def _compute_quotas(
    word_counts: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Compute the sampling quota for each source.

    Returns its ``target``, the number of full copies (``whole``), the words left to sample (``draw``) and the
    inclusion probability per unit of priority (``level``).
    """
    positive_weights = (
        weights.filter(F.col("weight") > 0)
        .groupBy("source")
        .agg(F.max("weight").cast("double").alias("weight"))
    )
    sources = _join_by_source(
        word_counts.groupBy("source").agg(F.sum("words").alias("source_size")),
        positive_weights,
    )
    size = F.col("source_size")
    target = F.col("target")
    demands = sources.withColumns(
        {
            "cap": size * max_copies,
            "budget": F.sum(size).over(Window.partitionBy()) * budget,
        }
    )
    allocation = F.least(
        "cap", F.coalesce(F.col("level") * F.col("weight"), F.lit(0.0))
    )
    targets = _with_water_fill_level(demands, [], "source").select(
        "source", "source_size", allocation.alias("target")
    )
    targets = targets.withColumn(
        "whole", F.coalesce(F.floor(F.try_divide(target, size)), F.lit(0))
    )
    targets = targets.withColumn("draw", target - F.col("whole") * size)

    demands = _join_by_source(word_counts, targets).selectExpr(
        "*", "words AS cap", "nullif(words * priority, 0) AS weight", "draw AS budget"
    )
    return (
        _with_water_fill_level(demands, ["source"], "priority")
        .select(*targets.columns, "level")
        .distinct()
    )


def _with_water_fill_level(
    demands: DataFrame, keys: list[str], tiebreaker: str
) -> DataFrame:
    """Add the ``level`` at which the allocations ``least(cap, level * weight)`` sum to ``budget`` for each key.

    Rows reach their caps in order of ``cap / weight``. Each row yields a candidate level by assuming that exactly
    the preceding rows are capped. A wrong assumption underestimates the level, so the maximum is correct. Rows
    without a weight are allocated nothing.
    """
    saturation_level = F.col("cap") / F.col("weight")
    asc_window = Window.partitionBy(*keys).orderBy(
        saturation_level.asc_nulls_last(), F.asc_nulls_last(tiebreaker)
    )
    desc_window = Window.partitionBy(*keys).orderBy(
        saturation_level.desc_nulls_first(), F.desc_nulls_first(tiebreaker)
    )
    remaining_budget = F.col("budget") - (F.sum("cap").over(asc_window) - F.col("cap"))
    candidate_levels = demands.withColumn(
        "level", remaining_budget / F.sum("weight").over(desc_window)
    )
    return candidate_levels.withColumn(
        "level", F.max("level").over(Window.partitionBy(*keys))
    )


def _with_sampling_rank(docs: DataFrame, seed: int) -> DataFrame:
    """Add the ``inclusion`` probability and the ``rank``, which is the odds ratio q mapped to q / (1 + q)."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 12) + 0.5
    ) / 2.0**52
    inclusion = F.least(
        F.greatest(F.col("level") * F.col("priority"), F.lit(0.0)), F.lit(1.0)
    )
    q_numerator = uniform * (1 - F.col("inclusion"))
    q_denominator = (1 - uniform) * F.col("inclusion")
    return docs.withColumn("inclusion", inclusion).withColumn(
        "rank", q_numerator / (q_numerator + q_denominator)
    )


def _sample_by_rank(ranked: DataFrame) -> DataFrame:
    """Select each source's documents in rank order, stopping where the cumulative size is closest to ``draw``."""
    block_sizes = (
        ranked.filter(F.col("inclusion") > 0)
        .groupBy("source", "draw", "block")
        .agg(F.sum("size").alias("words"))
    )
    preceding_words = F.sum("words").over(
        Window.partitionBy("source").orderBy("block")
    ) - F.col("words")
    sampled_blocks = block_sizes.withColumn(
        "room", F.col("draw") - preceding_words
    ).filter((F.col("room") > 0) & (F.col("block") >= 0))
    cutoffs = sampled_blocks.groupBy("source").agg(
        F.max("block").alias("last_block"), F.min("room").alias("room")
    )
    with_cutoffs = _join_by_source(ranked, materialize(cutoffs, "mix-cuts"))

    in_last_block = F.col("block").eqNullSafe(F.col("last_block"))
    rank_window = Window.partitionBy("source").orderBy("rank", "doc_id")
    tied_words = F.sum("size").over(
        rank_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    boundary_docs = with_cutoffs.filter(in_last_block).withColumn(
        "drawn", F.sum("size").over(rank_window) - tied_words / 2 < F.col("room")
    )
    other_docs = with_cutoffs.filter(~in_last_block).withColumn(
        "drawn", F.col("block") < F.coalesce("last_block", F.lit(0))
    )
    copies = (F.col("whole") + F.col("drawn").cast("int")).cast("int")
    return boundary_docs.union(other_docs).select(
        *_PLAN_COLUMNS, copies.alias("copies")
    )


def _join_by_source(df: DataFrame, per_source: DataFrame) -> DataFrame:
    """Left join on ``source`` using null-safe equality."""
    right = per_source.withColumnRenamed("source", "other_source")
    return df.join(
        right, F.col("source").eqNullSafe(F.col("other_source")), "left"
    ).drop("other_source")
