"""Test source mixing against hand-computed targets and a reference that fully sorts each source."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from needscope.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from needscope.runtime import create_small_dataframe

DOCS = "doc_id long, source string, text string"
WEIGHTS = "source string, weight double"


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # With a 1,500-word budget, B and c are capped first, then the null source. a and b split the remaining 940.
    sizes = {"B": 100, "a": 400, "b": 320, "c": 30, None: 150}
    sources = [source for source, size in sizes.items() for _ in range(size // 10)]
    rows = [(doc_id, source, "w\t" * 10) for doc_id, source in enumerate(sources)]
    docs = create_small_dataframe(spark, rows, DOCS)
    plan = plan_mix(docs, assign_cyclic_weights(docs, (5, 2, 1)), budget=1.5)
    by_source = plan.groupBy("source", "source_size", F.round("target", 2))
    totals = by_source.agg(F.expr("sum(size * copies)"), F.max("copies"))
    assert set(map(tuple, totals.collect())) == {
        ("B", 100, 200.0, 200, 2),
        ("a", 400, 626.67, 630, 2),
        ("b", 320, 313.33, 310, 1),
        ("c", 30, 60.0, 60, 2),
        (None, 150, 300.0, 300, 2),
    }
    assert "Python" not in plan._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(("budget", "blocks"), [(0.3, 8), (1.9, 16_384)])
def test_sample_is_pareto_order_prefix_closest_to_target(spark, budget, blocks):
    rng = random.Random(0)
    docs = create_small_dataframe(
        spark,
        [(n, "hot", "w " * int(rng.lognormvariate(3, 1) + 1)) for n in range(3000)],
        DOCS,
    )
    plan = plan_mix(
        docs.repartition(3),
        assign_cyclic_weights(docs, [1]),
        budget,
        seed=7,
        blocks=blocks,
    )
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(7), "doc_id"), 12) + 0.5) / 2.0**52
    size, inclusion_prob, copies, uniform = np.array(
        plan.select("size", "inclusion", "copies", uniform).collect()
    ).T

    target_size = budget % 1 * size.sum()
    sampled = copies - int(budget)
    assert inclusion_prob @ size == pytest.approx(target_size)
    assert np.ptp(np.log(inclusion_prob / np.log1p(size))[inclusion_prob < 1]) < 0.002
    order = np.argsort(uniform / (1 - uniform) * (1 - inclusion_prob) / inclusion_prob)
    prefix_length = np.abs(np.cumsum(size[order]) - target_size).argmin() + 1
    assert sampled[order].tolist() == [1] * prefix_length + [0] * (
        len(order) - prefix_length
    )
    for half in np.split(np.argsort(inclusion_prob), 2):
        assert sampled[half].mean() == pytest.approx(
            inclusion_prob[half].mean(), abs=0.03
        )


def test_upsamples_edge_case_rows_and_preserves_columns(spark):
    rows = [
        (1, "a", None),
        (2, "a", " "),
        (3, "a", "x y"),
        (3, "a", "x y"),
        (None, "a", "z"),
    ]
    rows += [(4, None, "w " * 200_000), (5, "unweighted", "x"), (6, "wordless", "")]
    docs = create_small_dataframe(spark, rows, DOCS).withColumns(
        {"copies": F.lit("mine"), "key": F.lit(0)}
    )
    weights = create_small_dataframe(
        spark, [("a", 1.0), (None, 1.0), ("wordless", 1.0), ("absent", 9.0)], WEIGHTS
    )
    mixed = apply_mix(docs, plan_mix(docs, weights, budget=5, max_copies=3))
    assert mixed.columns == docs.columns
    assert sorted(map(tuple, mixed.collect()), key=str) == sorted(
        ((*row, "mine", 0) for row in rows[:6] * 3), key=str
    )


def test_empty_input_returns_empty_mix(spark):
    docs = create_small_dataframe(spark, [], DOCS)
    assert (
        apply_mix(docs, plan_mix(docs, assign_cyclic_weights(docs, [1]))).collect()
        == []
    )
