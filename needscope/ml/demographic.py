"""The risk of poverty from who people are and where they live, without any deprivation flag.

The model is a scorecard, as proxy means tests use. Each category carries its *evidence*: how far the
log-odds of poverty among its people lie from everyone's. A logistic regression then weighs the evidence
of the attributes against each other.
"""

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from needscope.functions import bands
from needscope.functions.chance import SEED, TEST_FRACTION, draw
from needscope.runtime import (
    checkpoint_to_shared_dir,
    collect_small,
    typed_literal,
    staged,
)
from needscope.schema import PERSON_FIELDS

ATTRIBUTES = (*PERSON_FIELDS, "age", "area", "department")

# Each factor and what it is made of. Schooling protects differently in town and country, hence the pair.
FACTORS = {
    **{f"{name}_category": name for name in (*PERSON_FIELDS, "age_band", "department")},
    "area_education_category": "area, education",
}

_HASH_BUCKETS = 1000
_CELLS_PER_TASK = 40_000

# Every category is credited with this many average people, which reins in the rare ones.
_PRIOR_PSEUDOCOUNT = 20


def with_categories(records: DataFrame) -> DataFrame:
    """Replace the ``ATTRIBUTES`` with a category for each of the ``FACTORS``: its values, nulls too, as JSON."""
    categories = {
        name: F.expr(f"to_json(array({parts}))") for name, parts in FACTORS.items()
    }
    return (
        records.withColumn("age_band", bands.age_band())
        .withColumns(categories)
        .drop("age_band", *ATTRIBUTES)
    )


def with_split_bucket(records: DataFrame, seed: int = SEED) -> DataFrame:
    """Add a random ``lot`` that all interviews of a person share, to keep them on one side of a split."""
    luck = F.nvl2(
        F.col("person_sk"),
        draw("person_sk", seed, "person"),
        draw("record_id", seed, "record"),
    )
    return records.withColumn("lot", F.pmod(luck, F.lit(_HASH_BUCKETS)))


def in_test_buckets(records: DataFrame, share: float = TEST_FRACTION) -> Column:
    """Picks lots that together hold ``share`` of ``records``, even if some person has a great many."""
    sizes = dict(collect_small(records.groupBy("lot").count(), _HASH_BUCKETS))
    room = share * sum(sizes.values())
    picked = [False] * _HASH_BUCKETS
    for lot, size in sorted(sizes.items()):
        if size < room + 0.5:
            picked[lot] = True
            room -= size
    return typed_literal(picked, "array<boolean>")[F.col("lot")]


@dataclass(frozen=True)
class Scorecard:
    """Log-odds of poverty: ``base``, plus each factor's weight times the ``evidence`` of a person's category.

    ``evidence`` is a stored table with a row per ``factor`` and ``category``, however many values were typed.
    """

    base: float
    weights: dict[str, float]
    evidence: DataFrame

    def scored(self, records: DataFrame) -> DataFrame:
        """Add the ``probability`` of being poor to records ``with_categories``."""
        log_odds = sum(
            (F.col(factor) * weight for factor, weight in self.weights.items()),
            F.lit(self.base),
        )
        return _encode_weight_of_evidence(records, self.evidence).withColumn(
            "probability", 1 / (1 + F.exp(-log_odds))
        )


def fit_scorecard(training: DataFrame) -> Scorecard:
    """Fit on records ``with_categories`` and a verdict.

    People with equal categories are one weighted row, so iterations do not grow with the registry.
    """
    cells = checkpoint_to_shared_dir(
        training.groupBy(*FACTORS, "is_poor").agg(F.expr("count(*) AS people"))
    )
    count, people, poor = cells.selectExpr(
        "count(*)", "nvl(sum(people), 0)", "nvl(sum(people * is_poor), 0)"
    ).first()
    rate = (poor + 0.5) / (people + 1)
    base = math.log(rate / (1 - rate))
    evidence = staged(
        cells.unpivot(["is_poor", "people"], list(FACTORS), "factor", "category")
        .groupBy("factor", "category")
        .agg(
            F.expr(
                f"(sum(people * is_poor) + {_PRIOR_PSEUDOCOUNT * rate!r}D) / (sum(people) + {_PRIOR_PSEUDOCOUNT}) AS rate"
            )
        )
        .selectExpr(
            "factor", "category", f"ln(rate / (1 - rate)) - ({base!r}D) AS evidence"
        ),
        "evidence",
    )
    if poor in (0, people):
        return Scorecard(base, {}, evidence)

    regression = LogisticRegression(
        labelCol="is_poor", weightCol="people", regParam=1 / people, tol=1e-4
    )
    # Every iteration is a job, so the cells are kept in no more tasks than they need.
    compact = _encode_weight_of_evidence(cells, evidence).coalesce(
        1 + count // _CELLS_PER_TASK
    )
    model = regression.fit(
        compact.withColumn("features", array_to_vector(F.array(*FACTORS)))
    )
    return Scorecard(
        model.intercept,
        dict(zip(FACTORS, model.coefficients.toArray().tolist(), strict=True)),
        evidence,
    )


def _encode_weight_of_evidence(rows: DataFrame, evidence: DataFrame) -> DataFrame:
    """Replace each factor's category with its evidence, or with 0 if it was not seen in training."""
    for factor in FACTORS:
        listed = evidence.filter(F.col("factor") == factor).selectExpr(
            f"category AS {factor}", "evidence"
        )
        rows = (
            rows.join(listed, factor, "left")
            .withColumn(factor, F.zeroifnull("evidence"))
            .drop("evidence")
        )
    return rows
