"""Classification and regression metrics, each set computed in a single aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from needscope.functions.arithmetic import (
    as_column,
    round_half_up,
    percent,
    safe_divide,
)

CONFUSION_CELLS = ("tp", "fp", "tn", "fn")


def confusion_counts(predicted: Column | str, weight: str = "1") -> list[Column]:
    """Return the aggregates ``tp``, ``fp``, ``tn`` and ``fn`` for a boolean prediction against ``is_poor``."""
    pred_poor = as_column(predicted)
    is_poor = F.expr("is_poor = 1")
    conditions = (
        pred_poor & is_poor,
        pred_poor & ~is_poor,
        ~pred_poor & ~is_poor,
        ~pred_poor & is_poor,
    )
    return [
        F.zeroifnull(F.sum(F.when(condition, F.expr(weight)))).alias(name)
        for name, condition in zip(CONFUSION_CELLS, conditions, strict=True)
    ]


def classification_metrics(digits: int = 2) -> dict[str, Column]:
    """Compute accuracy, precision, recall and F1 as percentages from the confusion counts.

    Precision, recall and F1 are support-weighted averages over the two classes, treating 0/0 as 0.
    """

    def weight_by_support(template: str) -> str:
        positive_metric = template.format(hits="tp", false_alarms="fp", misses="fn")
        negative_metric = template.format(hits="tn", false_alarms="fn", misses="fp")
        return f"(tp + fn) * coalesce({positive_metric}, 0) + (tn + fp) * coalesce({negative_metric}, 0)"

    numerators = {
        "accuracy": "tp + tn",
        "precision": weight_by_support("try_divide({hits}, {hits} + {false_alarms})"),
        "recall": weight_by_support("try_divide({hits}, {hits} + {misses})"),
        "f1": weight_by_support(
            "try_divide(2 * {hits}, 2 * {hits} + {false_alarms} + {misses})"
        ),
    }
    return {
        name: percent(numerator, " + ".join(CONFUSION_CELLS), digits)
        for name, numerator in numerators.items()
    }


def regression_metrics(
    label: str, predicted: str, weight: str = "1", digits: int = 4
) -> list[Column]:
    """Return the aggregates ``rmse``, ``mae`` and ``r2``. ``r2`` is null for a constant label."""

    def weighted_mean(expr: str) -> str:
        return f"sum({weight} * {expr}) / sum({weight})"

    mse = weighted_mean(f"pow({label} - {predicted}, 2)")
    variance = f"IF(min({label}) < max({label}), {weighted_mean(f'pow({label}, 2)')} - pow({weighted_mean(label)}, 2), 0)"
    return [
        round_half_up(f"sqrt({mse})", digits).alias("rmse"),
        round_half_up(weighted_mean(f"abs({label} - {predicted})"), digits).alias(
            "mae"
        ),
        round_half_up(1 - safe_divide(mse, variance), digits).alias("r2"),
    ]
