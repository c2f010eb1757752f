"""A ridge regression that predicts the poverty score from the flags."""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from needscope.functions import flags
from needscope.ml.features import FlagScaler, raw_features
from needscope.runtime import checkpoint_to_shared_dir

# The strength of the L2 penalty in the published model.
L2_PENALTY = 0.1


@dataclass(frozen=True, eq=False)
class ScoreModel:
    """A linear model: ``intercept`` is the score with no deprivation and ``effects`` are the flag coefficients."""

    intercept: float
    effects: np.ndarray

    def predicted(self) -> Column:
        """Return the predicted score for ``pattern``."""
        return flags.linear_predictor(self.effects, self.intercept)

    def standardised(self, scaler: FlagScaler) -> tuple[float, np.ndarray]:
        """Return the intercept and coefficients of the equivalent model over standardised flags."""
        return (
            float(self.intercept + self.effects @ scaler.means),
            self.effects * scaler.deviations,
        )


def compute_score_moments(df: DataFrame, *by: str) -> DataFrame:
    """Compute total ``people`` and the score's ``people``-weighted mean and mean square per group and ``pattern``."""
    return checkpoint_to_shared_dir(
        df.groupBy(*by, "pattern")
        .agg(
            F.expr("try_divide(sum(people * score), sum(people)) AS mean"),
            F.expr(
                "try_divide(sum(people * score * score), sum(people)) AS mean_square"
            ),
            F.expr("sum(people) AS people"),
        )
        .filter("people > 0")
    )


def fit_ridge(moments: DataFrame, penalty: float = L2_PENALTY) -> ScoreModel:
    """Fit on the output of ``compute_score_moments``, giving the same solution as a fit on individual rows.

    Least squares depends only on the first two moments of each pattern's scores. Two half-weight points,
    one standard deviation either side of the mean, reproduce those moments. MLlib scales the penalty by each
    flag's variance, so raw and standardised flags give the same model.
    """
    if moments.isEmpty():
        raise ValueError("There are no training records with a score and all flags")
    train_df = moments.selectExpr(
        "*", "sqrt(greatest(0D, mean_square - mean * mean)) AS deviation"
    ).select(
        array_to_vector(raw_features()).alias("features"),
        F.expr("people / 2 AS weight"),
        F.expr("explode(array(mean - deviation, mean + deviation)) AS label"),
    )
    model = LinearRegression(regParam=penalty, solver="normal", weightCol="weight").fit(
        train_df
    )
    return ScoreModel(model.intercept, model.coefficients.toArray())
