"""Principal components of the standardised flags."""

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame

from needscope.functions import flags
from needscope.ml.features import FlagScaler
from needscope.operators.indicators import count_flag_pairs, count_patterns
from needscope.runtime import collect_small
from needscope.schema import FLAGS

# Loadings whose magnitudes are within this tolerance count as tied.
_TIE_TOLERANCE = 1e-9


@dataclass(frozen=True, eq=False)
class PrincipalComponents:
    """The ``variances`` of the components in descending order, and their unit ``axes`` as rows."""

    scaler: FlagScaler
    variances: np.ndarray
    axes: np.ndarray


def fit_components(df: DataFrame) -> PrincipalComponents:
    """Fit PCA on the rows with no null flags. Each axis is signed so that its largest loading is positive.

    A single pass counts the co-occurrences of each pair of flags. These determine the covariance matrix
    exactly, and only this 15 by 15 matrix is decomposed.
    """
    pairs = list(combinations_with_replacement(FLAGS, 2))
    pair_counts = {
        (row.indicator_a, row.indicator_b): row
        for row in collect_small(
            count_flag_pairs(
                count_patterns(df.filter(flags.all_flags_not_null())), pairs
            )
        )
    }
    num_rows = pair_counts[pairs[0]].known_rows
    scaler = FlagScaler.from_counts(
        num_rows, [pair_counts[flag, flag].with_both for flag in FLAGS]
    )

    covariance = np.zeros((len(FLAGS), len(FLAGS)))
    covariance[np.triu_indices(len(FLAGS))] = [
        (num_rows * pair.with_both - pair.with_a * pair.with_b)
        / max(1, num_rows * (num_rows - 1))
        for pair in map(pair_counts.get, pairs)
    ]
    variances, eigenvectors = np.linalg.eigh(
        covariance * np.outer(scaler.scales, scaler.scales), UPLO="U"
    )
    axes = [
        axis * np.sign(axis[np.argmax(abs(axis) >= abs(axis).max() - _TIE_TOLERANCE)])
        for axis in eigenvectors.T[::-1]
    ]
    return PrincipalComponents(scaler, variances[::-1].clip(min=0), np.array(axes))
