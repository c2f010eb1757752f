"""Classifier chains (Read et al., 2011) of sparse logistic regression models over bag-of-words features.

Each classifier predicts one category from the words present and the probabilities of the preceding classifiers.
Training uses out-of-fold predictions for those probabilities, so that their errors are representative of
unseen text.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import copysign, fsum, tanh
from operator import mul

import numpy as np

# Critical value of the likelihood-ratio statistic at p = 0.001 (chi-squared, one degree of freedom).
_CHI2_CRITICAL_VALUE = 10.83
_L2_PENALTY = 1e-3
_MAX_ITERATIONS = 15
_CONVERGENCE_TOLERANCE = 0.1
_MAX_STEP_SIZE = 1.5


@dataclass(frozen=True)
class CategoryClassifier:
    """Binary classifier for one category. ``threshold`` maximises out-of-fold F1, and ``f1`` is that maximum."""

    category: str
    intercept: float
    word_weights: dict[str, float]
    earlier_weights: list[float]
    threshold: float
    f1: float


def predict_probabilities(
    chain: Sequence[CategoryClassifier], words: set[str]
) -> list[float]:
    """Predict the probability of each category, in chain order, from the distinct words of a text."""
    probs: list[float] = []
    for model in chain:
        word_score = fsum(
            map(model.word_weights.get, filter(model.word_weights.__contains__, words))
        )
        probs.append(
            (
                1
                + tanh(
                    (
                        model.intercept
                        + word_score
                        + fsum(map(mul, model.earlier_weights, probs))
                    )
                    / 2
                )
            )
            / 2
        )
    return probs


def fit_chain(
    rows_with: dict[str, np.ndarray],
    labels: dict[str, np.ndarray],
    folds: np.ndarray,
    penalty: float,
    max_words: int,
) -> list[CategoryClassifier]:
    """Fit one classifier per category in ``labels``, whose values are 0, 1 or NaN for each example.

    ``rows_with`` maps each word to the examples containing it, and ``folds`` gives each example's fold. Each
    classifier selects up to ``max_words`` words most strongly associated with its label. The L1 ``penalty``
    induces sparsity and is highest for words that may have been selected by chance (adaptive lasso; Zou, 2006).
    """
    vocabulary = list(rows_with)
    postings = list(rows_with.values())
    fold_ids, folds = np.unique(folds, return_inverse=True)
    # Approximate maximum statistic across this many words under the null hypothesis of no association.
    max_null_stat = 2 * np.log(len(postings) + 2)
    chain, previous_oof_probs = [], []
    for category, y_true in labels.items():
        has_label, is_positive = ~np.isnan(y_true), y_true == 1
        fold_label_bins = 3 * folds + np.nan_to_num(y_true, nan=2).astype(int)
        counts = np.array(
            [
                np.bincount(fold_label_bins[rows], minlength=3 * len(fold_ids))
                for rows in [slice(None), *postings]
            ]
        )
        counts = counts.reshape(len(postings) + 1, len(fold_ids), 3)[:, :, :2]

        # The last iteration holds out an empty fold, so the final model is fitted on all labelled examples.
        oof_probs = np.zeros(len(y_true))
        for held_out in range(len(fold_ids) + 1):
            train_counts = counts[:, np.arange(len(fold_ids)) != held_out].sum(axis=1)
            train_mask = has_label & (folds != held_out)
            llr_stats = _likelihood_ratio(train_counts[1:], train_counts[0])
            top_word_ids = np.argsort(-llr_stats, kind="stable")[:max_words]
            selected_ids = top_word_ids[
                llr_stats[top_word_ids] > _CHI2_CRITICAL_VALUE
            ].tolist()
            soft_counts = np.reshape(
                [
                    np.bincount(is_positive[train_mask], probs[train_mask], 2)
                    for probs in previous_oof_probs
                ],
                (-1, 2),
            )
            llr_stats = np.append(
                _likelihood_ratio(soft_counts, train_counts[0]), llr_stats[selected_ids]
            )
            features = [(slice(None), probs) for probs in previous_oof_probs] + [
                (postings[word_id], 1.0) for word_id in selected_ids
            ]
            penalties = penalty * (max_null_stat / np.maximum(llr_stats, 1)) ** 2
            weights, y_prob = _fit_lasso_logistic(
                features, penalties.tolist(), is_positive, train_mask
            )
            oof_probs[folds == held_out] = y_prob[folds == held_out]

        word_weights = {
            vocabulary[word_id]: weight
            for word_id, weight in zip(
                selected_ids, weights[1 + len(previous_oof_probs) :]
            )
            if weight
        }
        threshold_and_f1 = _best_threshold(oof_probs[has_label], y_true[has_label])
        chain.append(
            CategoryClassifier(
                category,
                weights[0],
                word_weights,
                weights[1 : 1 + len(previous_oof_probs)],
                *threshold_and_f1
            )
        )
        previous_oof_probs.append(oof_probs)
    return chain


def _likelihood_ratio(
    feature_counts: np.ndarray, class_totals: np.ndarray
) -> np.ndarray:
    """Compute each feature's likelihood-ratio (G-test) statistic from its per-class counts and ``class_totals``."""
    observed = np.stack([feature_counts, class_totals - feature_counts], axis=1)
    expected = (
        observed.sum(axis=2, keepdims=True) * class_totals / max(class_totals.sum(), 1)
    )
    return 2 * (
        observed * np.log(np.maximum(observed, 1e-9) / np.maximum(expected, 1e-9))
    ).sum(axis=(1, 2))


def _fit_lasso_logistic(
    features: list[tuple],
    penalties: list[float],
    y_true: np.ndarray,
    train_mask: np.ndarray,
) -> tuple[list[float], np.ndarray]:
    """Fit an L1-regularised logistic regression on the ``train_mask`` examples by coordinate descent.

    Each feature is a ``(row indices, values)`` pair. Returns the weights, intercept first, and the predicted
    probabilities for all examples.
    """
    features = [(slice(None), 1.0), *features]
    penalties = [0.0, *penalties]
    prior_log_odds = float(
        np.log(
            ((y_true & train_mask).sum() + 0.01) / ((~y_true & train_mask).sum() + 1)
        )
    )
    weights = [prior_log_odds] + [0.0] * (len(features) - 1)
    margins = np.full(len(y_true), prior_log_odds)
    steps = [0.0] * len(features)
    for iteration in range(_MAX_ITERATIONS):
        for j, (rows, values) in enumerate(features):
            # Most weights converge early, so revisit those only every fifth iteration.
            if abs(steps[j]) < _CONVERGENCE_TOLERANCE and iteration % 5:
                continue
            probs = _sigmoid(margins[rows])
            masked_values = train_mask[rows] * values
            curvature = (
                float(((probs - probs * probs) * values * masked_values).sum())
                + _L2_PENALTY
            )
            newton_numerator = weights[j] * curvature - float(
                ((probs - y_true[rows]) * masked_values).sum()
            )
            soft_thresholded = (
                copysign(max(abs(newton_numerator) - penalties[j], 0), newton_numerator)
                / curvature
            )
            steps[j] = step = min(
                max(soft_thresholded - weights[j], -_MAX_STEP_SIZE), _MAX_STEP_SIZE
            )
            if step:
                weights[j] += step
                margins[rows] += step * values
    return weights, _sigmoid(margins)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _best_threshold(y_prob: np.ndarray, y_true: np.ndarray) -> tuple[float, float]:
    """Return the threshold that maximises F1 (the middle one if tied) and its F1 score.

    Candidate thresholds stay well above the base rate, so an uninformative model predicts no positives.
    """
    base_rate = y_true.mean() if len(y_true) else 0.0
    thresholds = base_rate + (1 - base_rate) * np.linspace(0.1, 0.9, 33)
    y_pred = y_prob > thresholds[:, None]
    f1 = 2 * (y_pred @ y_true) / np.maximum(y_pred.sum(axis=1) + y_true.sum(), 1)
    best_indices = np.flatnonzero(f1 == f1.max())
    return float(thresholds[best_indices[len(best_indices) // 2]]), float(f1.max())
