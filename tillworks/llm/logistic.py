"""Fit a classifier chain of sparse logistic regression models on a bounded sample.

The sample is given as posting lists, which map each word to the rows that contain it. A target is
1, 0, or NaN if unlabeled.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import copysign

import numpy as np

Postings = Mapping[str, np.ndarray]

MAX_CANDIDATE_WORDS = 500
MAX_ITERATIONS = 20

# L1 zeroes the weights of spuriously correlated words, which would otherwise add up and decide the
# prediction for long texts. L2 spreads the weight across predictive words that tend to co-occur.
L1_PENALTY = 0.2
L2_PENALTY = 1.0

_MIN_LOG_ODDS = -30.0
_INTERCEPT_SCALING = 100.0
_WORD_BATCH_SIZE = 32


@dataclass(frozen=True)
class LinearModel:
    """Weights for word features and for the probabilities of earlier categories in the chain."""

    bias: float
    words: dict[str, float]
    earlier: tuple[float, ...]

    def predict(
        self, postings: Postings, chain_probs: Sequence[np.ndarray], num_rows: int
    ) -> np.ndarray:
        margin = np.full(num_rows, self.bias) + sum(
            w * p for w, p in zip(self.earlier, chain_probs)
        )
        for word, weight in self.words.items():
            margin[postings[word]] += weight
        return _sigmoid(margin)


def fit_chain(
    postings: Postings, targets: np.ndarray, folds: np.ndarray
) -> list[LinearModel]:
    """Fit one model per target column, with earlier models' out-of-fold predictions as features."""
    models, chain_probs = [], []
    for target in targets.T:
        models.append(fit_model(postings, chain_probs, target))
        if len(models) < targets.shape[1]:
            chain_probs.append(
                predict_out_of_fold(postings, chain_probs, target, folds)
            )
    return models


def predict_out_of_fold(
    postings: Postings,
    chain_probs: Sequence[np.ndarray],
    target: np.ndarray,
    folds: np.ndarray,
) -> np.ndarray:
    """Predict each row's probability, selecting features and fitting on the other folds only."""
    predictions = np.empty(len(target))
    for fold in np.unique(folds):
        is_held_out = folds == fold
        model = fit_model(postings, chain_probs, np.where(is_held_out, np.nan, target))
        predictions[is_held_out] = model.predict(postings, chain_probs, len(target))[
            is_held_out
        ]
    return predictions


def fit_model(
    postings: Postings, chain_probs: Sequence[np.ndarray], target: np.ndarray
) -> LinearModel:
    """Fit an elastic-net logistic regression by coordinate descent with clipped Newton steps.

    Each word feature is scaled by the magnitude of its naive Bayes log odds (Wang and Manning,
    ACL 2012), so words that are predictive on their own are penalized less.
    """
    if not (target == 1).any():
        return LinearModel(_MIN_LOG_ODDS, {}, (0.0,) * len(chain_probs))
    is_labeled = ~np.isnan(target)
    labeled_rows = np.flatnonzero(is_labeled)
    scales = _select_word_features(postings, target)
    indicators = [
        labeled_rows,
        *(postings[word][is_labeled[postings[word]]] for word in scales),
    ]
    features = [(rows, np.ones(len(rows))) for rows in indicators]
    features += [
        (labeled_rows, category_probs[labeled_rows]) for category_probs in chain_probs
    ]
    feature_scales = [_INTERCEPT_SCALING, *scales.values(), *[1.0] * len(chain_probs)]

    weights = [0.0] * len(features)
    margin = np.zeros(len(target))
    for _ in range(MAX_ITERATIONS):
        for i, ((rows, values), scale) in enumerate(zip(features, feature_scales)):
            probs = _sigmoid(margin[rows])
            hessian = float(values**2 @ (probs * (1 - probs)))
            numerator = weights[i] * hessian + float(values @ (target[rows] - probs))
            soft_thresholded = copysign(
                max(abs(numerator) - L1_PENALTY / scale, 0), numerator
            )
            proposed_weight = soft_thresholded / (hessian + L2_PENALTY / scale**2)
            if step := min(max(proposed_weight - weights[i], -1), 1):
                weights[i] += step
                margin[rows] += step * values

    word_weights = {word: weight for word, weight in zip(scales, weights[1:]) if weight}
    return LinearModel(weights[0], word_weights, tuple(weights[len(indicators) :]))


def _select_word_features(postings: Postings, target: np.ndarray) -> dict[str, float]:
    """Select the words most correlated with the target, strongest first.

    Each word maps to its absolute log odds ratio relative to the overall positive rate.
    """
    prior = np.nanmean(target)
    if not postings or prior == 1:
        return {}
    is_labeled = ~np.isnan(target)
    counts, positives = _count_rows_by_label(postings, is_labeled, target == 1)
    scores = np.abs(positives - counts * prior) / np.sqrt(
        counts * (1 - counts / is_labeled.sum()) + 1
    )
    log_ratios = np.abs(
        np.log(
            (positives + prior) / (counts - positives + 1 - prior) * (1 - prior) / prior
        )
    )
    candidates = np.flatnonzero((counts > 1) & (log_ratios > 0))
    top_indices = candidates[
        np.argsort(-scores[candidates], kind="stable")[:MAX_CANDIDATE_WORDS]
    ]
    words = list(postings)
    return {words[i]: float(log_ratios[i]) for i in top_indices}


def _count_rows_by_label(postings: Postings, *masks: np.ndarray) -> np.ndarray:
    """Count each word's rows matching each mask. Postings are copied in batches to bound memory."""
    posting_lists = list(postings.values())
    counts = []
    for start in range(0, len(posting_lists), _WORD_BATCH_SIZE):
        batch = posting_lists[start : start + _WORD_BATCH_SIZE]
        rows, offsets = np.concatenate(batch, dtype=np.intp), np.cumsum(
            [0, *map(len, batch[:-1])]
        )
        counts.append(
            [np.add.reduceat(mask[rows], offsets, dtype=np.int32) for mask in masks]
        )
    return np.concatenate(counts, axis=1)


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
