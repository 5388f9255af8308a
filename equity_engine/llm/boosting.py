"""Gradient-boosted trees with isotonic calibration, trained on a size-bounded matrix and applied on executors."""

from typing import NamedTuple

import numpy as np

_BINS = 64
_L2_PENALTY = 1.0
_MIN_SPLIT_GAIN = 0.5


class BoostedTrees:
    """Full binary trees for logistic loss, grown level-wise from gradient and Hessian histograms.

    Every feature indicates the positive class, so splits are constrained to be monotonically increasing.
    Each tree samples half of the features, which spreads importance across equally predictive ones.
    """

    def __init__(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        n_trees: int,
        depth: int,
        learning_rate: float,
    ):
        self.start = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
        self.trees: list[tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]] = []
        bin_edges = np.array([_compute_bin_edges(column) for column in features.T])
        bins = np.array(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(bin_edges, features.T)
            ]
        )
        rows = np.arange(len(labels))
        margins = np.full(len(labels), self.start)
        rng = np.random.default_rng(len(labels))
        for _ in range(n_trees):
            sampled_features = rng.permutation(len(bins))[: (len(bins) + 1) // 2]
            probs = 1 / (1 + np.exp(-margins))
            residuals, hessians = labels - probs, probs * (1 - probs)
            nodes, levels = np.zeros(len(labels), np.int64), []
            for level in range(depth):
                best_indices, split_bins = _find_best_splits(
                    bins[sampled_features], nodes, 1 << level, residuals, hessians
                )
                split_features = sampled_features[best_indices]
                levels.append((split_features, bin_edges[split_features, split_bins]))
                nodes = 2 * nodes + (
                    bins[split_features[nodes], rows] > split_bins[nodes]
                )
            residual_sum, hessian_sum = (
                np.bincount(nodes, values, 1 << depth)
                for values in (residuals, hessians)
            )
            self.trees.append(
                (
                    levels,
                    leaf_values := learning_rate
                    * residual_sum
                    / (hessian_sum + _L2_PENALTY),
                )
            )
            margins += leaf_values[nodes]

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log-odds of the positive class."""
        rows = np.arange(len(features))
        margins = np.full(len(features), self.start)
        for levels, leaf_values in self.trees:
            nodes = np.zeros(len(features), np.int64)
            for split_features, thresholds in levels:
                nodes = 2 * nodes + (
                    features[rows, split_features[nodes]] > thresholds[nodes]
                )
            margins += leaf_values[nodes]
        return margins


class Calibration(NamedTuple):
    """A non-decreasing mapping from margins to probabilities."""

    margins: np.ndarray
    chances: np.ndarray

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> "Calibration":
        """Fit an isotonic regression using the pool adjacent violators algorithm (PAVA)."""
        values, groups = np.unique(margins, return_inverse=True)
        pools: list[tuple[float, float, float, int]] = []
        for high, positives, count in zip(
            values, np.bincount(groups, labels), np.bincount(groups)
        ):
            low = high
            while pools and pools[-1][2] * count >= positives * pools[-1][3]:
                low, _, prev_positives, prev_count = pools.pop()
                positives, count = positives + prev_positives, count + prev_count
            pools.append((low, high, positives, count))
        knots = {
            bound: positives / count
            for low, high, positives, count in pools
            for bound in (low, high)
        }
        return cls(np.array(list(knots)), np.array(list(knots.values())))

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return np.interp(margins, self.margins, self.chances)


class CalibratedTrees:
    """An average of one ensemble per cross-validation fold, calibrated on out-of-fold margins.

    With fewer than two classes or two folds, training is skipped and every prediction is the positive class rate.
    """

    def __init__(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        folds: np.ndarray,
        n_trees: int = 30,
        depth: int = 3,
        learning_rate: float = 0.3,
    ):
        self.ensembles: list[BoostedTrees] = []
        self.calibration = Calibration(
            np.zeros(1), np.array([labels.mean() if len(labels) else 0.0])
        )
        if len(set(labels)) < 2 or len(set(folds)) < 2:
            return
        oof_margins = np.zeros(len(labels))
        for fold in np.unique(folds):
            is_holdout = folds == fold
            self.ensembles.append(
                BoostedTrees(
                    features[~is_holdout],
                    labels[~is_holdout],
                    n_trees,
                    depth,
                    learning_rate,
                )
            )
            oof_margins[is_holdout] = self.ensembles[-1].margins(features[is_holdout])
        self.calibration = Calibration.fit(oof_margins, labels)

    def chances(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated positive class probability for each row."""
        margins = [ensemble.margins(features) for ensemble in self.ensembles] or [
            np.zeros(len(features))
        ]
        return self.calibration(np.mean(margins, axis=0))


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return midpoints between distinct values, evenly spaced by rank. The last edge is infinite, meaning no split."""
    values = np.unique(column)
    midpoints = np.append((values[1:] + values[:-1]) / 2, np.inf)
    return midpoints[np.linspace(0, len(midpoints) - 1, _BINS).round().astype(int)]


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature index and last left-child bin of each node's highest-gain split.

    Nodes with no qualifying split get the final bin, which sends every row left.
    """
    gains = []
    for feature_bins in bins:
        histogram_indices = nodes * _BINS + feature_bins
        cum_residual, cum_hessian = (
            np.bincount(histogram_indices, values, n_nodes * _BINS)
            .reshape(n_nodes, _BINS)
            .cumsum(axis=1)
            for values in (residuals, hessians)
        )
        left = cum_residual / (cum_hessian + _L2_PENALTY)
        right = (cum_residual[:, -1:] - cum_residual) / (
            cum_hessian[:, -1:] - cum_hessian + _L2_PENALTY
        )
        gain = cum_residual * left + (cum_residual[:, -1:] - cum_residual) * right
        gain[:, :-1] = np.where(left < right, gain - _MIN_SPLIT_GAIN, -np.inf)[:, :-1]
        gains.append(gain)
    return np.divmod(np.hstack(gains).argmax(axis=1), _BINS)
