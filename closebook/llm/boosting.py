"""Gradient-boosted trees with isotonic calibration, fitted on a bounded sample of dense features."""

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 64
_L2_REGULARIZATION = 1.0


@dataclass(frozen=True)
class Tree:
    """A complete binary tree in heap order. A row goes right if its feature value exceeds the node's threshold."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, rows: np.ndarray) -> np.ndarray:
        node = np.zeros(len(rows), np.int64)
        for _ in range(len(self.features).bit_length()):
            node = (
                2 * node
                + 1
                + (
                    rows[np.arange(len(rows)), self.features[node]]
                    > self.thresholds[node]
                )
            )
        return self.leaves[node - len(self.features)]


@dataclass(frozen=True)
class BoostedTrees:
    """An additive tree ensemble that predicts log odds. Each tree is a Newton step on the logistic loss."""

    prior: float
    trees: tuple[Tree, ...]

    @classmethod
    def fit(
        cls, rows: np.ndarray, labels: np.ndarray, trees: int, depth: int, rate: float
    ) -> "BoostedTrees":
        prior = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
        edges = np.array([_compute_bin_edges(column) for column in rows.T])
        bins = np.array(
            [
                np.searchsorted(column_edges, column)
                for column_edges, column in zip(edges, rows.T, strict=True)
            ]
        )
        margins = np.full(len(rows), prior)
        fitted_trees = []
        for _ in range(trees):
            probs = 1 / (1 + np.exp(-margins))
            fitted_trees.append(
                _grow_tree(
                    bins, edges, labels - probs, probs * (1 - probs), depth, rate
                )
            )
            margins += fitted_trees[-1].predict(rows)
        return cls(prior, tuple(fitted_trees))

    def margins(self, rows: np.ndarray) -> np.ndarray:
        return sum(
            (tree.predict(rows) for tree in self.trees), np.full(len(rows), self.prior)
        )


@dataclass(frozen=True)
class CalibratedTrees:
    """One ensemble per fold, with a monotonic calibration curve from their mean margin to a probability."""

    ensembles: tuple[BoostedTrees, ...]
    margins: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        labels: np.ndarray,
        folds: np.ndarray,
        trees: int,
        depth: int,
        rate: float,
    ) -> "CalibratedTrees":
        """Fit one ensemble per held-out fold, then calibrate on the out-of-fold margins."""
        ensembles, oof_margins = [], np.zeros(len(rows))
        for fold in np.unique(folds):
            held_out = folds == fold
            ensembles.append(
                BoostedTrees.fit(rows[~held_out], labels[~held_out], trees, depth, rate)
            )
            oof_margins[held_out] = ensembles[-1].margins(rows[held_out])
        return cls(tuple(ensembles), *fit_isotonic(oof_margins, labels))

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Return the probability of label 1, or 0 if there was no training data."""
        if not self.ensembles:
            return np.zeros(len(rows))
        margins = np.mean(
            [ensemble.margins(rows) for ensemble in self.ensembles], axis=0
        )
        return np.interp(margins, self.margins, self.probabilities)


def fit_isotonic(
    scores: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression of labels on scores by pooling adjacent violators, and return its breakpoints."""
    unique_scores, inverse, counts = np.unique(
        scores, return_inverse=True, return_counts=True
    )
    pools: list[tuple[float, float, float, int]] = []
    for high, positives, count in zip(
        unique_scores, np.bincount(inverse, labels), counts, strict=True
    ):
        low = high
        while pools and pools[-1][2] * count >= positives * pools[-1][3]:
            low, _, prev_positives, prev_count = pools.pop()
            positives, count = positives + prev_positives, count + prev_count
        pools.append((low, high, positives, count))
    breakpoints = {
        score: positives / count
        for low, high, positives, count in pools
        for score in (low, high)
    }
    return np.array(list(breakpoints)), np.array(list(breakpoints.values()))


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return evenly sampled midpoints between adjacent distinct values, padded with infinity."""
    values = np.unique(column)
    midpoints = (values[1:] + values[:-1]) / 2
    if len(midpoints) >= _NUM_BINS:
        midpoints = midpoints[
            np.linspace(0, len(midpoints) - 1, _NUM_BINS - 1).astype(int)
        ]
    return np.pad(midpoints, (0, _NUM_BINS - len(midpoints)), constant_values=np.inf)


def _grow_tree(
    bins: np.ndarray,
    edges: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    rate: float,
) -> Tree:
    """Grow a tree level by level, splitting all nodes of a level at once using per-feature histograms."""
    node = np.zeros(len(residuals), np.int64)
    features = []
    thresholds = []
    for num_nodes in (2**level for level in range(depth)):
        hist_indices = node * _NUM_BINS + bins
        cum_residual, cum_hessian = (
            np.stack(
                [
                    np.bincount(idx, values, num_nodes * _NUM_BINS).reshape(
                        num_nodes, _NUM_BINS
                    )
                    for idx in hist_indices
                ],
                1,
            ).cumsum(2)
            for values in (residuals, hessians)
        )
        gain = cum_residual**2 / (cum_hessian + _L2_REGULARIZATION) + (
            cum_residual[..., -1:] - cum_residual
        ) ** 2 / (cum_hessian[..., -1:] - cum_hessian + _L2_REGULARIZATION)
        feature, split_bin = np.divmod(
            gain.reshape(num_nodes, -1).argmax(axis=1), _NUM_BINS
        )
        features.append(feature)
        thresholds.append(edges[feature, split_bin])
        node = 2 * node + (bins[feature[node], np.arange(len(node))] > split_bin[node])
    leaves = np.bincount(node, residuals, 2**depth) / (
        np.bincount(node, hessians, 2**depth) + _L2_REGULARIZATION
    )
    return Tree(np.concatenate(features), np.concatenate(thresholds), rate * leaves)
