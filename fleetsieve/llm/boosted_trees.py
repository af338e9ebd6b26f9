"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays.

See Friedman, "Greedy function approximation: a gradient boosting machine", 2001, and Ke et al.,
"LightGBM: a highly efficient gradient boosting decision tree", NeurIPS 2017.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from fleetsieve.session import register_module_by_value

register_module_by_value(__name__)


@dataclass(frozen=True)
class BoostingParams:
    """Gradient boosting hyperparameters.

    Attributes:
        bins: Number of quantile bins per feature.
        feature_share: Fraction of features sampled as split candidates for each tree.
        penalty: L2 regularisation strength for leaf values.
    """

    trees: int = 100
    depth: int = 4
    learning_rate: float = 0.2
    bins: int = 128
    feature_share: float = 0.4
    penalty: float = 1.0
    seed: int = 0


@dataclass(frozen=True)
class BoostedTrees:
    """Ensemble of complete binary trees, one per array row. Node n has children 2n + 1 and 2n + 2.

    Attributes:
        base: Initial prediction, in log odds.
        features: Split feature index of each internal node.
        thresholds: Split thresholds; greater values go right. Infinite if a node does not split.
        leaves: Contribution of each leaf to the log odds.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        labels: np.ndarray,
        params: BoostingParams = BoostingParams(),
    ) -> Self:
        """Fit by minimising logistic loss. A model trained on no rows always predicts 0.5."""
        edges = np.array([_bin_edges(values, params.bins) for values in rows.T])
        binned = np.array(
            [np.searchsorted(bins, values) for bins, values in zip(edges, rows.T)]
        )
        base_score = float(
            np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        )
        logits = np.full(len(labels), base_score)
        trees = []
        rng = np.random.default_rng(params.seed)
        features_per_tree = max(1, round(params.feature_share * len(edges)))
        for _ in range(params.trees):
            sampled = rng.permutation(len(edges))[:features_per_tree]
            probs = _sigmoid(logits)
            features, split_bins, leaves, leaf_indices = _grow_tree(
                binned[sampled], probs - labels, probs * (1 - probs), params
            )
            logits += leaves[leaf_indices]
            trees.append(
                (sampled[features], edges[sampled[features], split_bins], leaves)
            )
        return cls(base_score, *map(np.array, zip(*trees)))

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict each row's positive-class probability, vectorised over rows and trees."""
        tree_ids = np.arange(len(self.leaves))
        num_internal = self.features.shape[1]
        nodes = np.zeros((len(rows), len(tree_ids)), np.int64)
        for _ in range(num_internal.bit_length()):
            values = np.take_along_axis(rows, self.features[tree_ids, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_ids, nodes])
        return _sigmoid(
            self.base + self.leaves[tree_ids, nodes - num_internal].sum(axis=1)
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Return upper bin edges at the midpoints between quantiles, padded with infinity."""
    edges = np.full(bins, np.inf)
    if len(values):
        quantiles = np.unique(
            np.quantile(values, np.linspace(0, 1, bins), method="nearest")
        )
        edges[: len(quantiles) - 1] = (quantiles[:-1].astype(float) + quantiles[1:]) / 2
    return edges


def _grow_tree(
    binned: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Grow one tree level-wise.

    Returns split features, split bins (the last bin sent left), leaf values and each row's leaf.
    """
    bins, features, split_bins = params.bins, [], []
    nodes = np.zeros(len(gradients), np.int64)
    for level in range(params.depth):
        shape = (2**level, len(binned), bins)
        hist_indices = (
            nodes * len(binned) + np.arange(len(binned))[:, None]
        ) * bins + binned
        grad, hess = (
            np.bincount(
                hist_indices.ravel(), np.tile(values, len(binned)), np.prod(shape)
            )
            .reshape(shape)
            .cumsum(axis=2)
            for values in (gradients, hessians)
        )
        scores = grad**2 / (hess + params.penalty)
        scores += (grad[..., -1:] - grad) ** 2 / (
            hess[..., -1:] - hess + params.penalty
        )
        gains = (scores - scores[..., -1:]).reshape(2**level, -1)
        # Splitting after the last bin sends all rows left.
        feature, split = np.divmod(
            np.where(gains.max(1) > 1e-9, gains.argmax(1), bins - 1), bins
        )
        nodes = 2 * nodes + (
            binned[feature[nodes], np.arange(len(nodes))] > split[nodes]
        )
        features.append(feature)
        split_bins.append(split)
    grad, hess = (np.bincount(nodes, v, 2**params.depth) for v in (gradients, hessians))
    leaves = -params.learning_rate * grad / (hess + params.penalty)
    return np.concatenate(features), np.concatenate(split_bins), leaves, nodes
