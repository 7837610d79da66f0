"""Gradient-boosted trees for a yes-or-no label (Friedman, 2002), small enough to apply inside a task.

Feature matrices have a row for each feature and a column for each example.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_NUM_BINS = 32
_LEAF_PENALTY = 1.0


class Tree(NamedTuple):
    """A complete binary tree: level by level each node's feature and threshold, then the values of the leaves."""

    features: list[np.ndarray]
    thresholds: list[np.ndarray]
    leaves: np.ndarray

    def predict(self, matrix: np.ndarray) -> np.ndarray:
        """The value of each example's leaf."""
        cells = matrix.ravel()
        examples = np.arange(matrix.shape[1])
        nodes = np.zeros(len(examples), np.int64)
        for features, thresholds in zip(self.features, self.thresholds):
            values = cells.take((features * len(examples)).take(nodes) + examples)
            nodes = 2 * nodes + (values > thresholds.take(nodes))
        return self.leaves.take(nodes)


def _grow_tree(
    bins: np.ndarray,
    edges: np.ndarray,
    errors: np.ndarray,
    curvatures: np.ndarray,
    depth: int,
) -> Tree:
    """The tree whose splits, chosen from histograms, gain most by a Newton step on the loss."""
    feature_count, example_count = bins.shape
    cells = bins + np.arange(feature_count)[:, None] * _NUM_BINS
    nodes = np.zeros(example_count, np.int64)
    features, thresholds = [], []
    for level in range(depth):
        shape = (2**level, feature_count, _NUM_BINS)
        places = (cells + nodes * feature_count * _NUM_BINS).ravel()
        error, curvature = (
            np.bincount(places, np.tile(values, feature_count), np.prod(shape))
            .reshape(shape)
            .cumsum(axis=2)
            for values in (errors, curvatures)
        )
        other_error = error[..., -1:] - error
        other_curvature = curvature[..., -1:] - curvature
        gains = error**2 / (curvature + _LEAF_PENALTY) + other_error**2 / (
            other_curvature + _LEAF_PENALTY
        )
        feature, last_bin = np.divmod(
            gains.reshape(2**level, -1).argmax(axis=1), _NUM_BINS
        )
        features.append(feature)
        thresholds.append(edges[feature, last_bin])
        nodes = 2 * nodes + (
            bins[feature[nodes], np.arange(example_count)] > last_bin[nodes]
        )
    leaves = np.bincount(nodes, errors, 2**depth) / (
        np.bincount(nodes, curvatures, 2**depth) + _LEAF_PENALTY
    )
    return Tree(features, thresholds, leaves)


def fit_trees(
    matrix: np.ndarray,
    labels: np.ndarray,
    count: int = 60,
    depth: int = 5,
    rate: float = 0.3,
    share: float = 0.25,
) -> list[Tree]:
    """Trees whose summed values are the log-odds of the label. Each sees its own ``share`` of the examples."""
    edges = np.quantile(matrix, np.linspace(0, 1, _NUM_BINS), axis=1, method="lower").T
    edges[:, -1] = np.inf
    bins = np.array(
        [np.searchsorted(borders, values) for borders, values in zip(edges, matrix)],
        np.uint8,
    )
    random = np.random.default_rng(0)
    odds = np.zeros(len(labels))
    trees = []
    for _ in range(count):
        seen = np.flatnonzero(random.random(len(labels)) < share)
        chances = 1 / (1 + np.exp(-odds[seen]))
        tree = _grow_tree(
            bins.take(seen, axis=1),
            edges,
            labels[seen] - chances,
            chances * (1 - chances),
            depth,
        )
        trees.append(tree._replace(leaves=rate * tree.leaves))
        odds += trees[-1].predict(matrix)
    return trees


def predict_log_odds(trees: list[Tree], matrix: np.ndarray) -> np.ndarray:
    """What the trees together say about each example."""
    return sum((tree.predict(matrix) for tree in trees), np.zeros(matrix.shape[1]))
