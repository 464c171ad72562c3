"""In-memory gradient-boosted trees, for fitting many small groups in parallel Spark tasks.

MLlib cannot be called from inside a task. This module follows its ``GBTClassifier`` algorithm
(binned features, variance impurity, log loss, first tree with weight 1), so hyperparameters have
the same meaning in both.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

MAX_BINS = 32
_CACHE_BLOCK_ROWS = 1024
# Splitting at the first feature's last bin sends every row left, so it acts as "no split".
_NO_SPLIT_BIN = MAX_BINS - 1


class Boosting(NamedTuple):
    """Hyperparameters for gradient-boosted trees with log loss."""

    learning_rate: float = 0.1
    max_depth: int = 3
    n_estimators: int = 100
    subsample: float = 1.0
    seed: int = 42


def staged_probabilities(
    features: np.ndarray, labels: np.ndarray, settings: Boosting
) -> Iterator[np.ndarray]:
    """Train on the first ``len(labels)`` rows; yield probabilities for the rest after each tree."""
    n_train = len(labels)
    bin_indices = _histogram_indices(features, n_train)
    rng = np.random.default_rng(settings.seed)
    margin = np.zeros(len(features))
    weight = 1.0
    residuals = 2 * labels - 1
    for _ in range(settings.n_estimators):
        sample_rows = np.flatnonzero(rng.random(n_train) < settings.subsample)
        margin += weight * _fit_predict_tree(
            bin_indices, sample_rows, residuals[sample_rows], settings.max_depth
        )
        probabilities = (1 + np.tanh(margin)) / 2
        weight = settings.learning_rate
        residuals = 4 * (labels - probabilities[:n_train])
        yield probabilities[n_train:]


def _histogram_indices(features: np.ndarray, n_train: int) -> np.ndarray:
    """Map each value to a flat (feature, bin) index, using quantile bins of the training rows."""
    bin_indices = np.empty(
        features.shape, np.min_scalar_type(features.shape[1] * MAX_BINS)
    )
    for index, column in enumerate(features.T):
        values, counts = np.unique(column[:n_train], return_counts=True)
        edges = (values[:-1] + values[1:]) / 2
        if len(edges) >= MAX_BINS:
            ranks = np.arange(1, MAX_BINS) * n_train / MAX_BINS
            edges = np.unique(
                edges.take(np.searchsorted(counts.cumsum(), ranks), mode="clip")
            )
        bin_indices[:, index] = index * MAX_BINS + np.searchsorted(edges, column)
    return bin_indices


def _fit_predict_tree(
    bin_indices: np.ndarray,
    sample_rows: np.ndarray,
    residuals: np.ndarray,
    max_depth: int,
) -> np.ndarray:
    """Fit a regression tree level by level on the sampled rows, and predict all rows.

    Histograms are kept only for splittable nodes, which are a minority in a deep tree on few rows.
    """
    row_offsets = np.arange(0, bin_indices.size, bin_indices.shape[1])
    node_ids = np.zeros(len(bin_indices), np.intp)
    active_nodes = np.zeros(1, np.intp)
    histograms = _cumulative_histograms(
        bin_indices, sample_rows, residuals, node_ids[: len(sample_rows)], 1
    )
    for depth in range(1, max_depth + 1):
        split_bins = np.full(2 ** (depth - 1), _NO_SPLIT_BIN)
        split_bins[active_nodes] = best_splits = _best_cuts(histograms)
        node_ids = 2 * node_ids + (
            bin_indices.take(row_offsets + (split_bins // MAX_BINS).take(node_ids))
            > split_bins.take(node_ids)
        )
        sample_nodes = node_ids.take(sample_rows)
        node_sizes = np.bincount(sample_nodes, minlength=2**depth)
        if depth == max_depth:
            break
        # Histogram subtraction: scan only the smaller child and derive its sibling from the parent.
        smaller_children = (
            2 * active_nodes + (node_sizes[::2] > node_sizes[1::2])[active_nodes]
        )
        should_expand = (best_splits != _NO_SPLIT_BIN) & (
            node_sizes[smaller_children ^ 1] > 1
        )
        smaller_children = smaller_children[should_expand]
        if not len(smaller_children):
            break
        node_slots = np.full(len(node_sizes), -1)
        node_slots[smaller_children] = np.arange(len(smaller_children))
        sample_slots = node_slots.take(sample_nodes)
        [selected] = (sample_slots >= 0).nonzero()
        child_histograms = _cumulative_histograms(
            bin_indices,
            sample_rows[selected],
            residuals[selected],
            sample_slots[selected],
            len(smaller_children),
        )
        is_splittable = node_sizes[smaller_children] > 1
        histograms = np.concatenate(
            [
                histograms[should_expand] - child_histograms,
                child_histograms[is_splittable],
            ]
        )
        active_nodes = np.concatenate(
            [smaller_children ^ 1, smaller_children[is_splittable]]
        )
    return (
        np.bincount(sample_nodes, residuals, len(node_sizes))
        / np.maximum(node_sizes, 1)
    ).take(node_ids)


def _cumulative_histograms(
    bin_indices: np.ndarray,
    rows: np.ndarray,
    residuals: np.ndarray,
    node_ids: np.ndarray,
    n_nodes: int,
) -> np.ndarray:
    """Return the row count and residual sum at or below each bin, per node and feature.

    They are stored as the real and imaginary parts of a complex number, so one pass sums both.
    """
    n_features = bin_indices.shape[1]
    histograms = np.zeros(n_nodes * n_features * MAX_BINS, complex)
    for start in range(0, len(rows), _CACHE_BLOCK_ROWS):
        chunk = slice(start, start + _CACHE_BLOCK_ROWS)
        flat_indices = bin_indices.take(rows[chunk], axis=0) + node_ids[chunk, None] * (
            n_features * MAX_BINS
        )
        np.add.at(
            histograms,
            flat_indices.ravel(),
            (1 + 1j * residuals[chunk]).repeat(n_features),
        )
    return histograms.reshape(-1, MAX_BINS).cumsum(axis=1).reshape(n_nodes, -1)


def _best_cuts(totals: np.ndarray) -> np.ndarray:
    """Return the split with the largest variance reduction for each node."""
    left_counts = totals.real.copy()
    node_totals = totals[:, _NO_SPLIT_BIN, None]
    gain = left_counts * (node_totals.imag / np.maximum(node_totals.real, 1))
    gain -= totals.imag
    gain *= gain
    left_counts *= node_totals.real - left_counts
    gain /= np.maximum(left_counts, 1, out=left_counts)
    return np.where(gain.max(axis=1) < 1e-12, _NO_SPLIT_BIN, gain.argmax(axis=1))
