"""Histogram-based gradient boosting as a chain of Spark aggregations shared by multiple fits.

Each job sums the residuals per node, feature and bin for the next tree level of every fit. Only
these histograms reach the driver, and their size is independent of the row count. The algorithm
matches MLlib's ``GBTClassifier``: variance impurity, log loss and a first tree with weight 1.

A tree's first job speculatively aggregates both children of its predicted root split. If the full
histograms confirm that split, they are reused for the second level. A correct prediction saves a
job; the prediction never affects which split is chosen.
"""

import math
from collections.abc import Sequence
from functools import partial
from operator import itemgetter

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import SparkSession

from trendmill.folders import ManagedFolders
from trendmill.kernels.boosting import Boosting
from trendmill.kernels.residuals import add_trees, tally
from trendmill.kernels.workers import with_settled_heap
from trendmill.models.binning import to_unbatched_rdd
from trendmill.models.trees import Tree

# Blocks are already bytes, so serialising and compressing them again would only add overhead.
BLOCK_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER

_TREES_PER_CHECKPOINT = 20
# Replaying up to this many splits in every job is cheaper than re-caching the margins.
_MAX_REPLAYED_SPLITS = 21
_HISTOGRAM_MERGE_FAN_IN = 100
# Gains, and relative differences between gains, below these values are floating-point noise.
_MIN_GAIN = 1e-16
_TIE_TOLERANCE = 1e-10

_NO_SPLITS = np.zeros((0, 3), np.int32)
_ROOT, _CHILDREN = np.array([0]), np.array([1, 2])


def get_required_subsamples(fits: Sequence[Boosting]) -> tuple[tuple[float, int], ...]:
    """Return the distinct subsamples these fits need, as sorted (fraction, tree index) pairs."""
    subsampled_fits = [fit for fit in fits if fit.subsample < 1]
    return tuple(
        sorted(
            {
                (fit.subsample, n)
                for fit in subsampled_fits
                for n in range(fit.n_estimators)
            }
        )
    )


def fit_boosted_trees(
    spark: SparkSession,
    blocks: RDD,
    edges: Sequence[np.ndarray],
    fits: Sequence[tuple[Boosting, list[int]]],
    sample: dict | None = None,
) -> list[list[Tree]]:
    """Train one tree ensemble for each (settings, feature indices) pair in ``fits``.

    ``blocks`` must be binned by ``edges`` and have masks for :func:`get_required_subsamples`.
    ``sample`` is an optional block of sampled rows used to predict root splits.
    """
    mask_indices = {
        subsample: i
        for i, subsample in enumerate(get_required_subsamples([fit for fit, _ in fits]))
    }
    n_bins = 1 + max(len(thresholds) for thresholds in edges)
    margin_cache = _MarginCache(spark, blocks)
    ensembles = [[] for _ in fits]
    split_predictors = {
        fit_id: _RootSplitPredictor(sample, features, n_bins)
        for fit_id, (settings, features) in enumerate(fits)
        if sample and settings.max_depth > 1 and settings.subsample == 1
    }
    try:
        for tree_idx in range(max(settings.n_estimators for settings, _ in fits)):
            builders = {
                fit_id: _TreeBuilder(
                    settings, features, mask_indices.get((settings.subsample, tree_idx))
                )
                for fit_id, (settings, features) in enumerate(fits)
                if tree_idx < settings.n_estimators
            }
            for fit_id in builders.keys() & split_predictors:
                builders[fit_id].guess = split_predictors[fit_id].first_split()
            while requests := {
                fit_id: builder.request()
                for fit_id, builder in builders.items()
                if builder.is_open
            }:
                for fit_id, histograms in margin_cache.totals(n_bins, requests).items():
                    builders[fit_id].add(histograms)
            updates = {
                fit_id: builder.step(is_first=tree_idx == 0)
                for fit_id, builder in builders.items()
            }
            margin_cache.add(
                updates, checkpointed=(tree_idx + 1) % _TREES_PER_CHECKPOINT == 0
            )
            for fit_id in builders.keys() & split_predictors:
                split_predictors[fit_id].follow(builders[fit_id].root, updates[fit_id])
            for fit_id, (splits, values) in updates.items():
                feature_index = builders[fit_id].features.index
                threshold_splits = [
                    (node, feature_index(f), edges[f][bin_idx])
                    for node, f, bin_idx in splits.tolist()
                ]
                ensembles[fit_id].append(
                    Tree(
                        np.reshape(threshold_splits, (-1, 3)),
                        values,
                        builders[fit_id].gains,
                    )
                )
    finally:
        margin_cache.release()
    return ensembles


class _MarginCache:
    """Tracks each fit's current margin for every row of the cached blocks.

    The bins never change, so margins are cached and checkpointed separately, then zipped with them.
    """

    def __init__(self, spark: SparkSession, blocks: RDD):
        self._blocks = blocks
        self._cached = []
        self._checkpoints = []
        self._bins = to_unbatched_rdd(blocks)
        self._replayed = 0
        self._folders = ManagedFolders(spark, spark.sparkContext.getCheckpointDir())
        self._depth = math.ceil(
            math.log(blocks.getNumPartitions() + 1, _HISTOGRAM_MERGE_FAN_IN)
        )

    def totals(self, n_bins: int, requests: dict[int, tuple]) -> dict[int, np.ndarray]:
        """Aggregate the requested histograms in one job, then free stale caches and checkpoints."""
        blocks = self._blocks.mapPartitions(with_settled_heap)
        partials = blocks.mapPartitions(partial(tally, n_bins, requests))
        histograms = partials.treeReduce(
            lambda a, b: {fit_id: a[fit_id] + b[fit_id] for fit_id in a}, self._depth
        )
        self.release(keep=1)
        return histograms

    def add(self, trees: dict[int, tuple], checkpointed: bool) -> None:
        """Lazily add one tree per fit to the margins; the next job applies them."""
        self._blocks = self._blocks.map(partial(add_trees, trees))
        self._replayed += sum(len(splits) for splits, _ in trees.values())
        if not checkpointed and self._replayed <= _MAX_REPLAYED_SPLITS:
            return
        margins = self._blocks.mapPartitions(with_settled_heap).map(
            itemgetter("margins")
        )
        if checkpointed:
            margins.checkpoint()
            self._checkpoints.append(f"rdd-{margins.id()}")
            self._folders.name(self._checkpoints[-1])
        self._cached.append(to_unbatched_rdd(margins).persist(BLOCK_STORAGE_LEVEL))
        pairs = self._bins.zip(self._cached[-1])
        self._blocks, self._replayed = (
            pairs.map(lambda pair: pair[0] | {"margins": pair[1]}),
            0,
        )

    def release(self, keep: int = 0) -> None:
        """Free all but the latest ``keep`` caches and checkpoints created by this instance."""
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()
        while len(self._checkpoints) > keep:
            self._folders.remove([self._checkpoints.pop(0)])


class _RootSplitPredictor:
    """Predicts the root split of the next tree, for fits without subsampling.

    Residuals change little between trees. The previous root's exact histogram, adjusted by the
    change seen in a sample, is therefore a much better estimate than the sample's histogram alone.
    """

    def __init__(self, sample: dict, features: list[int], n_bins: int):
        self._sample = sample
        self._features = features
        self._n_bins = n_bins
        self._sampled = self._expected = self._tally()

    def first_split(self) -> np.ndarray | None:
        """Return the predicted root split as a one-row array, or None if no gain is expected."""
        [flat_idx], [gain] = _best_cuts(self._expected.cumsum(axis=2).reshape(1, -1))
        feature_idx, bin_idx = divmod(flat_idx, self._n_bins)
        return (
            np.int32([(0, self._features[feature_idx], bin_idx)])
            if gain > _MIN_GAIN
            else None
        )

    def follow(
        self, root_hist: np.ndarray, update: tuple[np.ndarray, np.ndarray]
    ) -> None:
        """Update the estimate from a finished tree's root histogram and margin update."""
        self._sample = add_trees({0: update}, self._sample)
        prev_hist, self._sampled = self._sampled, self._tally()
        self._expected = root_hist + (self._sampled - prev_hist) * (
            root_hist.real.sum() / prev_hist.real.sum()
        )

    def _tally(self) -> np.ndarray:
        request = self._features, None, _NO_SPLITS, _ROOT
        return next(tally(self._n_bins, {0: request}, [self._sample]))[0]


class _TreeBuilder:
    """Grows a tree level by level, using histogram subtraction.

    Only the smaller child of each split is aggregated; its sibling is derived from the parent.
    """

    def __init__(self, settings: Boosting, features: list[int], mask_idx: int | None):
        self.features = features
        self.gains = np.zeros(0)
        self.is_open = True
        self._settings = settings
        self._draw = mask_idx
        self._depth = 0
        self._splits, self._totals = _NO_SPLITS, None
        self._wanted, self._parents = _ROOT, None
        self.guess = self.root = None

    def request(self) -> tuple:
        """Return the histogram request for the next level: (features, mask index, splits, nodes)."""
        if self.guess is not None:
            return self.features, self._draw, self.guess, _CHILDREN
        return self.features, self._draw, self._splits, self._wanted

    def add(self, histograms: np.ndarray) -> None:
        """Grow one level from the requested histograms, or two if the predicted split was right."""
        predicted_split, self.guess = self.guess, None
        if self._depth:
            self._add_level(histograms)
            return
        self.root = histograms.sum(axis=1, keepdims=True)
        self._add_level(self.root)
        if self.is_open and np.array_equal(self._splits, predicted_split):
            self._add_level(histograms[:, self._wanted - 1])

    def _add_level(self, histograms: np.ndarray) -> None:
        """Split each node of the deepest level whose best gain exceeds the minimum."""
        nodes, n_bins = self._wanted, histograms.shape[2]
        cum_hist = histograms.cumsum(axis=2).swapaxes(0, 1).reshape(len(nodes), -1)
        if self._depth:
            cum_hist = np.concatenate([cum_hist, self._parents - cum_hist])
            nodes = np.concatenate([nodes, np.where(nodes % 2, nodes + 1, nodes - 1)])
        else:
            self._totals = cum_hist[:, -1]
        flat_indices, gains = _best_cuts(cum_hist)
        [to_split] = (
            (gains > _MIN_GAIN) & (self._depth < self._settings.max_depth)
        ).nonzero()
        node_stats = cum_hist[to_split, -1]
        left_stats = cum_hist[to_split, flat_indices[to_split]]
        feature_indices, bin_indices = np.divmod(flat_indices[to_split], n_bins)
        splits = np.column_stack(
            [nodes[to_split], np.take(self.features, feature_indices), bin_indices]
        )
        self._wanted = (
            len(self._totals)
            + 2 * np.arange(len(to_split))
            + (2 * left_stats.real > node_stats.real)
        )
        self._totals = np.append(
            self._totals, np.column_stack([left_stats, node_stats - left_stats])
        )
        self._splits = np.concatenate([self._splits, splits], dtype=np.int32)
        self.gains = np.append(self.gains, gains[to_split] * node_stats.real)
        self._depth += 1
        self.is_open = len(to_split) > 0 and self._depth < self._settings.max_depth
        self._parents = cum_hist[to_split] if self.is_open else None

    def step(self, is_first: bool) -> tuple[np.ndarray, np.ndarray]:
        """Return the splits, with bin indices as thresholds, and each node's margin update."""
        weight = 1.0 if is_first else self._settings.learning_rate
        return self._splits, weight * (
            self._totals.imag / np.maximum(self._totals.real, 1)
        )


def _best_cuts(cum_hist: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split index and variance reduction. Ties go to the first split."""
    counts = cum_hist.real.copy()
    node_stats = cum_hist[:, -1, None]
    gains = (
        cum_hist.imag - counts * (node_stats.imag / np.maximum(node_stats.real, 1))
    ) ** 2
    counts *= node_stats.real - counts
    gains /= np.where(counts > 0, counts, np.inf)
    best_gains = gains.max(axis=1)
    return (gains >= best_gains[:, None] * (1 - _TIE_TOLERANCE)).argmax(
        axis=1
    ), best_gains
