"""Distributed training of a single classifier across all symbols."""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from threading import Lock
from typing import NamedTuple

import numpy as np
from pyspark import RDD
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, xxhash64

from trendmill.kernels.boosting import Boosting
from trendmill.kernels.residuals import unpack
from trendmill.models.binning import (
    compute_bin_edges,
    repartition_blocks,
    sample_for_binning,
    coalesce_blocks,
    build_binned_blocks,
    lookup_sampled_rows,
    build_sample_block,
    to_unbatched_rdd,
)
from trendmill.models.boosting import (
    BLOCK_STORAGE_LEVEL,
    fit_boosted_trees,
    get_required_subsamples,
)
from trendmill.models.trees import Tree, read_trees, staged_chances, trees_to_dataframe
from trendmill.operators.scaling import Scaler
from trendmill.runtime import checkpoint, create_small_dataframe
from trendmill.settings import FEATURES
from trendmill.sources.results import ResultStore

log = logging.getLogger(__name__)

# Every tree level is a Spark job, so each task needs many rows to offset its scheduling overhead.
_MIN_ROWS_PER_TASK = 250_000
_MAX_ROWS_PER_TASK = 1_000_000
_MIN_TASKS = 2
# Each level waits for its slowest task, and multiples of 12 divide evenly across most core counts.
_TASK_COUNT_STEP = 12
# Each fit in a batch adds an eight-byte margin to every cached row.
_MAX_FITS_PER_BATCH = 18
# Up to this many rows, a full shuffle is cheaper than the extra jobs needed to avoid it.
_MOST_ROWS_MOVED_ANYWAY = 500_000

_SCALER_SCHEMA = "position int, feature string, mean double, scale double"


class NoTrainingRowsError(ValueError):
    """Raised when the training set is empty."""


class Trial(NamedTuple):
    """A training configuration: boosting settings and the features to use."""

    settings: Boosting
    features: tuple[str, ...]


@dataclass(frozen=True)
class DirectionModel:
    """A fitted tree ensemble, with the scaler and feature order it expects."""

    scaler: Scaler
    trees: Sequence[Tree]

    def score(self, rows: DataFrame) -> DataFrame:
        """Add the predicted ``probability`` of label 1 to rows of unscaled features."""
        probabilities = staged_chances(
            self.scaler.array(), [(self.trees, [len(self.trees)])]
        )
        return rows.withColumn("probability", probabilities[0])

    def importances(self) -> dict[str, float]:
        """Return each feature's normalised impurity reduction; uniform if no tree has a split."""
        gains = np.zeros(len(self.scaler.features))
        for tree in self.trees:
            np.add.at(gains, tree.splits[:, 1].astype(int), tree.gains)
        if not gains.any():
            gains += 1
        return dict(
            zip(self.scaler.features, (gains / gains.sum()).tolist(), strict=True)
        )

    def first_trees(self, count: int) -> "DirectionModel":
        """Return the model truncated to its first ``count`` trees, without refitting."""
        return DirectionModel(self.scaler, self.trees[:count])

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model under ``path``, overwriting any existing model."""
        store = ResultStore(spark, path)
        store.save("trees", trees_to_dataframe(spark, self.trees))
        records = [
            (position, name, *statistics)
            for position, (name, statistics) in enumerate(
                self.scaler.statistics.items()
            )
        ]
        store.save("scaler", create_small_dataframe(spark, records, _SCALER_SCHEMA))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DirectionModel":
        """Load a model written by :meth:`save`."""
        records = sorted(
            spark.read.schema(_SCALER_SCHEMA).parquet(f"{path}/scaler").collect()
        )
        scaler = Scaler({row.feature: (row.mean, row.scale) for row in records})
        return cls(scaler, read_trees(spark, f"{path}/trees"))


class TrainingSet:
    """Labelled rows, scaled and partitioned once for reuse across fits.

    Sampling for bin edges and subsamples depends on row position, so the layout is derived only
    from the row count and a content hash, then checkpointed. The same rows therefore give the same
    model, up to rounding, regardless of input order, cluster or executor loss.

    Without subsampling, only the bin edge sample depends on position. Large datasets then shuffle
    just the row hashes, look up the sampled rows, and bin all rows in their existing partitions.
    """

    def __init__(
        self, rows: DataFrame, features: Sequence[str] = FEATURES, label: str = "target"
    ):
        self.scaler = Scaler.fit(rows, features)
        self.n_rows = self.scaler.n_rows
        if not self.n_rows:
            raise NoTrainingRowsError(
                "There are no training rows. Are the series long enough?"
            )
        helper_cols = {
            "_label": col(label).cast("double"),
            "_place": xxhash64(*features, label),
        }
        feature_cols = [
            col(name).alias(f"x{n}") for n, name in enumerate(self.scaler.features)
        ]
        self._scaled = self.scaler.transform(rows.withColumns(helper_cols)).select(
            *feature_cols, col("_label").alias("label"), col("_place").alias("place")
        )
        self._binnings = {}
        self._samples = {}
        self._lock = Lock()

    @cached_property
    def _rows(self) -> DataFrame:
        """The scaled features and label, deterministically partitioned, sorted and checkpointed."""
        return checkpoint(self._placed(self._scaled).drop("place"))

    @property
    def _points(self) -> DataFrame:
        """The rows in MLlib's ``features``/``label`` format, with their layout preserved."""
        vector = array_to_vector(array(*self._rows.columns[:-1]))
        return self._rows.select(vector.alias("features"), "label")

    def fit(
        self, settings: Boosting = Boosting(), features: Sequence[str] | None = None
    ) -> DirectionModel:
        """Fit a model on the given features, or on all features by default."""
        [model] = self._fit_together(
            [Trial(settings, tuple(features or self.scaler.features))]
        )
        return model

    def fit_all(self, trials: Sequence[Trial]) -> list[DirectionModel]:
        """Fit one model per trial, as :meth:`fit` would, but sharing passes over the data."""
        if len(trials) == 1:
            return [self.fit(*trials[0])]
        models = {}
        for seed in sorted({trial.settings.seed for trial in trials}):
            seed_trials = [trial for trial in trials if trial.settings.seed == seed]
            for start in range(0, len(seed_trials), _MAX_FITS_PER_BATCH):
                batch = seed_trials[start : start + _MAX_FITS_PER_BATCH]
                models.update(zip(batch, self._fit_together(batch), strict=True))
        return [models[trial] for trial in trials]

    def _fit_together(self, trials: Sequence[Trial]) -> list[DirectionModel]:
        """Fit a batch of trials with the same seed in shared Spark jobs."""
        settings = [_validate_settings(trial.settings) for trial in trials]
        log.info("Fitting %s to %d rows", settings, self.n_rows)
        feature_index = self.scaler.features.index
        fits = [
            (trial.settings, [feature_index(name) for name in trial.features])
            for trial in trials
        ]
        binned = self._binned(settings[0].seed, get_required_subsamples(settings))
        ensembles = fit_boosted_trees(
            self._scaled.sparkSession, *binned, fits, self._samples[settings[0].seed]
        )
        return [
            DirectionModel(self.scaler.only(trial.features), trees)
            for trial, trees in zip(trials, ensembles, strict=True)
        ]

    def _binned(self, seed: int, draws: tuple) -> tuple[RDD, list[np.ndarray]]:
        """Return the binned blocks and bin edges, cached for later fits on any feature subset."""
        with self._lock:
            if (seed, draws) not in self._binnings:
                packed_df, edges, self._samples[seed] = self._packed(seed, draws)
                blocks = to_unbatched_rdd(coalesce_blocks(packed_df.rdd).map(unpack))
                self._binnings[seed, draws] = blocks.persist(BLOCK_STORAGE_LEVEL), edges
            return self._binnings[seed, draws]

    def _packed(
        self, seed: int, draws: tuple
    ) -> tuple[DataFrame, list[np.ndarray], dict]:
        """Return the packed blocks in a stable order, their bin edges and the binned sample."""
        if draws or self.n_rows <= _MOST_ROWS_MOVED_ANYWAY:
            sample = sample_for_binning(self._rows, self.n_rows, seed)
            edges = compute_bin_edges(sample, self.n_rows)
            packed_df = build_binned_blocks(self._rows, edges, seed, draws)
        else:
            sampled_hashes = sample_for_binning(
                self._placed(self._scaled.select("place")), self.n_rows, seed
            )
            sample = lookup_sampled_rows(self._scaled, sampled_hashes)
            edges = compute_bin_edges(sample, self.n_rows)
            packed_df = build_binned_blocks(
                self._scaled.drop("place"), edges, seed, draws
            )
            packed_df = repartition_blocks(packed_df, self._task_count())
        return packed_df, edges, build_sample_block(sample, edges)

    def _placed(self, rows: DataFrame) -> DataFrame:
        return rows.repartition(self._task_count(), "place").sortWithinPartitions(
            "place"
        )

    def _task_count(self) -> int:
        max_tasks = math.ceil(self.n_rows / _MIN_ROWS_PER_TASK)
        required_tasks = _TASK_COUNT_STEP * math.ceil(
            self.n_rows / (_TASK_COUNT_STEP * _MAX_ROWS_PER_TASK)
        )
        return max(min(max_tasks, required_tasks), _MIN_TASKS)


def fit_classifier(
    rows: DataFrame, features: Sequence[str] = FEATURES, settings: Boosting = Boosting()
) -> DirectionModel:
    """Fit a scaler and a classifier for ``target``. ``rows`` is evaluated several times."""
    return TrainingSet(rows, features).fit(settings)


def stage_probabilities(stages: Sequence[tuple[DirectionModel, list[int]]]) -> Column:
    """Return an array of probabilities per model and tree count, for models of one training set."""
    scaler = Scaler(
        dict(item for model, _ in stages for item in model.scaler.statistics.items())
    )
    ensembles = []
    for model, tree_counts in stages:
        feature_indices = [
            scaler.features.index(name) for name in model.scaler.features
        ]
        ensembles.append(
            ([tree.on_features(feature_indices) for tree in model.trees], tree_counts)
        )
    return staged_chances(scaler.array(), ensembles)


def _validate_settings(settings: Boosting) -> Boosting:
    if not (0 < settings.learning_rate <= 1 and 0 < settings.subsample <= 1):
        raise ValueError("learning_rate and subsample must be above 0 and at most 1.")
    if settings.max_depth < 0 or settings.n_estimators < 1:
        raise ValueError("max_depth must be at least 0, and n_estimators at least 1.")
    return settings
