"""Scoring and persistence for fitted decision trees."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from trendmill.folders import path_exists
from trendmill.kernels.residuals import by_column, predict_staged_probabilities
from trendmill.kernels.workers import with_settled_heap
from trendmill.runtime import create_small_dataframe

_SCHEMA = "position int, splits array<array<double>>, values array<double>, gains array<double>"


class Tree(NamedTuple):
    """A fitted decision tree.

    ``splits`` holds (node, feature, threshold) rows, ``values`` the margin update per node, and
    ``gains`` the reduction in squared error per split.
    """

    splits: np.ndarray
    values: np.ndarray
    gains: np.ndarray

    def on_features(self, feature_indices: Sequence[int]) -> "Tree":
        """Return a copy of the tree with its features remapped to ``feature_indices``."""
        splits = self.splits.copy()
        splits[:, 1] = np.take(feature_indices, splits[:, 1].astype(int))
        return self._replace(splits=splits)


def staged_chances(
    features_col: Column, stages: Sequence[tuple[Sequence[Tree], list[int]]]
) -> Column:
    """Score a feature array column, returning one probability per ensemble and tree count."""
    raw_stages = [
        ([(tree.splits, tree.values) for tree in trees], tree_counts)
        for trees, tree_counts in stages
    ]

    @arrow_udf("array<double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in map(by_column, with_settled_heap(batches)):
            probs = np.column_stack(
                [
                    p
                    for stage in raw_stages
                    for p in predict_staged_probabilities(columns, *stage)
                ]
            )
            offsets = np.arange(0, probs.size + 1, probs.shape[1], dtype=np.int32)
            yield pa.ListArray.from_arrays(offsets, probs.ravel())

    return predict(features_col)


def trees_to_dataframe(spark: SparkSession, trees: Sequence[Tree]) -> DataFrame:
    """Convert trees to a DataFrame with one row per tree."""
    records = [
        (position, *(field.tolist() for field in tree))
        for position, tree in enumerate(trees)
    ]
    return create_small_dataframe(spark, records, _SCHEMA)


def read_trees(spark: SparkSession, path: str) -> list[Tree]:
    """Read trees from saved :func:`trees_to_dataframe` output or from a saved MLlib model."""
    if path_exists(spark, f"{path}/metadata"):
        return _read_mllib_trees(spark, path)
    records = sorted(spark.read.schema(_SCHEMA).parquet(path).collect())
    return [_build_tree(*record[1:]) for record in records]


def _read_mllib_trees(spark: SparkSession, path: str) -> list[Tree]:
    records = (
        spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").collect()
    )
    nodes_by_id = {(node.treeID, node.id): node for node in records}
    trees = []
    for tree_id, weight in enumerate(GBTClassificationModel.load(path).treeWeights):
        nodes, splits, gains = [nodes_by_id[tree_id, 0]], [], []
        for node_idx, node in enumerate(nodes):
            if node.leftChild >= 0:
                splits.append(
                    (node_idx, node.split[0], *node.split.leftCategoriesOrThreshold)
                )
                gains.append(node.gain * node.rawCount)
                nodes += [
                    nodes_by_id[tree_id, node.leftChild],
                    nodes_by_id[tree_id, node.rightChild],
                ]
        trees.append(
            _build_tree(splits, [weight * node.prediction for node in nodes], gains)
        )
    return trees


def _build_tree(
    splits: Sequence, values: Sequence[float], gains: Sequence[float]
) -> Tree:
    return Tree(np.reshape(splits, (-1, 3)), np.array(values), np.array(gains))
