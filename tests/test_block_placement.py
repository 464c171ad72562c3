"""Tests that cached training blocks coalesce to one task per core, however they were sampled."""

import numpy as np

from trendmill.models.binning import coalesce_blocks
from trendmill.models.classifier import Boosting, TrainingSet


def test_partition_count_follows_cores_without_changing_model(spark, monkeypatch):
    df = spark.range(0, 3000, 1, 1).selectExpr(
        "randn(1) x", "int(rand(50) < 0.5) target"
    )
    monkeypatch.setattr(TrainingSet, "_task_count", lambda _: 4)
    trees = []
    for cores in (2, 4):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        training = TrainingSet(df, ["x"])
        trees += training.fit(Boosting(n_estimators=1, subsample=0.5)).trees
        blocks, _ = training._binned(42, ((0.5, 0),))
        assert blocks.getNumPartitions() == cores
        assert blocks.map(lambda block: len(block["signs"])).sum() == 3000
    np.testing.assert_equal(*trees)


def test_coalesce_bounds_task_size_on_small_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    assert (
        coalesce_blocks(spark.sparkContext.range(96, numSlices=96)).getNumPartitions()
        == 12
    )
