"""Tests for partition sizing of training data."""

import pytest

from trendmill.models.classifier import TrainingSet


@pytest.fixture
def training(spark):
    return TrainingSet(
        spark.range(300_000).selectExpr("double(id) x", "int(id % 2) target"), ["x"]
    )


def test_partitioning_preserves_rows_and_avoids_small_partitions(training):
    assert training._points.rdd.getNumPartitions() == 2
    assert training._points.count() == 300_000


def test_rows_per_task_stay_within_bounds_for_large_tables(training):
    for training.n_rows in (
        1_400_000,
        5_000_000,
        14_000_000,
        90_000_000,
        2_000_000_000,
    ):
        assert 200_000 <= training.n_rows / training._task_count() <= 1_000_000
