"""Tests that training limits shuffles and passes over synthetic data without changing the model."""

import numpy as np
import pytest
from pyspark import RDD

from tests.test_shared_fits import count_spark_jobs
from trendmill.models import boosting, classifier
from trendmill.models.classifier import Boosting, TrainingSet

FEATURE_NAMES = ("a", "b", "c")


@pytest.fixture(scope="module")
def rows(spark):
    """Return more rows than are sampled for the bin edges, including many duplicates."""
    feature_exprs = [
        "round(randn(1), 2) a",
        "round(randn(20), 1) b",
        "round(randn(40)) c",
    ]
    features_df = spark.range(0, 60_000, 1, 3).selectExpr(*feature_exprs)
    return features_df.selectExpr("*", "int(a + b * c + randn(60) > 0) target")


@pytest.fixture(scope="module")
def training(rows):
    return TrainingSet(rows, FEATURE_NAMES)


def fit_trees_without_speculation(spark, training, params):
    return boosting.fit_boosted_trees(
        spark, *training._binned(42, ()), [(params, [0, 1, 2])]
    )[0]


def assert_same_trees(actual_trees, expected_trees):
    for actual, expected in zip(actual_trees, expected_trees, strict=True):
        np.testing.assert_array_equal(actual.splits, expected.splits)
        np.testing.assert_allclose(actual.values, expected.values, rtol=0, atol=1e-12)


def test_large_dataset_shuffles_only_hashes_without_changing_model(
    rows, training, monkeypatch
):
    params = Boosting(n_estimators=5)
    expected = training.fit(params)
    shuffled_dfs = []
    placed_fn = TrainingSet._placed
    monkeypatch.setattr(classifier, "_MOST_ROWS_MOVED_ANYWAY", 0)
    monkeypatch.setattr(
        TrainingSet,
        "_placed",
        lambda *args: shuffled_dfs.append(args[1]) or placed_fn(*args),
    )
    large_training = TrainingSet(rows, FEATURE_NAMES)
    assert_same_trees(large_training.fit(params).trees, expected.trees)
    assert [df.columns for df in shuffled_dfs] == [["place"]]
    blocks, edges = large_training._binned(42, ())
    np.testing.assert_equal(edges, training._binned(42, ())[1])
    assert blocks.map(lambda block: len(block["signs"])).sum() == 60_000


def test_depth_three_trees_average_fewer_than_three_jobs(spark, training):
    params, trees = Boosting(n_estimators=8), []
    expected = fit_trees_without_speculation(spark, training, params)
    assert (
        count_spark_jobs(spark, lambda: trees.extend(training.fit(params).trees)) <= 20
    )
    assert_same_trees(trees, expected)


def test_mispredicted_root_splits_do_not_change_trees(spark, training, monkeypatch):
    params = Boosting(n_estimators=3)
    monkeypatch.setattr(
        boosting._RootSplitPredictor, "first_split", lambda _: np.int32([(0, 2, 0)])
    )
    assert_same_trees(
        training.fit(params).trees,
        fit_trees_without_speculation(spark, training, params),
    )


def test_margins_are_cached_without_bins(training, monkeypatch):
    training._binned(42, ())
    cached, persist = [], RDD.persist
    monkeypatch.setattr(
        RDD, "persist", lambda *args: cached.append(args[0]) or persist(*args)
    )
    training.fit(Boosting(n_estimators=5))
    assert [list(margins.first()) for margins in cached] == [[0]]


def test_cache_eviction_does_not_change_trees(spark, training, monkeypatch):
    params = Boosting(n_estimators=5)
    expected = training.fit(params)
    totals_fn = boosting._MarginCache.totals

    def totals_after_eviction(margin_cache, *args):
        for rdd in (margin_cache._bins, *margin_cache._cached):
            spark.sparkContext._jsc.env().blockManager().master().removeRdd(
                rdd.id(), True
            )
        return totals_fn(margin_cache, *args)

    monkeypatch.setattr(boosting, "_TREES_PER_CHECKPOINT", 2)
    monkeypatch.setattr(boosting._MarginCache, "totals", totals_after_eviction)
    np.testing.assert_equal(training.fit(params).trees, expected.trees)
