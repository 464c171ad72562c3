"""Tests that pooled training matches MLlib while using far less memory, on synthetic data."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark import RDD
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array

from tests.support import as_pandas
from trendmill.models.classifier import Boosting, DirectionModel, TrainingSet

FEATURE_NAMES = ("plain", "coarse", "sparse", "noise")


@pytest.fixture(scope="module")
def rows(spark):
    """Return enough rows to trigger bin edge sampling and produce several blocks per task."""
    values = np.random.default_rng(8).normal(size=(100_001, 5))
    values[:, 1], values[:, 2] = values[:, 1].round(), values[:, 2].clip(0)
    target = 1 * (values[:, 0] * values[:, 1] + values[:, 2] + values[:, 4] > 0.5)
    pdf = pd.DataFrame(values[:, :4], columns=FEATURE_NAMES).assign(target=target)
    return spark.createDataFrame(pa.table(pdf))


@pytest.fixture(scope="module")
def training(rows):
    return TrainingSet(rows, FEATURE_NAMES)


def fit_with_mllib(training, params):
    param_names = ("stepSize", "maxDepth", "maxIter", "subsamplingRate", "seed")
    estimator = GBTClassifier(**dict(zip(param_names, params, strict=True)))
    return estimator.setProbabilityCol("expected").fit(
        training._points.toDF("features", "label")
    )


def assert_same_model(model, mllib_model, rows):
    scored_df = mllib_model.transform(
        model.score(rows).withColumn("features", model.scaler.vector())
    )
    pdf = as_pandas(
        scored_df.select(
            "probability", vector_to_array("expected")[1].alias("expected")
        )
    )
    np.testing.assert_allclose(pdf.probability, pdf.expected, rtol=0, atol=1e-12)
    importances = list(model.importances().values())
    np.testing.assert_allclose(
        importances, mllib_model.featureImportances.toArray(), rtol=0, atol=1e-10
    )


@pytest.mark.parametrize(
    "settings", [Boosting(n_estimators=5), Boosting(0.05, 4, 4, 0.8, 7)]
)
def test_probabilities_and_importances_match_mllib(rows, training, settings):
    assert_same_model(training.fit(settings), fit_with_mllib(training, settings), rows)


def test_loads_model_saved_by_mllib(spark, rows, training, tmp_path):
    training.fit(Boosting(n_estimators=1)).save(spark, str(tmp_path))
    mllib_model = fit_with_mllib(training, Boosting(n_estimators=3))
    mllib_model.write().overwrite().save(str(tmp_path / "trees"))
    assert_same_model(DirectionModel.load(spark, str(tmp_path)), mllib_model, rows)


def test_cached_rows_use_about_one_byte_per_feature(spark, training):
    blocks, _ = training._binned(42, ())
    assert blocks.map(lambda block: len(block["signs"])).sum() == training.n_rows
    rdd_infos = spark.sparkContext._jsc.sc().getRDDStorageInfo()
    [n_bytes] = [
        info.memSize() + info.diskSize()
        for info in rdd_infos
        if info.id() == blocks.id()
    ]
    assert n_bytes < training.n_rows * (len(FEATURE_NAMES) + 2)


def test_long_fit_cleans_up_cached_and_checkpointed_margins(spark, training):
    sc = spark.sparkContext
    checkpoint_dir = Path(urlparse(sc.getCheckpointDir()).path)
    training.fit(Boosting(n_estimators=1))
    files = set(checkpoint_dir.iterdir())
    rdd_ids = set(sc._jsc.getPersistentRDDs())
    assert len(training.fit(Boosting(max_depth=1, n_estimators=42)).trees) == 42
    assert (
        set(checkpoint_dir.iterdir()) <= files
        and set(sc._jsc.getPersistentRDDs()) <= rdd_ids
    )


@pytest.mark.parametrize(
    "wrong", [{"subsample": 0}, {"learning_rate": 2}, {"max_depth": -1}]
)
def test_rejects_invalid_hyperparameters(training, wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        training.fit(Boosting(**wrong))


def test_shallow_trees_do_not_persist_once_per_tree(spark, monkeypatch):
    df = spark.range(2000).selectExpr("randn(1) x", "int(rand(50) < 0.5) target")
    training = TrainingSet(df, ["x"])
    calls = []
    persist = RDD.persist
    monkeypatch.setattr(
        RDD, "persist", lambda *args: calls.append(args) or persist(*args)
    )
    assert len(training.fit(Boosting(n_estimators=8)).trees) == 8
    assert len(calls) <= 3
