"""Tests for model fitting, validation and ranking on synthetic data with a known signal."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.support import as_pandas, assert_same_rows, day, session_setting
from trendmill.kernels.boosting import staged_probabilities
from trendmill.models.classifier import (
    Boosting,
    DirectionModel,
    NoTrainingRowsError,
    fit_classifier,
)
from trendmill.operators.splits import TimeSplit
from trendmill.runtime import checkpoint

FEATURE_NAMES = ("noise", "signal", "weak", "flat")
SMALL_BOOSTING_PARAMS = Boosting(n_estimators=6)


@pytest.fixture(scope="module")
def table():
    """Return low-cardinality features, so binning is exact and learners can be compared."""
    rng = np.random.default_rng(4)
    features = {
        name: rng.integers(0, 12, 3000).astype(float) for name in FEATURE_NAMES[:3]
    }
    latent = features["signal"] + 0.4 * features["weak"] + rng.normal(0, 2.5, 3000)
    keys = {
        "symbol": ["A", "B", "C"] * 1000,
        "date": [day(n // 3) for n in range(3000)],
    }
    other_cols = {
        "flat": 1.0,
        "close": 1.0,
        "ret": 0.0,
        "target": (latent > 8).astype("int32"),
    }
    return pd.DataFrame(keys | features | other_cols)


@pytest.fixture(scope="module")
def split(spark, table):
    return TimeSplit(checkpoint(spark.createDataFrame(pa.table(table))))


@pytest.fixture(scope="module")
def model(split):
    return fit_classifier(split.train, FEATURE_NAMES, SMALL_BOOSTING_PARAMS)


def test_local_fit_matches_distributed_probabilities(table, split, model):
    labels = table.target[: split.train_period.n_rows].to_numpy(float)
    stages = list(
        staged_probabilities(
            table[list(FEATURE_NAMES)].to_numpy(), labels, SMALL_BOOSTING_PARAMS
        )
    )
    for n_trees in (1, 4, 6):
        scored_pdf = as_pandas(
            model.first_trees(n_trees).score(split.test).sort("date", "symbol")
        )
        np.testing.assert_allclose(
            stages[n_trees - 1], scored_pdf.probability, atol=1e-9
        )


def test_save_load_round_trip_preserves_scores(spark, split, model, tmp_path):
    model.save(spark, str(tmp_path))
    loaded = DirectionModel.load(spark, str(tmp_path))
    assert loaded.scaler.features == FEATURE_NAMES
    assert_same_rows(loaded.score(split.test), model.score(split.test), tolerance=0)


def test_fit_is_independent_of_row_order(split):
    params = Boosting(n_estimators=3, subsample=0.6)
    original_scores, reordered_scores = (
        fit_classifier(df, FEATURE_NAMES, params).score(split.test)
        for df in (split.train, split.train.sort("noise").repartition(5))
    )
    assert_same_rows(original_scores, reordered_scores)


def test_single_class_fit_has_normalized_importances(split):
    model = fit_classifier(
        split.train.withColumn("target", lit(0)), FEATURE_NAMES, SMALL_BOOSTING_PARAMS
    )
    assert model.score(split.test).agg(F.max("probability")).first()[0] < 0.5
    assert sum(model.importances().values()) == pytest.approx(1)


def test_empty_training_set_raises(split):
    with pytest.raises(NoTrainingRowsError):
        fit_classifier(split.train.limit(0), FEATURE_NAMES)


def test_seeded_fit_is_independent_of_cluster_size(spark, monkeypatch):
    values = np.random.default_rng(6).normal(size=(120_000, 4))
    pdf = pd.DataFrame(values[:, :3], columns=FEATURE_NAMES[:3]).assign(
        target=1 * (values.sum(1) > 0)
    )
    df = checkpoint(spark.createDataFrame(pa.table(pdf)))
    scores = []
    for cores in (2, 16):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        with session_setting(spark, "spark.sql.shuffle.partitions", str(cores)):
            params = Boosting(n_estimators=3, subsample=0.8)
            model = fit_classifier(df.repartition(cores), FEATURE_NAMES[:3], params)
        scores.append(model.score(df.where("noise > 2")))
    assert_same_rows(*scores)
