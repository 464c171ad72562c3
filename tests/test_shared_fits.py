"""Tests that models fitted in shared Spark jobs match individual fits on synthetic data."""

import uuid

import numpy as np
import pytest
from trendmill.models.classifier import Boosting, TrainingSet, Trial
from trendmill.operators.splits import TimeSplit
from trendmill.runtime import checkpoint

pytestmark = pytest.mark.usefixtures("merged_partitions")

FEATURE_NAMES = ("a", "b", "c")


@pytest.fixture(scope="module")
def split(spark):
    columns = [
        "date_from_unix_date(int(id / 5)) date",
        "randn(1) a",
        "randn(20) b",
        "randn(40) c",
    ]
    df = spark.range(0, 1500, 1, 2).selectExpr(*columns)
    return TimeSplit(
        checkpoint(df.selectExpr("*", "int(a + b * c + randn(60) > 0) target"))
    )


def count_spark_jobs(spark, action):
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def test_fit_all_matches_individual_fits(split):
    trials = [
        Trial(Boosting(0.1, 6, 2, 0.8), FEATURE_NAMES),
        Trial(Boosting(0.3, 2, 4), ("c", "a")),
        Trial(Boosting(0.1, 2, 2, 0.5, 7), ("b",)),
    ]
    training_set = TrainingSet(split.train, FEATURE_NAMES)
    for trial, batched_model in zip(trials, training_set.fit_all(trials), strict=True):
        individual_model = training_set.fit(*trial)
        assert batched_model.scaler.features == trial.features
        np.testing.assert_equal(batched_model.trees, individual_model.trees)
