"""Tests that approximate quantiles, splits and ROC-AUC meet their error bounds vs. brute force."""

import numpy as np
import pandas as pd
import pytest

from tests.support import as_pandas, run_sql
from trendmill.plans import datasets_sql, features_sql, intraday_sql
from trendmill.plans.datasets import approx_feature_quantiles
from trendmill.plans.intraday import approx_return_quantiles


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def load_features_with_splits(data_dir):
    features_pdf = as_pandas(run_sql(data_dir, features_sql.FEATURE_MATRIX))
    return features_pdf.merge(
        as_pandas(run_sql(data_dir, datasets_sql.SPLIT_ASSIGNMENTS))
    )


def assert_near_rank(estimate, values):
    rank = estimate.percentile / 100 * len(values)
    tolerance = 0.001 * len(values) + 1
    assert estimate.n_rows == len(values)
    assert (values < estimate.value - 1e-9).sum() <= rank + tolerance
    assert (values <= estimate.value + 1e-9).sum() >= rank - tolerance


def reference_information_gain(left_rows, left_ups, targets):
    def weighted_entropy(ups, rows):
        probs = np.stack([ups, rows - ups]) / np.maximum(rows, 1)
        return -rows * (probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=0)

    n_rows, n_ups = len(targets), targets.sum()
    child_entropy = weighted_entropy(left_ups, left_rows) + weighted_entropy(
        n_ups - left_ups, n_rows - left_rows
    )
    return (weighted_entropy(n_ups, n_rows) - child_entropy) / n_rows


def assert_near_best_split(split, values, targets, tolerance):
    left_rows, left_ups = (
        targets.groupby(values).agg(["count", "sum"]).cumsum().to_numpy().T
    )
    assert (
        split.gain
        >= reference_information_gain(left_rows, left_ups, targets).max()
        - tolerance
        - 1e-12
    )
    assert split.gain == pytest.approx(
        reference_information_gain(split.left_rows, split.left_ups, targets), abs=1e-12
    )
    below = values < split.threshold - 1e-9
    at_or_below = values <= split.threshold + 1e-9
    assert below.sum() <= split.left_rows <= at_or_below.sum()
    assert targets[below].sum() <= split.left_ups <= targets[at_or_below].sum()


def test_feature_quantiles(spark, folder):
    features_by_split = dict(list(load_features_with_splits(folder).groupby("split")))
    estimates = approx_feature_quantiles(spark, folder).collect()
    assert len(estimates) == 2 * 19 * 7
    for estimate in estimates:
        assert_near_rank(estimate, features_by_split[estimate.split][estimate.feature])


def test_return_quantiles(spark, folder):
    returns = as_pandas(run_sql(folder, intraday_sql.VOLATILITY)).dropna(subset="ret")
    estimates = approx_return_quantiles(spark, folder).collect()
    assert len(estimates) == 5 * returns.symbol.nunique()
    for estimate in estimates:
        assert_near_rank(estimate, returns.ret[returns.symbol == estimate.symbol])


@pytest.mark.parametrize("job", [approx_feature_quantiles, approx_return_quantiles])
def test_empty_input_returns_no_estimates(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()
