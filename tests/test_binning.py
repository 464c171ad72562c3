"""Tests for binning scalar feature columns using edges computed from a bounded sample."""

import pytest

from trendmill.models import binning
from trendmill.models.classifier import Boosting, TrainingSet

STUMP = Boosting(max_depth=1, n_estimators=1)


def test_bin_edges_use_bounded_sample_of_scalar_columns(spark, monkeypatch):
    sizes, edges_fn = [], binning._edges
    monkeypatch.setattr(
        binning, "_edges", lambda x, n: sizes.append(len(x)) or edges_fn(x, n)
    )
    df = spark.range(60_000).selectExpr("double(id) x", "int(id >= 30000) target")
    training = TrainingSet(df, ["x"])
    assert {dtype for _, dtype in training._rows.dtypes} == {"double"}
    [tree] = training.fit(STUMP).trees
    assert abs(tree.splits[0, 2]) < 0.1
    assert sizes == [pytest.approx(10_000, rel=0.05)]


@pytest.mark.parametrize(
    ("x", "target", "fault"),
    [
        ("if(id = 3, null, id)", "id % 2", "Every feature must be"),
        ("if(id = 3, double('inf'), id)", "id % 2", "Every feature must be"),
        ("id", "id % 3", "Every label must be"),
        ("id", "if(id = 3, null, id % 2)", "Every label must be"),
    ],
)
def test_rejects_invalid_features_and_labels(spark, x, target, fault):
    df = spark.range(0, 20, 1, 1).selectExpr(f"double({x}) x", f"{target} target")
    with pytest.raises(Exception, match=fault):
        TrainingSet(df, ["x"]).fit(STUMP)
