"""Tests for classification metrics against known values and brute-force references."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tests.support import pairwise_auc
from trendmill.functions.entropy import entropy
from trendmill.operators.metrics import (
    prediction_information_gain,
    classification_report,
    confusion_matrix,
    score_histogram,
    with_classification_metrics,
)
from trendmill.operators.roc import (
    approximate_auc,
    exact_auc,
    roc_points,
    small_group_auc,
)
from trendmill.runtime import create_small_dataframe


@pytest.fixture(scope="module")
def eight_scores(spark):
    records = zip(
        [1, 0, 1, 1, 1, 0, 1, 0], [0.9, 0.7, 0.7, 0.6, 0.5, 0.4, 0.2, 0.1], strict=True
    )
    return create_small_dataframe(spark, records, "target int, probability double")


@pytest.fixture(scope="module")
def groups():
    """Return continuous, tied, narrow-range, constant, small and single-class score groups."""
    rng = np.random.default_rng(2)
    targets = rng.integers(0, 2, 6000)
    scores = (rng.random(6000) + 0.3 * targets) / 1.3
    return {
        "smooth": (targets, scores),
        "tied": (targets, scores.round(1)),
        "packed": (targets, 0.5 + scores * 1e-9),
        "constant": (targets[:50], np.full(50, 0.5)),
        "few": (np.array([1, 0, 0, 1, 0, 1, 0]), scores[:7]),
        "one class": (np.ones(9, int), scores[:9]),
    }


@pytest.fixture(scope="module")
def scored(spark, groups):
    records = [
        (name, int(target), float(probability))
        for name, columns in groups.items()
        for target, probability in zip(*columns, strict=True)
    ]
    return create_small_dataframe(
        spark, records, "name string, target int, probability double"
    )


def test_confusion_matrix_and_metrics_match_known_values(eight_scores):
    matrix = with_classification_metrics(confusion_matrix(eight_scores)).first()
    assert tuple(matrix) == pytest.approx((2, 1, 2, 3, 0.625, 0.75, 0.6, 2 / 3))


def test_precision_and_recall_are_zero_without_positive_predictions(eight_scores):
    matrix = with_classification_metrics(
        confusion_matrix(eight_scores, cutoff=0.9)
    ).first()
    assert (matrix.tp, matrix.fp, matrix.precision, matrix.recall) == (0, 0, 0, 0)


def test_classification_report_matches_known_values(eight_scores):
    report = classification_report(confusion_matrix(eight_scores)).collect()
    expected = {
        "Down/Sideways": (0.5, 0.666667, 0.571429, 3),
        "Up": (0.75, 0.6, 0.666667, 5),
        "accuracy": (None, None, 0.625, 8),
        "macro avg": (0.625, 0.633333, 0.619048, 8),
        "weighted avg": (0.65625, 0.625, 0.630952, 8),
    }
    assert [row.label for row in report] == list(expected)
    for label, *scores in report:
        assert scores == pytest.approx(expected[label], abs=1e-6)


def test_roc_curve_matches_known_values(eight_scores):
    corners = [(0, 0), (0, 1), (1, 2), (1, 4), (2, 4), (2, 5), (3, 5)]
    for drop, expected in ((True, corners), (False, sorted([*corners, (1, 3)]))):
        points = roc_points(eight_scores, drop_intermediate=drop).collect()
        assert sorted((point.fp, point.tp) for point in points) == expected
    assert tuple(exact_auc(eight_scores).first()) == pytest.approx((5, 3, 0.7))


def test_histogram_matches_known_values(eight_scores):
    bins = (
        score_histogram(eight_scores, bins=2).where("target = 1").sort("bin").collect()
    )
    assert [
        value for row in bins for value in (row.bin_low, row.density)
    ] == pytest.approx([0.2, 1.142857, 0.55, 1.714286])


def test_information_gain_matches_known_values(eight_scores):
    row = prediction_information_gain(confusion_matrix(eight_scores)).first()
    assert (row.parent_entropy, row.gain) == pytest.approx(
        (0.954434, 0.048795), abs=1e-6
    )


def test_entropy_of_known_class_distributions(spark):
    class_counts = [(100, 0), (80, 20), (50, 50), (7, 7, 7), (0, 0)]
    row = (
        spark.range(1)
        .select(*[entropy(*map(lit, counts)) for counts in class_counts])
        .first()
    )
    assert list(row) == pytest.approx([0, 0.721928, 1, 1.584963, 0], abs=1e-6)


@pytest.mark.parametrize(
    ("measure", "error"),
    [(exact_auc, 1e-12), (small_group_auc, 1e-12), (approximate_auc, 0.002)],
)
def test_auc_matches_pairwise_reference(scored, groups, measure, error):
    rows = {row.name: row for row in measure(scored, ["name"]).collect()}
    for name, (targets, probabilities) in groups.items():
        assert (rows[name].up_rows, rows[name].down_rows) == (
            targets.sum(),
            (1 - targets).sum(),
        )
        assert rows[name].roc_auc == pytest.approx(
            pairwise_auc(targets, probabilities), abs=error
        )


def test_roc_curve_integrates_to_auc(scored, groups):
    points = roc_points(scored, ["name"]).toPandas().sort_values(["fp", "tp"])
    for name in groups.keys() - {"one class"}:
        curve = points[points.name == name]
        assert np.trapezoid(curve.tpr, curve.fpr) == pytest.approx(
            pairwise_auc(*groups[name])
        )
    assert points[points.name == "one class"].fpr.isna().all()


def test_every_histogram_integrates_to_one(scored):
    area = F.sum(col("density") * (col("bin_high") - col("bin_low")))
    areas_df = (
        score_histogram(scored, ["name"])
        .groupBy("name", "target")
        .agg(area, count("*"))
    )
    assert [tuple(row)[2:] for row in areas_df.collect()] == [
        pytest.approx((1, 30), abs=1e-4)
    ] * 11
