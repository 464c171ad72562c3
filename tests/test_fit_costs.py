"""Tests for the correctness and per-row cost of the pooled training kernels, on synthetic data."""

import numpy as np
import pytest

from trendmill.kernels import residuals
from trendmill.kernels.residuals import tally


@pytest.mark.parametrize("n_bins", [1, 5, 32])
@pytest.mark.parametrize("features", [[2], [3, 0], [1, 3, 2]])
@pytest.mark.parametrize("n_wanted", [1, 4, 9])
def test_histograms_match_row_by_row_aggregation(n_bins, features, n_wanted):
    rng = np.random.default_rng(3)
    bins = rng.integers(0, n_bins, (4, 500), np.uint8)
    signs = rng.choice([-1, 1], 500)
    sampled = rng.random(500) < 0.8
    block = {
        "bins": bins,
        "signs": signs,
        "draws": np.packbits([sampled], axis=1),
        "margins": {},
    }
    # Chain the splits so that bin n of the first feature is routed to node 2n + 1.
    splits = np.array([(2 * n, 0, n) for n in range(n_wanted)])
    [totals] = tally(
        n_bins, {0: (features, 0, splits, 2 * np.arange(n_wanted) + 1)}, [block] * 2
    )
    expected = np.zeros((len(features), n_wanted, n_bins), complex)
    for row in np.flatnonzero(sampled & (bins[0] < n_wanted)):
        expected[range(len(features)), bins[0, row], bins[features, row]] += (
            2 + 2j * signs[row]
        )
    np.testing.assert_array_equal(totals[0], expected)


def test_aggregates_two_features_per_pass(monkeypatch):
    calls, cells_fn = [], residuals._cells
    monkeypatch.setattr(
        residuals, "_cells", lambda *args: calls.append(args) or cells_fn(*args)
    )
    block = {"bins": np.zeros((19, 50), np.uint8), "signs": np.ones(50), "margins": {}}
    request = (list(range(19)), None, np.zeros((0, 3), int), np.zeros(1, int))
    [totals] = tally(32, {0: request}, [block])
    assert len(calls) == 10 and (totals[0][:, 0, 0] == 50 + 50j).all()


@pytest.mark.parametrize("draw", [None, 0])
def test_root_histogram_reuses_precomputed_bin_counts(monkeypatch, draw):
    rng = np.random.default_rng(5)
    bins = rng.integers(0, 20, (3, 500), np.uint8)
    signs = rng.choice(np.int8([-1, 1]), 500)
    sampled = rng.random(500) < 0.8
    margins = rng.normal(size=500)
    block = residuals.unpack(
        [array.tobytes() for array in (bins, signs, np.packbits(sampled))]
    )
    counted, bin_sizes_fn = [], residuals._bin_sizes
    monkeypatch.setattr(
        residuals, "_bin_sizes", lambda x, n: counted.extend(x[0]) or bin_sizes_fn(x, n)
    )
    request = ([2, 0, 1], draw, np.zeros((0, 3), int), np.zeros(1, int))
    [totals] = tally(
        32, {0: request, 1: request}, [block | {"margins": {0: margins, 1: margins}}]
    )
    rows = np.flatnonzero(sampled | (draw is None))
    expected = np.zeros((3, 1, 32), complex)
    for row in rows:
        expected[range(3), 0, bins[[2, 0, 1], row]] += 1 + 2j * (
            signs[row] - np.tanh(margins[row])
        )
    np.testing.assert_allclose(
        [totals[0], totals[1]], [expected] * 2, rtol=0, atol=1e-12
    )
    assert len(counted) == 500 - len(rows)


@pytest.mark.parametrize("n_splits", [0, 1, 127, 300])
def test_leaf_assignment_matches_tree_traversal(n_splits):
    rng = np.random.default_rng(7)
    bins = rng.integers(0, 32, (9, 200), np.uint8)
    features = rng.integers(0, 9, n_splits)
    thresholds = rng.integers(8, 24, n_splits)
    leaves = residuals.assign_leaves(
        bins, np.column_stack([np.arange(n_splits), features, thresholds])
    )
    for row, leaf in zip(bins.T, leaves, strict=True):
        node = 0
        while node < n_splits:
            node = 2 * node + 1 + (row[features[node]] > thresholds[node])
        assert leaf == node
