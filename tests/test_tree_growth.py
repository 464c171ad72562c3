"""Tests that trees fitted within a task skip the split search for unsplittable nodes."""

import numpy as np

from trendmill.kernels import boosting


def test_deep_tree_stops_split_search_at_pure_nodes(monkeypatch):
    node_counts = []
    original_best_cuts = boosting._best_cuts

    def best_cuts_spy(totals):
        node_counts.append(len(totals))
        return original_best_cuts(totals)

    monkeypatch.setattr(boosting, "_best_cuts", best_cuts_spy)
    features = np.array([*range(20), 3, 15], float)[:, None]
    labels = np.repeat([0.0, 1.0], 10)
    params = boosting.Boosting(max_depth=7, n_estimators=1)
    [probabilities] = boosting.staged_probabilities(features, labels, params)
    np.testing.assert_allclose(probabilities, (1 + np.tanh([-1, 1])) / 2)
    assert node_counts == [1, 2]
