"""Generative label model for weak supervision with noisy, correlated labelling functions (LFs).

Given the mostly unobserved label, each LF depends on at most one other. The dependencies form the
tree that maximises conditional mutual information (Chow and Liu, 1968), so correlated LFs are not
double-counted. Expectation-maximisation fits the tree and its probability tables using only the
counts of the distinct vote patterns in a corpus.
"""

from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-6
_PSEUDO_COUNT = 0.1


@dataclass(frozen=True)
class LabelModel:
    """Tree-structured model of a binary label and the LF outputs.

    ``joint[y, i, a, j, b]`` is the probability of label y with LF i in state a and LF j in state b.
    State 1 means that the LF fires. ``parents`` holds each LF's parent in the dependency tree; the
    first LF is the root and is its own parent.
    """

    joint: np.ndarray
    parents: np.ndarray

    @classmethod
    def fit(
        cls,
        patterns: np.ndarray,
        counts: np.ndarray,
        gold_labels: np.ndarray,
        lf_labels: np.ndarray,
    ) -> "LabelModel":
        """Fit the model to vote ``patterns``, one per row, with frequencies ``counts``.

        ``lf_labels`` is the label that each LF votes for. ``gold_labels`` is each pattern's true
        label, or NaN if unknown. Gold labels are optional; labelled rows are upweighted so that
        their total weight is at least that of the unlabelled rows.
        """
        is_labelled = ~np.isnan(gold_labels)
        gold_weight = max(
            1.0, counts[~is_labelled].sum() / max(counts[is_labelled].sum(), 1)
        )
        weights = np.where(is_labelled, gold_weight, 1.0) * counts
        probs = (patterns @ lf_labels + 0.01) / (patterns.sum(axis=1) + 0.1)
        for _ in range(_MAX_ITERATIONS):
            model = cls._estimate(
                patterns, weights, np.where(is_labelled, gold_labels, probs)
            )
            probs, prev_probs = model.posterior(patterns), probs
            if np.abs(probs - prev_probs).max(initial=0) < _TOLERANCE:
                break
        return model

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each pattern."""
        lf_indices = np.arange(len(self.parents))
        parent_states = patterns[:, self.parents]
        conditionals = self.joint / self.joint.sum(axis=2, keepdims=True)
        factors = conditionals[:, lf_indices, patterns, self.parents, parent_states]
        factors[:, :, 0] = self._marginals()[:, 0, patterns[:, 0]]
        log_probs = np.log(factors).sum(axis=2)
        return np.exp(log_probs[1] - np.logaddexp(*log_probs))

    def accuracies(self, lf_labels: np.ndarray) -> np.ndarray:
        """Return each LF's estimated accuracy when it fires."""
        fire_probs = self._marginals()[:, :, 1]
        return fire_probs[lf_labels, np.arange(len(lf_labels))] / fire_probs.sum(axis=0)

    def correlations(self) -> np.ndarray:
        """Return the pairwise correlations between LFs, conditioned on the label."""
        marginals = self._marginals()
        fire_probs = marginals[:, :, 1]
        prior = marginals[:, :1].sum(axis=2, keepdims=True)
        expected = fire_probs[:, :, None] * fire_probs[:, None, :] / prior
        covariance = (self.joint[:, :, 1, :, 1] - expected).sum(axis=0)
        stddev = np.sqrt((fire_probs * (1 - fire_probs / prior[:, 0])).sum(axis=0))
        return covariance / np.outer(stddev, stddev)

    def _marginals(self) -> np.ndarray:
        return self.joint[:, :, :, 0, :].sum(axis=3)

    @classmethod
    def _estimate(
        cls, patterns: np.ndarray, weights: np.ndarray, probs: np.ndarray
    ) -> "LabelModel":
        n_lfs = patterns.shape[1]
        one_hot = np.stack([1 - patterns, patterns], axis=2).reshape(
            len(patterns), 2 * n_lfs
        )
        pair_counts = [
            (one_hot.T * weights * class_probs) @ one_hot
            for class_probs in (1 - probs, probs)
        ]
        joint = np.reshape(pair_counts, (2, n_lfs, 2, n_lfs, 2)) + _PSEUDO_COUNT
        joint /= joint.sum(axis=(0, 2, 4), keepdims=True)
        independent = joint.sum(axis=4, keepdims=True) * joint.sum(
            axis=2, keepdims=True
        )
        independent /= joint.sum(axis=(2, 4), keepdims=True)
        return cls(
            joint,
            _maximum_spanning_tree(
                (joint * np.log(joint / independent)).sum(axis=(0, 2, 4))
            ),
        )


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in a maximum spanning tree rooted at node 0 (Prim's algorithm)."""
    parents = np.zeros(len(weights), int)
    in_tree = np.arange(len(weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(in_tree[:, None] & ~in_tree, weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents
