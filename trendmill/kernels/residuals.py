"""Per-partition routines for distributed training and scoring of gradient-boosted trees.

A tree's ``splits`` are rows of (node, feature, threshold). Node 0 is the root, and split ``n``
sends values at or below its threshold to node ``2n + 1`` and the rest to node ``2n + 2``.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cache, partial
from itertools import islice

import numpy as np
import pyarrow as pa

# About 40,000 rows: enough to amortize NumPy call overhead while still fitting in the CPU cache.
_BATCHES_PER_BLOCK = 4
# A joint histogram of two features halves the work per row, as long as it fits in the CPU cache.
_MAX_NODES_FOR_FEATURE_PAIRS = 4

PACKED_SCHEMA = "bins binary, signs binary, draws binary"


def by_column(lists: pa.Array) -> np.ndarray:
    """Convert a column of equal-length lists to an array of shape (list_length, n_rows)."""
    return (
        lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1).T.copy()
    )


def pack_rows(
    bin_edges: Sequence[np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator:
    """Pack each row into one byte per binned feature, one for the label and one bit per subsample.

    Each input row has two lists: its features and label, and its subsample membership flags.
    """
    while block_batches := list(islice(batches, _BATCHES_PER_BLOCK)):
        value_lists, subsample_flags = pa.Table.from_batches(block_batches).columns
        *features, labels = np.hstack(
            [by_column(chunk) for chunk in value_lists.chunks]
        )
        if not np.isin(labels, (0, 1)).all():
            raise ValueError("Every label must be 0 or 1.")
        bins = np.zeros((len(bin_edges), len(labels)), np.uint8)
        for feature_bins, column, thresholds in zip(
            bins, features, bin_edges, strict=True
        ):
            if not np.isfinite(column).all():
                raise ValueError("Every feature must be present and finite.")
            for threshold in thresholds:
                feature_bins += (column > threshold).view(np.uint8)
        signs = (2 * labels - 1).astype(np.int8)
        bitmasks = np.packbits(by_column(subsample_flags.combine_chunks()), axis=1)
        arrays = {"bins": bins, "signs": signs, "draws": bitmasks}
        yield pa.RecordBatch.from_pydict(
            {name: [array.tobytes()] for name, array in arrays.items()}
        )


def unpack(packed: Sequence[bytes]) -> dict:
    """Deserialize a packed row into a block of arrays with no margins yet."""
    bins, signs, bitmasks = (np.frombuffer(buffer, np.uint8) for buffer in packed)
    bins = bins.reshape(-1, len(signs))
    return {
        "bins": bins,
        "bin_sizes": _bin_sizes(bins, int(bins.max()) + 1),
        "signs": signs.view(np.int8),
        "draws": bitmasks.reshape(-1, (len(signs) + 7) // 8),
        "margins": {},
    }


def assign_leaves(
    columns: np.ndarray, splits: np.ndarray, names: np.ndarray | None = None
) -> np.ndarray:
    """Return each row's leaf ID, mapped through the unsigned integer array ``names`` if given."""
    if names is None:
        names = np.arange(
            2 * len(splits) + 1, dtype=np.min_scalar_type(2 * len(splits))
        )
    if not len(splits):
        return np.full(columns.shape[1], names[0])
    splits_by_node = {
        int(node): (2 * index + 1, columns[int(feature)], threshold)
        for index, (node, feature, threshold) in enumerate(splits.tolist())
    }
    return _descend_to_leaves(0, splits_by_node, names)


def add_trees(trees: Mapping[int, tuple[np.ndarray, np.ndarray]], block: dict) -> dict:
    """Return the block with margins updated by one (splits, node values) tree per given model."""
    margins = {}
    for model_id, (splits, values) in trees.items():
        margins[model_id] = _take_unchecked(
            values, assign_leaves(block["bins"], splits)
        )
        margins[model_id] += block["margins"].get(model_id, 0)
    return block | {"margins": margins}


def tally(
    n_bins: int, requests: Mapping[int, tuple], blocks: Iterable[dict]
) -> Iterator[dict]:
    """Aggregate ``row_count + 1j * residual_sum`` per model, feature, requested node and bin."""
    histograms = {
        model_id: _NodeHistograms(features, len(target_nodes), n_bins)
        for model_id, (features, _, _, target_nodes) in requests.items()
    }
    for block in blocks:
        get_bin_indices = cache(partial(_cells, block["bins"], n_bins))
        get_bin_counts = cache(partial(_subsample_bin_counts, block, n_bins))
        for model_id, (features, draw, splits, target_nodes) in requests.items():
            if len(splits):
                select_rows, node_positions = _select_node_rows(
                    block, draw, splits, target_nodes
                )
                histograms[model_id].add_nodes(
                    get_bin_indices,
                    select_rows,
                    node_positions,
                    _compute_residuals(block, model_id, select_rows),
                )
            else:
                residuals = _compute_residuals(block, model_id, np.asarray)
                if draw is not None:
                    residuals *= _subsample_mask(block, draw)
                histograms[model_id].add_root(
                    get_bin_indices, get_bin_counts(draw)[features], residuals
                )
    yield {
        model_id: histogram.per_feature() for model_id, histogram in histograms.items()
    }


def predict_staged_probabilities(
    columns: np.ndarray, trees: Sequence[tuple], tree_counts: Sequence[int]
) -> list[np.ndarray]:
    """Return P(label = 1) at each of ``tree_counts``, given trees as (splits, node values)."""
    margin = np.zeros(columns.shape[1])
    margins = {0: margin}
    for n_trees, (splits, values) in enumerate(trees, start=1):
        margin = margin + _take_unchecked(values, assign_leaves(columns, splits))
        if n_trees in tree_counts:
            margins[n_trees] = margin
    return [1 / (1 + np.exp(-2 * margins[count])) for count in tree_counts]


class _NodeHistograms:
    """One histogram per group of one or two features, indexed by node and bin combination."""

    def __init__(self, features: Sequence[int], n_nodes: int, n_bins: int):
        group_size = 2 if n_nodes <= _MAX_NODES_FOR_FEATURE_PAIRS else 1
        self.groups = [
            features[start : start + group_size]
            for start in range(0, len(features), group_size)
        ]
        self.n_cells = n_bins**group_size
        self._shape = (len(features), n_nodes, n_bins)
        self.tables = np.zeros((len(self.groups), n_nodes * self.n_cells), complex)
        self._root_sizes = np.zeros((len(features), 1, n_bins))

    def add_root(
        self, get_bin_indices: Callable, bin_sizes: np.ndarray, residuals: np.ndarray
    ) -> None:
        """Accumulate a whole block at the root, using precomputed counts per feature and bin."""
        self._root_sizes[:, 0] += bin_sizes
        for table, group in zip(self.tables.imag, self.groups, strict=True):
            table += np.bincount(get_bin_indices(*group), residuals, self.n_cells)

    def add_nodes(
        self,
        get_bin_indices: Callable,
        select_rows: Callable,
        places: np.ndarray,
        residuals: np.ndarray,
    ) -> None:
        """Accumulate the selected rows; ``places`` is each row's index into the requested nodes."""
        offsets = places.astype(np.min_scalar_type(self.tables.shape[1])) * self.n_cells
        weights = np.empty(len(offsets), complex)
        weights.real, weights.imag = 1, residuals
        for table, group in zip(self.tables, self.groups, strict=True):
            np.add.at(
                table,
                (offsets + select_rows(get_bin_indices(*group))).astype(int),
                weights,
            )

    def per_feature(self) -> np.ndarray:
        """Return the histograms as an array of shape (n_features, n_nodes, n_bins)."""
        n_features, n_nodes, n_bins = self._shape
        joint = self.tables.reshape(len(self.groups), n_nodes, -1, n_bins)
        if len(self.groups) == n_features:
            return joint[:, :, 0] + self._root_sizes
        marginals = np.stack([joint.sum(axis=2), joint.sum(axis=3)], axis=1)
        return marginals.reshape(-1, n_nodes, n_bins)[:n_features] + self._root_sizes


def _cells(
    bins: np.ndarray, n_bins: int, first: int, second: int | None = None
) -> np.ndarray:
    """Return each row's bin index for one feature, or its joint bin index for two."""
    if second is None:
        return bins[first]
    joint_bins = bins[second].astype(np.uint16)
    joint_bins *= n_bins
    joint_bins += bins[first]
    return joint_bins


def _descend_to_leaves(
    node: int, splits_by_node: Mapping[int, tuple], names: np.ndarray
) -> np.ndarray:
    """Return the ``names`` entry of each row's leaf under ``node``. Differences may wrap around."""
    if node not in splits_by_node:
        return names[node]
    left_child, column, threshold = splits_by_node[node]
    left_leaves = _descend_to_leaves(left_child, splits_by_node, names)
    right_leaves = _descend_to_leaves(left_child + 1, splits_by_node, names)
    leaves = (column <= threshold).view(np.uint8).astype(names.dtype, copy=False)
    leaves *= np.subtract(left_leaves, right_leaves)
    leaves += right_leaves
    return leaves


def _bin_sizes(bins: np.ndarray, n_bins: int) -> np.ndarray:
    return np.array(
        [np.bincount(feature_bins, minlength=n_bins) for feature_bins in bins]
    )


def _subsample_mask(block: dict, draw: int) -> np.ndarray:
    """Return a mask that is 1 for rows in subsample ``draw`` and 0 otherwise."""
    return np.unpackbits(block["draws"][draw], count=len(block["signs"]))


def _subsample_bin_counts(block: dict, n_bins: int, draw: int | None) -> np.ndarray:
    """Count sampled rows per feature and bin by subtracting the few excluded rows from totals."""
    bins = block["bins"]
    total_counts = (
        block["bin_sizes"] if "bin_sizes" in block else _bin_sizes(bins, n_bins)
    )
    counts = np.zeros((len(bins), n_bins))
    counts[:, : total_counts.shape[1]] = total_counts
    if draw is not None:
        counts -= _bin_sizes(
            bins.compress(_subsample_mask(block, draw) == 0, axis=1), n_bins
        )
    return counts


def _compute_residuals(block: dict, model_id: int, select_rows: Callable) -> np.ndarray:
    """Return the pseudo-residuals of the selected rows, the targets for a model's next tree."""
    if model_id not in block["margins"]:
        return select_rows(block["signs"]).astype(float)
    # Equivalent to 2 * (sign - tanh(margin)), but exp is much faster than tanh.
    residuals = 2 * select_rows(block["margins"][model_id])
    with np.errstate(over="ignore"):
        np.exp(residuals, out=residuals)
    residuals += 1
    np.divide(4, residuals, out=residuals)
    residuals += 2 * select_rows(block["signs"]) - 2
    return residuals


def _select_node_rows(
    block: dict, draw: int | None, splits: np.ndarray, target_nodes: np.ndarray
) -> tuple[Callable[[np.ndarray], np.ndarray], np.ndarray]:
    """Return a selector for the sampled rows in ``target_nodes``, and each row's index into it."""
    node_slots = np.zeros(2 * len(splits) + 1, np.min_scalar_type(len(target_nodes)))
    node_slots[target_nodes] = np.arange(1, len(target_nodes) + 1)
    row_slots = assign_leaves(block["bins"], splits, node_slots)
    if draw is not None:
        row_slots *= _subsample_mask(block, draw)
    select_rows = (
        np.asarray
        if row_slots.min()
        else partial(_take_unchecked, places=(row_slots != 0).nonzero()[0])
    )
    return select_rows, select_rows(row_slots) - 1


def _take_unchecked(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Gather values at indices known to be in range; wrap mode is faster than bounds checking."""
    return values.take(places, mode="wrap")
