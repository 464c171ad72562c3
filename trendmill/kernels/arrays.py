"""Conversions between Arrow columns (missing values are null) and NumPy arrays (NaN)."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa


def vector(table: pa.Table, column: str) -> np.ndarray:
    """Return a column as a float64 array."""
    return table[column].to_numpy().astype(np.float64, copy=False)


def to_feature_matrix(table: pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Return the given columns as a float64 array of shape (n_rows, n_columns)."""
    return np.column_stack([vector(table, column) for column in columns])


def append_array_columns(table: pa.Table, arrays: Mapping[str, np.ndarray]) -> pa.Table:
    """Return the table with the named arrays appended as columns."""
    for name, values in arrays.items():
        table = table.append_column(name, _to_arrow_array(values))
    return table


def scan_series(
    batches: Iterator[tuple[pa.Array, ...]],
    step_fn: Callable,
    output_names: Sequence[str],
    window_fn: Callable | None = None,
) -> Iterator[pa.Array]:
    """Run a stateful scan over each series in a sorted partition, one Arrow batch at a time.

    Each batch holds the values, their row numbers within the series, and optional initial state
    columns. ``step_fn(values, state)`` returns one row of results per output, and the next state.
    If given, ``window_fn`` computes the last outputs from an extra column and the row numbers.
    """
    state, last_row_number = (), 0
    for value_column, row_number_column, *state_columns in batches:
        values = value_column.to_numpy(zero_copy_only=False)
        row_numbers = row_number_column.to_numpy()
        is_start = row_numbers == 1
        if not np.all(is_start | (np.diff(row_numbers, prepend=last_row_number) == 1)):
            raise RuntimeError(
                "The rows of a series did not arrive together and in order."
            )
        window_results = (
            window_fn(state_columns.pop(), row_numbers) if window_fn else []
        )
        results = np.empty((len(output_names) - len(window_results), len(values)))
        for start, end in pairwise(sorted({0, *np.flatnonzero(is_start), len(values)})):
            if is_start[start]:
                state = [
                    column[start].as_py()
                    for column in state_columns
                    if column[start].is_valid
                ]
            results[:, start:end], state = step_fn(values[start:end], state)
            last_row_number = row_numbers[end - 1]
        yield pa.StructArray.from_arrays(
            [*map(_to_arrow_array, results), *window_results], list(output_names)
        )


def _to_arrow_array(values: np.ndarray) -> pa.Array:
    return pa.array(values, pa.float64(), from_pandas=True)
