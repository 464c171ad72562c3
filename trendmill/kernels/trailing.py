"""Trailing values of sorted series, an Arrow batch at a time.

Every sum is taken in the order of its SQL window, so both give the same digits.
"""

from collections.abc import Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa

# Trailing sums are put together from sums of this many rows.
SUM_CHUNK_SIZE = 5


class TrailingWindows:
    """Windows over the batches of a sorted partition. Only the rows that they reach are kept.

    A window is a kind, a position among a row's values and the number of earlier rows it reaches.
    """

    def __init__(self, windows: Sequence[tuple[str, int, int]]):
        self._windows = windows
        self._reach = max(back for *_, back in windows)
        width = 1 + max(position for _, position, _ in windows)
        self._earlier = pa.nulls(self._reach * width, pa.float64())

    def advance(self, lists: pa.Array, row_numbers: np.ndarray) -> list[pa.Array]:
        """One array per window, from the next rows' values and their numbers within the series."""
        cells = pa.concat_arrays([self._earlier, lists.flatten()])
        self._earlier = cells[len(cells) - len(self._earlier) :]
        values, missing = (
            part.to_numpy(zero_copy_only=False)
            .reshape(self._reach + len(lists), -1)
            .T.copy()
            for part in (cells, cells.is_null())
        )
        results = []
        for kind, position, back in self._windows:
            reached = position, slice(self._reach - back, None)
            gaps = _lags(missing[reached], back)
            unknown = gaps[-1] if kind == "lag" else reduce(np.logical_or, gaps)
            with np.errstate(all="ignore"):
                result = _WINDOW_FUNCTIONS[kind](values[reached], back)
            results.append(pa.array(result, mask=unknown | (row_numbers <= back)))
        return results


def _lags(values: np.ndarray, back: int) -> list[np.ndarray]:
    """For the rows after the first ``back``: their values 0, 1, ... ``back`` rows earlier."""
    return [values[back - rows : len(values) - rows] for rows in range(back + 1)]


def _lag(values: np.ndarray, back: int) -> np.ndarray:
    return values[: len(values) - back]


def _rolling_reduce(combine: np.ufunc, values: np.ndarray, back: int) -> np.ndarray:
    return reduce(combine, _lags(values, back))


def _rolling_mean(values: np.ndarray, back: int) -> np.ndarray:
    n_runs, loose = divmod(back + 1, SUM_CHUNK_SIZE)
    runs = (
        _lags(
            _rolling_reduce(np.add, values, SUM_CHUNK_SIZE - 1),
            back + 1 - SUM_CHUNK_SIZE,
        )[loose::SUM_CHUNK_SIZE]
        if n_runs
        else []
    )
    return reduce(np.add, _lags(values, back)[:loose] + runs) / (back + 1)


def _rolling_stddev(values: np.ndarray, back: int) -> np.ndarray:
    """The sample deviation by Welford's method, oldest value first."""
    mean = squares = 0.0
    for count, value in enumerate(reversed(_lags(values, back)), start=1):
        delta = value - mean
        step = delta / count
        mean = mean + step
        squares = squares + delta * (delta - step)
    return np.sqrt(squares / back)


# As in SQL, NaN ranks above every number.
_WINDOW_FUNCTIONS = {
    "lag": _lag,
    "mean": _rolling_mean,
    "stddev_samp": _rolling_stddev,
    "min": partial(_rolling_reduce, np.fmin),
    "max": partial(_rolling_reduce, np.maximum),
}
