"""Exponential moving averages (EMA) over a block of a series, resumable from the previous block."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd

# After this many spans of missing values, the previous average's weight underflows a double.
_FULL_DECAY_SPANS = 400


class MacdSpans(NamedTuple):
    """EMA spans for the fast and slow price averages and the MACD signal line."""

    fast: int = 12
    slow: int = 26
    signal: int = 9


class MacdState(NamedTuple):
    """The three EMAs after a bar, and the number of bars since the last non-missing price."""

    fast: float = np.nan
    slow: float = np.nan
    signal: float = np.nan
    idle: int = 0


class BlockSummary(NamedTuple):
    """The state transition for a block of prices, applicable to any incoming state.

    The recurrence is linear, so the EMAs at the end of a block equal those from a cold start
    (``fresh_end``) plus a 3x3 transition matrix (``memory``) times the difference between the true
    and cold-start EMAs at the block's first price.
    """

    leading_gap: int
    trailing_gap: int = 0
    first_price: float | None = None
    fresh_end: list[float] | None = None
    memory: list[list[float]] | None = None


def exponential_average(
    values: np.ndarray, span: int, level: float = np.nan, n_missing: int = 0
) -> np.ndarray:
    """Compute the EMA of ``values``, resuming from ``level`` after ``n_missing`` missing rows.

    Without a level, the EMA starts at the first value. A missing value carries the EMA forward and
    decays its weight relative to the next value.
    """
    # Replay the gap so the result is bit-identical to smoothing the whole series in one pass.
    padding = np.full(min(n_missing, _FULL_DECAY_SPANS * span), np.nan)
    series = pd.Series(np.concatenate([[level], padding, values]))
    return series.ewm(span=span, adjust=False).mean().to_numpy()[1 + len(padding) :]


def macd_averages(prices: np.ndarray, spans: MacdSpans, state: MacdState) -> np.ndarray:
    """Return the fast, slow and signal EMAs as an array of shape (3, n_prices)."""
    fast = exponential_average(prices, spans.fast, state.fast, state.idle)
    slow = exponential_average(prices, spans.slow, state.slow, state.idle)
    return np.stack(
        [fast, slow, exponential_average(fast - slow, spans.signal, state.signal)]
    )


def advance_average(
    values: np.ndarray, state: Sequence[float], span: int
) -> tuple[np.ndarray, tuple[float, int]]:
    """Return a block's EMA as a single row, and the next (level, trailing missing count) state."""
    level, n_missing = state or (np.nan, 0)
    ema = exponential_average(values, span, level, n_missing)
    return ema[None], (ema[-1], _count_trailing_missing(values, n_missing))


def advance_macd(
    prices: np.ndarray, state: Sequence[float], spans: MacdSpans
) -> tuple[np.ndarray, MacdState]:
    """Return a block's MACD and signal lines, and the state to resume from."""
    start_state = MacdState(*state)
    fast, slow, signal = macd_averages(prices, spans, start_state)
    end_state = MacdState(
        fast[-1],
        slow[-1],
        signal[-1],
        _count_trailing_missing(prices, start_state.idle),
    )
    return np.stack([fast - slow, signal]), end_state


def summarize_block(prices: np.ndarray, spans: MacdSpans) -> BlockSummary:
    """Summarize a block independently of the preceding blocks."""
    valid_indices = np.flatnonzero(~np.isnan(prices))
    if not len(valid_indices):
        return BlockSummary(leading_gap=len(prices))
    first_valid = int(valid_indices[0])
    zero_input = prices[first_valid + 1 :] * 0
    transition_columns = [
        (
            macd_averages(zero_input, spans, MacdState(*unit_vector))[:, -1]
            if len(zero_input)
            else unit_vector
        )
        for unit_vector in np.eye(3)
    ]
    return BlockSummary(
        leading_gap=first_valid,
        trailing_gap=_count_trailing_missing(prices, 0),
        first_price=float(prices[first_valid]),
        fresh_end=macd_averages(prices, spans, MacdState())[:, -1].tolist(),
        memory=np.column_stack(transition_columns).tolist(),
    )


def advance_state(
    state: MacdState, summary: BlockSummary, spans: MacdSpans
) -> MacdState:
    """Return the state at the end of a block, using only the block's summary."""
    macd_line = state.fast - state.slow
    decay = (1 - 2 / (spans.signal + 1)) ** summary.leading_gap
    state_after_gap = state._replace(
        signal=macd_line + (state.signal - macd_line) * decay,
        idle=state.idle + summary.leading_gap,
    )
    if summary.first_price is None:
        return state_after_gap
    first_emas = macd_averages(np.array([summary.first_price]), spans, state_after_gap)[
        :, 0
    ]
    cold_start_delta = first_emas - (summary.first_price, summary.first_price, 0.0)
    final_emas = summary.fresh_end + np.array(summary.memory) @ cold_start_delta
    return MacdState(*final_emas.tolist(), idle=summary.trailing_gap)


def _count_trailing_missing(values: np.ndarray, n_missing: int) -> int:
    valid_indices = np.flatnonzero(~np.isnan(values))
    return (
        len(values) - 1 - int(valid_indices[-1])
        if len(valid_indices)
        else n_missing + len(values)
    )
