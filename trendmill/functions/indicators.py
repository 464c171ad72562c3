"""Technical indicators with a fixed lookback window.

Each takes a :class:`Lookback` and returns named columns. Apply them to bars with
``trendmill.operators.indicators``, which supplies ``ret``, ``gain``, ``loss`` and ``bar_range``.
Recursive indicators, which have an unbounded lookback, are in ``trendmill.operators.smoothing``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, try_divide, when

from trendmill.functions.lookback import Lookback

Columns = dict[str, Column]
Indicator = Callable[[Lookback], Columns]


def price_ratios(_past: Lookback) -> Columns:
    """Return each bar's range/close, high/close and close/open ratios."""
    return {
        "hl_ratio": try_divide("bar_range", "close"),
        "hc_ratio": try_divide("high", "close"),
        "co_ratio": try_divide("close", "open"),
    }


def moving_averages(
    past: Lookback, lengths: Sequence[int] = (5, 10, 20, 50)
) -> Columns:
    """Return the simple moving average of the close for each window length."""
    return {f"ma{length}": past.mean("close", length) for length in lengths}


def momentum(past: Lookback, lengths: Sequence[int] = (5, 10, 20)) -> Columns:
    """Return the relative change in the close over each lookback length."""
    return {f"mom{length}": past.change("close", length) for length in lengths}


def lagged_returns(past: Lookback, lags: Sequence[int] = (1, 2, 3, 5)) -> Columns:
    """Return one lagged return column per offset in ``lags``."""
    return {f"lag{offset}": past.lag("ret", offset) for offset in lags}


def relative_strength(past: Lookback, rows: int = 14) -> Columns:
    """Return RSI from simple averages of gain and loss: 100 with only gains, null if flat."""
    avg_gain = past.mean("gain", rows)
    avg_loss = past.mean("loss", rows)
    return {
        "rsi": when(avg_loss > 0, 100 - 100 / (1 + avg_gain / avg_loss)).when(
            avg_gain > 0, 100.0
        )
    }


def volume_activity(past: Lookback, rows: int = 10) -> Columns:
    """Return the rolling mean volume, the volume-to-mean ratio and the one-bar volume change."""
    avg_volume = past.mean("volume", rows)
    return {
        "vol_ma": avg_volume,
        "vol_ratio": try_divide("volume", avg_volume),
        "vol_change": past.change("volume"),
    }


def volatility(past: Lookback, rows: int = 10) -> Columns:
    """Return the rolling sample standard deviation of returns, not annualised."""
    return {"volatility": past.rolling("stddev_samp", "ret", rows)}


def average_range(past: Lookback, rows: int = 14) -> Columns:
    """Return the mean high-low range divided by the close. Unlike ATR, it ignores opening gaps."""
    return {"atr": try_divide(past.mean("bar_range", rows), "close")}


def price_position(past: Lookback, rows: int = 20) -> Columns:
    """Return the rolling lowest low and highest high, and the close's position in that range."""
    low = past.rolling("min", "low", rows)
    high = past.rolling("max", "high", rows)
    return {
        f"low{rows}": low,
        f"high{rows}": high,
        "price_pos": _close_position_in_range(low, high),
    }


def bollinger(past: Lookback, rows: int = 20, deviations: float = 2.0) -> Columns:
    """Return Bollinger Bands with %B, bandwidth and the relative distance from the middle band."""
    middle = past.mean("close", rows)
    stddev = past.rolling("stddev_samp", "close", rows)
    half_width = stddev * deviations
    lower = middle - half_width
    upper = middle + half_width
    return {
        "close_std": stddev,
        "bb_middle": middle,
        "bb_upper": upper,
        "bb_lower": lower,
        "bb_pct_b": _close_position_in_range(lower, upper),
        "bb_width": try_divide(upper - lower, middle),
        "bb_distance": try_divide(col("close") - middle, middle),
    }


def _close_position_in_range(low: Column, high: Column) -> Column:
    return try_divide(col("close") - low, high - low)
