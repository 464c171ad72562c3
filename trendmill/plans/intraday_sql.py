"""DuckDB reference queries for the intraday (one-second bar) jobs."""

from trendmill.plans.shared_sql import (
    FEATURE_LIST,
    FEATURE_ROWS,
    INTRADAY_BARS,
    SMOOTHED,
    WINDOWED,
    build_query,
)


def _build_per_bar_query(columns: str) -> str:
    return build_query(
        INTRADAY_BARS, WINDOWED, f"SELECT symbol, t AS ts, {columns} FROM windowed"
    )


MOVING_AVERAGES = _build_per_bar_query("close, ma5, ma10, ma20, ma50")
VOLUME_FEATURES = _build_per_bar_query("volume, vol_ma, vol_ratio, vol_change")
VOLATILITY = _build_per_bar_query("ret, volatility, atr")
MOMENTUM_LAGS = _build_per_bar_query("ret, lag1, lag2, lag3, lag5, mom5, mom10, mom20")
RELATIVE_STRENGTH = _build_per_bar_query("delta, gain, loss, rsi")
BOLLINGER_BANDS = _build_per_bar_query(
    "close_std, ma20 AS bb_middle, bb_upper, bb_lower"
)

MACD_LINES = build_query(
    INTRADAY_BARS,
    SMOOTHED,
    "SELECT symbol, t AS ts, macd_line, macd_signal, macd_hist FROM smoothed",
)

FEATURE_MATRIX = build_query(
    INTRADAY_BARS,
    FEATURE_ROWS,
    f"SELECT symbol, t AS ts, {FEATURE_LIST}, target FROM feature_rows",
)

DAILY_ROLLUP = build_query(
    INTRADAY_BARS,
    """
SELECT symbol, t::DATE AS date,
    first(open ORDER BY t) FILTER (open IS NOT NULL) AS open,
    max(high) AS high, min(low) AS low,
    last(close ORDER BY t) FILTER (close IS NOT NULL) AS close,
    sum(volume)::BIGINT AS volume, count(*) AS n_bars
FROM bars GROUP BY symbol, t::DATE""",
)
