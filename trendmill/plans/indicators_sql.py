"""DuckDB reference queries for the daily label and indicator jobs."""

from trendmill.plans.shared_sql import (
    DAILY_BARS,
    FEATURE_LIST,
    FEATURE_ROWS,
    RETURNS,
    SMOOTHED,
    WINDOWED,
    entropy_sql,
    build_query,
)


def _build_per_bar_query(columns: str, condition: str = "true") -> str:
    select_sql = f"SELECT symbol, t AS date, {columns} FROM windowed WHERE {condition}"
    return build_query(DAILY_BARS, WINDOWED, select_sql)


DIRECTION_LABELS = _build_per_bar_query(
    "close, ret, target, next_target", "NOT is_newest"
)
RELATIVE_STRENGTH = _build_per_bar_query("delta, gain, loss, rsi")
BOLLINGER_BANDS = _build_per_bar_query(
    "close_std, ma20 AS bb_middle, bb_upper, bb_lower"
)
BOLLINGER_POSITION = _build_per_bar_query("bb_pct_b, bb_width, bb_distance")
PRICE_RATIOS = _build_per_bar_query("hl_ratio, hc_ratio, co_ratio")
PRICE_POSITION = _build_per_bar_query("low20, high20, price_pos")

EXPONENTIAL_AVERAGES = build_query(
    DAILY_BARS,
    SMOOTHED,
    "SELECT symbol, t AS date, close, ema12, ema26 FROM bars JOIN smoothed USING (symbol, t)",
)

MACD_LINES = build_query(
    DAILY_BARS,
    SMOOTHED,
    "SELECT symbol, t AS date, macd_line, macd_signal, macd_hist FROM smoothed",
)

ALL_INDICATORS = build_query(
    DAILY_BARS,
    FEATURE_ROWS,
    f"SELECT symbol, t AS date, close, ret, vol_ma, {FEATURE_LIST} FROM featured",
)

BALANCE_BY_THRESHOLD = build_query(
    DAILY_BARS,
    RETURNS,
    """
SELECT basis_points, year(t)::INTEGER AS year, count(*) AS n_rows,
    count(*) FILTER (ret > basis_points / 10000) AS up_rows, n_rows - up_rows AS down_rows,
    100 * up_rows / n_rows AS up_pct, 100 * down_rows / n_rows AS down_pct
FROM (SELECT *, unnest([0, 10, 25, 50, 100]) AS basis_points FROM returns WHERE NOT is_newest)
GROUP BY basis_points, year(t)""",
)

CLASS_BALANCE = build_query(
    DAILY_BARS,
    RETURNS,
    """
SELECT symbol, count(*) AS n_rows, sum(target)::BIGINT AS up_rows, n_rows - up_rows AS down_rows,
    100 * avg(target) AS up_pct, 100 * avg(1 - target) AS down_pct,
    (SELECT 100 * avg(target) FROM returns WHERE NOT is_newest) AS overall_up_pct
FROM returns WHERE NOT is_newest GROUP BY symbol""",
)

YEARLY_LABEL_ENTROPY = build_query(
    DAILY_BARS,
    RETURNS,
    f"""
SELECT symbol, year(t)::INTEGER AS year, count(*) AS n_rows, sum(target)::BIGINT AS up_rows,
    {entropy_sql("sum(target)", "count(*)")} AS entropy
FROM returns WHERE NOT is_newest GROUP BY symbol, year(t)""",
)

THREE_CLASS_ENTROPY = f"""
WITH moves AS (
    SELECT symbol, date, CASE WHEN ret > 0.0025 THEN 1 WHEN ret < -0.0025 THEN -1 ELSE 0 END AS move
    FROM ({DIRECTION_LABELS})
), steps AS (
    SELECT symbol, move, lag(move) OVER (PARTITION BY symbol ORDER BY date) AS earlier
    FROM moves QUALIFY earlier IS NOT NULL
), children AS (
    SELECT symbol, sum(n * mix) / sum(n) AS child_entropy
    FROM (SELECT symbol, count(*) AS n, entropy(move) AS mix FROM steps GROUP BY symbol, earlier)
    GROUP BY symbol
)
SELECT symbol, count(*) AS n_rows, count(*) FILTER (move = 1) AS up_rows,
    count(*) FILTER (move = 0) AS sideways_rows, count(*) FILTER (move = -1) AS down_rows,
    entropy(move) AS entropy, child_entropy, greatest(entropy(move) - child_entropy, 0) AS gain
FROM steps JOIN children USING (symbol) GROUP BY symbol, child_entropy
"""
