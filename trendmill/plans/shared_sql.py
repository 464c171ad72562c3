"""Shared common table expressions (CTEs) for the jobs' DuckDB reference queries.

The queries are deliberately naive, using windows over entire series and row-by-row recursion, so
they validate the jobs' partitioning logic independently instead of reimplementing it.
"""

from trendmill.settings import CANDIDATE_FEATURES, EXTRA_FEATURES, FEATURES

FEATURE_LIST = ", ".join(FEATURES)
CANDIDATE_LIST = ", ".join(CANDIDATE_FEATURES)

FINITE_OHLCV = """
    CASE WHEN isfinite(open) THEN open END AS open,
    CASE WHEN isfinite(high) THEN high END AS high,
    CASE WHEN isfinite(low) THEN low END AS low,
    CASE WHEN isfinite(close) THEN close END AS close,
    volume"""


def build_query(*clauses: str) -> str:
    """Build a query from CTEs followed by a final SELECT."""
    return f"WITH RECURSIVE {','.join(clauses[:-1])}\n{clauses[-1]}"


def rolling(aggregate: str, value: str, rows: int) -> str:
    """Return SQL for a rolling aggregate over the last ``rows`` rows of window ``w``.

    The result is null unless the frame contains ``rows`` non-null values.
    """
    frame = f"(w ROWS {rows - 1} PRECEDING)"
    return f"if(count({value}) OVER {frame} = {rows}, {aggregate}({value}) OVER {frame}, NULL)"


def all_not_null_sql(columns: tuple[str, ...]) -> str:
    """Return a SQL predicate that is true when all columns are non-null."""
    return " AND ".join(f"{name} IS NOT NULL" for name in columns)


def entropy_sql(n_pos: str, total: str) -> str:
    """Return SQL for the base-2 entropy of ``total`` rows with ``n_pos`` positive labels."""
    p = f"(({n_pos}) / ({total}))"
    return f"if(({n_pos}) IN (0, {total}), 0, -{p} * log2({p}) - (1 - {p}) * log2(1 - {p}))"


def _deduplicated_bars_cte(table: str, time_col: str) -> str:
    return f"""
bars AS (
    SELECT symbol, {time_col} AS t, {FINITE_OHLCV}
    FROM {table}
    QUALIFY row_number() OVER (PARTITION BY symbol, {time_col} ORDER BY bar_id DESC) = 1
)"""


# Each bar source defines a `bars` CTE with time column `t`, which the downstream CTEs depend on.
DAILY_BARS = _deduplicated_bars_cte("daily_bars", "date")
INTRADAY_BARS = _deduplicated_bars_cte("intraday_bars", "ts")

RETURNS = """
returns AS (
    SELECT *,
        row_number() OVER w AS bar_no,
        lead(t) OVER w IS NULL AS is_newest,
        close / nullif(lag(close) OVER w, 0) - 1 AS ret,
        close - lag(close) OVER w AS delta,
        CASE WHEN delta > 0 THEN delta ELSE 0 END AS gain,
        CASE WHEN delta < 0 THEN -delta ELSE 0 END AS loss,
        CASE WHEN ret > 0.0025::DOUBLE THEN 1 ELSE 0 END AS target
    FROM bars
    WINDOW w AS (PARTITION BY symbol ORDER BY t)
)"""

WINDOWED = f"""{RETURNS},
windowed AS (
    SELECT *,
        lead(target) OVER w AS next_target,
        {rolling("avg", "close", 5)} AS ma5,
        {rolling("avg", "close", 10)} AS ma10,
        {rolling("avg", "close", 20)} AS ma20,
        {rolling("avg", "close", 50)} AS ma50,
        (high - low) / nullif(close, 0) AS hl_ratio,
        high / nullif(close, 0) AS hc_ratio,
        close / nullif(open, 0) AS co_ratio,
        {rolling("avg", "gain", 14)} AS mean_gain,
        {rolling("avg", "loss", 14)} AS mean_loss,
        CASE WHEN mean_loss > 0 THEN 100 - 100 / (1 + mean_gain / mean_loss)
             WHEN mean_gain > 0 THEN 100 END AS rsi,
        {rolling("avg", "volume", 10)} AS vol_ma,
        volume / nullif(vol_ma, 0) AS vol_ratio,
        volume / nullif(lag(volume) OVER w, 0) - 1 AS vol_change,
        {rolling("stddev_samp", "ret", 10)} AS volatility,
        {rolling("avg", "high - low", 14)} / nullif(close, 0) AS atr,
        close / nullif(lag(close, 5) OVER w, 0) - 1 AS mom5,
        close / nullif(lag(close, 10) OVER w, 0) - 1 AS mom10,
        close / nullif(lag(close, 20) OVER w, 0) - 1 AS mom20,
        lag(ret, 1) OVER w AS lag1,
        lag(ret, 2) OVER w AS lag2,
        lag(ret, 3) OVER w AS lag3,
        lag(ret, 5) OVER w AS lag5,
        {rolling("min", "low", 20)} AS low20,
        {rolling("max", "high", 20)} AS high20,
        (close - low20) / nullif(high20 - low20, 0) AS price_pos,
        CASE WHEN {rolling("min", "close", 20)} = {rolling("max", "close", 20)} THEN 0
             ELSE {rolling("stddev_samp", "close", 20)} END AS close_std,
        ma20 + 2 * close_std AS bb_upper,
        ma20 - 2 * close_std AS bb_lower,
        (close - ma20 + 2 * close_std) / nullif(4 * close_std, 0) AS bb_pct_b,
        4 * close_std / nullif(ma20, 0) AS bb_width,
        (close - ma20) / nullif(ma20, 0) AS bb_distance
    FROM returns
    WINDOW w AS (PARTITION BY symbol ORDER BY t)
)"""


def _ema_step_sql(prev_ema: str, value: str, span: int, row_gap: str) -> str:
    alpha = f"(2 / {span + 1})"
    weight = f"pow(1 - {alpha}, {row_gap})"
    return f"""CASE WHEN {prev_ema} <> {value}
            THEN ({weight} * {prev_ema} + {alpha} * {value}) / ({weight} + {alpha})
            ELSE coalesce({prev_ema}, {value}) END"""


SMOOTHED = f"""
numbered AS MATERIALIZED (
    SELECT symbol, t, close, row_number() OVER (PARTITION BY symbol ORDER BY t) AS n FROM bars
),
recursion(symbol, t, n, ema12, ema26, macd_signal, idle) AS (
    SELECT symbol, t, n, close, close, close - close, 0 FROM numbered WHERE n = 1
    UNION ALL
    SELECT b.symbol, b.t, b.n,
        {_ema_step_sql("r.ema12", "b.close", 12, "r.idle + 1")} AS fast,
        {_ema_step_sql("r.ema26", "b.close", 26, "r.idle + 1")} AS slow,
        {_ema_step_sql("r.macd_signal", "(fast - slow)", 9, "1")},
        CASE WHEN b.close IS NULL THEN r.idle + 1 ELSE 0 END
    FROM recursion r JOIN numbered b ON b.symbol = r.symbol AND b.n = r.n + 1
),
smoothed AS (
    SELECT symbol, t, ema12, ema26, ema12 - ema26 AS macd_line, macd_signal,
        macd_line - macd_signal AS macd_hist, macd_line - macd_signal AS macd_diff
    FROM recursion
)"""

FEATURE_ROWS = f"""{WINDOWED},{SMOOTHED},
featured AS (
    SELECT *, {all_not_null_sql(("open", *FEATURES))} AS is_complete
    FROM windowed JOIN smoothed USING (symbol, t)
),
feature_rows AS (SELECT * FROM featured WHERE is_complete AND NOT is_newest),
candidate_rows AS (SELECT * FROM feature_rows WHERE {all_not_null_sql(EXTRA_FEATURES)})"""


def time_split_cte(rows: str) -> str:
    """Return the `sides` CTE, which adds a zero-based ``date_no`` and a train/test ``split``."""
    return f"""
sides AS (
    SELECT *, dense_rank() OVER (ORDER BY t) - 1 AS date_no,
        CASE WHEN date_no < (SELECT count(DISTINCT t) * 4 // 5 FROM {rows})
             THEN 'train' ELSE 'test' END AS split
    FROM {rows}
)"""


SCORES = """
scores AS (
    SELECT * FROM model_scores WHERE probability BETWEEN 0 AND 1
    QUALIFY row_number() OVER (PARTITION BY model_id, symbol, date ORDER BY score_id DESC) = 1
)"""

SCORED = f"""{DAILY_BARS},{RETURNS},{SCORES},
scored AS (
    SELECT s.model_id, s.symbol, s.date, r.close, r.ret, r.target, s.probability,
        (s.probability > 0.5::DOUBLE)::INTEGER AS prediction,
        (s.probability > 0.6::DOUBLE)::INTEGER AS signal
    FROM scores s JOIN returns r ON r.symbol = s.symbol AND r.t = s.date
    WHERE r.ret IS NOT NULL
)"""
