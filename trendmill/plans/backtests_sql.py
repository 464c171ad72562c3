"""DuckDB reference queries for the backtest jobs."""

from trendmill.plans.shared_sql import (
    INTRADAY_BARS,
    RETURNS,
    SCORED,
    SCORES,
    build_query,
)

_EQUITY = f"""{SCORED},
held AS (
    SELECT model_id, symbol, date, ret, probability,
        lag(signal, 1, 0) OVER (PARTITION BY model_id, symbol ORDER BY date) AS "position"
    FROM scored
),
equity AS (
    SELECT *, "position" * ret AS strat_return,
        product(1 + "position" * ret) OVER w AS cum_strat, product(1 + ret) OVER w AS cum_bh
    FROM held
    WINDOW w AS (PARTITION BY model_id, symbol ORDER BY date)
)"""

EQUITY_CURVES = build_query(_EQUITY, "SELECT * FROM equity")

EQUITY_CURVES_PER_FORMAT = build_query(
    _EQUITY, "SELECT unnest(['parquet', 'csv']) AS file_format, * FROM equity"
)

BACKTEST_TOTALS = build_query(
    _EQUITY,
    """
SELECT model_id, symbol, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows,
    sum("position")::BIGINT AS long_rows,
    (arg_max(cum_strat, date) - 1) * 100 AS strategy_pct,
    (arg_max(cum_bh, date) - 1) * 100 AS buy_hold_pct,
    strategy_pct - buy_hold_pct AS difference_pct
FROM equity GROUP BY model_id, symbol""",
)

CUTOFF_SWEEP = build_query(
    SCORED,
    """
held AS (
    SELECT *, coalesce(lag(probability) OVER w > cutoff_pct / 100, false)::INTEGER AS is_long
    FROM (SELECT *, unnest([50, 55, 60, 65, 70]) AS cutoff_pct FROM scored)
    WINDOW w AS (PARTITION BY model_id, symbol, cutoff_pct ORDER BY date)
),
totals AS (
    SELECT model_id, cutoff_pct, sum(is_long) AS long_rows,
        (product(1 + is_long * ret) - 1) * 100 AS strategy, (product(1 + ret) - 1) * 100 AS buy_hold
    FROM held GROUP BY model_id, symbol, cutoff_pct
)""",
    """
SELECT model_id, cutoff_pct, count(*) AS n_symbols, sum(long_rows)::BIGINT AS long_rows,
    avg(strategy) AS mean_strategy_pct, avg(buy_hold) AS mean_buy_hold_pct,
    count(*) FILTER (strategy - buy_hold > 0.000001) AS symbols_ahead
FROM totals GROUP BY model_id, cutoff_pct""",
)

PORTFOLIO_EQUITY = build_query(
    _EQUITY,
    """
days AS (
    SELECT model_id, date, count(*) AS n_symbols, sum("position")::BIGINT AS n_long,
        avg(strat_return) AS strat_return, avg(ret) AS bh_return
    FROM equity GROUP BY model_id, date
)""",
    """
SELECT *, product(1 + strat_return) OVER w AS cum_strat, product(1 + bh_return) OVER w AS cum_bh
FROM days WINDOW w AS (PARTITION BY model_id ORDER BY date)""",
)

INTRADAY_EQUITY_CURVES = build_query(
    INTRADAY_BARS,
    RETURNS,
    SCORES,
    """
terms AS (
    SELECT *, lead(date, 1, 'infinity'::DATE) OVER (PARTITION BY model_id, symbol ORDER BY date)
        AS replaced
    FROM scores
),
held AS (
    SELECT model_id, r.symbol, t AS ts, coalesce(ret, 0) AS ret,
        (probability > 0.6::DOUBLE)::INTEGER AS "position"
    FROM returns r JOIN terms s ON s.symbol = r.symbol AND t::DATE > s.date AND t::DATE <= replaced
)""",
    """
SELECT *, product(1 + "position" * ret) OVER w AS cum_strat, product(1 + ret) OVER w AS cum_bh
FROM held WINDOW w AS (PARTITION BY model_id, symbol ORDER BY ts)""",
)
