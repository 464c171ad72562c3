"""DuckDB reference queries for the feature table jobs."""

from trendmill.plans.ingest_sql import DOWNLOADED_BARS, UPDATED_BARS
from trendmill.plans.shared_sql import (
    CANDIDATE_LIST,
    DAILY_BARS,
    FEATURE_LIST,
    FEATURE_ROWS,
    build_query,
)
from trendmill.settings import FEATURES

_LABELLED_FEATURES = (
    f"SELECT symbol, t AS date, {FEATURE_LIST}, target FROM feature_rows"
)

FEATURE_MATRIX = build_query(DAILY_BARS, FEATURE_ROWS, _LABELLED_FEATURES)

UPDATED_FEATURE_MATRIX = build_query(UPDATED_BARS, FEATURE_ROWS, _LABELLED_FEATURES)

DOWNLOAD_FEATURE_MATRIX = build_query(
    DOWNLOADED_BARS,
    FEATURE_ROWS,
    f"SELECT symbol, t AS date, close, ret, {FEATURE_LIST}, target FROM feature_rows",
)

CANDIDATE_FEATURE_MATRIX = build_query(
    DAILY_BARS,
    FEATURE_ROWS,
    f"SELECT symbol, t AS date, {CANDIDATE_LIST}, target FROM candidate_rows",
)

FORECAST_FEATURE_MATRIX = build_query(
    DAILY_BARS,
    FEATURE_ROWS,
    f"""
SELECT symbol, t AS date, {FEATURE_LIST}, next_target AS target, 1 AS horizon
FROM featured WHERE is_complete""",
)

_NULL_COLUMN_NAMES = ", ".join(
    f"if({name} IS NULL, '{name}', NULL)" for name in ("open", *FEATURES)
)

DROPPED_BARS = build_query(
    DAILY_BARS,
    FEATURE_ROWS,
    f"""
SELECT symbol, t AS date, bar_no,
    CASE WHEN is_newest THEN 'newest' WHEN bar_no < 50 THEN 'warm_up' ELSE 'missing' END AS reason,
    list_sort([name FOR name IN [{_NULL_COLUMN_NAMES}] IF name IS NOT NULL]) AS null_columns
FROM featured WHERE is_newest OR NOT is_complete""",
)


def _build_tail_query(columns: str) -> str:
    select_sql = f"""
SELECT symbol, t AS date,
    (row_number() OVER (PARTITION BY symbol ORDER BY t DESC))::INTEGER AS recency, {columns}
FROM feature_rows QUALIFY recency <= 100"""
    return build_query(DAILY_BARS, FEATURE_ROWS, select_sql)


PRICE_TAIL = _build_tail_query("close, ma10, ma20, ma50")
MACD_TAIL = _build_tail_query("macd_signal, macd_hist, macd_hist >= 0 AS is_positive")
