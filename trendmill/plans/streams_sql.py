"""DuckDB reference queries for the output of streaming jobs that have no batch equivalent."""

from trendmill.plans.evaluation_sql import CONFUSION_COUNTS
from trendmill.plans.ingest_sql import LATEST_UPDATES
from trendmill.plans.shared_sql import DAILY_BARS, FEATURE_ROWS, SCORED, build_query

CURRENT_VERSIONS = build_query(
    LATEST_UPDATES,
    """
SELECT * FROM winners WHERE NOT withdrawn
UNION ALL BY NAME
SELECT * EXCLUDE (open, high, low, close, volume) FROM winners WHERE withdrawn""",
)

LATEST_INDICATORS = build_query(
    DAILY_BARS,
    FEATURE_ROWS,
    """
SELECT symbol, t AS date, bar_no AS n_bars, close, ret, ma5, ma10, ma20, ma50, rsi, macd_signal,
    macd_hist
FROM featured WHERE is_newest""",
)

DAILY_CONFUSION = build_query(
    SCORED,
    f"SELECT model_id, date, {CONFUSION_COUNTS} FROM scored GROUP BY model_id, date",
)
