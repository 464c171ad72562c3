"""DuckDB reference queries for the train/test split and scaling jobs."""

from trendmill.plans.shared_sql import (
    DAILY_BARS,
    FEATURE_LIST,
    FEATURE_ROWS,
    build_query,
    time_split_cte,
)
from trendmill.settings import FEATURES

_SPLIT_CTES = (DAILY_BARS, FEATURE_ROWS, time_split_cte("feature_rows"))


def _stddev_sql(column: str) -> str:
    return (
        f"CASE WHEN min({column}) = max({column}) THEN 0 ELSE stddev_pop({column}) END"
    )


def _z_score_sql(name: str) -> str:
    return f"""({name} - (SELECT avg({name}) FROM train))
        / (SELECT coalesce(nullif({_stddev_sql(name)}, 0), 1) FROM train) AS {name}"""


SPLIT_ASSIGNMENTS = build_query(
    *_SPLIT_CTES, "SELECT symbol, t AS date, target, split FROM sides"
)

SPLIT_SUMMARY = build_query(
    *_SPLIT_CTES,
    """
SELECT split, min(t) AS first_date, max(t) AS last_date, count(DISTINCT t) AS n_dates,
    count(DISTINCT symbol) AS n_symbols, count(*) AS n_rows, sum(target)::BIGINT AS up_rows
FROM sides GROUP BY split""",
)

FOLD_BOUNDS = build_query(
    *_SPLIT_CTES,
    """
folds AS (
    SELECT unnest(range(5))::INTEGER AS fold, n_dates, n_dates // 6 AS block
    FROM (SELECT count(DISTINCT t) AS n_dates FROM sides WHERE split = 'train')
    WHERE n_dates >= 6
),
members AS (
    SELECT fold, t, target, date_no >= n_dates - (5 - fold) * block AS validates
    FROM folds JOIN sides ON date_no < n_dates - (4 - fold) * block
)""",
    """
SELECT fold,
    min(t) FILTER (NOT validates) AS train_first_date,
    max(t) FILTER (NOT validates) AS train_last_date,
    min(t) FILTER (validates) AS valid_first_date,
    max(t) FILTER (validates) AS valid_last_date,
    count(*) FILTER (NOT validates) AS train_rows,
    count(*) FILTER (validates) AS valid_rows,
    count(*) FILTER (NOT validates AND target = 1) AS train_ups,
    count(*) FILTER (validates AND target = 1) AS valid_ups
FROM members GROUP BY fold""",
)

SCALER_STATISTICS = build_query(
    *_SPLIT_CTES,
    f"train AS (SELECT {FEATURE_LIST} FROM sides WHERE split = 'train')",
    f"""
SELECT feature, count(*) AS n_rows, avg(value) AS mean, {_stddev_sql("value")} AS deviation,
    coalesce(nullif(deviation, 0), 1) AS scale
FROM train UNPIVOT (value FOR feature IN ({FEATURE_LIST})) GROUP BY feature""",
)

SCALED_FEATURES = build_query(
    *_SPLIT_CTES,
    "train AS MATERIALIZED (SELECT * FROM sides WHERE split = 'train')",
    f"""
SELECT symbol, t AS date, split, {", ".join(map(_z_score_sql, FEATURES))}, target
FROM sides WHERE EXISTS (FROM train)""",
)
