"""DuckDB reference queries for the filter-based feature selection jobs."""

from trendmill.plans.shared_sql import (
    CANDIDATE_LIST,
    DAILY_BARS,
    FEATURE_ROWS,
    build_query,
    time_split_cte,
)

_TRAINING_VALUES = (
    DAILY_BARS,
    FEATURE_ROWS,
    time_split_cte("candidate_rows"),
    f"""
train AS (SELECT symbol, t, target, {CANDIDATE_LIST} FROM sides WHERE split = 'train'),
cells AS MATERIALIZED (FROM train UNPIVOT (value FOR feature IN ({CANDIDATE_LIST})))""",
)


def _correlation_sql(x: str, y: str) -> str:
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )


FEATURE_VARIANCES = build_query(
    *_TRAINING_VALUES,
    """
SELECT feature, count(*) AS n_rows,
    CASE WHEN min(value) = max(value) THEN 0 ELSE var_pop(value) END AS variance,
    var_pop(value) >= 0.0001 AS kept
FROM cells GROUP BY feature""",
)

LABEL_CORRELATIONS = build_query(
    *_TRAINING_VALUES,
    f"""
SELECT feature, count(*) AS n_rows, {_correlation_sql("value", "target")} AS correlation,
    coalesce(abs(correlation) >= 0.02, false) AS kept
FROM cells GROUP BY feature""",
)

FEATURE_CORRELATIONS = build_query(
    *_TRAINING_VALUES,
    f"""
SELECT a.feature AS feature_a, b.feature AS feature_b,
    {_correlation_sql("a.value", "b.value")} AS correlation,
    coalesce(abs(correlation) >= 0.95, false) AS redundant
FROM cells a JOIN cells b ON a.symbol = b.symbol AND a.t = b.t AND a.feature < b.feature
GROUP BY a.feature, b.feature""",
)
