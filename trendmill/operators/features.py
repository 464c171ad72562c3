"""Feature engineering: transform bars into labelled feature rows for model training."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    col,
    desc,
    isnull,
    lit,
    row_number,
    when,
)

from trendmill.functions import indicators
from trendmill.functions.labels import up_move_label, future_up_move_label
from trendmill.functions.lookback import Lookback, ScannedLookback
from trendmill.functions.series import DAILY, INTRADAY, Series
from trendmill.operators.blocks import BLOCK_COLUMN, SeriesBlocks, BlockSize
from trendmill.operators.indicators import IndicatorSet, with_price_changes
from trendmill.operators.smoothing import MACD_COLUMNS, with_blockwise_macd, with_macd
from trendmill.settings import FEATURES, TAIL_ROWS, UP_THRESHOLD

# The longest feature window, and therefore the first bar at which all features can be non-null.
WARM_UP_BARS = 50

_FEATURE_SOURCES = (
    indicators.moving_averages,
    indicators.price_ratios,
    indicators.relative_strength,
    indicators.volume_activity,
    indicators.volatility,
    indicators.average_range,
    indicators.momentum,
    indicators.lagged_returns,
    indicators.price_position,
    indicators.bollinger,
)


def with_labels(
    bars: DataFrame,
    series: Series = DAILY,
    threshold: float = UP_THRESHOLD,
    horizon: int = 1,
) -> DataFrame:
    """Add the up-move labels and ``is_newest`` to every bar.

    ``target`` is the bar's own move. Most features use the same close and so leak it: a model of
    ``target`` is descriptive, not predictive. ``next_target``, the move ``horizon`` bars later,
    has no leakage; it is null where the series ends before that bar.
    """
    labels = {
        "target": up_move_label(series.change("close"), threshold),
        "next_target": future_up_move_label(series, horizon, threshold),
        "is_newest": series.is_newest(),
    }
    return bars.withColumns(labels)


def with_features(
    bars: DataFrame,
    features: Sequence[str] = FEATURES,
    series: Series = DAILY,
    threshold: float = UP_THRESHOLD,
    horizon: int = 1,
) -> DataFrame:
    """Add the labels and at least the requested features to every bar, using a single shuffle."""
    df = with_labels(bars, series, threshold, horizon)
    if not _needs_macd(features):
        return _select_indicators(features).add_to(df, series)
    df = with_price_changes(df, series)
    lookback = ScannedLookback()
    indicator_cols = _select_indicators(features, lookback).columns
    features_df = with_macd(df, series=series, windows=lookback.windows).withColumns(
        indicator_cols
    )
    output_names = dict.fromkeys([*df.columns, *indicator_cols, *MACD_COLUMNS])
    return features_df.select(
        *[f"`{name.replace('`', '``')}`" for name in output_names]
    )


def with_long_series_features(
    bars: DataFrame,
    features: Sequence[str] = FEATURES,
    series: Series = INTRADAY,
    threshold: float = UP_THRESHOLD,
    size: BlockSize = BlockSize(),
) -> DataFrame:
    """Add features and labels like :func:`with_features`, for series of any length."""
    indicator_set = _select_indicators(features)
    blocks = SeriesBlocks(bars, indicator_set.lookback, series, size)
    df = blocks.apply(
        lambda block_df, block_series: indicator_set.add_to(
            with_labels(block_df, block_series, threshold), block_series
        )
    )
    return (with_blockwise_macd(df, blocks) if _needs_macd(features) else df).drop(
        BLOCK_COLUMN
    )


def get_window_features(features: Sequence[str] = FEATURES) -> list[str]:
    """Return the non-recursive features, i.e. all except MACD.

    MACD is non-null from a series' first close, so only these determine whether a row is complete.
    """
    return [name for name in features if name not in MACD_COLUMNS]


def drop_latest_bar(rows: DataFrame) -> DataFrame:
    """Drop the last bar of each series."""
    return rows.filter(~col("is_newest"))


def drop_incomplete(rows: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Drop bars with a missing ``open`` or any missing feature."""
    return rows.dropna(subset=["open", *features])


def build_same_day_features(
    bars: DataFrame, features: Sequence[str] = FEATURES, threshold: float = UP_THRESHOLD
) -> DataFrame:
    """Build complete daily rows labelled with the same-day move. N clean bars give N - 50 rows."""
    df = drop_latest_bar(with_features(bars, features, threshold=threshold))
    return drop_incomplete(df, features).select(
        "symbol", "date", "close", "ret", *features, "target", "next_target"
    )


def build_forecast_features(
    bars: DataFrame,
    features: Sequence[str] = FEATURES,
    threshold: float = UP_THRESHOLD,
    horizon: int = 1,
) -> DataFrame:
    """Build complete daily rows labelled with a future move, which is null if not yet known."""
    df = with_features(bars, features, threshold=threshold, horizon=horizon)
    return drop_incomplete(df, features).select(
        "symbol",
        "date",
        "close",
        "ret",
        *features,
        col("next_target").alias("target"),
        lit(horizon).alias("horizon"),
    )


def build_latest_features(
    bars: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Build the features for each symbol's latest daily bar, if that bar is complete.

    Only MACD needs the full history. Window features are computed on just the lookback range.
    """
    indicator_set = _select_indicators(features)
    df = bars.withColumn(
        "_reached", DAILY.lead(DAILY.order, indicator_set.lookback + 1).isNull()
    )
    if _needs_macd(features):
        df = with_macd(df)
    recent_df = df.filter("_reached").withColumn("is_newest", DAILY.is_newest())
    latest_df = indicator_set.add_to(recent_df, DAILY).filter("is_newest")
    return drop_incomplete(latest_df, features).select(
        "symbol", "date", "close", "ret", *features
    )


def get_dropped_bars(bars: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Return the bars :func:`build_same_day_features` drops, with the reason and null columns."""
    bar_no = row_number().over(DAILY.window).cast("bigint")
    df = with_features(bars.withColumn("bar_no", bar_no), features)
    null_columns = array(
        *[when(isnull(name), name) for name in sorted(["open", *features])]
    )
    reason = (
        when(col("is_newest"), "newest")
        .when(col("bar_no") < WARM_UP_BARS, "warm_up")
        .otherwise("missing")
    )
    return df.filter(col("is_newest") | array_max(null_columns).isNotNull()).select(
        "symbol",
        "date",
        "bar_no",
        reason.alias("reason"),
        array_compact(null_columns).alias("null_columns"),
    )


def get_last_n_rows(
    rows: DataFrame, count: int = TAIL_ROWS, series: Series = DAILY
) -> DataFrame:
    """Return the last ``count`` rows of each series, ranked by ``recency`` (1 is the latest)."""
    recency_window = Window.partitionBy(*series.keys).orderBy(desc(series.order))
    ranked_df = rows.withColumn("recency", row_number().over(recency_window))
    return ranked_df.filter(col("recency") <= count)


def build_price_chart_data(rows: DataFrame, count: int = TAIL_ROWS) -> DataFrame:
    """Select the close and 10-, 20- and 50-bar moving averages for each symbol's latest rows."""
    chart_cols = ["close", "ma10", "ma20", "ma50"]
    return get_last_n_rows(rows, count).select("symbol", "date", "recency", *chart_cols)


def build_macd_chart_data(rows: DataFrame, count: int = TAIL_ROWS) -> DataFrame:
    """Select the MACD signal, histogram and histogram sign for each symbol's latest rows."""
    chart_cols = [
        "macd_signal",
        "macd_hist",
        (col("macd_hist") >= 0).alias("is_positive"),
    ]
    return get_last_n_rows(rows, count).select("symbol", "date", "recency", *chart_cols)


def _needs_macd(features: Sequence[str]) -> bool:
    return any(name in MACD_COLUMNS for name in features)


def _select_indicators(
    features: Sequence[str], lookback: Lookback | None = None
) -> IndicatorSet:
    """Add indicators until all window features are covered. Spark prunes the unused columns."""
    indicator_set = IndicatorSet(past=lookback)
    missing = set(get_window_features(features))
    for indicator in _FEATURE_SOURCES:
        if missing:
            indicator_set.include(indicator)
            missing -= indicator_set.columns.keys()
    if missing:
        raise ValueError(f"Unknown features: {', '.join(sorted(missing))}")
    return indicator_set
