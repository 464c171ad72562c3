"""Indicators and features on one-second bars, where a series may not fit in a single task."""

from pyspark.sql import DataFrame, SparkSession

from trendmill.functions import indicators
from trendmill.operators.blocks import SeriesBlocks
from trendmill.operators.features import (
    drop_incomplete,
    drop_latest_bar,
    with_long_series_features,
)
from trendmill.operators.indicators import with_long_series_indicators
from trendmill.operators.rollup import roll_up_to_days
from trendmill.operators.smoothing import with_blockwise_macd
from trendmill.operators.statistics import approximate_percentiles
from trendmill.settings import FEATURES
from trendmill.sources.results import ResultStore
from trendmill.sources.tables import read_intraday_bars


def intraday_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages of the close over 5, 10, 20 and 50 one-second bars."""
    bars_df = read_intraday_bars(spark, data_dir)
    df = with_long_series_indicators(bars_df, indicators.moving_averages)
    return df.select("symbol", "ts", "close", "ma5", "ma10", "ma20", "ma50")


def intraday_volume_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each one-second bar's volume with its moving average and with the previous bar."""
    bars_df = read_intraday_bars(spark, data_dir)
    df = with_long_series_indicators(bars_df, indicators.volume_activity)
    return df.select("symbol", "ts", "volume", "vol_ma", "vol_ratio", "vol_change")


def intraday_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling standard deviation of returns and the average bar range."""
    bars_df = read_intraday_bars(spark, data_dir)
    df = with_long_series_indicators(
        bars_df, indicators.volatility, indicators.average_range
    )
    return df.select("symbol", "ts", "ret", "volatility", "atr")


def intraday_momentum_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-second returns, lagged returns, and momentum over 5, 10 and 20 bars."""
    bars_df = read_intraday_bars(spark, data_dir)
    df = with_long_series_indicators(
        bars_df, indicators.lagged_returns, indicators.momentum
    )
    return df.select(
        "symbol", "ts", "ret", "lag1", "lag2", "lag3", "lag5", "mom5", "mom10", "mom20"
    )


def intraday_relative_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price change, gain, loss and 14-period RSI for each one-second bar."""
    bars_df = read_intraday_bars(spark, data_dir)
    df = with_long_series_indicators(bars_df, indicators.relative_strength)
    return df.select("symbol", "ts", "delta", "gain", "loss", "rsi")


def intraday_bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 20-period Bollinger bands at two standard deviations on one-second bars."""
    bars_df = read_intraday_bars(spark, data_dir)
    df = with_long_series_indicators(bars_df, indicators.bollinger)
    return df.select("symbol", "ts", "close_std", "bb_middle", "bb_upper", "bb_lower")


def intraday_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MACD lines over each symbol's full history of one-second bars."""
    blocks = SeriesBlocks(
        read_intraday_bars(spark, data_dir).select("symbol", "ts", "close")
    )
    df = with_blockwise_macd(blocks.rows(), blocks)
    return df.select("symbol", "ts", "macd_line", "macd_signal", "macd_hist")


def intraday_feature_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the 19 features and the up-move label for complete one-second bars."""
    df = with_long_series_features(read_intraday_bars(spark, data_dir))
    features_df = drop_incomplete(drop_latest_bar(df)).select(
        "symbol", "ts", *FEATURES, "target"
    )
    return ResultStore(spark, output_dir, "intraday-features").save(
        "features", features_df
    )


def intraday_daily_bars(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate one-second bars into daily bars and write the result."""
    daily_df = roll_up_to_days(read_intraday_bars(spark, data_dir))
    return ResultStore(spark, output_dir, "rollup").save("daily_bars", daily_df)


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate return percentiles per symbol to help choose a label threshold."""
    bars_df = read_intraday_bars(spark, data_dir)
    df = with_long_series_indicators(bars_df)
    return approximate_percentiles(df, ["symbol"], "ret", (5, 25, 50, 75, 95))
