"""Add window-based indicators to bars. All indicators share a single shuffle and sort."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit

from trendmill.functions.indicators import Indicator
from trendmill.functions.lookback import Lookback
from trendmill.functions.numeric import relative_change
from trendmill.functions.series import DAILY, INTRADAY, Series
from trendmill.operators.blocks import BLOCK_COLUMN, SeriesBlocks, BlockSize


class IndicatorSet:
    """A group of indicators that are computed together."""

    def __init__(self, *indicators: Indicator, past: Lookback | None = None):
        self._past = past or Lookback()
        self.columns = {}
        for indicator in indicators:
            self.include(indicator)

    @property
    def lookback(self) -> int:
        """The number of preceding bars the indicators need, including one extra for returns."""
        return self._past.reach + 1

    def include(self, indicator: Indicator) -> None:
        """Add an indicator to the set."""
        self.columns |= indicator(self._past)

    def add_to(self, bars: DataFrame, series: Series) -> DataFrame:
        """Add the price change columns and all indicator columns to ``bars``."""
        df = self._past.add_windows(with_price_changes(bars, series), series)
        return (
            df.withColumns(self.columns).drop(*self._past.helpers)
            if self.columns
            else df
        )


def with_price_changes(bars: DataFrame, series: Series = DAILY) -> DataFrame:
    """Add the change from the previous close as ``ret``, ``delta``, ``gain`` and ``loss``.

    Also adds ``bar_range`` if the ``high`` and ``low`` columns exist. A null change gives zero
    for both ``gain`` and ``loss``.
    """
    delta = col("close") - col("_previous")
    zero = lit(0.0)
    change_cols = {
        "ret": relative_change("close", "_previous"),
        "delta": delta,
        "gain": greatest(zero, delta),
        "loss": greatest(zero, -delta),
    }
    if {"high", "low"} <= set(bars.columns):
        change_cols["bar_range"] = col("high") - col("low")
    return (
        bars.withColumn("_previous", series.lag("close"))
        .withColumns(change_cols)
        .drop("_previous")
    )


def with_indicators(
    bars: DataFrame, *indicators: Indicator, series: Series = DAILY
) -> DataFrame:
    """Add the price changes and the given indicators. Each series must fit in a single task."""
    return IndicatorSet(*indicators).add_to(bars, series)


def with_long_series_indicators(
    bars: DataFrame,
    *indicators: Indicator,
    series: Series = INTRADAY,
    size: BlockSize = BlockSize(),
) -> DataFrame:
    """Add indicators like :func:`with_indicators`, for series of any length."""
    indicator_set = IndicatorSet(*indicators)
    return (
        SeriesBlocks(bars, indicator_set.lookback, series, size)
        .apply(indicator_set.add_to)
        .drop(BLOCK_COLUMN)
    )
