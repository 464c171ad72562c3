"""Deduplicate raw records, including duplicates and corrections, to the latest version per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, struct

from trendmill.functions.numeric import finite_or_null
from trendmill.functions.series import DAILY, Series

PRICES = ("open", "high", "low", "close")
OHLCV = (*PRICES, "volume")


def keep_latest_by_key(
    rows: DataFrame, key: Sequence[str], version: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Keep the row with the highest ``version`` per key, plus ``aggregates`` over all its rows.

    Uses an aggregation rather than a ranking window, so duplicates of a hot key are combined
    map-side before the shuffle.
    """
    value_cols = [name for name in rows.columns if name not in key]
    grouped = rows.groupBy(*key)
    if len(version) == 1:
        # Plain columns allow hash aggregation; a struct would force sort-based aggregation.
        return grouped.agg(
            *[max_by(name, version[0]).alias(name) for name in value_cols], *aggregates
        )
    latest = grouped.agg(
        max_by(struct(*value_cols), struct(*version)).alias("_row"), *aggregates
    )
    return latest.select(*key, "_row.*", *latest.columns[len(key) + 1 :])


def with_finite_prices(bars: DataFrame) -> DataFrame:
    """Replace NaN and infinite prices with null."""
    columns = bars.columns
    return bars.withColumns(
        {name: finite_or_null(name) for name in PRICES if name in columns}
    )


def deduplicate_bars(raw_bars: DataFrame, series: Series = DAILY) -> DataFrame:
    """Keep the bar with the highest ``bar_id`` per series and time, nulling non-finite prices."""
    return with_finite_prices(
        keep_latest_by_key(raw_bars, series.row_key, ["bar_id"])
    ).drop("bar_id")
