"""Profiling and data quality checks for raw time series."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnull,
    least,
    max_by,
    min_by,
)

from trendmill.functions.series import DAILY, Series
from trendmill.operators.slices import SLICE, across_slices, with_slices
from trendmill.operators.versions import (
    OHLCV,
    PRICES,
    keep_latest_by_key,
    with_finite_prices,
)


class DuplicateDatesError(ValueError):
    """Raised when a series has more than one row for the same date."""


def profile_series(raw_bars: DataFrame, series: Series = DAILY) -> DataFrame:
    """Return raw and deduplicated row counts, the date range and non-null counts per series."""
    bars = keep_latest_by_key(
        raw_bars, series.row_key, ["bar_id"], count("*").alias("deliveries")
    )
    daily_counts = (
        with_finite_prices(bars)
        .groupBy(*series.keys, col(series.order).cast("date").alias("day"))
        .agg(
            F.sum("deliveries").alias("n_rows"),
            count("*").alias("n_bars"),
            *[count(name).alias(name) for name in OHLCV],
        )
    )
    return daily_counts.groupBy(*series.keys).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_bars").alias("n_bars"),
        count("*").alias("n_dates"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
        *[F.sum(name).alias(f"n_{name}") for name in OHLCV],
    )


def validate_series(raw_bars: DataFrame, strict: bool = False) -> DataFrame:
    """Count duplicate and conflicting dates, out-of-order rows and anomalous bars per symbol.

    If ``strict`` is set, any duplicate date raises :class:`DuplicateDatesError`.
    """
    if strict:
        require_unique_dates(raw_bars)
    bars = keep_latest_by_key(
        with_finite_prices(raw_bars),
        DAILY.row_key,
        ["bar_id"],
        count("*").alias("deliveries"),
        greatest(*[_has_multiple_values(name) for name in OHLCV]).alias("conflicting"),
    )
    counts = bars.groupBy("symbol").agg(
        F.sum("deliveries").alias("n_rows"),
        count("*").alias("n_dates"),
        count_if(col("deliveries") > 1).alias("repeated_dates"),
        count_if("conflicting").alias("conflicting_dates"),
        count_if(greatest(*[isnull(name) for name in OHLCV])).alias("incomplete_bars"),
        count_if(col("high") < col("low")).alias("inverted_bars"),
        count_if(least(*PRICES) <= 0).alias("nonpositive_bars"),
        count_if(col("volume") == 0).alias("zero_volume_bars"),
    )
    return counts.join(_count_out_of_order_rows(raw_bars), "symbol").select(
        "symbol",
        "n_rows",
        "n_dates",
        "repeated_dates",
        "conflicting_dates",
        "backward_rows",
        "incomplete_bars",
        "inverted_bars",
        "nonpositive_bars",
        "zero_volume_bars",
        (col("repeated_dates") == 0).alias("unique_dates"),
    )


def require_unique_dates(bars: DataFrame) -> None:
    """Raise :class:`DuplicateDatesError` with an example if any symbol has a duplicate date."""
    duplicate = bars.groupBy(*DAILY.row_key).count().filter(col("count") > 1).first()
    if duplicate:
        symbol, date, n_rows = duplicate
        raise DuplicateDatesError(f"{symbol} has {n_rows} rows dated {date}.")


def _has_multiple_values(column: str) -> Column:
    """Return an aggregate that is true if a group has multiple distinct values, including null."""
    is_partly_null = count(column).between(1, count("*") - 1)
    return is_partly_null | ~F.min(column).eqNullSafe(F.max(column))


def _count_out_of_order_rows(raw_bars: DataFrame) -> DataFrame:
    """Count rows dated earlier than the preceding row in load order.

    Reloads make the row count per symbol unbounded, so rows are compared within slices of the load
    order and then across slice boundaries.
    """
    load_order = Series(("symbol",), "bar_id")
    rows = with_slices(raw_bars.select("symbol", "bar_id", "date"), load_order)
    slice_stats = (
        rows.withColumn("backward", col("date") < load_order.within(SLICE).lag("date"))
        .groupBy("symbol", SLICE)
        .agg(
            count_if("backward").alias("inside"),
            min_by("date", "bar_id").alias("opens"),
            max_by("date", "bar_id").alias("ends"),
        )
    )
    return (
        slice_stats.withColumn(
            "at_edge", col("opens") < across_slices(load_order).lag("ends")
        )
        .groupBy("symbol")
        .agg((F.sum("inside") + count_if("at_edge")).alias("backward_rows"))
    )
