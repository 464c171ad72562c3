"""Tests that partitioning long series into blocks preserves values and bounds block size."""

from datetime import datetime, time, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from tests.odd_tables import make_ohlcv
from tests.support import assert_same_rows, day, random_walk
from trendmill.functions import indicators
from trendmill.functions.series import INTRADAY
from trendmill.operators.blocks import BLOCK_COLUMN, SeriesBlocks, BlockSize
from trendmill.operators.features import with_features, with_long_series_features
from trendmill.operators.indicators import with_indicators, with_long_series_indicators
from trendmill.plans import intraday
from trendmill.runtime import create_small_dataframe
from trendmill.sources import tables
from trendmill.settings import CANDIDATE_FEATURES
from trendmill.sources.tables import OHLCV_FIELDS


@pytest.fixture(scope="module")
def bars(spark):
    """Return a hot-key series with sparse days, dense days and long outages, and two short ones."""
    rng = np.random.default_rng(5)
    bars_per_day = {
        "HOT": [1] * 80 + [300, 2, 150] + [9] * 60,
        "SHORT": [5] * 14,
        "ONE": [1],
    }
    records = []
    for symbol, counts in bars_per_day.items():
        times = [
            datetime.combine(day(day_offset), time())
            + timedelta(seconds=280 * bar_index)
            for day_offset, count in enumerate(counts)
            for bar_index in range(count)
        ]
        for position, (ts, close) in enumerate(
            zip(times, random_walk(len(times)), strict=True)
        ):
            in_outage = symbol == "HOT" and (position < 45 or 700 < position < 800)
            close = None if in_outage or position % 173 == 100 else close
            records.append((symbol, ts, *make_ohlcv(rng, close)))
    return create_small_dataframe(
        spark, records, f"symbol string, ts timestamp_ntz, {OHLCV_FIELDS}"
    )


@pytest.mark.parametrize("block_bars", [1, 20, 130, 100_000])
def test_blockwise_features_match_full_series(bars, block_bars):
    size = BlockSize(smallest=block_bars, largest=block_bars)
    blockwise_df = with_long_series_features(bars, CANDIDATE_FEATURES, size=size)
    expected_df = with_features(bars, CANDIDATE_FEATURES, INTRADAY)
    assert_same_rows(blockwise_df.select(*expected_df.columns), expected_df)


@pytest.mark.parametrize(
    "indicator",
    [indicators.lagged_returns, indicators.volatility, indicators.relative_strength],
)
def test_return_based_indicators_have_sufficient_lookback(bars, indicator):
    blockwise_df = with_long_series_indicators(bars, indicator, size=BlockSize(3, 3))
    expected_df = with_indicators(bars, indicator, series=INTRADAY)
    assert_same_rows(
        blockwise_df.select(*expected_df.columns), expected_df, tolerance=0
    )


def test_block_size_stays_close_to_target(bars):
    uniform_df = bars.filter(
        (col("symbol") == "HOT") & (col("ts").cast("date") >= day(83))
    )
    blocks = SeriesBlocks(uniform_df, lookback=10, size=BlockSize(50, 50))
    sizes_df = blocks.apply(
        lambda df, axis: df.withColumn("seen", axis.overall(F.count, "ts"))
    )
    n_blocks, max_size = sizes_df.agg(
        count_distinct(BLOCK_COLUMN), F.max("seen")
    ).first()
    assert n_blocks == 11
    assert max_size <= 50 + 10 + 3 * 9


@pytest.mark.parametrize(
    "job", [intraday.intraday_macd, intraday.intraday_feature_matrix]
)
def test_source_table_is_scanned_once(spark, odd_dir, monkeypatch, job):
    source_df = tables.read_table(spark, odd_dir, "intraday_bars")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    instrumented_df = source_df.mapInArrow(count_rows, source_df.schema)
    monkeypatch.setattr(tables, "read_table", lambda *_: instrumented_df)
    job(spark, odd_dir).collect()
    assert rows_read.value == source_df.count()
