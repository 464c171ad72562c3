"""Tests for indicators, labels and feature rows on handcrafted series."""

import math
from functools import partial

import pandas as pd
import pytest

from tests.support import (
    BAR_SCHEMA,
    assert_same_rows,
    make_bars_df,
    column,
    day,
    random_walk,
)
from trendmill.functions import indicators
from trendmill.kernels.smoothing import MacdSpans
from trendmill.operators.features import (
    get_dropped_bars,
    build_forecast_features,
    build_same_day_features,
    with_features,
    with_labels,
)
from trendmill.operators.indicators import with_indicators
from trendmill.operators.smoothing import with_exponential_averages, with_macd
from trendmill.runtime import create_small_dataframe
from trendmill.settings import FEATURES

EIGHT_BARS = [
    (100, 101, 99, 100, 1000),
    (100, 103, 100, 102, 1200),
    (102, 102, 100, 101, 800),
    (101, 102, 100, 101, 1000),
    (101, 105, 101, 104, 1500),
    (104, 105, 102, 103, 500),
    (103, 107, 103, 106, 1000),
    (106, 106, 104, 105, 1500),
]

# Expected values for windows and spans of 3, and MACD spans of 2, 4 and 3.
EXPECTED_INDICATORS = {
    "ret": [None, 0.02, -0.009804, 0, 0.029703, -0.009615, 0.029126, -0.009434],
    "target": [0, 1, 0, 0, 1, 0, 1, 0],
    "ma3": [None, None, 101, 101.333333, 102, 102.666667, 104.333333, 104.666667],
    "close_std": [None, None, 1, 0.577350, 1.732051, 1.527525, 1.527525, 1.527525],
    "rsi": [None, None, 66.666667, 66.666667, 75, 75, 85.714286, 60],
    "atr": [None, None, 0.023102, 0.023102, 0.025641, 0.029126, 0.034591, 0.028571],
    "vol_ratio": [None, None, 0.8, 1, 1.363636, 0.5, 1, 1.5],
    "ema3": [100, 101, 101, 101, 102.5, 102.75, 104.375, 104.6875],
    "macd_signal": [
        0,
        0.266667,
        0.248889,
        0.178963,
        0.517254,
        0.513645,
        0.809284,
        0.735936,
    ],
    "macd_hist": [
        0,
        0.266667,
        -0.017778,
        -0.069926,
        0.338291,
        -0.003610,
        0.295639,
        -0.073348,
    ],
}


def test_indicators_match_known_values(spark):
    records = [("A", day(i), *bar) for i, bar in enumerate(EIGHT_BARS)]
    short_window_fns = [
        partial(indicator, rows=3)
        for indicator in (
            indicators.bollinger,
            indicators.relative_strength,
            indicators.average_range,
            indicators.volume_activity,
        )
    ]
    result = with_labels(create_small_dataframe(spark, records[::-1], BAR_SCHEMA))
    result = with_indicators(
        result, partial(indicators.moving_averages, lengths=[3]), *short_window_fns
    )
    result = with_macd(with_exponential_averages(result, [3]), MacdSpans(2, 4, 3))
    result = sorted(result.collect(), key=lambda row: row.date)
    for name, expected in EXPECTED_INDICATORS.items():
        assert [row[name] for row in result] == pytest.approx(expected, abs=1e-6), name


def test_moving_averages_require_full_window(spark):
    closes = random_walk(90)
    lengths = [1, 2, 4, 5, 6, 9, 10, 14, 23]
    closes[40] = None
    averages = partial(indicators.moving_averages, lengths=lengths)
    pdf = (
        with_indicators(make_bars_df(spark, closes), averages)
        .toPandas()
        .sort_values("date")
    )
    for length in lengths:
        expected = pd.Series(closes, dtype=float).rolling(length).mean()
        assert list(pdf[f"ma{length}"]) == pytest.approx(list(expected), nan_ok=True)


def test_outlier_outside_window_does_not_affect_moving_average(spark):
    df = with_indicators(
        make_bars_df(spark, [1e300] + [0.25] * 10), indicators.moving_averages
    )
    assert column(df, "ma10")[-1] == 0.25


@pytest.mark.parametrize(("step", "rsi"), [(1, 100.0), (-1, 0.0), (0, None)])
def test_rsi_of_monotonic_series(spark, step, rsi):
    bars_df = make_bars_df(spark, [50.0 + step * i for i in range(16)])
    df = with_indicators(bars_df, indicators.relative_strength)
    assert column(df, "rsi") == [None] * 13 + [rsi] * 3


def test_constant_series_has_zero_stddev_and_macd(spark):
    df = with_macd(
        with_indicators(make_bars_df(spark, [0.1] * 25), indicators.bollinger)
    )
    last = max(df.collect(), key=lambda row: row.date)
    assert (last.close_std, last.bb_pct_b, last.macd_line, last.macd_hist) == (
        0,
        None,
        0,
        0,
    )
    assert last.bb_lower == last.bb_middle == last.bb_upper
    assert math.copysign(1, last.loss) == 1


def test_return_equal_to_threshold_is_not_labelled_up(spark):
    df = with_labels(make_bars_df(spark, [100.0, 100.25, 101.0, None, 102.0, 0.0, 1.0]))
    assert column(df, "target") == [0, 0, 1, 0, 0, 0, 0]
    assert column(df, "next_target") == [0, 1, 0, 0, 0, 0, None]


@pytest.mark.parametrize(
    ("horizon", "labels"), [(0, [0, 0, 1, 0]), (2, [1, 0, None, None])]
)
def test_labels_support_custom_horizon(spark, horizon, labels):
    df = with_labels(make_bars_df(spark, [3.0, 2.0, 4.0, 1.0]), horizon=horizon)
    assert column(df, "next_target") == labels


@pytest.mark.parametrize(("n_bars", "n_rows"), [(50, 0), (51, 1), (120, 70)])
def test_features_exclude_warm_up_and_latest_bar(spark, n_bars, n_rows):
    assert (
        build_same_day_features(make_bars_df(spark, random_walk(n_bars))).count()
        == n_rows
    )


def test_every_bar_has_feature_row_or_drop_reason(spark):
    closes, volumes = random_walk(200), [500] * 200
    closes[80], volumes[160] = None, 0
    bars_df = make_bars_df(spark, closes, volumes=volumes)
    dropped = {row.bar_no: row for row in get_dropped_bars(bars_df).collect()}
    missing = sorted(
        bar_no for bar_no, row in dropped.items() if row.reason == "missing"
    )
    assert missing == [*range(81, 131), 162]
    assert dropped[162].null_columns == ["vol_change"]
    assert (dropped[200].reason, dropped[200].null_columns) == ("newest", [])
    dates = column(build_same_day_features(bars_df), "date") + [
        row.date for row in dropped.values()
    ]
    assert sorted(dates) == [day(i) for i in range(200)]


def test_features_have_no_lookahead_leakage(spark):
    closes = random_walk(120)
    truncated_df, full_df = (
        build_forecast_features(make_bars_df(spark, series))
        .where(f"date < '{day(100)}'")
        .select("date", *FEATURES)
        for series in (closes[:100], closes)
    )
    assert_same_rows(truncated_df, full_df, tolerance=0)


def test_unknown_feature_error_includes_its_name(spark):
    with pytest.raises(ValueError, match="moon_phase"):
        with_features(make_bars_df(spark, [1.0]), ["ma5", "moon_phase"])
