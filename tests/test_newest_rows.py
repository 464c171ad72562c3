"""Tests that latest-bar features are computed exactly from a bounded tail of synthetic series."""

import pytest

from tests.support import BAR_SCHEMA, assert_same_rows, make_bar_records, random_walk
from trendmill.operators.features import build_forecast_features, build_latest_features
from trendmill.operators.indicators import IndicatorSet
from trendmill.runtime import create_small_dataframe

pytestmark = pytest.mark.usefixtures("merged_partitions")


@pytest.fixture(scope="module")
def bars(spark):
    series = {
        f"length{length}": random_walk(length, length)
        for length in (1, 49, 50, 51, 400)
    }
    for offset in (1, 50, 51):
        series[f"gap{offset}"] = random_walk(200, offset)
        series[f"gap{offset}"][-offset] = None
    records = [
        bar
        for symbol, closes in series.items()
        for bar in make_bar_records(closes, symbol)
    ]
    return create_small_dataframe(spark, records, BAR_SCHEMA)


def test_latest_features_match_unlabelled_forecast_rows(bars):
    latest = build_latest_features(bars).toArrow()
    assert sorted(latest["symbol"].to_pylist()) == [
        "gap51",
        "length400",
        "length50",
        "length51",
    ]
    expected_df = (
        build_forecast_features(bars).filter("target IS NULL").drop("target", "horizon")
    )
    assert_same_rows(latest, expected_df, tolerance=0)


def test_window_input_is_limited_to_series_tail(bars, monkeypatch):
    calls, add_to = [], IndicatorSet.add_to
    monkeypatch.setattr(
        IndicatorSet, "add_to", lambda *args: calls.append(args) or add_to(*args)
    )
    build_latest_features(bars.filter("symbol = 'length400'"))
    [(_, window_input_df, _)] = calls
    assert 50 <= window_input_df.count() <= 52
