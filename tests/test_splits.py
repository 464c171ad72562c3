"""Tests for time-based splits, cross-validation folds and feature scaling."""

import pytest

from tests.support import day
from trendmill.operators.scaling import Scaler
from trendmill.operators.splits import DateCounts, Period, TimeSplit
from trendmill.runtime import create_small_dataframe


def make_period(n_dates):
    return Period(tuple(DateCounts(day(i), 1, i % 2) for i in range(n_dates)))


def test_split_and_fold_sizes_for_five_years_of_one_symbol():
    train, test = make_period(1210).split()
    assert (train.n_rows, test.n_rows) == (968, 242)
    folds = train.folds()
    assert [fold.valid.first for fold in folds] == [
        day(n) for n in (163, 324, 485, 646, 807)
    ]
    assert {fold.valid.n_rows for fold in folds} == {161}


@pytest.mark.parametrize("n_dates", [6, 7, 11, 12, 100])
def test_folds_use_expanding_window_and_end_on_last_date(n_dates):
    period = make_period(n_dates)
    folds = period.folds()
    assert [fold.number for fold in folds] == [0, 1, 2, 3, 4]
    next_periods = [fold.train for fold in folds[1:]] + [period]
    assert [fold.train.days + fold.valid.days for fold in folds] == [
        p.days for p in next_periods
    ]


def test_too_few_dates_give_no_folds():
    assert make_period(5).folds() == []


def test_split_boundary_uses_date_count_not_row_count(spark):
    skewed_records = [(f"S{i}", day(0), 0) for i in range(50)]
    records = skewed_records + [("A", day(i), 1) for i in range(5)]
    split = TimeSplit(
        create_small_dataframe(spark, records, "symbol string, date date, target int")
    )
    assert (split.train.count(), [row.date for row in split.test.collect()]) == (
        54,
        [day(4)],
    )


def test_single_date_is_assigned_to_test_set(spark):
    df = create_small_dataframe(
        spark, [("A", day(0), 1)], "symbol string, date date, target int"
    )
    split = TimeSplit(df)
    assert split.train.isEmpty()
    assert [row.split for row in split.summary().collect()] == ["test"]


def test_scaler_uses_population_stddev_and_maps_constants_to_zero(spark):
    train_df = create_small_dataframe(
        spark, [(1.0, 0.1), (3.0, 0.1)] * 49, "x double, flat double"
    ).repartition(7)
    scaler = Scaler.fit(train_df, ["x", "flat"])
    assert scaler.statistics["flat"] == (0.1, 1.0)
    test_df = create_small_dataframe(spark, [(5.0, 0.1)], "x double, flat double")
    assert tuple(scaler.transform(test_df).first()) == (pytest.approx(3.0), 0.0)
