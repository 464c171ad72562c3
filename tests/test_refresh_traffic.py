"""Tests that refreshing a feature table shuffles only keys and bars, never feature rows."""

from datetime import date, datetime
from itertools import product

import pytest

from tests.support import (
    BAR_SCHEMA,
    assert_same_rows,
    make_bar_records,
    day,
    random_walk,
    session_setting,
)
from trendmill.operators import joins
from trendmill.operators.features import build_same_day_features
from trendmill.operators.updates import compute_changeset
from trendmill.runtime import parquet_writer, create_small_dataframe
from trendmill.sources import keyed_table
from trendmill.sources.stores import BarStore, FeatureStore
from trendmill.sources.tables import SCHEMAS

pytestmark = pytest.mark.usefixtures("merged_partitions")

KEY_SCHEMA = "symbol string, date date"


def test_feature_rows_are_never_shuffled(spark, tmp_path, monkeypatch, capsys):
    def parquet_writer_with_explain(df):
        df.explain("formatted")
        return parquet_writer(df)

    monkeypatch.setattr(keyed_table, "parquet_writer", parquet_writer_with_explain)
    # Synthetic price data.
    history = make_bar_records(random_walk(70), "A") + make_bar_records(
        random_walk(70, seed=2), "B"
    )
    update = (1, "A", day(60), 90.0, 91.0, 89.0, 90.0, 500, False, datetime(2021, 1, 1))
    bar_store = BarStore(spark, str(tmp_path / "bars"))
    feature_store = FeatureStore(spark, str(tmp_path / "features"), bar_store)
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        bar_store.load_history(create_small_dataframe(spark, history, BAR_SCHEMA))
        feature_store.build()
        feature_store.apply(
            create_small_dataframe(spark, [update], SCHEMAS["bar_updates"])
        )
        refreshed_df = feature_store.read()
        refreshed_df.explain("formatted")
    shuffles = [
        node for node in capsys.readouterr().out.split("\n\n") if ") Exchange\n" in node
    ]
    assert shuffles and not any("ma50" in node for node in shuffles)
    assert_same_rows(
        refreshed_df,
        build_same_day_features(bar_store.bars()).select(refreshed_df.columns),
    )


@pytest.mark.parametrize("how", ["semi", "anti"])
@pytest.mark.parametrize("limit", [0, 100])
def test_filter_by_packed_date_keys_matches_plain_join(spark, how, limit):
    dates = [None, date(1969, 12, 31), date(1970, 1, 1), *map(day, range(130))]
    records = list(product(["A", "B", "C", None], dates))
    df = create_small_dataframe(spark, records, KEY_SCHEMA)
    keys_df = create_small_dataframe(spark, 2 * records[::2], KEY_SCHEMA).filter(
        "NOT symbol <=> 'C'"
    )
    expected_df = df.join(keys_df, keys_df.columns, how)
    assert_same_rows(joins.filter_by_keys(df, keys_df, how, limit), expected_df)


def test_changeset_detects_one_ulp_changes_and_swapped_nulls(spark):
    def make_df(values_by_day):
        records = [
            ("A", day(offset), *values) for offset, values in values_by_day.items()
        ]
        return create_small_dataframe(
            spark, records, f"{KEY_SCHEMA}, x double, y double"
        )

    stored_df = make_df({0: (1.0, None), 1: (1.0, None), 2: (1.0, 2.0), 3: (3.0, 3.0)})
    new_df = make_df(
        {0: (1.0, None), 1: (None, 1.0), 2: (1 + 2**-52, 2.0), 4: (None, None)}
    )
    assert sorted(
        compute_changeset(stored_df, new_df, ["symbol", "date"]).collect()
    ) == [
        ("A", day(1), None, 1.0, False),
        ("A", day(2), 1 + 2**-52, 2.0, False),
        ("A", day(3), None, None, True),
        ("A", day(4), None, None, False),
    ]
