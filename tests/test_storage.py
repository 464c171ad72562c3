"""Tests for keyed tables and result stores under retried, out-of-order and interrupted writes."""

from datetime import datetime
from itertools import permutations
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import isnull, lit

from tests.support import assert_same_rows, make_bars_df, day
from trendmill.operators.joins import KeySet
from trendmill.runtime import create_small_dataframe
from trendmill.sources.keyed_table import KeyedTable
from trendmill.sources.results import ResultStore
from trendmill.sources.stores import BarStore
from trendmill.sources.tables import SCHEMAS

pytestmark = pytest.mark.usefixtures("merged_partitions")

SCHEMA = "name string, value int"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "table"), SCHEMA, ["name"], compact_after=3)


def make_changes_df(spark, **values):
    """Build a changeset keyed by name. A value of None marks the key as deleted."""
    return create_small_dataframe(spark, values.items(), SCHEMA).withColumn(
        "deleted", isnull("value")
    )


def collect_as_dict(rows):
    records = rows.collect()
    assert len(records) == len(dict(records))
    return dict(records)


def test_table_is_empty_before_first_write(table):
    assert not table.exists()
    assert collect_as_dict(table.read()) == {}


def test_upsert_updates_inserts_and_deletes(spark, table):
    table.replace(make_changes_df(spark, a=1, b=2, c=3))
    table.upsert(make_changes_df(spark, b=20, c=None, d=4))
    assert collect_as_dict(table.read()) == {"a": 1, "b": 20, "d": 4}
    for limit in (0, 100):
        lookup_keys = KeySet(make_changes_df(spark, a=0, c=0, d=0), ["name"], limit)
        assert collect_as_dict(table.read(lookup_keys)) == {"a": 1, "d": 4}


def test_compaction_preserves_rows_and_removes_obsolete_folders(spark, table):
    for i in range(5):
        table.upsert(make_changes_df(spark, a=i, b=None if i else 7))
    assert collect_as_dict(table.read()) == {"a": 4}
    assert table.obsolete_folders() == []
    assert len(list(Path(table.path).iterdir())) == 2


def test_folders_from_previous_run_are_listed_as_obsolete_but_not_removed(spark, table):
    table.upsert(make_changes_df(spark, a=0))
    [old_folder] = Path(table.path).iterdir()
    reopened_table = KeyedTable(spark, table.path, SCHEMA, ["name"], compact_after=1)
    for value in (1, 2):
        reopened_table.upsert(make_changes_df(spark, a=value))
    assert str(old_folder) in reopened_table.obsolete_folders() and list(
        old_folder.rglob("*.parquet")
    )
    assert collect_as_dict(reopened_table.read()) == {"a": 2}


def test_small_upserts_touch_one_partition_without_duplicating_table(spark, tmp_path):
    def count_parquet_rows(files):
        return sum(
            pq.read_metadata(str(file).removeprefix("file://")).num_rows
            for file in files
        )

    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["name"])
    initial_values = {f"n{i}": i for i in range(1600)}
    table.replace(make_changes_df(spark, **initial_values))
    assert (
        count_parquet_rows(
            table.read(KeySet(make_changes_df(spark, n7=0), ["name"])).inputFiles()
        )
        < 150
    )
    for i in range(48):
        table.upsert(make_changes_df(spark, n7=i))
    assert count_parquet_rows(tmp_path.rglob("*.parquet")) < 1600 + 200
    assert collect_as_dict(table.read()) == initial_values | {"n7": 47}


def test_upsert_keeps_highest_version_regardless_of_write_order(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["name"], version=["value"])
    table.upsert(make_changes_df(spark, a=5, b=1))
    table.upsert(make_changes_df(spark, a=3, b=2))
    assert collect_as_dict(table.read()) == {"a": 5, "b": 2}


def test_uncommitted_write_is_ignored_and_can_be_retried(spark, table):
    table.replace(make_changes_df(spark, a=1))
    table.upsert(make_changes_df(spark, a=2, b=2))
    max(Path(table.path).glob("*/_SUCCESS")).unlink()
    assert collect_as_dict(table.read()) == {"a": 1}
    table.upsert(make_changes_df(spark, a=2, b=2))
    assert collect_as_dict(table.read()) == {"a": 2, "b": 2}


@pytest.mark.parametrize("order", list(permutations(range(3)))[::2])
def test_merge_is_independent_of_batch_order(spark, tmp_path, order):
    def make_update(update_id, day_offset, close, hour):
        published_at = datetime(2021, 1, 1, hour)
        return (
            update_id,
            "A",
            day(day_offset),
            1.0,
            1.0,
            1.0,
            close,
            1,
            close is None,
            published_at,
        )

    batches = [
        [
            make_update(9, 0, 11.0, hour=1),
            make_update(2, 1, None, hour=1),
            make_update(3, 5, 51.0, hour=1),
        ],
        [
            make_update(4, 0, None, hour=2),
            make_update(5, 1, 21.0, hour=2),
            make_update(6, 5, None, hour=1),
        ],
        [make_update(7, 5, 52.0, hour=1), make_update(9, 0, 11.0, hour=1)],
    ]
    store = BarStore(spark, str(tmp_path))
    for batch_index in order:
        store.load_history(make_bars_df(spark, [10.0, 20.0, 30.0]))
        store.merge(
            create_small_dataframe(spark, batches[batch_index], SCHEMAS["bar_updates"])
        )
    assert sorted(
        store.read().select("date", "close", "origin", "update_id").collect()
    ) == [
        (day(1), 21.0, "updated", 5),
        (day(2), 30.0, "stored", None),
        (day(5), 52.0, "inserted", 7),
    ]


def test_csv_round_trip_is_lossless_and_overwrites_previous_export(spark, tmp_path):
    texts = [
        "",
        None,
        " padded ",
        'a,"b"',
        "back\\slash\\",
        "two\nlines",
        "Ø換",
        "null",
        "#x",
    ]
    records = [
        (n % 2, n, text, 0.1 * 3**n * 1e-17, day(n)) for n, text in enumerate(texts)
    ]
    df = create_small_dataframe(
        spark, records, "part bigint, n int, text string, x double, date date"
    )
    result_store = ResultStore(spark, str(tmp_path))
    result_store.save_csv("export", df.withColumn("part", lit(7)), ["part"])
    assert_same_rows(result_store.save_csv("export", df, ["part"]), df, tolerance=0)


def test_save_refuses_to_overwrite_folder_with_unrelated_files(spark, tmp_path):
    (tmp_path / "bars").mkdir()
    (tmp_path / "bars" / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        ResultStore(spark, str(tmp_path)).save("bars", spark.range(1))
    assert (tmp_path / "bars" / "notes.txt").read_text() == "keep"
