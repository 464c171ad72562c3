"""Feeds reach the batch result whatever the order of arrival, and after a crash inside a batch."""

import os
from datetime import datetime

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from tests.odd_tables import make_csv_text
from tests.support import (
    as_pandas,
    assert_same_rows,
    make_bars_df,
    column,
    day,
    random_walk,
    run_sql,
)
from trendmill.models.classifier import Boosting
from trendmill.plans import ingest_sql, intraday_sql, shared_sql, streams_sql
from trendmill.plans.streams import stream_next_day_calls
from trendmill.runtime import create_small_dataframe
from trendmill.sources.keyed_table import KeyedTable
from trendmill.sources.tables import SCHEMAS, read_daily_bars, read_table
from trendmill.streaming.bars import DownloadFeed, SecondBarFeed, UpdateFeed
from trendmill.streaming.signals import CallFeed, IndicatorFeed, ScoreFeed

pytestmark = pytest.mark.usefixtures("merged_partitions")

SMALL_BOOSTING_PARAMS = Boosting(n_estimators=3)

FINAL_TABLES = {
    DownloadFeed: ingest_sql.ACCEPTED_BARS,
    UpdateFeed: streams_sql.CURRENT_VERSIONS,
    SecondBarFeed: intraday_sql.DAILY_ROLLUP,
    IndicatorFeed: streams_sql.LATEST_INDICATORS,
    ScoreFeed: streams_sql.DAILY_CONFUSION,
}


def crash_after_first_write(monkeypatch, feed, inbox):
    upsert = KeyedTable.upsert

    def write_and_crash(table, rows):
        upsert(table, rows)
        raise OSError("made-up power cut")

    with monkeypatch.context() as patch:
        patch.setattr(KeyedTable, "upsert", write_and_crash)
        with pytest.raises(StreamingQueryException, match="power cut"):
            feed.catch_up(inbox)


@pytest.mark.parametrize("kind", FINAL_TABLES, ids=lambda kind: kind.__name__)
def test_shuffling_and_a_crash_change_nothing(
    spark, odd_dir, tmp_path, monkeypatch, kind
):
    def restarted():
        history = [read_daily_bars(spark, odd_dir)] if kind is ScoreFeed else []
        return kind(spark, *history, str(tmp_path / "store"))

    inbox = str(tmp_path / "inbox")
    archive = read_table(spark, odd_dir, kind.input_table)
    early, late = archive.randomSplit([1.0, 1.0], seed=3)
    restarted().deliver(early.repartition(2), inbox)
    restarted().catch_up(inbox, files_per_batch=3 if kind is DownloadFeed else 1)
    restarted().deliver(late, inbox)
    crash_after_first_write(monkeypatch, restarted(), inbox)
    feed = restarted()
    feed.catch_up(inbox)

    assert_same_rows(feed.result(), run_sql(odd_dir, FINAL_TABLES[kind]))
    if kind is DownloadFeed:
        assert_same_rows(
            feed.quarantine.read(), run_sql(odd_dir, ingest_sql.REJECTED_LINES)
        )


def test_a_file_much_older_than_the_others_is_still_loaded(spark, tmp_path):
    feed = DownloadFeed(spark, str(tmp_path / "store"))
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for name, n_bars, modified in (
        ("A_new.csv", 2, 1_700_000_000),
        ("A_old.csv", 3, 1_000),
    ):
        (inbox / name).write_text(
            make_csv_text(np.random.default_rng(1), [float(n_bars)] * n_bars)
        )
        os.utime(inbox / name, (modified, modified))
        feed.catch_up(str(inbox))
    assert column(feed.result(), "close") == [2.0, 2.0, 3.0]


def test_replaced_and_dot_named_files_are_separate_deliveries(spark, tmp_path):
    inbox = tmp_path / "in box"
    inbox.mkdir()
    for n_bars in (2, 3):
        for name in ("A_5y_daily.csv", ".IDX_5y_daily.csv"):
            (inbox / name).write_text(
                make_csv_text(np.random.default_rng(1), [float(n_bars)] * n_bars)
            )
            os.utime(inbox / name, (1000 * n_bars, 1000 * n_bars))
        feed = DownloadFeed(spark, str(tmp_path / "store"))
        feed.catch_up(str(inbox))
        assert column(feed.result(), "close") == [n_bars] * (2 * n_bars)
    assert feed.overlooked(str(inbox)) is None


def test_streamed_calls_equal_the_saved_model_on_the_merged_bars(
    spark, odd_dir, tmp_path
):
    calls = stream_next_day_calls(spark, odd_dir, str(tmp_path), SMALL_BOOSTING_PARAMS)
    newest = shared_sql.build_query(
        ingest_sql.UPDATED_BARS,
        shared_sql.FEATURE_ROWS,
        f"""SELECT symbol, t AS date, close, 1 AS horizon, {shared_sql.FEATURE_LIST}
        FROM featured WHERE is_newest AND is_complete""",
    )
    model = CallFeed(spark, None, str(tmp_path)).model
    expected = model.score(spark.createDataFrame(run_sql(odd_dir, newest)))
    assert_same_rows(calls.drop("direction"), expected.select(*calls.columns[:-1]))
    calls = as_pandas(calls)
    assert len(calls) > 3 and calls.probability.nunique() > 1
    assert ((calls.direction == "UP") == (calls.probability > 0.5)).all()


def test_a_call_is_removed_while_the_newest_bar_is_incomplete(spark, tmp_path):
    def called_dates_after(update_id, withdrawn, history):
        feed = CallFeed(spark, history, str(tmp_path / "store"), SMALL_BOOSTING_PARAMS)
        update = (
            update_id,
            "A",
            day(90),
            None,
            2.0,
            1.0,
            1.5,
            10,
            withdrawn,
            datetime(2021, 1, 1),
        )
        feed.deliver(
            create_small_dataframe(spark, [update], SCHEMAS["bar_updates"]),
            str(tmp_path / "inbox"),
        )
        feed.catch_up(str(tmp_path / "inbox"))
        return [row.date for row in feed.result().collect()]

    assert (
        called_dates_after(
            1, withdrawn=False, history=make_bars_df(spark, random_walk(90))
        )
        == []
    )
    assert called_dates_after(2, withdrawn=True, history=None) == [day(89)]
