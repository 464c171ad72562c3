"""Streaming jobs that maintain daily bar tables from CSV downloads, updates and one-second bars."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import DataStreamReader

from trendmill.functions.series import DAILY, INTRADAY
from trendmill.operators.joins import KeySet
from trendmill.operators.rollup import roll_up_to_days
from trendmill.operators.updates import UPDATE_VERSION, clean_updates
from trendmill.operators.versions import keep_latest_by_key, with_finite_prices
from trendmill.runtime import checkpoint
from trendmill.sources import csv_bars
from trendmill.sources.keyed_table import KeyedTable
from trendmill.sources.tables import OHLCV_FIELDS, SCHEMAS
from trendmill.streaming.feed import MicroBatchStream

_BAR_FIELDS = f"symbol string, date date, {OHLCV_FIELDS}"


class DownloadFeed(MicroBatchStream):
    """Ingests CSV downloads as they arrive and quarantines each rejected line once.

    Spark's file source reads each path only once and skips dotfiles. The job therefore records the
    path and modification time of every ingested file, and :meth:`sweep` loads the overwritten and
    hidden files.
    """

    input_table = "bar_files"

    def __init__(self, spark: SparkSession, store_dir: str | None = None):
        super().__init__(spark, store_dir)
        self.bars = KeyedTable(
            spark,
            self.store.path("bars"),
            f"{_BAR_FIELDS}, file_id bigint, file_name string",
            key=DAILY.row_key,
            version=csv_bars.FILE_VERSION,
        )
        self.quarantine = KeyedTable(
            spark,
            self.store.path("quarantine"),
            "file_id bigint, line_no bigint, file_name string, reason string, line string",
            key=["file_id", "file_name", "line_no"],
        )
        self.deliveries = KeyedTable(
            spark,
            self.store.path("deliveries"),
            "path string, modified bigint",
            key=["path"],
            buckets=1,
        )

    def overlooked(self, input_dir: str) -> DataFrame | None:
        ingested_df = self.deliveries.read()
        seen_df = csv_bars.visible_downloads(self.spark, input_dir).join(
            ingested_df, "path", "left_semi"
        )
        files_df = seen_df.unionByName(csv_bars.hidden_downloads(self.spark, input_dir))
        files_df = checkpoint(
            files_df.join(ingested_df, ["path", "modified"], "left_anti")
        )
        return None if files_df.isEmpty() else csv_bars.read_listed(files_df)

    def complete(self, batch_df: DataFrame, input_dir: str) -> DataFrame:
        return csv_bars.with_archived_names(batch_df, input_dir)

    def read(self, reader: DataStreamReader, input_dir: str) -> DataFrame:
        return csv_bars.read_downloads(reader, input_dir)

    def deliver(self, rows: DataFrame, input_dir: str) -> None:
        csv_bars.unpack_downloads(rows, input_dir)

    def apply(self, batch_df: DataFrame) -> None:
        lines_df = checkpoint(csv_bars.parse_downloads(batch_df))
        self.quarantine.upsert(csv_bars.rejected_lines(lines_df))
        self.bars.upsert(csv_bars.accepted_bars(lines_df))
        self.deliveries.upsert(batch_df)

    def result(self) -> DataFrame:
        return self.bars.read().drop("file_name")


class UpdateFeed(MicroBatchStream):
    """Maintains the latest update for each bar and a count of its distinct versions.

    Duplicates can arrive at any time, so every distinct update is stored and the bars affected by
    a batch are recomputed from their update history.
    """

    input_table = "bar_updates"

    def __init__(self, spark: SparkSession, store_dir: str | None = None):
        super().__init__(spark, store_dir)
        self.updates = KeyedTable(
            spark,
            self.store.path("updates"),
            SCHEMAS[self.input_table],
            key=["date", "symbol", "update_id"],
        )
        self.bars = KeyedTable(
            spark,
            self.store.path("bars"),
            f"{_BAR_FIELDS}, withdrawn boolean, update_id bigint, published_at timestamp_ntz,"
            " n_versions bigint",
            key=DAILY.row_key,
        )

    def apply(self, batch_df: DataFrame) -> None:
        self.updates.upsert(clean_updates(batch_df).distinct())
        affected_df = self.updates.read(KeySet(batch_df, ["date", "symbol"]))
        n_versions = count("*").alias("n_versions")
        self.bars.upsert(
            keep_latest_by_key(affected_df, DAILY.row_key, UPDATE_VERSION, n_versions)
        )

    def result(self) -> DataFrame:
        return self.bars.read()


class SecondBarFeed(MicroBatchStream):
    """Incrementally aggregates one-second bars into daily bars.

    A correction can retract a day's high or low, which a running aggregate cannot undo. The
    one-second bars are therefore stored too, and the days affected by a batch are re-aggregated.
    """

    input_table = "intraday_bars"

    def __init__(self, spark: SparkSession, store_dir: str | None = None):
        super().__init__(spark, store_dir)
        self.seconds = KeyedTable(
            spark,
            self.store.path("second_bars"),
            f"{SCHEMAS[self.input_table]}, date date",
            key=["date", "symbol", "ts"],
            version=["bar_id"],
        )
        self.days = KeyedTable(
            spark,
            self.store.path("daily_bars"),
            f"{_BAR_FIELDS}, n_bars bigint",
            key=DAILY.row_key,
        )

    def apply(self, batch_df: DataFrame) -> None:
        dated_df = batch_df.withColumn("date", col("ts").cast("date"))
        self.seconds.upsert(keep_latest_by_key(dated_df, INTRADAY.row_key, ["bar_id"]))
        affected_df = self.seconds.read(KeySet(dated_df, ["date", "symbol"]))
        self.days.upsert(roll_up_to_days(with_finite_prices(affected_df)))

    def result(self) -> DataFrame:
        return self.days.read()
