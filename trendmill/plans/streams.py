"""Backfills that replay archived input through a streaming job and return its final table."""

from pyspark.sql import DataFrame, SparkSession

from trendmill.models.classifier import Boosting
from trendmill.sources.tables import read_daily_bars
from trendmill.streaming.bars import DownloadFeed, SecondBarFeed, UpdateFeed
from trendmill.streaming.signals import CallFeed, IndicatorFeed, ScoreFeed


def stream_ingest_bar_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert bars from CSV downloads as they arrive in a watched directory."""
    return DownloadFeed(spark, output_dir).backfill(data_dir)


def stream_bar_upserts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each daily bar's latest version, handling late, duplicate and withdrawn updates."""
    return UpdateFeed(spark, output_dir).backfill(data_dir)


def stream_daily_bars(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally aggregate one-second bars and their corrections into daily bars per symbol."""
    return SecondBarFeed(spark, output_dir).backfill(data_dir)


def stream_latest_indicators(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each symbol's latest moving averages, RSI and MACD as daily bars arrive."""
    return IndicatorFeed(spark, output_dir).backfill(data_dir)


def stream_confusion_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each model's daily confusion matrix as its scores arrive."""
    return ScoreFeed(spark, read_daily_bars(spark, data_dir), output_dir).backfill(
        data_dir
    )


def stream_next_day_calls(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Boosting = Boosting(),
) -> DataFrame:
    """Refresh a symbol's next-day prediction with a saved model whenever its bars change."""
    stream = CallFeed(spark, read_daily_bars(spark, data_dir), output_dir, settings)
    return stream.backfill(data_dir)
