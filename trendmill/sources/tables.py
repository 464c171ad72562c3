"""Schemas and readers for the five input tables, stored as ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from trendmill.functions.series import DAILY, INTRADAY
from trendmill.operators.scores import (
    join_outcomes,
    deduplicate_scores,
    compute_outcomes,
)
from trendmill.operators.versions import deduplicate_bars

OHLCV_FIELDS = "open double, high double, low double, close double, volume bigint"

SCHEMAS = {
    "bar_files": "file_id bigint, file_name string, content string",
    "daily_bars": f"bar_id bigint, symbol string, date date, {OHLCV_FIELDS}",
    "intraday_bars": f"bar_id bigint, symbol string, ts timestamp_ntz, {OHLCV_FIELDS}",
    "bar_updates": (
        f"update_id bigint, symbol string, date date, {OHLCV_FIELDS},"
        " withdrawn boolean, published_at timestamp_ntz"
    ),
    "model_scores": (
        "score_id bigint, model_id bigint, symbol string, date date, probability double"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw input table, including duplicates and corrections."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest version of each daily bar."""
    return deduplicate_bars(read_table(spark, data_dir, "daily_bars"), DAILY)


def read_intraday_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest version of each one-second bar."""
    return deduplicate_bars(read_table(spark, data_dir, "intraday_bars"), INTRADAY)


def read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest valid score for each model, symbol and date."""
    return deduplicate_scores(read_table(spark, data_dir, "model_scores"))


def read_scored_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest scores, inner-joined to the daily bars that have a non-null return."""
    return join_outcomes(
        read_scores(spark, data_dir), compute_outcomes(read_daily_bars(spark, data_dir))
    )
