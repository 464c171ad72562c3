"""Aggregation of intraday bars into daily bars."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, max_by, min_by, when


def roll_up_to_days(bars: DataFrame) -> DataFrame:
    """Aggregate to one bar per symbol and calendar day of ``ts``, ignoring null values."""
    return bars.groupBy("symbol", col("ts").cast("date").alias("date")).agg(
        min_by("open", _time_if_present("open")).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", _time_if_present("close")).alias("close"),
        F.sum("volume").alias("volume"),
        count("*").alias("n_bars"),
    )


def _time_if_present(column: str) -> Column:
    return when(isnotnull(column), col("ts"))
