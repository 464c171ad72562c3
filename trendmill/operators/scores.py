"""Validate and deduplicate scores from external models, and join them to actual outcomes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull

from trendmill.functions.labels import (
    direction,
    entry_signal,
    predicted_class,
    up_move_label,
)
from trendmill.functions.series import DAILY
from trendmill.operators.versions import keep_latest_by_key
from trendmill.settings import UP_THRESHOLD

SCORE_KEY = ("model_id", "symbol", "date")


def is_valid_probability() -> Column:
    """Check that ``probability`` is in [0, 1]. NaN fails, as Spark orders it above every number."""
    return col("probability").between(0.0, 1.0)


def deduplicate_scores(raw_scores: DataFrame) -> DataFrame:
    """Return the latest valid score for each model, symbol and date."""
    return keep_latest_by_key(
        raw_scores.filter(is_valid_probability()), SCORE_KEY, ["score_id"]
    )


def compute_outcomes(bars: DataFrame, threshold: float = UP_THRESHOLD) -> DataFrame:
    """Compute the close, return and label for each daily bar with a non-null return."""
    returns = bars.select("symbol", "date", "close", DAILY.change("close").alias("ret"))
    return returns.filter(isnotnull("ret")).withColumn(
        "target", up_move_label(col("ret"), threshold)
    )


def join_outcomes(scores: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Join scores to :func:`compute_outcomes` rows and add ``prediction`` and ``signal``."""
    joined = scores.join(outcomes, ["symbol", "date"])
    return joined.withColumns(
        {"prediction": predicted_class(), "signal": entry_signal()}
    )


def reconcile_score_counts(raw_scores: DataFrame, scored: DataFrame) -> DataFrame:
    """Break down each model's raw score count into used scores and exclusions by reason."""
    key_counts = raw_scores.groupBy(*SCORE_KEY).agg(
        count("*").alias("delivered"), count_if(is_valid_probability()).alias("valid")
    )
    model_counts = key_counts.groupBy("model_id").agg(
        F.sum("delivered").alias("delivered"),
        F.sum("valid").alias("valid"),
        count_if(col("valid") > 0).alias("current"),
    )
    used_counts = scored.groupBy("model_id").agg(count("*").alias("used"))
    return (
        model_counts.join(used_counts, "model_id", "left")
        .fillna({"used": 0})
        .select(
            "model_id",
            "delivered",
            (col("delivered") - col("valid")).alias("invalid"),
            (col("valid") - col("current")).alias("superseded"),
            (col("current") - col("used")).alias("without_outcome"),
            "used",
        )
    )


def get_latest_predictions(
    scored: DataFrame, keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Return the date, close, probability and UP/DOWN direction of each series' latest row."""
    rows = scored.select(*keys, "date", "close", "probability")
    return keep_latest_by_key(rows, keys, ["date"]).withColumn("direction", direction())
