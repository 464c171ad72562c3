"""Labels and technical indicators on daily bars."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    try_divide,
    when,
    year,
)

from trendmill.functions import indicators
from trendmill.functions.labels import up_move_label
from trendmill.functions.series import DAILY
from trendmill.operators.features import drop_latest_bar, with_features, with_labels
from trendmill.operators.indicators import with_indicators, with_price_changes
from trendmill.operators.metrics import (
    class_counts,
    label_entropy,
    split_information_gain,
)
from trendmill.operators.smoothing import with_exponential_averages, with_macd
from trendmill.runtime import materialize
from trendmill.settings import FEATURES, UP_THRESHOLD
from trendmill.sources.tables import read_daily_bars


def direction_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returns and same-day and next-day labels, excluding each symbol's latest bar."""
    df = drop_latest_bar(
        with_price_changes(with_labels(read_daily_bars(spark, data_dir)))
    )
    return df.select("symbol", "date", "close", "ret", "target", "next_target")


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count up and down/sideways days per symbol, and add the overall percentage of up days."""
    counts_df = class_counts(
        drop_latest_bar(with_labels(read_daily_bars(spark, data_dir))), ["symbol"]
    )
    overall_df = counts_df.agg(try_divide(F.sum("up_rows"), F.sum("n_rows")) * 100)
    return counts_df.withColumn("overall_up_pct", overall_df.scalar())


def label_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    basis_points: Sequence[int] = (0, 10, 25, 50, 100),
) -> DataFrame:
    """Compute the yearly class balance for each candidate up-move threshold."""
    df = drop_latest_bar(
        with_price_changes(with_labels(read_daily_bars(spark, data_dir)))
    )
    sweep_df = df.select(
        "ret",
        year("date").alias("year"),
        explode(lit(list(basis_points))).alias("basis_points"),
    )
    labelled_df = sweep_df.withColumn(
        "target", up_move_label(col("ret"), col("basis_points") / 10_000)
    )
    return class_counts(labelled_df, ["basis_points", "year"])


def partition_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the label entropy per symbol and year."""
    df = drop_latest_bar(with_labels(read_daily_bars(spark, data_dir)))
    return label_entropy(df.withColumn("year", year("date")), ["symbol", "year"])


def multiclass_entropy(
    spark: SparkSession, data_dir: str, threshold: float = UP_THRESHOLD
) -> DataFrame:
    """Compute up/sideways/down entropy and the information gain from the previous day's move."""
    move = when(col("ret") > threshold, "up").when(col("ret") < -threshold, "down")
    df = direction_labels(spark, data_dir).withColumn(
        "move", move.otherwise("sideways")
    )
    df = materialize(
        df.select("symbol", "move", DAILY.lag("move").alias("before")).dropna()
    )
    classes = ("up", "sideways", "down")
    count_exprs = [
        count_if(col("move") == label).alias(f"{label}_rows") for label in classes
    ]
    counts_df = df.groupBy("symbol").agg(count("*").alias("n_rows"), *count_exprs)
    return counts_df.join(
        split_information_gain(df, "move", "before", ["symbol"]), "symbol"
    )


def relative_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily price change, gain, loss and 14-day RSI."""
    df = with_indicators(read_daily_bars(spark, data_dir), indicators.relative_strength)
    return df.select("symbol", "date", "delta", "gain", "loss", "rsi")


def exponential_averages(
    spark: SparkSession, data_dir: str, symbols: Sequence[str] | None = None
) -> DataFrame:
    """Compute the 12- and 26-day EMAs of the close over each symbol's full history."""
    return with_exponential_averages(_read_closes(spark, data_dir, symbols))


def macd_lines(
    spark: SparkSession, data_dir: str, symbols: Sequence[str] | None = None
) -> DataFrame:
    """Compute the daily MACD line, signal line and histogram."""
    df = with_macd(_read_closes(spark, data_dir, symbols))
    return df.select("symbol", "date", "macd_line", "macd_signal", "macd_hist")


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 20-day Bollinger bands at two standard deviations from the mean close."""
    df = with_indicators(read_daily_bars(spark, data_dir), indicators.bollinger)
    return df.select("symbol", "date", "close_std", "bb_middle", "bb_upper", "bb_lower")


def bollinger_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Bollinger bandwidth and the position of the close relative to the bands."""
    df = with_indicators(read_daily_bars(spark, data_dir), indicators.bollinger)
    return df.select("symbol", "date", "bb_pct_b", "bb_width", "bb_distance")


def price_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's high-low, high-close and close-open ratios."""
    df = with_indicators(read_daily_bars(spark, data_dir), indicators.price_ratios)
    return df.select("symbol", "date", "hl_ratio", "hc_ratio", "co_ratio")


def price_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the position of each close within the trailing 20-day price range."""
    df = with_indicators(read_daily_bars(spark, data_dir), indicators.price_position)
    return df.select("symbol", "date", "low20", "high20", "price_pos")


def daily_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily returns and all 19 features, keeping warm-up and incomplete bars."""
    df = with_features(read_daily_bars(spark, data_dir))
    return df.select("symbol", "date", "close", "ret", "vol_ma", *FEATURES)


def _read_closes(
    spark: SparkSession, data_dir: str, symbols: Sequence[str] | None
) -> DataFrame:
    """Read daily closes, filtering symbols early as Spark cannot push filters below the EMAs."""
    closes_df = read_daily_bars(spark, data_dir).select("symbol", "date", "close")
    return (
        closes_df
        if symbols is None
        else closes_df.filter(col("symbol").isin(list(symbols)))
    )
