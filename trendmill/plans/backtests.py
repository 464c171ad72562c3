"""Backtest jobs for trading strategies driven by model scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from trendmill.operators.backtest import (
    EQUITY_COLUMNS,
    PER_MODEL,
    backtest_totals,
    equal_weight_portfolio,
    mark_to_market,
    sweep_cutoffs,
    with_equity,
)
from trendmill.settings import ENTRY_CUTOFF
from trendmill.sources.results import ResultStore
from trendmill.sources.tables import read_intraday_bars, read_scored_bars, read_scores


def equity_curves(
    spark: SparkSession, data_dir: str, cutoff: float = ENTRY_CUTOFF
) -> DataFrame:
    """Compute daily long/flat and buy-and-hold equity curves per model and symbol."""
    equity_df = with_equity(read_scored_bars(spark, data_dir), PER_MODEL, cutoff)
    return equity_df.select(*PER_MODEL.row_key, "ret", "probability", *EQUITY_COLUMNS)


def strategy_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: float = ENTRY_CUTOFF,
) -> DataFrame:
    """Write equity curves and total returns versus buy-and-hold per model and symbol."""
    store = ResultStore(spark, output_dir, "backtest")
    curves_df = store.save("equity_curves", equity_curves(spark, data_dir, cutoff))
    return store.save("backtest_totals", backtest_totals(curves_df, PER_MODEL.keys))


def entry_cutoff_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the strategy's market exposure and returns across entry cutoffs."""
    return sweep_cutoffs(read_scored_bars(spark, data_dir))


def portfolio_equity(
    spark: SparkSession, data_dir: str, cutoff: float = ENTRY_CUTOFF
) -> DataFrame:
    """Compute each model's equity curve for an equal-weight portfolio of all symbols."""
    return equal_weight_portfolio(equity_curves(spark, data_dir, cutoff))


def intraday_equity_curves(
    spark: SparkSession, data_dir: str, cutoff: float = ENTRY_CUTOFF
) -> DataFrame:
    """Mark each model's daily signal to market on one-second bars, versus buy-and-hold."""
    return mark_to_market(
        read_intraday_bars(spark, data_dir), read_scores(spark, data_dir), cutoff
    )


def export_result_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write equity curves to Parquet and CSV, partitioned by model, and read both back."""
    store = ResultStore(spark, output_dir, "export")
    parquet_df = store.save(
        "parquet", equity_curves(spark, data_dir), partition_by=["model_id"]
    )
    csv_df = store.save_csv("csv", parquet_df, partition_by=["model_id"])
    return parquet_df.select(lit("parquet").alias("file_format"), "*").unionByName(
        csv_df.withColumn("file_format", lit("csv"))
    )
