"""Dataset preparation jobs: train/test splits, folds, scaling and feature distributions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from trendmill.operators.features import build_same_day_features, get_window_features
from trendmill.operators.scaling import Scaler, compute_scaling_statistics
from trendmill.operators.splits import Period, TimeSplit
from trendmill.operators.statistics import approximate_percentiles, unpivot_features
from trendmill.runtime import materialize, create_small_dataframe
from trendmill.settings import FEATURES, N_FOLDS
from trendmill.sources.results import ResultStore
from trendmill.sources.tables import read_daily_bars


def split_features(
    spark: SparkSession, data_dir: str, features: Sequence[str] = FEATURES
) -> TimeSplit:
    """Materialize the labelled daily features and split them chronologically."""
    return TimeSplit(
        materialize(build_same_day_features(read_daily_bars(spark, data_dir), features))
    )


def chrono_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the train (first 80% of dates) and test sets, and return each row's assignment."""
    split = split_features(spark, data_dir)
    columns = ["symbol", "date", *FEATURES, "target"]
    split_dfs = {
        "train": split.train.select(*columns),
        "test": split.test.select(*columns),
    }
    train_df, test_df = (
        df.select("symbol", "date", "target", lit(split_name).alias("split"))
        for split_name, df in ResultStore(spark, output_dir, "split")
        .save_all(split_dfs)
        .items()
    )
    return train_df.unionByName(test_df)


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the date range, size and class balance of the train and test sets."""
    return TimeSplit(materialize(_labels(spark, data_dir))).summary()


def walk_forward_folds(
    spark: SparkSession, data_dir: str, n_folds: int = N_FOLDS
) -> DataFrame:
    """Split the training period into expanding-window cross-validation folds."""
    train_period, _ = Period.of(_labels(spark, data_dir)).split()
    records = [
        (
            fold_index,
            *(train.first, train.last, valid.first, valid.last),
            *(train.n_rows, valid.n_rows, train.n_ups, valid.n_ups),
        )
        for fold_index, train, valid in train_period.folds(n_folds)
    ]
    schema = (
        "fold int,"
        " train_first_date date, train_last_date date, valid_first_date date, valid_last_date date,"
        " train_rows bigint, valid_rows bigint, train_ups bigint, valid_ups bigint"
    )
    return create_small_dataframe(spark, records, schema)


def scaler_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each feature's mean and standard deviation over the training set."""
    stats_df = compute_scaling_statistics(
        split_features(spark, data_dir).train, FEATURES
    )
    return ResultStore(spark, output_dir, "scaler").save("scaler_statistics", stats_df)


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the train and test sets with a scaler fitted on the training set."""
    split = split_features(spark, data_dir)
    features_df = split.tagged().filter(lit(split.train_period.n_rows > 0))
    scaled_df = Scaler.fit(split.train, FEATURES).transform(features_df)
    return scaled_df.select("symbol", "date", "split", *FEATURES, "target")


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate feature percentiles for the train and test sets to detect drift."""
    unpivoted_df = unpivot_features(
        split_features(spark, data_dir).tagged(), FEATURES, ["split"]
    )
    percentiles = (1, 5, 25, 50, 75, 95, 99)
    return approximate_percentiles(
        unpivoted_df, ["split", "feature"], "value", percentiles
    )


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key and label of each feature row, skipping the expensive MACD computation."""
    features_df = build_same_day_features(
        read_daily_bars(spark, data_dir), get_window_features()
    )
    return features_df.select("symbol", "date", "target")
