"""Streaming jobs that maintain indicators, next-day predictions and model confusion matrices."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, isnotnull, isnull, lit

from trendmill.functions import indicators
from trendmill.functions.labels import direction
from trendmill.functions.series import DAILY
from trendmill.models.classifier import Boosting, DirectionModel, fit_classifier
from trendmill.operators.features import build_forecast_features, build_latest_features
from trendmill.operators.indicators import with_indicators
from trendmill.operators.joins import KeySet
from trendmill.operators.metrics import confusion_matrix, with_classification_metrics
from trendmill.operators.scores import (
    join_outcomes,
    deduplicate_scores,
    compute_outcomes,
)
from trendmill.operators.smoothing import with_macd
from trendmill.operators.versions import keep_latest_by_key, with_finite_prices
from trendmill.runtime import materialize
from trendmill.sources.keyed_table import KeyedTable
from trendmill.sources.stores import BarStore
from trendmill.streaming.feed import MicroBatchStream


class IndicatorFeed(MicroBatchStream):
    """Maintains the moving averages, RSI and MACD for each symbol's latest bar.

    A late or corrected bar can fall anywhere in a series and changes all subsequent MACD values.
    Closing prices are therefore stored, and the symbols affected by a batch are recomputed.
    """

    input_table = "daily_bars"

    def __init__(self, spark: SparkSession, store_dir: str | None = None):
        super().__init__(spark, store_dir)
        self.closes = KeyedTable(
            spark,
            self.store.path("closes"),
            "symbol string, date date, close double, bar_id bigint",
            key=DAILY.row_key,
            version=["bar_id"],
        )
        self.newest = KeyedTable(
            spark,
            self.store.path("latest_indicators"),
            "symbol string, date date, n_bars bigint, close double, ret double, ma5 double,"
            " ma10 double, ma20 double, ma50 double, rsi double,"
            " macd_signal double, macd_hist double",
            key=["symbol"],
        )

    def apply(self, batch_df: DataFrame) -> None:
        self.closes.upsert(
            with_finite_prices(keep_latest_by_key(batch_df, DAILY.row_key, ["bar_id"]))
        )
        affected_df = self.closes.read(KeySet(batch_df, ["symbol"])).withColumns(
            {"n_bars": DAILY.running(count, "date"), "is_newest": DAILY.is_newest()}
        )
        df = with_indicators(
            affected_df, indicators.moving_averages, indicators.relative_strength
        )
        self.newest.upsert(with_macd(df).filter("is_newest"))

    def result(self) -> DataFrame:
        return self.newest.read()


class ScoreFeed(MicroBatchStream):
    """Maintains each model's daily confusion matrix as its scores arrive.

    A new score supersedes the previous one. The latest scores are therefore stored with their
    outcomes, and the (model, date) groups affected by a batch are re-aggregated.
    """

    input_table = "model_scores"

    def __init__(
        self, spark: SparkSession, history: DataFrame, store_dir: str | None = None
    ):
        super().__init__(spark, store_dir)
        self._history = history
        self.scores = KeyedTable(
            spark,
            self.store.path("scores"),
            "date date, model_id bigint, symbol string, score_id bigint, probability double,"
            " target int",
            key=["date", "model_id", "symbol"],
            version=["score_id"],
        )
        self.counts = KeyedTable(
            spark,
            self.store.path("confusion_counts"),
            "model_id bigint, date date, tn bigint, fp bigint, fn bigint, tp bigint,"
            " accuracy double",
            key=["model_id", "date"],
        )

    @cached_property
    def _outcomes(self) -> DataFrame:
        return materialize(
            compute_outcomes(self._history)
            .select("symbol", "date", "target")
            .sort("date")
        )

    def apply(self, batch_df: DataFrame) -> None:
        outcomes_df = KeySet(batch_df, ["date", "symbol"]).pick(self._outcomes)
        self.scores.upsert(join_outcomes(deduplicate_scores(batch_df), outcomes_df))
        affected_df = self.scores.read(KeySet(batch_df, self.counts.key))
        self.counts.upsert(
            with_classification_metrics(confusion_matrix(affected_df, self.counts.key))
        )

    def result(self) -> DataFrame:
        return self.counts.read()


class CallFeed(MicroBatchStream):
    """Maintains each symbol's next-day prediction using a model trained on historical daily bars.

    The first run trains and saves the model. Later runs load it without reading the history.
    """

    input_table = "bar_updates"

    def __init__(
        self,
        spark: SparkSession,
        history: DataFrame,
        store_dir: str | None = None,
        settings: Boosting = Boosting(),
    ):
        super().__init__(spark, store_dir)
        self._history, self._settings = history, settings
        self.bars = BarStore(spark, self.store.path("bars"))
        self.calls = KeyedTable(
            spark,
            self.store.path("calls"),
            "symbol string, date date, close double, rsi double, macd_hist double, horizon int,"
            " probability double, direction string",
            key=["symbol"],
        )

    @cached_property
    def model(self) -> DirectionModel:
        """The saved model, loaded on first access."""
        return DirectionModel.load(self.spark, self.store.path("model"))

    def prepare(self) -> None:
        # The predictions table is written last, so its existence means initialization completed.
        if self.calls.exists():
            return
        self.bars.load_history(self._history)
        features_df = materialize(build_forecast_features(self.bars.bars()))
        model = fit_classifier(
            features_df.filter(isnotnull("target")), settings=self._settings
        )
        model.save(self.spark, self.store.path("model"))
        self.calls.replace(self._call(features_df.filter(isnull("target"))))

    def apply(self, batch_df: DataFrame) -> None:
        self.bars.merge(batch_df)
        symbols = KeySet(batch_df, ["symbol"])
        predictions_df = self._call(
            build_latest_features(self.bars.bars(symbols)).withColumn("horizon", lit(1))
        )
        changes_df = symbols.keys.join(predictions_df, "symbol", "left")
        self.calls.upsert(changes_df.withColumn("deleted", isnull("date")))

    def result(self) -> DataFrame:
        return self.calls.read()

    def _call(self, features_df: DataFrame) -> DataFrame:
        return self.model.score(features_df).withColumn("direction", direction())
