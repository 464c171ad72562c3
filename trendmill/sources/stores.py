"""Bar and feature tables maintained incrementally from the change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trendmill.functions.series import DAILY
from trendmill.operators.features import build_same_day_features
from trendmill.operators.joins import KeySet
from trendmill.operators.updates import (
    to_stored_schema,
    compute_changeset,
    get_effective_updates,
)
from trendmill.operators.versions import OHLCV
from trendmill.settings import FEATURES
from trendmill.sources.keyed_table import KeyedTable
from trendmill.sources.tables import OHLCV_FIELDS


class BarStore:
    """Stores historical daily bars and merges in updates, regardless of their order or batching."""

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            f"symbol string, date date, {OHLCV_FIELDS}, withdrawn boolean,"
            " origin string, update_id bigint, published_at timestamp_ntz"
        )
        self.table = KeyedTable(spark, path, schema, DAILY.row_key)

    def load_history(self, bars_df: DataFrame) -> None:
        """Initialize the table from ``bars_df`` if it does not exist yet."""
        if not self.table.exists():
            self.table.replace(to_stored_schema(bars_df))

    def merge(self, updates_df: DataFrame) -> None:
        """Upsert the updates that are newer than the stored rows."""
        existing_df = self.table.read(KeySet(updates_df, DAILY.row_key))
        self.table.upsert(get_effective_updates(existing_df, updates_df))

    def read(self, key_set: KeySet | None = None) -> DataFrame:
        """Return the non-withdrawn bars with their ``origin`` and latest ``update_id``."""
        active_df = self.table.read(key_set).filter(~col("withdrawn"))
        return active_df.drop("withdrawn", "published_at")

    def bars(self, key_set: KeySet | None = None) -> DataFrame:
        """Return only the key and OHLCV columns of the non-withdrawn bars."""
        return self.read(key_set).select(*DAILY.row_key, *OHLCV)


class FeatureStore:
    """Stores the labelled features derived from a :class:`BarStore`."""

    def __init__(self, spark: SparkSession, path: str, source: BarStore):
        feature_fields = ", ".join(f"{name} double" for name in FEATURES)
        schema = f"symbol string, date date, {feature_fields}, target int"
        self.table = KeyedTable(spark, path, schema, DAILY.row_key)
        self.source = source

    def build(self) -> None:
        """Build the table from all bars if it does not exist yet."""
        if not self.table.exists():
            self.table.replace(
                build_same_day_features(self.source.bars()), clustered=True
            )

    def apply(self, updates_df: DataFrame) -> None:
        """Merge bar updates, recompute features for the affected symbols and upsert changed rows.

        The symbols come from the updates rather than from the rows the merge changed, so a retry
        also recovers from a failure between the two table writes.
        """
        self.source.merge(updates_df)
        symbols = KeySet(updates_df, ["symbol"])
        recomputed_df = build_same_day_features(self.source.bars(symbols))
        changes_df = compute_changeset(
            self.table.read(symbols), recomputed_df, DAILY.row_key
        )
        self.table.upsert(changes_df, clustered=True)

    def read(self) -> DataFrame:
        """Return the current feature rows."""
        return self.table.read()
