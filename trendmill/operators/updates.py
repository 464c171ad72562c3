"""Change detection: determine which stored rows to insert, update or delete."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when, xxhash64

from trendmill.functions.series import DAILY
from trendmill.operators.joins import filter_by_keys
from trendmill.operators.versions import OHLCV, keep_latest_by_key, with_finite_prices
from trendmill.runtime import materialize

# Updates to a bar are ordered by publication time, with the update ID as the tiebreaker.
UPDATE_VERSION = ("published_at", "update_id")


def clean_updates(updates: DataFrame) -> DataFrame:
    """Null out non-finite prices, default ``withdrawn`` to false and clear withdrawals' OHLCV."""
    is_withdrawn = coalesce("withdrawn", lit(False))
    value_cols = {name: when(~is_withdrawn, col(name)) for name in OHLCV}
    return with_finite_prices(updates).withColumns(
        value_cols | {"withdrawn": is_withdrawn}
    )


def to_stored_schema(bars: DataFrame) -> DataFrame:
    """Add merge metadata to historical bars. They are unversioned, so any update replaces them."""
    return bars.withColumns(
        {
            "withdrawn": lit(False),
            "origin": lit("stored"),
            "update_id": lit(None).cast("bigint"),
            "published_at": lit(None).cast("timestamp_ntz"),
        }
    )


def get_effective_updates(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each bar's latest update, with its ``origin``, if newer than the stored version.

    Withdrawals are included and must be retained as tombstones. Otherwise, an older update that
    arrives late would restore the bar.
    """
    latest_updates = clean_updates(
        keep_latest_by_key(updates, DAILY.row_key, UPDATE_VERSION)
    )
    stored_versions = stored.select(
        *DAILY.row_key, "origin", struct(*UPDATE_VERSION).alias("held")
    )
    is_newer = isnull("held") | (struct(*UPDATE_VERSION) > col("held"))
    origin = when(col("origin").isin("stored", "updated"), "updated").otherwise(
        "inserted"
    )
    joined = latest_updates.join(stored_versions, list(DAILY.row_key), "left")
    return joined.filter(is_newer).withColumn("origin", origin).drop("held")


def compute_changeset(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Diff ``incoming`` against ``stored``, returning upserts and removed keys flagged ``deleted``.

    The first key column must identify a series that fits in a single task. Rows are compared by a
    64-bit hash of their values to reduce shuffle size. ``incoming`` is scanned a second time to
    fetch the rows that differ.
    """
    value_cols = [name for name in stored.columns if name not in key]
    # xxhash64 skips nulls, so include null indicators in the hash.
    row_hash = xxhash64(*value_cols, *map(isnull, value_cols))
    old_hashes = stored.select(*key, row_hash.alias("old"))
    new_hashes = incoming.select(*key, row_hash.alias("new"))
    changed_keys = materialize(
        old_hashes.unionByName(new_hashes, allowMissingColumns=True)
        .repartition(key[0])
        .groupBy(*key)
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
        .filter(~col("old").eqNullSafe(col("new")))
        .select(*key, isnull("new").alias("deleted"))
    )
    current_rows = incoming.select(*key, *value_cols, lit(False).alias("deleted"))
    upserts = filter_by_keys(current_rows, changed_keys.select(*key), "semi")
    return upserts.unionByName(changed_keys.filter("deleted"), allowMissingColumns=True)
