"""Joins that measure the smaller side before broadcasting it, since its size has no fixed bound."""

from collections.abc import Sequence
from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    floor,
    isnotnull,
    lit,
    map_from_entries,
    pmod,
    sequence,
    size,
    struct,
    try_element_at,
    unix_date,
)

from trendmill.runtime import checkpoint

# Broadcast tables hold a key and a few numeric columns, so this is tens of megabytes.
BROADCAST_ROW_LIMIT = 500_000
NUM_SALT_BUCKETS = 64

# Dates per 64-bit mask, and the number of masks equivalent in size to one broadcast row.
_DAYS_PER_MASK = 64
_MASKS_PER_ROW = 8


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Checkpoint ``df`` and add a broadcast hint if it has at most ``limit`` rows."""
    df = checkpoint(df)
    return broadcast(df) if df.count() <= limit else df


def join_group_values(
    rows: DataFrame,
    group_values: DataFrame,
    keys: Sequence[str],
    limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join per-group values onto ``rows``, whose join keys may be heavily skewed.

    Broadcasts ``group_values`` if it has at most ``limit`` rows. Otherwise, salts the join key to
    spread each group across tasks.
    """
    group_values = checkpoint(group_values)
    if group_values.count() <= limit:
        return rows.join(broadcast(group_values), list(keys))
    salted = rows.withColumn(
        "_salt", pmod(F.hash(*rows.columns), lit(NUM_SALT_BUCKETS))
    )
    replicated = group_values.withColumn(
        "_salt", explode(sequence(lit(0), lit(NUM_SALT_BUCKETS - 1)))
    )
    return salted.join(replicated, [*keys, "_salt"]).drop("_salt")


def filter_by_keys(
    rows: DataFrame,
    keys: DataFrame,
    how: Literal["semi", "anti"],
    limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Semi-join or anti-join ``rows`` on all columns of ``keys``. Null keys never match.

    If the join key is a series key followed by a date, each series' dates are packed into bitmasks
    so that large key sets can still be broadcast. ``rows`` is shuffled only if the estimated size
    of the bitmasks exceeds the equivalent of ``limit`` rows.
    """
    *series_keys, date_col = keys.columns
    if not series_keys or dict(keys.dtypes)[date_col] != "date":
        return rows.join(keys, keys.columns, how)
    mask_index = floor(unix_date(date_col) / _DAYS_PER_MASK).cast("int")
    bit_index = pmod(unix_date(date_col), lit(_DAYS_PER_MASK))
    mask = bit_or(call_function("shiftleft", lit(1).cast("bigint"), bit_index))
    key_aliases = {name: f"_{name}" for name in series_keys}
    bitmasks = checkpoint(
        keys.filter(isnotnull(date_col))
        .groupBy(*series_keys, mask_index.alias("_span"))
        .agg(mask.alias("_mask"))
        .groupBy(*series_keys)
        .agg(map_from_entries(collect_list(struct("_span", "_mask"))).alias("_masks"))
        .withColumnsRenamed(key_aliases)
    )
    size_in_rows = (
        bitmasks.agg(F.sum(1 + size("_masks") / _MASKS_PER_ROW)).first()[0] or 0
    )
    conditions = [col(name) == col(alias) for name, alias in key_aliases.items()]
    conditions.append(bit_get(try_element_at("_masks", mask_index), bit_index) == 1)
    return rows.join(
        broadcast(bitmasks) if size_in_rows <= limit else bitmasks, conditions, how
    )


class KeySet:
    """The distinct keys in a batch of changes, used to filter any table to the affected rows."""

    def __init__(
        self,
        changes: DataFrame,
        columns: Sequence[str],
        limit: int = BROADCAST_ROW_LIMIT,
    ):
        self.columns = list(columns)
        self.keys = checkpoint(changes.select(*columns).distinct())
        date_cols = {name for name, dtype in self.keys.dtypes if dtype == "date"}
        # Dates have low cardinality, and unlike a range, an IN list stays selective with outliers.
        column_stats = [
            collect_set(name) if name in date_cols else array(F.min(name), F.max(name))
            for name in columns
        ]
        n_keys, *column_stats = self.keys.agg(count("*"), *column_stats).first()
        self._is_small = n_keys <= limit
        self._filters = [
            (
                _date_in_filter(name, stats)
                if name in date_cols
                else col(name).between(*stats)
            )
            for name, stats in zip(columns, column_stats, strict=True)
        ]

    def pick(self, rows: DataFrame) -> DataFrame:
        """Filter ``rows`` to these keys, pushing down date and range predicates to skip files."""
        for condition in self._filters:
            rows = rows.filter(condition)
        keys = broadcast(self.keys) if self._is_small else self.keys
        return rows.join(keys, self.columns, "left_semi")


def _date_in_filter(column: str, dates: Sequence[date]) -> Column:
    literals = ", ".join(f"DATE '{day}'" for day in dates)
    return expr(f"`{column}` IN ({literals})") if dates else lit(False)
