"""Join and sampling helpers that are robust to key skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from trendmill.operators.joins import BROADCAST_ROW_LIMIT

# Target rows per salt bucket, and the maximum number of buckets per key on each side of a join.
ROWS_PER_SALT_BUCKET = 128
MAX_SALT_BUCKETS = 4096


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], left_rows: str | None = None
) -> DataFrame:
    """Inner join two DataFrames, salting hot keys to handle skew on either side.

    Each side of a hot key is split into salt buckets, and every left/right pair of buckets gets its
    own join key. Other keys join as usual. Both sides are read twice, so they should be
    materialized. If ``right`` has one row per key and its ``left_rows`` column already holds that
    key's row count in ``left``, then ``left`` is read only once.
    """
    keys = list(keys)
    if left_rows:
        key_counts = right.select(
            *keys, col(left_rows).alias("_left"), lit(1).alias("_right")
        )
    else:
        sides = [
            df.select(*keys, lit(i).alias("_side"))
            for i, df in enumerate([left, right])
        ]
        key_counts = (sides[0].unionByName(sides[1]).groupBy(keys)).agg(
            count_if(col("_side") == 0).alias("_left"), F.sum("_side").alias("_right")
        )
    bucket_counts = {
        side: least(ceil(col(side) / ROWS_PER_SALT_BUCKET), lit(MAX_SALT_BUCKETS)).cast(
            "int"
        )
        for side in ("_left", "_right")
    }
    hot_keys = key_counts.withColumns(bucket_counts).filter(
        col("_left") * col("_right") > 1
    )
    n_hot_keys = hot_keys.count()
    if not n_hot_keys:
        return left.join(right, keys)
    if n_hot_keys <= BROADCAST_ROW_LIMIT:
        hot_keys = broadcast(hot_keys)

    def add_salt(rows: DataFrame, this_side: str, other_side: str) -> DataFrame:
        salt = coalesce(pmod(F.hash(*rows.columns), col(this_side)), lit(0))
        other_salts = explode(sequence(lit(0), coalesce(col(other_side), lit(1)) - 1))
        return rows.join(hot_keys, keys, "left").select(
            *rows.columns,
            salt.alias(f"{this_side}_strip"),
            other_salts.alias(f"{other_side}_strip"),
        )

    salt_cols = ["_left_strip", "_right_strip"]
    joined = add_salt(left, "_left", "_right").join(
        add_salt(right, "_right", "_left"), keys + salt_cols
    )
    return joined.drop(*salt_cols)


def hash_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """Return a deterministic sample of at most ``size`` rows, selected by the hash of ``key``.

    A coarse pre-filter limits the final sort to about twice ``size`` rows.
    """
    normalized_hash = xxhash64(key, lit("sample")) / 2.0**64 + 0.5
    fraction = (2 * size + 100) / max(rows.count(), 1)
    return (
        rows.filter(normalized_hash <= fraction)
        .orderBy(normalized_hash, key)
        .limit(size)
    )
