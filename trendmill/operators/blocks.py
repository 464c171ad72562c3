"""Row-based window functions over series that are too long for a single task.

A long series is partitioned into blocks of whole days. Each block also gets a copy of the adjacent
days that its window frames overlap, so a regular window per block gives exactly the same values as
a window over the whole series. The overlap rows are dropped afterwards. A short series stays in a
single block.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from trendmill.functions.series import INTRADAY, Series
from trendmill.operators.joins import broadcast_if_small
from trendmill.runtime import materialize

BLOCK_COLUMN = "_block"


@dataclass(frozen=True)
class BlockSize:
    """Targets ``per_series`` blocks of ``smallest`` to ``largest`` bars each, in whole days."""

    smallest: int = 10_000
    largest: int = 250_000
    per_series: int = 32

    def bars(self, series_length: Column) -> Column:
        """Return the target number of bars per block for a series of the given length."""
        unclamped_size = ceil(series_length / self.per_series)
        return least(greatest(unclamped_size, lit(self.smallest)), lit(self.largest))


class SeriesBlocks:
    """Partitions ``series`` into blocks for windows of ``lookback`` preceding bars and one ahead.

    The input is materialized once and reused for day counts, block summaries and windows.
    """

    def __init__(
        self,
        bars: DataFrame,
        lookback: int = 0,
        series: Series = INTRADAY,
        size: BlockSize = BlockSize(),
    ):
        self.whole = series
        self.series = series.within(BLOCK_COLUMN)
        self._day_key = [*series.keys, "_day"]
        self._bars = materialize(bars).withColumn(
            "_day", col(series.order).cast("date")
        )
        self._routes = broadcast_if_small(self._route_days(lookback, size))

    def rows(self) -> DataFrame:
        """Return each bar once, with its block ID."""
        joined_df = self._bars.join(self._routes, self._day_key, "left")
        return self._tidy(joined_df.withColumn(BLOCK_COLUMN, coalesce("_home", lit(0))))

    def preceding_rows(self) -> DataFrame:
        """Return the bars of every block except a series' last, tagged with the next block's ID."""
        days_df = self._routes.dropna(subset="_successor")
        # Spark pushes the semi join down to the scan, so unmatched series are never shuffled.
        joined_df = self._bars.join(days_df, self._day_key, "left_semi").join(
            days_df, self._day_key
        )
        return self._tidy(joined_df.withColumn(BLOCK_COLUMN, col("_successor")))

    def apply(self, window_fn: Callable[[DataFrame, Series], DataFrame]) -> DataFrame:
        """Apply ``window_fn`` over the block-partitioned series and return each bar once."""
        joined_df = self._bars.join(self._routes, self._day_key, "left")
        exploded_df = joined_df.withColumn(
            BLOCK_COLUMN, explode(coalesce("_readers", array(lit(0))))
        )
        is_owner_block = col(BLOCK_COLUMN) == coalesce("_home", lit(0))
        return self._tidy(window_fn(exploded_df, self.series).filter(is_owner_block))

    def _route_days(self, lookback: int, size: BlockSize) -> DataFrame:
        """Map each day of a long series to the block that owns it and all blocks that read it."""
        day_series = Series(self.whole.keys, "_day")
        days_df = self._bars.groupBy(*self._day_key).agg(count("*").alias("bars"))
        days_df = days_df.withColumns(
            {
                "end": day_series.running(F.sum, "bars"),
                "size": size.bars(day_series.overall(F.sum, "bars")),
            }
        )

        def block_id_at(offset: Column | int) -> Column:
            return floor((col("end") + offset) / col("size"))

        days_df = days_df.withColumn("_home", block_id_at(-col("bars")))
        days_df = days_df.withColumns(
            {
                "last_block": day_series.overall(F.max, "_home"),
                "next_block": day_series.within("_home").overall(F.max, block_id_at(0)),
                "looks_ahead": coalesce(day_series.lag("_home"), "_home"),
            }
        )
        lookback_blocks = F.filter(
            sequence(block_id_at(0), block_id_at(lookback)),
            lambda block: block <= col("last_block"),
        )
        return days_df.filter(col("last_block") > 0).select(
            *self._day_key,
            "_home",
            array_union(array("_home", "looks_ahead"), lookback_blocks).alias(
                "_readers"
            ),
            when(col("_home") < col("last_block"), col("next_block")).alias(
                "_successor"
            ),
        )

    @staticmethod
    def _tidy(rows: DataFrame) -> DataFrame:
        return rows.drop("_day", "_home", "_readers", "_successor")
